"""Training, model registry, evaluation and run-history jobs.

A data set's workspace holds:

* ``models/<version>``: fitted forest, its manifest, vocabulary and info;
* ``runs``: append-only run history (parameters, metrics, version);
* ``promotions``: append-only promotion decisions;
* ``baseline``: the drift baseline snapshot, partitioned by split.

The production model is the latest production run or promoted candidate.
Scoring jobs load it once per run; they train one only when none exists.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.config import FOREST, VEHICLES, ForestParams
from pricewatch.operators import features as FE
from pricewatch.operators import sampling, training
from pricewatch.plans import listings
from pricewatch.session import ensure_checkpoint_dir, workspace
from pricewatch.sources.sinks import append_table, replace_table, table_exists
from pricewatch.sources.tables import read_table, table_path

RUNS_DDL = ("run_id string, started_at timestamp, model string, n_estimators int, candidate boolean, "
            "test_size double, random_state int, train_mae double, test_mae double, train_rows bigint, "
            "test_rows bigint, num_features bigint, training_data_path string, version string, input_state string, "
            "max_depth int")
PROMOTIONS_DDL = ("decided_at timestamp, candidate_version string, production_version string, "
                  "n bigint, production_mae double, candidate_mae double, promote boolean")

# Models fitted or loaded in this process, by version. Versions never
# change once written, so a job loads each model at most once per process, and
# a save/reload check can compare against the model as it was in memory.
_FITTED: dict[str, training.PriceModel] = {}


def _paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    ws = workspace(spark, data_dir)
    return {k: f"{ws}/{k}" for k in ("models", "runs", "promotions", "baseline", "retrain_union",
                                     "clean_listings", "metrics", "scores", "quarantine")}


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _paths(spark, data_dir)["runs"]
    if not table_exists(spark, path):
        return spark.createDataFrame([], RUNS_DDL)
    return spark.read.schema(RUNS_DDL).parquet(path)


def read_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _paths(spark, data_dir)["promotions"]
    if not table_exists(spark, path):
        return spark.createDataFrame([], PROMOTIONS_DDL)
    return spark.read.schema(PROMOTIONS_DDL).parquet(path)


def clean_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The clean table of the current listings, written anew, and its path."""
    listings.clean_listings(spark, data_dir)
    path = _paths(spark, data_dir)["clean_listings"]
    return spark.read.parquet(path), path


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Identifies the listings by their files' names, sizes and modification times; no content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(table_path(data_dir, "vehicle_listings")))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("digest")).first()
    return f"{row['n']}:{row['digest']}"


def append_run(spark: SparkSession, data_dir: str, metrics: dict, params: ForestParams = FOREST,
               started: dt.datetime | None = None, version: str | None = None, state: str | None = None) -> str:
    """Append a run's parameters and its ``metrics_record`` to the history; returns the run's id."""
    run_id = uuid.uuid4().hex
    record = {**metrics, "run_id": run_id, "started_at": started or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
              "n_estimators": params.num_trees, "test_size": params.test_size, "random_state": params.seed,
              "max_depth": params.max_depth, "version": version, "input_state": state}
    names = [field.split()[0] for field in RUNS_DDL.split(", ")]
    append_table(spark.createDataFrame([tuple(record[n] for n in names)], RUNS_DDL), _paths(spark, data_dir)["runs"])
    return run_id


def with_split(df: DataFrame) -> DataFrame:
    return sampling.train_test_split(df)


def manifest_of(df: DataFrame) -> FE.Manifest:
    return FE.Manifest.from_levels(FE.one_hot_fit(df))


def write_baseline(df: DataFrame, path: str) -> DataFrame:
    """Train and test features without the label, partitioned by split (replaces the old one)."""
    snap = df.select("split", VEHICLES.key, *VEHICLES.feature_columns)
    return replace_table(snap, path, partition_by=["split"])


def read_baseline(spark: SparkSession, version: str) -> DataFrame:
    """The features that a version was fitted on: what incoming data is compared with."""
    return spark.read.parquet(f"{version}/baseline").where("split = 'train'")


def train_run(spark: SparkSession, data_dir: str, candidate: bool = False,
              table: str | None = None, params: ForestParams = FOREST) -> tuple[DataFrame, str]:
    """Encode, split, fit, evaluate and store one model; returns (metrics row, version).

    A production run trains on the clean table and replaces the drift
    baseline; a candidate run trains on ``table`` and leaves the baseline.
    Every version also keeps the baseline of its own (see ``read_baseline``).
    The vocabulary is learned on the whole input before the split.
    """
    ensure_checkpoint_dir(spark)
    state = input_state(spark, data_dir)
    paths = _paths(spark, data_dir)
    if table is None:
        source, source_path = clean_table(spark, data_dir)
    else:
        source_path = table
        source = spark.read.parquet(table)
    labelled = FE.split_label(source)
    manifest = manifest_of(labelled)
    data = with_split(labelled)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    model = training.fit_forest(data.where(F.col("split") == "train"), manifest, params)
    scored = training.predict(model, data.select("split", "label", *VEHICLES.feature_columns))
    metrics = training.metrics_record(scored, manifest.size, source_path, candidate,
                                      params.model_name).first().asDict()
    info = {**metrics, "num_trees": params.num_trees, "max_depth": params.max_depth, "seed": params.seed}
    version = training.save_version(model, manifest, paths["models"], info)
    _FITTED[version] = model
    training.write_metrics_json(spark.createDataFrame([metrics], training.METRICS_DDL),
                                f"{version}/metrics")
    write_baseline(data, f"{version}/baseline")
    append_run(spark, data_dir, metrics, params, started, version, state)
    if not candidate:
        write_baseline(data, paths["baseline"])
    out = spark.read.schema(training.METRICS_DDL).json(f"{version}/metrics").select(
        "model", "train_mae", "test_mae", "train_rows", "test_rows", "num_features", "candidate")
    return out, version


def _current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_runs(spark, data_dir).where(
        F.col("version").isNotNull() & (F.col("input_state") == input_state(spark, data_dir)))


def production_run_version(spark: SparkSession, data_dir: str) -> str:
    """The latest production run trained on the current listings, training one if none exists."""
    runs = _current_runs(spark, data_dir).where(~F.col("candidate"))
    row = runs.agg(F.max_by("version", "started_at").alias("v")).first()
    if row["v"] is None:
        _, version = train_run(spark, data_dir)
        return version
    return row["v"]


def current_production_version(spark: SparkSession, data_dir: str) -> str:
    """Latest production run or promoted candidate on the current listings, whichever came last."""
    current = _current_runs(spark, data_dir)
    runs = current.where(~F.col("candidate")).select("version", F.col("started_at").alias("at"))
    promos = (read_promotions(spark, data_dir).where("promote")
              .select(F.col("candidate_version").alias("version"), F.col("decided_at").alias("at"))
              .join(current.select("version"), "version", "left_semi"))
    row = runs.unionByName(promos).agg(F.max_by("version", "at").alias("v")).first()
    return row["v"] if row["v"] is not None else production_run_version(spark, data_dir)


def load_model(spark: SparkSession, version: str, in_memory: bool = True) -> tuple[training.PriceModel, FE.Manifest]:
    """The model and manifest of a version; ``in_memory=False`` always reads the stored files."""
    if in_memory and version in _FITTED:
        return _FITTED[version], training.load_manifest(spark, version)
    model, manifest = training.load_version(spark, version)
    if in_memory:
        _FITTED[version] = model
    return model, manifest


def version_info(spark: SparkSession, version: str) -> dict:
    import json
    return json.loads(spark.read.text(f"{version}/info").first()[0])


# ---- queries -------------------------------------------------------------

def train_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A production training run over the clean listings; returns its metrics row."""
    out, _ = train_run(spark, data_dir)
    return out


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and train error of the forest fitted on the clean train side."""
    info = version_info(spark, production_run_version(spark, data_dir))
    return spark.createDataFrame(
        [(info["num_trees"], info["num_features"], info["train_rows"], info["train_mae"])],
        "num_trees int, num_features int, train_rows bigint, train_mae double")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = load_model(spark, production_run_version(spark, data_dir))
    rows = with_split(listings.clean_frame(spark, data_dir)).withColumnRenamed("price", "label")
    return training.predict(model, rows).select("id", "split", "label", "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model with its manifest as a new version, reload it, and score the test rows twice."""
    version = production_run_version(spark, data_dir)
    model, manifest = load_model(spark, version)
    copy = training.save_version(model, manifest, _paths(spark, data_dir)["models"],
                                 {**version_info(spark, version), "copied_from": version})
    reloaded, _ = load_model(spark, copy, in_memory=False)
    test = with_split(listings.clean_frame(spark, data_dir)).where(F.col("split") == "test")
    feats = test.select("id", *VEHICLES.feature_columns)
    before = training.predict(model, feats).withColumnRenamed("prediction", "prediction_before")
    after = training.predict(reloaded, before)
    return after.select("id", "prediction_before", F.col("prediction").alias("prediction_after"))


def standin_predictions(df: DataFrame) -> DataFrame:
    """Fixed production stand-in, price = 37000 - 600 * car_age, for checks of the evaluation jobs."""
    return df.withColumn("prediction", F.lit(37000.0) - F.lit(600.0) * F.col("car_age"))


def mae_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = standin_predictions(with_split(listings.clean_frame(spark, data_dir)))
    return training.mae_by_split(scored, label="price")


def _standin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = listings.clean_frame(spark, data_dir)
    manifest = manifest_of(clean)
    scored = standin_predictions(with_split(clean)).withColumnRenamed("price", "label")
    return training.metrics_record(scored, manifest.size, table_path(data_dir, "vehicle_listings"), False)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one run record of the stand-in production model and return it."""
    run_id = append_run(spark, data_dir, _standin_metrics(spark, data_dir).first().asDict())
    return (read_runs(spark, data_dir).where(F.col("run_id") == run_id)
            .select("model", "n_estimators", "candidate", "test_size", "random_state", "train_mae",
                    "test_mae", "train_rows", "test_rows", "num_features"))


def metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight-field metrics record as JSON and read it back with its schema."""
    path = f"{_paths(spark, data_dir)['metrics']}/standin"
    training.write_metrics_json(_standin_metrics(spark, data_dir), path)
    return training.read_metrics_json(spark, path)


def holdout_errors(holdout: DataFrame, production: DataFrame | None = None,
                   candidate: DataFrame | None = None) -> DataFrame:
    """n, both mean absolute errors and the strict-improvement decision in one aggregate."""
    err_p = F.abs(F.col("price") - F.col("production_prediction"))
    err_c = F.abs(F.col("price") - F.col("candidate_prediction"))
    return holdout.agg(F.count(F.lit(1)).alias("n"), F.avg(err_p).alias("production_mae"),
                       F.avg(err_c).alias("candidate_mae")) \
        .withColumn("promote", F.coalesce(F.col("candidate_mae") < F.col("production_mae"), F.lit(False)))


def record_promotion(spark: SparkSession, data_dir: str, decision: dict,
                     candidate_version: str | None, production_version: str | None) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(now, candidate_version, production_version, decision["n"],
                                  decision["production_mae"], decision["candidate_mae"],
                                  bool(decision["promote"]))], PROMOTIONS_DDL)
    append_table(row, _paths(spark, data_dir)["promotions"])


def promote_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two stand-in models on the clean test side and log the decision."""
    test = with_split(listings.clean_frame(spark, data_dir)).where(F.col("split") == "test")
    scored = test.select(
        "price", (F.lit(37000.0) - 600 * F.col("car_age")).alias("production_prediction"),
        (F.lit(44600.0) - 600 * F.col("car_age") - F.floor(F.col("odometer") / 20)).alias("candidate_prediction"))
    decision = holdout_errors(scored).first().asDict()
    record_promotion(spark, data_dir, decision, None, None)
    return spark.createDataFrame([decision], "n bigint, production_mae double, candidate_mae double, promote boolean")


def retrain_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retraining table (clean rows plus the 20% sample again) and read it back."""
    clean, _ = clean_table(spark, data_dir)
    table = sampling.retrain_union(clean, sampling.sample_fraction(clean))
    return replace_table(table, _paths(spark, data_dir)["retrain_union"])


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the production drift baseline, partitioned by split, and read it back."""
    df = with_split(listings.clean_frame(spark, data_dir))
    out = write_baseline(df, _paths(spark, data_dir)["baseline"])
    return out.select("split", "id", *VEHICLES.category_columns, "odometer", "car_age")
