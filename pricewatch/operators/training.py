"""Random-forest training, evaluation and versioned model storage.

Neither the train table nor the forest has to fit on one machine (see
``operators.forest``). A stored version holds the trees together with
their own feature manifest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.config import FOREST, VEHICLES, ForestParams, ListingPreset
from pricewatch.operators import forest
from pricewatch.operators.features import Manifest, level_indexers


@dataclass(frozen=True)
class PriceModel:
    """A fitted forest with what turns raw feature columns into its codes.

    ``edges`` holds, per numeric feature, the values between which it is told apart.
    """

    manifest: Manifest
    edges: tuple[tuple[float, ...], ...]
    num_trees: int
    trees: DataFrame

    def scored(self, coded: DataFrame, leaves: bool = False) -> DataFrame:
        """codes and prediction, and the leaves if asked for, once for each different ``codes``."""
        numeric = len(self.manifest.numeric)
        return forest.score(self.trees, coded, numeric + len(self.manifest.categories), numeric, self.num_trees, leaves)


def with_codes(df: DataFrame, manifest: Manifest, edges: Sequence[Sequence[float]], output: str = "codes") -> DataFrame:
    """``df`` plus its features as whole numbers, numeric ones first.

    A number becomes the count of edges below it. A level becomes its place in the
    vocabulary; the first level, null and unseen levels have no indicator and become 0.
    """
    coded = df
    for stage in level_indexers(manifest):
        coded = stage.transform(coded)
    numbers = [F.coalesce(sum(((F.col(c).cast("double") > float(e)).cast("int") for e in cuts), F.lit(0)), F.lit(0))
               for c, cuts in zip(manifest.numeric, edges)]
    levels = [F.when(F.col(f"_{c}_idx") < len(manifest.levels[c]), F.col(f"_{c}_idx").cast("int")).otherwise(0)
              for c in manifest.categories]
    return coded.select(*df.columns, F.array(*numbers, *levels).alias(output))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    A small table stored as one file scans as one partition, and scoring it
    with a deep forest would then run on one core. A table that already has
    enough partitions, as any large one does, is returned unchanged, so it
    pays no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def fit_forest(train: DataFrame, manifest: Manifest, params: ForestParams = FOREST,
               label: str = "label") -> PriceModel:
    """Fit the forest on ``train`` (label plus raw feature columns).

    Bootstrap trees with squared-error splits over all features. The same rows give the same forest on any cluster.
    """
    data = train.select(F.col(label).cast("double").alias("label"), *manifest.categories,
                        *[F.col(c).cast("double").alias(c) for c in manifest.numeric])
    steps = [i / params.max_bins for i in range(1, params.max_bins)]
    found = data.agg(F.count("label").alias("n"), *(F.percentile_approx(c, steps, 100_000).alias(c) for c in manifest.numeric)).first()
    if not found["n"]:
        raise ValueError("there are no labelled rows to train on")
    edges = tuple(tuple(sorted(set(found[c] or ()))) for c in manifest.numeric)
    coded = with_codes(data.where("label is not null"), manifest, edges).select("label", "codes")
    numeric = len(manifest.numeric)
    trees = forest.grow_forest(coded, numeric + len(manifest.categories), numeric, params)
    return PriceModel(manifest, edges, params.num_trees, trees)


def predict(model: PriceModel, df: DataFrame) -> DataFrame:
    """``df`` plus a ``prediction`` column; rows missing a numeric feature get null."""
    coded = with_codes(df, model.manifest, model.edges, "_codes")
    prices = model.scored(coded.select(F.col("_codes").alias("codes"))).withColumnsRenamed({"codes": "_codes", "prediction": "_price"})
    feats = [F.col(c) for c in VEHICLES.numeric_features if c in df.columns]
    missing = F.lit(False)
    for c in feats:
        missing = missing | c.isNull() | F.isnan(c)
    return coded.join(prices, "_codes", "left").select(
        *df.columns, F.when(missing, F.lit(None).cast("double")).otherwise(F.col("_price")).alias("prediction"))


def mae_by_split(df: DataFrame, label: str = "label", prediction: str = "prediction",
                 split: str = "split") -> DataFrame:
    """Rows and mean absolute error per split, in one aggregate."""
    err = F.abs(F.col(label).cast("double") - F.col(prediction).cast("double"))
    return df.groupBy(split).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"))


def metrics_record(scored: DataFrame, num_features: int, training_data_path: str,
                   candidate: bool, model_name: str = FOREST.model_name) -> DataFrame:
    """The eight-field metrics record of a run, as a one-row frame."""
    err = F.abs(F.col("label").cast("double") - F.col("prediction"))
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    return scored.agg(
        F.avg(F.when(is_train, err)).alias("train_mae"), F.avg(F.when(is_test, err)).alias("test_mae"),
        F.count_if(is_train).alias("train_rows"), F.count_if(is_test).alias("test_rows"),
    ).select(F.lit(model_name).alias("model"), "train_mae", "test_mae",
             F.col("train_rows").cast("long"), F.col("test_rows").cast("long"),
             F.lit(num_features).cast("long").alias("num_features"),
             F.lit(training_data_path).alias("training_data_path"),
             F.lit(candidate).alias("candidate"))


METRICS_DDL = ("model string, train_mae double, test_mae double, train_rows bigint, "
               "test_rows bigint, num_features bigint, training_data_path string, candidate boolean")


def write_metrics_json(metrics: DataFrame, path: str) -> None:
    """Write the one-row metrics record as JSON, replacing an earlier record."""
    metrics.coalesce(1).write.mode("overwrite").json(path)


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics record with its declared schema; a missing record is an error."""
    return spark.read.schema(METRICS_DDL).json(path)


def save_version(model: PriceModel, manifest: Manifest, folder: str, info: dict) -> str:
    """Store trees, manifest and run info together under a new version folder."""
    version = f"{folder}/{uuid.uuid4().hex}"
    spark = SparkSession.getActiveSession()
    model.trees.write.parquet(f"{version}/forest")
    (spark.createDataFrame([(model.num_trees, [list(e) for e in model.edges])], "num_trees int, edges array<array<double>>")
     .coalesce(1).write.parquet(f"{version}/encoding"))
    manifest.to_frame(spark).coalesce(1).write.parquet(f"{version}/manifest")
    levels = [(c, i + 1, lv) for c in manifest.categories for i, lv in enumerate(manifest.levels[c])]
    (spark.createDataFrame(levels, "source_column string, level_rank int, level string")
     .coalesce(1).write.parquet(f"{version}/levels"))
    (spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "info string")
     .coalesce(1).write.text(f"{version}/info"))
    return version


def load_manifest(spark: SparkSession, version: str, preset: ListingPreset = VEHICLES) -> Manifest:
    """The feature manifest stored with a version."""
    levels = spark.read.parquet(f"{version}/levels")
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in preset.category_columns}
    for r in levels.collect():
        by_col.setdefault(r["source_column"], []).append((r["level_rank"], r["level"]))
    return Manifest(preset.numeric_features, preset.category_columns,
                    {c: tuple(lv for _, lv in sorted(v)) for c, v in by_col.items()})


def load_version(spark: SparkSession, version: str,
                 preset: ListingPreset = VEHICLES) -> tuple[PriceModel, Manifest]:
    """Reload a stored model and its manifest."""
    manifest, encoding = load_manifest(spark, version, preset), spark.read.parquet(f"{version}/encoding").first()
    trees = spark.read.schema(forest.PARTS_DDL).parquet(f"{version}/forest")
    return PriceModel(manifest, tuple(map(tuple, encoding["edges"])), encoding["num_trees"], trees), manifest
