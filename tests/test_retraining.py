"""Retraining on drift promotes a candidate only if it is better, and profiling and run records add up by hand."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pricewatch.config import VEHICLES
from pricewatch.operators import cleaning, profiling
from pricewatch.plans import listings, models
from pricewatch.sources.tables import read_table


@pytest.fixture
def data_dir(spark, sf0001, tmp_path):
    """A data folder of its own, so that no other test's models count; its incoming cars are older and driven further."""
    read_table(spark, sf0001, "vehicle_listings").write.parquet(str(tmp_path / "vehicle_listings.parquet"))
    moved = {"odometer": F.col("odometer") * 3, "car_age": F.col("car_age") + 10}
    read_table(spark, sf0001, "listing_batches").withColumns(moved).write.parquet(str(tmp_path / "listing_batches.parquet"))
    return str(tmp_path)


def test_schema_profile_counts_present_values(spark):
    rows = spark.createDataFrame([(1, 2.0, "a"), (2, float("nan"), None), (3, None, "")], "id long, miles double, `a.b` string")
    assert [tuple(r) for r in profiling.schema_profile(rows).orderBy("position").collect()] == [
        (1, "id", "bigint", 3, 3), (2, "miles", "double", 1, 3), (3, "a.b", "string", 2, 3)]


def test_columns_missing_above_the_threshold_go(spark):
    rows = spark.createDataFrame([(None, 1.0, "a", None), (None, float("nan"), None, None), (None, None, None, 1),
                                  (None, 4.0, "b", 1), (None, 5.0, "c", None)], "id long, at double, above string, most int")
    # at: 2 of 5 missing, which is the threshold itself; the id always stays.
    assert cleaning.drop_sparse_columns(rows).columns == ["id", "at", "above"]
    assert cleaning.drop_sparse_columns(rows, threshold=0.39).columns == ["id"]


def test_metrics_and_run_record(spark, data_dir):
    clean = models.with_split(listings.clean_frame(spark, data_dir)).toPandas()
    clean["error"] = (clean.price - (37000 - 600 * clean.car_age)).abs()
    mae, size = clean.groupby("split").error.mean(), clean.groupby("split").size()
    levels = sum(clean[c].nunique() - 1 for c in VEHICLES.category_columns) + 2
    found = models.metrics_json(spark, data_dir).first()
    assert (found.train_mae, found.test_mae) == pytest.approx((mae["train"], mae["test"]))
    assert (found.train_rows, found.test_rows, found.num_features, found.candidate) == (size["train"], size["test"], levels, False)
    run = models.run_log(spark, data_dir).first()
    assert (run.n_estimators, run.random_state, run.test_size, run.num_features) == (50, 42, 0.2, levels)
    assert models.read_runs(spark, data_dir).count() == 1
    assert models.run_log(spark, data_dir).count() == 1 and models.read_runs(spark, data_dir).count() == 2


def test_the_fitted_forest_is_described_by_its_run(spark, data_dir):
    found = models.forest_fit(spark, data_dir).first()
    version = models.production_run_version(spark, data_dir)
    info = json.loads(spark.read.text(f"{version}/info").first()[0])
    assert (found.num_trees, found.train_rows, found.train_mae) == (50, info["train_rows"], info["train_mae"])
    scored = models.forest_predict(spark, data_dir).where("split = 'train'")
    assert scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0] == pytest.approx(found.train_mae)
