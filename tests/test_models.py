"""Laws of the forest jobs and the run-log replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewatch.sources.tables import read_table
from pricewatch.operators import history, sampling
from pricewatch.plans import listings, models


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    metrics, version = models.train_run(spark, sf0001)
    return metrics.first(), version


def test_train_run_beats_the_mean_and_counts_rows(spark, sf0001, trained):
    m, _ = trained
    clean = sampling.train_test_split(listings.clean_frame(spark, sf0001))
    mean_label = clean.where("split = 'train'").agg(F.avg("price")).first()[0]
    baseline = clean.where("split = 'test'").agg(F.avg(F.abs(F.col("price") - mean_label))).first()[0]
    assert m.test_mae < baseline
    assert m.train_rows + m.test_rows == clean.count()
    assert m.candidate is False and m.model == "RandomForestRegressor"


def test_predictions_stay_in_label_range_and_reload_identically(spark, sf0001, trained):
    pred = models.forest_predict(spark, sf0001)
    lo, hi = pred.where("split = 'train'").agg(F.min("label"), F.max("label")).first()
    out = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= out[0] and out[1] <= hi
    rt = models.model_roundtrip(spark, sf0001)
    assert rt.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    assert rt.count() == sampling.train_test_split(listings.clean_frame(spark, sf0001)).where("split='test'").count()


def _runs(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(f"r{i}", t0 + dt.timedelta(days=i), cand, mae, "FINISHED") for i, (cand, mae) in enumerate(rows)]
    return spark.createDataFrame(data, "run_id string, started_at timestamp, candidate boolean, "
                                       "test_mae double, status string")


def test_replay_promotes_only_strictly_better_candidates(spark):
    runs = _runs(spark, [(True, 5.0), (False, 10.0), (True, 9.0), (True, 9.0), (True, 11.0), (True, 8.0)])
    out = {r.run_id: r for r in history.production_history(runs).collect()}
    assert out["r0"].promoted is False and out["r0"].production_after is None
    assert out["r1"].production_after == "r1"
    assert out["r2"].promoted and out["r2"].production_after == "r2"
    assert not out["r3"].promoted and out["r3"].production_after == "r2"
    assert not out["r4"].promoted and out["r4"].production_before == "r2"
    assert out["r5"].promoted and out["r5"].production_before == "r2"


def test_promotion_decisions_against_production_ten(spark):
    df = spark.createDataFrame([(100.0, 90.0, c) for c in (91.0, 90.0, 89.0)],
                               "price double, production_prediction double, candidate_prediction double")
    for cand, expected in ((91.0, True), (90.0, False), (89.0, False)):
        one = df.where(F.col("candidate_prediction") == cand)
        assert models.holdout_errors(one).first().promote is expected


def test_clean_table_and_input_state_follow_the_listings(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "vehicle_listings")
    path = str(tmp_path / "vehicle_listings.parquet")
    raw.where("id % 2 = 0").write.parquet(path)
    before, state = models.retrain_union(spark, str(tmp_path)).count(), models.input_state(spark, str(tmp_path))
    assert models.input_state(spark, str(tmp_path)) == state
    raw.where("id % 2 = 1").write.mode("append").parquet(path)
    assert models.retrain_union(spark, str(tmp_path)).count() > before
    assert models.input_state(spark, str(tmp_path)) != state
