"""Kolmogorov-Smirnov distance, p-value and gate on small samples built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.operators import drift
from pricewatch.operators.features import Manifest


def _frames(spark, a, b, groups=None):
    ref = spark.createDataFrame([(float(x),) for x in a], "x double")
    if groups is None:
        new = spark.createDataFrame([(float(x),) for x in b], "x double")
    else:
        new = spark.createDataFrame([(int(g), float(x)) for g, x in zip(groups, b)], "g int, x double")
    return ref, new


def brute_ks(a, b):
    a, b = np.sort(a), np.sort(b)
    pts = np.concatenate([a, b])
    return np.max(np.abs(np.searchsorted(a, pts, "right") / len(a) - np.searchsorted(b, pts, "right") / len(b)))


@pytest.mark.parametrize("a,b,d", [([1, 2, 3, 4], [3, 4, 5, 6], 0.5), ([1, 1, 2, 2], [1, 2, 2, 2], 0.25)])
def test_known_distances(spark, a, b, d):
    ref, new = _frames(spark, a, b)
    assert drift.ks_numeric(ref, new, ["x"]).first().d == pytest.approx(d)


def test_matches_brute_force_for_any_bucket_count(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 30, 400)
    b = rng.integers(5, 40, 300)
    groups = rng.integers(1, 4, 300)
    ref, new = _frames(spark, a, b, groups)
    for buckets in (1, 3, 16, 64):
        got = {r.g: r.d for r in drift.ks_numeric(ref, new, ["x"], ["g"], n_buckets=buckets).collect()}
        for g in (1, 2, 3):
            assert got[g] == pytest.approx(brute_ks(a, b[groups == g]))


def test_symmetric_and_bounded(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(0, 1, 200), rng.normal(0.3, 1, 150)
    ref, new = _frames(spark, a, b)
    d1 = drift.ks_numeric(ref, new, ["x"]).first().d
    d2 = drift.ks_numeric(new, ref, ["x"]).first().d
    assert d1 == pytest.approx(d2) and 0 <= d1 <= 1


def test_identical_samples_are_not_drifted(spark):
    ref, new = _frames(spark, [1, 2, 3, 3], [1, 2, 3, 3])
    out = drift.ks_numeric(ref, new, ["x"]).withColumn("p", drift.ks_p_value(F.col("d"), F.col("n_ref"), F.col("n_new")))
    r = out.first()
    assert r.d == 0 and r.p == 1.0


def test_empty_side_gives_null(spark):
    ref = spark.createDataFrame([(1.0,)], "x double")
    new = spark.createDataFrame([(1, None)], "g int, x double")
    r = drift.ks_numeric(ref, new, ["x"], ["g"]).first()
    assert r.n_new == 0 and r.d is None


def test_p_value_threshold(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (1.3581,), (2.0,)], "x double")
    p = df.select(drift.ks_p_value(F.col("x"), F.lit(2), F.lit(2)).alias("p")).collect()
    # n = m = 2 gives sqrt(n m / (n + m)) = 1, so x equals d.
    assert p[0].p == 1.0 and p[1].p == 1.0
    assert p[2].p == pytest.approx(0.05, abs=1e-3) and p[3].p < 0.01


def test_indicator_distance_is_share_difference(spark):
    manifest = Manifest((), ("c",), {"c": ("a", "b")})
    ref = spark.createDataFrame([("b",)] * 3 + [("a",)] * 7, "c string")
    new = spark.createDataFrame([("b",)] * 6 + [("a",)] * 4, "c string")
    r = drift.ks_indicators(ref, new, manifest).first()
    assert r.feature == "c_b" and r.d == pytest.approx(0.3)


def test_gate_needs_two_drifted_features(spark):
    one = spark.createDataFrame([(1, "f1", True), (2, "f2", False)], "position int, feature string, drifted boolean")
    two = spark.createDataFrame([(1, "f1", True), (2, "f2", True)], "position int, feature string, drifted boolean")
    assert drift.drift_gate(one).first().retrain is False
    g = drift.drift_gate(two).first()
    assert g.retrain is True and g.drifted_features == ["f1", "f2"]


def test_sketch_distance_is_close(spark):
    rng = np.random.default_rng(11)
    a = rng.integers(0, 300000, 3000).astype(float)
    b = (rng.integers(0, 300000, 2000) * 1.2).astype(float)
    ref = spark.createDataFrame([(float(x),) for x in a], "x double")
    new = spark.createDataFrame([(1, float(x)) for x in b], "g int, x double")
    est = drift.ks_sketch_distance(ref, new, ["x"], ["g"]).first().d_estimate
    assert abs(est - brute_ks(a, b)) <= 0.01


def _baseline_around(baseline, incoming):
    counts, manifest = baseline
    return counts, incoming, manifest


def test_any_number_of_levels(spark):
    rows = spark.range(210_000).select(
        F.when(F.col("id") % 2 == 0, "train").otherwise("test").alias("split"),
        F.col("id").cast("double").alias("x"), F.concat(F.lit("m"), "id").alias("c"))
    counts, manifest = drift.baseline_counts(rows, ["x"], ["c"])
    out = drift.ks_indicators(counts, rows, manifest)
    assert out.count() == 209_999
    # "m0" is the first level. "m2" is one of 105,000 train rows and of 210,000 incoming rows.
    assert out.where("level = 'm2'").first().d == pytest.approx(1 / 105_000 - 1 / 210_000)
