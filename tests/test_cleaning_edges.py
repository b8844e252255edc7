"""Edge cases of the cleaning and profiling operators on small frames built here."""

from pyspark.sql import functions as F

from pricewatch.operators import cleaning, profiling


def test_price_bounds_are_strict(spark):
    df = spark.createDataFrame([(500,), (501,), (99999,), (100000,), (None,)], "price long")
    assert sorted(r[0] for r in cleaning.filter_price(df).collect()) == [501, 99999]


def test_odometer_bounds_are_strict_and_nan_fails(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (299999.0,), (300000.0,), (None,), (float("nan"),)],
                               "odometer double")
    assert sorted(r[0] for r in cleaning.filter_odometer(df).collect()) == [1.0, 299999.0]


def test_year_bounds_are_inclusive_then_age(spark):
    df = spark.createDataFrame([(1989.0,), (1990.0,), (2024.0,), (2025.0,), (None,)], "year double")
    ages = cleaning.derive_age(cleaning.filter_year(df)).collect()
    assert sorted(r.car_age for r in ages) == [0.0, 34.0]


def test_normalize_strips_unicode_space_and_keeps_null(spark):
    df = spark.createDataFrame([("\t F-150 　",), (None,), ("  \n",), ("Fiat 500 Sport",)], "model string")
    out = [r.model for r in cleaning.normalize_text(df).collect()]
    assert out == ["f-150", None, "", "fiat 500 sport"]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("  ABC dÉ ",), ("x",)], "model string")
    once = cleaning.normalize_text(df)
    twice = cleaning.normalize_text(once)
    assert once.collect() == twice.collect()


def test_collapse_rare_counts_null_as_other(spark):
    rows = [("a",)] * 200 + [("b",)] * 199 + [(None,)] * 250
    df = spark.createDataFrame(rows, "model string")
    counts = {r.model: r.n for r in cleaning.collapse_rare(df).groupBy("model")
              .agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 200, "other": 449}


def test_kept_model_can_end_below_threshold(spark):
    rows = [(i, 400 if i < 50 else 20000, "m1", 1000.0, 2015.0) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, price long, model string, odometer double, year double")
    for c in ("manufacturer", "fuel", "title_status", "transmission", "drive", "type", "paint_color", "state"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    clean = cleaning.clean_listings(df).collect()
    assert len(clean) == 150 and {r.model for r in clean} == {"m1"}
    assert {r.fuel for r in clean} == {"unknown"}


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, "x")], "id long, url string")
    try:
        cleaning.drop_columns(df, ["url", "URL"])
    except ValueError:
        return
    raise AssertionError("an unknown column must be an error")


def test_drop_sparse_keeps_empty_input(spark):
    df = spark.createDataFrame([], "id long, a string")
    assert cleaning.drop_sparse_columns(df).columns == ["id", "a"]


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("b", "b")] is None and out[("a", "a")] == 1.0


def test_box_stats_quartiles_whiskers_and_outlier(spark):
    df = spark.createDataFrame([(i, "g", p) for i, p in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 100])],
                               "id long, grp string, price long")
    s = profiling.box_stats(df, ["grp"]).first()
    assert (s.q1, s.median, s.q3) == (3.25, 5.5, 7.75)
    assert (s.lower_whisker, s.upper_whisker) == (1.0, 9.0)
    out = profiling.box_outliers(df, ["grp"]).collect()
    assert [r.price for r in out] == [100]


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(0,), (5,), (10,)], "price long")
    assert [r.n for r in profiling.histogram(df, "price", 2).orderBy("bin").collect()] == [1, 2]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(7,), (7,)], "price long")
    assert [r.n for r in profiling.histogram(df, "price", 3).orderBy("bin").collect()] == [2, 0, 0]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, 997).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").withColumn("g", F.lit("x"))
    from pricewatch.functions.distribution import exact_quantiles
    for buckets in (1, 4, 32):
        r = exact_quantiles(df, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 0.9}, buckets).first()
        assert np.allclose([r.a, r.b, r.c], np.quantile(vals, [0.25, 0.5, 0.9]))


def test_top_values_break_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    out = profiling.top_values({"s": (df, "v")}, k=2).orderBy("rank").collect()
    assert [(r.value, r.n) for r in out] == [("c", 2), ("a", 1)]
