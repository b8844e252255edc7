"""Profiling operators: table summaries and the numbers behind exploratory charts.

Summaries are one aggregate over the table (or over a long, unpivoted form
of it), so the work is spread over all partitions and only per-column
results are small enough to reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.functions.columns import present
from pricewatch.functions.distribution import exact_quantiles, top_k, unpivot_columns

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _names_frame(spark: SparkSession, names: Sequence[str], col: str = "column_name") -> DataFrame:
    """A small frame of schema-derived names, used as the row skeleton of a summary."""
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 f"_order int, {col} string")


def preview(df: DataFrame, order: Sequence[str] = ("id", "scraped_at"), n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``; Spark plans this as a distributed top-n."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, Spark SQL type name and present-value count of each column."""
    fields = df.schema.fields
    counts = [F.count_if(present(F.col(f"`{f.name}`"), f.dataType)).alias(f"c{i}")
              for i, f in enumerate(fields)]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"c{i}").alias("non_null"))
                     for i, f in enumerate(fields)])
    return one.select(F.inline(rows), F.col("_rows").alias("row_count"))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Statistics cover values that are neither null nor NaN. Quartiles use the
    exact distributed quantile, whose memory does not grow with the number of
    distinct values.
    """
    spark = df.sparkSession
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if columns is not None:
        numeric = [f for f in numeric if f.name in set(columns)]
    names = [f.name for f in numeric]
    long = unpivot_columns(df, [], names, value_type="double").where(present(F.col("value"), T.DoubleType()))
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, ["column_name"], "value", QUARTILES).drop("n")
    out = (_names_frame(spark, names).join(basic, "column_name", "left")
           .join(quart, "column_name", "left"))
    return out.select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, distinct count, most frequent value (ties: smallest) and its frequency.

    Values are counted per (column, value) first, map-side combined, so a
    dominant value costs one partial count per partition.
    """
    spark = df.sparkSession
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if columns is not None:
        names = [c for c in names if c in set(columns)]
    long = unpivot_columns(df, [], names).where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"))
    out = _names_frame(spark, names).join(summary, "column_name", "left")
    return out.orderBy("_order").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        "top", F.col("freq").cast("long").alias("freq"))


def missing_percent(df: DataFrame, exclude: Sequence[str] = ("id",)) -> DataFrame:
    """Percentage of null-or-NaN rows per column, ranked highest first (ties by name)."""
    fields = [f for f in df.schema.fields if f.name not in set(exclude)]
    shares = [(F.avg((~present(F.col(f"`{f.name}`"), f.dataType)).cast("double")) * 100).alias(f"m{i}")
              for i, f in enumerate(fields)]
    one = df.agg(*shares)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.coalesce(F.col(f"m{i}"), F.lit(0.0)).alias("missing_percent"))
                     for i, f in enumerate(fields)])
    long = one.select(F.inline(rows))
    # One row per column: the ranking window runs over the schema, not the data.
    w = Window.orderBy(F.col("missing_percent").desc(), F.col("column_name").asc())
    return long.select(F.row_number().over(w).alias("rank"), "column_name", "missing_percent")


def value_counts(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Rows per non-null value of ``column``."""
    name = out or column
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n")))


def top_values(subjects: dict[str, tuple[DataFrame, str]], k: int = 20) -> DataFrame:
    """The k most frequent non-null values of each subject, ties by value.

    ``subjects`` maps a subject name to (frame, column).
    """
    parts = [value_counts(df, c, "value").withColumn("subject", F.lit(s))
             for s, (df, c) in subjects.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    ranked = top_k(counts, ["subject"], [F.col("n").desc(), F.col("value").asc()], k)
    return ranked.select("subject", F.col("rank").cast("int"), "value", "n")


def distinct_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column, through (column, value) pairs."""
    long = unpivot_columns(df, [], columns).where(F.col("value").isNotNull())
    pairs = long.select("column_name", "value").distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return (_names_frame(df.sparkSession, list(columns)).join(counts, "column_name", "left")
            .select("column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")))


def approx_distinct_count(subjects: dict[str, object], frame: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values, one row per subject.

    ``subjects`` maps a subject name to a column expression of ``frame``.
    """
    one = frame.agg(*[F.approx_count_distinct(c, rsd).alias(f"s{i}")
                      for i, c in enumerate(subjects.values())])
    rows = F.array(*[F.struct(F.lit(s).alias("subject"),
                              F.col(f"s{i}").cast("double").alias("distinct_estimate"))
                     for i, s in enumerate(subjects)])
    return one.select(F.inline(rows))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for each ordered pair; null when a column is constant."""
    stats = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            if i == j:
                stats.append(F.when(F.var_pop(x) > 0, F.lit(1.0)).alias(f"r{i}_{j}"))
            else:
                stats.append(F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
                             .alias(f"r{i}_{j}"))
    one = df.agg(*stats)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(f"r{lo}_{hi}").alias("corr")))
    return one.select(F.inline(F.array(*rows)))


def _long_groups(df: DataFrame, group_columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return unpivot_columns(df, keep, group_columns, "group_column", "group_value")


def box_fences(long: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, q1, median, q3 and the 1.5 IQR fences per group.

    ``percentile`` keeps each group's distinct values in its buffer; prices
    of the clean table are whole dollars in a fixed open range, so that
    buffer is bounded whatever the row count.
    """
    q = F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75])
    return (long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))
            .withColumn("_low", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
            .withColumn("_high", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))


def box_stats_long(long: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles and whiskers (furthest values inside the fences) per group."""
    fences = box_fences(long, keys, value)
    v = F.col(value).cast("double")
    whiskers = (long.join(fences.select(*keys, "_low", "_high"), list(keys))
                .groupBy(*keys).agg(
                    F.min(F.when(v >= F.col("_low"), v)).alias("lower_whisker"),
                    F.max(F.when(v <= F.col("_high"), v)).alias("upper_whisker")))
    return fences.join(whiskers, list(keys)).drop("_low", "_high")


def box_stats(df: DataFrame, group_columns: Sequence[str], value: str = "price") -> DataFrame:
    """Box-plot numbers of ``value`` for every value of each group column."""
    long = _long_groups(df, group_columns, [value]).where(F.col("group_value").isNotNull())
    out = box_stats_long(long, ["group_column", "group_value"], value)
    return out.select("group_column", "group_value", "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker")


def box_outliers(df: DataFrame, group_columns: Sequence[str], value: str = "price",
                 key: str = "id") -> DataFrame:
    """Rows outside their group's 1.5 IQR fences, once per group column."""
    long = _long_groups(df, group_columns, [key, value]).where(F.col("group_value").isNotNull())
    fences = box_fences(long, ["group_column", "group_value"], value).select(
        "group_column", "group_value", "_low", "_high")
    v = F.col(value).cast("double")
    return (long.join(fences, ["group_column", "group_value"])
            .where((v < F.col("_low")) | (v > F.col("_high")))
            .select("group_column", "group_value", key, value))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin holds the max.

    The bounds are one aggregate row read by the driver; binning is a
    projection and a grouped count, and the empty bins come from a
    ``range`` of fixed length ``bins``.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    bounds = df.where(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    skeleton = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return skeleton.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    if width == 0:
        bin_expr = F.lit(1)
    else:
        guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
        low_edge = F.lit(lo) + (guess - 1) * F.lit(width)
        high_edge = F.lit(lo) + guess * F.lit(width)
        bin_expr = (F.when((v < low_edge) & (guess > 1), guess - 1)
                    .when((v >= high_edge) & (guess < bins), guess + 1)
                    .otherwise(guess))
    counts = df.where(v.isNotNull()).groupBy(bin_expr.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    return (skeleton.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def grid_counts(df: DataFrame, x: str, y: str, x_width: float, y_width: float,
                label: str | None = None) -> DataFrame:
    """Counts on a grid of (floor(x / x_width), floor(y / y_width)) cells."""
    return (df.groupBy(F.floor(F.col(x) / x_width).cast("long").alias("x_bin"),
                       F.floor(F.col(y) / y_width).cast("long").alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(label or x).alias("x_column"), "x_bin", "y_bin", "n"))


def quartiles_by(df: DataFrame, group: str, value: str = "price") -> DataFrame:
    """Rows and interpolated quartiles of ``value`` per value of ``group``."""
    q = F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75])
    return (df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_quartiles(df: DataFrame, group_columns: Sequence[str], value: str = "price",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group value, from fixed-size quantile sketches.

    The sketch keeps about ``accuracy`` entries per group however large the
    group is; each returned quartile is a value of the group whose rank is
    within n / accuracy of the exact rank.
    """
    long = _long_groups(df, group_columns, [value]).where(F.col("group_value").isNotNull())
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy("group_column", "group_value")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("group_column", "group_value", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
