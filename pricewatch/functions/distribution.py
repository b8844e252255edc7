"""Distributed building blocks over value distributions.

A running total over one group's sorted values is a window partitioned only
by the group, which pushes a whole group (possibly a third of the table)
through one task. ``running_totals`` instead splits each group into ordered
value buckets whose boundaries come from ``percentile_approx``, totals each
bucket, turns the few bucket totals into offsets, and runs the window within
(group, bucket). Boundaries only affect load balance; results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.session import cut_lineage

#: A group has this many buckets at least, and more when they would hold more values each.
MIN_BUCKETS, BUCKET_VALUES = 32, 1_000_000


def bucket_count(*points: DataFrame) -> int:
    """Buckets for stored ``points``, so that the values of one bucket fit one task at any size."""
    return max(MIN_BUCKETS, *(-(-p.count() // BUCKET_VALUES) for p in points))


def _fractions(n_buckets: int) -> list[float]:
    return [i / n_buckets for i in range(1, n_buckets)]


def bucket_bounds(points: DataFrame, keys: Sequence[str], value: str,
                  n_buckets: int = MIN_BUCKETS) -> DataFrame:
    """Per group, ascending approximate quantiles of ``value`` used as bucket edges."""
    return points.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), _fractions(n_buckets), max(1000, 10 * n_buckets))
        .alias("_bounds"))


def bucket_of(bounds: Column, value: Column) -> Column:
    """Index of the bucket holding ``value``: the number of edges at or below it."""
    v = value.cast("double")
    return F.coalesce(F.size(F.filter(bounds, lambda b: b <= v)), F.lit(0))


def running_totals(points: DataFrame, keys: Sequence[str], value: str, weight: str,
                   out: str = "cum", n_buckets: int = MIN_BUCKETS) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the same group with value <= this one.

    ``points`` must hold one row per (keys, value), as produced by a grouped
    count, so equal values step together.
    """
    keys = list(keys)
    bounds = bucket_bounds(points, keys, value, n_buckets)
    bucketed = (points.join(bounds, keys, "left")
                .withColumn("_bucket", bucket_of(F.col("_bounds"), F.col(value)))
                .drop("_bounds"))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(weight).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*keys, "_bucket").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bucketed.join(offsets, [*keys, "_bucket"], "left")
            .withColumn(out, F.col("_offset") + F.sum(weight).over(within))
            .drop("_offset", "_bucket"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: dict[str, float], n_buckets: int | None = None) -> DataFrame:
    """Exact quantiles per group, interpolating linearly at position p * (n - 1).

    Memory per task does not depend on the number of distinct values in a
    group, unlike the ``percentile`` aggregate. Nulls must be removed first.
    Returns keys, ``n`` and one double column per entry of ``probs``.
    """
    keys = list(keys)
    # The counts per distinct value feed the bucket edges, the bucket totals
    # and the group sizes; they are stored once so the input is scanned once.
    pts = cut_lineage(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    ranked = running_totals(pts, keys, value, "_c", "_cum", n_buckets or bucket_count(pts))
    n = pts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    with_n = ranked.join(n, keys)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        start = F.col("_cum") - F.col("_c")
        v = F.col(value).cast("double")
        aggs.append(F.max(F.when((start <= lo) & (lo < F.col("_cum")), v)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((start <= hi) & (hi < F.col("_cum")), v)).alias(f"_{name}_hi"))
    picked = with_n.groupBy(*keys, "n").agg(*aggs)
    cols = [*[F.col(k) for k in keys], F.col("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*cols)


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    A first window keeps the local top k within (group, hash spread) so no
    single task ranks a whole large group; the final window ranks at most
    k * spread rows per group. ``order`` must be a total order for
    repeatable results.
    """
    keys = list(keys)
    spread_col = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    local = Window.partitionBy(*keys, spread_col).orderBy(*order)
    shortlist = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*keys).orderBy(*order)
    return shortlist.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def unpivot_columns(df: DataFrame, keep: Sequence[str], columns: Sequence[str],
                    name_col: str = "column_name", value_col: str = "value",
                    value_type: str | None = None) -> DataFrame:
    """Long form (keep..., column_name, value) of the given columns, one row each."""
    vals = [F.col(f"`{c}`") if value_type is None else F.col(f"`{c}`").cast(value_type)
            for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), v.alias(value_col))
                      for c, v in zip(columns, vals)])
    return (df.select(*[F.col(f"`{c}`") for c in keep], F.inline(pairs)))
