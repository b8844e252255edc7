"""Drift detection: a distributed two-sample Kolmogorov-Smirnov test.

Numeric features: the distance d = sup |F_ref(x) - F_new(x)| is exact. Both
sides are first reduced to counts per distinct value. The reference CDF is
read off at each incoming value by one window over (feature, value bucket)
that carries both sides, with per-bucket offsets; the incoming CDF is a
running total within (group, feature, bucket). Between two consecutive
incoming values the incoming CDF is flat and the reference CDF is monotone,
so the supremum is reached at an incoming value x, either at x itself or
just before it:

    d = max over x of max(|Fr(x) - Fn(x)|, |Fr(x-) - Fn(x-)|)

Nothing is replicated per incoming group and no window holds a whole
feature. Category indicators are 0/1, so their distance is the difference
of the level's shares.

The p-value uses the limiting Kolmogorov distribution (series of 100 terms),
as a JVM-side higher-order expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.functions.distribution import bucket_bounds, bucket_count, bucket_of, unpivot_columns
from pricewatch.operators.features import Manifest, ManifestTable, feature_manifest, ranked_levels
from pricewatch.session import cut_lineage

ALPHA = 0.05
MIN_DRIFTED = 2


def comparable_columns(baseline: T.StructType, incoming: T.StructType,
                       exclude: Sequence[str] = ("id", "listing_id")) -> list[str]:
    """Columns in both schemas and numeric or boolean in both, in baseline order."""
    def usable(t: T.DataType) -> bool:
        return isinstance(t, (T.NumericType, T.BooleanType))
    other = {f.name: f.dataType for f in incoming.fields}
    return [f.name for f in baseline.fields
            if f.name not in set(exclude) and f.name in other
            and usable(f.dataType) and usable(other[f.name])]


def shift_columns(df: DataFrame, shifts: dict[str, tuple[float, float]]) -> DataFrame:
    """column = column * scale + offset for each entry of ``shifts``; a what-if copy."""
    return df.withColumns({c: F.col(c) * F.lit(s) + F.lit(o) for c, (s, o) in shifts.items()})


def _long_values(df: DataFrame, features: Sequence[str], groups: Sequence[str]) -> DataFrame:
    long = unpivot_columns(df, list(groups), list(features), "feature", "value", "double")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _value_counts(reference: DataFrame, features: Sequence[str]) -> DataFrame:
    return cut_lineage(_long_values(reference, features, []).groupBy("feature", "value")
                       .agg(F.count(F.lit(1)).alias("c_ref")))


def _level_counts(df: DataFrame, cats: Sequence[str], groups: Sequence[str]) -> DataFrame:
    # Null levels are counted too: summed over one column they give the
    # side's row count, so no separate count scans the input again.
    return cut_lineage(unpivot_columns(df, list(groups), list(cats), "source_column", "level")
                       .groupBy(*groups, "source_column", "level").agg(F.count(F.lit(1)).alias("c")))


@dataclass(frozen=True)
class ReferenceCounts:
    """A reference side reduced and stored once: counts per numeric value and per level.

    Testing many incoming tables (or every micro-batch of a stream) against one
    baseline then reads these counts instead of reducing the baseline again.
    """

    values: DataFrame
    levels: DataFrame


def reference_counts(reference: DataFrame, manifest: Manifest | ManifestTable) -> ReferenceCounts:
    return ReferenceCounts(_value_counts(reference, manifest.numeric),
                           _level_counts(reference, manifest.categories, []))


def baseline_counts(rows: DataFrame, numeric: Sequence[str],
                    categories: Sequence[str]) -> tuple[ReferenceCounts, ManifestTable]:
    """The train side of ``rows`` (with a ``split`` column) as counts, and the features of all of them.

    One pass over ``rows`` counts every value and level per split. The train
    counts are the reference side; the levels of both splits are the vocabulary.
    """
    none = F.lit(None)
    cells = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"),
                               none.cast("string").alias("level")) for c in numeric),
                    *(F.struct(F.lit(c).alias("name"), none.cast("double").alias("value"),
                               F.col(c).alias("level")) for c in categories))
    counts = cut_lineage(rows.select("split", F.inline(cells)).groupBy("split", "name", "value", "level")
                         .agg(F.count(F.lit(1)).alias("c")))
    train = counts.where(F.col("split") == "train")
    values = (train.where(F.col("name").isin(*numeric) & F.col("value").isNotNull() & ~F.isnan("value"))
              .select(F.col("name").alias("feature"), "value", F.col("c").alias("c_ref")))
    of_category = F.col("name").isin(*categories)
    levels = train.where(of_category).select(F.col("name").alias("source_column"), "level", "c")
    vocabulary = (counts.where(of_category & F.col("level").isNotNull())
                  .select(F.col("name").alias("source_column"), "level").distinct())
    features = feature_manifest(ranked_levels(vocabulary), numeric, categories)
    return ReferenceCounts(values, levels), ManifestTable(tuple(numeric), tuple(categories), features)


def ks_numeric(reference: DataFrame | ReferenceCounts, incoming: DataFrame, features: Sequence[str],
               groups: Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """Exact KS distance per (groups..., feature) of ``incoming`` against ``reference``.

    Returns groups..., feature, n_ref, n_new, d. Nulls and NaN are left out;
    an empty side gives a null d. Every group of ``incoming`` gets a row per
    feature, even when all its values are null.
    """
    groups = list(groups)
    # Each side is reduced to counts per distinct value once; every later step
    # reads the stored counts, so the inputs are scanned once each. The
    # incoming counts keep one null-value row per (group, feature), which
    # lists every incoming group without another scan.
    ref_pts = (reference.values.where(F.col("feature").isin(*features))
               if isinstance(reference, ReferenceCounts) else _value_counts(reference, features))
    new_long = unpivot_columns(incoming, groups, features, "feature", "value", "double")
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    new_all = cut_lineage(new_long.groupBy(*groups, "feature", F.when(usable, F.col("value")).alias("value"))
                          .agg(F.count(F.lit(1)).alias("c_new")))
    new_pts = new_all.where(F.col("value").isNotNull())

    n_buckets = n_buckets or bucket_count(ref_pts, new_pts)
    all_values = ref_pts.select("feature", "value").unionByName(new_pts.select("feature", "value"))
    bounds = bucket_bounds(all_values, ["feature"], "value", n_buckets)
    ref_b = (ref_pts.join(bounds, "feature", "left")
             .withColumn("bucket", bucket_of(F.col("_bounds"), F.col("value"))).drop("_bounds"))
    new_b = (new_pts.join(bounds, "feature", "left")
             .withColumn("bucket", bucket_of(F.col("_bounds"), F.col("value"))).drop("_bounds"))

    # Offsets: totals of all earlier buckets, per feature (reference) and per group.
    # The reference offset is needed for every bucket index, also for buckets
    # holding only incoming values, so it is laid out densely (n_buckets + 1
    # entries per feature).
    ref_tot = ref_b.groupBy("feature", "bucket").agg(F.sum("c_ref").alias("t"))
    dense = (bounds.select("feature", F.explode(F.sequence(F.lit(0), F.lit(n_buckets))).alias("bucket"))
             .join(ref_tot, ["feature", "bucket"], "left"))
    w_ref = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ref_off = dense.select("feature", "bucket", F.coalesce(F.sum("t").over(w_ref), F.lit(0)).alias("ref_off"))
    new_tot = new_b.groupBy(*groups, "feature", "bucket").agg(F.sum("c_new").alias("t"))
    w_new = Window.partitionBy(*groups, "feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    new_off = new_tot.select(*groups, "feature", "bucket",
                             F.coalesce(F.sum("t").over(w_new), F.lit(0)).alias("new_off"))

    # One frame with both sides; reference rows sort before incoming rows at a tie.
    side_new = F.lit(1)
    union = (ref_b.select(*[F.lit(None).alias(g) for g in groups], "feature", "bucket", "value",
                          "c_ref", F.lit(0).cast("long").alias("c_new"), F.lit(0).alias("side"))
             .unionByName(new_b.select(*groups, "feature", "bucket", "value",
                                       F.lit(0).cast("long").alias("c_ref"), "c_new", side_new.alias("side"))))
    upto = Window.partitionBy("feature", "bucket").orderBy("value", "side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_value = Window.partitionBy("feature", "bucket", "value")
    new_upto = Window.partitionBy("feature", "bucket", *groups).orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_new = (union
              .withColumn("ref_le", F.sum("c_ref").over(upto))
              .withColumn("ref_at", F.sum("c_ref").over(same_value))
              .withColumn("new_le", F.sum("c_new").over(new_upto))
              .where(F.col("side") == 1)
              .join(ref_off, ["feature", "bucket"], "left")
              .join(new_off, [*groups, "feature", "bucket"], "left"))

    n_ref = ref_pts.groupBy("feature").agg(F.sum("c_ref").alias("n_ref"))
    n_new = new_pts.groupBy(*groups, "feature").agg(F.sum("c_new").alias("n_new"))
    ref_le = F.coalesce(F.col("ref_off"), F.lit(0)) + F.col("ref_le")
    new_le = F.col("new_off") + F.col("new_le")
    nr, nn = F.col("n_ref").cast("double"), F.col("n_new").cast("double")
    gap = F.greatest(F.abs(ref_le / nr - new_le / nn),
                     F.abs((ref_le - F.col("ref_at")) / nr - (new_le - F.col("c_new")) / nn))
    d = (at_new.join(n_ref, "feature", "left").join(n_new, [*groups, "feature"])
         .groupBy(*groups, "feature").agg(F.max(F.when(F.col("n_ref") > 0, gap)).alias("d")))

    skeleton = (new_all.select(*groups).distinct() if groups
                else incoming.sparkSession.range(1).select())
    skeleton = skeleton.select(*groups, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    return (skeleton.join(n_ref, "feature", "left").join(n_new, [*groups, "feature"], "left")
            .join(d, [*groups, "feature"], "left")
            .select(*groups, "feature", F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), "d"))


def ks_indicators(reference: DataFrame | ReferenceCounts, incoming: DataFrame,
                  manifest: Manifest | ManifestTable, groups: Sequence[str] = ()) -> DataFrame:
    """Distance of every indicator feature: |share_ref - share_new| of its level.

    Counts per (column, level) are combined map-side; each side's n is its
    row count. Levels absent on a side count 0; an empty side gives null.
    """
    groups = list(groups)
    cats = list(manifest.categories)

    ref_all = (reference.levels.where(F.col("source_column").isin(*cats))
               if isinstance(reference, ReferenceCounts) else _level_counts(reference, cats, []))
    new_all = _level_counts(incoming, cats, groups)
    ref_c = ref_all.where(F.col("level").isNotNull()).withColumnRenamed("c", "c_ref")
    new_c = new_all.where(F.col("level").isNotNull()).withColumnRenamed("c", "c_new")
    # Null levels are counted too, so the counts of any column add up to the rows of a side.
    n_ref = ref_all.groupBy("source_column").agg(F.sum("c").alias("n_ref"))
    n_new = new_all.groupBy(*groups, "source_column").agg(F.sum("c").alias("n_new"))
    features = (manifest.indicators(incoming.sparkSession)
                .join(n_new, "source_column", "inner" if groups else "left")
                .join(n_ref, "source_column", "left").na.fill(0, ["n_new", "n_ref"]))
    out = (features.join(ref_c, ["source_column", "level"], "left")
           .join(new_c, [*groups, "source_column", "level"], "left"))
    share_ref = F.try_divide(F.coalesce("c_ref", F.lit(0)).cast("double"), F.col("n_ref"))
    share_new = F.try_divide(F.coalesce("c_new", F.lit(0)).cast("double"), F.col("n_new"))
    return out.select(*groups, "position", "feature", "source_column", "level",
                      F.col("n_ref").cast("long").alias("n_ref"), F.col("n_new").cast("long").alias("n_new"),
                      share_ref.alias("share_ref"), share_new.alias("share_new"),
                      F.abs(share_ref - share_new).alias("d"))


def ks_p_value(d: Column, n_ref: Column, n_new: Column) -> Column:
    """Asymptotic two-sided p-value: 2 * sum_k (-1)^(k-1) exp(-2 k^2 x^2), clamped to [0, 1].

    x = d * sqrt(n * m / (n + m)); below x = 0.2 the truncated series is
    unreliable and the p-value is 1.
    """
    n, m = n_ref.cast("double"), n_new.cast("double")
    x = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * x * x))
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(d.isNull() | (n <= 0) | (m <= 0), F.lit(None).cast("double")) \
        .when(x < 0.2, F.lit(1.0)).otherwise(p)


def drift_table(reference: DataFrame | ReferenceCounts, incoming: DataFrame,
                manifest: Manifest | ManifestTable, groups: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    """Per (groups..., feature): source_column, n_ref, n_new, d, p_value, drifted, position."""
    groups = list(groups)
    # Numeric features come first in the manifest.
    position = F.array_position(F.array(*map(F.lit, manifest.numeric)), F.col("feature")).cast("int")
    numeric = (ks_numeric(reference, incoming, manifest.numeric, groups)
               .select(*groups, position.alias("position"), "feature",
                       F.col("feature").alias("source_column"), "n_ref", "n_new", "d"))
    indicators = ks_indicators(reference, incoming, manifest, groups).select(
        *groups, "position", "feature", "source_column", "n_ref", "n_new", "d")
    p = ks_p_value(F.col("d"), F.col("n_ref"), F.col("n_new"))
    return (numeric.unionByName(indicators)
            .withColumn("p_value", p)
            .withColumn("drifted", F.coalesce(F.col("p_value") < alpha, F.lit(False))))


def drift_gate(results: DataFrame, groups: Sequence[str] = (), min_drifted: int = MIN_DRIFTED) -> DataFrame:
    """n_features, n_drifted, retrain and the drifted feature names by manifest position."""
    groups = list(groups)
    drifted_sorted = F.transform(
        F.array_sort(F.collect_list(F.when(F.col("drifted"), F.struct("position", "feature")))),
        lambda s: s["feature"])
    aggs = [F.count(F.lit(1)).alias("n_features"),
            F.count_if("drifted").alias("n_drifted"),
            drifted_sorted.alias("drifted_features")]
    out = results.groupBy(*groups).agg(*aggs) if groups else results.agg(*aggs)
    return out.select(*groups, F.col("n_features").cast("long"), F.col("n_drifted").cast("long"),
                      (F.col("n_drifted") >= min_drifted).alias("retrain"), "drifted_features")


def category_drift_summary(results: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per (groups..., category column): levels tested, levels drifted, largest d and its feature."""
    ind = results.where(F.col("source_column") != F.col("feature"))
    return ind.groupBy(*groups, "source_column").agg(
        F.count(F.lit(1)).alias("n_levels"), F.count_if("drifted").alias("n_drifted"),
        F.max("d").alias("max_d"),
        F.max_by("feature", F.struct(F.col("d"), (-F.col("position")).alias("p"))).alias("max_feature"))


def ks_sketch_distance(reference: DataFrame, incoming: DataFrame, features: Sequence[str],
                       groups: Sequence[str], points: int = 200, accuracy: int = 100000) -> DataFrame:
    """KS distance from fixed-size quantile sketches of each side.

    Each side is summarised by ``points + 1`` quantiles (``percentile_approx``,
    rank error 1 / ``accuracy``). A sketch bounds the CDF at any x between the
    probabilities of its neighbouring quantiles, so the midpoint estimate is
    within 1 / (2 * points) + 1 / accuracy per side, and the distance within
    twice that: about 0.005 with the defaults. The sketches are tiny, so the
    estimate needs no shuffle of the values themselves.
    """
    groups = list(groups)
    probs = [i / points for i in range(points + 1)]
    sketch = F.percentile_approx(F.col("value"), probs, accuracy)
    ref = (_long_values(reference, features, []).groupBy("feature")
           .agg(F.count(F.lit(1)).alias("n_ref"), sketch.alias("q_ref")))
    new = (_long_values(incoming, features, groups).groupBy(*groups, "feature")
           .agg(F.count(F.lit(1)).alias("n_new"), sketch.alias("q_new")))
    step = 1.0 / points

    def cdf(q: Column, x: Column) -> Column:
        k = F.size(F.filter(q, lambda v: v <= x))
        return (F.when(k == 0, F.lit(0.0)).when(k >= points + 1, F.lit(1.0))
                .otherwise((k.cast("double") - 0.5) * F.lit(step)))

    est = F.array_max(F.transform(F.concat("q_ref", "q_new"),
                                  lambda x: F.abs(cdf(F.col("q_ref"), x) - cdf(F.col("q_new"), x))))
    skeleton = incoming.select(*groups).distinct().select(
        *groups, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    return (skeleton.join(ref, "feature", "left").join(new, [*groups, "feature"], "left")
            .select(*groups, "feature", F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
                    F.least(F.greatest(est, F.lit(0.0)), F.lit(1.0)).alias("d_estimate")))
