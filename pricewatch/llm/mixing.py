"""Mixing sources to target weights by systematic sampling.

A source's documents stand in a fixed order, largest first. Each adds its
expected number of copies to a running sum that starts at one random offset, and
is emitted once for every whole number that the sum crosses. What the largest
documents put in too much or too little, the smaller ones make up for: their
expected number of copies follows from the words still missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.frames import in_global_order, part_offsets, stored

#: Documents above these shares of their source's target are drawn before the others.
LARGE = (0.1, 0.02)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[int], max_repeats: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size): the source's share of all sizes.

    Sources take ``weights`` in turn, in code-point order with null last. No
    target exceeds ``max_repeats`` times the source's size; what is cut off is
    shared among the others by weight until none exceeds its limit. There is
    one row per source, so the running sums over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double"))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
              # The amount per unit of weight at which the source is full.
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    # If all sources before this one are full, the rest is shared at this level.
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    levelled = ranked.withColumn("level", rest / open_weight)
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(every)
    return (levelled.withColumn("target", F.least(F.col("limit"), F.coalesce(level, F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: list[int], max_repeats: float = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document enters a mix as large as ``docs``, its sources weighted by ``weights``.

    Sizes are words. Over all offsets, the documents of a source are expected
    equally often; the words taken from it miss its target by one of its smaller
    documents at most, if it has enough of them. No document is emitted more
    than ``max_repeats`` times, rounded up. The offset depends on ``seed`` and
    the source's name alone: reruns agree.
    Documents without words are ordered last in their source and copied alike.

    Returns one row per document: id, size, source_size, target (its source's),
    copies, taken (size times copies).
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    order = [F.col("source").asc(), F.col("size").desc(), F.col("id").asc()]
    placed = in_global_order(sized, order, "mix-sizes")
    offsets = part_offsets(placed, ["source"], rows_before=F.count(F.lit(1)))
    targets = stored(source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats),
                     "mix-targets")
    plan = (offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
            .select("part", F.col("o.source").alias("of"), "rows_before", "source_size", "target"))
    rank = F.row_number().over(Window.partitionBy("part", "source").orderBy(F.col("size").desc(), F.col("id")))
    ranked = placed.withColumn("rank", rank).alias("d").join(
        plan.alias("p"), (F.col("d.part") == F.col("p.part")) & F.col("d.source").eqNullSafe(F.col("p.of")))
    group = sum(((F.col("size") <= F.col("target") * share).cast("int") for share in LARGE), F.lit(0))
    ranked = stored(ranked.select("id", "size", "source", "source_size", "target", group.alias("group"),
                                  (F.col("rows_before") + F.col("rank")).alias("place")), "mix-places")

    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 31)) / float(1 << 31)
    rate = F.when(F.col("open_size") > 0, F.least(F.greatest(F.col("missing") / F.col("open_size"), F.lit(0.0)),
                                                  F.lit(float(max_repeats)))).otherwise(0.0)
    copies = (F.floor(rate * F.col("place") + offset) - F.floor(rate * (F.col("place") - 1) + offset)).cast("long")
    # Per source: words still missing, and words of the documents not drawn yet.
    still = targets.select(F.col("source").alias("of"), F.col("target").alias("missing"),
                           F.col("source_size").alias("open_size"))
    drawn = []
    for number in range(len(LARGE) + 1):
        drawn.append(ranked.where(F.col("group") == number).join(still, F.col("source").eqNullSafe(F.col("of")))
                     .withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies")))
        if number < len(LARGE):
            used = drawn[-1].groupBy("source").agg(F.sum("taken").alias("used"), F.sum("size").alias("closed"))
            still = stored(still.join(used, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "of", (F.col("missing") - F.coalesce("used", F.lit(0))).alias("missing"),
                (F.col("open_size") - F.coalesce("closed", F.lit(0))).alias("open_size")), "mix-missing")
    return reduce(DataFrame.unionAll, drawn).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", "taken")
