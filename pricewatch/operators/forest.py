"""A forest of regression trees that is grown, stored and used as a table.

A deep forest has about as many nodes as its training rows, so no machine holds all of it. Every
tree is grown in parts. While a part of a tree still has more rows than one task should hold, Spark
sums up its rows and splits it. All smaller parts are then finished side by side, one task each.

Features are whole numbers, numeric ones first. A numeric feature is split at ``x <= code``. A category
is split at ``x == code``, one level against all others; code 0 stands for every level without an indicator.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.config import ForestParams
from pricewatch.session import cut_lineage

#: One row per part of a tree. The root is part 1, and what part p is split into are parts 2p and 2p + 1.
#: Nodes stand level by level, and a leaf has the feature -1. So the children of the i-th node that is no leaf,
#: counted from 0, are the nodes 2i + 1 and 2i + 2.
PARTS_DDL = "tree int, part long, feature array<tinyint>, code array<int>, value array<double>"

#: A split must lower the squared error by more than rounding does.
LEAST_GAIN = 1 + 1e-12

#: Different rows whose way through one tree a task follows.
SCORED_ROWS = 2_000_000


#: Chances that a draw of as many rows with replacement takes a row at most 0, 1, 2, ... times.
TAKEN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]).tolist()


def bootstrap(rows: DataFrame, params: ForestParams) -> DataFrame:
    """tree, part 1, weight, label and codes: every tree's own sample of ``rows`` (label, codes).

    Samples depend on the rows and the seed alone. Equal rows are numbered, so each is drawn for itself.
    """
    numbered = rows.groupBy("label", "codes").agg(F.count(F.lit(1)).alias("n")).select(
        "label", "codes", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    keyed = numbered.select("label", "codes", F.xxhash64(F.lit(params.seed), "label", "codes", "copy").alias("key"))
    trees = F.explode(F.sequence(F.lit(0), F.lit(params.num_trees - 1))).alias("tree")
    chance = F.pmod(F.xxhash64("key", "tree"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    drawn = keyed.select("label", "codes", "key", trees).withColumn("chance", chance).where(F.col("chance") >= TAKEN_AT_MOST[0])
    more = sum(((F.col("chance") >= limit).cast("int") for limit in TAKEN_AT_MOST[1:]), F.lit(1))
    return drawn.select("tree", F.lit(1).cast("long").alias("part"), more.alias("weight"), "label", "codes")


def best_splits(rows: DataFrame, numeric: int) -> DataFrame:
    """(tree, part, value, feature, code): the split of each part that lowers the squared error most; -1 if none does."""
    node = ["tree", "part"]
    by_code = (rows.select(*node, "weight", (F.col("weight") * F.col("label")).alias("total"), F.posexplode("codes").alias("feature", "code"))
               .groupBy(*node, "feature", "code").agg(F.sum("weight").alias("w"), F.sum("total").alias("s")))
    whole = Window.partitionBy(*node, "feature")
    up_to = whole.orderBy("code").rowsBetween(Window.unboundedPreceding, 0)
    is_numeric = F.col("feature") < numeric
    sides = by_code.select(*node, "feature", "code", F.sum("w").over(whole).alias("all_w"), F.sum("s").over(whole).alias("all_s"),
                           *(F.when(is_numeric, F.sum(c).over(up_to)).otherwise(F.col(c)).alias(c) for c in ("w", "s")))
    rest_w, rest_s = F.col("all_w") - F.col("w"), F.col("all_s") - F.col("s")
    score = F.when((rest_w > 0) & (is_numeric | (F.col("code") > 0)), F.col("s") * F.col("s") / F.col("w") + rest_s * rest_s / rest_w)
    gains = F.when(score > F.col("all_s") * F.col("all_s") / F.col("all_w") * LEAST_GAIN, F.struct(score, -F.col("feature"), -F.col("code")))
    best = sides.groupBy(*node).agg(F.max_by(F.struct("feature", "code"), gains).alias("best"), F.max(F.when(
        F.col("feature") == 0, F.col("all_s") / F.col("all_w"))).alias("value"))
    return best.select(*node, "value", *(F.coalesce(f"best.{c}", F.lit(-1)).alias(c) for c in ("feature", "code")))


def grow(codes: np.ndarray, weight: np.ndarray, total: np.ndarray, numeric: int, depth: int) -> tuple[np.ndarray, ...]:
    """(feature, code, value) of the nodes of one part, level by level.

    ``codes`` has a line per feature; ``total`` is weight times label. Each feature keeps an order of
    its own, in which a node's rows stand together, sorted by code, so a level takes one pass.
    """
    # On a grid that holds the sum of all totals, every sum is exact, in whatever order it is taken.
    grid = 2.0 ** (51 - np.ceil(np.log2(max(np.abs(total).sum(), 1))))
    both = weight + 1j * (np.rint(total * grid) / grid)
    order = np.argsort(codes, axis=1, kind="stable")
    sizes, levels = np.array([codes.shape[1]]), []
    while True:
        ends = np.cumsum(sizes) - 1
        node = np.repeat(np.arange(len(sizes)), sizes)
        node_ends = np.zeros(len(node), bool)
        node_ends[ends] = True
        before = np.zeros(len(sizes), complex)
        sums = np.cumsum(both.take(order[0])).take(ends)
        before[1:] = sums[:-1]
        whole = sums - before
        value = whole.imag / whole.real
        feature, code = np.full(len(sizes), -1, "int8"), np.zeros(len(sizes), "int32")
        best = whole.imag * value * LEAST_GAIN
        for f in range(len(codes) if len(levels) < depth else 0):
            at = codes[f].take(order[f])
            run_ends = node_ends.copy()
            run_ends[:-1] |= at[1:] != at[:-1]
            runs = np.flatnonzero(run_ends)
            if len(runs) == len(sizes):
                continue
            run_node = node.take(runs)
            lasts = np.flatnonzero(node_ends.take(runs))
            part = np.cumsum(both.take(order[f])).take(runs)
            if f < numeric:
                part -= before.take(run_node)
            else:
                part[1:] -= part[:-1].copy()
            rest = whole.take(run_node) - part
            usable = rest.real > 0
            if f >= numeric:
                usable &= at.take(runs) > 0
            # What is not usable is left out, and with it nodes that have one code only.
            kept = np.flatnonzero(usable)
            if not len(kept):
                continue
            part, rest, run_node = part.take(kept), rest.take(kept), run_node.take(kept)
            score = part.imag * part.imag / part.real + rest.imag * rest.imag / rest.real
            new = np.ones(len(kept), bool)
            new[1:] = run_node[1:] != run_node[:-1]
            first = np.flatnonzero(new)
            nodes, highest = run_node.take(first), np.maximum.reduceat(score, first)
            better = np.flatnonzero(highest > best.take(nodes))
            if not len(better):
                continue
            best[nodes[better]], feature[nodes[better]] = highest[better], f
            # The lowest of equally good codes.
            hits = np.flatnonzero((score == best.take(run_node)) & (feature.take(run_node) == f))
            hit_node = run_node.take(hits)
            new = np.ones(len(hits), bool)
            new[1:] = hit_node[1:] != hit_node[:-1]
            code[hit_node[new]] = at.take(runs.take(kept.take(hits[new])))
        split = feature >= 0
        levels.append((feature, code, value))
        if not split.any():
            return tuple(np.concatenate(x) for x in zip(*levels))
        # Rows of leaves go; the others move to their child, in the order that they have.
        stay = split.take(node)
        node = (np.cumsum(split) - 1).take(node[stay])
        feature, code, sizes = feature[split].astype("int64"), code[split], sizes[split]
        rows, tested = order[0][stay], feature.take(node)
        x, wanted = codes[tested, rows], code.take(node)
        goes_left = np.zeros(codes.shape[1], bool)
        goes_left[rows] = np.where(tested < numeric, x <= wanted, x == wanted)
        starts = np.cumsum(sizes) - sizes
        lefts = np.add.reduceat(goes_left[rows].astype("int64"), starts)
        lefts_before = np.cumsum(lefts) - lefts
        to_left = (starts - lefts_before - 1).take(node)
        to_right = np.arange(len(rows)) + (lefts + lefts_before).take(node)
        moved = np.empty((len(codes), len(rows)), order.dtype)
        for f in range(len(codes)):
            rows = order[f][stay]
            is_left = goes_left.take(rows)
            seen = np.cumsum(is_left)
            moved[f, np.where(is_left, to_left + seen, to_right - seen)] = rows
        order, sizes = moved, np.column_stack([lefts, sizes - lefts]).ravel()


def grow_forest(rows: DataFrame, features: int, numeric: int, params: ForestParams) -> DataFrame:
    """The trees (see ``PARTS_DDL``) fitted on ``rows``: label and codes, an array of ``features`` whole numbers."""
    spark, drawn, tops = rows.sparkSession, bootstrap(rows, params), []
    for depth in range(params.max_depth):
        counts = drawn.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
        large = counts.where(F.col("n") > params.task_rows).select("tree", "part").collect()
        if not large:
            break
        chosen = F.broadcast(spark.createDataFrame(large, "tree int, part long"))
        found = best_splits(drawn.join(chosen, ["tree", "part"]), numeric).collect()
        tops += [(r["tree"], r["part"], [r["feature"]], [r["code"]], [r["value"]]) for r in found]
        splits = spark.createDataFrame([(r["tree"], r["part"], r["feature"], r["code"]) for r in found],
                                       "tree int, part long, feature int, split_code int")
        x = F.get("codes", F.col("feature"))
        goes_left = F.when(F.col("feature") < numeric, x <= F.col("split_code")).otherwise(x == F.col("split_code"))
        child = F.col("part") * 2 + F.when(goes_left, 0).otherwise(1)
        drawn = (drawn.join(F.broadcast(splits), ["tree", "part"], "left").where("feature is null or feature >= 0")
                 .select("tree", F.when(F.col("feature").isNull(), F.col("part")).otherwise(child).alias("part"), "weight", "label", "codes"))
    names = [f"x{i}" for i in range(features)]

    def finish(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        codes = np.ascontiguousarray(part[names].to_numpy("int32").T)
        weight = part["weight"].to_numpy("float64")
        depth = params.max_depth - int(key[1]).bit_length() + 1
        grown = grow(codes, weight, weight * part["label"].to_numpy(), numeric, depth)
        return pd.DataFrame([(*key, *grown)], columns=["tree", "part", "feature", "code", "value"])

    parts = drawn.select("tree", "part", "weight", "label", *(F.get("codes", F.lit(i)).alias(n) for i, n in enumerate(names)))
    return cut_lineage(parts.groupBy("tree", "part").applyInPandas(finish, PARTS_DDL)
                       .unionByName(spark.createDataFrame(tops, PARTS_DDL)))


def whole_tree(parts: pd.DataFrame) -> pd.DataFrame:
    """feature, code, left, right and value of all nodes of one tree, the root first."""
    parts = parts.sort_values("part")
    sizes = parts["value"].map(len).to_numpy()
    starts = np.cumsum(sizes) - sizes
    start = dict(zip(parts["part"], starts))
    tree = pd.DataFrame({c: np.concatenate(parts[c].to_list()) for c in ("feature", "code", "value")})
    left = np.concatenate([np.where(inner, 2 * np.cumsum(inner) - 1 + at, -1)
                           for inner, at in zip(np.split(tree["feature"].to_numpy() >= 0, starts[1:]), starts)])
    right = np.where(left >= 0, left + 1, -1)
    for part, at, size in zip(parts["part"], starts, sizes):
        if size == 1 and left[at] >= 0:
            left[at], right[at] = start[2 * part], start[2 * part + 1]
    return tree.assign(left=left, right=right)


def reached(tree: pd.DataFrame, codes: np.ndarray, numeric: int) -> np.ndarray:
    """The node at which each line of ``codes`` ends."""
    feature, code, left, right = (tree[c].to_numpy() for c in ("feature", "code", "left", "right"))
    node, open_rows = np.zeros(len(codes), "int64"), np.arange(len(codes))
    while len(open_rows):
        open_rows = open_rows[feature[node[open_rows]] >= 0]
        at = node[open_rows]
        x = codes[open_rows, feature[at]]
        node[open_rows] = np.where(np.where(feature[at] < numeric, x <= code[at], x == code[at]), left[at], right[at])
    return node


def score(parts: DataFrame, rows: DataFrame, features: int, numeric: int, trees: int, leaves: bool = False) -> DataFrame:
    """codes and prediction, the mean over the trees, once for each different ``codes`` of ``rows``.

    With ``leaves``, the column of that name has the leaf reached in each tree, numbered from 0 in the order of the nodes.

    Rows travel in blocks and meet one tree in a task, so no task needs the whole forest. A tree that drew no row is left out.
    """
    different = cut_lineage(rows.select("codes").distinct())
    slices = max(1, -(-different.count() // SCORED_ROWS))

    def pack(batches):
        for batch in batches:
            block = np.concatenate(batch["codes"].to_list())
            yield pd.DataFrame({"codes": [block]})

    def visit(key: tuple, blocks: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        out = blocks[["tree", "block", "codes"]].assign(value=None, leaf=None)
        if len(parts) and len(blocks):
            tree = whole_tree(parts)
            value, leaf = tree["value"].to_numpy(), np.cumsum(tree["feature"].to_numpy() < 0) - 1
            ends = [reached(tree, block.reshape(-1, features), numeric) for block in blocks["codes"]]
            out["value"] = [value[e] for e in ends]
            if leaves:
                out["leaf"] = [leaf[e] for e in ends]
        if key[0]:
            out["codes"] = None
        return out

    def average(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("tree")
        codes = found["codes"].iloc[0].reshape(-1, features)
        grown = found["value"].notna()
        out = pd.DataFrame({"codes": list(codes), "prediction": np.mean(found["value"][grown].to_list(), axis=0)})
        if leaves:
            ends = np.full((len(codes), trees), -1, "int32")
            ends[:, found["tree"][grown]] = np.column_stack(found["leaf"][grown].to_list())
            out["leaves"] = list(ends)
        return out

    every_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    blocks = (different.mapInPandas(pack, "codes array<int>").withColumn("block", F.monotonically_increasing_id())
              .select(every_tree, F.pmod(F.xxhash64("block"), F.lit(slices)).alias("slice"), "block", "codes"))
    copies = parts.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    return (blocks.groupBy("tree", "slice").cogroup(copies.groupBy("tree", "slice"))
            .applyInPandas(visit, "tree int, block long, codes array<int>, value array<double>, leaf array<int>")
            .groupBy("block").applyInPandas(average, "codes array<int>, prediction double" + ", leaves array<int>" * leaves))
