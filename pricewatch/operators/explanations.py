"""Why the price forest predicts what it predicts, feature by feature.

On the way from a tree's root to a leaf, every split moves the mean price of the
training rows that remain; the move is owed to the feature that the split tests. These moves
are summed once for every leaf. Explaining rows is then a join with the leaves that they reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.config import VEHICLES, ListingPreset
from pricewatch.operators.forest import whole_tree
from pricewatch.operators.training import PriceModel, with_codes
from pricewatch.session import cut_lineage


def forest_nodes(model: PriceModel) -> DataFrame:
    """The nodes of a forest: tree, node, value, left, right and the raw feature that the node tests.

    Nodes are numbered from the root; a leaf has the children -1 and no feature.
    """
    names = np.array([*model.manifest.numeric, *model.manifest.categories, None], dtype=object)

    def unfold(parts: pd.DataFrame) -> pd.DataFrame:
        tree = whole_tree(parts)
        return tree.assign(tree=parts["tree"].iloc[0], node=np.arange(len(tree)), feature=names[tree["feature"]])[
            ["tree", "node", "value", "left", "right", "feature"]]

    return model.trees.groupBy("tree").applyInPandas(unfold, "tree int, node int, value double, left int, right int, feature string")


def leaf_moves(nodes: DataFrame, preset: ListingPreset = VEHICLES) -> DataFrame:
    """(tree, leaf, a column per feature): what each feature adds on the way to a leaf.

    Leaves are numbered in the order of the nodes, as scoring numbers them. A task holds
    one tree, as in scoring.
    """
    names = list(preset.feature_columns)

    def walk(tree: pd.DataFrame) -> pd.DataFrame:
        tree = tree.sort_values("node", ignore_index=True)
        value, left, right = (tree[c].to_numpy() for c in ("value", "left", "right"))
        tested = pd.Index(names).get_indexer(tree["feature"])
        moves = np.zeros((len(tree), len(names)))
        level = np.array([0])
        while True:
            level = level[left[level] >= 0]
            if not len(level):
                break
            for child in (left[level], right[level]):
                moves[child] = moves[level]
                moves[child, tested[level]] += value[child] - value[level]
            level = np.concatenate([left[level], right[level]])
        leaves = np.flatnonzero(left < 0)
        out = pd.DataFrame(moves[leaves], columns=names)
        out.insert(0, "leaf", np.arange(len(leaves), dtype="int32"))
        out.insert(0, "tree", tree["tree"].iloc[0])
        return out

    return nodes.groupBy("tree").applyInPandas(walk, "tree int, leaf int, " + ", ".join(f"`{c}` double" for c in names))


def explain(rows: DataFrame, model: PriceModel, preset: ListingPreset = VEHICLES) -> DataFrame:
    """``rows`` with ``base``, what each feature adds to it, and ``prediction``; the raw features are replaced.

    ``base`` is the mean price that the trees start from. Rows with equal features
    are explained once, so their explanations are equal.
    """
    names = list(preset.feature_columns)
    others = [c for c in rows.columns if c not in names]
    rows = cut_lineage(rows)
    distinct = cut_lineage(with_codes(rows.select(names).distinct(), model.manifest, model.edges)
                           .withColumn("_row", F.monotonically_increasing_id()))
    nodes = forest_nodes(model)
    reached = distinct.select("_row", "codes").join(model.scored(distinct, leaves=True), "codes").select(
        "_row", "prediction", F.posexplode("leaves").alias("tree", "leaf"))
    base = nodes.where("node = 0").agg(F.avg("value")).first()[0]
    moves = (reached.join(leaf_moves(nodes, preset), ["tree", "leaf"])
             .groupBy("_row").agg(F.first("prediction").alias("prediction"), *(F.avg(c).alias(f"_{c}") for c in names)))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"d.{c}")) for c in names]
    explained = distinct.join(moves, "_row").alias("d")
    return rows.alias("r").join(explained, same).select(
        *(f"r.{c}" for c in others), F.lit(base).alias("base"), *(F.col(f"d._{c}").alias(c) for c in names), "d.prediction")
