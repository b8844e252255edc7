"""The forest is the one that its definition gives, however its trees are divided among tasks."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from pricewatch.config import FOREST
from pricewatch.operators import forest

FEATURES, NUMERIC = 4, 2


@pytest.fixture(scope="module")
def rows():
    """Labels that follow a number and one level, with noise; some rows occur twice."""
    rng = np.random.default_rng(5)
    codes = np.column_stack([rng.integers(0, 8, 600), rng.integers(0, 3, 600), rng.integers(0, 5, 600), rng.integers(0, 2, 600)])
    label = (1000 * codes[:, 0] + 3000 * (codes[:, 2] == 2) + rng.integers(0, 400, 600)).astype(float)
    return [(y, x.tolist()) for y, x in zip(label.tolist(), codes)] + [(float(label[0]), codes[0].tolist())] * 5


def _nodes(parts):
    return {tree: forest.whole_tree(own) for tree, own in parts.toPandas().groupby("tree")}


def _values_by_code(trees, codes):
    return {t: tree["value"].to_numpy()[forest.reached(tree, codes, NUMERIC)] for t, tree in trees.items()}


@pytest.mark.parametrize("depth", [3, 30])
def test_trees_do_not_depend_on_what_a_task_holds(spark, rows, depth):
    data = spark.createDataFrame(rows, "label double, codes array<int>")
    whole = replace(FOREST, num_trees=6, max_depth=depth)
    one_task = forest.grow_forest(data, FEATURES, NUMERIC, whole)
    divided = forest.grow_forest(data.repartition(5), FEATURES, NUMERIC, replace(whole, task_rows=60))
    assert one_task.count() == 6 and divided.count() > 30
    codes = np.array([x for _, x in rows])
    first, second = (_values_by_code(_nodes(p), codes) for p in (one_task, divided))
    assert {t: v.tolist() for t, v in first.items()} == {t: v.tolist() for t, v in second.items()}


def test_each_split_lowers_the_squared_error_most():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 4, (FEATURES, 80)).astype("int32")
    weight, label = rng.integers(1, 3, 80).astype(float), rng.integers(0, 50, 80).astype(float)
    feature, code, value = forest.grow(codes, weight, weight * label, NUMERIC, 30)
    left = np.where(feature >= 0, 2 * np.cumsum(feature >= 0) - 1, -1)

    def error(mask):
        return np.sum(weight[mask] * (label[mask] - np.average(label[mask], weights=weight[mask])) ** 2) if mask.any() else 0.0

    def check(node, mask):
        assert value[node] == pytest.approx(np.average(label[mask], weights=weight[mask]))
        options = {(f, c): mask & ((codes[f] <= c) if f < NUMERIC else (codes[f] == c))
                   for f in range(FEATURES) for c in range(int(f >= NUMERIC), 4)}
        errors = {k: error(m) + error(mask & ~m) for k, m in options.items() if m.any() and (mask & ~m).any()}
        if left[node] < 0:
            assert not errors or min(errors.values()) == pytest.approx(error(mask), abs=1e-6)
            return 1
        chosen = options[feature[node], code[node]]
        assert errors[feature[node], code[node]] == pytest.approx(min(errors.values()), abs=1e-6)
        return 1 + check(left[node], chosen) + check(left[node] + 1, mask & ~chosen)

    assert check(0, np.ones(80, bool)) == len(feature)


def test_predictions_are_means_over_the_trees(spark, rows):
    data = spark.createDataFrame(rows, "label double, codes array<int>")
    parts = forest.grow_forest(data, FEATURES, NUMERIC, replace(FOREST, num_trees=6, task_rows=100))
    scored = forest.score(parts, data, FEATURES, NUMERIC, 6, leaves=True).toPandas()
    codes = np.array(scored.codes.to_list())
    assert len(scored) == len(pd.DataFrame([x for _, x in rows]).drop_duplicates())
    trees = _nodes(parts)
    assert scored.prediction.to_numpy() == pytest.approx(np.mean(list(_values_by_code(trees, codes).values()), axis=0))
    ends = np.array(scored.leaves.to_list())
    for t, tree in trees.items():
        leaves = np.flatnonzero(tree["feature"] < 0)
        assert leaves[ends[:, t]].tolist() == forest.reached(tree, codes, NUMERIC).tolist()
