"""Ranges, explanations, appraisals and shadow tests keep their laws on given listings."""

import random

import pandas as pd
import pytest

from pricewatch.config import VEHICLES
from pricewatch.operators import explanations
from pricewatch.plans import listings, models

FEATURES = list(VEHICLES.feature_columns)


@pytest.fixture(scope="module")
def production(spark, sf0001):
    return models.production_run_version(spark, sf0001)


def test_moves_along_a_tree(spark):
    # age < 3 ? (fuel ? 40 : 20) : 10, with mean prices 18 and 30 on the way
    nodes = [(0, 0, 18.0, 1, 4, "car_age"), (0, 1, 30.0, 2, 3, "fuel"), (0, 2, 20.0, -1, -1, None),
             (0, 3, 40.0, -1, -1, None), (0, 4, 10.0, -1, -1, None), (1, 0, 7.0, -1, -1, None)]
    frame = spark.createDataFrame(nodes, "tree int, node int, value double, left int, right int, feature string").repartition(3)
    found = {(r.tree, r.leaf): (r.car_age, r.fuel, r.odometer) for r in explanations.leaf_moves(frame).collect()}
    assert found == {(0, 0): (12, -10, 0), (0, 1): (12, 10, 0), (0, 2): (-8, 0, 0), (1, 0): (0, 0, 0)}


def _linked(rows):
    """Vehicles by merging sets, one row after the other."""
    groups = []
    for i, vin in rows:
        keys = {("id", i)} | ({("vin", vin)} if vin else set())
        apart = [g for g in groups if not g & keys]
        groups = [*apart, keys.union(*(g for g in groups if g & keys))]
    return {i: min(x for kind, x in g if kind == "id") for g in groups for kind, i in g if kind == "id"}
