"""Repeatable splits and samples keyed by a hash of the row key.

``randomSplit`` and ``sample`` change with partitioning even when seeded, so
both are a threshold on a salted md5 of the key: rows with the same key
always fall on the same side, in any layout and any run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.config import VEHICLES, ListingPreset
from pricewatch.functions.columns import salted_bucket


def split_column(key: str = VEHICLES.key, preset: ListingPreset = VEHICLES):
    """'test' when the salted key hash falls below the test share, else 'train'."""
    return F.when(salted_bucket(preset.split_salt, F.col(key)) < preset.test_share,
                  F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = VEHICLES.key, out: str = "split",
                     preset: ListingPreset = VEHICLES) -> DataFrame:
    """Add the split column; no shuffle, no state."""
    return df.withColumn(out, split_column(key, preset))


def sample_fraction(df: DataFrame, key: str = VEHICLES.key,
                    preset: ListingPreset = VEHICLES) -> DataFrame:
    """Rows whose key hash, under a salt other than the split's, is below the sample share."""
    return df.where(salted_bucket(preset.sample_salt, F.col(key)) < preset.sample_share)


def retrain_union(base: DataFrame, extra: DataFrame) -> DataFrame:
    """Append ``extra`` to ``base`` by column name, keeping duplicates."""
    return base.unionByName(extra.select(*base.columns))


def split_sizes(df: DataFrame, key: str = VEHICLES.key, split: str = "split") -> DataFrame:
    """Rows and distinct keys per split.

    Distinct keys are counted through (split, key) pairs so the count is a
    two-step aggregation instead of one task collecting a split's keys.
    """
    rows = df.groupBy(split).agg(F.count(F.lit(1)).alias("n_rows"))
    ids = df.select(split, key).distinct().groupBy(split).agg(F.count(F.lit(1)).alias("n_ids"))
    return rows.join(ids, split).select(split, "n_rows", "n_ids")
