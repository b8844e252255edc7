"""Label, split, vocabulary and encoding jobs over the clean listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import features as FE
from pricewatch.operators import sampling
from pricewatch.plans import listings
from pricewatch.session import workspace
from pricewatch.sources.sinks import replace_table
from pricewatch.sources.tables import read_table


def stored_levels(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The levels of the clean listings, stored by column for one job."""
    return replace_table(FE.one_hot_fit(listings.clean_frame(spark, data_dir)),
                         f"{workspace(spark, data_dir)}/levels/{job}", ["source_column"])


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.split_label(listings.clean_frame(spark, data_dir))


def one_hot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.one_hot_fit(listings.clean_frame(spark, data_dir))


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_manifest(FE.one_hot_fit(listings.clean_frame(spark, data_dir)))


def one_hot_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming batch rows against the manifest of the clean listings."""
    rows = read_table(spark, data_dir, "listing_batches")
    return FE.encode_rows(rows, stored_levels(spark, data_dir, "batches"), ["listing_id", "batch_id", "arrived_at"])


def encode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean listing with its label, split and active features."""
    clean = sampling.train_test_split(listings.clean_frame(spark, data_dir)).withColumnRenamed("price", "label")
    return FE.encode_rows(clean, stored_levels(spark, data_dir, "listings"), ["id", "label", "split"]).select(
        "id", "label", "split", "odometer", "car_age", "active_features")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.train_test_split(listings.clean_frame(spark, data_dir)).select("id", "split")


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_fraction(listings.clean_frame(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_sizes(sampling.train_test_split(listings.clean_frame(spark, data_dir)))
