"""Cleaning and profiling jobs over a folder of listing tables.

Each public function takes (spark, data_dir) and returns a DataFrame; jobs
that store a table write it below the data set's workspace in the shared
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.config import VEHICLES
from pricewatch.functions.columns import normalized_text
from pricewatch.operators import cleaning, profiling
from pricewatch.session import workspace
from pricewatch.sources.sinks import replace_table
from pricewatch.sources.tables import read_table, table_path

BOX_GROUPS = ("paint_color", "manufacturer", "fuel", "transmission", "type")


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_listings")


def table_of_listings(data_dir: str) -> str:
    return table_path(data_dir, "vehicle_listings")


def profiled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings without link, text, identifier and position columns."""
    return cleaning.drop_columns(raw_listings(spark, data_dir), VEHICLES.link_columns)


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean modelling table, computed lazily from the raw listings."""
    return cleaning.clean_listings(raw_listings(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning job: write the clean table (replacing earlier output) and read it back."""
    path = f"{workspace(spark, data_dir)}/clean_listings"
    return replace_table(clean_frame(spark, data_dir), path)


def _key_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select("id", "scraped_at", *columns)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _key_columns(raw_listings(spark, data_dir), *VEHICLES.category_columns)
    return cleaning.fill_unknown(df, VEHICLES.category_columns)


def collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.normalize_text(_key_columns(raw_listings(spark, data_dir), "model"))
    return cleaning.collapse_rare(df).select("id", "scraped_at", "model")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(_key_columns(raw_listings(spark, data_dir), "model"))


def filter_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_price(_key_columns(raw_listings(spark, data_dir), "price"))


def filter_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_odometer(_key_columns(raw_listings(spark, data_dir), "odometer"))


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_year(_key_columns(raw_listings(spark, data_dir), "year"))


def derive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.derive_age(_key_columns(raw_listings(spark, data_dir), "year"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiled_listings(spark, data_dir)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_sparse_columns(profiled_listings(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview(profiled_listings(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.schema_profile(raw_listings(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(profiled_listings(spark, data_dir), ["price", "year", "odometer"])


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_categorical(profiled_listings(spark, data_dir))


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_percent(profiled_listings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_listings(spark, data_dir).select(normalized_text(F.col("model")).alias("model"))
    return profiling.value_counts(raw, "model")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_listings(spark, data_dir)
    collapsed = cleaning.collapse_rare(cleaning.normalize_text(raw.select("model")))
    filtered = cleaning.filter_year(cleaning.filter_odometer(cleaning.filter_price(
        raw.select("price", "odometer", "year", "state"))))
    return profiling.top_values({
        "model_raw": (raw, "model"),
        "model_collapsed": (collapsed, "model"),
        "state": (filtered, "state"),
    })


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_count(clean_frame(spark, data_dir), VEHICLES.category_columns)


def approx_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_listings(spark, data_dir)
    return profiling.approx_distinct_count(
        {"id": F.col("id"), "VIN": F.col("VIN"), "model": normalized_text(F.col("model")),
         "region_url": F.col("region_url")}, raw)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(clean_frame(spark, data_dir), ["price", "car_age", "odometer"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(clean_frame(spark, data_dir), BOX_GROUPS)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_outliers(clean_frame(spark, data_dir), BOX_GROUPS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(clean_frame(spark, data_dir), "price", 50)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_listings(spark, data_dir).select("price", "odometer", "year")
    odo = cleaning.filter_odometer(cleaning.filter_price(raw))
    clean = clean_frame(spark, data_dir)
    return (profiling.grid_counts(odo, "odometer", "price", 10000, 1000)
            .unionByName(profiling.grid_counts(clean, "car_age", "price", 1, 1000)))


def price_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return (profiling.quartiles_by(clean_frame(spark, data_dir), "fuel")
            .withColumnRenamed("median", "median_price"))


def price_by_color_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = cleaning.filter_price(raw_listings(spark, data_dir).select("price", "paint_color"))
    long = raw.where(F.col("paint_color").isNotNull())
    out = profiling.box_stats_long(long, ["paint_color"], "price")
    return out.select("paint_color", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quartiles(clean_frame(spark, data_dir), ["manufacturer", "model"])
