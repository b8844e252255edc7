"""Cleaning operators: raw listings to the clean modelling table.

Each function is DataFrame -> DataFrame and lazy; the whole recipe is one
Spark plan, so the range filters reach the Parquet scan and only the used
columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.config import VEHICLES, ListingPreset
from pricewatch.functions.columns import (in_closed_range, in_open_range, normalized_text,
                                          present)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; a name the table lacks is an error.

    Spark's ``drop`` ignores unknown names, so names are checked first,
    case-sensitively.
    """
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(names)])


def missing_share_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[tuple[str, Column]]:
    """(column, expression) pairs giving each column's share of null or NaN rows."""
    skip = set(exclude)
    out = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        miss = ~present(F.col(f"`{field.name}`"), field.dataType)
        out.append((field.name, F.avg(miss.cast("double"))))
    return out


def drop_sparse_columns(df: DataFrame, threshold: float = VEHICLES.sparse_threshold,
                        keep: Iterable[str] = (VEHICLES.key,)) -> DataFrame:
    """Drop every column whose null-or-NaN share is strictly above ``threshold``.

    One aggregate computes all shares; only that one row reaches the driver.
    An empty input drops nothing.
    """
    pairs = missing_share_columns(df, keep)
    if not pairs:
        return df
    row = df.agg(*[e.alias(n) for n, e in pairs]).first()
    sparse = {n for n, _ in pairs if row[n] is not None and row[n] > threshold}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in sparse])


def filter_open(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows with low < column < high; nulls and NaN go."""
    return df.where(in_open_range(F.col(column), low, high))


def filter_closed(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows with low <= column <= high; nulls and NaN go."""
    return df.where(in_closed_range(F.col(column), low, high))


def filter_price(df: DataFrame, preset: ListingPreset = VEHICLES) -> DataFrame:
    return filter_open(df, preset.label, *preset.price_range)


def filter_odometer(df: DataFrame, preset: ListingPreset = VEHICLES) -> DataFrame:
    return filter_open(df, preset.odometer_column, *preset.odometer_range)


def filter_year(df: DataFrame, preset: ListingPreset = VEHICLES) -> DataFrame:
    return filter_closed(df, preset.year_column, *preset.year_range)


def normalize_text(df: DataFrame, column: str = VEHICLES.model_column) -> DataFrame:
    """Lower-case a text column and strip its outer Unicode white space."""
    return df.withColumn(column, normalized_text(F.col(column)))


def derive_age(df: DataFrame, preset: ListingPreset = VEHICLES) -> DataFrame:
    """Replace the model year by age relative to the fixed base year."""
    age = (F.lit(float(preset.base_year)) - F.col(preset.year_column).cast("double"))
    return df.withColumn(preset.age_column, age).drop(preset.year_column)


def fill_unknown(df: DataFrame, columns: Iterable[str], value: str = VEHICLES.missing_value) -> DataFrame:
    """Replace nulls in the given string columns; other values stay as written."""
    return df.na.fill(value, subset=list(columns))


def collapse_rare(df: DataFrame, column: str = VEHICLES.model_column,
                  threshold: int = VEHICLES.rare_threshold,
                  other: str = VEHICLES.rare_value) -> DataFrame:
    """Keep values seen in at least ``threshold`` rows; the rest and null become ``other``.

    The frequent values come from a grouped count (combined map-side, so a
    value holding a large share of rows costs no more than any other) and are
    joined back. The frequent set has at most rows / threshold entries; with
    adaptive execution the join broadcasts it when its measured size is small
    and otherwise falls back to a shuffle join whose skewed partitions adaptive
    execution splits.
    """
    kept = (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_frequent"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= threshold)
            .select("_frequent"))
    joined = df.join(kept, df[column] == kept["_frequent"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_frequent"), F.lit(other))).drop("_frequent")


def modelling_rows(df: DataFrame, preset: ListingPreset = VEHICLES) -> DataFrame:
    """Rows within the accepted ranges, with the age for the year and missing categories filled.

    Each row is judged on its own; the model name stays as it is.
    """
    df = filter_price(df, preset)
    df = filter_odometer(df, preset)
    df = filter_year(df, preset)
    df = derive_age(df, preset)
    return fill_unknown(df, preset.filled_categories, preset.missing_value)


def clean_listings(raw: DataFrame, preset: ListingPreset = VEHICLES, carry: Iterable[str] = ()) -> DataFrame:
    """The whole cleaning recipe: raw listings to the clean modelling table.

    Order matters: rare models are counted over every raw row before the
    range filters, so a kept model can end with fewer rows than the threshold.
    Columns in ``carry`` follow the clean ones, with their raw values.
    """
    needed = [preset.key, preset.label, preset.year_column, *preset.category_columns,
              preset.odometer_column, *carry]
    missing = [c for c in needed if c not in raw.columns]
    if missing:
        raise ValueError(f"raw listings lack columns: {missing}")
    df = raw.select(*needed)
    df = normalize_text(df, preset.model_column)
    df = collapse_rare(df, preset.model_column, preset.rare_threshold, preset.rare_value)
    df = modelling_rows(df, preset)
    return df.select(*[F.col(c) for c in (*preset.clean_columns, *carry)])


def clean_schema(preset: ListingPreset = VEHICLES) -> T.StructType:
    types = {preset.key: T.LongType(), preset.label: T.LongType()}
    for c in preset.category_columns:
        types[c] = T.StringType()
    for c in preset.numeric_features:
        types[c] = T.DoubleType()
    return T.StructType([T.StructField(c, types[c], True) for c in preset.clean_columns])
