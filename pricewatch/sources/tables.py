"""Declared schemas of the input tables and a reader for them.

Reads always pass a schema, so a file with a drifting layout fails loudly
instead of silently changing types, and the Parquet scan prunes columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I, TS, B = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                     T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw listing columns in file order (the CSV export header has the same order
# without scraped_at).
RAW_LISTING_FIELDS = (
    ("id", L), ("url", S), ("region_url", S), ("price", L), ("year", D),
    ("manufacturer", S), ("model", S), ("condition", S), ("cylinders", S), ("fuel", S),
    ("odometer", D), ("title_status", S), ("transmission", S), ("VIN", S), ("drive", S),
    ("size", S), ("type", S), ("paint_color", S), ("image_url", S), ("description", S),
    ("county", S), ("state", S), ("lat", D), ("long", D), ("posting_date", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "vehicle_listings": _schema(*RAW_LISTING_FIELDS, ("scraped_at", TS)),
    "listing_exports": _schema(("file_id", L), ("file_name", S), ("exported_at", TS), ("body", S)),
    "listing_batches": _schema(
        ("batch_id", I), ("listing_id", L), ("listed_at", TS), ("arrived_at", TS),
        ("manufacturer", S), ("model", S), ("fuel", S), ("title_status", S),
        ("transmission", S), ("drive", S), ("type", S), ("paint_color", S), ("state", S),
        ("odometer", D), ("car_age", D),
    ),
    "price_requests": _schema(("request_id", L), ("received_at", TS), ("client", S), ("body", S)),
    "model_runs": _schema(
        ("run_id", S), ("experiment", S), ("started_at", TS), ("ended_at", TS), ("status", S),
        ("model", S), ("candidate", B), ("n_estimators", I), ("test_size", D),
        ("random_state", I), ("training_data_path", S), ("train_mae", D), ("test_mae", D),
        ("train_rows", L), ("test_rows", L), ("num_features", L),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
