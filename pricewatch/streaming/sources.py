"""File-stream sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def file_or_folder(path: str) -> str:
    """A pattern that only ``path`` matches. File streams take a single file by a pattern, not by its plain path."""
    return f"{path[:-1]}[{path[-1]}]"


def run_available(query) -> None:
    """Wait for an available-now query to drain its source, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
