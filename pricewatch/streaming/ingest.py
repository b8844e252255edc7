"""Continuous ingest of CSV export files into the raw listings table.

Files are deduplicated by name in the stream's state (kept in the
checkpoint), so a file that lands again adds nothing, even after a restart;
parsed rows go to a Parquet file sink, whose commit log makes each
micro-batch's output appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.sources.exports import export_schema, parse_exports
from pricewatch.sources.tables import SCHEMAS
from pricewatch.streaming.sources import parquet_stream, run_available


def start_export_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        glob: str | None = None, available_now: bool = True,
                        max_files: int | None = None):
    files = parquet_stream(spark, source, SCHEMAS["listing_exports"], glob, max_files)
    rows = parse_exports(files.dropDuplicates(["file_name"]))
    writer = (rows.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(export_schema()).parquet(sink)
