"""Continuous scoring of price requests.

Each micro-batch is validated and priced with the model loaded once when the
stream starts. Scored and rejected rows are written into a folder per
micro-batch id, replacing that folder, so a micro-batch replayed after a
failure or restart overwrites its own output instead of adding to it; the
checkpoint records which input has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import scoring
from pricewatch.operators.training import PriceModel
from pricewatch.sources.tables import SCHEMAS
from pricewatch.streaming.sources import parquet_stream, run_available


def start_request_scoring(spark: SparkSession, model: PriceModel, source: str, sink: str,
                          quarantine: str, checkpoint: str, glob: str | None = None,
                          available_now: bool = True, max_files: int | None = None):
    """Start the stream; returns the StreamingQuery."""
    stream = parquet_stream(spark, source, SCHEMAS["price_requests"], glob, max_files)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        scored, rejected = scoring.score_requests(model, batch)
        scored.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")
        rejected.write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("request_id", "received_at", "client", "predicted_price")


def score_stream_to_end(spark: SparkSession, model: PriceModel, source: str, sink: str,
                        quarantine: str, checkpoint: str, glob: str | None = None) -> DataFrame:
    run_available(start_request_scoring(spark, model, source, sink, quarantine, checkpoint, glob))
    return read_scores(spark, sink)
