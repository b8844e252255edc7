"""Drift test per incoming weekly batch as the rows stream in.

Rows of one weekly batch can arrive over several micro-batches. Each
micro-batch is first staged into a folder named by its id (replaced on
replay); the drift test is then recomputed for the weekly batches it touched,
over all their staged rows, and their result partitions are replaced. The
baseline is reduced to stored counts once, when the stream starts. The
final table therefore equals the batch computation whatever the micro-batch
boundaries, and a replay never doubles a row.

Results name the baseline they were tested against. When the stream starts with
another one, the weekly batches staged so far are tested again before new rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import drift
from pricewatch.operators.features import Manifest, ManifestTable
from pricewatch.sources.sinks import path_exists
from pricewatch.sources.tables import SCHEMAS
from pricewatch.streaming.sources import parquet_stream, run_available

RESULT_DDL = ("n_rows bigint, n_drifted bigint, retrain boolean, drifted_features array<string>, "
              "baseline string, batch_id int")


def batch_drift(baseline: DataFrame | drift.ReferenceCounts, rows: DataFrame,
                manifest: Manifest | ManifestTable, key: str = "batch_id") -> DataFrame:
    """n_rows, n_drifted, retrain and drifted feature names per weekly batch."""
    results = drift.drift_table(baseline, rows, manifest, [key])
    gate = drift.drift_gate(results, [key])
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return gate.join(sizes, key).select(key, "n_rows", "n_drifted", "retrain", "drifted_features")


def _refresh(batch_ids: list[int], reference: drift.ReferenceCounts, manifest: Manifest | ManifestTable,
             baseline_id: str, spark: SparkSession, staging: str, results: str) -> None:
    """Test weekly batches over all their staged rows and replace their results."""
    staged = spark.read.schema(SCHEMAS["listing_batches"]).parquet(staging).where(F.col("batch_id").isin(batch_ids))
    (batch_drift(reference, staged, manifest).withColumn("baseline", F.lit(baseline_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(results))


def start_drift_stream(spark: SparkSession, baseline: DataFrame | drift.ReferenceCounts,
                       manifest: Manifest | ManifestTable, source: str, staging: str, results: str, checkpoint: str, glob: str | None = None,
                       available_now: bool = True, max_files: int | None = None, baseline_id: str = ""):
    """Start the stream; ``baseline_id`` tells one baseline from another."""
    stream = parquet_stream(spark, source, SCHEMAS["listing_batches"], glob, max_files)
    # The baseline is reduced to stored counts once; every micro-batch reads them.
    reference = (baseline if isinstance(baseline, drift.ReferenceCounts)
                 else drift.reference_counts(baseline, manifest))
    common = (reference, manifest, baseline_id, spark, staging, results)

    if path_exists(spark, staging):
        staged = spark.read.schema(SCHEMAS["listing_batches"]).parquet(staging).select("batch_id").distinct()
        if path_exists(spark, results):
            current = spark.read.schema(RESULT_DDL).parquet(results).where(F.col("baseline") == baseline_id)
            staged = staged.join(current, "batch_id", "left_anti")
        # One small number per week of data.
        stale = [r[0] for r in staged.collect()]
        if stale:
            _refresh(stale, *common)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        # A folder per weekly batch: later micro-batches read those of the batches they touch only.
        batch.write.mode("overwrite").partitionBy("batch_id").parquet(f"{staging}/epoch={epoch}")
        staged = spark.read.schema(SCHEMAS["listing_batches"]).parquet(f"{staging}/epoch={epoch}")
        # The weekly batch ids of one micro-batch: a handful of numbers.
        touched = [r[0] for r in staged.select("batch_id").distinct().collect()]
        if touched:
            _refresh(touched, *common)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_results(spark: SparkSession, results: str) -> DataFrame:
    return spark.read.parquet(results).select(
        F.col("batch_id").cast("int"), "n_rows", "n_drifted", "retrain", "drifted_features")
