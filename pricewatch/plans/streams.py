"""Streaming jobs over a data folder: each drains what has arrived and returns its table.

Checkpoints and sinks live in the data set's workspace, so running a job
again resumes from its checkpoint: input already consumed is neither
repeated nor skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.config import VEHICLES
from pricewatch.operators import drift
from pricewatch.plans import listings, models
from pricewatch.session import workspace
from pricewatch.sources.tables import table_path
from pricewatch.streaming import clean, ingest, scoring
from pricewatch.streaming import drift as drift_stream
from pricewatch.streaming.sources import file_or_folder, run_available


def _source(data_dir: str, table: str) -> str:
    return file_or_folder(table_path(data_dir, table))


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score price requests as a stream with the production model loaded at start."""
    ws = f"{workspace(spark, data_dir)}/streams/score"
    model, _ = models.load_model(spark, models.production_run_version(spark, data_dir))
    return scoring.score_stream_to_end(spark, model, _source(data_dir, "price_requests"), f"{ws}/scores",
                                       f"{ws}/quarantine", f"{ws}/checkpoint")


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each weekly batch for drift as its rows stream in, against the current listings."""
    ws = f"{workspace(spark, data_dir)}/streams/drift"
    rows, _ = models.clean_table(spark, data_dir)
    baseline, manifest = drift.baseline_counts(models.with_split(rows), VEHICLES.numeric_features,
                                               VEHICLES.category_columns)
    query = drift_stream.start_drift_stream(spark, baseline, manifest, _source(data_dir, "listing_batches"),
                                            f"{ws}/staging", f"{ws}/results", f"{ws}/checkpoint",
                                            baseline_id=models.input_state(spark, data_dir))
    run_available(query)
    return drift_stream.read_results(spark, f"{ws}/results")


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export files as they land, once per file name, into the raw listings table."""
    ws = f"{workspace(spark, data_dir)}/streams/ingest"
    run_available(ingest.start_export_ingest(spark, _source(data_dir, "listing_exports"),
                                             f"{ws}/raw_listings", f"{ws}/checkpoint"))
    return ingest.read_ingested(spark, f"{ws}/raw_listings")


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of the listings and of all export files that have arrived, kept current file by file.

    A table belongs to one state of the listings: when they change, a new one is begun.
    """
    folder = f"{workspace(spark, data_dir)}/streams/clean/{models.input_state(spark, data_dir).replace(':', '_')}"
    run_available(clean.start_incremental_clean(listings.raw_listings(spark, data_dir), _source(data_dir, "listing_exports"), folder))
    return clean.read_clean(spark, folder)
