"""Streams equal their batch jobs across restarts, and replays add nothing.

Input files land in a folder one part at a time; each part is a slice of a
given table, written here only to simulate arrival.
"""

import os

from pyspark.sql import functions as F
from pricewatch.plans import models
from pricewatch.sources.tables import read_table
from pricewatch.streaming import drift as drift_stream
from pricewatch.streaming.sources import run_available


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_drift_stream_equals_batch_result(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "listing_batches")
    clean, _ = models.clean_table(spark, sf0001)
    manifest = models.manifest_of(clean)
    baseline = models.with_split(clean).where(F.col("split") == "train")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    args = (spark, baseline, manifest, landing + "/*", f"{out}/staging", f"{out}/results", f"{out}/ck")
    # Batch 3 arrives in two parts, so one weekly batch spans two micro-batches.
    first = (F.col("batch_id") < 3) | ((F.col("batch_id") == 3) & (F.col("listing_id") % 2 == 0))
    _land(rows.where(first), landing, "part1")
    run_available(drift_stream.start_drift_stream(*args))
    _land(rows.where(~first), landing, "part2")
    run_available(drift_stream.start_drift_stream(*args))
    run_available(drift_stream.start_drift_stream(*args))
    got = drift_stream.read_results(spark, f"{out}/results")
    want = drift_stream.batch_drift(baseline, rows, manifest)
    assert _rows(got.select("batch_id", "n_rows", "n_drifted", "retrain")) == \
        _rows(want.select("batch_id", "n_rows", "n_drifted", "retrain"))
