"""Replay of a run log into the sequence of production models.

A production (non-candidate) run always becomes production. A candidate is
promoted only when a production model exists and its test error is strictly
lower. Between two production runs, the current production error is
therefore the running minimum of the errors seen since the last production
run, and the current production run is the earliest run reaching it, so the
replay is a set of windows rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def production_history(runs: DataFrame) -> DataFrame:
    """One row per finished run with a test error: production before and after it."""
    done = runs.where((F.col("status") == "FINISHED") & F.col("test_mae").isNotNull()
                      & ~F.isnan("test_mae"))
    # The run log has one row per training run, so ordering it needs no partitioning.
    order = Window.orderBy("started_at", "run_id")
    seg = done.withColumn("segment", F.sum(F.when(~F.col("candidate"), 1).otherwise(0))
                          .over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    within = Window.partitionBy("segment").orderBy("started_at", "run_id")
    prior = within.rowsBetween(Window.unboundedPreceding, -1)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.min_by("run_id", F.struct("test_mae", "started_at", "run_id"))
    marked = (seg.withColumn("prior_min", F.min("test_mae").over(prior))
              .withColumn("after", F.when(F.col("segment") > 0, best.over(upto))))
    promoted = F.when(~F.col("candidate"), F.lit(True)).otherwise(
        (F.col("segment") > 0) & F.coalesce(F.col("test_mae") < F.col("prior_min"), F.lit(False)))
    out = (marked.withColumn("promoted", promoted)
           .withColumn("production_before", F.lag("after").over(order)))
    return out.select("run_id", "started_at", "candidate", "test_mae", "production_before",
                      "promoted", F.col("after").alias("production_after"))


def model_info(runs: DataFrame) -> DataFrame:
    """Metrics of the production run after the last replayed run; empty if there is none."""
    hist = production_history(runs)
    last = hist.agg(F.max_by("production_after", F.struct("started_at", "run_id")).alias("run_id"))
    return (runs.join(last, "run_id")
            .select("model", "train_mae", "test_mae", "num_features", "training_data_path", "candidate"))
