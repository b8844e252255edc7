"""Spark session helpers and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "pricewatch",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stored intermediate counts are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables that jobs write, model versions and stream checkpoints live below
    it, so every executor can reach them and they survive a lost executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is every executor's disk.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricewatch-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the SparkContext for checkpoint()."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/rdd-checkpoints")


def workspace(spark: SparkSession, data_dir: str) -> str:
    """The folder holding the tables, models and logs derived from one data set.

    It sits below the shared folder and is keyed by the data folder's absolute
    path, so two data sets never share outputs.
    """
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = hashlib.md5(absolute.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(absolute.rstrip("/")) or "data"
    return f"{shared_folder(spark)}/pricewatch/{name}-{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder.

    Later uses read the stored rows instead of recomputing ``df`` from its
    sources, and a lost executor re-reads them rather than replaying the
    whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Writing a checkpoint recomputes its input unless that input is cached,
    # so the rows are cached for the write and released once stored.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
