"""Helpers shared by the corpus operations: stored intermediates, global order, bounded broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.session import shared_folder

#: Bytes of text that a task takes out of Arrow's memory together.
RUN_BYTES = 1 << 22


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own below the folder that every executor can reach."""
    return f"{shared_folder(spark)}/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Later steps then read finished rows: nothing is computed twice, and a lost
    executor costs only the tasks that it was running.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    Without the hint Spark joins by a shuffle, whatever the size. ``df`` should
    be cheap to count, such as a stored table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def in_global_order(df: DataFrame, order: Sequence[Column], label: str) -> DataFrame:
    """Stored rows with a column ``part``: every row of part k sorts before those of part k + 1.

    Rows that tie on ``order`` share a part.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), label)


def part_offsets(placed: DataFrame, within: Sequence[str] = (), **totals: Column) -> DataFrame:
    """Per part (and group): the total of each measure over all earlier parts.

    Only one row per part and group takes part in the running sum, so no task
    sees the rows themselves.
    """
    sums = placed.groupBy("part", *within).agg(*(c.alias(n) for n, c in totals.items()))
    earlier = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("part", *within, *(
        F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in totals))


def text_runs(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """All rows in order, in runs with about ``RUN_BYTES`` of text in ``columns``; a longer text is a run of its own.

    A batch can hold many long texts. Worked on run by run, only a few of them are Python strings at a time.
    """
    for batch in batches:
        sizes = np.cumsum(sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                              for c in columns))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // RUN_BYTES)) + 1).tolist(), batch.num_rows]
        for at, until in zip(cuts, cuts[1:]):
            if until > at:
                yield batch.slice(at, until - at)
                pa.default_memory_pool().release_unused()
