"""Exact deduplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest. New
data meets it in a sort-merge anti-join that reads the index without shuffling
it; digests not seen before are appended.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.frames import stored


class DigestIndex:
    """Digests of all texts seen so far, kept at ``path``.

    ``buckets`` is fixed when the index is created; size it so that one bucket
    of the final index fits a task (an entry takes about 60 bytes).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING)
                      USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                      LOCATION '{path}'""")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add_new(self, groups: DataFrame, batch: str) -> None:
        """Append the rows (digest, keep_id) whose digest the index lacks."""
        fresh = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        # One task per bucket, so that an append adds one file to each.
        (fresh.select("digest", "keep_id", F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Which rows of ``docs`` stay when each text is kept once, over this and all earlier batches.

    Name the ``batch`` to be able to run it again, such as after a failure to store its
    result: texts that the index holds from the same batch count as new, so the result is the same.

    Texts are equal when they are identical; null counts as empty. If an
    earlier batch holds the text, none of its rows stays and ``keep_id`` names
    the earlier row. Else the row with the largest id stays (null ids sort
    below all others); of rows that repeat both text and id, one stays.

    Returns one row per input row: id, keep_id, group_size (rows of this batch
    with the text), kept, text_sha256. An empty batch gives no rows.
    """
    batch = batch or uuid.uuid4().hex
    digests = stored(docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.add_new(groups, batch)
    # The index meets one row per text, bucket by bucket, and is not shuffled. The result is stored, so
    # that Spark can split the partition of a text that makes up much of the batch in the next join.
    keepers = stored(groups.drop("keep_id").join(index.entries().hint("merge"), "digest"), "kept-digests")
    # Rows that repeat text and id are told apart by their number.
    rows = digests.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
    return (rows.join(keepers, "digest")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("batch") == batch)
                     & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
