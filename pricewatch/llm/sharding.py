"""Contiguous shards of near-equal byte size, cut from a global prefix sum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.frames import in_global_order, part_offsets

#: Bytes that a document takes in a shard besides its text.
HEADER_BYTES = 16


def byte_balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` ranges of ids with near-equal bytes.

    A document's size is the UTF-8 length of its text (null: none) plus
    HEADER_BYTES. It goes to the shard in whose share of all bytes its middle
    falls, so a shard is off its target by at most half a document at each end,
    and a document larger than a target leaves shards empty. Null ids come
    first; rows that repeat an id are neighbours.

    Returns one row per document: id, size, text_crc32 (of the UTF-8 text, 0 if
    null), shard from 0, slot (place in the shard, from 0 without gaps).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    placed = in_global_order(sized, [F.col("id")], "shard-sizes")
    offsets = part_offsets(placed, bytes_before=F.sum("size"), rows_before=F.count(F.lit(1)))
    total = placed.agg(F.sum("size")).first()[0]
    earlier = (Window.partitionBy("part").orderBy("id", "text_crc32", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    # One row per part: small whatever the input.
    ranked = (placed.join(F.broadcast(offsets), "part")
              .withColumn("middle", F.col("bytes_before") + F.col("size") / 2
                          + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .withColumn("place", F.col("rows_before") + F.count(F.lit(1)).over(earlier))
              .withColumn("shard", F.least(F.floor(F.col("middle") / F.lit(total) * shards),
                                           F.lit(shards - 1)).cast("int")))
    first = ranked.groupBy("shard").agg(F.min("place").alias("first"))
    return (ranked.join(F.broadcast(first), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("place") - F.col("first")).alias("slot")))
