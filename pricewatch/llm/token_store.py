"""Token ids in compressed blocks, each document readable alone.

Layout of a store: a folder with two Parquet tables.

``dictionary``: one row (hash, data), the zstandard dictionary that all documents
share; ``data`` is empty if there were too few samples to train one.

``blocks``: rows of (part, block, dictionary hash, doc_ids, n_tokens, offsets, payload)
in ascending order of documents. ``payload`` joins one zstandard frame per
document; document i's frame is payload[offsets[i]:offsets[i + 1]] and holds its
ids as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.frames import part_offsets, text_runs
from pricewatch.llm.pieces import ID, piece_encoder

#: A block is closed at this many bytes of payload.
BLOCK_BYTES = 1 << 20
BLOCKS = ("part int, block int, dictionary string, first_id long, last_id long, "
          "doc_ids array<long>, n_tokens array<long>, offsets array<long>, payload binary")
_LONGS = pa.list_(pa.int64())
_BLOCK = pa.schema({"part": pa.int32(), "block": pa.int32(), "dictionary": pa.string(), "first_id": pa.int64(), "last_id": pa.int64(),
                    "doc_ids": _LONGS, "n_tokens": _LONGS, "offsets": _LONGS, "payload": pa.binary()})


def train_dictionary(docs: DataFrame, tokenizer_json: str, samples: int = 2000, max_chars: int = 4000,
                     size: int = 1 << 16, text_col: str = "text") -> bytes:
    """A zstandard dictionary from the ids of at most ``samples`` texts of at most ``max_chars`` characters."""
    texts = [r[0] for r in docs.where(F.length(text_col).between(1, max_chars)).select(text_col).limit(samples).collect()]
    try:
        return zstandard.train_dictionary(size, piece_encoder(tokenizer_json).encode(texts)).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too uniform samples
        return b""


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text (null: empty) and write a store to ``folder``.

    ``end_id`` follows each document. Documents are stored in ascending order of
    their ids, null first. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_json, text_col=text_col)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, data binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")
    end = np.array([end_id], ID).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        encoder, part, block = piece_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames])))
            values = (part, block, name, ids[0], ids[-1], ids, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCK)], schema=_BLOCK)

        for batch in text_runs(batches, "text"):
            # The texts of a run are encoded together.
            encoded = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            for doc_id, data in zip(batch["id"].to_pylist(), encoded):
                frame = compressor.compress(data + end)
                ids.append(doc_id)
                counts.append(len(data) // ID.itemsize + 1)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield closed()
                    ids, counts, frames, size, block = [], [], [], 0, block + 1
        if ids:
            yield closed()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(parts, "id").sortWithinPartitions("id")
     .mapInArrow(write, BLOCKS).write.parquet(f"{folder}/blocks"))


def _frames(blocks: DataFrame, folder: str, schema: str, rows) -> DataFrame:
    """``rows(block, i, ids, before)`` for each document i of each block; ``before``: ids of the block before it."""
    dictionary = bytes(blocks.sparkSession.read.parquet(f"{folder}/dictionary").first()["data"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        columns = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for b in batch.itertuples(index=False):
                wanted = getattr(b, "wanted", None)
                chosen = range(len(b.doc_ids)) if wanted is None else np.flatnonzero(np.isin(b.doc_ids, wanted))
                before = np.cumsum(b.n_tokens) - b.n_tokens
                yield pd.DataFrame([rows(b, i, np.frombuffer(reader.decompress(
                    b.payload[b.offsets[i]:b.offsets[i + 1]]), ID), int(before[i])) for i in chosen], columns=columns)

    return blocks.mapInPandas(read, schema)


def read_index(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of a store, decompressed and counted.

    Returns id, start (ids of all documents before it), n_tokens, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(f"{folder}/blocks")

    def row(b, i, ids, before):
        return (b.doc_ids[i], b.part, b.block, before, len(ids), zlib.crc32(ids.tobytes()))

    found = _frames(blocks, folder, "id long, part int, block int, before long, n_tokens long, ids_crc32 long", row)
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = F.expr("coalesce(sum(n) over (partition by part order by block rows between unbounded preceding and 1 preceding), 0)")
    starts = (sizes.withColumn("in_part", earlier).join(F.broadcast(part_offsets(sizes, tokens=F.sum("n"))), "part")
              .select("part", "block", (F.col("in_part") + F.col("tokens")).alias("block_start")))
    return found.join(starts, ["part", "block"]).select(
        F.col("id").alias(id_col), (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents: (doc_id, ids). Only blocks that may hold them are read."""
    low, high = min(doc_ids), max(doc_ids)
    wanted = F.array(*(F.lit(i).cast("long") for i in doc_ids))
    blocks = (spark.read.parquet(f"{folder}/blocks").where(f"last_id >= {low} and first_id <= {high}")
              .withColumn("wanted", wanted).where(F.arrays_overlap("doc_ids", "wanted")))
    return _frames(blocks, folder, "doc_id long, ids array<long>", lambda b, i, ids, _: (b.doc_ids[i], ids.astype("i8")))
