"""Removal of lines that many documents share, by probing a compact line index.

The index is sharded by hash. A shard holds a minimal perfect hash over its lines
and two arrays that the hash indexes: fingerprints and document counts. Documents
look their lines up there, so lines are never joined with documents.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.dataset
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.frames import new_folder, stored
from pricewatch.llm.perfect_hash import PerfectHash

#: Lines in a shard, on average.
SHARD_LINES = 500_000
#: Bytes of shards that a worker keeps at a time; it reads others again when it needs them.
KEPT_BYTES = 128 << 20


def line_keys(text: str | None) -> list[bytes]:
    """A key for each line of a text: white space ``[\\x20\\x09-\\x0D]`` stripped at both ends, A-Z as a-z."""
    return [line.strip() for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two unsigned 64-bit numbers for each key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").reshape(-1, 2).astype(np.uint64)


def count_lines(docs: DataFrame, min_docs: int, text_col: str = "text") -> DataFrame:
    """(key, fingerprint, n_docs) of the non-empty lines found in at least ``min_docs`` documents."""
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _hashes([k for text in batch["text"] for k in set(line_keys(text)) if k]).view(np.int64)
            yield pd.DataFrame({"key": found[:, 0], "fingerprint": found[:, 1]})

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(lines, "key long, fingerprint long")
            .groupBy("key", "fingerprint").agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") >= min_docs))


def build_index(counted: DataFrame) -> tuple[str, int]:
    """Write the shards of an index over ``counted``; returns their folder and number."""
    counted = stored(counted, "line-counts")
    shards = counted.count() // SHARD_LINES + 1
    folder = new_folder(counted.sparkSession, "line-index")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key")  # of two lines with one 64-bit key, the index can hold one
        keys = rows["key"].to_numpy().view(np.uint64)
        perfect = PerfectHash.build(keys)
        order = np.argsort(perfect.find(keys))
        return pd.DataFrame([(rows["shard"].iloc[0], perfect.words.tobytes(), perfect.sizes.tobytes(),
                              rows["fingerprint"].to_numpy()[order].astype("<i4").tobytes(),
                              rows["n_docs"].to_numpy()[order].astype("<i8").tobytes())],
                            columns=["shard", "words", "sizes", "fingerprints", "counts"])

    (counted.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).groupBy("shard")
     .applyInPandas(build, "shard int, words binary, sizes binary, fingerprints binary, counts binary")
     .write.partitionBy("shard").parquet(folder))
    return folder, shards


class LineIndex:
    """Reads the shards of an index from the shared folder as lines ask for them."""

    def __init__(self, folder: str, shards: int):
        self._folder, self._shards, self._kept = folder, shards, OrderedDict()

    def _shard(self, number: int) -> tuple[PerfectHash, np.ndarray, np.ndarray] | None:
        if number not in self._kept:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(self._folder)
            place = f"{path}/shard={number}"
            row = None
            if filesystem.get_file_info(place).type != pyarrow.fs.FileType.NotFound:
                row = pyarrow.dataset.dataset(place, filesystem=filesystem, format="parquet").to_table().to_pylist()[0]
            self._kept[number] = row and (
                PerfectHash(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["sizes"], np.int64)),
                np.frombuffer(row["fingerprints"], "<i4"), np.frombuffer(row["counts"], "<i8"))
            while len(self._kept) > 1 and sum(self._size(x) for x in self._kept.values()) > KEPT_BYTES:
                self._kept.popitem(last=False)
        self._kept.move_to_end(number)
        return self._kept[number]

    @staticmethod
    def _size(shard) -> int:
        return shard[0].words.nbytes * 2 + shard[1].nbytes + shard[2].nbytes if shard else 0

    def counts(self, keys: list[bytes]) -> np.ndarray:
        """In how many documents each line was found; 0 for lines that the index lacks."""
        hashes = _hashes(keys)
        found, number = np.zeros(len(keys), np.int64), hashes[:, 0].astype(np.int64) % self._shards
        for k in np.unique(number):
            if shard := self._shard(int(k)):
                of = np.flatnonzero(number == k)
                at = shard[0].find(hashes[of, 0])
                same = (at >= 0) & (shard[1][at] == hashes[of, 1].astype(np.int64).astype("<i4"))
                found[of[same]] = shard[2][at[same]]
        return found


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line whose key at least ``min_docs`` documents hold, wherever it stands.

    Lines end at ``\\n``; null counts as one empty line. Empty lines always
    stay, and so do all other lines, in order and unchanged. Rows that repeat an
    id count as documents of their own.

    Returns one row per document: id, n_lines (before), n_dropped, text (what is
    left), text_sha256 (of its UTF-8 bytes, lower-case hex).
    """
    folder, shards = build_index(count_lines(docs, min_docs, text_col))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LineIndex(folder, shards)
        for batch in batches:
            keys = [line_keys(text) for text in batch["text"]]
            common = index.counts([k for lines in keys for k in lines]) >= min_docs
            rows, at = [], 0
            for text, own in zip(batch["text"], keys):
                drop = common[at:at + len(own)] & np.array([len(k) > 0 for k in own])
                at += len(own)
                text = "\n".join(line for line, d in zip((text or "").split("\n"), drop) if not d) if drop.any() else text or ""
                rows.append((len(own), int(drop.sum()), text,
                             hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()))
            yield pd.DataFrame({"id": batch["id"], **dict(zip(("n_lines", "n_dropped", "text", "text_sha256"), zip(*rows)))})

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(probe, "id long, n_lines long, n_dropped long, text string, text_sha256 string")
            .withColumnRenamed("id", id_col))
