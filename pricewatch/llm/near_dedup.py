"""Near-duplicate detection: MinHash with tensored banding, then exact verification.

A document has two small collections of bands, each band joining a few minhashes.
Every pair of one band from each collection is a table key, so 8 + 8 bands of
three minhashes give 64 keys from 48 minhashes instead of 384.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.components import components
from pricewatch.llm.frames import stored, text_runs
from pricewatch.llm.word_hashes import mixed, word_hashes

#: Bands in each of the two collections, and minhashes in a band. Texts at similarity 0.8 share a key
#: with probability 0.994, at 0.85 with 0.9995; texts at 0.1 with 0.00006.
BANDS, ROWS = 8, 3
#: Stands for a null id.
NO_ID = -(1 << 63)
#: Bits of the parity sketch of a set, by which pairs are ruled out.
SKETCH_BITS = 2048
#: Shingles handled at a time when minhashes are taken.
_BLOCK = 1 << 14

_LONGS = pa.list_(pa.int64())
_SIGNATURE = pa.schema({"id": pa.int64(), "n_shingles": pa.int64(), "set_digest": pa.int64(),
                        "left": _LONGS, "right": _LONGS, "sketch": _LONGS})
_COMPARED = pa.schema({"a": pa.int64(), "b": pa.int64(), "distance": pa.float64(), "linked": pa.bool_()})

_seeds = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct ``length``-word shingles of a text, hashed; a shorter text is one shingle."""
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    h = np.full(n, length, np.uint64)
    for i in range(length):
        h = mixed(h + words[i:i + n] * np.uint64(0x9FB21C651E98DF25))
    return np.unique(h)


def _bands(hashes: np.ndarray) -> np.ndarray:
    """One number for each band of a set of shingles, the first collection first."""
    least = np.full(len(_seeds), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), _BLOCK):
        block = (hashes[None, at:at + _BLOCK] ^ _seeds) * (_seeds | np.uint64(1))
        np.minimum(least, (block ^ (block >> np.uint64(32))).min(axis=1), out=least)
    band = np.arange(2 * BANDS, dtype=np.uint64)
    for row in least.reshape(2 * BANDS, ROWS).T:
        band = mixed(band ^ row)
    return band.view(np.int64)


def _parities(hashes: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` cells, one bit: whether an odd number of the hashes falls into it.

    Two such sketches differ in no more bits than their sets differ in shingles.
    """
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """Per document: size of its shingle set, a digest of the set, its bands and its sketch (null for an empty set)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches, "text"):
            rows = []
            for _, words in word_hashes(batch["text"].to_pylist()):
                sets = shingles(words, length)
                bands = _bands(sets) if len(sets) else None
                digest = mixed(sets * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)
                rows.append((len(sets), int(digest.view(np.int64)),
                             None if bands is None else bands[:BANDS], None if bands is None else bands[BANDS:],
                             None if bands is None else _parities(sets)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(values, f.type) for values, f in zip(zip(*rows), list(_SIGNATURE)[1:]))], schema=_SIGNATURE)

    return docs.mapInArrow(sign, "id long, n_shingles long, set_digest long, left array<long>, right array<long>, "
                                 "sketch array<long>")


def _least_difference(x: str, y: str) -> Column:
    """A number of shingles by which two sets differ at least."""
    return sum((F.bit_count(F.get(f"{x}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{y}.sketch", F.lit(i))))
                for i in range(SKETCH_BITS // 64)), F.lit(0))


def _first_shared_key(x: str, y: str) -> Column:
    """The first table key that two documents have in common."""
    parts = []
    for side in ("left", "right"):
        at = F.array_position(F.zip_with(f"{x}.{side}", f"{y}.{side}", lambda a, b: a == b), True).cast("int") - 1
        parts += [at, F.get(f"{x}.{side}", at)]
    return F.xxhash64(*parts)


def _linked(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Exact similarity of the texts of each pair (a, b): columns a, b, distance, linked."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches, "text_a", "text_b"):
            pairs = list(zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()))
            texts = list(dict.fromkeys(text for pair in pairs for text in pair))
            sets = {texts[i]: shingles(words, length) for i, words in word_hashes(texts)}
            common = np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs], np.int64)
            union = np.array([len(sets[a]) + len(sets[b]) for a, b in pairs], np.int64) - common
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(1 - common / union, from_pandas=True), pa.array(100 * common >= percent * union)], schema=_COMPARED)

    texts = docs.select("id", "text")
    return (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
            .mapInArrow(compare, "a long, b long, distance double, linked boolean"))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` % or more.

    A document's set holds its distinct shingles of ``length`` words (between
    ASCII white space, A-Z as a-z); a shorter text is one shingle. Texts without
    words, and null, have an empty set and are linked with nothing.

    Documents with equal sets are one class from the start. In each table
    bucket every class is compared with the least class of the bucket. Members
    that this leaves in another component than the bucket's least class are
    then compared with the bucket's other members, unless a link is ruled out:
    by their distances to the least class (the triangle inequality), or because
    their sketches differ in too many bits. So a bucket of near copies costs
    about one comparison of texts each, and no link between classes that share
    a bucket is lost.

    Rows that repeat an id count as one document, and so do all rows without
    an id, which sort before the others.
    Returns per row: id, n_shingles, component_id (least id reachable over
    links, itself included), kept (whether the row's id is that one).
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts, length), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_digest", "n_shingles")
                     .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("left", "right", "sketch"))),
                     "classes")
    keys = (classes.select("id", "n_shingles", "right", F.posexplode("left").alias("i", "x"))
            .select("id", "n_shingles", "i", "x", F.posexplode("right").alias("j", "y"))
            .select("id", "n_shingles", F.xxhash64("i", "x", "j", "y").alias("key")))
    least = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    buckets = stored(keys.join(least.select("key", "least"), "key"), "buckets")

    sizes = classes.select(F.col("id").alias("least"), F.col("n_shingles").alias("least_size"))
    # Sets whose sizes differ too much cannot reach the similarity.
    near_size = F.least("n_shingles", "other_size") * 100 >= F.greatest("n_shingles", "other_size") * percent
    first = (buckets.where("id <> least").select("least", "id", "n_shingles").distinct()
             .join(sizes.withColumnRenamed("least_size", "other_size"), "least").where(near_size)
             .select(F.col("least").alias("a"), F.col("id").alias("b")))
    compared = stored(_linked(first, texts, length, percent), "compared")
    found = components(compared.where("linked"))

    members = (buckets
               .join(found.select(F.col("node").alias("id"), "component"), "id", "left")
               .join(found.select(F.col("node").alias("least"), F.col("component").alias("least_component")),
                     "least", "left")
               .join(compared.select(F.col("a").alias("least"), F.col("b").alias("id"), "distance"),
                     ["least", "id"], "left")
               .select("key", "id", "n_shingles", F.coalesce("component", "id").alias("component"),
                       F.coalesce("least_component", "least").alias("least_component"),
                       F.when(F.col("id") == F.col("least"), 0.0).otherwise(F.col("distance")).alias("distance")))
    members = stored(members, "members")
    # Only buckets with a member apart are looked at again.
    apart = members.where("component <> least_component").select("key").distinct()
    again = stored(members.join(apart, "key", "left_semi")
                   .join(classes.select("id", "left", "right", "sketch"), "id")
                   .withColumn("apart", F.col("component") != F.col("least_component")), "compared-again")
    x, y = again.where("apart").alias("x"), again.where("id <> least_component or distance > 0").alias("y")
    # Sets of a and b shingles that differ in d have the similarity (a + b - d) / (a + b + d).
    close = (_least_difference("x", "y") * (100 + percent)
             <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent))
    allowed = 1 - percent / 100 + 1e-9
    second = (x.join(y, "key")
              .where(F.col("x.component") != F.col("y.component"))
              .where(~F.col("y.apart") | (F.col("x.id") < F.col("y.id")))
              .where(F.coalesce(F.abs(F.col("x.distance") - F.col("y.distance")) <= allowed, F.lit(True)))
              .where(close)
              .where(F.col("key") == _first_shared_key("x", "y"))
              .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
              .join(compared, ["a", "b"], "left_anti"))
    links = compared.where("linked").select("a", "b").union(
        _linked(second, texts, length, percent).where("linked").select("a", "b"))
    found = components(links)

    named = (classes.join(found, F.col("id") == F.col("node"), "left")
             .select("set_digest", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return (signed.select("id", "n_shingles", "set_digest").join(named, ["set_digest", "n_shingles"], "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_shingles",
                    F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
                    (F.col("id") == F.col("component_id")).alias("kept")))
