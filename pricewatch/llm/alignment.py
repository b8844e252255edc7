"""Which tokens of two tokenizers cover the same text, and how often they do so over a whole table.

Both tokenizers encode a text; every byte offset where a token of each ends is a
shared cut. The cuts are found by halving: a common end near the middle splits
the tokens in two, and so on until a stretch has none inside. Such a stretch is a group,
and two tokens are linked where their bytes overlap.

Texts are cut at spaces, where both tokenizers start a token, so each distinct
piece is aligned once and its result is used wherever it occurs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.frames import stored
from pricewatch.llm.pieces import Growing, PieceEncoder, cut_pieces, runs

#: Characters of text that are aligned together, and at most in one block.
CHARS, BLOCK_CHARS = 1 << 20, 1 << 21
#: Pieces and their parts that one Python worker remembers; then it starts anew.
REMEMBERED, PARTS = 320_000, 100_000
BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("n_links", pa.list_(pa.int64())), ("digests", pa.list_(pa.string())),
    ("doc_ends", pa.list_(pa.int64())), ("pieces", pa.binary()), ("piece_ends", pa.list_(pa.int32())), ("links", pa.binary()),
    ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
BLOCK_DDL = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
             "digests array<string>, doc_ends array<long>, pieces binary, piece_ends array<int>, links binary, "
             "pairs array<long>, counts array<long>")
RESULT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def shared_cuts(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """(tokens of a, tokens of b) before each shared cut, in order.

    Both lists hold ascending ends of tokens; they cover the same bytes.
    """
    cuts, open_parts = [], [(0, len(ends_a), 0, len(ends_b))]
    while open_parts:
        from_a, to_a, from_b, to_b = open_parts.pop()
        if to_a - from_a == 1 or to_b - from_b == 1:
            cuts.append((to_a, to_b))
            continue
        # The last ends of a part are a shared cut already; look for another, from the middle outwards.
        middle = (from_a + to_a - 1) // 2
        for distance in range(to_a - from_a):
            at = middle + (distance + 1) // 2 * (1 if distance % 2 else -1)
            if from_a <= at < to_a - 1:
                other = bisect_left(ends_b, ends_a[at], from_b, to_b)
                if ends_b[other] == ends_a[at]:
                    open_parts += (at + 1, to_a, other + 1, to_b), (from_a, at + 1, from_b, other + 1)
                    break
        else:
            cuts.append((to_a, to_b))
    return cuts


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all tokens a and b whose bytes overlap, in ascending order."""
    starts_a, starts_b = (np.concatenate(([0], ends[:-1])) for ends in (ends_a, ends_b))
    first = np.searchsorted(ends_b, starts_a, "right")
    n = np.searchsorted(starts_b, ends_a, "left") - first
    return np.repeat(np.arange(len(ends_a)), n), runs(first, n)


def packed(numbers: np.ndarray) -> bytes:
    """Small unsigned numbers as compressed bytes: all lowest bytes first, since most others are alike."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns the distinct pieces of texts and remembers them.

    ``tokenizer_json`` is a byte-level tokenizer (a), ``model`` a serialized
    sentencepiece model (b) that puts a space before the text.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        self._a = PieceEncoder(tokenizer_json, special_as_text=True, remembered=PARTS)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte, vocabulary = _byte_values(), self._a.vocabulary
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self._bytes_b = [bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
                         else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())]
        # Each id as text, before another of its side, at the end of a's side of a group, and at the group's end.
        ids = range(max(len(self._bytes_a), len(self._bytes_b)))
        self._names = {end: np.array([f"{i}{end}" for i in ids], object) for end in ",|;"}
        self._sizes_a, self._sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self._bytes_a, self._bytes_b))
        self.forget()

    def forget(self) -> None:
        self._a.forget()
        self.known: dict[str, int] = {}
        #: Per piece: its groups as text, and (tokens a, tokens b, groups, links, 1 if the bytes differ).
        self.groups: list[str] = []
        self._figures, self._ends, self._pairs = Growing(np.int64), Growing(np.int64), Growing(np.int64)
        self._ends.append(np.zeros(1, np.int64))

    @property
    def full(self) -> bool:
        return len(self.known) > REMEMBERED

    def figures(self) -> np.ndarray:
        return self._figures.all().reshape(-1, 5)

    def pairs(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(links, how many per piece); a link is a's id * 2^32 + b's id."""
        ends = self._ends.all()
        n = ends[pieces + 1] - ends[pieces]
        return self._pairs.all()[runs(ends[pieces], n)], n

    def _changed(self, piece: str, a: np.ndarray, b: list[int]) -> bool:
        return any(b"".join(map(tokens.__getitem__, ids)) != piece.encode()
                   for tokens, ids in ((self._bytes_a, a.tolist()), (self._bytes_b, b)))

    def _spelled(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray, ends: np.ndarray) -> list[str]:
        """The groups as text, for pieces that end after so many tokens of both sides."""
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[cuts[:, 0] - 1] = last_b[cuts[:, 1] - 1] = True
        # A group's tokens follow those of all groups before it, a's side first.
        sizes = np.diff(cuts, axis=0, prepend=[[0, 0]])
        order = np.empty(len(a) + len(b), object)
        order[np.arange(len(a)) + np.repeat(cuts[:, 1] - sizes[:, 1], sizes[:, 0])] = np.where(
            last_a, self._names["|"][a], self._names[","][a])
        order[np.arange(len(b)) + np.repeat(cuts[:, 0], sizes[:, 1])] = np.where(last_b, self._names[";"][b], self._names[","][b])
        tokens, places = order.tolist(), ends.tolist()
        return ["".join(tokens[x:y]) for x, y in zip([0, *places], places)]

    def learn(self, pieces: list[str]) -> None:
        """Align pieces that begin with a space, or are empty."""
        found_b = self._b.encode([p[1:] for p in pieces], num_threads=1)
        a, cuts_a = self._a.encode_joined(pieces)
        lengths_a, lengths_b = np.diff(cuts_a), np.array([len(b) for b in found_b], np.int64)
        b = np.fromiter(chain.from_iterable(found_b), np.int64, lengths_b.sum())
        a = a.astype(np.int64)
        figures = np.zeros((len(pieces), 5), np.int64)
        whole = "".join(pieces).encode()
        if any(b"".join(map(tokens.__getitem__, ids.tolist())) != whole for tokens, ids in ((self._bytes_a, a), (self._bytes_b, b))):
            # A tokenizer changed some piece: those have no tokens here, and mark their documents.
            figures[:, 4] = [self._changed(p, x, y) for p, x, y in zip(pieces, np.split(a, cuts_a[1:-1]), found_b)]
            same = figures[:, 4] == 0
            a, b = a[np.repeat(same, lengths_a)], b[np.repeat(same, lengths_b)]
            lengths_a, lengths_b = lengths_a * same, lengths_b * same
        texts, n_links = [""] * len(pieces), np.zeros(len(pieces), np.int64)
        if len(a):
            to_a, to_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
            ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
            # The end of every piece is a shared cut, so all of them are aligned as one text.
            cuts = np.array(shared_cuts(ends_a.tolist(), ends_b.tolist()))
            texts = self._spelled(a, b, cuts, to_a + to_b)
            groups = np.searchsorted(cuts[:, 0], to_a, "right")
            link_a, link_b = overlaps(ends_a, ends_b)
            n_links = np.bincount(np.searchsorted(to_a, link_a, "right"), minlength=len(pieces))
            figures[:, :4] = np.stack((lengths_a, lengths_b, np.diff(groups, prepend=0), n_links), 1)
            self._pairs.append((a[link_a] << 32) | b[link_b])
        self._ends.append(self._ends.all()[-1] + np.cumsum(n_links))
        self._figures.append(figures.ravel())
        self.known.update(zip(pieces, range(len(self.groups), len(self.groups) + len(pieces))))
        self.groups += texts


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """The aligner of this process, which keeps what it learned from one task to the next."""
    return Aligner(tokenizer_json, model)


class Block:
    """Aligned documents as sequences of numbered pieces, with the links of each piece."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.chars = aligner, 0
        self.doc_ids, self.digests, self.figures, self.pieces, self.ends = [], [], [], [], [0]

    def add(self, doc_ids: list, texts: list[str]) -> None:
        aligner = self.aligner
        pieces, codes, cuts = cut_pieces([" " + t if t else "" for t in texts])
        aligner.learn([p for p in pieces if p not in aligner.known])
        numbers = np.fromiter(map(aligner.known.__getitem__, pieces), np.int64, len(pieces))[codes]
        figures = np.add.reduceat(aligner.figures()[numbers], cuts[:-1]) if len(numbers) else np.zeros((len(texts), 5), np.int64)
        groups, of_doc = aligner.groups, numbers.tolist()
        for i, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
            if figures[i, 4]:
                figures[i] = 0
                a = b
            spelled = "".join([groups[p] for p in of_doc[a:b]])[:-1]
            self.digests.append(hashlib.sha256(spelled.encode()).hexdigest() if spelled else "")
            self.pieces.append(numbers[a:b].astype(np.int32))
            self.ends.append(self.ends[-1] + b - a)
        self.doc_ids += doc_ids
        self.figures.append(figures[:, :4])
        self.chars += sum(map(len, texts))

    def row(self, number: int) -> pa.RecordBatch:
        used, pieces, n = np.unique(np.concatenate(self.pieces), return_inverse=True, return_counts=True)
        links, per_piece = self.aligner.pairs(used)
        pairs, places = np.unique(links, return_inverse=True)
        counts = np.bincount(places, np.repeat(n, per_piece), len(pairs)).astype(np.int64)
        figures = np.concatenate(self.figures).T
        values = (number, self.doc_ids, *figures, self.digests, self.ends[1:], packed(pieces),
                  np.cumsum(per_piece), packed(places), pairs, counts)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, BLOCK)], schema=BLOCK)


def _aligned(tokenizer_json: str, model: bytes):
    """Blocks of aligned documents, as a function for ``mapInArrow``."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(tokenizer_json, model), TaskContext.get().partitionId() << 32
        block = None
        for batch in batches:
            # Texts leave Arrow's memory in runs of about CHARS bytes.
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // CHARS)) + 1).tolist(), batch.num_rows]
            for at, until in zip(cuts, cuts[1:]):
                rows = batch.slice(at, until - at)
                if not rows.num_rows:
                    continue
                if block and (aligner.full or block.chars > BLOCK_CHARS):
                    yield block.row(number)
                    number, block = number + 1, None
                if block is None:
                    if aligner.full:
                        aligner.forget()
                    block = Block(aligner)
                block.add(rows["id"].to_pylist(), [t or "" for t in rows["text"].to_pylist()])
                pa.default_memory_pool().release_unused()
        if block:
            yield block.row(number)
            block = None
        # An idle worker keeps its memory while later stages run, so one that is half full starts anew.
        if len(aligner.known) > REMEMBERED // 2:
            aligner.forget()
            pa.default_memory_pool().release_unused()
    return align


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The figures of each document, once its block knows the count of every pair."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch[name][row] for name in batch.schema.names}
            doc_ids, ends = block["doc_ids"].values, block["doc_ends"].values.to_numpy()
            totals = np.zeros((len(ends), 2), np.int64)
            if block["answers"].is_valid:
                answers = block["answers"].values
                of_pair = np.zeros((len(answers), 2), np.int64)
                of_pair[answers.field("place").to_numpy()] = np.stack(
                    (answers.field("best").to_numpy(zero_copy_only=False), answers.field("total").to_numpy()), 1)
                links = np.concatenate(([[0, 0]], np.cumsum(of_pair[unpacked(block["links"].as_py())], 0)))
                of_piece = np.diff(links[np.concatenate(([0], block["piece_ends"].values.to_numpy()))], axis=0)
                pieces = np.concatenate(([[0, 0]], np.cumsum(of_piece[unpacked(block["pieces"].as_py())], 0)))
                totals = np.diff(pieces[np.concatenate(([0], ends))], axis=0)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *(block[c].values for c in ("n_a", "n_b", "n_groups", "n_links")),
                 pa.array(totals[:, 0]), pa.array(totals[:, 1]), block["digests"].values],
                names=[c.split()[0] for c in RESULT.split(", ")])


def align_documents(docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over every whole text; returns (documents, pairs).

    ``documents`` has one row per input row: id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the most
    frequent one of its b, ties included), count_sum (the pairs' counts, summed over the links) and
    groups_sha256 (of the groups spelled as ``a1,a2|b1;a3|b2,b3``).
    ``pairs`` has (a, b, count, best) for every two ids that are linked anywhere: a map between the two vocabularies.

    Strings of special tokens are plain text. Null and empty texts, and texts that a tokenizer does
    not give back unchanged, have no tokens: zeros and an empty digest. An empty table gives no rows.
    """
    blocks = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(_aligned(tokenizer_json, model), BLOCK_DDL), "aligned")
    in_block = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    totals = stored(in_block.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    # One row per id of a vocabulary.
    highest = totals.groupBy(b_id.alias("b")).agg(F.max("total").alias("highest"))
    counted = totals.withColumn("b", b_id).join(F.broadcast(highest), "b").withColumn("best", F.col("total") == F.col("highest"))
    answers = in_block.join(counted, "pair").groupBy("block").agg(
        F.collect_list(F.struct("place", "total", "best")).alias("answers"))
    scored = blocks.drop("pairs", "counts").join(answers, "block", "left").mapInArrow(_scored, RESULT)
    return scored.withColumnRenamed("id", id_col), counted.select(
        F.shiftright("pair", 32).alias("a"), "b", F.col("total").alias("count"), "best")
