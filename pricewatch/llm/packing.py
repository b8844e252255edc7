"""Documents packed into token sequences of a fixed length, with little padding and few cuts.

Each partition packs its documents as they come, in bounded space: it keeps a
fixed number of windows open and places a document's tokens where they fit best.
When they fit nowhere, the fullest window takes as many as it has room for and is
closed. What stays open at the end is merged, within each partition and then
over all of them, so that one sequence of the whole table may end short.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.frames import part_offsets, stored
from pricewatch.llm.pieces import ID, piece_encoder

#: Characters of text that are encoded together.
CHARS = 1 << 22
#: Partition k numbers its sequences from k * SEQUENCES on; those merged from several come after all partitions.
SEQUENCES, MERGED = 1 << 40, 1 << 62
PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()), ("open_part", pa.int32())])


class Packer:
    """Places runs of tokens in windows of ``length``, of which at most ``open_windows`` are open at a time.

    A run is (document, start, end); ``closed`` collects finished windows, each a list of runs.
    """

    def __init__(self, length: int, open_windows: int):
        self.length, self.open_windows, self.closed = length, open_windows, []
        # (free space, number) of each open window in ascending order, and its runs by number.
        self._free: list[tuple[int, int]] = []
        self._runs: dict[int, list] = {}
        self._opened = 0

    def _place(self, at: int, doc, start: int, end: int) -> None:
        free, window = self._free.pop(at)
        self._runs[window].append((doc, start, end))
        if free > end - start:
            insort(self._free, (free - end + start, window))
        else:
            self.closed.append(self._runs.pop(window))

    def add(self, doc, start: int, end: int) -> None:
        """Place tokens start to end of a document; whole windows' worth of them stand alone."""
        while end - start >= self.length:
            self.closed.append([(doc, start, start + self.length)])
            start += self.length
        while start < end:
            at = bisect_left(self._free, (end - start,))
            if at == len(self._free) and at < self.open_windows:
                self._opened += 1
                self._free.append((self.length, self._opened))  # No other window has as much room.
                self._runs[self._opened] = []
            if at < len(self._free):
                return self._place(at, doc, start, end)
            taken = self._free[0][0]
            self._place(0, doc, start, start + taken)
            start += taken

    def merge(self) -> list:
        """Fill the open windows from each other, the fullest first; returns the runs of the one left over."""
        limit = self.open_windows
        while len(self._free) > 1:
            _, emptiest = self._free.pop()
            self.open_windows = len(self._free)
            for run in self._runs.pop(emptiest):
                self.add(*run)
        self.open_windows = limit
        return self._runs.pop(self._free.pop()[1]) if self._free else []


def _packed(tokenizer_json: str, length: int, open_windows: int, end_id: int):
    """Pieces of one partition's documents, as a function for ``mapInArrow``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, packer = piece_encoder(tokenizer_json), TaskContext.get().partitionId(), Packer(length, open_windows)
        end, closed = end_id.to_bytes(ID.itemsize, "little"), 0

        def rows(windows: list[list], open_part: int | None = None) -> pa.RecordBatch:
            out = []
            for number, runs in enumerate(windows, part * SEQUENCES + closed):
                offset = 0
                for (doc_id, n, held_from, data), a, b in runs:
                    out.append((doc_id, a, b - a, n, number, offset,
                                data[(a - held_from) * ID.itemsize:(b - held_from) * ID.itemsize], open_part))
                    offset += b - a
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES)

        for batch in batches:
            doc_ids, texts = batch["id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
            at = 0
            while at < len(texts):
                until, chars = at, 0
                while until < len(texts) and chars < CHARS:
                    chars, until = chars + len(texts[until]), until + 1
                for doc_id, data in zip(doc_ids[at:until], encoder.encode(texts[at:until])):
                    data += end
                    n = len(data) // ID.itemsize
                    whole = n // length * length
                    packer.add((doc_id, n, 0, data), 0, whole)
                    # Open windows hold on to the rest alone, not to the whole document.
                    packer.add((doc_id, n, whole, data[whole * ID.itemsize:]), whole, n)
                if packer.closed:
                    yield rows(packer.closed)
                    closed, packer.closed = closed + len(packer.closed), []
                at = until
        left = packer.merge()
        if packer.closed:
            yield rows(packer.closed)
        if left:
            yield rows([left], part)
    return pack


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 1024, open_windows: int = 64,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text (null: empty), add ``end_id``, and pack all tokens into sequences of ``length``.

    Returns one row per piece of a document: id, start (its document's tokens
    before it), length, doc_tokens, sequence_id, offset (its place in the sequence)
    and ids (little-endian unsigned 32-bit integers). Every sequence is full, but for one at
    most. Rows are packed one by one, so null and repeated ids are kept apart
    by their rows; other columns are ignored. An empty table gives no rows.
    """
    schema = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, open_part int")
    packed = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(_packed(tokenizer_json, length, open_windows, end_id), schema), "packed")
    # One window at most is left of each partition. Laid end to end, they are cut into full ones.
    left = packed.where("open_part is not null").withColumnRenamed("open_part", "part")
    place = F.col("tokens") + F.col("offset")
    first = F.floor(place / length)
    last = F.floor((place + F.col("length") - 1) / length)
    low, high = F.greatest(place, F.col("window") * length), F.least(place + F.col("length"), (F.col("window") + 1) * length)
    merged = (left.join(part_offsets(left, tokens=F.sum("length")), "part")
              .withColumn("window", F.explode(F.sequence(first, last)))
              .select("id", (F.col("start") + low - place).alias("start"), (high - low).alias("length"), "doc_tokens",
                      (F.lit(MERGED) + F.col("window")).alias("sequence_id"), (low - F.col("window") * length).alias("offset"),
                      F.substring("ids", ((low - place) * ID.itemsize + 1).cast("int"), ((high - low) * ID.itemsize).cast("int")).alias("ids")))
    return (packed.where("open_part is null").drop("open_part").unionByName(merged).withColumnRenamed("id", id_col))


def whole_sequences(pieces: DataFrame) -> DataFrame:
    """One row (sequence_id, n_tokens, ids, lengths) per sequence; ``lengths`` tells where its documents meet."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.length", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_tokens"),
        F.aggregate("parts.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"), F.col("parts.length").alias("lengths"))
