"""How far the sources of a language differ in their words, and which words set a source apart.

Arrow kernels count the terms of each batch of texts, and Spark merges these
partial counts into stored shards of terms. Each shard then adds its terms' share
to the divergence of every two sources. All arithmetic is on integers, so the
result is the same however the table is divided.

A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower
case. A group is a language's source, or the whole language. A term that occurs
``count`` times in a group has there the smoothed share, in billionths,
1 + floor(10^9 * (count + 2) / (N + 2 * V)), where V is the number of terms kept in the
language and N the group's occurrences of them. Shares p and q
diverge by floor((p - q)^2 / (p + q)).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.llm.frames import stored

# All that ends a term once A-Z is lowered.
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"
#: Bytes of text counted at a time, and cells of a table of counts by source and term.
TEXT_BYTES, CELLS = 1 << 24, 1 << 21
RESULT = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()),
                    ("item", pa.string()), ("value", pa.int64())])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about TEXT_BYTES of text."""
    number = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, docs) of each run of texts."""
    for batch in batches:
        for rows in _slices(batch):
            words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(rows["text"], "")), BETWEEN)
            terms = words.flatten().dictionary_encode()
            in_doc = pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices}).group_by(
                ["doc", "term"]).aggregate([([], "count_all")])
            counted = pa.table({
                "lang": rows["lang"].dictionary_encode().take(in_doc["doc"].combine_chunks()),
                "source": rows["source"].dictionary_encode().take(in_doc["doc"].combine_chunks()),
                "term": in_doc["term"], "count": in_doc["count_all"]})
            # Dictionaries cannot be keys of a group; their indices can.
            langs, sources = counted["lang"].combine_chunks(), counted["source"].combine_chunks()
            sums = pa.table({"lang": langs.indices, "source": sources.indices, "term": counted["term"],
                             "count": counted["count"]}).group_by(["lang", "source", "term"]).aggregate(
                [("count", "sum"), ("count", "count")]).combine_chunks()
            named = {"lang": langs.dictionary.take(sums["lang"].combine_chunks()),
                     "source": sources.dictionary.take(sums["source"].combine_chunks()),
                     "term": terms.dictionary.take(sums["term"].combine_chunks()),
                     "count": sums["count_sum"], "docs": sums["count_count"]}
            found = pa.table(named)
            # Text before the first or after the last term is no term.
            yield from found.filter(pc.not_equal(found["term"], "")).combine_chunks().to_batches()


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (counts + 2) / total), three digits at a time so that 64 bits hold every step."""
    digits, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        rest = rest * 1000
        digits, rest = digits * 1000 + rest // total, rest % total
    return digits + 1


def _between(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _divergences(groups: dict[str, tuple[list[str], np.ndarray, int]], top: int):
    """A shard's part of the divergences, as a function for ``mapInArrow``.

    ``groups`` has for each language its sources, their N and V.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _, _) in groups.items()}
        best: dict[tuple[str, str], list[tuple[int, bytes]]] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                names, occurrences, kept = groups[lang]
                step = max(1, CELLS // len(names))
                for at in range(0, rows.num_rows, step):
                    some = rows.slice(at, step)
                    uses = some["uses"]
                    counts = np.zeros((len(names), some.num_rows), np.int64)
                    counts[pc.index_in(pc.struct_field(uses.flatten(), "source"), pa.array(names)).to_numpy(),
                           pc.list_parent_indices(uses).to_numpy()] = pc.struct_field(uses.flatten(), "count").to_numpy()
                    p = shares(counts, (occurrences + 2 * kept)[:, None])
                    q = shares(counts.sum(0), occurrences.sum() + 2 * kept)
                    for i, name in enumerate(names):
                        pairs[lang][i, i + 1:] += _between(p[i], p[i + 1:]).sum(1)
                        places = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                        values = _between(p[i], q)[places]
                        if len(places) > top:
                            enough = values >= np.partition(values, -top)[-top]
                            places, values = places[enough], values[enough]
                        words = [w.encode() for w in some["term"].take(pa.array(places)).to_pylist()]
                        found = best.get((lang, name), []) + list(zip((-values).tolist(), words))
                        best[lang, name] = sorted(found)[:top]
        out = [(lang, names[i], "pair", names[j], int(found[min(i, j), max(i, j)]))
               for lang, found in pairs.items() for names in [groups[lang][0]]
               for i in range(len(names)) for j in range(len(names)) if i != j]
        out += [(lang, name, "term", word.decode(), -value) for (lang, name), words in best.items() for value, word in words]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), RESULT)], schema=RESULT)
    return compare


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the sources of each language by the terms that at least ``min_docs`` of its documents use.

    Returns (lang, source, part, item, value, rank). Part ``pair`` has the
    divergence from every other source of the language, summed over all its terms.
    Part ``term`` has the ``top`` terms that a source uses more than its language as a whole.
    Ranks start at 1 with the highest value; ties go by item.

    Null counts as an empty text, language or source. Sources without any term
    take part; an empty table gives no rows. The totals of the groups go to every
    task: there are as many as sources, far fewer than the result has rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = (texts.mapInArrow(count_terms, "lang string, source string, term string, count long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    shards = stored(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("uses"))
        .where(F.col("docs") >= min_docs).select("lang", "term", "uses"), "term-shards")
    used = shards.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("count").alias("n"))
    sources = stored(texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                     .join(shards.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang", "left")
                     .na.fill(0, ["n", "kept"]), "source-totals")
    groups: dict = {}
    for row in sources.orderBy("lang", "source").collect():
        groups.setdefault(row["lang"], ([], [], row["kept"]))
        groups[row["lang"]][0].append(row["source"])
        groups[row["lang"]][1].append(row["n"])
    groups = {lang: (names, np.array(n, np.int64), kept) for lang, (names, n, kept) in groups.items()}

    compared = shards.mapInArrow(_divergences(groups, top), "lang string, source string, part string, item string, value long")
    # Languages without a kept term have pairs, too, of value 0.
    others = sources.select("lang", F.col("source").alias("item"))
    every_pair = sources.select("lang", "source").join(others, "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = compared.unionByName(every_pair).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
