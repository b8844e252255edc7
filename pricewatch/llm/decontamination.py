"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed hashes some of eight neighbouring words and ignores the others, so a hit
survives replaced words. Hits only say where to look: what counts is how many
words agree when the passage is laid over the document there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.frames import bounded_broadcast, stored

#: Positions that a seed compares. Whichever two of WINDOW words are replaced, one of these seeds still hits.
SEEDS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 8
#: Further seeds for passages of so many words (from, to), where those of SEEDS miss replaced words or do not fit. With
#: them one seed hits whichever words are replaced, up to the number that an overlap may lack.
SHORT_SEEDS = {
    (1, 1): ((0,),), (2, 2): ((0, 1),), (3, 3): ((0, 1, 2),),
    (4, 7): ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)),
    (8, 12): ((0, 1, 2, 4, 5), (0, 1, 4, 6, 7)),
}
#: An overlap has WINDOW words, or the whole passage if shorter, of which PERCENT % or more agree.
WINDOW, PERCENT = 13, 80
#: Benchmark seeds, or documents with hits, that are sent to every executor (about 40 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


#: A letter of a script that puts no spaces between words. The range holds them all and rules out most other letters fast.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[" + "".join(rf"\p{{Is{script}}}" for script in """Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar
    Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese""".split()) + r"]&&\p{L}]\p{M}*"


def _words(text: Column) -> Column:
    """A hash for each word: a run of letters, marks and digits, in lower case, or one letter of UNSPACED."""
    words = F.array_remove(F.split(F.lower(F.regexp_replace(text, UNSPACED, " $0 ")), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeded(table: DataFrame, seeds: Sequence[Sequence[int]]) -> DataFrame:
    """Rows (id, seed, place) of a table (id, words): every seed at every place where it fits; null where it does not."""
    shortest = min(seed[-1] for seed in seeds)
    places = F.greatest(F.size("words") - shortest, F.lit(0))
    compared = sorted({at for seed in seeds for at in seed})
    # The words that a seed may compare stand side by side in one row for each place, so the
    # seeds are plain expressions of that row.
    shifted = F.arrays_zip(*(F.slice("words", at + 1, places).alias(f"w{at}") for at in compared))
    rows = table.select("id", F.posexplode(shifted).alias("place", "near"))

    def hashed(seed: Sequence[int]) -> Column:
        value = F.xxhash64(F.lit(sum(1 << at for at in seed)), *(F.col(f"near.w{at}") for at in seed))
        return value if seed[-1] == shortest else F.when(F.col(f"near.w{seed[-1]}").isNotNull(), value)

    return rows.select("id", "place", F.explode(F.array(*map(hashed, seeds))).alias("seed"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, seeds: Sequence[Sequence[int]] = SEEDS,
                  id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every place where a document holds a benchmark passage or a good part of it.

    A passage counts however short it is, so one of a single common word is found
    in most documents. Null texts, and those without a word, match nothing. A
    passage that occurs twice in a document gives two rows. Rows that repeat an id
    and a text give one.

    Returns id, item id, first_word (where the passage begins in the document,
    negative if its beginning is missing), n_words (of the passage), n_equal
    (words that agree).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = stored(benchmark.select(F.col(item_col).alias("id"), _words(F.col(item_text_col)).alias("words"))
                   .where(F.size("words") > 0).distinct(), "passages")
    # Documents are searched by the seeds of short passages only if there are such passages.
    length = F.size("words")
    lengths = {r[0] for r in items.select(F.least(length, F.lit(WINDOW))).distinct().collect()}
    short = {(a, b): more for (a, b), more in SHORT_SEEDS.items() if any(a <= n <= b for n in lengths)}
    seeded = _seeded(items.where(length >= SPAN), seeds)
    for (a, b), more in short.items():
        seeded = seeded.union(_seeded(items.where(length.between(a, b)), more))
    passages = stored(seeded.where("seed is not null").withColumnsRenamed({"id": "item", "place": "item_place"}), "passage-seeds")
    used = [*(seeds if not lengths or max(lengths) >= SPAN else ()), *(seed for more in short.values() for seed in more)]
    found = _seeded(texts.select("id", _words(F.col("text")).alias("words")), list(dict.fromkeys(used)))
    hits = stored(found.join(bounded_broadcast(passages, BROADCAST_ROWS), "seed")
                  .select("id", "item", (F.col("place") - F.col("item_place")).alias("first_word")).distinct(), "hits")

    # Only documents with a hit are read again.
    concerned = stored(hits.select("id").distinct(), "documents-with-hits")
    again = (texts.join(bounded_broadcast(concerned, BROADCAST_ROWS), "id", "left_semi")
             .select("id", _words(F.col("text")).alias("words")))
    laid = (hits.join(again, "id").join(items.select(F.col("id").alias("item"), F.col("words").alias("passage")), "item")
            .select("id", "item", "first_word", F.size("passage").alias("n_words"), F.transform(
                "passage", lambda w, i: F.when(F.get("words", F.col("first_word") + i) == w, 1).otherwise(0)).alias("equal")))
    width = F.least(F.lit(WINDOW), F.col("n_words"))
    agree = F.exists(F.sequence(F.lit(1), F.col("n_words") - width + 1), lambda at: F.aggregate(
        F.slice("equal", at, width), F.lit(0), lambda a, x: a + x) * 100 >= width * PERCENT)
    return (laid.where(agree)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "first_word", "n_words",
                    F.aggregate("equal", F.lit(0), lambda a, x: a + x).alias("n_equal")).distinct())
