"""Language identification by words first, then ever shorter character n-grams.

A known word scores with its log frequency in each language. A word never seen
in training scores with its longest n-grams that are known.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.frames import stored
from pricewatch.llm.word_hashes import Runs, edges

#: Lengths of the n-grams that unseen words fall back to, in this order.
GRAMS = (5, 4, 3, 2, 1)
#: Characters handled at a time.
CHUNK = 1 << 18
#: A count that no word reaches.
NEVER = (1 << 63) - 1

_letters = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters, by Python's own character data."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters[codes]


class _Words:
    """The words (runs of letters, lower case) of some texts, as hashes."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(texts).lower()
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.starts, self.ends = edges(_is_letter(codes))
        self._runs = Runs(codes)
        self.hashes = self._runs.hashes(self.starts, self.ends)

    def grams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """All n-grams of the chosen words: the place of their word in ``words``, and their hashes."""
        counts = np.maximum(self.ends[words] - self.starts[words] - n + 1, 0)
        owner = np.repeat(np.arange(len(words)), counts)
        starts = self.starts[words][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Lengths are part of a hash, so n-grams and words of n letters are told apart by this mark.
        return owner, self._runs.hashes(starts, starts + n) ^ np.uint64(n)


def _chunks(texts: pd.Series) -> Iterator[tuple[np.ndarray, _Words]]:
    """(number of the text of each word, words) for texts taken together; long texts are cut at white space."""
    owners, parts, size = [], [], 0

    def ready() -> tuple[np.ndarray, _Words]:
        words = _Words(parts)
        # Lower case can be longer than the text, so lengths are taken after it.
        bounds = np.cumsum([len(p.lower()) + 1 for p in parts])
        return np.array(owners)[np.searchsorted(bounds, words.starts, side="right")], words

    for i, text in enumerate(texts):
        text, at = text or "", 0
        while at < len(text):
            cut = len(text)
            if cut - at > CHUNK:
                cut = min((x for x in (text.find(" ", at + CHUNK), text.find("\n", at + CHUNK)) if x > 0), default=cut)
            owners.append(i)
            parts.append(text[at:cut])
            size += cut - at
            at = cut
            if size >= CHUNK:
                yield ready()
                owners, parts, size = [], [], 0
    if parts:
        yield ready()


@dataclass
class LanguageModel:
    """Per language, log frequencies of words and n-grams; ``tables`` go by length, words under 0."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def _look_up(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, scores = self.tables[length]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((len(hashes), len(self.languages)), np.float32)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, scores[at]

    def scores(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Per text: summed log scores by language, and the number of words."""
        total, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for owner, words in _chunks(texts):
            known, score = self._look_up(0, words.hashes)
            score = np.where(known[:, None], score, 0).astype(np.float64)
            missing = np.flatnonzero(~known)
            for n in GRAMS:
                if not len(missing):
                    break
                of, hashes = words.grams(missing, n)
                found, values = self._look_up(n, hashes)
                hits = np.bincount(of[found], minlength=len(missing))
                for k in range(len(self.languages)):
                    sums = np.bincount(of[found], values[found, k], minlength=len(missing))
                    score[missing, k] = sums / np.maximum(hits, 1)
                missing = missing[hits == 0]
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(owner, score[:, k], minlength=len(texts))
            counts += np.bincount(owner, minlength=len(texts))
        return total, counts


def _least_counts(counted: DataFrame, languages: list[str], entries: int) -> dict[tuple[int, int], int]:
    """By length and language: the count from which on at most ``entries`` words or n-grams are as frequent.

    Only one row for each different count takes part in the running sum.
    """
    same = (counted.select("length", F.posexplode(F.array(*(F.col(f"`{x}`") for x in languages))).alias("lang", "n"))
            .where("n > 0").groupBy("length", "lang", "n").agg(F.count("*").alias("keys")))
    down = Window.partitionBy("length", "lang").orderBy(F.desc("n"))
    within = same.withColumn("keys", F.sum("keys").over(down)).where(F.col("keys") <= entries)
    return {(r["length"], r["lang"]): r["n"] for r in within.groupBy("length", "lang").agg(F.min("n").alias("n")).collect()}


def train(labelled: DataFrame, docs_per_language: int = 4000, entries: int | None = 50_000,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the whole texts of about ``docs_per_language`` documents of each language.

    They are chosen by a hash of their ids; a language with fewer documents
    gives all. Of its words, and of its n-grams of each length, every language
    keeps the most frequent, ``entries`` at most; those that tie for the last places all go.
    So the model's size does not depend on the corpus, and no language crowds
    out another. With ``entries=None`` it keeps all of them.
    Rows without a language or text teach nothing.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    shares = {r[0]: min(1.0, docs_per_language / r[1]) for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], {})
    share = F.element_at(F.create_map(*(F.lit(x) for item in shares.items() for x in item)), F.col(lang_col))
    chosen = labelled.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, words in _chunks(texts):
                    for n in (0, *GRAMS):
                        hashes = words.grams(np.arange(len(words.hashes)), n)[1] if n else words.hashes
                        keys, counts = np.unique(hashes, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "length": n, "key": keys.view(np.int64), "n": counts})

    counted = stored(chosen.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
               .mapInPandas(count, "lang string, length int, key long, n long")
               .groupBy("length", "key").pivot("lang", languages).agg(F.sum("n")).na.fill(0), "word-counts")
    least = {} if entries is None else _least_counts(counted, languages, entries)
    tables = {}
    for n in (0, *GRAMS):
        frequent = F.lit(False)
        for k, lang in enumerate(languages):
            frequent |= F.col(f"`{lang}`") >= (1 if entries is None else least.get((n, k), NEVER))
        rows = counted.where((F.col("length") == n) & frequent).toPandas()
        keys, counts = rows["key"].to_numpy(np.int64).view(np.uint64), rows[languages].to_numpy(np.float64)
        order = np.argsort(keys)
        # One is added to each count, so that no word rules a language out.
        tables[n] = keys[order], np.log((counts + 1) / (counts.sum(0) + len(counts) + 1))[order].astype(np.float32)
    return LanguageModel(languages, tables)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of each whole text from the text alone.

    Returns one row per document: id, lang_pred, score (the chosen language's
    share when each language weighs as the geometric mean of its word scores).
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language. Ties go to the first
    language in code-point order.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not model.languages:
                yield pd.DataFrame({"id": batch["id"], "lang_pred": "und", "score": 0.0})
                continue
            total, counts = model.scores(batch["text"])
            mean = total / np.maximum(counts, 1)[:, None]
            weight = np.exp(mean - mean.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            share = weight[np.arange(len(best)), best] / weight.sum(axis=1)
            yield pd.DataFrame({"id": batch["id"],
                                "lang_pred": np.where(counts > 0, np.array(model.languages, object)[best], "und"),
                                "score": np.where(counts > 0, share, 0.0)})

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
