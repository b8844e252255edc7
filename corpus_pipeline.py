"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents that the next
one works on; the last returns an index of the tokens written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.decontamination import find_overlaps
from pricewatch.llm.frames import new_folder, read_corpus, stored
from pricewatch.llm.jobs import SOURCE_WEIGHTS, tokenizer_file
from pricewatch.llm.language import identify, train
from pricewatch.llm.mixing import mix_sources
from pricewatch.llm.near_dedup import near_duplicates
from pricewatch.llm.token_store import read_index, write_tokens


#: A benchmark item of fewer words than PHRASE that more than COMMON of the documents hold is an everyday phrase.
PHRASE, COMMON = 8, 0.01


def row_key(docs: DataFrame) -> Column:
    """What tells rows apart: a hash of id and text, so that null and repeated ids do not mix rows up."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _keyed(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(row_key(docs).alias("doc_id"), docs["text"], *(docs[c] for c in columns))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(keys, row_key(docs) == keys["rejected"], "left_anti")


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language, and fill in the language where it is missing.

    Rejected are texts that are null or have no letter. A low score alone rejects nothing, since clean
    texts of rare words have one, too. The languages are learned from the documents that name theirs;
    if none does, there is nothing to judge by and all documents stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    found = stored(identify(_keyed(docs), model), "languages")
    kept = _without(docs, found.where("lang_pred = 'und'"))
    unnamed = kept.where(kept["lang"].isNull())
    predicted = found.groupBy(F.col("doc_id").alias("key")).agg(F.first("lang_pred").alias("predicted"))
    named = unnamed.join(predicted, row_key(unnamed) == predicted["key"]).select(
        *(predicted["predicted"].alias(c) if c == "lang" else unnamed[c] for c in docs.columns))
    return kept.where(kept["lang"].isNotNull()).unionAll(named)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, and one of rows that repeat."""
    kept = _without(docs, stored(near_duplicates(_keyed(docs)).where("not kept").select("doc_id").distinct(), "near-copies"))
    counts = kept.groupBy(row_key(kept).alias("doc_id")).count()
    repeated = stored(counts.where("count > 1").select("doc_id"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    keys = repeated.select(F.col("doc_id").alias("repeated"))
    again = kept.join(keys, row_key(kept) == keys["repeated"], "left_semi")
    return _without(kept, repeated).unionAll(again.dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage.

    Short items that many documents hold say nothing about a leak and are spared. A table
    ``everyday-phrases`` in the shared folder lists them with the number of their documents.
    """
    found = stored(find_overlaps(_keyed(docs), read_corpus(spark, data_dir, "benchmark")), "overlaps")
    limit = COMMON * docs.count()
    phrases = stored(found.where(F.col("n_words") < PHRASE).select("item_id", "doc_id").distinct().groupBy("item_id")
                     .agg(F.count("*").alias("docs")).where((F.col("docs") > limit) & (F.col("docs") > 1)), "everyday-phrases")
    leaks = found.join(phrases.select(F.col("item_id").alias("phrase")), F.col("item_id").eqNullSafe(F.col("phrase")), "left_anti")
    return _without(docs, stored(leaks.select("doc_id").distinct(), "leaks"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their weights.

    Rows that repeat id and text are all emitted as often as the most frequent of them.
    """
    drawn = stored(mix_sources(_keyed(docs, "source"), SOURCE_WEIGHTS).where("copies > 0")
                   .groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies")), "copies")
    kept = docs.join(drawn, row_key(docs) == drawn["key"])
    return kept.select(F.explode(F.array_repeat(F.struct(*(docs[c] for c in docs.columns)), drawn["copies"].cast("int")))
                       .alias("row")).select("row.*")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as tokens and return the index: doc_id, start, n_tokens, ids_crc32."""
    folder = new_folder(spark, "tokens")
    write_tokens(docs, folder, tokenizer_file())
    return read_index(spark, folder)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
