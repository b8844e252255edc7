"""The corpus operations applied to the tables of a data folder.

Each job takes (spark, data_dir), where data_dir holds the input tables as
<name>.parquet, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.alignment import align_documents
from pricewatch.llm.decontamination import find_overlaps
from pricewatch.llm.divergence import source_divergence
from pricewatch.llm.exact_dedup import DigestIndex, deduplicate
from pricewatch.llm.frames import new_folder, read_corpus
from pricewatch.llm.language import identify, train
from pricewatch.llm.line_dedup import drop_common_lines
from pricewatch.llm.main_text import extract_main_text
from pricewatch.llm.mixing import mix_sources
from pricewatch.llm.near_dedup import near_duplicates
from pricewatch.llm.packing import pack_documents
from pricewatch.llm.sharding import byte_balanced_shards
from pricewatch.llm.surrogates import replace_entities
from pricewatch.llm.token_store import read_index, write_tokens

#: Weights of the sources in a mix, given out in turn.
SOURCE_WEIGHTS = [1, 2, 3]


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names, as JSON text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def piece_model() -> bytes:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into a token store and list it: doc_id, start, n_tokens, ids_crc32."""
    folder = new_folder(spark, "tokens")
    write_tokens(read_corpus(spark, data_dir, "documents"), folder, tokenizer_file())
    return read_index(spark, folder)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced: doc_id, text, n_entities.

    The key comes from the setting ``spark.pricewatch.surrogateKey``. Without
    it a fixed key applies, which is no secret: set it before sharing results.
    """
    key = spark.conf.get("spark.pricewatch.surrogateKey", "unset")
    return replace_entities(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), key)


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that ten or more share: doc_id, n_lines, n_dropped, kept_sha256."""
    return drop_common_lines(read_corpus(spark, data_dir, "documents"), min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.col("text_sha256").alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them: doc_id, held_out, lang_pred, score."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a weighted mix of the sources takes: doc_id, size, source_size, target, taken."""
    return mix_sources(read_corpus(spark, data_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    return byte_balanced_shards(read_corpus(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when each text is kept once: doc_id, keep_id, group_size, kept, text_sha256."""
    index = DigestIndex(spark, new_folder(spark, "digest-index"))
    return deduplicate(read_corpus(spark, data_dir, "documents"), index)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs: doc_id, n_shingles, component_id, kept."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"), length=2, percent=80)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: doc_id, item_id, first_word, n_words, n_equal."""
    return find_overlaps(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file(), length=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words: lang, source, part, item, value, rank."""
    return source_divergence(read_corpus(spark, data_dir, "documents"), min_docs=10, top=10)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' ids cover each document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""
    return align_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file(), piece_model())[0]
