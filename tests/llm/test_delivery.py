"""Mixing, sharding, token stores and the whole pipeline."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pricewatch.llm.frames import new_folder, read_corpus
from pricewatch.llm.jobs import tokenizer_file
from pricewatch.llm.mixing import mix_sources
from pricewatch.llm.perfect_hash import PerfectHash
from pricewatch.llm.pieces import PieceEncoder
from pricewatch.llm.sharding import byte_balanced_shards
from pricewatch.llm.token_store import read_documents, read_index, write_tokens

TEXTS = [(3, "Two  spaces\tand a tab"), (1, "plain words here"), (2, None), (4, ""), (9, "ß é\n\n end "), (9, "ß é\n\n end "),
         (5, "long text " * 50_000)]


def test_mix_reaches_the_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * min(int(rng.paretovariate(1.1) * 20), 3000), f"s{i % 5}" if i % 11 else None) for i in range(1500)]
    rows += [(2000 + i, "few words", "tiny") for i in range(3)] + [(3000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, [1, 2, 3]).toPandas()
    assert len(found) == len(rows) and found["copies"].max() <= 3
    assert abs(found.groupby("source_size")["target"].first().sum() - found["size"].sum()) < 1e-3
    large = found[found["source_size"] > 100].groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert (abs(large["taken"] / large["target"] - 1) < 0.02).all()
    assert (found[found["source_size"] == 6]["copies"] == 3).all()
    again = mix_sources(docs.repartition(5), [1, 2, 3]).toPandas()
    assert found.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert mix_sources(docs.limit(0), [1]).count() == 0


def test_shards_are_balanced_and_contiguous(spark):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(2000)] + [(None, None), (5, "again")]
    found = byte_balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    bounds = found.groupby("shard")["doc_id"].agg(["min", "max"])
    assert (bounds["max"][:-1].values <= bounds["min"][1:].values).all()
    assert byte_balanced_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0


def test_pieces_encode_like_whole_texts():
    whole = Tokenizer.from_str(tokenizer_file())
    rng = random.Random(1)
    parts = ["a", "B1", " ", "  ", "\n", "\t", "\0", "é", "'s", " ", " ", "\x1c", "中文", "!!", "\r\n", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += ["a word<|endoftext|> more", "a <|endoftext|>, <|endoftext|>\n<|endoftext|>", "   ", "x   y \n \n z", "end.'tis", "²a.b", "one, two,\nThree"]
    for special_as_text in (False, True):
        encoder, whole.encode_special_tokens = PieceEncoder(tokenizer_file(), special_as_text), special_as_text
        expected = [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch(texts, add_special_tokens=False)]
        assert encoder.encode(texts) == expected
        assert encoder.encode(texts) == expected  # from memory


def test_token_store_round_trip(spark):
    folder = new_folder(spark, "tokens")
    write_tokens(spark.createDataFrame(TEXTS, "doc_id long, text string"), folder, tokenizer_file())
    whole, start = Tokenizer.from_str(tokenizer_file()), 0
    found = sorted(read_index(spark, folder).collect(), key=lambda r: r["start"])
    for row, (doc_id, text) in zip(found, sorted(TEXTS, key=lambda x: x[0]), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    one = read_documents(spark, folder, [1]).collect()
    assert [r["ids"] for r in one] == [[*whole.encode("plain words here", add_special_tokens=False).ids, 0]]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 50_000).astype(np.uint64))
    assert np.array_equal(np.sort(PerfectHash.build(keys).find(keys)), np.arange(len(keys)))


def test_pipeline_stages_keep_clean_documents(spark, sf0001):
    docs = read_corpus(spark, sf0001, "documents")
    assert [len(stage) for stage in corpus_pipeline.STAGES] == [2] * 5
    before = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, before, sf0001)
        assert after.columns == docs.columns and 0.75 * before.count() < after.count() <= before.count()
        before = after


def test_pipeline_gives_gapless_tokens(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001).toPandas().sort_values("start")
    assert found["start"].tolist() == (found["n_tokens"].cumsum() - found["n_tokens"]).tolist()
