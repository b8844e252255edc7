"""Packing keeps every token once, in full sequences."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewatch.llm.jobs import tokenizer_file
from pricewatch.llm.packing import Packer, pack_documents, whole_sequences


def test_packer_cuts_only_when_nothing_fits():
    packer = Packer(10, 2)
    for doc, n in enumerate([6, 7, 3, 4, 25, 5]):
        packer.add(doc, 0, n)
    # 3 joins 7 and 4 joins 6, which fills both; 25 gives two whole windows, and 5 fits beside the rest.
    assert packer.closed == [[(1, 0, 7), (2, 0, 3)], [(0, 0, 6), (3, 0, 4)], [(4, 0, 10)], [(4, 10, 20)], [(4, 20, 25), (5, 0, 5)]]
    assert packer.merge() == []
    for doc in range(3):
        packer.add(doc, 0, 6)
    # Nothing fits the third, so the first takes four of its tokens.
    assert packer.closed[5:] == [[(0, 0, 6), (2, 0, 4)]]
    assert packer.merge() == [(1, 0, 6), (2, 4, 6)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_pieces_give_back_every_document(spark, partitions):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["some", "words", "unheardof", "\n", "é"], k=int(rng.paretovariate(0.8) * 9) % 4000)), i)
            for i in range(300)]
    rows += [(None, "no id", 1), (900, None, 2), (901, "", 3), (902, "long " * 30_000, 4), (5, "same id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(partitions)
    pieces = pack_documents(docs, tokenizer_file(), length=64, open_windows=4).cache()
    assert pieces.columns == ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    whole = Tokenizer.from_str(tokenizer_file())
    expected = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows if i not in (None, 5)}
    found = {}
    for p in sorted(pieces.collect(), key=lambda p: p["start"]):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        if p["doc_id"] in expected:
            assert p["start"] == len(found.setdefault(p["doc_id"], [])) and p["doc_tokens"] == len(expected[p["doc_id"]])
            found[p["doc_id"]] += ids
    assert found == expected
    sequences = whole_sequences(pieces).collect()
    assert sorted(s["n_tokens"] for s in sequences)[1:] == [64] * (len(sequences) - 1)
    assert all(len(s["ids"]) == 4 * s["n_tokens"] for s in sequences)
    gaps = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert gaps.where("n <> end").count() == 0
    pieces.unpersist()


def test_an_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file()).count() == 0
