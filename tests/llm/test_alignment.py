"""The alignment of two tokenizers equals one worked out byte by byte."""

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from pricewatch.llm.alignment import _byte_values, align_documents, shared_cuts
from pricewatch.llm.jobs import piece_model, tokenizer_file


def plain(texts):
    """Per text: (ids a, ids b, groups, links) from whole texts, or None without tokens."""
    a_side, b_side = Tokenizer.from_str(tokenizer_file()), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    a_side.encode_special_tokens = True
    byte = _byte_values()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a_side.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_side.id_to_piece(i)]]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            yield None
            continue
        owner_a, owner_b = ([k for k, t in enumerate(tokens) for _ in t] for tokens in (bytes_a, bytes_b))
        links = sorted(set(zip(owner_a, owner_b)))
        groups, at_a, at_b = [], 0, 0
        for i in range(1, len(whole) + 1):
            if i == len(whole) or owner_a[i] != owner_a[i - 1] and owner_b[i] != owner_b[i - 1]:
                to_a, to_b = owner_a[i - 1] + 1, owner_b[i - 1] + 1
                groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
                at_a, at_b = to_a, to_b
        yield a, b, groups, [(a[i], b[j]) for i, j in links]


def test_shared_cuts_by_halving():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randrange(1, 40)
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randrange(n)), n}) for _ in range(2))
        assert shared_cuts(a, b) == [(a.index(e) + 1, b.index(e) + 1) for e in sorted(set(a) & set(b))]


def test_documents_and_pairs_equal_a_plain_alignment(spark):
    rng = random.Random(4)
    parts = ["The", "unheardof", "naïve", "中文字", " ", "  ", "   ", "\n", "\t", "é", "<|endoftext|>", "<s>", "🙂", "word", "don't", "x,y.", "1234", "\0"]
    texts = [(" " if rng.random() < 0.8 else "").join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(300)]
    texts += [None, "", " ", " lead", "trail  ", "odd ▁ sign", "nospaces" * 2000, "many words " * 20_000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.selectExpr("nullif(doc_id, 7) as doc_id", "text", "doc_id as block", "1 as pairs")
    expected = list(plain(texts))
    assert sum(e is None for e in expected) == 3
    counts = Counter(link for e in expected if e for link in e[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for i, e in enumerate(expected):
        a, b, groups, links = e or ([], [], [], [])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((None if i == 7 else i, len(a), len(b), len(groups), len(links),
                     sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest))
    for partitions in (1, 6):
        found, pairs = align_documents(docs.repartition(partitions), tokenizer_file(), piece_model())
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
        assert {((r["a"], r["b"]), r["count"], r["best"]) for r in pairs.collect()} == {
            (pair, n, n == highest[pair[1]]) for pair, n in counts.items()}


def test_an_empty_table_and_texts_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, align_documents(docs, tokenizer_file(), piece_model())[0].collect())) == [
        (1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert align_documents(docs.limit(0), tokenizer_file(), piece_model())[0].count() == 0
