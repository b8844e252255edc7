"""The corpus jobs give what plain Python works out, row by row, on a folder of tables made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from pricewatch.llm import jobs

WORDS = {"en": "the and with from have this water night street".split(),
         "de": "der und mit von haben dieses wasser nacht straße".split()}
PASSAGE = [f"quiz{i}" for i in range(16)]


def _rows():
    rng, rows = random.Random(11), []
    for i in range(90):
        lang = rng.choice(["en", "de"])
        lines = [" ".join(rng.choices(WORDS[lang], k=rng.randrange(3, 30))) for _ in range(rng.randrange(1, 5))]
        if i % 4 == 0:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(["Read MORE", " read more\t", "Read more\r"]))
        if i % 11 == 0:
            lines.insert(0, "Nine documents hold this")
        rows.append((i, "\n".join(lines), lang, rng.choice(["b", "a", "Z", None])))
    leak = [w if i not in (3, 9) else "other" for i, w in enumerate(PASSAGE)]
    return rows + [(100, None, None, None), (101, "", "en", "a"), (102, "12 !\n\n", None, "tiny"), (103, rows[5][1], "de", "b"),
                   (104, rows[5][1], None, "a"), (105, "the water " + " ".join(leak).upper() + ", and the night", "en", "Z"),
                   (106, " ".join(PASSAGE[5:]) + " from the street", "en", "a"), (107, " ".join(PASSAGE[9:]), "en", "a")]


ROWS = _rows()
ITEMS = [(1, " ".join(PASSAGE)), (2, "Wasser, Nacht Straße"), (3, None), (4, "never seen at all")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_common_lines(spark, folder):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = Counter(k for _, text, *_ in ROWS for k in {key(x) for x in (text or "").split("\n")} if k)
    assert holders["read more"] >= 10 and holders["nine documents hold this"] == 9
    expected = set()
    for doc_id, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if holders[key(x)] < 10]
        expected.add((doc_id, len(lines), len(lines) - len(kept), _sha256("\n".join(kept))))
    assert {tuple(r) for r in jobs.common_lines_dropped(spark, folder).collect()} == expected


def test_languages_of_held_out_documents(spark, folder):
    found = {r["doc_id"]: r for r in jobs.languages(spark, folder).collect()}
    assert len(found) == len(ROWS)
    for doc_id, text, lang, _ in ROWS:
        assert found[doc_id]["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        if doc_id < 90:
            assert found[doc_id]["lang_pred"] == lang
    assert all(found[i]["lang_pred"] == "und" for i in (100, 101, 102))


def test_mix_of_sources(spark, folder):
    sizes, largest = defaultdict(int), defaultdict(int)
    size_of, source_of = {}, {}
    for doc_id, text, _, source in ROWS:
        size_of[doc_id], source_of[doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source
        sizes[source] += size_of[doc_id]
        largest[source] = max(largest[source], size_of[doc_id])
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, level = {}, 0
    while True:
        still = [s for s in sizes if s not in targets]
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in still)
        full = {s: 3 * sizes[s] for s in still if weights[s] * level > 3 * sizes[s]}
        if not full:
            break
        targets |= full
    targets |= {s: weights[s] * level for s in still}
    taken = Counter()
    for r in jobs.source_mix(spark, folder).collect():
        source = source_of.pop(r["doc_id"])
        assert (r["size"], r["source_size"]) == (size_of[r["doc_id"]], sizes[source])
        assert r["target"] == pytest.approx(targets[source]) and r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert not source_of and all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)


def test_shards_of_near_equal_bytes(spark, folder):
    found, slots, sizes = jobs.shards(spark, folder).collect(), defaultdict(list), Counter()
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in ROWS}
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for r in found:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 16, zlib.crc32(texts[r["doc_id"]]))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))
    mean = sum(sizes.values()) / 40
    assert all(abs(size - mean) <= max(r["size"] for r in found) for size in sizes.values())


def test_exact_copies(spark, folder):
    same = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        same[text or ""].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), _sha256(text)) for text, ids in same.items() for i in ids}
    assert {tuple(r) for r in jobs.exact_copies(spark, folder).collect()} == expected


def test_benchmark_overlaps_at_every_place(spark, folder):
    def words(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    expected = set()
    for doc_id, text, *_ in ROWS:
        doc = words(text)
        for item_id, passage in ((i, words(t)) for i, t in ITEMS if t):
            width = min(13, len(passage))
            for first in range(1 - len(passage), len(doc)):
                equal = [0 <= first + k < len(doc) and doc[first + k] == w for k, w in enumerate(passage)]
                if any(100 * sum(equal[k:k + width]) >= 80 * width for k in range(len(equal) - width + 1)):
                    expected.add((doc_id, item_id, first, len(passage), sum(equal)))
    assert {105, 106} <= {row[0] for row in expected} and 107 not in {row[0] for row in expected}
    assert {tuple(r) for r in jobs.benchmark_overlaps(spark, folder).collect()} == expected
