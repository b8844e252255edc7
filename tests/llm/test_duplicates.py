"""Exact, near and line duplicates against brute-force versions, on rows made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from pricewatch.llm.components import components
from pricewatch.llm.exact_dedup import DigestIndex, deduplicate
from pricewatch.llm.frames import new_folder
from pricewatch.llm.line_dedup import drop_common_lines
from pricewatch.llm.near_dedup import _parities, near_duplicates

SCHEMA = "doc_id long, text string, keep_id string"


def frame(spark, rows):
    """Documents with an extra column named like one that the operators return."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


ODD = [(1, "a b c d e f"), (2, None), (3, ""), (4, "A b\tc  d e f"), (5, "a b c d e f"), (5, "a b c d e f"),
       (None, "a b c d e f"), (6, " \n "), (7, "one"), (8, "x y " * 60_000)]


def test_exact_duplicates_keep_the_largest_id(spark):
    index = DigestIndex(spark, new_folder(spark, "index"), buckets=4)
    rows = deduplicate(frame(spark, ODD), index).collect()
    assert len(rows) == len(ODD)
    by_text = {}
    for r in rows:
        by_text.setdefault(r["text_sha256"], []).append(r)
    assert all(sum(r["kept"] for r in group) == 1 for group in by_text.values())
    copies = by_text[hashlib.sha256(b"a b c d e f").hexdigest()]
    assert {r["keep_id"] for r in copies} == {5} and {r["group_size"] for r in copies} == {4}
    assert {r["keep_id"] for r in by_text[hashlib.sha256(b"").hexdigest()]} == {3}

    later = deduplicate(frame(spark, [(20, "a b c d e f"), (21, "new")]), index).collect()
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in later} == {20: (5, False), 21: (21, True)}
    assert deduplicate(frame(spark, []), index).count() == 0


def shingle_set(text, length):
    words = (text or "").lower().split()
    length = min(length, len(words))
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)} if words else set()


def brute_force_components(rows, length, percent):
    sets = [shingle_set(t, length) for _, t in rows]
    label = [i for i, _ in rows]
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label)}


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_all_pairs(spark, length):
    rng = random.Random(length)
    rows, number = [], 0
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(40, 160))]
        for changed in [0, 0, 1, 1, 2, 3, 5, 8, 12]:
            words = list(base)
            for at in rng.sample(range(len(words)), changed):
                words[at] = f"new{rng.randrange(10 ** 6)}"
            rows.append((number, " ".join(words)))
            number += 1
    rng.shuffle(rows)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(frame(spark, rows), length).collect()}
    expected = brute_force_components(rows, length, 80)
    # A pair exactly at the limit is missed with a chance of 0.6 %.
    assert sum(found[i] != expected[i] for i in found) <= 1 and len(found) == len(rows)


def test_sketches_never_differ_more_than_their_sets():
    numbers = np.random.default_rng(5)
    for size, changed in ((1, 1), (50, 3), (400, 90), (9000, 4000)):
        x = numbers.integers(0, 1 << 63, size, np.uint64)
        y = np.concatenate([x[changed:], numbers.integers(0, 1 << 63, changed, np.uint64)])
        bits = sum(int(b).bit_count() for b in (_parities(x) ^ _parities(y)).view(np.uint64))
        assert bits <= 2 * changed and (size > 400 or bits > changed)


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicates(frame(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    found = {r["doc_id"]: r for r in rows}
    assert found[2]["n_shingles"] == found[3]["n_shingles"] == found[6]["n_shingles"] == 0
    assert all(found[i]["kept"] for i in (2, 3, 6, 7, 8))
    # The row without an id comes first in its group.
    assert found[None]["kept"] and not found[1]["kept"] and found[4]["component_id"] is None
    assert near_duplicates(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_common_lines_go_from_every_document(spark):
    rows = [(i, f"own {i}\n  Shared LINE\t\nrare\n" if i < 3 else f"own {i}\nshared line\n") for i in range(5)]
    rows += [(5, None), (6, "shared line\nshared line"), (None, " shared line")]
    found = {r["doc_id"]: r for r in drop_common_lines(frame(spark, rows), min_docs=4).collect()}
    assert found[0]["text"] == "own 0\nrare\n" and (found[0]["n_lines"], found[0]["n_dropped"]) == (4, 1)
    assert found[5]["text"] == "" and found[5]["n_lines"] == 1
    assert found[6]["text"] == "" and found[6]["n_dropped"] == 2
    assert found[None]["n_dropped"] == 0  # a no-break space is no white space here
    assert found[3]["text_sha256"] == hashlib.sha256(b"own 3\n").hexdigest()
    assert drop_common_lines(frame(spark, [])).count() == 0


def test_a_named_batch_can_run_again(spark):
    index = DigestIndex(spark, new_folder(spark, "digest-index"), buckets=4)
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(4, "a"), (5, "c")], "doc_id long, text string")

    def kept(docs, batch):
        return sorted(r["doc_id"] for r in deduplicate(docs, index, batch).where("kept").collect())

    assert kept(first, "monday") == kept(first, "monday") == [2, 3]
    assert kept(second, "tuesday") == kept(second, "tuesday") == [5] and kept(first, "monday") == [2, 3]
