"""The divergence of sources equals a plain count in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from pricewatch.llm.divergence import shares, source_divergence


def plain(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    result = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, q = {s: share(counts[lang, s]) for s in sources}, share(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept
                     if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(result)


def test_equals_plain_counts(spark):
    rng = random.Random(7)
    words = ["The", "the", "Émile", "été", "É", "a-b", "x_y", "don't", "中文", "naïve", "zzz", "42", "\0", "ſ", "K", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s2", "ß", None]))
            for _ in range(400)]
    rows += [(None, "en", "empty"), ("", "de", "only"), ("rare", "de", "other"), ("42 !", None, ""), ("long " * 100_000, "fr", "s1")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, count int, term string")
    for parts in (1, 5):
        found = source_divergence(docs.repartition(parts), min_docs=10, top=4)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == plain(rows, 10, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts = [0, 1, 7, 10**14 + 3, 3 * 10**15]
    total = 4 * 10**15 + 11
    assert shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 2) // total for c in counts]
