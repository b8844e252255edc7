"""Main text, language, personal data and benchmark passages, on texts made up for the tests."""

import itertools
import random

from pricewatch.llm.decontamination import PERCENT, SEEDS, SHORT_SEEDS, SPAN, WINDOW, find_overlaps
from pricewatch.llm.language import identify, train
from pricewatch.llm.main_text import PLAIN_WEIGHTS, extract, extract_main_text
from pricewatch.llm.surrogates import GIVEN, replace_entities

PROSE = "The river rose in the night and the town woke to water in the lower streets."
STORY = f"<h1>Flood</h1><p>{PROSE}</p><p>{PROSE}  &amp;\n more</p><ul><li>Pump the cellars</li></ul><p>Short end.</p>"
TEXT = f"Flood\n{PROSE}\n{PROSE} & more\nPump the cellars\nShort end."


def test_main_text_of_marked_and_plain_pages():
    menu = '<nav><a href="/">Home</a></nav><div class="ad">Buy a boat today and save a lot of money</div>'
    replies = f'<div id="comments"><p>{PROSE} {PROSE}</p></div><footer>All rights reserved</footer>'
    assert extract(f"<body>{menu}<article>{STORY}</article>{replies}</body>", PLAIN_WEIGHTS) == TEXT
    assert extract(f"<body>{menu}<div>{STORY}</div>{replies}</body>", PLAIN_WEIGHTS) == TEXT
    links = '<div><a href="/a">Most read: ten ways to cook an egg</a> <a href="/b">Another long teaser here</a></div>'
    assert extract(f"<body>{links}<div>{STORY}<script>var a = '</p>'</script></div>{links}</body>", PLAIN_WEIGHTS) == TEXT
    assert extract(None, PLAIN_WEIGHTS) == extract("<nav>Home</nav>", PLAIN_WEIGHTS) == ""


def test_main_text_after_elements_without_an_end_tag():
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>Flood</title><link rel=icon href=x>"
    assert extract(f"{head}<body><article>{STORY}</article>", PLAIN_WEIGHTS) == TEXT
    assert extract(f"{head}<article>{STORY}</article>", PLAIN_WEIGHTS) == TEXT
    for name in ("svg", "select", "object", "canvas", "audio", "video", "svg-icon"):
        assert extract(f"<body><{name} id=x><article>{STORY}</article><{name}>unseen</{name}>", PLAIN_WEIGHTS) == TEXT
    nested = "<object><object>old</object>player</object><svg><title/><style/><text>axis</text></svg>"
    assert extract(f"<article>{nested}{STORY}</article>", PLAIN_WEIGHTS) == TEXT


def test_main_text_beside_long_and_open_quoted_values():
    image, data = "data:image/png;base64," + "iVBORw0K" * 1000, '{"a": "<b>"}' * 500
    long = f"""<div data-state='{data}'><img src="{image}"alt="x > y"></div>"""
    assert extract(f"<body><article><div>{long}{STORY}</div></article>", PLAIN_WEIGHTS) == TEXT
    assert extract(f'<article>{STORY}<p><a href="/x>More</a> <a href="/y">and more</a></p></article>', PLAIN_WEIGHTS) == (
        f"{TEXT}\nMore and more")


def test_main_text_keeps_sections_named_after_their_subject():
    section = f'<section id="related-work"><h2 id="sharing-data">Sharing data</h2><p>{PROSE}</p></section>'
    share = '<div class="share-buttons"><a href="/s">Send to a friend</a></div><div class="cookie-notice">We use cookies</div>'
    text = f"{TEXT}\nSharing data\n{PROSE}"
    assert extract(f'<article class="post tag-social">{STORY}{section}{share}</article>', PLAIN_WEIGHTS) == text
    assert extract(f"<body><div>{STORY}{section}{share}</div></body>", PLAIN_WEIGHTS) == text


def test_main_text_spread_over_marked_parts():
    parts = f"<article>{STORY}</article><article>{STORY}</article>"
    assert extract(f"<body><nav>Home</nav>{parts}<footer>Imprint</footer></body>", PLAIN_WEIGHTS) == f"{TEXT}\n{TEXT}"
    links = '<ul><li><a href="/a">Most read: ten ways to cook an egg</a></li></ul>'
    assert extract(f"<main>{links}<article>{STORY}</article>{links}</main>", PLAIN_WEIGHTS) == TEXT


def test_main_text_replaces_the_html_column(spark):
    pages = spark.createDataFrame([(1, f"<article>{STORY}</article>", "old"), (2, None, "old"), (3, "<p>a < b", "old")],
                                  "page_id long, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    assert found == {1: (TEXT, len(TEXT)), 2: ("", 0), 3: ("a < b", 5)}


def test_language_of_unseen_texts_and_words(spark):
    words = {"en": "the and with from have this water night street", "de": "der und mit von haben dieses wasser nacht straße"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=20)), lang) for i in range(60) for lang in words]
    model = train(spark.createDataFrame(rows + [(99, None, "en"), (98, "the", None)], "doc_id long, text string, lang string"))
    texts = [(1, "the street with water"), (2, "DIESES WASSER"), (3, None), (4, "12 !"), (5, "nachts"), (None, "and " * 400_000)]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(
        spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "de", None: "en"}
    assert all(0 <= v[1] <= 1 for v in found.values())
    untaught = train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify(spark.createDataFrame(texts, "doc_id long, text string"), untaught).where("lang_pred <> 'und'").count() == 0


def test_a_language_of_few_words_is_not_crowded_out(spark):
    rng = random.Random(8)
    many = ["".join(rng.choices("abcdefghijklm", k=7)) for _ in range(400)]
    rows = [(i, " ".join(many), "wordy") for i in range(30)] + [(100 + i, "nopq rstu vwxy", "short") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, "rstu nopq"), (2, many[0]), (3, "vwxyz")], "doc_id long, text string")
    for entries in (100, 500, None):
        found = {r["doc_id"]: r["lang_pred"] for r in identify(texts, train(docs, entries=entries)).collect()}
        assert found == {1: "short", 2: "wordy", 3: "short"}, entries


def test_surrogates_are_consistent_distinct_and_of_the_same_form(spark):
    # The addresses, numbers and names are made up for the test.
    rows = [(1, "Call +1 (555) 010-7788 or mail jo.doe@corp.example, says Anna Miller."), (2, "JO.DOE@corp.example again, Anna Miller"),
            (3, "Nothing on 2024-03-05 12:30, version 2.0"), (4, None), (5, "a@b.example c@b.example d@b.example 10.1.2.3"),
            (2, "the same id, 4111111111111111")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_entities string")
    found = [(r["doc_id"], r["text"], r["n_entities"]) for r in replace_entities(docs, "key").collect()]
    assert len(found) == len(rows)
    text = {i: t for i, t, _ in found if i != 2}
    assert text[3] == rows[2][1] and text[4] is None
    for secret in ("010-7788", "jo.doe", "JO.DOE", "Anna Miller", "4111111111111111", "10.1.2.3", "a@b"):
        assert not any(secret in (t or "") for _, t, _ in found)
    again = next(t for i, t, n in found if i == 2 and "again" in t)
    mail = text[1].split("mail ")[1].split(",")[0]
    assert mail in again.lower() and text[1].split("says ")[1].rstrip(".") == again.split("again, ")[1]
    assert len(set(text[5].split())) == 4


def test_surrogates_of_names_hold_throughout_a_text(spark):
    # The persons are made up for the test.
    rows = [(1, "Anna Ziller came. Then Ziller left, and Ziller's dog too."), (2, "John Smith and Mary K. Quarrel met Mr John Zabel."),
            (3, "Γιώργος Ζάππας, Екатерина Зубкова"), (4, "The Ziller valley")]
    found = {r["doc_id"]: r["text"] for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for name in "Anna Ziller John Smith Mary Quarrel Zabel Γιώργος Ζάππας Екатерина Зубкова".split():
        assert not any(name in found[i] for i in (1, 2, 3)), (name, found)
    surname = found[1].split(" came")[0].split()[1]
    assert found[1].endswith(f" came. Then {surname} left, and {surname}'s dog too.") and found[4] == rows[3][1]


def test_every_listed_name_changes_and_none_twice_alike(spark):
    listed = [n for names in GIVEN.values() for n in names]
    rows = [(i, f"{n} Zabelmann", i, i) for i, n in enumerate(listed)] + [(len(listed), "ANNA ZABELMANN", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, new long")
    found = replace_entities(docs, "key")
    assert found.columns == ["doc_id", "row", "new", "text", "n_entities"]
    changed = {r["doc_id"]: r["text"].split() for r in found.collect()}
    given = [changed[i][0] for i in range(len(listed))]
    assert len(set(given)) == len(listed) and not any(a == b for a, b in zip(given, listed))
    assert len({changed[i][1] for i in range(len(listed))}) == 1 and "Zabelmann" not in changed[0]
    assert changed[len(listed)] == [w.upper() for w in changed[listed.index("Anna")]]


def test_many_surnames_stay_apart(spark):
    syllables = ["ba", "ce", "di", "fo", "gu", "ly", "mer", "nat", "os", "pir"]
    rows = [(i, f"Mr {a.capitalize()}{b}{c} x") for i, (a, b, c) in enumerate(itertools.product(syllables, repeat=3))]
    found = [r["text"] for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()]
    assert len(set(found)) == 1000 and not {t for _, t in rows} & set(found)


def test_places_and_book_numbers_are_no_persons(spark):
    texts = ["Jackson, Mississippi", "Austin Texas", "Jordan River", "Virginia Beach", "ISBN 978-3-16-148410-0", "\ufdd0odd\ufdd1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in replace_entities(docs, "key").orderBy("doc_id").collect()] == [*texts[:5], "odd"]
    assert replace_entities(docs.limit(0), "key").count() == 0


def test_seeds_hit_whatever_two_words_are_replaced():
    for gone in itertools.combinations(range(WINDOW), 2):
        assert any(not {at + x for x in seed} & set(gone) for seed in SEEDS for at in range(WINDOW - SPAN + 1))


def test_seeds_of_short_passages_hit_whatever_words_may_be_replaced():
    for words in range(1, WINDOW):
        seeds = [s for (a, b), more in SHORT_SEEDS.items() if a <= words <= b for s in more] + list(SEEDS) * (words >= SPAN)
        for gone in itertools.combinations(range(words), words * (100 - PERCENT) // 100):
            assert any(not {at + x for x in seed} & set(gone) for seed in seeds for at in range(words - seed[-1])), (words, gone)


def test_short_passages_and_those_without_spaces_are_found(spark):
    words = [f"word{i}" for i in range(12)]
    items = [(n, " ".join(words[:n])) for n in (1, 2, 3, 4, 5, 8, 10)] + [(20, "水はどこから来ますか。"), (21, "น้ำมาจากไหน")]
    changed = {5: (2,), 8: (3,), 10: (3, 6)}
    docs = [(n, "before " + " ".join("new" if i in changed.get(n, ()) else w for i, w in enumerate(words[:n])) + " after")
            for n in (1, 2, 3, 4, 5, 8, 10)] + [(20, "質問:水はどこから来ますか?川から。"), (21, "ถามน้ำมาจากไหนครับ"), (30, "none of them")]
    found = {(r["doc_id"], r["item_id"], r["first_word"]) for r in find_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(n, n, 1) for n in (1, 2, 3, 4, 5, 8, 10)} | {(20, 20, 2), (21, 21, 3)} <= found
    assert not any(doc == 30 for doc, _, _ in found) and (3, 4, 1) not in found


def test_passages_with_replaced_words_are_found(spark):
    passage = [f"Item{i}" for i in range(20)]
    changed = [w if i not in (5, 11) else "other" for i, w in enumerate(passage)]
    filler = [f"filler{i}" for i in range(50)]
    docs = [(1, " ".join(filler + passage)), (2, ", ".join(changed).upper()), (3, " ".join(filler)), (4, None), (5, ""),
            (6, " ".join(passage[:7] + filler)), (7, " ".join(filler + passage[6:])), (1, " ".join(filler + passage)),
            (8, " ".join(passage * 2000))]
    items = spark.createDataFrame([(1, " ".join(passage), 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, id int")
    found = find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 7, 8} and {r["item_id"] for r in found} == {1}
    assert {(r["first_word"], r["n_equal"]) for r in found if r["doc_id"] == 1} == {(50, 20)}
    assert {(r["first_word"], r["n_equal"]) for r in found if r["doc_id"] == 7} == {(44, 14)}
    assert sum(r["doc_id"] == 8 for r in found) == 2000
