"""Each pipeline stage on odd rows: null and repeated ids, repeated rows, clashing names, empty tables."""

import pytest

import corpus_pipeline as pipeline

ENGLISH = [f"The {a} of the {b} was old and the {c} went on" for a in ("town", "river", "road") for b in ("king", "valley")
           for c in ("people", "work", "water")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, copies int, id int, rejected int"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "k", 2, 3, 4) for r in rows], SCHEMA)


def _corpus(tmp_path, spark, items):
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def _texts(df):
    return sorted((r["doc_id"], r["text"]) for r in df.collect() if r["doc_id"] is not None)


def test_documents_survive_without_any_language_label(spark):
    docs = _docs(spark, [(i, t, None, "s") for i, t in enumerate(ENGLISH)])
    assert pipeline.in_known_language(spark, docs, "").count() == len(ENGLISH)


def test_missing_languages_are_filled_and_letterless_texts_go(spark):
    german = [f"Der {a} und die {b} waren nicht in dem Haus" for a in ("Hund", "Mann", "Wald") for b in ("Frau", "Stadt", "Katze")]
    rows = [(i, t, "en", "s") for i, t in enumerate(ENGLISH)] + [(100 + i, t, "de", "s") for i, t in enumerate(german)]
    rows += [(None, "12 34", "en", "s"), (None, "The road of the king was old", None, "s"), (200, "Der Wald und die Stadt", None, "s"), (201, None, "en", "s")]
    docs = _docs(spark, rows)
    found = pipeline.in_known_language(spark, docs, "")
    assert found.columns == docs.columns and found.count() == len(rows) - 2
    langs = {r["text"]: r["lang"] for r in found.collect()}
    assert langs["The road of the king was old"] == "en" and langs["Der Wald und die Stadt"] == "de"


def test_one_of_repeated_rows_and_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = _docs(spark, [(1, text, "en", "s")] * 3 + [(None, text + " more", "en", "s"), (7, "another one", "en", "s"), (7, "with the same id", "en", "s"), (8, None, "en", "s")])
    found = pipeline.without_near_copies(spark, docs, "")
    assert found.columns == docs.columns and found.count() == 4
    assert {(7, "another one"), (7, "with the same id")} <= set(map(tuple, found.select("doc_id", "text").collect()))


def test_leaks_go_and_everyday_phrases_stay(spark, tmp_path):
    passage = " ".join(f"item{i}" for i in range(20))
    folder = _corpus(tmp_path, spark, ["the", passage, "rare words here"])
    rows = [(i, t, "en", "s") for i, t in enumerate(ENGLISH * 10)]
    rows += [(None, f"see {passage} there", "en", "s"), (5, f"{passage} again", "en", "s"), (6, "some rare words here too", "en", "s")]
    found = pipeline.without_benchmark(spark, _docs(spark, rows), folder)
    assert found.count() == len(ENGLISH) * 10


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_empty_tables_and_odd_rows(spark, tmp_path, name, stage):
    folder = _corpus(tmp_path, spark, ["an item of the benchmark"])
    rows = [(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a"), (2, "The words of a text " * 5000, "en", None), (3, "The last", "en", "b")]
    docs = _docs(spark, rows)
    found, none = stage(spark, docs, folder), stage(spark, docs.limit(0), folder)
    assert none.count() == 0 and found.count() <= 3 * len(rows)
    assert name == "tokens" or found.columns == none.columns == docs.columns
