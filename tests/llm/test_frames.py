"""Helpers of the corpus operations."""

import pyarrow as pa

from pricewatch.llm import frames


def test_text_runs_hold_few_texts_and_lose_none(monkeypatch):
    monkeypatch.setattr(frames, "RUN_BYTES", 100)
    # Texts made up for the test: short, empty, null, and longer than a run.
    texts = ["é" * 20, "", None, "x" * 250, *["word"] * 60, None]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts, "other": ["y" * 10] * len(texts)})
    nothing = batch.slice(0, 0)
    runs = list(frames.text_runs(iter([nothing, batch]), "text", "other"))
    assert [i for run in runs for i in run["id"].to_pylist()] == list(range(len(texts)))
    assert [t for run in runs for t in run["text"].to_pylist()] == texts
    for run in runs:
        sizes = [len((t or "").encode()) + 10 for t in run["text"].to_pylist()]
        assert sum(sizes) - max(sizes) <= 100
