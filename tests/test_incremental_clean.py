"""The clean table kept current by a stream equals cleaning all listings at once."""

import os
from dataclasses import replace

import pytest

from pricewatch.config import VEHICLES
from pricewatch.operators import cleaning
from pricewatch.plans import listings
from pricewatch.streaming import clean

# With few rows, more names become frequent on the way when fewer are asked for.
PRESET = replace(VEHICLES, rare_threshold=6)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(files, landing, name):
    files.coalesce(1).write.parquet(os.path.join(landing, name))


def test_an_arrival_that_is_cut_off_starts_again(spark, sf0001, tmp_path, monkeypatch):
    base = listings.raw_listings(spark, sf0001)
    early, late, folder = base.where("id % 2 = 0"), base.where("id % 2 = 1"), str(tmp_path)
    clean.take_in(early, folder, 0, PRESET)
    before = _rows(clean.read_clean(spark, folder, PRESET))
    clean.take_in(late, folder, 1, PRESET)
    after = _rows(clean.read_clean(spark, folder, PRESET))
    clean.take_in(late, folder, 1, PRESET)
    assert _rows(clean.read_clean(spark, folder, PRESET)) == after == _rows(cleaning.clean_listings(base, PRESET))
    # Without the counts of the second arrival, which come last, readers see the first.
    monkeypatch.setattr(clean, "_latest", lambda *_: 0)
    assert _rows(clean.read_clean(spark, folder, PRESET)) == before
