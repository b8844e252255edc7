"""The history of asking prices, on scrapes made up for the test."""

import datetime as dt
import random

from pricewatch.operators import asking_prices


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def _frame(spark, rows):
    return spark.createDataFrame([(i, _day(day), price) for i, day, price in rows], "id long, scraped_at timestamp, price long")


def _plain(rows):
    """The history by a walk through each listing's scrapes in time."""
    scrapes = {}
    for i, day, price in rows:
        known = scrapes.setdefault(i, {}).get(day)
        scrapes[i][day] = price if known is None else known if price is None else min(known, price)
    out = []
    for i, found in scrapes.items():
        versions = []
        for day in sorted(found):
            if versions and versions[-1][0] == found[day]:
                versions[-1][2] += 1
            else:
                versions.append([found[day], day, 1])
        for k, (price, day, n) in enumerate(versions):
            before = versions[k - 1][0] if k else None
            out.append((i, k + 1, price, _day(day), _day(versions[k + 1][1]) if k + 1 < len(versions) else None, n,
                        None if price is None or before is None else price - before))
    return sorted(out, key=lambda r: r[:2])


def _read(spark, folder):
    return sorted((tuple(r) for r in asking_prices.read_history(spark, folder).collect()), key=lambda r: r[:2])


def test_versions_of_a_price(spark):
    rows = [(1, 0, 500), (1, 1, 500), (1, 2, None), (1, 3, None), (1, 4, 500), (1, 4, 450), (1, 4, None), (2, 9, None)]
    found = sorted((tuple(r) for r in asking_prices.price_versions(_frame(spark, rows + rows)).collect()), key=lambda r: r[:2])
    assert found == [(1, 1, 500, _day(0), _day(2), 2, None), (1, 2, None, _day(2), _day(4), 2, None),
                     (1, 3, 450, _day(4), None, 1, None), (2, 1, None, _day(9), None, 1, None)]


def test_deliveries_in_any_order_and_twice_give_the_same_history(spark, tmp_path):
    rng = random.Random(7)
    rows = [(rng.randrange(12), rng.randrange(15), rng.choice([None, 100, 200, 300])) for _ in range(150)]
    cuts = {"first": rows[:60], "second": rows[50:100], "third": rows[90:], "none": []}
    for name, order in (("a", ["first", "second", "third"]), ("b", ["third", "none", "first", "third", "second", "first"])):
        for delivery in order:
            asking_prices.take_in(_frame(spark, cuts[delivery]), str(tmp_path / name), delivery, parts=3)
    assert _read(spark, str(tmp_path / "a")) == _read(spark, str(tmp_path / "b")) == _plain(rows)


def test_price_at_a_moment(spark):
    history = asking_prices.price_versions(_frame(spark, [(1, 1, 500), (1, 3, 400), (2, 1, 9)]))
    moments = spark.createDataFrame([(1, _day(n)) for n in range(5)] + [(3, _day(1))], "id long, moment timestamp")
    found = {(r.id, r.moment): r.asking_price for r in asking_prices.price_at(history, moments).collect()}
    assert [found[1, _day(n)] for n in range(5)] == [None, 500, 500, 400, 400] and found[3, _day(1)] is None
