"""Price periods against a plain computation, and market prices against SQL. All adverts built here are made up."""

import random
from itertools import groupby

import pytest

from tabkit.plans.prices import MARKET_PRICES_SQL, market_price, price_periods
from tests.compare import assert_same_rows, data_root, duck


def plain_periods(crawls):
    found = {}
    for index, time, seen, price in crawls:
        if None not in (index, time, price):
            found.setdefault(index, {}).setdefault(time, []).append((seen is not None, seen or "", price))
    out = set()
    for index, times in found.items():
        prices = [(time, max(seen)[2]) for time, seen in sorted(times.items())]
        periods = [(price, [x[0] for x in own]) for price, own in groupby(prices, lambda x: x[1])]
        for k, (price, own) in enumerate(periods):
            until = periods[k + 1][1][0] if k + 1 < len(periods) else None
            out.add((index, own[0], until, price, price - periods[k - 1][0] if k else None, len(own)))
    return out


def test_price_periods(spark):
    rng = random.Random(1)
    crawls = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*(f"2016-03-{d:02}" for d in range(1, 29)), None]),
         rng.choice(["2016-04-01", "2016-04-02", None]), rng.choice([100, 100, 200, None]))
        for _ in range(300)
    ]
    schema = "index long, dateCrawled string, lastSeen string, price long"
    want = plain_periods(crawls)
    for rows in (crawls, rng.sample(crawls * 2, 600)):
        assert {tuple(r) for r in price_periods(spark.createDataFrame(rows, schema)).collect()} == want
    assert price_periods(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_market_prices_match_sql(spark, sf):
    assert_same_rows(market_price(spark, data_root(sf)), duck(data_root(sf)), MARKET_PRICES_SQL)
