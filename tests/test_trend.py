"""Exponential averages, MACD and beta against the recurrence written as a plain loop, and hand-made cases."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from equiscan.operators import trend as TR
from equiscan.plans import jobs
from equiscan.plans.store import Store

DAY = dt.date(2010, 1, 1)
CLOSES = "symbol string, date date, close double"


def days(closes, symbol="AAAA", step=1):
    return [(symbol, DAY + dt.timedelta(days=i * step), c) for i, c in enumerate(closes)]


def averaged(values, span):
    """The recurrence itself."""
    a, now, out = 2 / (span + 1), None, []
    for v in values:
        if v is not None:
            now = v if now is None else a * v + (1 - a) * now
        out.append(now)
    return out


def test_averages_follow_the_recurrence_over_many_years(spark):
    rng = random.Random(1)
    series = {"AAAA": [None, None, *[rng.uniform(50, 5000) for _ in range(2600)]],
              "BBBB": [rng.choice([None, 100.0, 101.0]) for _ in range(300)], "CCCC": [None] * 3}
    rows = [r for name, closes in series.items() for r in days(closes, name)]
    rng.shuffle(rows)
    got = {(r.symbol, r.date): r for r in TR.macd(spark.createDataFrame(rows, CLOSES)).collect()}
    for name, closes in series.items():
        fast, slow = averaged(closes, 12), averaged(closes, 26)
        macd = [None if x is None else x - y for x, y in zip(fast, slow)]
        for i, expected in enumerate(zip(fast, slow, macd, averaged(macd, 9))):
            r = got[name, DAY + dt.timedelta(days=i)]
            assert (r.ema_12, r.ema_26, r.macd, r.macd_sig) == (
                (None,) * 4 if expected[0] is None else pytest.approx(expected, rel=1e-9, abs=1e-8))


def test_null_close_keeps_the_average(spark):
    got = TR.exponential_average(spark.createDataFrame(days([10.0, None, 16.0]), CLOSES), "close", {"e": 2}).orderBy("date").collect()
    assert [r.e for r in got] == [10.0, 10.0, pytest.approx(14.0)]


def index_and_stock(n, factor, gap=()):
    """An index of alternating moves, and a stock that moves ``factor`` times as much between its own days."""
    index = [100.0]
    for i in range(n - 1):
        index.append(index[-1] * (1.01 if i % 3 else 0.99))
    kept = [i for i in range(n) if i not in gap]
    stock = [500.0]
    for before, now in zip(kept, kept[1:]):
        stock.append(stock[-1] * (1 + factor * (index[now] / index[before] - 1)))
    at = [DAY + dt.timedelta(days=i) for i in range(n)]
    return list(zip(at, index)), [("AAAA", at[i], c) for i, c in zip(kept, stock)]


@pytest.mark.parametrize("gap", [(), range(10, 20)])
def test_beta_of_a_stock_that_moves_twice_as_much(spark, gap):
    index, stock = index_and_stock(40, 2.0, gap)
    got = TR.beta(spark.createDataFrame(stock, CLOSES), spark.createDataFrame(index, "date date, close double")).orderBy("date").collect()
    assert [r.beta_1y for r in got[:20]] == [None] * 20  # the 21st bar completes the 20th pair
    assert [r.beta_1y for r in got[20:]] == [pytest.approx(2.0)] * (len(got) - 20)


def test_beta_looks_back_one_year_and_skips_unusable_pairs(spark):
    index, stock = index_and_stock(400, 2.0)
    stock = [(s, d, None if i == 380 else 0.0 if i == 385 else c) for i, (s, d, c) in enumerate(stock)]
    stock[3] = (*stock[3][:2], 9000.0)  # made-up spike: in the first year's betas only
    got = TR.beta(spark.createDataFrame(stock, CLOSES), spark.createDataFrame(index, "date date, close double")).orderBy("date").collect()
    assert got[368].beta_1y != pytest.approx(2.0)
    assert [r.beta_1y for r in got[369:]] == [pytest.approx(2.0)] * 31


def test_flat_index_has_no_beta(spark):
    index = [(d, 100.0) for _, d, _ in days([0] * 30)]
    stock = spark.createDataFrame(days([100.0 + i for i in range(30)]), CLOSES)
    assert {r.beta_1y for r in TR.beta(stock, spark.createDataFrame(index, "date date, close double")).collect()} == {None}


def test_history_fills_only_days_the_feed_lacks(spark):
    schema = "date date, close double"
    feed = spark.createDataFrame([(DAY, None)], schema)
    history = spark.createDataFrame([(DAY, 5.0), (DAY + dt.timedelta(days=1), 6.0)], schema)
    assert {tuple(r) for r in TR.index_closes(feed, history).collect()} == {(DAY, None), (DAY + dt.timedelta(days=1), 6.0)}


def test_filling_keeps_other_indicators_and_a_rewrite_keeps_the_filled(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store = Store(spark, str(tmp_path / "store"))
    store.upsert("indicators", jobs.compute_indicators(spark, folder))
    before = store.read("indicators").select("symbol", "date", "rsi_14", "sma_50").collect()
    filled = jobs.fill_declared_indicators(spark, folder, store.root)
    names = ["symbol", "date", *TR.DECLARED]
    assert sorted(store.read("indicators").select("symbol", "date", "rsi_14", "sma_50").collect()) == sorted(before)
    expected = sorted(map(str, filled.select(*names).collect()))
    assert sorted(map(str, store.read("indicators").select(*names).collect())) == expected
    store.upsert("indicators", jobs.compute_indicators(spark, folder), keep=TR.DECLARED)
    assert sorted(map(str, store.read("indicators").select(*names).collect())) == expected
    assert store.read("indicators").where(F.col("beta_1y").isNotNull()).count() > 0
