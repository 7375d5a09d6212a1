"""The account by day equals a plain loop over trades and days."""

import datetime as dt
import os
import random

import pytest

from equiscan.operators import portfolio as PF
from equiscan.plans import jobs
from equiscan.sources.schemas import DAILY_BARS, TRADE_LOG

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 1)


def day(i):
    return DAY + dt.timedelta(days=i)


def trade(i, symbol, opened, closed, entry, exit_price, qty=100):
    at = [None if x is None else dt.datetime.combine(day(x), dt.time(3), UTC) for x in (opened, closed)]
    return (i, symbol, *at, entry, exit_price, qty)


def by_loop(trades, closes, dates, start):
    """The statement, computed trade by trade for every date."""
    def price(symbol, on, entry):
        known = [(d, c) for (s, d), c in closes.items() if s == symbol and d <= on and c is not None]
        return max(known)[1] if known else entry

    rows, before = [], start
    for on in sorted(dates):
        held = [t for t in trades if t[2].date() <= on and (t[3] is None or on < t[3].date())]
        done = [t for t in trades if t[3] is not None and t[3].date() <= on]
        value = [t[6] * price(t[1], on, t[4]) for t in held]
        unrealised = sum(v - t[6] * t[4] for v, t in zip(value, held))
        exits = [t[5] if t[5] is not None else price(t[1], t[3].date(), t[4]) for t in done]
        realised = sum(t[6] * (x - t[4]) for t, x in zip(done, exits))
        equity = start + realised + unrealised
        rows.append((on, len(held), sum(value), realised, unrealised, equity, equity - before))
        before = equity
    return rows


def statement(spark, trades, closes, start=1000.0):
    bars = [(s, d, c, c, c, c, 1.0) for (s, d), c in closes.items()]
    return PF.portfolio_by_day(spark.createDataFrame(trades, TRADE_LOG), spark.createDataFrame(bars, DAILY_BARS), start).orderBy("date").collect()


def test_random_trades_equal_the_loop(spark):
    rng = random.Random(3)
    closes = {(s, day(i)): rng.choice([None, rng.uniform(50, 150), rng.uniform(50, 150)])
              for s in ("AAAA", "BBBB") for i in range(0, 60) if rng.random() < 0.6 and i % 7 < 5}
    trades = []
    for i in range(300):
        opened = rng.choice([x for x in range(-5, 60) if day(x).weekday() < 5])
        closed = rng.choice([None, opened + rng.randrange(0, 15)])
        trades.append(trade(i, rng.choice(["AAAA", "AAAA", "BBBB", "ZZZZ"]), opened, closed, rng.uniform(50, 150),
                            rng.choice([None, rng.uniform(50, 150)]), rng.randrange(1, 500)))
    first = min(t[2].date() for t in trades)
    expected = by_loop(trades, closes, {d for _, d in closes if d >= first}, 1000.0)
    got = statement(spark, [*trades, *trades[:40]], closes)  # copies of a trade count once
    for r, e in zip(got, expected, strict=True):
        assert r.date == e[0] and r.n_held == e[1] and tuple(r)[2:] == pytest.approx(e[2:], rel=1e-9, abs=1e-6)


def test_rows_start_with_the_first_trade_and_weekend_closings_count_later(spark):
    closes = {("AAAA", day(i)): 100.0 + i for i in (0, 1, 2, 3, 4, 7)}
    got = statement(spark, [trade(1, "AAAA", 2, 5, 100.0, 110.0)], closes)
    assert [(r.date, r.n_held, r.exposure, r.realised, r.equity) for r in got] == [
        (day(2), 1, 10200.0, 0.0, 1200.0), (day(3), 1, 10300.0, 0.0, 1300.0), (day(4), 1, 10400.0, 0.0, 1400.0),
        (day(7), 0, 0.0, 1000.0, 2000.0)]
    assert [r.day_profit for r in got] == [200.0, 100.0, 100.0, 600.0]


def test_no_usable_trade_gives_no_rows(spark):
    assert statement(spark, [trade(1, "AAAA", 1, 2, None, 5.0)], {("AAAA", day(1)): 1.0}) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_day_profits_add_up_to_the_equity(spark, data_root, name):
    rows = jobs.portfolio_by_day(spark, os.path.join(data_root, name)).orderBy("date").collect()
    assert rows and sum(r.day_profit for r in rows) == pytest.approx(rows[-1].equity - 1e8, rel=1e-6, abs=0.01)
