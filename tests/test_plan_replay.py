"""Replayed plan weeks: hand-made bars, a plain loop over the stored tables, and the grid of distances."""

import datetime as dt
import os

import pytest

from equiscan.operators import replay as R
from equiscan.plans import jobs
from equiscan.sources.schemas import INTRADAY_BARS, PLAN_TABLE
from equiscan.sources.tables import read_table

UTC = dt.timezone.utc
MONDAY = dt.date(2024, 1, 8)


def at(minute, day=0):
    return dt.datetime(2024, 1, 8 + day, 3, minute, tzinfo=UTC)


def bar(minute, low, high, close=None, day=0, symbol="AAAA"):
    close = close or (low + high) / 2
    return (symbol, at(minute, day), close, float(high), float(low), close, 10.0, at(minute, day))


def plan(stop=90.0, first=110.0, second=120.0, low=99.0, high=101.0, symbol="AAAA"):
    return (symbol, MONDAY, None, low, high, stop, first, second, None, None)


def replayed(spark, bars, plans=None):
    frames = spark.createDataFrame(plans or [plan()], PLAN_TABLE), spark.createDataFrame(bars, INTRADAY_BARS)
    return R.plan_replay(*frames).collect()


def minutes(row):
    return [None if x is None else x.minute for x in (row.entered_at, row.target_1_at, row.target_2_at, row.stopped_at)]


def test_stop_and_target_in_one_bar_is_a_stop(spark):
    [r] = replayed(spark, [bar(0, 98, 102), bar(5, 89, 125)])
    assert minutes(r) == [0, None, None, 5]
    assert (r.outcome, r.exit_price, r.r_multiple) == ("SL", 90.0, pytest.approx(-10 / 9))


def test_levels_before_the_entry_do_not_count(spark):
    [r] = replayed(spark, [bar(0, 85, 88), bar(5, 121, 125), bar(10, 80, 130), bar(15, 100, 105, close=104.0)])
    assert minutes(r) == [10, None, None, None]
    assert (r.outcome, r.exit_price, r.r_multiple) == ("HELD", 104.0, pytest.approx(4 / 9))


def test_first_target_then_second_then_nothing_more(spark):
    [r] = replayed(spark, [bar(0, 98, 102), bar(5, 105, 111), bar(10, 112, 121), bar(15, 80, 100)])
    assert minutes(r) == [0, 5, 10, None] and (r.outcome, r.exit_price) == ("TP2", 120.0)
    [r] = replayed(spark, [bar(0, 98, 102), bar(5, 105, 121)])
    assert minutes(r) == [0, 5, 5, None]
    [r] = replayed(spark, [bar(0, 98, 102), bar(5, 89, 100), bar(10, 105, 121)])
    assert minutes(r) == [0, None, None, 5]


def test_never_entered_null_levels_and_missing_bars(spark):
    bars = [bar(0, 110, 112), bar(0, 98, 102, symbol="BBBB"), bar(5, 1, 999, close=50.0, symbol="BBBB")]
    plans = [plan(), plan(stop=None, first=None, second=None, symbol="BBBB"), plan(symbol="CCCC"), plan(symbol="CCCC")]
    got = {r.symbol: r for r in replayed(spark, bars, plans)}
    assert len(got) == 3
    assert [(got[s].outcome, got[s].exit_price, got[s].r_multiple) for s in ("AAAA", "BBBB", "CCCC")] == [
        ("WATCH", None, 0.0), ("HELD", 50.0, None), ("WATCH", None, 0.0)]


def test_corrected_bars_and_weekends(spark):
    late = (*bar(5, 89, 100)[:7], at(59))
    fixed = (*bar(5, 95, 100)[:7], at(59, day=1))
    [r] = replayed(spark, [bar(0, 98, 102), bar(5, 89, 100), late, fixed, bar(0, 80, 90, day=5)])
    assert (r.outcome, r.exit_price) == ("HELD", 97.5)


def by_loop(plan, bars):
    """One plan's week, bar after bar."""
    entered = first = second = stopped = last = None
    for b in bars:
        last = b.close
        if second or stopped:
            continue
        if entered is None:
            if None not in (b.low, plan.entry_max, plan.entry_min) and b.low <= plan.entry_max and b.high >= plan.entry_min:
                entered = b.ts
            continue
        if None not in (b.low, plan.stop_loss) and b.low <= plan.stop_loss:
            stopped = b.ts
            continue
        if first is None and plan.target_1 is not None and b.high >= plan.target_1:
            first = b.ts
        if plan.target_2 is not None and b.high >= plan.target_2:
            second = b.ts
    outcome = "WATCH" if entered is None else "SL" if stopped else "TP2" if second else "HELD"
    price = {"WATCH": None, "SL": plan.stop_loss, "TP2": plan.target_2, "HELD": last}[outcome]
    return entered, first, second, stopped, outcome, price


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_stored_plan_equals_a_loop_over_its_bars(spark, data_root, name):
    folder = os.path.join(data_root, name)
    plans = {(p.symbol, p.week_start): p for p in read_table(spark, folder, "plan_history").collect()}
    bars = {}
    for b in jobs.dedupe_intraday_bars(spark, folder).orderBy("ts").collect():
        day = (b.ts.astimezone(UTC) + dt.timedelta(hours=7)).date()
        if day.weekday() < 5:
            bars.setdefault((b.symbol, day - dt.timedelta(days=day.weekday())), []).append(b)
    got = jobs.plan_replay(spark, folder).collect()
    assert len(got) == len(plans)
    for r in got:
        key = r.symbol, r.week_start
        assert (r.entered_at, r.target_1_at, r.target_2_at, r.stopped_at, r.outcome, r.exit_price) == by_loop(plans[key], bars.get(key, []))


def test_each_pair_of_distances_equals_a_replay_with_those_levels(spark):
    bars = [bar(m, low, high, day=d) for d, m, low, high in [
        (0, 0, 80, 130), (1, 0, 98, 102), (1, 5, 96, 104), (2, 0, 93, 109), (2, 5, 91, 100), (3, 0, 99, 125)]]
    schema = "symbol string, week_start date, as_of date, ref_close double, atr_14 double, bucket string, entry_min double, entry_max double"
    cands = spark.createDataFrame([("AAAA", MONDAY, MONDAY, 100.0, 4.0, "LOW", 99.0, 101.0),
                                   ("BBBB", MONDAY, MONDAY, 100.0, 4.0, "LOW", 99.0, 101.0)], schema)
    got = R.level_sweep(cands, spark.createDataFrame(bars, INTRADAY_BARS)).collect()
    assert len(got) == 16
    for r in got:
        levels = plan(stop=100 - r.stop_atr * 4, first=None, second=100 + r.target_atr * 4)
        [alone] = replayed(spark, bars[1:], [levels])  # Monday made the plan, so Monday's bar is not replayed
        assert (r.n_plans, r.n_entered, r.n_stopped, r.n_target) == (2, 1, alone.outcome == "SL", alone.outcome == "TP2")
        assert r.mean_r == pytest.approx(alone.r_multiple)


def test_sweep_counts_the_same_plans_for_every_pair(spark, data_root):
    rows = jobs.level_sweep(spark, os.path.join(data_root, "sf0.001")).collect()
    for bucket in {r.bucket for r in rows}:
        own = [r for r in rows if r.bucket == bucket]
        assert len(own) == 16 and len({(r.n_plans, r.n_entered) for r in own}) == 1
