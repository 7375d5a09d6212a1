"""Queries checked against plain-Python versions on the same rows."""

import datetime as dt
import os
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equiscan.operators import bars as B
from equiscan.operators import breadth as BR
from equiscan.operators.indicators import enriched_bars
from equiscan.plans import jobs, replay
from equiscan.plans.inputs import daily, stocks
from equiscan.sources.schemas import INTRADAY_BARS
from equiscan.sources.tables import read_table

UTC = dt.timezone.utc


def test_approx_median_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    approx = {(r.week_start, r.sector): r for r in jobs.sector_momentum_approx(spark, folder).collect()}
    exact = jobs.sector_rotation(spark, folder)
    assert set(approx) == {(r.week_start, r.sector) for r in exact.collect()}
    # The group values themselves, gathered for the check only.
    days = BR.sector_days(enriched_bars(stocks(daily(spark, folder))), read_table(spark, folder, "symbol_master"))
    groups = defaultdict(list)
    for r in days.select("week_start", "sector", "ret_5").collect():
        if r.ret_5 is not None:
            groups[(r.week_start, r.sector)].append(r.ret_5)
    for key, row in approx.items():
        vals = sorted(groups.get(key, []))
        n = len(vals)
        assert row.n == n
        if n == 0:
            assert row.approx_median is None
            continue
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.approx_median]
        assert ranks, key
        assert min(abs(r - (n + 1) / 2) for r in ranks) <= max(0.5, 0.01 * n)


def test_walk_forward_feeds_weights_forward(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wf = {r.week_start: r for r in replay.walk_forward_retune(spark, folder).collect()}
    stored = sorted(r.effective_from for r in read_table(spark, folder, "risk_weights").collect())
    for week, r in wf.items():
        assert abs(r.next_w_rsi + r.next_w_atr + r.next_w_beta + r.next_w_der - 1) < 1e-9
        assert r.next_from == week + dt.timedelta(days=14)
        later = wf.get(r.next_from)
        if later is not None and r.next_from not in stored:
            assert (later.w_rsi, later.w_atr, later.w_beta, later.w_der) == (
                r.next_w_rsi, r.next_w_atr, r.next_w_beta, r.next_w_der)
    plan = jobs.weekly_plan(spark, folder)
    first = min(wf)
    assert wf[first].n_picks == plan.where(F.col("week_start") == first).count()


def _python_rollup(rows):
    """The roll-up written out by hand: validate, newest delivery per bar time, then per local day."""
    best = {}
    for r in rows:
        sym, ts, o, h, lo, c, v, rec = r
        if ts is None or o is None or o <= 0 or h is None or h <= 0 or c is None or c <= 0 or (lo is not None and lo <= 0):
            continue
        if (lo is not None and (lo > h or lo > min(o, c))) or h < max(o, c):
            continue
        order = (rec, c, h, -1e300 if v is None else v, o, -1e300 if lo is None else lo)
        if (sym, ts) not in best or order > best[(sym, ts)][0]:
            best[(sym, ts)] = (order, r)
    days = defaultdict(list)
    for (sym, ts), (_, r) in best.items():
        days[(sym, (ts + dt.timedelta(hours=7)).date())].append(r)
    out = []
    for (sym, day), rs in days.items():
        rs.sort(key=lambda r: r[1])
        lows = [r[4] for r in rs if r[4] is not None]
        out.append((sym, day, rs[0][2], max(r[3] for r in rs), min(lows) if lows else None, rs[-1][5],
                    float(sum(r[6] or 0.0 for r in rs))))
    return sorted(out)


price = st.one_of(st.none(), st.sampled_from([0.0, 9.0, 10.0, 10.5, 11.0, 12.0]))
bar = st.tuples(
    st.sampled_from(["AAAA", "BBBB"]),
    st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, 8, h, m, tzinfo=UTC) for h in (2, 8, 17) for m in (0, 5)])),
    price, price, price, price,
    st.one_of(st.none(), st.sampled_from([0.0, 5.0, 100.0])),
    st.sampled_from([dt.datetime(2024, 1, 8, 9, s, tzinfo=UTC) for s in range(3)]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=25))
def test_rollup_matches_python(spark, rows):
    random.Random(0).shuffle(rows)
    got = sorted(tuple(r) for r in B.build_daily_bars(spark.createDataFrame(rows, INTRADAY_BARS)).collect())
    assert got == _python_rollup(rows)
