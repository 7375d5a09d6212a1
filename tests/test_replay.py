"""The replay against plain runs of the jobs that it is made of."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from equiscan.operators import planning as P
from equiscan.operators import trades as T
from equiscan.operators import tuning as TU
from equiscan.plans import jobs, replay
from equiscan.plans.inputs import daily, scored, trading_days
from equiscan.sources.schemas import INPUTS
from equiscan.sources.tables import read_table

K = 2


@pytest.fixture(scope="module")
def replayed(spark, data_root):
    """The input tables with the retuned weights stored among them, and the replay that gave these."""
    folder, copy = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="retuned-")
    weeks = replay.walk_forward_retune(spark, folder, K).collect()
    for name in INPUTS:
        table = read_table(spark, folder, name)
        if name == "risk_weights":
            rows = [(w.next_from, w.next_w_rsi, w.next_w_atr, w.next_w_beta, w.next_w_der, w.note, None) for w in weeks]
            new = spark.createDataFrame(rows, table.schema)
            table = table.join(new, "effective_from", "left_anti").unionByName(new)
        table.write.parquet(os.path.join(copy, f"{name}.parquet"))
    return folder, copy, weeks


def test_weights_follow_from_the_plans_they_rank(spark, replayed):
    """Planning under the replay's weights and retuning from those plans gives the same weights again."""
    _, copy, weeks = replayed
    plans = P.plan_rows(jobs.weekly_plan(spark, copy, K))
    known = T.trade_outcomes(plans, replay.exits_known(read_table(spark, copy, "trade_log")), daily(spark, copy))
    again = {r.effective_from: r for r in TU.retune_weights(plans, known, jobs.weekly_risk(spark, copy)).collect()}
    assert len(weeks) == len(again) > 10
    for w in weeks:
        r = again[w.next_from]
        assert (w.next_w_rsi, w.next_w_atr, w.next_w_beta, w.next_w_der) == pytest.approx((r.w_rsi, r.w_atr, r.w_beta, r.w_der))
        assert w.note == r.note


def test_summary_measures_both_sets_of_plans(spark, replayed):
    folder, copy, _ = replayed
    found = {r.year: r for r in replay.walk_forward_summary(spark, folder, K).collect()}
    for name, tables in (("stored", folder), ("retuned", copy)):
        plans = jobs.weekly_plan(spark, tables, K).collect()
        outcomes = T.trade_outcomes(P.plan_rows(spark.createDataFrame(plans)), read_table(spark, folder, "trade_log"), daily(spark, folder))
        r = {}
        for o in outcomes.where("r_multiple IS NOT NULL").collect():
            r.setdefault((o.symbol, o.week_start), []).append(o.r_multiple)
        for year, row in found.items():
            own = [(sum(x) / len(x), p) for p in plans if p.week_start.year == year and (x := r.get((p.symbol, p.week_start)))]
            assert row[f"n_{name}"] == len(own) > 0
            assert row[f"mean_r_{name}"] == pytest.approx(sum(x for x, _ in own) / len(own))
            assert row[f"profit_{name}"] == pytest.approx(sum(x * (p.entry_min - p.stop_loss) * p.position_sz for x, p in own))


def test_candidates_hold_every_tie(spark, data_root):
    """With all rewards made equal, each week keeps all its stocks; as they are, the k best and their ties."""
    folder = os.path.join(data_root, "sf0.001")
    bars, days = scored(spark, folder), trading_days(spark, folder)
    first = bars.where("has_config").join(P.planning_days(days), ["week_start", "date"], "left_semi")
    equal = replay.candidates(bars.withColumn("reward_score", F.lit(0.5)), days, K)
    assert equal.count() == first.count()
    some = replay.candidates(bars, days, K)
    assert {(p.symbol, p.week_start) for p in jobs.weekly_plan(spark, folder, K).collect()} <= {
        (c.symbol, c.week_start) for c in some.select("symbol", "week_start").collect()}
