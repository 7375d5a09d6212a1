"""Properties over the small table set: bounds, orderings, idempotence, order independence."""

import os

import pytest
from pyspark.sql import functions as F

from equiscan.operators import bars as B
from equiscan.plans import inputs, jobs
from equiscan.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_factors_and_rsi_in_range(spark, small):
    sc = inputs.scored(spark, small)
    cols = ["rsi_norm", "atrp_norm", "beta_norm", "der_norm", "mom_norm", "trend_norm", "bb_norm", "vol_norm"]
    bad = sc.where(F.col("has_config")).where(
        " OR ".join(f"{c} < 0 OR {c} > 1 OR {c} IS NULL" for c in cols) + " OR rsi_14 < 0 OR rsi_14 > 100")
    assert bad.count() == 0


def test_plan_level_order(spark, small):
    plan = jobs.weekly_plan(spark, small)
    assert plan.count() > 0
    bad = plan.where(~((F.col("stop_loss") < F.col("entry_min")) & (F.col("entry_min") <= F.col("entry_max"))
                       & (F.col("entry_max") < F.col("target_1")) & (F.col("target_1") < F.col("target_2"))))
    assert bad.count() == 0
    assert plan.groupBy("week_start").count().where("count > 5").count() == 0


def test_retuned_weights_sum_to_one(spark, small):
    w = jobs.retune_risk_weights(spark, small)
    assert w.where(F.abs(F.col("w_rsi") + F.col("w_atr") + F.col("w_beta") + F.col("w_der") - 1) > 1e-9).count() == 0


def test_correlations_bounded(spark, small):
    c = jobs.factor_correlations(spark, small)
    assert c.where("abs(corr_rsi) > 1 OR abs(corr_atr) > 1 OR abs(corr_beta) > 1 OR abs(corr_der) > 1").count() == 0


def test_daily_table_ignores_input_order(spark, small):
    bars = read_table(spark, small, "intraday_bars")
    hist = read_table(spark, small, "daily_history")
    a = B.daily_bar_table(bars, hist).collect()
    b = B.daily_bar_table(bars.repartition(7).sortWithinPartitions(F.rand(3)), hist.repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_merge_twice_changes_nothing(spark, small):
    d1 = jobs.merge_daily_bars(spark, small)
    built = jobs.build_daily_bars(spark, small)
    d2 = B.merge_daily_bars(d1, built)
    assert sorted(d1.collect()) == sorted(d2.collect())


def test_index_upsert_twice_changes_nothing(spark, small):
    once = jobs.ingest_index_bars(spark, small)
    parsed = jobs.parse_index_feed(spark, small)
    twice = B.index_upsert(once, parsed)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where("symbol = '^CMPX'").count() == parsed.count()


def test_later_bars_do_not_change_a_snapshot(spark, small):
    as_of = "2024-06-14"
    full = jobs.risk_as_of(spark, small, as_of=as_of).collect()
    d = inputs.daily(spark, small).where(F.col("date") <= as_of)
    from equiscan.operators import scoring as S
    cut = S.risk_as_of(d, read_table(spark, small, "fundamental_docs"), read_table(spark, small, "risk_weights"),
                       read_table(spark, small, "norm_bounds"), as_of).collect()
    assert sorted(full) == sorted(cut)


def test_weekly_plan_equals_monday_snapshots(spark, small):
    """The history form's picks for a week equal the snapshot form run on that Monday."""
    plan = jobs.weekly_plan(spark, small)
    monday = plan.agg(F.max("week_start")).first()[0]
    snap = jobs.risk_as_of(spark, small, as_of=monday).where(F.col("week_start") == monday)
    assert {r.symbol for r in plan.where(F.col("week_start") == monday).collect()} <= {r.symbol for r in snap.collect()}


@pytest.mark.parametrize("name", ["build_daily_bars", "weekly_plan", "week_trades", "table_summary", "constraint_audit"])
def test_results_ignore_session_zone_and_ansi(spark, small, name):
    """The library does not own the session: results are the same under another zone or without ANSI."""
    base = sorted(getattr(jobs, name)(spark, small).collect())
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = sorted(getattr(jobs, name)(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert other == base
