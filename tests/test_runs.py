"""Whole runs write consistent tables and can be repeated without changing them."""

import os
import tempfile

from pyspark.sql import functions as F

from equiscan.plans import jobs, runs
from equiscan.plans.store import Store


def _snapshot(store, names):
    return {n: sorted(store.read(n).collect()) for n in names}


def test_backfill_matches_jobs_and_is_repeatable(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="store-")
    runs.history_backfill(spark, folder, root)
    store = Store(spark, root)
    plan = sorted(store.read("weekly_plan").collect())
    assert plan == sorted(jobs.weekly_plan(spark, folder).collect())
    stocks = store.read("daily_bars").where(F.col("symbol") != "^CMPX")
    assert sorted(stocks.collect()) == sorted(jobs.merge_daily_bars(spark, folder).collect())
    names = ["daily_bars", "indicators", "weekly_risk", "weekly_reward", "breadth_daily", "sector_rotation",
             "symbol_master", "risk_weights"]
    first = _snapshot(store, names)
    runs.history_backfill(spark, folder, root)
    assert _snapshot(store, names) == first


def test_after_close_run_twice_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="store-")
    runs.after_close_run(spark, folder, root, as_of="2024-06-14")
    store = Store(spark, root)
    names = ["daily_bars", "indicators", "weekly_risk", "breadth_daily"]
    first = _snapshot(store, names)
    assert store.read("daily_bars").where(F.col("date") == "2024-06-14").count() > 0
    again = runs.after_close_run(spark, folder, root, as_of="2024-06-14").first()
    assert again.changed_daily_rows == 0
    assert _snapshot(store, names) == first


def test_command_line_writes_a_job_result(spark, data_root):
    from equiscan.__main__ import job_names, main

    assert "weekly_plan" in job_names() and "compute_indicators" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "day_change")
    assert main(["job", "day_change", "--data", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.day_change(spark, os.path.join(data_root, "sf0.001")).count()


def test_morning_run_on_a_monday(spark, data_root):
    import datetime as dt

    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="store-")
    runs.history_backfill(spark, folder, root)
    monday = dt.date(2024, 6, 17)
    digest = runs.morning_run(spark, folder, root, as_of=monday).collect()
    store = Store(spark, root)
    plan = store.read("weekly_plan").where(F.col("week_start") == monday).collect()
    assert len(digest) == 1 and digest[0].week_start == monday
    assert 0 < len(plan) <= 5 and digest[0].n_lines == len(plan)
    for p in plan:
        assert p.stop_loss < p.entry_min <= p.entry_max < p.target_1 < p.target_2 and p.position_sz > 0
    synced = store.read("symbol_master").where(F.col("last_synced_at") == F.lit("2024-06-17 01:00:00+00:00").cast("timestamp"))
    assert synced.count() > 0
    weights = {r.effective_from: r for r in store.read("risk_weights").collect()}
    retuned = weights[monday - dt.timedelta(days=7) + dt.timedelta(days=14)]
    assert abs(retuned.w_rsi + retuned.w_atr + retuned.w_beta + retuned.w_der - 1) < 1e-9


def test_first_run_from_the_feeds_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="store-")
    found = {r.symbol: r for r in runs.new_deployment_run(spark, folder, root).collect()}
    store = Store(spark, root)
    names = ["daily_bars", "indicators", "symbol_master", "risk_weights", "norm_bounds", "weekly_risk", "weekly_plan"]
    first = _snapshot(store, names)
    newest = max(r.date for r in jobs.build_daily_bars(spark, folder).select("date").collect())
    assert [(r.effective_from, r.w_rsi, r.w_atr, r.w_beta, r.w_der) for r in first["risk_weights"]] == [(newest, 0.3, 0.3, 0.2, 0.2)]
    listed = {r.symbol for r in jobs.normalize_symbols(spark, folder).collect()}
    assert set(found) == listed | {"^CMPX"} == {r.symbol for r in first["symbol_master"]}
    assert found["^CMPX"].last_date and found["^CMPX"].risk_score is None and found["^CMPX"].rr_rank is None
    assert "^CMPX" in {r.symbol for r in first["indicators"]} and {r.symbol for r in first["daily_bars"]} <= set(found)
    ranked = sorted((r for r in found.values() if r.rr_rank), key=lambda r: r.rr_rank)
    assert [r.rr_rank for r in ranked] == list(range(1, len(ranked) + 1)) and ranked
    assert ranked == sorted(ranked, key=lambda r: (-(r.reward_score or 0), r.risk_score, r.symbol))
    assert {r.symbol for r in first["weekly_plan"]} <= {r.symbol for r in ranked[:5]}
    runs.new_deployment_run(spark, folder, root)
    assert _snapshot(store, names) == first
