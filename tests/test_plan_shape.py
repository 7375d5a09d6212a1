"""Physical plans stay JVM-side and shuffle only where needed."""

import os

import pytest

from equiscan.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", [
    "compute_indicators", "weekly_plan", "trade_outcomes", "sector_rotation", "retune_risk_weights",
    "parse_fundamentals", "eod_digest",
])
def test_no_python_udf_or_cartesian(spark, small, name):
    txt = plan_text(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in txt


def test_indicators_share_one_symbol_exchange(spark, small):
    """Every indicator window reuses one exchange by symbol; every other shuffle is pre-aggregated.

    The other shuffles are the delivery dedupe, the daily roll-up and the removal of repeated
    stored rows, each a partial aggregation in every task before the exchange.
    """
    lines = plan_text(jobs.compute_indicators(spark, small)).splitlines()
    shuffles = [i for i, ln in enumerate(lines) if "Exchange " in ln and "BroadcastExchange" not in ln]
    by_symbol = [i for i in shuffles if "hashpartitioning(symbol#" in lines[i] and "date#" not in lines[i]]
    assert len(by_symbol) == 1, "\n".join(lines)
    for i in shuffles:
        if i not in by_symbol:
            assert "partial_" in lines[i + 1] or "keys=" in lines[i + 1], "\n".join(lines)
    assert len(shuffles) == 4, "\n".join(lines)


def test_filters_reach_the_scan(spark, small):
    df = jobs.latest_bar_per_symbol(spark, small, as_of="2024-06-14")
    txt = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2024-06-14)]" in txt
