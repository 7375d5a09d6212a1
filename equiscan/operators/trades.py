"""Trade log cleaning and the trades, price extremes and outcomes of each plan week.

The trade log is the largest table and one symbol holds about a tenth of it.
Trades are therefore joined to plans with the trades on the streaming side:
the plan list (a few rows per week) is broadcast when its size allows, and in
a shuffle join AQE can split the hot symbol's partitions.  Untraded plans are
added back from the distinct matched plan keys, a small set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ
from equiscan.functions import local_date, safe_div, week_start, weekday_index
from equiscan.operators.joins import is_small
from equiscan.operators.merge import one_row_per_key
from equiscan.operators.quantiles import exact_median
from equiscan.sources.tables import work_dir

TRADE_COLS = ["id", "symbol", "ts_open", "ts_close", "entry_price", "exit_price", "qty"]
PLAN_KEY = ["symbol", "week_start"]


def trade_reason(tz: str = EXCHANGE_TZ):
    """First failing rule of a trade row, or NULL when usable for outcomes."""
    e, x, q = F.col("entry_price"), F.col("exit_price"), F.col("qty")
    return (
        F.when(F.col("ts_open").isNull(), "no_open")
        .when(F.col("ts_close") < F.col("ts_open"), "closed_before_open")
        .when(q.isNull() | (q <= 0), "bad_qty")
        .when(e.isNull() | (e <= 0) | (x.isNotNull() & (x <= 0)), "bad_price")
        .when(weekday_index(local_date("ts_open", tz)) >= 5, "weekend")
    )


def quarantined_trades(trades: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    return trades.select(*TRADE_COLS, trade_reason(tz).alias("reason")).where(F.col("reason").isNotNull())


def valid_trades(trades: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    return trades.where(trade_reason(tz).isNull()).select(*TRADE_COLS)


def dedupe_trade_log(trades: DataFrame) -> DataFrame:
    """One row per trade id with how many times it was exported (copies are identical)."""
    payload = [c for c in TRADE_COLS if c != "id"]
    agg = trades.groupBy("id").agg(
        F.max(F.struct(*payload)).alias("t"), F.count(F.lit(1)).alias("n_copies")
    )
    return agg.select("id", *[F.col(f"t.{c}").alias(c) for c in payload], "n_copies")


def dated_trades(trades: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Distinct trades with local open and close dates and the Monday of the open."""
    t = dedupe_trade_log(trades.where(F.col("id").isNotNull()))
    return t.select(
        "id", "symbol", local_date("ts_open", tz).alias("d_open"), local_date("ts_close", tz).alias("d_close"),
        "entry_price", "exit_price", "qty",
    ).withColumn("week_start", week_start("d_open"))


def week_trades(trades: DataFrame, week, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Trades opened Monday to Friday of ``week`` by local date, each id once."""
    wk = F.lit(str(week)).cast("date")
    # Copies of an id are equal, so the week's range, a day wider than any zone, is cut before they are merged.
    monday = dt.datetime.combine(dt.date.fromisoformat(str(week)), dt.time(), dt.timezone.utc)
    opened = F.col("ts_open")
    t = dated_trades(trades.where((opened >= F.lit(monday - dt.timedelta(days=1))) & (opened < F.lit(monday + dt.timedelta(days=6)))), tz)
    return t.where((F.col("d_open") >= wk) & (F.col("d_open") <= F.date_add(wk, 4))).select(
        "id", "symbol", "d_open", "d_close", "entry_price", "exit_price", "qty"
    )


def plan_keys(plans: DataFrame) -> DataFrame:
    return one_row_per_key(plans, PLAN_KEY)


def _plan_sized(plans: DataFrame):
    """A function that broadcasts plan-sized frames when the plan table is small.

    The check counts the plan table once; frames with one row per plan (or
    fewer) share its bound.
    """
    small = is_small(plans)
    return (lambda df: F.broadcast(df)) if small else (lambda df: df)


def week_extremes(daily: DataFrame, plans: DataFrame, plan_sized=None) -> DataFrame:
    """Lowest low, highest high and bar count of each plan's symbol, Monday to Friday of its week."""
    plan_sized = plan_sized or _plan_sized(plans)
    p = plan_keys(plans).select(*PLAN_KEY)
    bars = daily.withColumn("week_start", week_start("date")).where(weekday_index("date") < 5)
    bars = bars.join(plan_sized(p), PLAN_KEY, "left_semi")
    agg = bars.groupBy(*PLAN_KEY).agg(
        F.min("low").alias("min_low"), F.max("high").alias("max_high"), F.count(F.lit(1)).alias("n_days")
    )
    return p.join(agg, PLAN_KEY, "left").select(
        *PLAN_KEY, "min_low", "max_high", F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days")
    )


def plan_trades(plans: DataFrame, trades: DataFrame, tz: str = EXCHANGE_TZ, plan_sized=None) -> DataFrame:
    """Each plan with the trades of its symbol opened in its week: one row per trade, or one if none."""
    plan_sized = plan_sized or _plan_sized(plans)
    p = plan_keys(plans)
    keys = p.select(*PLAN_KEY)
    # Copies of an id are equal, so only trades of planned weeks are merged.
    planned = trades.withColumn("week_start", week_start(local_date("ts_open", tz))).join(
        plan_sized(keys), PLAN_KEY, "left_semi").drop("week_start")
    t = dated_trades(planned, tz).where(weekday_index("d_open") < 5)
    matched = t.join(plan_sized(keys), PLAN_KEY).select(
        *PLAN_KEY, "id", "entry_price", "exit_price", "qty"
    )
    # Plan weeks with any trade, from a light pass (copies share symbol and open time,
    # so no per-id dedupe is needed; partial aggregation keeps the hot symbol small).
    opened = trades.where(F.col("id").isNotNull()).select(
        "symbol", local_date("ts_open", tz).alias("d_open")
    ).where(weekday_index("d_open") < 5).select("symbol", week_start("d_open").alias("week_start"))
    traded = opened.join(plan_sized(keys), PLAN_KEY, "left_semi").distinct()
    untraded = keys.join(traded, PLAN_KEY, "left_anti").select(
        *PLAN_KEY,
        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("double").alias("entry_price"),
        F.lit(None).cast("double").alias("exit_price"), F.lit(None).cast("int").alias("qty"),
    )
    return matched.unionByName(untraded)


def trade_outcomes(plans: DataFrame, trades: DataFrame, daily: DataFrame, week=None,
                   tz: str = EXCHANGE_TZ) -> DataFrame:
    """R multiple of every plan row: from the exit if any, else from the week's extremes.

    The fallback assumes a target beats a stop reached in the same week and
    needs no entry touch, which makes it optimistic.
    """
    p = plan_keys(plans)
    if week is not None:
        p = p.where(F.col("week_start") == F.lit(str(week)).cast("date"))
    plan_sized = _plan_sized(p)
    levels = p.select(*PLAN_KEY, "entry_min", "entry_max", "stop_loss", "target_1", "target_2")
    pt = plan_trades(p, trades, tz, plan_sized)
    ext = week_extremes(daily, p, plan_sized).drop("n_days")
    rows = pt.join(plan_sized(levels.join(ext, PLAN_KEY, "left")), PLAN_KEY)
    fill = F.coalesce(F.col("entry_price"), (F.col("entry_min") + F.col("entry_max")) / 2.0)
    rows = rows.withColumn("fill_price", fill).withColumn("risk_per_share", F.col("entry_min") - F.col("stop_loss"))
    rps, f = F.col("risk_per_share"), F.col("fill_price")
    r = (
        F.when(F.col("exit_price").isNotNull(), safe_div(F.col("exit_price") - f, rps))
        .when(f.isNull(), F.lit(0.0))
        .when(F.col("max_high") >= F.col("target_2"), safe_div(F.col("target_2") - f, rps))
        .when(F.col("max_high") >= F.col("target_1"), safe_div(F.col("target_1") - f, rps))
        .when(F.col("min_low") <= F.col("stop_loss"), safe_div(F.col("stop_loss") - f, rps))
        .otherwise(F.lit(0.0))
    )
    return rows.select(
        "symbol", "week_start", "id", "fill_price", "exit_price", "risk_per_share", "min_low", "max_high",
        r.alias("r_multiple"),
    )


def plan_performance(plans: DataFrame, trades: DataFrame, daily: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per plan week: how many plans reached a target or their stop, and the R they realised.

    ``n_plans`` counts the week's plans; ``share_target`` and ``share_stopped`` are
    the shares whose Monday-to-Friday high reached target_1 or whose low reached
    the stop (both can hold); ``mean_r`` and ``median_r`` summarise the outcome
    rows (one per trade, or one per untraded plan) with an R.  The most traded
    symbol can fill a week, so the median never gathers a week beyond a checked
    size (``exact_median``).
    """
    p = plan_keys(plans)
    plan_sized = _plan_sized(p)
    ext = week_extremes(daily, p, plan_sized)
    hits = p.join(ext, PLAN_KEY, "left").groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_plans"),
        F.avg(F.coalesce(F.col("max_high") >= F.col("target_1"), F.lit(False)).cast("double")).alias("share_target"),
        F.avg(F.coalesce(F.col("min_low") <= F.col("stop_loss"), F.lit(False)).cast("double")).alias("share_stopped"),
    )
    # Outcomes are read by two aggregations and the median passes: cut their lineage once.
    work_dir(daily.sparkSession)
    oc = trade_outcomes(p, trades, daily, tz=tz).select("week_start", "r_multiple").checkpoint()
    r = oc.groupBy("week_start").agg(F.count("r_multiple").alias("n_outcomes"), F.avg("r_multiple").alias("mean_r"))
    r = r.join(exact_median(oc, ["week_start"], "r_multiple", "median_r"), "week_start", "left")
    return hits.join(r, "week_start", "left").select(
        "week_start", "n_plans", "share_target", "share_stopped",
        F.coalesce(F.col("n_outcomes"), F.lit(0)).alias("n_outcomes"), "mean_r", "median_r")
