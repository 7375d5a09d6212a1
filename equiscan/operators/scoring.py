"""Risk and reward scores, per bar, per week and as of one run date.

Pipeline: daily bars -> indicators (one window pass) -> settings in force that
day (broadcast of one row per trading day) -> debt/equity of the newest
fundamentals document fetched by that day (range join per symbol) -> factors.
The weekly forms keep each symbol's last bar of the week; since settings, once
in force, stay in force, that one bar carries both the week's risk and reward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ
from equiscan.functions import clamp01, local_date, norm01, round9, safe_div, week_start
from equiscan.operators.config import BOUND_COLS, DEFAULT_BETA, WEIGHT_COLS, config_on, with_config
from equiscan.operators.indicators import enriched_bars
from equiscan.operators.joins import broadcast_if_small, is_small
from equiscan.operators.quantiles import rank_within
from equiscan.sources.feeds import fundamentals_fields

RISK_FACTORS = ["rsi_norm", "atrp_norm", "beta_norm", "der_norm"]
REWARD_FACTORS = ["mom_norm", "trend_norm", "bb_norm", "vol_norm", "sector_norm"]

# Reward weights: momentum, trend, band position, sector, volume.
REWARD_WEIGHTS = {"mom_norm": 0.25, "trend_norm": 0.25, "bb_norm": 0.20, "sector_norm": 0.15, "vol_norm": 0.15}
# Neutral sector factor; no sector override exists.
SECTOR_NEUTRAL = 0.5
# Risk buckets: below LOW_MAX is LOW, below MED_MAX is MED, else HIGH.
LOW_MAX, MED_MAX = 0.30, 0.60


def debt_equity_ranges(docs: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol, the debt/equity in force from each fetch day until the next one.

    Of several documents fetched on one local day the newest counts; a malformed
    newest document yields NULL, not an older value.
    """
    parsed = fundamentals_fields(docs).withColumn("from_date", local_date("fetched_at", tz))
    per_day = parsed.groupBy("symbol", "from_date").agg(
        F.max_by("debt_equity", F.struct("fetched_at", "doc_id")).alias("debt_equity")
    )
    nxt = F.lead("from_date").over(Window.partitionBy("symbol").orderBy("from_date"))
    return per_day.withColumn("to_date", nxt)


def attach_debt_equity(bars: DataFrame, docs: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Add ``de``: debt/equity of the newest document fetched on or before the bar's day, 1.0 if none.

    An equi-join on symbol with a date-range condition.  Documents are few per
    symbol (one a month), so the range side is broadcast after a size check; a
    larger one is shuffle-joined on symbol, which the bars are already
    partitioned by.
    """
    r = debt_equity_ranges(docs, tz).withColumnRenamed("symbol", "__sym")
    # At most one range per document: the raw document count bounds the range table.
    r = F.broadcast(r) if is_small(docs.select("doc_id")) else r
    cond = (
        (F.col("symbol") == F.col("__sym"))
        & (F.col("date") >= F.col("from_date"))
        & (F.col("to_date").isNull() | (F.col("date") < F.col("to_date")))
    )
    joined = bars.join(r, cond, "left")
    return joined.withColumn("de", F.coalesce(F.col("debt_equity"), F.lit(1.0))).drop(
        "__sym", "from_date", "to_date", "debt_equity"
    )


def risk_columns(df: DataFrame) -> DataFrame:
    """Normalised risk factors, weighted score and bucket from indicator, settings and de columns."""
    beta = F.col("beta_1y") if "beta_1y" in df.columns else F.lit(DEFAULT_BETA)
    out = df.select(
        "*",
        norm01("rsi_14", "rsi_low", "rsi_high").alias("rsi_norm"),
        norm01("atr_pct", "atrp_low", "atrp_high").alias("atrp_norm"),
        norm01(F.coalesce(beta, F.lit(DEFAULT_BETA)), F.col("beta_low"), F.col("beta_high")).alias("beta_norm"),
        norm01("de", "der_low", "der_high").alias("der_norm"),
    )
    score = sum(F.col(w) * F.col(f) for w, f in zip(WEIGHT_COLS, RISK_FACTORS))
    return out.withColumn("score", score).withColumn("bucket", risk_bucket(F.col("score")))


def risk_bucket(score: Column) -> Column:
    s = round9(score)
    return F.when(s < LOW_MAX, "LOW").when(s < MED_MAX, "MED").when(s.isNotNull(), "HIGH")


def reward_columns(df: DataFrame, compat: bool = False) -> DataFrame:
    """Normalised reward factors and score.

    ``compat`` gives the legacy reward, whose momentum and volume windows only
    ever saw one row, so both factors are 0.
    """
    mom = clamp01((safe_div(F.col("close") - F.col("close_5ago"), "atr_14") + 5.0) / 10.0)
    trend = clamp01((safe_div(F.col("sma_20") - F.col("sma_50"), "sma_50") + 0.1) / 0.3)
    bb = clamp01(safe_div(F.col("close") - F.col("bb_dn"), F.col("bb_up") - F.col("bb_dn")))
    vol = clamp01((safe_div("volume", "vol20") - 1.0) / 1.5)
    if compat:
        mom, vol = F.lit(0.0), F.lit(0.0)
    out = df.select(
        "*", mom.alias("mom_norm"), trend.alias("trend_norm"), bb.alias("bb_norm"),
        vol.alias("vol_norm"), F.lit(SECTOR_NEUTRAL).alias("sector_norm"),
    )
    score = sum(F.lit(w) * F.col(f) for f, w in REWARD_WEIGHTS.items())
    return out.withColumn("reward_score", score)


def scored_bars(daily: DataFrame, docs: DataFrame, weights: DataFrame, bounds: DataFrame,
                compat: bool = False, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Every daily bar with indicators, reward, and risk where settings are in force.

    The settings lookup is a broadcast of per-day rows bounded by the calendar,
    so the bars keep their per-symbol partitioning.

    ``has_config`` marks bars that have both weights and bounds in force; risk
    columns are NULL on the others.
    """
    return scored_from_enriched(enriched_bars(daily), docs, weights, bounds, compat, tz)


def scored_from_enriched(enriched: DataFrame, docs: DataFrame, weights: DataFrame, bounds: DataFrame,
                         compat: bool = False, tz: str = EXCHANGE_TZ) -> DataFrame:
    """``scored_bars`` from bars that have their indicators already."""
    e = with_config(enriched, weights, bounds)
    e = attach_debt_equity(e, docs, tz)
    e = reward_columns(risk_columns(e), compat)
    return e.withColumn("week_start", week_start("date"))


def risk_factors(scored: DataFrame) -> DataFrame:
    return scored.where("has_config").select(
        "symbol", "date", "week_start", *RISK_FACTORS, "score", "bucket"
    )


def reward_factors(scored: DataFrame) -> DataFrame:
    return scored.select("symbol", "date", *REWARD_FACTORS, "reward_score")


def last_bar_of_week(scored: DataFrame) -> DataFrame:
    """Each symbol's last bar of every week (Monday to Sunday).

    The window is partitioned by (symbol, week), which the per-symbol indicator
    exchange already satisfies, so it adds a sort but no shuffle.
    """
    w = Window.partitionBy("symbol", "week_start").orderBy(F.desc("date"))
    return scored.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def weekly_risk(weekly: DataFrame) -> DataFrame:
    return weekly.where("has_config").select("symbol", "week_start", *RISK_FACTORS, "score", "bucket")


def weekly_reward(weekly: DataFrame) -> DataFrame:
    return weekly.select("symbol", "week_start", *REWARD_FACTORS, "reward_score")


def rank_in_week(df: DataFrame, group: str = "week_start") -> Column:
    """1, 2, 3... by reward descending, risk ascending, then symbol in binary order."""
    w = Window.partitionBy(group).orderBy(F.desc("reward_score"), F.asc("risk_score"), F.asc("symbol"))
    return F.row_number().over(w)


def with_rr(df: DataFrame) -> DataFrame:
    """Reward-to-risk ratio and the rank in the week (every symbol of the week is ranked).

    The ranking never gathers a whole week in one task: see ``rank_within``.
    """
    rr = F.when(F.col("risk_score") > 0, safe_div("reward_score", "risk_score"))
    order = [F.desc("reward_score"), F.asc("risk_score"), F.asc("symbol")]
    return rank_within(df.withColumn("rr_ratio", rr), ["week_start"], order, "rr_rank")


def _weekly_scores(weekly: DataFrame) -> DataFrame:
    return weekly.where("has_config").select(
        "symbol", "week_start", F.col("score").alias("risk_score"),
        F.coalesce(F.col("reward_score"), F.lit(0.0)).alias("reward_score"),
    )


def risk_reward_from_weekly(weekly: DataFrame) -> DataFrame:
    """Weekly risk joined with that week's reward (0 when absent), ratio and rank.

    Both come from the same last bar of the week, so no join is needed.
    """
    return with_rr(_weekly_scores(weekly)).select("symbol", "week_start", "risk_score", "reward_score", "rr_ratio", "rr_rank")


def risk_reward(risk: DataFrame, reward: DataFrame) -> DataFrame:
    """Join separately stored weekly risk and reward tables, ratio and rank."""
    base = risk.select("symbol", "week_start", F.col("score").alias("risk_score")).join(
        reward.select("symbol", "week_start", "reward_score"), ["symbol", "week_start"], "left"
    ).withColumn("reward_score", F.coalesce(F.col("reward_score"), F.lit(0.0)))
    return with_rr(base).select("symbol", "week_start", "risk_score", "reward_score", "rr_ratio", "rr_rank")


def top_picks(weekly: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` of each week's ranking; every task passes on no more than ``k`` rows a week."""
    base = _weekly_scores(weekly)
    picks = base.withColumn("rr_rank", rank_in_week(base).cast("int")).where(F.col("rr_rank") <= k)
    rr = F.when(F.col("risk_score") > 0, safe_div("reward_score", "risk_score"))
    return picks.select("symbol", "week_start", "risk_score", "reward_score", rr.alias("rr_ratio"), "rr_rank")


def snapshot_scores(daily: DataFrame, docs: DataFrame, weights: DataFrame, bounds: DataFrame, as_of,
                    tz: str = EXCHANGE_TZ) -> DataFrame:
    """Each symbol's newest bar on or before ``as_of`` with its indicators, risk and reward, in one pass.

    Bars after ``as_of`` are filtered before the windows (they only look back, so
    the result cannot change), settings are those in force on ``as_of`` (no rows
    when none are) and the debt/equity that of the newest document fetched by
    then.
    """
    cfg_rows = config_on(weights, bounds, as_of).collect()
    asof = F.lit(str(as_of)).cast("date")
    e = enriched_bars(daily.where(F.col("date") <= asof))
    last = e.withColumn("__rn", F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("date"))))
    last = last.where(F.col("__rn") == 1).drop("__rn")
    cfg = cfg_rows[0] if cfg_rows else None
    for c in WEIGHT_COLS + BOUND_COLS:
        last = last.withColumn(c, F.lit(cfg[c] if cfg else None).cast("double"))
    if cfg is None:
        last = last.where(F.lit(False))
    de = (
        fundamentals_fields(docs.where(local_date("fetched_at", tz) <= asof))
        .groupBy("symbol")
        .agg(F.max_by("debt_equity", F.struct("fetched_at", "doc_id")).alias("debt_equity"))
    )
    last = last.join(broadcast_if_small(de), "symbol", "left").withColumn(
        "de", F.coalesce(F.col("debt_equity"), F.lit(1.0))
    )
    return reward_columns(risk_columns(last)).withColumn("week_start", week_start("date"))


def risk_as_of(daily: DataFrame, docs: DataFrame, weights: DataFrame, bounds: DataFrame, as_of,
               tz: str = EXCHANGE_TZ) -> DataFrame:
    """Snapshot form for one run date: each symbol's newest bar on or before ``as_of``, scored."""
    cols = ["symbol", "week_start", *RISK_FACTORS, "score", "bucket"]
    return snapshot_scores(daily, docs, weights, bounds, as_of, tz).select(*cols)
