"""Weekly plans from the risk-reward ranking, and their daily follow-up.

Picks, levels and sizes are column arithmetic; ranking is a window per week
whose ``rank <= k`` filter Spark turns into a per-partition group limit before
the shuffle, so only a handful of rows per week cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.functions import fixed2, plain_number, week_start, weekday_index
from equiscan.operators.joins import broadcast_if_small
from equiscan.operators.merge import one_row_per_key
from equiscan.operators.scoring import rank_in_week, safe_div

# Account equity and the share of it risked on one plan.
EQUITY = 1e8
RISK_SHARE = 0.005
# Position multipliers by risk score: below .30, below .60, else.
SIZE_MULTIPLIERS = (1.0, 0.5, 0.3)
THESIS = "weekly pick"
NOTES = "levels from recent range"

PLAN_COLS = [
    "symbol", "week_start", "risk_score", "reward_score", "rr_ratio", "rr_rank", "ref_close",
    "atr_14", "entry_min", "entry_max", "stop_loss", "target_1", "target_2", "position_sz",
]


def plan_levels(candidates: DataFrame, equity: float = EQUITY, risk_share: float = RISK_SHARE) -> DataFrame:
    """Entry band, stop, targets and size from close ``ref_close`` and ``atr_14``.

    Rows whose close or ATR is NULL or 0 are dropped (and not replaced).
    """
    c, a = F.col("ref_close"), F.col("atr_14")
    kept = candidates.where(c.isNotNull() & (c != 0) & a.isNotNull() & (a != 0))
    lo, mid, hi = SIZE_MULTIPLIERS
    m = F.when(F.col("risk_score") < 0.30, lo).when(F.col("risk_score") < 0.60, mid).otherwise(hi)
    levels = kept.select(
        "*",
        F.greatest(0.98 * c, c - 0.5 * a).alias("entry_min"),
        F.least(1.02 * c, c + 0.5 * a).alias("entry_max"),
        (c - 1.5 * a).alias("stop_loss"),
        (c + 1.5 * a).alias("target_1"),
        (c + 3.0 * a).alias("target_2"),
    )
    per_share = F.greatest(F.lit(0.01), F.col("entry_min") - F.col("stop_loss"))
    size = F.floor(F.lit(risk_share * equity) / per_share * m + 0.5).cast("bigint")
    return levels.withColumn("position_sz", size)


def planning_days(days: DataFrame) -> DataFrame:
    """The day each week is planned on: its first trading day from Monday to Friday, of ``days(date)``."""
    return days.where(weekday_index("date") < 5).groupBy(week_start("date").alias("week_start")).agg(F.min("date").alias("date"))


def week_candidates(scored: DataFrame, days: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Every stock that could be planned in each week, as known on the week's planning day ``as_of``.

    A week is planned at the close of its first trading day (see
    ``planning_days``; ``days`` holds every trading day), from the bars of that
    day under the settings and fundamentals known then.
    """
    # One row a week, so the broadcast is bounded by the calendar.
    first = scored.where("has_config").join(F.broadcast(planning_days(days)), ["week_start", "date"], "left_semi")
    if exclude:
        first = first.where(~F.col("symbol").isin(*exclude))
    cands = first.select(
        "symbol", "week_start", F.col("date").alias("as_of"), F.col("score").alias("risk_score"), "bucket",
        F.coalesce(F.col("reward_score"), F.lit(0.0)).alias("reward_score"),
        F.col("close").alias("ref_close"), "atr_14",
    )
    return cands.withColumn("rr_ratio", F.when(F.col("risk_score") > 0, safe_div("reward_score", "risk_score")))


def weekly_plan(scored: DataFrame, days: DataFrame, k: int = 5, exclude: tuple[str, ...] = (),
                equity: float = EQUITY, risk_share: float = RISK_SHARE) -> DataFrame:
    """Every week's top ``k`` candidates by reward and risk, with levels and size."""
    cands = week_candidates(scored, days, exclude)
    ranked = cands.withColumn("rr_rank", rank_in_week(cands)).where(F.col("rr_rank") <= k)
    return plan_levels(ranked, equity, risk_share).select(*PLAN_COLS)


def plan_rows(plan: DataFrame) -> DataFrame:
    """Plan rows shaped like the stored plan table."""
    return plan.select(
        "symbol", "week_start", F.lit(THESIS).alias("thesis"), "entry_min", "entry_max", "stop_loss",
        "target_1", "target_2", "position_sz", F.lit(NOTES).alias("notes"),
    )


def _digest(rows: DataFrame, group: str, pos: str, line: Column) -> DataFrame:
    """Lines of each group joined by newlines in ``pos`` order (groups are small: one plan week, one day)."""
    agg = rows.groupBy(group).agg(F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), line.alias("l")))).alias("ls"))
    return agg.select(
        group,
        F.size("ls").cast("int").alias("n_lines"),
        F.array_join(F.transform("ls", lambda x: x["l"]), "\n").alias("digest"),
    )


def plan_digest(plan: DataFrame) -> DataFrame:
    """One text block per plan week, one tab-separated line per pick in rank order."""
    line = F.concat_ws(
        "\t",
        F.col("symbol"),
        F.concat(F.lit("R:"), fixed2("risk_score")),
        F.concat(F.lit("W:"), fixed2("reward_score")),
        F.concat(F.lit("RR:"), fixed2(F.coalesce(F.col("rr_ratio"), F.lit(0.0)))),
        F.concat(F.lit("Entry:"), fixed2("entry_min"), F.lit("–"), fixed2("entry_max")),
        F.concat(F.lit("SL:"), fixed2("stop_loss")),
        F.concat(F.lit("TP1:"), fixed2("target_1")),
        F.concat(F.lit("TP2:"), fixed2("target_2")),
        F.concat(F.lit("Sz:"), F.col("position_sz").cast("string")),
    )
    return _digest(plan, "week_start", "rr_rank", line)


def plan_status() -> Column:
    """First that holds: TP2, TP1, SL, ENTRY, else WATCH.  Targets beat a stop in the same bar."""
    h, lo = F.col("high"), F.col("low")
    return (
        F.when(h >= F.col("target_2"), "TP2")
        .when(h >= F.col("target_1"), "TP1")
        .when(lo <= F.col("stop_loss"), "SL")
        .when((lo <= F.col("entry_max")) & (h >= F.col("entry_min")), "ENTRY")
        .otherwise("WATCH")
    )


def daily_plan_status(daily: DataFrame, plans: DataFrame) -> DataFrame:
    """Each daily bar of a planned symbol in its plan week, checked against the plan.

    Plans are a few rows a week, so after a size check they are broadcast and
    the bars are not re-shuffled for the join.
    """
    p = one_row_per_key(plans, ["symbol", "week_start"]).select(
        "symbol", "week_start", "entry_min", "entry_max", "stop_loss", "target_1", "target_2"
    )
    pct = F.round(F.try_divide(100.0 * (F.col("close") - F.col("open")), F.col("open")), 2)
    bars = daily.withColumn("week_start", week_start("date"))
    return bars.join(broadcast_if_small(p), ["symbol", "week_start"]).select(
        "symbol", "date", "week_start", "open", "high", "low", "close",
        plan_status().alias("status"), pct.alias("pct_day"),
    )


def eod_report(status: DataFrame, limit: int = 30) -> DataFrame:
    """Each day's statuses ordered by status text then symbol, first ``limit`` kept."""
    w = Window.partitionBy("date").orderBy("status", "symbol")
    return status.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= limit)


def eod_digest(report: DataFrame) -> DataFrame:
    """One text block per day: symbol, status, day change and close per line."""
    pct = F.concat(F.lit("Δ"), fixed2(F.coalesce(F.col("pct_day"), F.lit(0.0))), F.lit("%"))
    line = F.concat_ws("\t", F.col("symbol"), F.col("status"), pct, F.concat(F.lit("C:"), plain_number("close")))
    return _digest(report, "date", "pos", line)
