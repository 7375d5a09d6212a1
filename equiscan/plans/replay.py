"""Replay the planning history week by week, with weights retuned from the replay's own outcomes.

The weights retuned after a week rank the stocks of later weeks, so weeks depend
on each other.  But picks go by reward first, and weights only decide between
equal rewards at the last place.  Weeks without such a tie have the same picks
under any weights and are retuned together in one job; the few others follow
one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.functions import local_date, week_start
from equiscan.operators import planning as P
from equiscan.operators import scoring as S
from equiscan.operators import trades as T
from equiscan.operators import tuning as TU
from equiscan.operators.config import WEIGHT_COLS
from equiscan.operators.joins import broadcast_if_small
from equiscan.plans.inputs import daily, stocks, trading_days
from equiscan.sources.tables import read_table, work_dir

KEY = ["symbol", "week_start"]
# Weights retuned after a week take effect so many days after its Monday.
DELAY_DAYS = 14


def candidates(scored: DataFrame, days: DataFrame, k: int) -> DataFrame:
    """Stocks that can be among a week's ``k`` picks under some weights: those with the k best rewards, ties included."""
    first = scored.where("has_config").join(F.broadcast(P.planning_days(days)), ["week_start", "date"], "left_semi")
    rows = first.select(
        *KEY, "date", *S.RISK_FACTORS, F.col("score").alias("risk_score"),
        F.coalesce(F.col("reward_score"), F.lit(0.0)).alias("reward_score"), F.col("close").alias("ref_close"), "atr_14")
    place = F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("reward_score")))
    return rows.withColumn("place", place).where(F.col("place") <= k).drop("place")


def exits_known(trades: DataFrame) -> DataFrame:
    """``trades`` without exits that came too late for the weights retuned from their week."""
    known = local_date("ts_close") < F.date_add(week_start(local_date("ts_open")), DELAY_DAYS)
    return trades.withColumn("exit_price", F.when(known, F.col("exit_price")))


def picked(cands: DataFrame, k: int) -> DataFrame:
    """Plans of each week's first ``k`` candidates; one without a usable close or ATR is not replaced."""
    return P.plan_levels(cands.withColumn("rr_rank", S.rank_in_week(cands)).where(F.col("rr_rank") <= k))


@dataclass
class Replay:
    """``weeks``: one tuple per planned week, as ``walk_forward_retune`` returns them."""

    cands: DataFrame
    plans: DataFrame
    bars: DataFrame
    trades: DataFrame
    weeks: list[tuple]


def _under(cands: DataFrame, weights: list) -> DataFrame:
    """Candidates with the risk score that ``weights`` (columns or numbers) give them."""
    return cands.withColumn("risk_score", sum(w * F.col(f) for w, f in zip(weights, S.RISK_FACTORS, strict=True)))


def replay(spark: SparkSession, data_dir: str, k: int) -> Replay:
    work_dir(spark)
    weights, trades = read_table(spark, data_dir, "risk_weights"), read_table(spark, data_dir, "trade_log")
    bars = stocks(daily(spark, data_dir)).checkpoint()
    scored = S.scored_bars(bars, read_table(spark, data_dir, "fundamental_docs"), weights, read_table(spark, data_dir, "norm_bounds"))
    cands = candidates(scored, trading_days(spark, data_dir), k).checkpoint()
    plans = P.plan_rows(P.plan_levels(cands))
    known = T.trade_outcomes(plans, exits_known(trades), bars).checkpoint()
    risk = S.weekly_risk(S.last_bar_of_week(scored)).join(broadcast_if_small(cands.select(*KEY)), KEY, "left_semi").checkpoint()

    def retuned(picks: DataFrame) -> dict:
        """Per week of ``picks``: the next weights, the number of picks and their mean R as known by then."""
        own = known.join(picks, KEY, "left_semi")
        stats = picks.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_picks")).join(
            own.groupBy("week_start").agg(F.avg("r_multiple").alias("mean_r")), "week_start", "left")
        tuned = TU.retune_weights(picks, own, risk).withColumn("week_start", F.date_sub("effective_from", DELAY_DAYS))
        return {r.week_start: r for r in tuned.join(stats, "week_start").collect()}

    # One row per week or settings change: bounded by the calendar.
    sizes = cands.groupBy("week_start").agg(F.min("date").alias("date"), F.count(F.lit(1)).alias("n"))
    tuned = retuned(picked(cands.join(sizes.where(F.col("n") <= k).select("week_start"), "week_start", "left_semi"), k).select(*KEY))
    in_force = {r.effective_from: [r[c] for c in WEIGHT_COLS] for r in weights.where("effective_from IS NOT NULL").collect()}
    weeks = []
    for week in sizes.orderBy("week_start").collect():
        now = in_force[max(day for day in in_force if day <= week.date)]
        if week.n > k:
            tied = cands.where(F.col("week_start") == F.lit(week.week_start))
            tuned |= retuned(picked(_under(tied, [F.lit(w) for w in now]), k).select(*KEY))
        if (new := tuned.get(week.week_start)) is not None:
            in_force[new.effective_from] = [new[c] for c in WEIGHT_COLS]
            weeks.append((week.week_start, *now, new.n_picks, new.mean_r, new.effective_from, *in_force[new.effective_from], new.note))
    return Replay(cands, plans, bars, trades, weeks)


WEEKS = ("week_start date, w_rsi double, w_atr double, w_beta double, w_der double, n_picks bigint, mean_r double, "
         "next_from date, next_w_rsi double, next_w_atr double, next_w_beta double, next_w_der double, note string")


def walk_forward_retune(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per planned week: the weights in force, the picks' mean R, and the weights retuned from them for later weeks.

    Exits dated on or after the day the new weights take effect are not known to them.
    """
    return spark.createDataFrame(replay(spark, data_dir, k).weeks, WEEKS)


def _by_year(cands: DataFrame, r: DataFrame, k: int, name: str) -> DataFrame:
    plans = picked(cands, k).join(r, KEY, "left")
    profit = F.sum(F.col("r") * (F.col("entry_min") - F.col("stop_loss")) * F.col("position_sz"))
    return plans.groupBy(F.year("week_start").alias("year")).agg(
        F.count("r").alias(f"n_{name}"), F.avg("r").alias(f"mean_r_{name}"),
        F.coalesce(profit, F.lit(0.0)).alias(f"profit_{name}"))


def walk_forward_summary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per year, what the weekly picks earned under the stored weights and under retuned ones.

    A pick's R is the mean over its trades, all exits counted.  ``r_gain`` is how
    much more the retuned weights earned per pick.  The stored weights are only read.
    """
    done = replay(spark, data_dir, k)
    r = T.trade_outcomes(done.plans, done.trades, done.bars).groupBy(*KEY).agg(F.avg("r_multiple").alias("r"))
    used = spark.createDataFrame([week[:5] for week in done.weeks], ", ".join(WEEKS.split(", ")[:5]))
    retuned = _under(done.cands.join(F.broadcast(used), "week_start"), [F.col(w) for w in WEIGHT_COLS])
    both = _by_year(done.cands, r, k, "stored").join(_by_year(retuned, r, k, "retuned"), "year", "full_outer")
    return both.select(
        "year", *(F.coalesce(f"n_{n}", F.lit(0)).alias(f"n_{n}") for n in ("stored", "retuned")), "mean_r_stored", "mean_r_retuned",
        *(F.coalesce(f"profit_{n}", F.lit(0.0)).alias(f"profit_{n}") for n in ("stored", "retuned")),
        (F.col("mean_r_retuned") - F.col("mean_r_stored")).alias("r_gain"))
