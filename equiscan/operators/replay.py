"""What came first in a plan's week: entry, stop or target, bar by bar.

Each bar of a planned week is read once.  A running flag tells whether an
earlier bar touched the entry band; the first later touch of every level is then
a minimum of bar times.  Any number of stop and target distances is settled from
the same pass, since each is one more minimum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ
from equiscan.functions import local_date, safe_div, week_start
from equiscan.operators import bars as B
from equiscan.operators.joins import is_small
from equiscan.operators.merge import one_row_per_key

PLAN_KEY = ["symbol", "week_start"]


def first_touches(plans: DataFrame, bars: DataFrame, stops: Sequence[str], targets: Sequence[str],
                  tz: str = EXCHANGE_TZ) -> DataFrame:
    """``plans`` with ``entered_at``, ``last_close`` and, per level column, ``<level>_at``.

    ``plans`` has one row per (symbol, week_start), a Monday, with ``entry_min``,
    ``entry_max`` and the named levels.  ``bars`` are raw deliveries; those from
    ``from_date``, if ``plans`` has it, else from Monday, up to Friday count.  A
    level's time is that of the first bar after the entry's bar which reaches it:
    a low at or below a stop, a high at or above a target.  NULL levels are never
    reached, and a plan without bars is never entered.
    """
    start = F.col("from_date") if "from_date" in plans.columns else F.col("week_start")
    levels = plans.select(*PLAN_KEY, "entry_min", "entry_max", start.alias("__from"), *stops, *targets)
    levels = F.broadcast(levels) if is_small(plans) else levels
    # Only bars of planned weeks are merged and moved.
    day = local_date("ts", tz)
    near = B.valid_intraday_bars(bars).withColumn("week_start", week_start(day)).join(
        levels.select(*PLAN_KEY), PLAN_KEY, "left_semi").drop("week_start")
    week = B.dedupe_intraday_bars(near, tz).withColumn("__date", day).withColumn("week_start", week_start("__date"))
    week = week.join(levels, PLAN_KEY).where(
        (F.col("__date") >= F.col("__from")) & (F.col("__date") <= F.date_add("week_start", 4)))
    touch = F.coalesce((F.col("low") <= F.col("entry_max")) & (F.col("high") >= F.col("entry_min")), F.lit(False))
    earlier = Window.partitionBy(*PLAN_KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    week = week.withColumn("__touch", touch).withColumn("__in", F.coalesce(F.max("__touch").over(earlier), F.lit(False)))

    def first(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("ts")))

    seen = week.groupBy(*PLAN_KEY).agg(
        first(F.col("__touch")).alias("entered_at"), F.max_by("close", "ts").alias("last_close"),
        *[first(F.col("__in") & (F.col("low") <= F.col(s))).alias(f"{s}_at") for s in stops],
        *[first(F.col("__in") & (F.col("high") >= F.col(t))).alias(f"{t}_at") for t in targets])
    return plans.join(seen, PLAN_KEY, "left")


def outcome_columns(stop: Column, target: Column, stop_at: Column, target_at: Column) -> dict[str, Column]:
    """How a replayed trade ended, its exit price and its R multiple, from ``first_touches`` columns.

    The stop or the final target ends the trade, whichever came first; in one bar
    the stop counts.  A trade that ended with neither is valued at the week's last
    close.  R is NULL where the distance from ``entry_min`` to the stop is 0 or NULL.
    """
    stopped = F.coalesce(stop_at <= target_at, stop_at.isNotNull())
    outcome = (F.when(F.col("entered_at").isNull(), "WATCH").when(stopped, "SL")
               .when(target_at.isNotNull(), "TP2").otherwise("HELD"))
    price = F.when(outcome == "SL", stop).when(outcome == "TP2", target).when(outcome == "HELD", F.col("last_close"))
    middle = (F.col("entry_min") + F.col("entry_max")) / 2.0
    r = F.when(outcome == "WATCH", 0.0).otherwise(safe_div(price - middle, F.col("entry_min") - stop))
    return {"outcome": outcome, "exit_price": price, "r_multiple": r}


def plan_replay(plans: DataFrame, bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Every plan's week replayed: when it was entered, reached its levels, and what it earned.

    One row per plan; copies of a plan are one.  Levels reached after the trade
    ended, and targets reached in the bar of the stop, are NULL.
    """
    levels = ["entry_min", "entry_max", "stop_loss", "target_1", "target_2"]
    p = one_row_per_key(plans.select(*PLAN_KEY, *levels), PLAN_KEY)
    seen = first_touches(p, bars, ["stop_loss"], ["target_1", "target_2"], tz)
    stop_at, last = F.col("stop_loss_at"), F.col("target_2_at")
    ended = outcome_columns(F.col("stop_loss"), F.col("target_2"), stop_at, last)
    stopped = ended["outcome"] == "SL"
    before_end = F.when(stopped, F.col("target_1_at") < stop_at).otherwise(F.coalesce(F.col("target_1_at") <= last, F.lit(True)))
    return seen.select(
        *PLAN_KEY, "entered_at", F.when(before_end, F.col("target_1_at")).alias("target_1_at"),
        F.when(~stopped, last).alias("target_2_at"), F.when(stopped, stop_at).alias("stopped_at"),
        *[c.alias(name) for name, c in ended.items()])


STOP_ATR = (1.0, 1.5, 2.0, 3.0)
TARGET_ATR = (1.5, 3.0, 4.5, 6.0)


def level_sweep(candidates: DataFrame, bars: DataFrame, stop_atr: Sequence[float] = STOP_ATR,
                target_atr: Sequence[float] = TARGET_ATR, tz: str = EXCHANGE_TZ) -> DataFrame:
    """How every pair of stop and target distances, in ATRs, would have done per risk bucket.

    ``candidates`` are planned weeks with ``as_of``, ``ref_close``, ``atr_14``,
    ``bucket`` and the entry band.  Each is replayed with the bars after its
    ``as_of`` only, so no pair is judged by prices the plan was made from.  The
    bars are read once for all pairs.
    """
    c, a = F.col("ref_close"), F.col("atr_14")
    stops = {f"stop_{i}": x for i, x in enumerate(stop_atr)}
    targets = {f"target_{i}": x for i, x in enumerate(target_atr)}
    plans = candidates.select(
        *PLAN_KEY, "bucket", "entry_min", "entry_max", F.date_add("as_of", 1).alias("from_date"),
        *[(c - x * a).alias(name) for name, x in stops.items()], *[(c + x * a).alias(name) for name, x in targets.items()])
    seen = first_touches(plans, bars, list(stops), list(targets), tz)
    pairs = [F.struct(F.lit(float(x)).alias("stop_atr"), F.lit(float(y)).alias("target_atr"), *[
        col.alias(name) for name, col in outcome_columns(F.col(s), F.col(t), F.col(f"{s}_at"), F.col(f"{t}_at")).items()])
        for s, x in stops.items() for t, y in targets.items()]
    tried = seen.select("bucket", F.explode(F.array(*pairs)).alias("p")).select("bucket", "p.*")
    entered = F.col("outcome") != "WATCH"
    return tried.groupBy("stop_atr", "target_atr", "bucket").agg(
        F.count(F.lit(1)).alias("n_plans"), F.count_if(entered).alias("n_entered"),
        F.count_if(F.col("outcome") == "SL").alias("n_stopped"), F.count_if(F.col("outcome") == "TP2").alias("n_target"),
        F.avg(F.when(entered, F.col("r_multiple"))).alias("mean_r"))
