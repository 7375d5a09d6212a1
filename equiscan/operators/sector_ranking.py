"""The weekly ranking with strong sectors counted: the reward's sector factor comes from sector rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.operators.breadth import UNKNOWN_SECTOR, sector_rotation_from_enriched
from equiscan.operators.joins import broadcast_if_small
from equiscan.operators.merge import one_row_per_key
from equiscan.operators.quantiles import rank_within
from equiscan.operators.scoring import REWARD_WEIGHTS, SECTOR_NEUTRAL, last_bar_of_week, risk_reward_from_weekly


def sector_strength(rotation: DataFrame) -> DataFrame:
    """(week_start, sector, sector_norm): the share of the week's other sectors with a lower one-week momentum.

    Momenta within 1e-9 are equal and count half.  Unknown sectors and those
    without a momentum have no row, nor has a sector without others.
    """
    known = rotation.where((F.col("sector") != UNKNOWN_SECTOR) & F.col("momentum_1w").isNotNull())
    week = "partition by week_start order by momentum_1w range between"
    up_to = F.expr(f"count(*) over ({week} unbounded preceding and 1e-9D following)")
    equal = F.expr(f"count(*) over ({week} 1e-9D preceding and 1e-9D following)")
    others = F.expr("count(*) over (partition by week_start)") - 1
    return known.select("week_start", "sector", (up_to - equal).alias("lower"), (equal - 1).alias("equal"), others.alias("others")).where(
        "others > 0").select("week_start", "sector", ((F.col("lower") + F.col("equal") / 2) / F.col("others")).alias("sector_norm"))


def sector_ranking(scored: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every ranked stock and week: its sector's strength, the reward with it, and the new rank beside the old.

    ``scored`` is read by the rotation and by both rankings: pass a table or checkpoint.
    Unknown sectors, and sectors that cannot be compared, keep the neutral factor.
    """
    strength = sector_strength(sector_rotation_from_enriched(scored, symbols))
    sectors = one_row_per_key(symbols.select("symbol", "sector"), ["symbol"])
    old = risk_reward_from_weekly(last_bar_of_week(scored)).withColumnRenamed("rr_rank", "old_rank")
    rows = old.join(broadcast_if_small(sectors), "symbol", "left").withColumn("sector", F.coalesce("sector", F.lit(UNKNOWN_SECTOR)))
    rows = rows.join(broadcast_if_small(strength), ["week_start", "sector"], "left").withColumn(
        "sector_norm", F.coalesce("sector_norm", F.lit(SECTOR_NEUTRAL)))
    gained = REWARD_WEIGHTS["sector_norm"] * (F.col("sector_norm") - SECTOR_NEUTRAL)
    rows = rows.withColumn("reward_score", F.col("reward_score") + gained)
    order = [F.desc("reward_score"), F.asc("risk_score"), F.asc("symbol")]
    ranked = rank_within(rows, ["week_start"], order, "rr_rank")
    return ranked.select("symbol", "week_start", "sector", "sector_norm", "reward_score", "rr_rank", "old_rank")
