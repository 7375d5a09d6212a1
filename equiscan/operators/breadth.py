"""Market breadth per day and sector rotation per week.

Both start from the per-symbol window pass (previous close, moving averages,
five-bar return) and end in small grouped aggregates by day or by
(week, sector), computed with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.functions import round9, week_start, weekday_index
from equiscan.operators.indicators import above, enriched_bars
from equiscan.operators.joins import broadcast_if_small
from equiscan.operators.merge import one_row_per_key
from equiscan.operators.quantiles import exact_median
from equiscan.sources.tables import work_dir

UNKNOWN_SECTOR = "UNKNOWN"
# Relative accuracy of the approximate median: rank error at most 1e-4 of the group size.
APPROX_ACCURACY = 10_000


def breadth_from_enriched(e: DataFrame, compat: bool = False) -> DataFrame:
    """Per day: advances, declines, unchanged, their ratio, and shares above SMA-20 and SMA-50.

    A symbol's first bar, or a NULL on either side, counts in none of the three.
    ``compat`` gives the legacy breadth figures, computed on each day's rows
    alone, so the previous close is never seen.
    """
    c, p = round9(F.col("close")), round9(F.col("prev_close"))
    a20 = above(F.col("close"), F.col("sma_20")).cast("double")
    a50 = above(F.col("close"), F.col("sma_50")).cast("double")
    g = e.groupBy("date").agg(
        F.count_if(c > p).alias("adv"), F.count_if(c < p).alias("dec"), F.count_if(c == p).alias("no_change"),
        F.avg(a20).alias("pct_above_ma20"), F.avg(a50).alias("pct_above_ma50"),
    )
    if compat:
        g = g.withColumn("adv", F.lit(0).cast("bigint")).withColumn("dec", F.lit(0).cast("bigint")).withColumn(
            "no_change", F.lit(0).cast("bigint"))
    ratio = F.when(F.col("dec") != 0, F.try_divide(F.col("adv"), F.col("dec")).cast("double"))
    return g.select("date", "adv", "dec", "no_change", ratio.alias("adv_dec_ratio"), "pct_above_ma20", "pct_above_ma50")


def market_breadth(daily: DataFrame, compat: bool = False) -> DataFrame:
    return breadth_from_enriched(enriched_bars(daily), compat)


def advance_decline(daily: DataFrame) -> DataFrame:
    return market_breadth(daily).select("date", "adv", "dec", "no_change", "adv_dec_ratio")


def sector_days(e: DataFrame, symbols: DataFrame) -> DataFrame:
    """Monday-to-Friday symbol-days with their sector (UNKNOWN when NULL or unlisted)."""
    dim = one_row_per_key(symbols.select("symbol", "sector"), ["symbol"])
    days = e.where(weekday_index("date") < 5).withColumn("week_start", week_start("date"))
    days = days.join(broadcast_if_small(dim), "symbol", "left")
    return days.withColumn("sector", F.coalesce(F.col("sector"), F.lit(UNKNOWN_SECTOR)))


def sector_rotation_from_enriched(e: DataFrame, symbols: DataFrame, compat: bool = False) -> DataFrame:
    """Per (week, sector): shares of symbol-days above SMA-20/50 and the median five-bar return.

    The median is exact and interpolated between the two middle values.  It is
    found without gathering a group (one sector may hold a large share of all
    symbols): see ``exact_median``.  The symbol-days are cut from their lineage
    once, since the shares and the median passes all read them.  ``compat``
    leaves the momentum NULL, as in the legacy rotation table; ``momentum_4w``
    was never computed.
    """
    work_dir(e.sparkSession)
    d = sector_days(e, symbols).select(
        "week_start", "sector", "ret_5",
        above(F.col("close"), F.col("sma_20")).cast("double").alias("a20"),
        above(F.col("close"), F.col("sma_50")).cast("double").alias("a50"),
    ).checkpoint()
    g = d.groupBy("week_start", "sector").agg(F.avg("a20").alias("pct_above_ma20"), F.avg("a50").alias("pct_above_ma50"))
    if compat:
        g = g.withColumn("momentum_1w", F.lit(None).cast("double"))
    else:
        med = exact_median(d, ["week_start", "sector"], "ret_5", "momentum_1w")
        g = g.join(F.broadcast(med), ["week_start", "sector"], "left")
    return g.select("week_start", "sector", "pct_above_ma20", "pct_above_ma50", "momentum_1w",
                    F.lit(None).cast("double").alias("momentum_4w"))


def sector_rotation(daily: DataFrame, symbols: DataFrame, compat: bool = False) -> DataFrame:
    return sector_rotation_from_enriched(enriched_bars(daily), symbols, compat)


def sector_momentum_approx(daily: DataFrame, symbols: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median five-bar return per (week, sector) for very large universes.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    the partial summaries, so no group is gathered whole; the answer is one of
    the group's values within a rank error of n / accuracy.
    """
    d = sector_days(enriched_bars(daily), symbols)
    g = d.groupBy("week_start", "sector").agg(
        F.count("ret_5").alias("n"),
        F.percentile_approx("ret_5", 0.5, accuracy).alias("approx_median"),
    )
    return g.withColumn("approx_median", F.when(F.col("n") > 0, F.col("approx_median")))
