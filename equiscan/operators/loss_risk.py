"""How much a week's planned positions could lose together in one day, from a year of past moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.functions import weekday_index

SCENARIOS = 250
# The worst twentieth of the scenarios counts.
TAIL = 20


def daily_changes(daily: DataFrame, symbols: DataFrame) -> DataFrame:
    """(symbol, n, change) for every one of ``symbols`` and every weekday with bars, numbered by ``n`` from 1.

    A price is the newest close up to the day.  The change since the day before is
    0 where either price is missing or 0.
    """
    own = daily.join(F.broadcast(symbols), "symbol", "left_semi").select("symbol", "date", "close")
    days = numbered_days(daily)
    # Planned symbols by trading days: bounded by the calendar, as a week has few picks.
    grid = symbols.join(F.broadcast(days)).withColumn("close", F.lit(None).cast("double"))
    rows = own.withColumn("n", F.lit(None).cast("int")).unionByName(grid).groupBy("symbol", "date").agg(
        F.max("close").alias("close"), F.max("n").alias("n"))
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    prices = rows.withColumn("price", F.last("close", ignorenulls=True).over(so_far)).where(F.col("n").isNotNull())
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("n"))
    change = F.when((F.col("price") != 0) & (before != 0), F.col("price") / before - 1)
    return prices.select("symbol", "n", F.coalesce(change, F.lit(0.0)).alias("change"))


def numbered_days(daily: DataFrame) -> DataFrame:
    """Weekdays with bars, numbered from 1."""
    days = daily.select("date").where(weekday_index("date") < 5).distinct()
    return days.withColumn("n", F.row_number().over(Window.orderBy("date")))


def plan_loss_risk(plan: DataFrame, as_of: DataFrame, daily: DataFrame, scenarios: int = SCENARIOS) -> DataFrame:
    """Per week of ``plan``: value at risk and expected shortfall of its positions, together and each alone.

    ``as_of(week_start, date)`` is the day each week was planned on; only moves up
    to it count.  A large gap between ``alone_95`` and ``var_95`` means that the
    picks spread the risk, a small one that they are one bet.
    """
    spots = plan.select("symbol", "week_start", (F.col("position_sz") * F.col("ref_close")).alias("worth"))
    last = as_of.join(F.broadcast(numbered_days(daily)), "date").select("week_start", F.col("n").alias("last"))
    weeks = spots.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_positions"), F.sum("worth").alias("exposure")).join(
        F.broadcast(last), "week_start").withColumn("n_days", F.least(F.col("last") - 1, F.lit(scenarios)).cast("bigint"))
    weeks = weeks.withColumn("k", F.ceil(F.col("n_days") / TAIL))

    moves = daily_changes(daily, plan.select("symbol").distinct())
    tried = spots.join(F.broadcast(weeks.select("week_start", "last", "n_days", "k")), "week_start").join(moves, "symbol").where(
        (F.col("n") <= F.col("last")) & (F.col("n") > F.col("last") - F.col("n_days")))
    tried = tried.select("week_start", "symbol", "n", "k", (F.col("worth") * F.col("change")).alias("result"))

    def worst(results: DataFrame, keys: list[str]) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("result"))
        tail = results.withColumn("place", place).where(F.col("place") <= F.col("k"))
        return tail.groupBy(*keys).agg((-F.max("result")).alias("var_95"), (-F.avg("result")).alias("es_95"))

    together = worst(tried.groupBy("week_start", "n", "k").agg(F.sum("result").alias("result")), ["week_start"])
    alone = worst(tried, ["week_start", "symbol"]).groupBy("week_start").agg(F.sum("var_95").alias("alone_95"))
    return weeks.join(together, "week_start", "left").join(alone, "week_start", "left").select(
        "week_start", "n_positions", "exposure", "n_days", "var_95", "es_95", "alone_95")
