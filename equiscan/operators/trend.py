"""Exponential averages, MACD and one-year beta of every daily bar.

An exponential average is a recurrence: each value needs the one before.  Written
out it is a sum whose weights shrink with age, so a running sum with growing
weights gives the same numbers in one window pass.  The sum starts anew every
``BLOCK`` values, before the weights could overflow, and takes the end of the
block before with it; older values weigh less than a double can show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.operators.indicators import by_symbol

BLOCK = 1024
DECLARED = ["ema_12", "ema_26", "macd", "macd_sig", "beta_1y"]
# Calendar days of a beta, and the pairs of changes it needs.
BETA_DAYS, BETA_PAIRS = 364, 20
# A variance of index changes below this is rounding noise of a flat index.
LEAST_VARIANCE = 1e-20


def exponential_average(rows: DataFrame, value: str, spans: dict[str, int]) -> DataFrame:
    """Add one column per entry of ``spans``: the average of ``value`` per symbol over bars in date order.

    With a = 2 / (span + 1), each non-NULL value v moves the average to
    a * v + (1 - a) * average; the first one starts it, and a NULL keeps it.
    Rows before the first value get NULL.
    """
    so_far = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    n = F.count(value).over(so_far)
    out = rows.withColumn("__n", n).withColumn("__block", F.floor((F.col("__n") - 1) / BLOCK)).withColumn(
        "__at", F.pmod(F.col("__n") - 1, F.lit(BLOCK)))
    in_block = Window.partitionBy("symbol", "__block").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    block_before = Window.partitionBy("symbol").orderBy("__block").rangeBetween(-1, -1)
    for name, span in spans.items():
        a = 2.0 / (span + 1)
        share = F.when(F.col("__n") == 1, 1.0).otherwise(a)
        grown = F.sum(share * F.col(value) * F.pow(F.lit(1.0 - a), -F.col("__at"))).over(in_block)
        shrunk = F.pow(F.lit(1.0 - a), F.col("__at"))
        out = out.withColumn("__own", grown * shrunk)
        carried = F.max_by("__own", "date").over(block_before) * shrunk * (1.0 - a)
        out = out.withColumn(name, F.when(F.col("__n") > 0, F.col("__own") + F.coalesce(carried, F.lit(0.0))))
    return out.drop("__n", "__block", "__at", "__own")


def macd(daily: DataFrame) -> DataFrame:
    """Daily bars with the 12- and 26-bar exponential averages of the close, MACD and its 9-bar signal."""
    out = exponential_average(daily, "close", {"ema_12": 12, "ema_26": 26})
    return exponential_average(out.withColumn("macd", F.col("ema_12") - F.col("ema_26")), "macd", {"macd_sig": 9})


def index_closes(feed_bars: DataFrame, history: DataFrame) -> DataFrame:
    """(date, close) of the index: the feed's days, and stored history for days that the feed lacks."""
    older = history.groupBy("date").agg(F.max("close").alias("close"))
    return feed_bars.select("date", "close").union(older.join(feed_bars.select("date"), "date", "left_anti"))


def beta(daily: DataFrame, index: DataFrame) -> DataFrame:
    """Daily bars with ``beta_1y``: how far the stock moved with the index ``(date, close)`` over the last year.

    A bar's change since the symbol's previous bar is paired with the index's
    change between the same two days, so a suspended stock is compared over its
    whole pause.  Pairs with a missing or non-positive close are left out.
    ``beta_1y`` is NULL with fewer than 20 pairs or an index that did not move.
    """
    def on(day: str, name: str) -> DataFrame:  # one row a trading day: bounded by the calendar
        return F.broadcast(index.select(F.col("date").alias(day), F.col("close").alias(name)))

    bars = daily.withColumn("__before", F.lag("date").over(by_symbol())).withColumn("__p", F.lag("close").over(by_symbol()))
    bars = bars.join(on("date", "__index"), "date", "left").join(on("__before", "__index_p"), "__before", "left")
    usable = (F.col("close") > 0) & (F.col("__p") > 0) & (F.col("__index") > 0) & (F.col("__index_p") > 0)
    bars = bars.withColumn("__x", F.when(usable, F.col("__index") / F.col("__index_p") - 1)).withColumn(
        "__y", F.when(usable, F.col("close") / F.col("__p") - 1)).withColumn("__day", F.unix_date("date"))
    year = Window.partitionBy("symbol").orderBy("__day").rangeBetween(-BETA_DAYS, 0)
    spread = F.var_pop("__x").over(year)
    slope = F.covar_pop("__y", "__x").over(year) / spread
    known = (F.count("__x").over(year) >= BETA_PAIRS) & (spread > LEAST_VARIANCE)
    return bars.select(*daily.columns, F.when(known, slope).alias("beta_1y"))


def declared_indicators(daily: DataFrame, index: DataFrame) -> DataFrame:
    """(symbol, date) with the exponential averages, MACD, its signal and the one-year beta of every daily bar."""
    return macd(beta(daily.select("symbol", "date", "close"), index)).select("symbol", "date", *DECLARED)
