"""The account day by day: positions held, their value, and profit.

A trade is two events, its opening and its closing, and a price is one event per
symbol and day.  Running sums over a symbol's events give its position and value;
only the days on which that changes go on to the account's total, so no row is
made per trade and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ
from equiscan.operators.planning import EQUITY
from equiscan.operators.trades import dated_trades, valid_trades

TOTALS = ["n_held", "exposure", "unrealised", "realised"]


def _trade_events(trades: DataFrame, tz: str) -> DataFrame:
    """Per symbol and day: change of trades held, shares and cost, and what the day's closings earned.

    ``due`` and ``due_cost`` are shares and cost of trades closed without an exit
    price, which the day's price settles.
    """
    t = dated_trades(valid_trades(trades, tz), tz)
    cost, zero = F.col("qty") * F.col("entry_price"), F.lit(0.0)
    known = F.col("exit_price").isNotNull()
    opened = F.struct(F.col("d_open").alias("date"), F.lit(1).alias("n"), F.col("qty").cast("double").alias("shares"),
                      cost.alias("cost"), zero.alias("earned"), zero.alias("due"), zero.alias("due_cost"))
    closed = F.struct(F.col("d_close").alias("date"), F.lit(-1).alias("n"), (-F.col("qty")).cast("double").alias("shares"),
                      (-cost).alias("cost"), F.when(known, F.col("qty") * F.col("exit_price") - cost).otherwise(zero).alias("earned"),
                      F.when(known, zero).otherwise(F.col("qty").cast("double")).alias("due"),
                      F.when(known, zero).otherwise(cost).alias("due_cost"))
    return t.select("symbol", F.explode(F.array(opened, closed)).alias("e")).select("symbol", "e.*").where(F.col("date").isNotNull())


def portfolio_by_day(trades: DataFrame, daily: DataFrame, start_equity: float = EQUITY, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One row per day of ``daily`` from the first trade's opening on.

    A trade is held from its opening day to the day before its closing, priced at
    the symbol's newest close so far, or at its entry price before the first one.
    Closings on days without a row count on the next.  Unusable trades are left out.
    """
    events = _trade_events(trades, tz)
    sums = ["n", "shares", "cost", "earned", "due", "due_cost"]
    prices = daily.select("symbol", "date", *[F.lit(0).alias(c) for c in sums], "close")
    # The most traded symbol's events collapse in every task before they move.
    by_day = events.withColumn("close", F.lit(None).cast("double")).unionByName(prices).groupBy("symbol", "date").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("close").alias("close"))
    w = Window.partitionBy("symbol").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    price = F.last("close", ignorenulls=True).over(so_far)
    held = by_day.select(
        "symbol", "date", price.alias("price"), F.sum("n").over(so_far).alias("n_held"), F.sum("shares").over(so_far).alias("shares"),
        F.sum("cost").over(so_far).alias("cost"), "earned", "due", "due_cost")
    priced, any_held = F.col("price").isNotNull(), F.col("n_held") > 0
    settled = F.when(priced, F.col("due") * F.col("price") - F.col("due_cost")).otherwise(0.0)
    state = held.select(
        "symbol", "date", "n_held",
        F.when(any_held, F.coalesce(F.col("shares") * F.col("price"), F.col("cost"))).otherwise(0.0).alias("exposure"),
        F.when(any_held & priced, F.col("shares") * F.col("price") - F.col("cost")).otherwise(0.0).alias("unrealised"),
        (F.col("earned") + settled).alias("realised"))
    changes = state.select("date", "realised", *[(F.col(c) - F.coalesce(F.lag(c).over(w), F.lit(0))).alias(c) for c in TOTALS[:3]])
    # One row a day from here on: bounded by the calendar.
    days = changes.groupBy("date").agg(*[F.sum(c).alias(c) for c in TOTALS])
    total = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    account = days.select("date", *[F.sum(c).over(total).alias(c) for c in TOTALS])
    for c in ("exposure", "unrealised"):
        account = account.withColumn(c, F.when(F.col("n_held") == 0, 0.0).otherwise(F.col(c)))
    account = account.withColumn("equity", start_equity + F.col("realised") + F.col("unrealised"))
    first = events.where("n > 0").agg(F.min("date").alias("first"))
    rows = account.join(F.broadcast(daily.select("date").distinct()), "date", "left_semi").join(F.broadcast(first), F.col("date") >= F.col("first"))
    before = F.coalesce(F.lag("equity").over(Window.orderBy("date")), F.lit(start_equity))
    return rows.select("date", "n_held", "exposure", "realised", "unrealised", "equity", (F.col("equity") - before).alias("day_profit"))
