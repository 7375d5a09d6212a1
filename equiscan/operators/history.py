"""The stored history itself: its holes, and what was known of it at any past time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ
from equiscan.functions import local_date
from equiscan.operators import bars as B

# Volumes that differ by less than this share of their size are the same.
SAME_VOLUME = 1e-9


def history_gaps(daily: DataFrame, trading_days: DataFrame, trades: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Ranges of ``trading_days(date)`` without bars between a symbol's first and last, with the trades made in them.

    Bars on other dates neither end nor fill a hole.  A hole with trades is
    missing data; one without may be a suspension.
    """
    # One row per calendar date: its number of trading days so far.  Bounded by the calendar, like every broadcast here.
    dates = trading_days.select("date").distinct().withColumn("open_day", F.lit(1))
    dates = dates.union(daily.select("date", F.lit(0)).distinct()).groupBy("date").agg(F.max("open_day").alias("open_day"))
    dates = dates.withColumn("n", F.sum("open_day").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)))
    numbered = dates.where("open_day = 1").select("n", "date")

    symbol = Window.partitionBy("symbol")
    in_order = symbol.orderBy("date")
    bars = daily.select("symbol", "date").join(F.broadcast(dates), "date")
    ends = (F.col("date") == F.min("date").over(symbol)) | (F.col("date") == F.max("date").over(symbol))
    bars = bars.withColumn("__end", ends).where((F.col("open_day") == 1) | F.col("__end"))
    steps = bars.select("symbol", (F.col("n") + 1).alias("first"),
                        F.lead(F.col("n") - F.col("open_day")).over(in_order).alias("last"))
    holes = steps.where(F.col("last") >= F.col("first")).withColumn("n_days", F.col("last") - F.col("first") + 1)
    for n, name in (("first", "from_date"), ("last", "to_date")):
        holes = holes.join(F.broadcast(numbered.select(F.col("n").alias(n), F.col("date").alias(name))), n)

    missing = holes.select("symbol", "from_date", F.explode(F.sequence("from_date", "to_date")).alias("date"))
    opened = trades.select("id", "symbol", local_date("ts_open", tz).alias("date"))
    made = opened.join(missing, ["symbol", "date"]).groupBy("symbol", "from_date").agg(F.count_distinct("id").alias("n_trades"))
    return holes.join(made, ["symbol", "from_date"], "left").select(
        "symbol", "from_date", "to_date", "n_days", F.coalesce("n_trades", F.lit(0)).alias("n_trades"))


def _same_bar(before: Column) -> Column:
    same = [F.col(c).eqNullSafe(before[c]) for c in ("open", "high", "low", "close")]
    near = F.abs(F.col("volume") - before["volume"]) <= SAME_VOLUME * F.greatest(F.abs("volume"), F.abs(before["volume"]))
    return same[0] & same[1] & same[2] & same[3] & near


def daily_bar_versions(bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Every version of each daily bar with the days it was in force: ``known_from`` to ``known_to``, NULL for the present one.

    What was known on a day is what ``build_daily_bars`` makes of the deliveries
    received by its end.  A bar can only change on days with deliveries for it, so
    it is rebuilt for those days alone; most bars have one.
    """
    day = ["symbol", "date"]
    winner = F.struct("received_at", "close", "high", "volume", "open", "low")
    valid = B.valid_intraday_bars(bars).withColumn("date", local_date("ts", tz)).withColumn("known", local_date("received_at", tz))
    # Repeated deliveries of a day collapse where they are read; one exchange then serves every later step.
    latest = valid.groupBy(*day, "ts", "known").agg(F.max(winner).alias("w")).repartition(*day)
    until = F.lead("known").over(Window.partitionBy(*day, "ts").orderBy("known"))
    latest = latest.withColumn("until", until).withColumn("days", F.collect_set("known").over(Window.partitionBy(*day)))
    in_force = F.filter("days", lambda d: (d >= F.col("known")) & (F.col("until").isNull() | (d < F.col("until"))))
    known = latest.select(*day, "ts", F.explode(in_force).alias("known_from"), "w.open", "w.high", "w.low", "w.close", "w.volume")
    rolled = known.groupBy(*day, "known_from").agg(*B.roll_up_columns())
    in_order = Window.partitionBy(*day).orderBy("known_from")
    before = F.lag(F.struct("open", "high", "low", "close", "volume")).over(in_order)
    changed = rolled.withColumn("__before", before).where(F.col("__before").isNull() | ~_same_bar(F.col("__before")))
    return changed.select(*day, "known_from", F.date_sub(F.lead("known_from").over(in_order), 1).alias("known_to"),
                          "open", "high", "low", "close", "volume")
