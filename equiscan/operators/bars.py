"""From raw 5-minute deliveries to the stored daily bar table.

validate -> dedupe -> roll up -> merge.  The dedupe and the roll-up are grouped
aggregations with map-side partial aggregation: repeated deliveries collapse
before the first shuffle and the roll-up shrinks the second about 80-fold.
Groups are one bar time or one symbol-day, so the most traded symbol spreads
over many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ, INDEX_SYMBOL
from equiscan.functions import local_date
from equiscan.operators.merge import one_row_per_key, upsert_replace

BAR_COLS = ["symbol", "ts", "open", "high", "low", "close", "volume", "received_at"]
DAILY_COLS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def intraday_reason() -> Column:
    """Why an intraday row is unusable, or NULL when it is valid (first failing rule)."""
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    bad_price = (
        o.isNull() | (o <= 0) | h.isNull() | (h <= 0) | c.isNull() | (c <= 0)
        | (lo.isNotNull() & (lo <= 0))
    )
    inverted = (lo.isNotNull() & ((lo > h) | (lo > F.least(o, c)))) | (h < F.greatest(o, c))
    return (
        F.when(F.col("ts").isNull(), F.lit("no_ts"))
        .when(bad_price, F.lit("bad_price"))
        .when(inverted, F.lit("inverted"))
    )


def quarantined_intraday_bars(bars: DataFrame) -> DataFrame:
    """Rows that fail a rule, each with its reason; repeated rows each appear."""
    return bars.select(*BAR_COLS, intraday_reason().alias("reason")).where(F.col("reason").isNotNull())


def valid_intraday_bars(bars: DataFrame) -> DataFrame:
    """Rows that pass every rule and may feed the roll-up."""
    return bars.where(intraday_reason().isNull()).select(*BAR_COLS)


def _latest_deliveries(valid: DataFrame, tz: str) -> DataFrame:
    """Winning delivery of every (symbol, ts), carrying its local date and delivery count.

    A grouped maximum of (received_at, close, high, volume, open, low), NULLs
    lowest, aggregated partially in every task before the shuffle: repeated
    deliveries of one bar collapse where they are read, so even a bar delivered
    millions of times reaches the shuffle as one row per task.  The struct
    covers every column, so the winner is unique and ties resolve the same way
    in any order.
    """
    winner = F.struct("received_at", "close", "high", "volume", "open", "low")
    agg = valid.withColumn("date", local_date("ts", tz)).groupBy("symbol", "date", "ts").agg(
        F.max(winner).alias("w"), F.count(F.lit(1)).alias("n_deliveries"))
    return agg.select("symbol", "date", "ts", "w.open", "w.high", "w.low", "w.close", "w.volume",
                      "w.received_at", "n_deliveries")


def dedupe_intraday_bars(valid: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One row per (symbol, ts): the latest arrival wins.

    Ties on ``received_at`` go to the greatest close, high, volume (NULL lowest),
    open, then low; the ordering covers every column, so the winner is unique and
    exact repeats collapse.  ``n_deliveries`` counts the rows of the key.
    """
    return _latest_deliveries(valid, tz).select(*BAR_COLS, "n_deliveries")


def roll_up_columns() -> list[Column]:
    """Aggregates that make one bar of many: first open, highest high, lowest low, last close, total volume."""
    return [
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0.0))).alias("volume"),
    ]


def _roll_up(latest: DataFrame, *more: Column) -> DataFrame:
    return latest.groupBy("symbol", "date").agg(*roll_up_columns(), *more)


def daily_bars(latest: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Roll deduplicated bars up to one bar per symbol and exchange-local day.

    Open and close follow the bar time, not row order; min and max skip NULLs,
    so one NULL low does not blank the day; NULL volume counts as 0.
    """
    return _roll_up(latest.withColumn("date", local_date("ts", tz)))


def build_daily_bars(bars: DataFrame, tz: str = EXCHANGE_TZ, *more: Column) -> DataFrame:
    """Raw deliveries -> valid -> latest per bar time -> daily bars, with ``more`` aggregates of a day's bars.

    Both steps aggregate partially before their shuffle; the second shuffle
    carries at most one row per symbol, day and task.
    """
    return _roll_up(_latest_deliveries(valid_intraday_bars(bars), tz), *more)


def merge_daily_bars(history: DataFrame, built: DataFrame) -> DataFrame:
    """Stored history with freshly built days replacing rows of the same (symbol, date).

    Nothing is deleted, and merging the same input again gives the same table.
    Both sides are hash-partitioned by symbol: the per-symbol indicator windows
    that follow reuse this exchange and its sort.  Repeated stored rows of one
    key are copies; the ordering makes the pick deterministic anyway.
    """
    fresh = built.select(*DAILY_COLS).withColumn("__src", F.lit(1))
    # Exact repeats collapse in every task first, so a heavily repeated row never reaches one task whole.
    stored = history.select(*DAILY_COLS).dropDuplicates().withColumn("__src", F.lit(0))
    pick = Window.partitionBy("symbol", "date").orderBy(
        F.desc("__src"), *[F.desc_nulls_last(c) for c in DAILY_COLS[2:]]
    )
    return (
        fresh.unionByName(stored)
        .repartition("symbol")
        .withColumn("__rn", F.row_number().over(pick))
        .where(F.col("__rn") == 1)
        .select(*DAILY_COLS)
    )


def daily_bar_table(bars: DataFrame, history: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """The daily bar table every later job reads: history merged with the roll-up."""
    return merge_daily_bars(history, build_daily_bars(bars, tz))


def trading_days(bars: DataFrame, history: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """The distinct days of the daily bar table, without building its bars."""
    return valid_intraday_bars(bars).select(local_date("ts", tz).alias("date")).union(history.select("date")).distinct()


def day_change(daily: DataFrame) -> DataFrame:
    """Percent move from open to close, 2 decimals; NULL for a missing or zero open."""
    pct = F.round(F.try_divide(100.0 * (F.col("close") - F.col("open")), F.col("open")), 2)
    return daily.select("symbol", "date", "open", "close", pct.alias("pct_day"))


def latest_bar(daily: DataFrame, as_of) -> DataFrame:
    """Each symbol's newest bar on or before ``as_of``, however old, and its age in days."""
    asof = F.lit(as_of).cast("date")
    best = (
        daily.where(F.col("date") <= asof)
        .groupBy("symbol")
        .agg(F.max_by(F.struct(*DAILY_COLS[1:]), F.col("date")).alias("b"))
    )
    return best.select(
        "symbol", "b.date", "b.open", "b.high", "b.low", "b.close", "b.volume",
        F.datediff(asof, F.col("b.date")).cast("int").alias("days_old"),
    )


# Mark from which a symbol with no stored bars is loaded.
DEFAULT_MARK = "2000-01-01"


def index_updates(target: DataFrame, parsed: DataFrame, symbol: str = INDEX_SYMBOL, as_of=None) -> DataFrame:
    """Parsed index bars dated after the stored high-water mark (and up to ``as_of``)."""
    mark = target.where(F.col("symbol") == symbol).agg(F.max("date")).first()[0]
    updates = parsed.where(F.col("date") > F.lit(str(mark or DEFAULT_MARK)).cast("date"))
    if as_of is not None:
        updates = updates.where(F.col("date") <= F.lit(str(as_of)).cast("date"))
    return updates.select(*DAILY_COLS)


def index_upsert(target: DataFrame, parsed: DataFrame, symbol: str = INDEX_SYMBOL, as_of=None) -> DataFrame:
    """The stored daily bars with ``index_updates`` upserted."""
    stored = one_row_per_key(target.select(*DAILY_COLS), ["symbol", "date"])
    return upsert_replace(stored, index_updates(target, parsed, symbol, as_of), ["symbol", "date"])
