"""Per-symbol technical indicators over the daily bar table.

Every indicator is a window over one spec, ``partitionBy(symbol).orderBy(date)``,
with frames that count rows, not calendar days, and have no minimum length.
All of them share one exchange and one sort.  A symbol's daily history is one
row per trading day, so even the busiest symbol makes a small window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def by_symbol():
    """The one window spec of every indicator: a symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def _rows(lo: int, hi: int = 0):
    return by_symbol().rowsBetween(lo, hi)


def prev_close() -> Column:
    return F.lag("close").over(by_symbol())


def with_base(daily: DataFrame) -> DataFrame:
    """Previous close, first-row flag, true range and the daily change.

    tr is the greatest of high - low, |high - p| and |low - p| with p the previous
    close, else the bar's own open; NULL terms are skipped.  The change is 0 on
    a symbol's first row.
    """
    p = F.coalesce(F.col("prev_close"), F.col("open"))
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - p), F.abs(F.col("low") - p))
    change = F.when(F.col("first_row"), F.lit(0.0)).otherwise(F.col("close") - F.col("prev_close"))
    return (
        daily.withColumn("prev_close", prev_close())
        .withColumn("first_row", F.lag("date").over(by_symbol()).isNull())
        .withColumn("tr", tr)
        .withColumn("change", change)
    )


def rsi_expr(avg_gain: Column, avg_loss: Column) -> Column:
    """100 when the mean loss is 0 (a flat series too), else 100 - 100 / (1 + RS)."""
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        100.0 - F.try_divide(F.lit(100.0), 1.0 + F.try_divide(avg_gain, avg_loss))
    )


def indicator_columns(df: DataFrame) -> DataFrame:
    """Add atr_14, sma_20, sma_50, bb_*, rsi_14, close_5ago, ret_5, vol20 to ``with_base`` rows."""
    gain = F.when(F.col("change").isNull(), None).otherwise(F.greatest(F.col("change"), F.lit(0.0)))
    loss = F.when(F.col("change").isNull(), None).otherwise(F.greatest(-F.col("change"), F.lit(0.0)))
    sd20 = F.stddev_samp("close").over(_rows(-19))
    sma20 = F.avg("close").over(_rows(-19))
    out = df.select(
        "*",
        F.avg("tr").over(_rows(-13)).alias("atr_14"),
        sma20.alias("sma_20"),
        F.avg("close").over(_rows(-49)).alias("sma_50"),
        (sma20 + 2.0 * sd20).alias("bb_up"),
        (sma20 - 2.0 * sd20).alias("bb_dn"),
        rsi_expr(F.avg(gain).over(_rows(-13)), F.avg(loss).over(_rows(-13))).alias("rsi_14"),
        F.lag("close", 5).over(by_symbol()).alias("close_5ago"),
        F.avg("volume").over(_rows(-20, -1)).alias("vol20"),
    )
    return (
        out.withColumn("bb_mid", F.col("sma_20"))
        .withColumn("ret_5", F.try_divide(F.col("close"), F.col("close_5ago")) - 1.0)
        .withColumn("atr_pct", F.try_divide(100.0 * F.col("atr_14"), F.col("close")))
        .withColumn("vol_ratio", F.try_divide(F.col("volume"), F.col("vol20")))
    )


def enriched_bars(daily: DataFrame) -> DataFrame:
    """Daily bars with every indicator attached, in one windowed pass."""
    return indicator_columns(with_base(daily))


def above(close: Column, avg: Column) -> Column:
    """Close above its average by more than 1e-9 of its size; NULL counts as not above."""
    return F.coalesce((close - avg) > F.abs(avg) * 1e-9, F.lit(False))


# Projections that give each indicator its own table shape.

def true_range(daily: DataFrame) -> DataFrame:
    return with_base(daily).select("symbol", "date", "prev_close", "tr")


def atr(daily: DataFrame) -> DataFrame:
    return enriched_bars(daily).select("symbol", "date", "atr_14", "atr_pct")


def moving_averages(daily: DataFrame) -> DataFrame:
    e = enriched_bars(daily)
    return e.select(
        "symbol", "date", "sma_20", "sma_50",
        above(F.col("close"), F.col("sma_20")).alias("above_20"),
        above(F.col("close"), F.col("sma_50")).alias("above_50"),
    )


def bollinger(daily: DataFrame) -> DataFrame:
    return enriched_bars(daily).select("symbol", "date", "bb_mid", "bb_up", "bb_dn")


def rsi(daily: DataFrame) -> DataFrame:
    return enriched_bars(daily).select("symbol", "date", "rsi_14")


def momentum(daily: DataFrame) -> DataFrame:
    return enriched_bars(daily).select("symbol", "date", "close_5ago", "ret_5")


def trailing_volume(daily: DataFrame) -> DataFrame:
    return enriched_bars(daily).select("symbol", "date", "vol20", "vol_ratio")


INDICATOR_TABLE = [
    "symbol", "date", "rsi_14", "atr_14", "sma_20", "sma_50", "ema_12", "ema_26", "macd",
    "macd_sig", "bb_mid", "bb_up", "bb_dn", "beta_1y",
]

# Declared by the indicator table but never computed; a caller may supply beta_1y.
UNCOMPUTED = ["ema_12", "ema_26", "macd", "macd_sig", "beta_1y"]
COMPUTED = ["rsi_14", "atr_14", "sma_20", "sma_50", "bb_mid", "bb_up", "bb_dn"]


def indicator_rows(enriched: DataFrame) -> DataFrame:
    """The stored indicator table: seven computed columns and five that stay NULL."""
    nulls = [F.lit(None).cast("double").alias(c) for c in UNCOMPUTED]
    return enriched.select("symbol", "date", *COMPUTED, *nulls).select(*INDICATOR_TABLE)


def indicators(daily: DataFrame) -> DataFrame:
    return indicator_rows(enriched_bars(daily))


# How many rows after a changed bar its indicators can differ: the longest window is 50 rows.
REACH = 49


def within_reach(enriched: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows whose indicators a change of the ``touched(symbol, date)`` bars can alter, and whether the row itself is one."""
    marked = enriched.join(touched.select("symbol", "date", F.lit(True).alias("touched")), ["symbol", "date"], "left")
    marked = marked.withColumn("touched", F.coalesce("touched", F.lit(False)))
    return marked.withColumn("__near", F.max("touched").over(_rows(-REACH))).where("__near").drop("__near")
