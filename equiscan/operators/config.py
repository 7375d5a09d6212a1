"""Effective-dated model settings: risk weights and normalisation bounds.

The row in force on a day is the one with the greatest ``effective_from`` on or
before it.  Both tables hold one row per change of settings, so they are tiny.
Closed validity ranges become a per-day table (bounded by the calendar) that is
broadcast-joined on the date; the newest row applies as literal values from its
date on.  The lookup never needs the bars' own dates, so it adds no pass over
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


WEIGHT_COLS = ["w_rsi", "w_atr", "w_beta", "w_der"]
BOUND_COLS = ["rsi_low", "rsi_high", "atrp_low", "atrp_high", "beta_low", "beta_high", "der_low", "der_high"]

# Default risk weights: RSI, ATR%, beta, debt/equity.
DEFAULT_WEIGHTS = {"w_rsi": 0.3, "w_atr": 0.3, "w_beta": 0.2, "w_der": 0.2}
# Default normalisation bounds (low, high): RSI 30-70, ATR% 1.5-10, beta .6-1.4, debt/equity .3-1.5.
DEFAULT_BOUNDS = {
    "rsi_low": 30.0, "rsi_high": 70.0, "atrp_low": 1.5, "atrp_high": 10.0,
    "beta_low": 0.6, "beta_high": 1.4, "der_low": 0.3, "der_high": 1.5,
}
# Market beta assumed when none is supplied.
DEFAULT_BETA = 1.0


def validity_days(config: DataFrame, from_alias: str, cols: list[str]) -> tuple[DataFrame, dict | None]:
    """Per-day rows of every closed validity range, and the newest (open-ended) row.

    A row is in force from its ``effective_from`` until the day before the next
    row's.  The closed ranges are expanded to one row per calendar day, a table
    bounded by the calendar span of the settings history, not by the data; the
    newest row, in force from its date on, is returned as plain values.  A
    settings table is keyed by its effective date, so it holds at most one row
    per calendar day; ordering it in one window is cheap.
    """
    nxt = F.lead("effective_from").over(Window.orderBy("effective_from"))
    ranged = config.select("effective_from", *cols).withColumn("__next", nxt)
    closed = ranged.where(F.col("__next").isNotNull()).select(
        F.explode(F.sequence(F.col("effective_from"), F.date_sub("__next", 1))).alias("date"),
        F.col("effective_from").alias(from_alias), *cols,
    )
    newest = ranged.where(F.col("__next").isNull()).first()
    last = None if newest is None else {from_alias: newest["effective_from"], **{c: newest[c] for c in cols}}
    return closed, last


def attach_in_force(bars: DataFrame, config: DataFrame, cols: list[str], from_alias: str) -> DataFrame:
    """Add the settings in force on each row's ``date`` (NULL when none is)."""
    closed, last = validity_days(config, from_alias, cols)
    out = bars.join(F.broadcast(closed), "date", "left")
    if last is None:
        return out
    newer = F.col("date") >= F.lit(last[from_alias])
    for c in [from_alias, *cols]:
        out = out.withColumn(c, F.when(newer, F.lit(last[c]).cast(config.schema["effective_from"].dataType
                                                                 if c == from_alias else "double"))
                             .otherwise(F.col(c)))
    return out


def active_config(dates: DataFrame, weights: DataFrame, bounds: DataFrame) -> DataFrame:
    """Weights and bounds in force on every distinct date of ``dates``."""
    days = dates.select("date").distinct()
    return with_config(days, weights, bounds).select(
        "date", "weights_from", *WEIGHT_COLS, "bounds_from", *BOUND_COLS)


def with_config(bars: DataFrame, weights: DataFrame, bounds: DataFrame) -> DataFrame:
    """Bars with the weights and bounds in force on their date; ``has_config`` when both are."""
    out = attach_in_force(attach_in_force(bars, weights, WEIGHT_COLS, "weights_from"), bounds, BOUND_COLS, "bounds_from")
    return out.withColumn("has_config", F.col("weights_from").isNotNull() & F.col("bounds_from").isNotNull())


def config_on(weights: DataFrame, bounds: DataFrame, as_of) -> DataFrame:
    """The one row of settings in force on ``as_of`` (no row when either is missing)."""
    spark = weights.sparkSession
    day = spark.createDataFrame([(dt.date.fromisoformat(str(as_of)),)], "date date")
    return active_config(day, weights, bounds).where(
        F.col("weights_from").isNotNull() & F.col("bounds_from").isNotNull()
    )


def seed_risk_weights(weights: DataFrame, as_of, now) -> DataFrame:
    """Add the default weights dated ``as_of`` unless a row with that date exists."""
    spark: SparkSession = weights.sparkSession
    row = spark.createDataFrame(
        [(dt.date.fromisoformat(str(as_of)), *DEFAULT_WEIGHTS.values(), None, now)],
        "effective_from date, w_rsi double, w_atr double, w_beta double, w_der double, note string, created_at timestamp",
    )
    new = row.join(weights.select("effective_from"), "effective_from", "left_anti")
    return weights.unionByName(new)


def seed_norm_bounds(bounds: DataFrame, as_of, now) -> DataFrame:
    """Add the default bounds dated ``as_of`` unless a row with that date exists."""
    spark: SparkSession = bounds.sparkSession
    schema = ("effective_from date, " + ", ".join(f"{c} double" for c in BOUND_COLS)
              + ", note string, created_at timestamp")
    row = spark.createDataFrame([(dt.date.fromisoformat(str(as_of)), *DEFAULT_BOUNDS.values(), None, now)], schema)
    new = row.join(bounds.select("effective_from"), "effective_from", "left_anti")
    return bounds.unionByName(new)
