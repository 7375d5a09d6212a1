"""Shared inputs of the jobs, each built the same way everywhere.

Run dates default to the data's own clock (the newest day delivered), so a
job run without parameters is deterministic for a given set of tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ, INDEX_SYMBOL
from equiscan.functions import local_date
from equiscan.operators import bars as B
from equiscan.operators import scoring as S
from equiscan.sources.tables import read_table


def daily(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """The daily bar table: stored history merged with the roll-up of the intraday feed."""
    return B.daily_bar_table(read_table(spark, data_dir, "intraday_bars"), read_table(spark, data_dir, "daily_history"), tz)


def trading_days(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """The days of the daily bar table."""
    return B.trading_days(read_table(spark, data_dir, "intraday_bars"), read_table(spark, data_dir, "daily_history"), tz)


def stocks(daily_bars: DataFrame, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    """Daily bars without the excluded symbols (by default the market index)."""
    return daily_bars.where(~F.col("symbol").isin(*exclude)) if exclude else daily_bars


def scored(spark: SparkSession, data_dir: str, compat: bool = False, tz: str = EXCHANGE_TZ,
           exclude=(INDEX_SYMBOL,)) -> DataFrame:
    """Scored daily bars of every symbol except ``exclude`` (by default the market index)."""
    return S.scored_bars(
        stocks(daily(spark, data_dir, tz), exclude), read_table(spark, data_dir, "fundamental_docs"),
        read_table(spark, data_dir, "risk_weights"), read_table(spark, data_dir, "norm_bounds"), compat, tz,
    )


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def newest_bar_day(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> dt.date:
    """Newest exchange-local day of the intraday feed (a one-column scan)."""
    bars = read_table(spark, data_dir, "intraday_bars")
    day = scalar(bars.agg(F.max(local_date("ts", tz))))
    if day is None:
        day = scalar(read_table(spark, data_dir, "daily_history").agg(F.max("date")))
    return day


def newest_trade_day(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> dt.date:
    return scalar(read_table(spark, data_dir, "trade_log").agg(F.max(local_date("ts_open", tz))))


def monday_before(day: dt.date) -> dt.date:
    """Monday of the week before ``day``."""
    return day - dt.timedelta(days=day.weekday() + 7)


def next_monday(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=7 - day.weekday())
