"""Load checks and audits: coverage, table summaries, key and symbol-reference audits, staleness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ
from equiscan.functions import local_date

from equiscan.operators.bars import DEFAULT_MARK


def symbol_coverage(daily: DataFrame, built: DataFrame) -> DataFrame:
    """Per symbol: first and last day, rows, distinct days, and the intraday bars (``n_bars``) behind its ``built`` days."""
    cov = daily.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("n_days"),
    )
    intra = built.groupBy("symbol").agg(F.sum("n_bars").alias("n_intraday"))
    return cov.join(intra, "symbol", "left").withColumn(
        "n_intraday", F.coalesce(F.col("n_intraday"), F.lit(0)).cast("bigint"))


def load_work_list(master: DataFrame, daily: DataFrame, as_of) -> DataFrame:
    """For each known symbol, the date range still to load up to ``as_of``."""
    asof = F.lit(str(as_of)).cast("date")
    last = daily.groupBy("symbol").agg(F.max("date").alias("last_date"))
    syms = master.select("symbol").distinct()
    j = syms.join(last, "symbol", "left")
    frm = F.coalesce(F.date_add("last_date", 1), F.lit(DEFAULT_MARK).cast("date"))
    return j.select("symbol", "last_date", frm.alias("from_date"), asof.alias("to_date"), (frm > asof).alias("up_to_date"))


def stale_symbols(master: DataFrame, daily: DataFrame, cutoff) -> DataFrame:
    """Symbols whose newest bar precedes ``cutoff``, or that have no bars at all."""
    c = F.lit(str(cutoff)).cast("date")
    last = daily.groupBy("symbol").agg(F.max("date").alias("last_date"))
    j = master.select("symbol").distinct().join(last, "symbol", "left")
    reason = F.when(F.col("last_date").isNull(), "no_bars").when(F.col("last_date") < c, "stale")
    return j.select("symbol", "last_date", reason.alias("reason")).where(F.col("reason").isNotNull())


# How each table's newest day is read: a date column, or the local date of an instant.
NEWEST = {
    "daily_history": ("date", None),
    "plan_history": ("week_start", None),
    "intraday_bars": (None, "ts"),
    "trade_log": (None, "ts_open"),
    "fundamental_docs": (None, "fetched_at"),
    "listing_snapshots": (None, "fetched_at"),
    "symbol_master": (None, None),
}


def table_summary(tables: Mapping[str, DataFrame], tz: str = EXCHANGE_TZ) -> DataFrame:
    """Row count, distinct symbols and newest day of each named table, for comparing copies."""
    parts = []
    for name, df in tables.items():
        date_col, ts_col = NEWEST.get(name, (None, None))
        if date_col:
            newest = F.max(date_col)
        elif ts_col:
            newest = F.max(local_date(ts_col, tz))
        else:
            newest = F.lit(None).cast("date")
        n_sym = F.count_distinct("symbol") if "symbol" in df.columns else F.lit(None).cast("bigint")
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
            n_sym.cast("bigint").alias("n_symbols"), newest.alias("newest"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dupes(df: DataFrame, table: str, key: list[str], key_text) -> DataFrame:
    g = df.where(" AND ".join(f"{k} IS NOT NULL" for k in key)).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return g.where(F.col("n") > 1).select(
        F.lit("duplicate_key").alias("check"), F.lit(table).alias("table_name"), key_text.alias("key"), "n")


def _nulls(df: DataFrame, table: str, col: str) -> DataFrame:
    g = df.agg(F.count_if(F.col(col).isNull()).alias("n"))
    return g.where(F.col("n") > 0).select(
        F.lit("null_key").alias("check"), F.lit(table).alias("table_name"), F.lit(col).alias("key"), "n")


def _orphans(df: DataFrame, table: str, master: DataFrame) -> DataFrame:
    g = df.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    g = g.join(master.select("symbol").distinct(), "symbol", "left_anti")
    return g.select(F.lit("orphan_symbol").alias("check"), F.lit(table).alias("table_name"),
                    F.col("symbol").alias("key"), "n")


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated and NULL keys, symbols absent from the symbol table, and NULL weights."""
    bars, trades, master = tables["intraday_bars"], tables["trade_log"], tables["symbol_master"]
    ts_text = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("ts")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    found = [
        _dupes(trades, "trade_log", ["id"], F.col("id").cast("string")),
        _dupes(bars, "intraday_bars", ["symbol", "ts"], F.concat_ws("|", F.col("symbol"), ts_text)),
        _nulls(bars, "intraday_bars", "ts"),
        _nulls(trades, "trade_log", "id"),
    ]
    for name in ("intraday_bars", "trade_log", "daily_history", "plan_history", "fundamental_docs"):
        found.append(_orphans(tables[name], name, master))
    w = tables["risk_weights"]
    null_w = w.where(F.col("w_rsi").isNull() | F.col("w_atr").isNull() | F.col("w_beta").isNull() | F.col("w_der").isNull())
    found.append(null_w.groupBy("effective_from").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("null_weight").alias("check"), F.lit("risk_weights").alias("table_name"),
        F.col("effective_from").cast("string").alias("key"), "n"))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
