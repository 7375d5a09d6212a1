"""Declared schemas of every input and stored table.

Tables are always read with these schemas, never inferred.  Timestamps are
instants (``TimestampType``); dates are exchange-local trading days.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS, _DT, _L, _I = (
    T.StringType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.LongType(),
    T.IntegerType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OHLCV = [("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D)]

INTRADAY_BARS = _struct(("symbol", _S), ("ts", _TS), *OHLCV, ("received_at", _TS))
TRADE_LOG = _struct(
    ("id", _L), ("symbol", _S), ("ts_open", _TS), ("ts_close", _TS),
    ("entry_price", _D), ("exit_price", _D), ("qty", _I),
)
DAILY_BARS = _struct(("symbol", _S), ("date", _DT), *OHLCV)
LISTING_SNAPSHOTS = _struct(("entry_id", _L), ("fetched_at", _TS), ("raw", _S))
FUNDAMENTAL_DOCS = _struct(("doc_id", _L), ("symbol", _S), ("fetched_at", _TS), ("payload", _S))
SYMBOL_MASTER = _struct(
    ("symbol", _S), ("name", _S), ("sector", _S),
    ("last_synced_at", _TS), ("last_fundamentals_at", _TS),
)
PLAN_TABLE = _struct(
    ("symbol", _S), ("week_start", _DT), ("thesis", _S), ("entry_min", _D), ("entry_max", _D),
    ("stop_loss", _D), ("target_1", _D), ("target_2", _D), ("position_sz", _L), ("notes", _S),
)
INDEX_HISTORY = _struct(("date", _DT), *OHLCV)
LANDED_FILES = _struct(("path", _S), ("body", _S))
INDEX_FEED = _struct(("fetched_at", _TS), ("raw", _S))
RISK_WEIGHTS = _struct(
    ("effective_from", _DT), ("w_rsi", _D), ("w_atr", _D), ("w_beta", _D), ("w_der", _D),
    ("note", _S), ("created_at", _TS),
)
NORM_BOUNDS = _struct(
    ("effective_from", _DT), ("rsi_low", _D), ("rsi_high", _D), ("atrp_low", _D),
    ("atrp_high", _D), ("beta_low", _D), ("beta_high", _D), ("der_low", _D), ("der_high", _D),
    ("note", _S), ("created_at", _TS),
)

# Input tables by the file name they are landed under.
INPUTS: dict[str, T.StructType] = {
    "intraday_bars": INTRADAY_BARS,
    "trade_log": TRADE_LOG,
    "daily_history": DAILY_BARS,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "fundamental_docs": FUNDAMENTAL_DOCS,
    "symbol_master": SYMBOL_MASTER,
    "plan_history": PLAN_TABLE,
    "index_feed": INDEX_FEED,
    "index_history": INDEX_HISTORY,
    "landed_files": LANDED_FILES,
    "risk_weights": RISK_WEIGHTS,
    "norm_bounds": NORM_BOUNDS,
}

# Key columns of the keyed tables.
KEYS: dict[str, list[str]] = {
    "daily_history": ["symbol", "date"],
    "listing_snapshots": ["entry_id"],
    "fundamental_docs": ["doc_id"],
    "symbol_master": ["symbol"],
    "plan_history": ["symbol", "week_start"],
    "risk_weights": ["effective_from"],
    "norm_bounds": ["effective_from"],
    "trade_log": ["id"],
    "intraday_bars": ["symbol", "ts"],
}
