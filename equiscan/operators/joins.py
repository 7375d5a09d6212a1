"""Join helpers with checked sizes.

A side is broadcast only after counting it: the count is a cheap job on an
already small input (a plan list, the symbol dimension, per-symbol fundamentals
ranges), and beyond the limit the join is left to a shuffle join that AQE may
still convert at run time.  The sides passed here are narrow (a handful of
columns), so the row limit keeps a broadcast to tens of megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a side counts as small enough to ship to every executor.
BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (a count is one number per task)."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``max_rows``, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df
