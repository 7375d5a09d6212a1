"""Keyed merges (upserts) expressed as joins.

Row-by-row upserts let the last duplicate win; Spark has no row order, so
callers pass an ordering and the newest row per key is kept before merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (a grouped max, no full sort)."""
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.dropDuplicates(list(keys))
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key; the rows are copies, so the greatest is taken."""
    payload = [c for c in df.columns if c not in keys]
    return newest_per_key(df, keys, [F.struct(*[F.col(c) for c in payload])])


def upsert_replace(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys; on a match the update replaces every value, NULLs included."""
    cols = target.columns
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*cols))


def upsert_columns(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """On a match replace only ``cols``; other columns of the stored row survive.

    Keys only in ``updates`` are inserted with the update's values.
    """
    t = target.withColumn("__t", F.lit(True))
    u = updates.select(*keys, *[c for c in target.columns if c not in keys and c in updates.columns],
                       F.lit(True).alias("__u"))
    joined = t.alias("t").join(u.alias("u"), list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.when(F.col("u.__u"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            fresh = F.col(f"u.{c}") if c in updates.columns else F.lit(None)
            out.append(F.when(F.col("t.__t"), F.col(f"t.{c}")).otherwise(fresh).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, row: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``row`` only for keys the target does not hold yet."""
    new = row.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Equality of every column in ``cols``, with NULL equal to NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def changed_rows(new: DataFrame, old: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` does not hold exactly (NULLs compare equal)."""
    o = old.select(*cols).distinct()
    return new.join(o, null_safe_match(new, o, cols), "left_anti")
