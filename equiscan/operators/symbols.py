"""The symbol dimension: listing normalisation and the three syncs that maintain it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.operators.merge import newest_per_key
from equiscan.sources.feeds import newest_documents, newest_fetch, parse_fundamentals, parse_listing

SYMBOL_COLS = ["symbol", "name", "sector", "last_synced_at", "last_fundamentals_at"]
INDEX_NAME = "Market index"


def _stock(listing: DataFrame) -> DataFrame:
    """Common and preferred stock: the lower-cased type contains 'stock'."""
    return listing.where(F.lower(F.col("type")).contains("stock"))


def _blank_to_null(c: str):
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def _clean_symbol(code: str = "code") -> Column:
    """The code without its first '.JK' (no trimming); if that empties it, the code as it was."""
    stripped = F.regexp_replace(F.col(code), r"^(.*?)\.JK", "$1")
    return F.when(stripped == "", F.col(code)).otherwise(stripped)


def normalize_symbols(snapshots: DataFrame) -> DataFrame:
    """Clean stock symbols of the newest listing fetch, one per symbol (greatest entry_id)."""
    entries = _stock(newest_fetch(parse_listing(snapshots)))
    rows = entries.select(_clean_symbol().alias("symbol"), _blank_to_null("name"), _blank_to_null("sector"), "type", "entry_id")
    rows = rows.where(F.col("symbol").isNotNull())
    return newest_per_key(rows, ["symbol"], [F.col("entry_id")]).select("symbol", "name", "sector", "type")


def split_tickers(snapshots: DataFrame) -> DataFrame:
    """Trimmed codes of the newest fetch split into symbol and exchange (default 'JK')."""
    entries = _stock(newest_fetch(parse_listing(snapshots)))
    code = F.regexp_replace("code", r"^\s+|\s+$", "")
    part0, part1 = F.split_part(code, F.lit("."), F.lit(1)), F.split_part(code, F.lit("."), F.lit(2))
    return entries.select(
        "entry_id",
        F.when(part0 != "", part0).otherwise(code).alias("symbol"),
        F.when(part1 != "", part1).otherwise(F.lit("JK")).alias("exchange"),
        _blank_to_null("name"), _blank_to_null("sector"),
    )


def sync_symbol_master(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full merge by symbol where a non-NULL incoming name or sector wins."""
    m = master.alias("m")
    i = incoming.select("symbol", "name", "sector").alias("i")
    j = m.join(i, "symbol", "full_outer")
    return j.select(
        "symbol",
        F.coalesce(F.col("i.name"), F.col("m.name")).alias("name"),
        F.coalesce(F.col("i.sector"), F.col("m.sector")).alias("sector"),
        F.col("m.last_synced_at").alias("last_synced_at"),
        F.col("m.last_fundamentals_at").alias("last_fundamentals_at"),
    )


def seed_symbol_master(master: DataFrame, tickers: DataFrame, now) -> DataFrame:
    """Monday variant: the incoming name wins, a stored sector is kept; stamps the sync time."""
    known = tickers.where(F.col("symbol").isNotNull())
    inc = newest_per_key(known.select("symbol", "name", "sector", "entry_id"), ["symbol"], [F.col("entry_id")])
    inc = inc.select("symbol", "name", F.when(F.col("sector") != "", F.col("sector")).alias("sector"),
                     F.lit(True).alias("__in"))
    j = master.alias("m").join(inc.alias("i"), "symbol", "full_outer")
    return j.select(
        "symbol",
        F.coalesce(F.col("i.name"), F.col("m.name")).alias("name"),
        F.coalesce(F.col("m.sector"), F.col("i.sector")).alias("sector"),
        F.when(F.col("i.__in"), F.lit(now).cast("timestamp")).otherwise(F.col("m.last_synced_at")).alias("last_synced_at"),
        F.col("m.last_fundamentals_at").alias("last_fundamentals_at"),
    )


def enrich_sectors(master: DataFrame, docs: DataFrame, now) -> DataFrame:
    """Update stored symbols' sectors from their newest fundamentals; never inserts."""
    f = parse_fundamentals(docs).select("symbol", F.col("sector").alias("__sector"), F.lit(True).alias("__has"))
    j = master.join(f, "symbol", "left")
    return j.select(
        "symbol", "name",
        F.coalesce(F.col("__sector"), F.col("sector")).alias("sector"),
        "last_synced_at",
        F.when(F.col("__has"), F.lit(now).cast("timestamp")).otherwise(F.col("last_fundamentals_at")).alias(
            "last_fundamentals_at"),
    )


def register_index_symbol(master: DataFrame, now, symbol: str, name: str = INDEX_NAME) -> DataFrame:
    """Add the market index to the symbol table unless present (idempotent)."""
    spark = master.sparkSession
    row = spark.createDataFrame([(symbol, name, None, None, None)], master.schema).withColumn(
        "last_synced_at", F.lit(now).cast("timestamp"))
    new = row.join(master.select("symbol"), "symbol", "left_anti")
    return master.select(*SYMBOL_COLS).unionByName(new.select(*SYMBOL_COLS))


def load_fundamentals(docs: DataFrame) -> DataFrame:
    """Each symbol's newest raw document, kept whole."""
    return newest_documents(docs).select("symbol", "doc_id", "fetched_at", "payload")


def listing_symbols(snapshots: DataFrame) -> DataFrame:
    """Stock symbols of every fetch, normalised as the daily sync does (greatest entry_id per symbol)."""
    entries = _stock(parse_listing(snapshots))
    rows = entries.select("fetched_at", _clean_symbol().alias("symbol"), _blank_to_null("sector"), "entry_id").where(
        F.col("symbol").isNotNull())
    return newest_per_key(rows, ["fetched_at", "symbol"], [F.col("entry_id")]).select("fetched_at", "symbol", "sector")


def landed_symbols(listing: DataFrame) -> DataFrame:
    """Every stock that any landed ``listing`` row names, with its newest name and sector."""
    rows = _stock(listing).select(_clean_symbol("symbol").alias("symbol"), _blank_to_null("name"), _blank_to_null("sector"),
                                  "fetched_at", "path", "pos").where(F.col("symbol").isNotNull())
    order = [F.col(c) for c in ("fetched_at", "path", "pos")]
    return newest_per_key(rows, ["symbol"], order).select("symbol", "name", "sector")


def symbol_churn(snapshots: DataFrame) -> DataFrame:
    """Per listing fetch, the stock symbols that appeared, vanished or changed sector since the previous fetch.

    Fetches are ordered by time (one row per fetch, a calendar-bounded list);
    each fetch's symbols are full-outer-joined with the previous fetch's on
    symbol.  A sector change includes a sector appearing or disappearing.
    """
    s = listing_symbols(snapshots)
    fetches = s.select("fetched_at").distinct()
    order = fetches.withColumn("prev_fetched_at", F.lag("fetched_at").over(Window.orderBy("fetched_at")))
    order = F.broadcast(order.where(F.col("prev_fetched_at").isNotNull()))
    cur = s.join(order, "fetched_at").select(
        "fetched_at", "prev_fetched_at", "symbol", F.col("sector").alias("new_sector"), F.lit(True).alias("__cur"))
    prev = s.select(F.col("fetched_at").alias("prev_fetched_at"), "symbol", F.col("sector").alias("old_sector"),
                    F.lit(True).alias("__prev")).join(order, "prev_fetched_at")
    j = cur.join(prev, ["fetched_at", "prev_fetched_at", "symbol"], "full_outer")
    change = (
        F.when(F.col("__prev").isNull(), "appeared")
        .when(F.col("__cur").isNull(), "vanished")
        .when(~F.col("old_sector").eqNullSafe(F.col("new_sector")), "sector_changed")
    )
    return j.select("fetched_at", "prev_fetched_at", "symbol", change.alias("change"), "old_sector", "new_sector").where(
        F.col("change").isNotNull())
