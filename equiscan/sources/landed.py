"""Vendor responses landed as files, loaded into typed feed tables.

A fetch job lands each response as ``FEED/YYYYMMDDTHHMMSSZ/NAME.json``: the feed,
the UTC time of the fetch, and the symbol or another name.  Everything about a
file comes from that path and its text, so files can be copied, loaded again or
loaded in any order with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import INDEX_SYMBOL
from equiscan.sources.feeds import index_day, listing_field, variant_number
from equiscan.sources.tables import fresh_dir, remove_own_dir

FEEDS = ("listing", "fundamentals", "intraday", "index")
LANDED_PATH = rf"^({'|'.join(FEEDS)})/([0-9]{{8}}T[0-9]{{6}}Z)/([^/]+)\.json$"
PRICES = ("open", "high", "low", "close", "volume")
# First and last second of the years 1 to 9999.
_SECONDS = (-62_135_596_800, 253_402_300_799)

# Columns of each feed's stored table.
FEED_COLUMNS = {
    "listing": ["path", "pos", "fetched_at", "symbol", "name", "type", "sector"],
    "fundamentals": ["path", "pos", "fetched_at", "symbol", "payload"],
    "intraday": ["path", "pos", "fetched_at", "symbol", "ts", *PRICES],
    "index": ["path", "pos", "fetched_at", "symbol", "date", *PRICES],
}


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, body) of every file below ``folder``, with paths as landed: feed, fetch time and name."""
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(folder)
    return files.select(F.regexp_extract(F.col("_metadata.file_path"), "([^/]+/[^/]+/[^/]+)$", 1).alias("path"), F.col("value").alias("body"))


def _epoch(field: str) -> Column:
    """A JSON number of seconds as a timestamp; other values are NULL."""
    number = F.when(F.expr(f"schema_of_variant(variant_get(v, '$.{field}', 'variant'))") != "STRING", variant_number("v", f"$.{field}"))
    return F.timestamp_seconds(F.when(number.between(*_SECONDS), number))


def _of(feed: str | tuple[str, ...], value: Column) -> Column:
    return F.when(F.col("feed").isin(feed) if isinstance(feed, str) else F.col("feed").isin(*feed), value)


def landed_rows(files: DataFrame) -> DataFrame:
    """Typed rows of ``files(path, body)``: one per object in a response's array, or per fundamentals document.

    ``pos`` is the object's position in its array.  Other bodies and files with
    any other path give no rows.  Absent and unreadable values, and columns that a
    feed lacks, are NULL.  Repeated fetches all stay.
    """
    named = files.select(
        "path", "body", *[F.regexp_extract("path", LANDED_PATH, i).alias(c) for i, c in ((1, "feed"), (2, "fetched"), (3, "file"))])
    named = named.withColumn("fetched_at", F.try_to_timestamp("fetched", F.lit("yyyyMMdd'T'HHmmssX"))).where(
        (F.col("feed") != "") & F.col("fetched_at").isNotNull())
    # A fundamentals document is one row whatever it says, so it stands as a list of one object.
    found = F.expr("CASE WHEN feed = 'fundamentals' THEN array(parse_json('{}')) "
                   "ELSE try_variant_get(try_parse_json(body), '$', 'array<variant>') END")
    rows = named.select("path", "feed", "fetched_at", "file", _of("fundamentals", F.col("body")).alias("payload"),
                        F.posexplode(found).alias("pos", "v")).where(F.expr("schema_of_variant(v)").startswith("OBJECT"))
    from_name = F.substring_index("file", ".", 1)
    symbol = F.when(F.col("feed") == "listing", listing_field("v", "Code")).when(F.col("feed") == "index", F.lit(INDEX_SYMBOL)).otherwise(from_name)
    return rows.select(
        "path", "pos", "feed", "fetched_at", symbol.alias("symbol"),
        *[_of("listing", listing_field("v", c)).alias(c.lower()) for c in ("Name", "Type", "Sector")],
        _of("intraday", _epoch("timestamp")).alias("ts"), _of("index", index_day("v")).alias("date"),
        *[_of(("intraday", "index"), variant_number("v", f"$.{c}")).alias(c) for c in PRICES], "payload")


def rejected_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files that gave none of ``rows``, except empty arrays, which only say that there was nothing to fetch."""
    empty = F.coalesce(F.expr("try_variant_get(try_parse_json(body), '$', 'array<variant>')"), F.array(F.expr("parse_json('0')")))
    known = F.regexp_extract("path", LANDED_PATH, 1) != ""
    return files.where(~(known & (F.size(empty) == 0))).join(rows.select("path").distinct(), "path", "left_anti").select("path", "body")


def load_landed_files(files: DataFrame, store) -> None:
    """Write each feed's rows to its table ``landed_FEED`` of ``store``, and unusable files to ``landed_rejected``.

    Rows are keyed by path and position: a file loaded twice adds nothing.
    """
    spark = files.sparkSession
    stage = fresh_dir(spark, "landed")
    landed_rows(files).write.partitionBy("feed").parquet(stage)
    rows = spark.read.schema(landed_rows(files).schema).parquet(stage)
    for feed, columns in FEED_COLUMNS.items():
        store.upsert(f"landed_{feed}", rows.where(F.col("feed") == feed).select(*columns))
    store.upsert("landed_rejected", rejected_files(files, rows))
    remove_own_dir(spark, stage)
