"""Parsers for the landed vendor feeds: exchange listing, fundamentals, index bars.

Each raw JSON document is parsed once into a ``VARIANT`` with
``try_parse_json`` (malformed text gives NULL instead of failing the job), and
fields are read with typed ``try_variant_get`` calls.  Everything stays a
built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan import INDEX_SYMBOL

# A plain decimal number written as text, e.g. "0.9515", "-3", ".5".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _kind(variant_col: str, path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({variant_col}, '{path}', 'variant'))")


def variant_text(variant_col: str, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(
        _kind(variant_col, path) == "STRING",
        F.expr(f"try_variant_get({variant_col}, '{path}', 'string')"),
    )


def variant_number(variant_col: str, path: str) -> Column:
    """A JSON number, or a string holding a plain decimal number, as double; else NULL."""
    kind = _kind(variant_col, path)
    as_text = F.expr(f"try_variant_get({variant_col}, '{path}', 'string')")
    return (
        F.when(kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL"),
               F.expr(f"try_variant_get({variant_col}, '{path}', 'double')"))
        .when((kind == "STRING") & as_text.rlike(DECIMAL_TEXT), as_text.try_cast("double"))
    )


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def listing_field(variant_col: str, title: str) -> Column:
    """The title-case key's value if it is a non-empty string, else the lower-case key's; an empty string is NULL."""
    return F.coalesce(*[_nonempty(variant_text(variant_col, f"$.{key}")) for key in (title, title.lower())])


def index_day(variant_col: str) -> Column:
    """The ISO day under key ``date``, else ``Date``."""
    text = F.coalesce(variant_text(variant_col, "$.date"), variant_text(variant_col, "$.Date"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_listing(snapshots: DataFrame) -> DataFrame:
    """Every listing entry as typed code, name, type and sector.

    Each field is the title-case key's value if it is a non-empty string, else
    the lower-case key's; an empty string is NULL.  Values are kept as given.
    A raw text that is not a JSON object gives four NULLs.  Entries are not merged.
    """
    v = snapshots.withColumn("__v", F.expr("try_parse_json(raw)"))
    is_object = F.expr("schema_of_variant(__v)").startswith("OBJECT")

    def field(title: str) -> Column:
        return F.when(is_object, listing_field("__v", title)).alias(title.lower())

    return v.select("entry_id", "fetched_at", field("Code"), field("Name"), field("Type"), field("Sector"))


def newest_fetch(listing: DataFrame) -> DataFrame:
    """Entries of the newest fetch: a one-row max joined back (its size is one row)."""
    newest = listing.agg(F.max("fetched_at").alias("fetched_at"))
    return listing.join(F.broadcast(newest), "fetched_at")


def newest_documents(docs: DataFrame) -> DataFrame:
    """Each symbol's newest fundamentals document (ties: greatest doc_id), payload untouched."""
    best = docs.groupBy("symbol").agg(F.max_by(F.struct("doc_id", "fetched_at", "payload"),
                                               F.struct("fetched_at", "doc_id")).alias("d"))
    return best.select("symbol", "d.doc_id", "d.fetched_at", "d.payload")


def fundamentals_fields(docs: DataFrame) -> DataFrame:
    """Sector and debt-to-equity of each document, unusable values as NULL.

    ``der_used`` is the debt-to-equity that risk scoring uses: 1.0 when missing.
    """
    v = docs.withColumn("__v", F.expr("try_parse_json(payload)"))
    de = variant_number("__v", "$.Highlights.DebtEquity")
    return v.select(
        *[c for c in docs.columns if c != "payload"],
        _nonempty(variant_text("__v", "$.General.Sector")).alias("sector"),
        de.alias("debt_equity"),
        F.coalesce(de, F.lit(1.0)).alias("der_used"),
    )


def parse_fundamentals(docs: DataFrame) -> DataFrame:
    """Sector and debt-to-equity from each symbol's newest document.

    A malformed newest document is still the newest: it yields NULLs rather than
    an older document's values.
    """
    return fundamentals_fields(newest_documents(docs)).select(
        "symbol", "fetched_at", "sector", "debt_equity", "der_used"
    )


def parse_index_feed(feed: DataFrame, symbol: str = INDEX_SYMBOL, keep_fetch: bool = False) -> DataFrame:
    """One daily index bar per date; the latest fetch of a date wins.

    The day comes from key ``date``, else ``Date`` (ISO text); rows without a
    valid date are dropped.  Prices are JSON numbers or numeric strings.
    Ties on ``fetched_at`` go to the greatest close, then high.  With
    ``keep_fetch`` the winning row's ``fetched_at`` is kept as well.
    """
    v = feed.withColumn("__v", F.expr("try_parse_json(raw)"))
    rows = v.select(
        "fetched_at",
        index_day("__v").alias("date"),
        *[variant_number("__v", f"$.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")],
    ).where(F.col("date").isNotNull())
    best = rows.groupBy("date").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume", "fetched_at"),
                 F.struct("fetched_at", F.col("close"), F.col("high"))).alias("b")
    )
    cols = [F.lit(symbol).alias("symbol"), "date", "b.open", "b.high", "b.low", "b.close", "b.volume"]
    return best.select(*cols, "b.fetched_at") if keep_fetch else best.select(*cols)
