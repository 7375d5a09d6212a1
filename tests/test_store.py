"""The table store keeps every row: existing tables are found in any path form, and rows without a date survive."""

import datetime as dt

from pyspark.sql import functions as F

from equiscan.operators import symbols as SY
from equiscan.plans.store import Store


def _bar(symbol, date):
    return symbol, date, 1.0, 2.0, 0.5, 1.5, 10.0


BARS = "symbol string, date date, open double, high double, low double, close double, volume double"


def test_upserts_through_a_file_path_keep_other_months(spark, tmp_path):
    store = Store(spark, f"file:{tmp_path}/store")
    store.upsert("daily_bars", spark.createDataFrame([_bar("A", dt.date(2024, 1, 2))], BARS))
    store.upsert("daily_bars", spark.createDataFrame([_bar("A", dt.date(2024, 2, 1))], BARS))
    assert store.read("daily_bars").count() == 2


def test_rows_without_a_date_are_not_replaced(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    schema = "id bigint, ts_open timestamp, reason string"
    for i in (1, 2):
        store.upsert("quarantine_trades", spark.createDataFrame([(i, None, "no_open")], schema))
    assert {r.id for r in store.read("quarantine_trades").collect()} == {1, 2}


def test_large_month_is_written_by_several_tasks(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(40_000).select(F.concat(F.lit("S"), "id").alias("symbol"), F.lit(dt.date(2024, 1, 2)).alias("date"),
                                          *[F.rand(i).alias(c) for i, c in enumerate(["open", "high", "low", "close", "volume"])])
        store.upsert("daily_bars", rows)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = store.read("daily_bars").select(F.input_file_name().alias("f")).distinct().count()
    assert files > 1 and store.read("daily_bars").count() == 40_000


def test_codes_lose_all_white_space_and_missing_codes_add_no_symbol(spark):
    raw = [(1, '{"Code": "\\tABCD.JK ", "Name": "A", "Type": "Common Stock"}'), (2, '{"Name": "B", "Type": "Common Stock"}')]
    feed = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), r) for i, r in raw], "entry_id bigint, fetched_at timestamp, raw string")
    tickers = SY.split_tickers(feed)
    assert "ABCD" in {r.symbol for r in tickers.collect()}
    master = spark.createDataFrame([], "symbol string, name string, sector string, last_synced_at timestamp, last_fundamentals_at timestamp")
    assert [r.symbol for r in SY.seed_symbol_master(master, tickers, dt.datetime(2024, 1, 1)).collect()] == ["ABCD"]
