"""Streams equal batch, survive a stop and restart, and tolerate a replayed batch."""

import datetime as dt
import os
import tempfile

from equiscan.operators import bars as B
from equiscan.sources.schemas import INDEX_FEED, INTRADAY_BARS
from equiscan.streaming import daily_bars as SD
from equiscan.streaming import index_upsert as SI

UTC = dt.timezone.utc


def t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# Deliveries of two symbols over two days: a correction, a repeat, a late row, an
# unusable row and an after-hours bar that belongs to the next local day.
ARRIVALS = [
    [("A", t("2024-01-08 02:00:00"), 10.0, 11.0, 9.5, 10.5, 100.0, t("2024-01-08 02:06:00")),
     ("A", t("2024-01-08 02:05:00"), 10.5, 12.0, 10.0, 11.5, 50.0, t("2024-01-08 02:11:00")),
     ("B", t("2024-01-08 02:00:00"), 20.0, 21.0, 19.0, 20.0, None, t("2024-01-08 02:06:00"))],
    [("A", t("2024-01-08 02:05:00"), 10.5, 11.0, 10.0, 10.8, 60.0, t("2024-01-08 09:30:00")),
     ("A", t("2024-01-08 02:00:00"), 10.0, 11.0, 9.5, 10.5, 100.0, t("2024-01-08 02:06:00")),
     ("B", None, 1.0, 1.0, 1.0, 1.0, 1.0, t("2024-01-08 09:31:00"))],
    [("B", t("2024-01-08 17:30:00"), 20.0, 20.5, 19.5, 20.2, 5.0, t("2024-01-08 17:31:00")),
     ("A", t("2024-01-09 02:00:00"), 11.0, 11.2, 10.9, 11.1, 10.0, t("2024-01-09 02:06:00")),
     ("B", t("2024-01-08 02:05:00"), 20.0, 22.0, 19.8, 21.0, 7.0, t("2024-01-11 02:00:00"))],
]


def _land(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part={i:05d}"))


def test_stream_equals_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-bars-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    for i, rows in enumerate(ARRIVALS[:2]):
        _land(spark, rows, INTRADAY_BARS, landing, i)
    SD.start_daily_bar_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    first = sorted(SD.current_daily_bars(spark, out).collect())
    _land(spark, ARRIVALS[2], INTRADAY_BARS, landing, 2)
    SD.start_daily_bar_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    got = sorted(SD.current_daily_bars(spark, out).collect())
    everything = spark.createDataFrame([r for rows in ARRIVALS for r in rows], INTRADAY_BARS)
    assert got == sorted(B.build_daily_bars(everything).collect())
    assert first != got
    assert {r.reason for r in SD.quarantined(spark, out).collect()} == {"no_ts"}


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-replay-")
    out = f"{root}/out"
    for i, rows in enumerate(ARRIVALS):
        SD.process_batch(spark.createDataFrame(rows, INTRADAY_BARS), i, out)
    before = sorted(SD.current_daily_bars(spark, out).collect())
    SD.process_batch(spark.createDataFrame(ARRIVALS[1], INTRADAY_BARS), 1, out)
    assert sorted(SD.current_daily_bars(spark, out).collect()) == before


def test_index_stream_later_fetch_wins(spark):
    root = tempfile.mkdtemp(prefix="stream-index-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    feeds = [
        [(t("2024-01-02 09:40:00"), '{"date": "2024-01-02", "open": 1, "high": 2, "low": 1, "close": 1.5, "volume": 9}')],
        [(t("2024-01-03 09:40:00"), '{"Date": "2024-01-02", "open": 1, "high": 2, "low": 1, "close": "1.6", "volume": 9}'),
         (t("2024-01-03 09:41:00"), '{"Date": "2024-01-03", "open": 2, "high": 3, "low": 2, "close": 2.5, "volume": null}'),
         (t("2024-01-03 09:42:00"), 'truncated {')],
    ]
    for i, rows in enumerate(feeds):
        _land(spark, rows, INDEX_FEED, landing, i)
    SI.start_index_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    rows = {r.date: r for r in SI.current_index_rows(spark, out).collect()}
    assert rows[dt.date(2024, 1, 2)].close == 1.6 and rows[dt.date(2024, 1, 3)].volume is None
    SI.process_batch(spark.createDataFrame(feeds[0], INDEX_FEED), 0, out)  # replay of an old batch
    again = {r.date: r for r in SI.current_index_rows(spark, out).collect()}
    assert again[dt.date(2024, 1, 2)].close == 1.6
