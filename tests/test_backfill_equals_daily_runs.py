"""A full-history backfill leaves the same daily bars as one after-close run per day."""

import datetime as dt
import os
import tempfile

from equiscan.plans import runs
from equiscan.plans.store import Store
from equiscan.sources.schemas import INPUTS

UTC = dt.timezone.utc


def t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# Made-up deliveries over three trading days, all received before each day's 09:35 UTC run:
# a correction and a late bar for the first day arrive on the second day.
BARS = [
    ("AAAA", t("2024-01-08 02:00:00"), 10.0, 11.0, 9.0, 10.5, 100.0, t("2024-01-08 02:06:00")),
    ("AAAA", t("2024-01-08 08:45:00"), 10.5, 12.0, 10.0, 11.0, 50.0, t("2024-01-08 08:51:00")),
    ("BBBB", t("2024-01-08 02:00:00"), 20.0, 21.0, 19.0, 20.5, 10.0, t("2024-01-08 02:06:00")),
    ("AAAA", t("2024-01-08 08:45:00"), 10.5, 11.5, 10.0, 11.2, 60.0, t("2024-01-09 01:00:00")),
    ("BBBB", t("2024-01-08 08:40:00"), 20.5, 22.0, 20.0, 21.5, 5.0, t("2024-01-09 01:30:00")),
    ("AAAA", t("2024-01-09 02:00:00"), 11.2, 11.8, 11.0, 11.5, 70.0, t("2024-01-09 02:06:00")),
    ("BBBB", t("2024-01-09 02:00:00"), 21.5, 21.9, 21.0, 21.1, 8.0, t("2024-01-09 02:06:00")),
    ("AAAA", t("2024-01-10 02:00:00"), 11.5, 12.5, 11.4, 12.4, 90.0, t("2024-01-10 02:06:00")),
    ("BBBB", None, 1.0, 1.0, 1.0, 1.0, 1.0, t("2024-01-10 02:07:00")),
]
HISTORY = [("AAAA", dt.date(2024, 1, 5), 9.0, 10.0, 8.5, 9.5, 1000.0), ("BBBB", dt.date(2024, 1, 5), 19.0, 20.0, 18.0, 19.5, None)]
INDEX = [(t("2024-01-08 09:40:00"), '{"date": "2024-01-08", "open": 1, "high": 2, "low": 1, "close": 1.5, "volume": 9}'),
         (t("2024-01-09 09:40:00"), '{"date": "2024-01-09", "open": 1.5, "high": 2, "low": 1, "close": 1.8, "volume": 9}')]
WEIGHTS = [(dt.date(2024, 1, 1), 0.3, 0.3, 0.2, 0.2, "initial", t("2023-12-29 01:30:00"))]
BOUNDS = [(dt.date(2024, 1, 1), 30.0, 70.0, 1.5, 10.0, 0.6, 1.4, 0.3, 1.5, "initial", t("2023-12-29 01:30:00"))]
MASTER = [("AAAA", "A", "Mining", None, None), ("BBBB", "B", None, None, None)]


def _land(spark, folder):
    rows = {"intraday_bars": BARS, "daily_history": HISTORY, "index_feed": INDEX, "risk_weights": WEIGHTS,
            "norm_bounds": BOUNDS, "symbol_master": MASTER}
    for name, schema in INPUTS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_backfill_equals_daily_runs(spark):
    data = tempfile.mkdtemp(prefix="feed-")
    _land(spark, data)
    full, daily = tempfile.mkdtemp(prefix="full-"), tempfile.mkdtemp(prefix="daily-")
    runs.history_backfill(spark, data, full)
    for day in ("2024-01-08", "2024-01-09", "2024-01-10"):
        runs.after_close_run(spark, data, daily, as_of=day)
    a, b = Store(spark, full), Store(spark, daily)
    assert sorted(a.read("daily_bars").collect()) == sorted(b.read("daily_bars").collect())
    ind_cols = ["symbol", "date", "rsi_14", "atr_14", "sma_20", "sma_50", "bb_up", "bb_dn"]
    assert sorted(a.read("indicators").select(*ind_cols).collect()) == sorted(b.read("indicators").select(*ind_cols).collect())
