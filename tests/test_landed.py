"""Vendor responses landed as files: what each gives, and that loading is repeatable."""

import datetime as dt
import json
import os
import tempfile

from equiscan.plans.store import Store
from equiscan.sources import landed as L

WHEN = "20241104T093000Z"
# Made-up responses, some broken on purpose.
FILES = {
    f"listing/{WHEN}/all.json": [{"Code": "AAAA.JK", "Name": "A", "Type": "Common Stock", "Sector": ""}, None, {"code": "BBBB", "open": 3}],
    f"fundamentals/{WHEN}/AAAA.JK.json": '{"General": {"Sec',
    f"intraday/{WHEN}/AAAA.JK.json": [{"timestamp": 1704765600, "open": "10.5", "high": "x", "close": 11}, {"timestamp": "1704765600", "low": 1}],
    f"index/{WHEN}/day.json": [{"Date": "2024-11-04", "close": "7000"}, {"date": "soon"}],
    f"intraday/{WHEN}/BBBB.JK.json": [],
    f"intraday/{WHEN}/CCCC.JK.json": "<html>busy</html>",
    f"intraday/{WHEN}/DDDD.JK.json": {"timestamp": 1},
    f"intraday/{WHEN}/EEEE.JK.json.tmp": [{"timestamp": 1}],
    "intraday/20249904T093000Z/FFFF.JK.json": [{"timestamp": 1}],
}


def _table(spark):
    return spark.createDataFrame([(p, b if isinstance(b, str) else json.dumps(b)) for p, b in FILES.items()], "path string, body string")


def _rows(df):
    return {(r.path.split("/")[0], r.pos): r for r in df.collect()}


def test_rows_by_feed(spark):
    df = L.landed_rows(_table(spark))
    rows = _rows(df)
    assert df.count() == len(rows) == 7
    when = dt.datetime(2024, 11, 4, 9, 30, tzinfo=dt.timezone.utc).timestamp()
    assert {r.fetched_at.timestamp() for r in rows.values()} == {when}
    a, b = rows["listing", 0], rows["listing", 2]
    assert (a.symbol, a.name, a.type, a.sector, b.symbol, b.open) == ("AAAA.JK", "A", "Common Stock", None, "BBBB", None)
    doc = rows["fundamentals", 0]
    assert (doc.symbol, doc.payload) == ("AAAA", '{"General": {"Sec')
    bar, untimed = rows["intraday", 0], rows["intraday", 1]
    assert (bar.symbol, bar.ts.timestamp(), bar.open, bar.high, bar.close) == ("AAAA", 1704765600, 10.5, None, 11.0)
    assert (untimed.ts, untimed.low) == (None, 1.0)
    assert [(rows["index", i].symbol, rows["index", i].date, rows["index", i].close) for i in (0, 1)] == [
        ("^CMPX", dt.date(2024, 11, 4), 7000.0), ("^CMPX", None, None)]


def test_a_folder_gives_the_same_rows(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for path, body in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as file:
            file.write(body if isinstance(body, str) else json.dumps(body))
    assert sorted(map(str, L.landed_rows(L.read_files(spark, root)).collect())) == sorted(map(str, L.landed_rows(_table(spark)).collect()))


def test_loading_twice_adds_nothing(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="landed-store-") + "/s")
    for _ in range(2):
        L.load_landed_files(_table(spark), store)
        assert {feed: store.read(f"landed_{feed}").count() for feed in L.FEEDS} == {"listing": 2, "fundamentals": 1, "intraday": 2, "index": 2}
        rejected = {os.path.basename(r.path)[:4] for r in store.read("landed_rejected").collect()}
        assert rejected == {"CCCC", "DDDD", "EEEE", "FFFF"}
