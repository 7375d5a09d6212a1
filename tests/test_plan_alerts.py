"""The alert stream: one alert per plan and level, whatever the batches, restarts and corrections."""

import datetime as dt
import random

from equiscan.sources.schemas import INTRADAY_BARS, PLAN_TABLE
from equiscan.streaming import plan_alerts as SA

UTC = dt.timezone.utc
MONDAY = dt.date(2024, 1, 8)


def delivered(minute, low, high, after=1, symbol="AAAA", day=0):
    ts = dt.datetime(2024, 1, 8 + day, 3, tzinfo=UTC) + dt.timedelta(minutes=minute)
    low, high = float(low), float(high)
    return (symbol, ts, (low + high) / 2, high, low, (low + high) / 2, 5.0, ts + dt.timedelta(minutes=after))


def plans(spark):
    rows = [("AAAA", MONDAY, None, 99.0, 101.0, 90.0, 110.0, 120.0, None, None), ("BBBB", MONDAY, None, 99.0, 101.0, 90.0, None, None, None, None)]
    return spark.createDataFrame(rows, PLAN_TABLE)


def alerts(spark, tmp_path, batches, restart):
    """The table after landing ``batches`` as one file each; with ``restart`` the stream ends and starts again after each."""
    frame = plans(spark)
    source, out, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, INTRADAY_BARS).coalesce(1).write.mode("append").parquet(source)
        if restart or i == len(batches) - 1:
            SA.start_alert_stream(spark, source, frame, out, ckpt).awaitTermination()
    return sorted((r.symbol, r.level, r.alerted_at.astimezone(UTC), r.ts.astimezone(UTC)) for r in SA.sent_alerts(spark, out).collect())


def first_touch(batches):
    """What the stream must report, from all deliveries at once."""
    found = {}
    for symbol, ts, _, high, low, _, _, received in (r for rows in batches for r in rows):
        if symbol not in ("AAAA", "BBBB") or ts.date() > MONDAY + dt.timedelta(days=4):
            continue
        for level, reached in [("ENTRY", low <= 101 and high >= 99), ("SL", low <= 90),
                               ("TP1", symbol == "AAAA" and high >= 110), ("TP2", symbol == "AAAA" and high >= 120)]:
            if reached:
                found[symbol, level] = min(found.get((symbol, level), (received, ts)), (received, ts))
    return sorted((*key, *when) for key, when in found.items())


def test_restarts_after_every_batch_neither_lose_nor_repeat_alerts(spark, tmp_path):
    rng = random.Random(5)
    rows = [delivered(m, low, low + rng.uniform(1, 12), symbol=rng.choice(["AAAA", "BBBB", "CCCC"]), day=rng.choice([0, 1, 5]))
            for m in range(0, 300, 5) for low in [rng.uniform(85, 115)]]
    rows.sort(key=lambda r: r[7])
    batches = [rows[i : i + 15] for i in range(0, 60, 15)]
    expected = first_touch(batches)
    assert len(expected) >= 5
    assert alerts(spark, tmp_path / "restarted", batches, restart=True) == expected
    assert alerts(spark, tmp_path / "at_once", batches, restart=False) == expected


def test_a_correction_changes_nothing_and_invalid_bars_raise_no_alert(spark, tmp_path):
    broken = (*delivered(0, 80, 130)[:3], None, 80.0, 100.0, 5.0, delivered(0, 80, 130)[7])
    touch, corrected = delivered(5, 89, 95), delivered(5, 93, 95, after=60)
    got = alerts(spark, tmp_path, [[broken], [touch], [corrected, touch]], restart=True)
    assert got == [("AAAA", "SL", touch[7], touch[1])]
