"""Small hand-computed cases for the operators, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equiscan.operators import bars as B
from equiscan.operators import breadth as BR
from equiscan.operators import indicators as I
from equiscan.operators import planning as P
from equiscan.operators import scoring as S
from equiscan.operators import symbols as SY
from equiscan.operators import trades as T
from equiscan.operators import tuning as TU

UTC = dt.timezone.utc
DAILY = "symbol string, date date, open double, high double, low double, close double, volume double"
BARS = ("symbol string, ts timestamp, open double, high double, low double, close double, volume double, "
        "received_at timestamp")


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.fixture
def three_days(spark):
    rows = [
        ("X", d("2024-01-01"), 100.0, 110.0, 95.0, 105.0, 1000.0),
        ("X", d("2024-01-02"), 106.0, 112.0, 104.0, 111.0, 1000.0),
        ("X", d("2024-01-03"), 100.0, 102.0, 96.0, 99.0, 2500.0),
    ]
    return spark.createDataFrame(rows, DAILY)


@pytest.fixture
def default_config(spark):
    w = spark.createDataFrame([(d("2024-01-01"), 0.3, 0.3, 0.2, 0.2, "initial", None)],
                              "effective_from date, w_rsi double, w_atr double, w_beta double, w_der double, "
                              "note string, created_at timestamp")
    b = spark.createDataFrame([(d("2024-01-01"), 30.0, 70.0, 1.5, 10.0, 0.6, 1.4, 0.3, 1.5, None, None)],
                              "effective_from date, rsi_low double, rsi_high double, atrp_low double, "
                              "atrp_high double, beta_low double, beta_high double, der_low double, "
                              "der_high double, note string, created_at timestamp")
    return w, b


def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, symbol string, fetched_at timestamp, payload string")


def approx(x):
    return pytest.approx(x, abs=1e-6)


def test_indicators_worked_case(three_days):
    r = I.enriched_bars(three_days).orderBy("date").collect()
    assert [x.tr for x in r] == [15.0, 8.0, 15.0]
    assert [x.atr_14 for x in r] == [15.0, 11.5, approx(12.666667)]
    assert [x.sma_20 for x in r] == [105.0, 108.0, 105.0]
    assert r[0].bb_up is None and r[0].bb_dn is None
    assert (r[1].bb_up, r[1].bb_dn) == (approx(116.485281), approx(99.514719))
    assert (r[2].bb_up, r[2].bb_dn) == (approx(117.0), approx(93.0))
    assert [x.rsi_14 for x in r] == [100.0, 100.0, approx(33.333333)]


def test_flat_series_rsi_is_100_and_not_above_average(spark):
    rows = [("F", d("2024-01-01") + dt.timedelta(days=i), 0.1, 0.1, 0.1, 0.1, 10.0) for i in range(25)]
    r = I.moving_averages(spark.createDataFrame(rows, DAILY)).collect()
    assert not any(x.above_20 or x.above_50 for x in r)
    assert all(x.rsi_14 == 100.0 for x in I.rsi(spark.createDataFrame(rows, DAILY)).collect())


def test_risk_and_reward_worked_case(spark, three_days, default_config):
    w, b = default_config
    sc = S.scored_bars(three_days, no_docs(spark), w, b).where(F.col("date") == d("2024-01-03")).first()
    assert (sc.rsi_norm, sc.atrp_norm, sc.beta_norm, sc.der_norm) == (
        approx(0.083333), approx(1.0), approx(0.5), approx(0.583333))
    assert sc.score == approx(0.541667) and sc.bucket == "MED"
    assert (sc.mom_norm, sc.trend_norm, sc.bb_norm, sc.vol_norm, sc.sector_norm) == (
        0.0, approx(0.333333), approx(0.25), approx(1.0), 0.5)
    assert sc.reward_score == approx(0.358333)
    compat = S.scored_bars(three_days, no_docs(spark), w, b, compat=True).where(F.col("date") == d("2024-01-03")).first()
    assert compat.reward_score == approx(0.208333)


def test_bucket_edges(spark):
    df = spark.createDataFrame([(0.30,), (0.1 + 0.2,), (0.6,), (0.2999999999,)], "score double")
    got = [r.b for r in df.select(S.risk_bucket(F.col("score")).alias("b")).collect()]
    assert got == ["MED", "MED", "HIGH", "MED"]


def test_breadth_worked_case(three_days):
    r = {x.date: x for x in BR.market_breadth(three_days).collect()}[d("2024-01-03")]
    assert (r.adv, r.dec, r.no_change, r.adv_dec_ratio) == (0, 1, 0, 0.0)
    assert (r.pct_above_ma20, r.pct_above_ma50) == (0.0, 0.0)
    c = {x.date: x for x in BR.market_breadth(three_days, compat=True).collect()}[d("2024-01-03")]
    assert (c.adv, c.dec, c.no_change, c.adv_dec_ratio) == (0, 0, 0, None)


def test_plan_levels_and_sizes(spark):
    cands = spark.createDataFrame(
        [("A", 1000.0, 20.0, 0.45), ("B", 1000.0, 100.0, 0.60), ("C", 1000.0, 0.0, 0.10), ("D", None, 5.0, 0.1)],
        "symbol string, ref_close double, atr_14 double, risk_score double")
    r = {x.symbol: x for x in P.plan_levels(cands).collect()}
    assert set(r) == {"A", "B"}
    a, b = r["A"], r["B"]
    assert (a.entry_min, a.entry_max, a.stop_loss, a.target_1, a.target_2, a.position_sz) == (
        990.0, 1010.0, 970.0, 1030.0, 1060.0, 12500)
    assert (b.entry_min, b.entry_max, b.stop_loss, b.target_1, b.target_2, b.position_sz) == (
        980.0, 1020.0, 850.0, 1150.0, 1300.0, 1154)


PLAN = ("symbol string, week_start date, thesis string, entry_min double, entry_max double, stop_loss double, "
        "target_1 double, target_2 double, position_sz bigint, notes string")


@pytest.mark.parametrize("low,high,status,r", [
    (960.0, 1065.0, "TP2", 3.0), (1020.0, 1035.0, "TP1", 1.5), (960.0, 1000.0, "SL", -1.5),
    (995.0, 1005.0, "ENTRY", 0.0), (1015.0, 1025.0, "WATCH", 0.0),
])
def test_status_and_untraded_outcome(spark, low, high, status, r):
    monday = d("2024-01-08")
    plan = spark.createDataFrame([("A", monday, "t", 990.0, 1010.0, 970.0, 1030.0, 1060.0, 12500, "n")], PLAN)
    bars = spark.createDataFrame([("A", monday, 1000.0, high, low, 1000.0, 10.0)], DAILY)
    st = P.daily_plan_status(bars, plan).first()
    assert st.status == status
    trades = spark.createDataFrame([], "id bigint, symbol string, ts_open timestamp, ts_close timestamp, "
                                       "entry_price double, exit_price double, qty int")
    out = T.trade_outcomes(plan, trades, bars).collect()
    assert len(out) == 1 and out[0].id is None
    assert out[0].fill_price == 1000.0 and out[0].risk_per_share == 20.0
    assert out[0].r_multiple == approx(r)


def test_trade_outcomes_one_row_per_trade(spark):
    monday = d("2024-01-08")
    plan = spark.createDataFrame([("A", monday, "t", 990.0, 1010.0, 970.0, 1030.0, 1060.0, 12500, "n")], PLAN)
    bars = spark.createDataFrame([("A", monday, 1000.0, 1010.0, 990.0, 1000.0, 10.0)], DAILY)
    trades = spark.createDataFrame([
        (1, "A", ts("2024-01-08 03:00:00"), ts("2024-01-09 03:00:00"), 1000.0, 1040.0, 100),
        (1, "A", ts("2024-01-08 03:00:00"), ts("2024-01-09 03:00:00"), 1000.0, 1040.0, 100),  # exported twice
        (2, "A", ts("2024-01-09 03:00:00"), None, 1000.0, None, 100),
        (3, "A", ts("2024-01-13 03:00:00"), None, 1000.0, None, 100),  # Saturday: outside the week
        (4, "B", ts("2024-01-09 03:00:00"), None, 1000.0, None, 100),  # unplanned symbol
    ], "id bigint, symbol string, ts_open timestamp, ts_close timestamp, entry_price double, exit_price double, qty int")
    out = {x.id: x for x in T.trade_outcomes(plan, trades, bars).collect()}
    assert set(out) == {1, 2}
    assert out[1].r_multiple == approx(2.0)
    assert out[2].r_multiple == approx(0.0)


def test_retune_weights_from_correlations(spark):
    df = spark.createDataFrame([(0.8, -0.2, 0.0, 0.0), (-0.5, -0.1, 0.0, 0.0)], "a double, b double, c double, e double")
    ws = TU.weights_from_correlations([F.col("a"), F.col("b"), F.col("c"), F.col("e")])
    got = [tuple(round(v, 6) for v in r) for r in df.select(*ws).collect()]
    assert got == [(0.625, 0.125, 0.125, 0.125), (0.25, 0.25, 0.25, 0.25)]


def test_retune_fallback_notes(spark):
    plans = spark.createDataFrame([("A", d("2024-01-08")), ("A", d("2024-01-15"))], "symbol string, week_start date")
    outcomes = spark.createDataFrame(
        [("A", d("2024-01-15"), i, 1.0) for i in range(4)], "symbol string, week_start date, id bigint, r_multiple double")
    risk = spark.createDataFrame([("A", d("2024-01-15"), 0.1, 0.2, 0.5, 0.3)],
                                 "symbol string, week_start date, rsi_norm double, atrp_norm double, "
                                 "beta_norm double, der_norm double")
    r = {x.effective_from: x for x in TU.retune_weights(plans, outcomes, risk).collect()}
    assert r[d("2024-01-22")].note == "no data"
    assert r[d("2024-01-29")].note == "few samples"
    assert (r[d("2024-01-29")].w_rsi, r[d("2024-01-29")].w_der) == (0.3, 0.2)


LISTING = "entry_id bigint, fetched_at timestamp, raw string"


def test_tickers_and_sector_precedence(spark):
    now = ts("2024-03-04 01:00:00")
    snap = spark.createDataFrame([
        (1, now, '{"Code": "AAAA.JK", "Name": "A", "Type": "Common Stock", "Sector": "Mining"}'),
        (2, now, '{"code": "A.JK.JK", "name": "", "type": "preferred stock", "sector": ""}'),
        (3, now, '{"Code": ".JK", "Name": "Dot", "Type": "Common Stock"}'),
        (4, now, '{"Code": "BBBB.US", "Name": "B", "Type": "common stock", "Sector": "Energy"}'),
        (5, now, '{"Code": "WWWW-W.JK", "Name": "W", "Type": "Warrant"}'),
        (6, now, 'not json'),
        (7, ts("2024-02-26 01:00:00"), '{"Code": "OLD", "Name": "O", "Type": "Common Stock"}'),
    ], LISTING)
    norm = {r.symbol: r for r in SY.normalize_symbols(snap).collect()}
    assert set(norm) == {"AAAA", "A.JK", ".JK", "BBBB.US"}
    assert norm["A.JK"].name is None and norm["A.JK"].sector is None
    split = {r.entry_id: (r.symbol, r.exchange) for r in SY.split_tickers(snap).collect()}
    assert split == {1: ("AAAA", "JK"), 2: ("A", "JK"), 3: (".JK", "JK"), 4: ("BBBB", "US")}

    master = spark.createDataFrame([("AAAA", "old", "Energy", None, None)],
                                   "symbol string, name string, sector string, last_synced_at timestamp, "
                                   "last_fundamentals_at timestamp")
    synced = {r.symbol: r.sector for r in SY.sync_symbol_master(master, SY.normalize_symbols(snap)).collect()}
    seeded = {r.symbol: r for r in SY.seed_symbol_master(master, SY.split_tickers(snap), now).collect()}
    assert synced["AAAA"] == "Mining"
    assert seeded["AAAA"].sector == "Energy" and seeded["AAAA"].name == "A"
    assert seeded["AAAA"].last_synced_at is not None
    docs = spark.createDataFrame([(1, "AAAA", now, '{"General": {"Sector": "Mining"}}'),
                                  (2, "ZZZZ", now, '{"General": {"Sector": "Banks"}}')],
                                 "doc_id bigint, symbol string, fetched_at timestamp, payload string")
    enriched = {r.symbol: r for r in SY.enrich_sectors(master, docs, now).collect()}
    assert set(enriched) == {"AAAA"} and enriched["AAAA"].sector == "Mining"
    null_docs = spark.createDataFrame([(1, "AAAA", now, '{"General": {"Sector": null}}')],
                                      "doc_id bigint, symbol string, fetched_at timestamp, payload string")
    assert SY.enrich_sectors(master, null_docs, now).first().sector == "Energy"


def test_rollup_odd_rows(spark):
    rows = [
        ("S", ts("2024-01-08 02:00:00"), 100.0, 105.0, 99.0, 104.0, 10.0, ts("2024-01-08 02:06:00")),
        ("S", ts("2024-01-08 02:00:00"), 100.0, 105.0, 99.0, 104.0, 10.0, ts("2024-01-08 02:06:00")),  # repeat
        ("S", ts("2024-01-08 02:05:00"), 104.0, 106.0, None, 103.0, None, ts("2024-01-08 02:11:00")),  # null low
        ("S", ts("2024-01-08 02:05:00"), 104.0, 109.0, 101.0, 108.0, 5.0, ts("2024-01-08 02:10:00")),  # older
        ("S", ts("2024-01-08 08:45:00"), 103.0, 103.0, 97.0, 98.0, 7.0, ts("2024-01-08 08:50:00")),
        ("S", ts("2024-01-08 18:00:00"), 90.0, 91.0, 89.0, 90.0, 1.0, ts("2024-01-08 18:01:00")),  # next local day
        ("S", None, 1.0, 1.0, 1.0, 1.0, 1.0, ts("2024-01-08 09:00:00")),  # unusable
        ("S", ts("2024-01-08 03:00:00"), 0.0, 0.0, 0.0, 0.0, 0.0, ts("2024-01-08 03:05:00")),  # all zero
    ]
    bars = spark.createDataFrame(rows, BARS)
    q = {r.reason for r in B.quarantined_intraday_bars(bars).collect()}
    assert q == {"no_ts", "bad_price"}
    days = {r.date: r for r in B.build_daily_bars(bars).collect()}
    assert set(days) == {d("2024-01-08"), d("2024-01-09")}
    m = days[d("2024-01-08")]
    assert (m.open, m.high, m.low, m.close, m.volume) == (100.0, 106.0, 97.0, 98.0, 17.0)
    shuffled = spark.createDataFrame(list(reversed(rows)), BARS).repartition(5)
    assert sorted(B.build_daily_bars(shuffled).collect()) == sorted(B.build_daily_bars(bars).collect())


def test_merge_replaces_and_is_idempotent(spark):
    hist = spark.createDataFrame([("S", d("2024-01-08"), 1.0, 1.0, 1.0, 1.0, 1.0),
                                  ("S", d("2024-01-05"), 2.0, 2.0, 2.0, 2.0, None)], DAILY)
    built = spark.createDataFrame([("S", d("2024-01-08"), 5.0, 6.0, None, 5.5, 0.0)], DAILY)
    once = B.merge_daily_bars(hist, built)
    twice = B.merge_daily_bars(once, built)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.date: r for r in once.collect()}
    assert got[d("2024-01-08")].low is None and got[d("2024-01-08")].close == 5.5
    assert got[d("2024-01-05")].close == 2.0


def test_digest_text(spark):
    plan = spark.createDataFrame(
        [("B", d("2024-01-08"), 0.45, 0.5, None, 2, 1000.0, 20.0, 990.0, 1010.0, 970.0, 1030.0, 1060.0, 12500),
         ("A", d("2024-01-08"), 0.45, 0.6, 1.3333333, 1, 1000.0, 20.0, 990.005, 1010.0, 970.0, 1030.0, 1060.0, 7)],
        "symbol string, week_start date, risk_score double, reward_score double, rr_ratio double, rr_rank int, "
        "ref_close double, atr_14 double, entry_min double, entry_max double, stop_loss double, target_1 double, "
        "target_2 double, position_sz bigint")
    r = P.plan_digest(plan).first()
    assert r.n_lines == 2
    assert r.digest == ("A\tR:0.45\tW:0.60\tRR:1.33\tEntry:990.01–1010.00\tSL:970.00\tTP1:1030.00\tTP2:1060.00\tSz:7\n"
                        "B\tR:0.45\tW:0.50\tRR:0.00\tEntry:990.00–1010.00\tSL:970.00\tTP1:1030.00\tTP2:1060.00\tSz:12500")
    report = spark.createDataFrame([("A", d("2024-01-08"), "SL", None, 1235.0, 2), ("B", d("2024-01-08"), "ENTRY", -1.005, 1235.5, 1)],
                                   "symbol string, date date, status string, pct_day double, close double, pos int")
    e = P.eod_digest(report).first()
    assert e.digest == "B\tENTRY\tΔ-1.01%\tC:1235.5\nA\tSL\tΔ0.00%\tC:1235"


def test_symbol_churn(spark):
    f1, f2 = ts("2024-03-04 01:00:00"), ts("2024-03-11 01:00:00")
    snap = spark.createDataFrame([
        (1, f1, '{"Code": "AAAA.JK", "Name": "A", "Type": "Common Stock", "Sector": "Energy"}'),
        (2, f1, '{"Code": "BBBB.JK", "Name": "B", "Type": "Common Stock", "Sector": "Banks"}'),
        (3, f1, '{"Code": "CCCC.JK", "Name": "C", "Type": "Common Stock"}'),
        (4, f2, '{"Code": "AAAA.JK", "Name": "A", "Type": "Common Stock", "Sector": "Mining"}'),
        (5, f2, '{"Code": "CCCC.JK", "Name": "C", "Type": "Common Stock"}'),
        (6, f2, '{"code": "DDDD", "name": "D", "type": "common stock", "sector": "Retail"}'),
        (7, f2, '{"code": "DDDD", "name": "D", "type": "common stock", "sector": "Retail"}'),  # repeated entry
    ], LISTING)
    got = {(r.symbol, r.change, r.old_sector, r.new_sector) for r in SY.symbol_churn(snap).collect()}
    assert got == {("AAAA", "sector_changed", "Energy", "Mining"), ("BBBB", "vanished", "Banks", None),
                   ("DDDD", "appeared", None, "Retail")}
