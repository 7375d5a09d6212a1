"""The jobs' results restated as plain SQL (DuckDB dialect) over the input tables.

These statements follow the jobs' definitions directly, with no Spark in
between; the test suite runs them with DuckDB on small tables and compares.
Each constant is named for what it computes.  Tables are referenced by their
names (intraday_bars, daily_history, ...).
"""

# Intraday rows with the first rule they fail (NULL reason = valid) and their local day.
_CHECKED_BARS = """
checked AS (
  SELECT *, (ts AT TIME ZONE 'Asia/Jakarta')::DATE AS date,
    CASE
      WHEN ts IS NULL THEN 'no_ts'
      WHEN open IS NULL OR open <= 0 OR high IS NULL OR high <= 0 OR close IS NULL OR close <= 0
           OR (low IS NOT NULL AND low <= 0) THEN 'bad_price'
      WHEN (low IS NOT NULL AND (low > high OR low > least(open, close))) OR high < greatest(open, close)
           THEN 'inverted'
    END AS reason
  FROM intraday_bars
)"""

_LATEST_BARS = _CHECKED_BARS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, close DESC, high DESC,
                                 volume DESC NULLS LAST, open DESC, low DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY symbol, ts) AS n_deliveries
  FROM checked WHERE reason IS NULL
),
latest AS (SELECT * FROM ranked WHERE rn = 1)"""

_BUILT = _LATEST_BARS + """,
built AS (
  SELECT symbol, date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) AS close, sum(coalesce(volume, 0)) AS volume
  FROM latest GROUP BY symbol, date
)"""

# D: stored history with built days replacing rows of the same (symbol, date).
_DAILY = _BUILT + """,
d AS (
  SELECT symbol, date, open, high, low, close, volume FROM built
  UNION ALL
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT h.*, row_number() OVER (PARTITION BY symbol, date ORDER BY open DESC NULLS LAST) AS rn
    FROM daily_history h
    WHERE NOT EXISTS (SELECT 1 FROM built b WHERE b.symbol = h.symbol AND b.date = h.date)
  ) WHERE rn = 1
)"""

# Per-bar indicators over D.
_ENRICHED = _DAILY + """,
base AS (
  SELECT *, lag(close) OVER w AS prev_close, lag(date) OVER w IS NULL AS first_row
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
base2 AS (
  SELECT *,
    greatest(high - low, abs(high - coalesce(prev_close, open)), abs(low - coalesce(prev_close, open))) AS tr,
    CASE WHEN first_row THEN 0.0 ELSE close - prev_close END AS change
  FROM base
),
e AS (
  SELECT *,
    avg(tr) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr_14,
    avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
    avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
    stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd_20,
    avg(CASE WHEN change IS NULL THEN NULL WHEN change > 0 THEN change ELSE 0.0 END)
      OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ag,
    avg(CASE WHEN change IS NULL THEN NULL WHEN change < 0 THEN -change ELSE 0.0 END)
      OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS al,
    lag(close, 5) OVER w AS close_5ago,
    avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS vol20
  FROM base2 WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
ind AS (
  SELECT *,
    sma_20 AS bb_mid, sma_20 + 2 * sd_20 AS bb_up, sma_20 - 2 * sd_20 AS bb_dn,
    CASE WHEN al = 0 THEN 100.0 WHEN al IS NULL OR (1 + ag / al) = 0 THEN NULL ELSE 100 - 100 / (1 + ag / al) END AS rsi_14,
    CASE WHEN close IS NULL OR close = 0 THEN NULL ELSE 100 * atr_14 / close END AS atr_pct,
    CASE WHEN close_5ago IS NULL OR close_5ago = 0 THEN NULL ELSE close / close_5ago - 1 END AS ret_5,
    CASE WHEN vol20 IS NULL OR vol20 = 0 THEN NULL ELSE volume / vol20 END AS vol_ratio,
    coalesce((close - sma_20) > abs(sma_20) * 1e-9, false) AS above_20,
    coalesce((close - sma_50) > abs(sma_50) * 1e-9, false) AS above_50
  FROM e
)"""

VALIDATE_INTRADAY_BARS_SQL = "WITH" + _CHECKED_BARS + """
SELECT symbol, ts, open, high, low, close, volume, received_at, reason FROM checked WHERE reason IS NOT NULL"""

DEDUPE_INTRADAY_BARS_SQL = "WITH" + _LATEST_BARS + """
SELECT symbol, ts, open, high, low, close, volume, received_at, n_deliveries FROM latest"""

BUILD_DAILY_BARS_SQL = "WITH" + _BUILT + "\nSELECT * FROM built"

MERGE_DAILY_BARS_SQL = "WITH" + _DAILY + "\nSELECT * FROM d"

DAY_CHANGE_SQL = "WITH" + _DAILY + """
SELECT symbol, date, open, close,
  CASE WHEN open IS NULL OR open = 0 OR close IS NULL THEN NULL
       ELSE round((100 * (close - open) / open)::DECIMAL(38, 12), 2)::DOUBLE END AS pct_day
FROM d"""

COMPUTE_INDICATORS_SQL = "WITH" + _ENRICHED + """
SELECT symbol, date, rsi_14, atr_14, sma_20, sma_50, NULL::DOUBLE AS ema_12, NULL::DOUBLE AS ema_26,
  NULL::DOUBLE AS macd, NULL::DOUBLE AS macd_sig, bb_mid, bb_up, bb_dn, NULL::DOUBLE AS beta_1y
FROM ind"""

TRUE_RANGE_SQL = "WITH" + _ENRICHED + "\nSELECT symbol, date, prev_close, tr FROM ind"
ATR_14_SQL = "WITH" + _ENRICHED + "\nSELECT symbol, date, atr_14, atr_pct FROM ind"
MOVING_AVERAGES_SQL = "WITH" + _ENRICHED + "\nSELECT symbol, date, sma_20, sma_50, above_20, above_50 FROM ind"
BOLLINGER_BANDS_SQL = "WITH" + _ENRICHED + "\nSELECT symbol, date, bb_mid, bb_up, bb_dn FROM ind"
RSI_14_SQL = "WITH" + _ENRICHED + "\nSELECT symbol, date, rsi_14 FROM ind"
MOMENTUM_5_SQL = "WITH" + _ENRICHED + "\nSELECT symbol, date, close_5ago, ret_5 FROM ind"
TRAILING_VOLUME_20_SQL = "WITH" + _ENRICHED + "\nSELECT symbol, date, vol20, vol_ratio FROM ind"

_BREADTH = """
SELECT date,
  count(*) FILTER (WHERE round(close, 9) > round(prev_close, 9))::BIGINT AS adv,
  count(*) FILTER (WHERE round(close, 9) < round(prev_close, 9))::BIGINT AS dec,
  count(*) FILTER (WHERE round(close, 9) = round(prev_close, 9))::BIGINT AS no_change,
  avg(above_20::INT::DOUBLE) AS pct_above_ma20,
  avg(above_50::INT::DOUBLE) AS pct_above_ma50
FROM ind GROUP BY date"""

MARKET_BREADTH_SQL = "WITH" + _ENRICHED + ", br AS (" + _BREADTH + """)
SELECT date, adv, dec, no_change, CASE WHEN dec = 0 THEN NULL ELSE adv / dec END AS adv_dec_ratio,
  pct_above_ma20, pct_above_ma50 FROM br"""

ADVANCE_DECLINE_SQL = "WITH" + _ENRICHED + ", br AS (" + _BREADTH + """)
SELECT date, adv, dec, no_change, CASE WHEN dec = 0 THEN NULL ELSE adv / dec END AS adv_dec_ratio FROM br"""

MARKET_BREADTH_COMPAT_SQL = "WITH" + _ENRICHED + ", br AS (" + _BREADTH + """)
SELECT date, 0::BIGINT AS adv, 0::BIGINT AS dec, 0::BIGINT AS no_change, NULL::DOUBLE AS adv_dec_ratio,
  pct_above_ma20, pct_above_ma50 FROM br"""

_SECTOR_DAYS = """,
sd AS (
  SELECT ind.*, date_trunc('week', date)::DATE AS week_start, coalesce(m.sector, 'UNKNOWN') AS sector
  FROM ind LEFT JOIN (SELECT symbol, max(sector) AS sector FROM symbol_master GROUP BY symbol) m USING (symbol)
  WHERE isodow(date) <= 5
)"""

SECTOR_ROTATION_SQL = "WITH" + _ENRICHED + _SECTOR_DAYS + """
SELECT week_start, sector, avg(above_20::INT::DOUBLE) AS pct_above_ma20, avg(above_50::INT::DOUBLE) AS pct_above_ma50,
  quantile_cont(ret_5, 0.5) AS momentum_1w, NULL::DOUBLE AS momentum_4w
FROM sd GROUP BY week_start, sector"""

SECTOR_ROTATION_COMPAT_SQL = "WITH" + _ENRICHED + _SECTOR_DAYS + """
SELECT week_start, sector, avg(above_20::INT::DOUBLE) AS pct_above_ma20, avg(above_50::INT::DOUBLE) AS pct_above_ma50,
  NULL::DOUBLE AS momentum_1w, NULL::DOUBLE AS momentum_4w
FROM sd GROUP BY week_start, sector"""

SYMBOL_COVERAGE_SQL = "WITH" + _DAILY + """
SELECT d.symbol, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_rows,
  count(DISTINCT date)::BIGINT AS n_days,
  coalesce(any_value(li.n), 0)::BIGINT AS n_intraday
FROM d LEFT JOIN (SELECT symbol, count(*) AS n FROM latest GROUP BY symbol) li USING (symbol)
GROUP BY d.symbol"""

WEEK_EXTREMES_SQL = "WITH" + _DAILY + """,
p AS (SELECT DISTINCT symbol, week_start FROM plan_history)
SELECT p.symbol, p.week_start, min(d.low) AS min_low, max(d.high) AS max_high, count(d.date)::BIGINT AS n_days
FROM p LEFT JOIN d ON d.symbol = p.symbol AND d.date BETWEEN p.week_start AND p.week_start + 4
GROUP BY p.symbol, p.week_start"""

DEDUPE_TRADE_LOG_SQL = """
SELECT id, any_value(symbol) AS symbol, any_value(ts_open) AS ts_open, any_value(ts_close) AS ts_close,
  any_value(entry_price) AS entry_price, any_value(exit_price) AS exit_price, any_value(qty) AS qty,
  count(*)::BIGINT AS n_copies
FROM trade_log GROUP BY id"""

VALIDATE_TRADE_LOG_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN ts_open IS NULL THEN 'no_open'
    WHEN ts_close < ts_open THEN 'closed_before_open'
    WHEN qty IS NULL OR qty <= 0 THEN 'bad_qty'
    WHEN entry_price IS NULL OR entry_price <= 0 OR (exit_price IS NOT NULL AND exit_price <= 0) THEN 'bad_price'
    WHEN isodow((ts_open AT TIME ZONE 'Asia/Jakarta')::DATE) >= 6 THEN 'weekend'
  END AS reason FROM trade_log
) WHERE reason IS NOT NULL"""

# Newest document per symbol and its parsed fields.
_FUNDAMENTALS = """
docs AS (
  SELECT *,
    CASE WHEN json_valid(payload) AND json_type(json_extract(payload, '$.General.Sector')) = 'VARCHAR'
         THEN nullif(json_extract_string(payload, '$.General.Sector'), '') END AS sector,
    CASE WHEN NOT json_valid(payload) THEN NULL
         WHEN json_type(json_extract(payload, '$.Highlights.DebtEquity')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           THEN json_extract_string(payload, '$.Highlights.DebtEquity')::DOUBLE
         WHEN json_type(json_extract(payload, '$.Highlights.DebtEquity')) = 'VARCHAR'
              AND regexp_full_match(json_extract_string(payload, '$.Highlights.DebtEquity'),
                                    '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
           THEN json_extract_string(payload, '$.Highlights.DebtEquity')::DOUBLE
    END AS debt_equity
  FROM fundamental_docs
)"""

PARSE_FUNDAMENTALS_SQL = "WITH" + _FUNDAMENTALS + """
SELECT symbol, fetched_at, sector, debt_equity, coalesce(debt_equity, 1.0) AS der_used FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM docs
) WHERE rn = 1"""

# Per-bar risk and reward under the settings in force and the debt/equity known that day.
_SCORED = _ENRICHED + "," + _FUNDAMENTALS + """,
cfg_days AS (SELECT DISTINCT date FROM d),
cfg AS (
  SELECT c.date,
    (SELECT max(effective_from) FROM risk_weights w WHERE w.effective_from <= c.date) AS weights_from,
    (SELECT max(effective_from) FROM norm_bounds b WHERE b.effective_from <= c.date) AS bounds_from
  FROM cfg_days c
),
de_days AS (
  SELECT symbol, (fetched_at AT TIME ZONE 'Asia/Jakarta')::DATE AS from_date,
         first(debt_equity ORDER BY fetched_at DESC, doc_id DESC) AS debt_equity
  FROM docs GROUP BY 1, 2
),
s0 AS (
  SELECT ind.*, w.w_rsi, w.w_atr, w.w_beta, w.w_der, b.* EXCLUDE (effective_from, note, created_at),
    cfg.weights_from IS NOT NULL AND cfg.bounds_from IS NOT NULL AS has_config,
    coalesce((SELECT x.debt_equity FROM de_days x WHERE x.symbol = ind.symbol AND x.from_date <= ind.date
              ORDER BY x.from_date DESC LIMIT 1), 1.0) AS de
  FROM ind JOIN cfg USING (date)
  LEFT JOIN risk_weights w ON w.effective_from = cfg.weights_from
  LEFT JOIN norm_bounds b ON b.effective_from = cfg.bounds_from
),
s1 AS (
  SELECT *,
    least(greatest(coalesce(CASE WHEN rsi_high - rsi_low = 0 THEN NULL ELSE (rsi_14 - rsi_low) / (rsi_high - rsi_low) END, 0), 0), 1) AS rsi_norm,
    least(greatest(coalesce(CASE WHEN atrp_high - atrp_low = 0 THEN NULL ELSE (atr_pct - atrp_low) / (atrp_high - atrp_low) END, 0), 0), 1) AS atrp_norm,
    least(greatest(coalesce(CASE WHEN beta_high - beta_low = 0 THEN NULL ELSE (1.0 - beta_low) / (beta_high - beta_low) END, 0), 0), 1) AS beta_norm,
    least(greatest(coalesce(CASE WHEN der_high - der_low = 0 THEN NULL ELSE (de - der_low) / (der_high - der_low) END, 0), 0), 1) AS der_norm,
    least(greatest(coalesce(CASE WHEN atr_14 = 0 THEN NULL ELSE ((close - close_5ago) / atr_14 + 5) / 10 END, 0), 0), 1) AS mom_norm,
    least(greatest(coalesce(CASE WHEN sma_50 = 0 THEN NULL ELSE ((sma_20 - sma_50) / sma_50 + 0.1) / 0.3 END, 0), 0), 1) AS trend_norm,
    least(greatest(coalesce(CASE WHEN bb_up - bb_dn = 0 THEN NULL ELSE (close - bb_dn) / (bb_up - bb_dn) END, 0), 0), 1) AS bb_norm,
    least(greatest(coalesce(CASE WHEN vol20 = 0 THEN NULL ELSE (volume / vol20 - 1) / 1.5 END, 0), 0), 1) AS vol_norm,
    0.5 AS sector_norm,
    date_trunc('week', date)::DATE AS week_start
  FROM s0
),
scored AS (
  SELECT *,
    w_rsi * rsi_norm + w_atr * atrp_norm + w_beta * beta_norm + w_der * der_norm AS score,
    0.25 * mom_norm + 0.25 * trend_norm + 0.20 * bb_norm + 0.15 * sector_norm + 0.15 * vol_norm AS reward_score
  FROM s1
),
weekly AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, week_start ORDER BY date DESC) AS wrn FROM scored
  ) WHERE wrn = 1
)"""

_BUCKET = "CASE WHEN round(score, 9) < 0.30 THEN 'LOW' WHEN round(score, 9) < 0.60 THEN 'MED' ELSE 'HIGH' END"

RISK_FACTORS_SQL = "WITH" + _SCORED + f"""
SELECT symbol, date, week_start, rsi_norm, atrp_norm, beta_norm, der_norm, score, {_BUCKET} AS bucket
FROM scored WHERE has_config"""

WEEKLY_RISK_SQL = "WITH" + _SCORED + f"""
SELECT symbol, week_start, rsi_norm, atrp_norm, beta_norm, der_norm, score, {_BUCKET} AS bucket
FROM weekly WHERE has_config"""

REWARD_FACTORS_SQL = "WITH" + _SCORED + """
SELECT symbol, date, mom_norm, trend_norm, bb_norm, vol_norm, sector_norm, reward_score FROM scored"""

WEEKLY_REWARD_SQL = "WITH" + _SCORED + """
SELECT symbol, week_start, mom_norm, trend_norm, bb_norm, vol_norm, sector_norm, reward_score FROM weekly"""

_RANKED = """
SELECT symbol, week_start, score AS risk_score, reward_score,
  CASE WHEN score > 0 THEN reward_score / score END AS rr_ratio,
  row_number() OVER (PARTITION BY week_start ORDER BY reward_score DESC, score ASC, symbol ASC)::INT AS rr_rank"""

RISK_REWARD_SQL = "WITH" + _SCORED + _RANKED + "\nFROM weekly WHERE has_config"

TOP_PICKS_SQL = "WITH" + _SCORED + ", rr AS (" + _RANKED + " FROM weekly WHERE has_config)\nSELECT * FROM rr WHERE rr_rank <= 5"

WEEKLY_PLAN_SQL = "WITH" + _SCORED + ", rr AS (" + _RANKED + """
  , close AS ref_close, atr_14 FROM scored WHERE has_config AND (week_start, date) IN
    (SELECT week_start, min(date) FROM scored WHERE isodow(date) <= 5 GROUP BY week_start)),
lv AS (
  SELECT *, greatest(0.98 * ref_close, ref_close - 0.5 * atr_14) AS entry_min,
    least(1.02 * ref_close, ref_close + 0.5 * atr_14) AS entry_max,
    ref_close - 1.5 * atr_14 AS stop_loss, ref_close + 1.5 * atr_14 AS target_1, ref_close + 3 * atr_14 AS target_2
  FROM rr WHERE rr_rank <= 5 AND ref_close IS NOT NULL AND ref_close <> 0 AND atr_14 IS NOT NULL AND atr_14 <> 0
)
SELECT symbol, week_start, risk_score, reward_score, rr_ratio, rr_rank, ref_close, atr_14, entry_min, entry_max,
  stop_loss, target_1, target_2,
  floor(0.005 * 1e8 / greatest(0.01, entry_min - stop_loss)
        * CASE WHEN risk_score < 0.30 THEN 1.0 WHEN risk_score < 0.60 THEN 0.5 ELSE 0.3 END + 0.5)::BIGINT AS position_sz
FROM lv"""

ACTIVE_CONFIG_SQL = "WITH" + _DAILY + """,
days AS (SELECT DISTINCT date FROM d),
c AS (
  SELECT date,
    (SELECT max(effective_from) FROM risk_weights w WHERE w.effective_from <= days.date) AS weights_from,
    (SELECT max(effective_from) FROM norm_bounds b WHERE b.effective_from <= days.date) AS bounds_from
  FROM days
)
SELECT c.date, c.weights_from, w.w_rsi, w.w_atr, w.w_beta, w.w_der, c.bounds_from,
  b.rsi_low, b.rsi_high, b.atrp_low, b.atrp_high, b.beta_low, b.beta_high, b.der_low, b.der_high
FROM c LEFT JOIN risk_weights w ON w.effective_from = c.weights_from
LEFT JOIN norm_bounds b ON b.effective_from = c.bounds_from"""

DAILY_PLAN_STATUS_SQL = "WITH" + _DAILY + """,
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, week_start ORDER BY entry_min) rn
                     FROM plan_history) WHERE rn = 1)
SELECT d.symbol, d.date, p.week_start, d.open, d.high, d.low, d.close,
  CASE WHEN d.high >= p.target_2 THEN 'TP2' WHEN d.high >= p.target_1 THEN 'TP1' WHEN d.low <= p.stop_loss THEN 'SL'
       WHEN d.low <= p.entry_max AND d.high >= p.entry_min THEN 'ENTRY' ELSE 'WATCH' END AS status,
  CASE WHEN d.open IS NULL OR d.open = 0 OR d.close IS NULL THEN NULL
       ELSE round((100 * (d.close - d.open) / d.open)::DECIMAL(38, 12), 2)::DOUBLE END AS pct_day
FROM d JOIN p ON p.symbol = d.symbol AND p.week_start = date_trunc('week', d.date)::DATE"""

_INDEX = """
idx_f AS (
  SELECT fetched_at, raw,
    try_cast(coalesce(
      CASE WHEN json_type(json_extract(raw, '$.date')) = 'VARCHAR' THEN json_extract_string(raw, '$.date') END,
      CASE WHEN json_type(json_extract(raw, '$.Date')) = 'VARCHAR' THEN json_extract_string(raw, '$.Date') END)
      AS DATE) AS date
  FROM index_feed WHERE json_valid(raw)
),
idx_v AS (
  SELECT fetched_at, date,
    CASE WHEN json_type(json_extract(raw, '$.open')) IN ('DOUBLE','UBIGINT','BIGINT','VARCHAR')
         THEN try_cast(json_extract_string(raw, '$.open') AS DOUBLE) END AS open,
    CASE WHEN json_type(json_extract(raw, '$.high')) IN ('DOUBLE','UBIGINT','BIGINT','VARCHAR')
         THEN try_cast(json_extract_string(raw, '$.high') AS DOUBLE) END AS high,
    CASE WHEN json_type(json_extract(raw, '$.low')) IN ('DOUBLE','UBIGINT','BIGINT','VARCHAR')
         THEN try_cast(json_extract_string(raw, '$.low') AS DOUBLE) END AS low,
    CASE WHEN json_type(json_extract(raw, '$.close')) IN ('DOUBLE','UBIGINT','BIGINT','VARCHAR')
         THEN try_cast(json_extract_string(raw, '$.close') AS DOUBLE) END AS close,
    CASE WHEN json_type(json_extract(raw, '$.volume')) IN ('DOUBLE','UBIGINT','BIGINT','VARCHAR')
         THEN try_cast(json_extract_string(raw, '$.volume') AS DOUBLE) END AS volume
  FROM idx_f WHERE date IS NOT NULL
),
idx AS (
SELECT '^CMPX' AS symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, close DESC NULLS LAST, high DESC NULLS LAST) rn FROM idx_v
) WHERE rn = 1
)"""

PARSE_INDEX_FEED_SQL = "WITH" + _INDEX + "\nSELECT * FROM idx"

# Listing entries with typed fields: title-case key if a non-empty string, else lower-case key.
def _field(title: str) -> str:
    lower = title.lower()
    return (f"coalesce(nullif(CASE WHEN json_type(json_extract(raw, '$.{title}')) = 'VARCHAR' "
            f"THEN json_extract_string(raw, '$.{title}') END, ''), "
            f"nullif(CASE WHEN json_type(json_extract(raw, '$.{lower}')) = 'VARCHAR' "
            f"THEN json_extract_string(raw, '$.{lower}') END, ''))")


_LISTING = f"""
listing AS (
  SELECT entry_id, fetched_at,
    CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN {_field('Code')} END AS code,
    CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN {_field('Name')} END AS name,
    CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN {_field('Type')} END AS type,
    CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN {_field('Sector')} END AS sector
  FROM listing_snapshots
),
stock AS (
  SELECT * FROM listing
  WHERE fetched_at = (SELECT max(fetched_at) FROM listing_snapshots) AND contains(lower(type), 'stock')
),
norm AS (
  SELECT symbol, name, sector, type FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY entry_id DESC) AS rn FROM (
      SELECT CASE WHEN regexp_replace(code, '^(.*?)\\.JK', '\\1') = '' THEN code
                  ELSE regexp_replace(code, '^(.*?)\\.JK', '\\1') END AS symbol,
             name, sector, type, entry_id
      FROM stock) WHERE symbol IS NOT NULL
  ) WHERE rn = 1
),
split AS (
  SELECT entry_id,
    CASE WHEN split_part(trim(code), '.', 1) <> '' THEN split_part(trim(code), '.', 1) ELSE trim(code) END AS symbol,
    CASE WHEN split_part(trim(code), '.', 2) <> '' THEN split_part(trim(code), '.', 2) ELSE 'JK' END AS exchange,
    name, sector
  FROM stock
)"""

PARSE_LISTING_SQL = "WITH" + _LISTING + "\nSELECT entry_id, fetched_at, code, name, type, sector FROM listing"
NORMALIZE_SYMBOLS_SQL = "WITH" + _LISTING + "\nSELECT * FROM norm"
SPLIT_TICKERS_SQL = "WITH" + _LISTING + "\nSELECT * FROM split"

SYNC_SYMBOL_MASTER_SQL = "WITH" + _LISTING + """
SELECT coalesce(m.symbol, i.symbol) AS symbol, coalesce(i.name, m.name) AS name, coalesce(i.sector, m.sector) AS sector,
  m.last_synced_at, m.last_fundamentals_at
FROM symbol_master m FULL OUTER JOIN norm i ON m.symbol = i.symbol"""

SEED_SYMBOL_MASTER_SQL = "WITH" + _LISTING + """,
inc AS (
  SELECT symbol, name, sector, true AS present FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY entry_id DESC) AS rn FROM split) WHERE rn = 1
)
SELECT coalesce(m.symbol, i.symbol) AS symbol, coalesce(i.name, m.name) AS name, coalesce(m.sector, i.sector) AS sector,
  CASE WHEN i.present THEN (SELECT max(fetched_at) FROM listing_snapshots) ELSE m.last_synced_at END AS last_synced_at,
  m.last_fundamentals_at
FROM symbol_master m FULL OUTER JOIN inc i ON m.symbol = i.symbol"""

_NEWEST_DOC = "WITH" + _FUNDAMENTALS + """,
newest_doc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM docs)
  WHERE rn = 1
)"""

LOAD_FUNDAMENTALS_SQL = _NEWEST_DOC + "\nSELECT symbol, doc_id, fetched_at, payload FROM newest_doc"

ENRICH_SECTORS_SQL = _NEWEST_DOC + """
SELECT m.symbol, m.name, coalesce(f.sector, m.sector) AS sector, m.last_synced_at,
  CASE WHEN f.symbol IS NOT NULL THEN (SELECT max(fetched_at) FROM fundamental_docs) ELSE m.last_fundamentals_at END
    AS last_fundamentals_at
FROM symbol_master m LEFT JOIN newest_doc f ON m.symbol = f.symbol"""

REGISTER_INDEX_SYMBOL_SQL = """
SELECT symbol, name, sector, last_synced_at, last_fundamentals_at FROM symbol_master
UNION ALL
SELECT '^CMPX', 'Market index', NULL, (SELECT max(last_synced_at) FROM symbol_master), NULL
WHERE NOT EXISTS (SELECT 1 FROM symbol_master WHERE symbol = '^CMPX')"""

INGEST_INDEX_BARS_SQL = "WITH" + _INDEX + """,
h AS (SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY open DESC NULLS LAST) AS rn FROM daily_history)
  WHERE rn = 1),
upd AS (
  SELECT * FROM idx
  WHERE date > (SELECT coalesce(max(date), DATE '2000-01-01') FROM daily_history WHERE symbol = '^CMPX')
)
SELECT * FROM upd
UNION ALL
SELECT h.* FROM h WHERE NOT EXISTS (SELECT 1 FROM upd WHERE upd.symbol = h.symbol AND upd.date = h.date)"""

TABLE_SUMMARY_SQL = """
SELECT 'intraday_bars' AS table_name, count(*)::BIGINT AS n_rows, count(DISTINCT symbol)::BIGINT AS n_symbols,
  max((ts AT TIME ZONE 'Asia/Jakarta')::DATE) AS newest FROM intraday_bars
UNION ALL SELECT 'trade_log', count(*), count(DISTINCT symbol), max((ts_open AT TIME ZONE 'Asia/Jakarta')::DATE) FROM trade_log
UNION ALL SELECT 'daily_history', count(*), count(DISTINCT symbol), max(date) FROM daily_history
UNION ALL SELECT 'plan_history', count(*), count(DISTINCT symbol), max(week_start) FROM plan_history
UNION ALL SELECT 'symbol_master', count(*), count(DISTINCT symbol), NULL::DATE FROM symbol_master
UNION ALL SELECT 'fundamental_docs', count(*), count(DISTINCT symbol), max((fetched_at AT TIME ZONE 'Asia/Jakarta')::DATE)
  FROM fundamental_docs
UNION ALL SELECT 'listing_snapshots', count(*), NULL::BIGINT, max((fetched_at AT TIME ZONE 'Asia/Jakarta')::DATE)
  FROM listing_snapshots"""


def _orphans(table: str) -> str:
    return (f"SELECT 'orphan_symbol', '{table}', symbol, count(*) FROM {table} WHERE symbol IS NOT NULL "
            f"AND symbol NOT IN (SELECT symbol FROM symbol_master WHERE symbol IS NOT NULL) GROUP BY symbol")


CONSTRAINT_AUDIT_SQL = """
SELECT 'duplicate_key' AS "check", 'trade_log' AS table_name, id::VARCHAR AS key, count(*)::BIGINT AS n
  FROM trade_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'intraday_bars', symbol || '|' || strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), count(*)
  FROM intraday_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL GROUP BY symbol, ts HAVING count(*) > 1
UNION ALL SELECT 'null_key', 'intraday_bars', 'ts', count(*) FROM intraday_bars WHERE ts IS NULL HAVING count(*) > 0
UNION ALL SELECT 'null_key', 'trade_log', 'id', count(*) FROM trade_log WHERE id IS NULL HAVING count(*) > 0
UNION ALL """ + "\nUNION ALL ".join(_orphans(t) for t in ("intraday_bars", "trade_log", "daily_history", "plan_history",
                                                          "fundamental_docs")) + """
UNION ALL SELECT 'null_weight', 'risk_weights', effective_from::VARCHAR, count(*) FROM risk_weights
  WHERE w_rsi IS NULL OR w_atr IS NULL OR w_beta IS NULL OR w_der IS NULL GROUP BY effective_from"""

_AS_OF = "run_day AS (SELECT max((ts AT TIME ZONE 'Asia/Jakarta')::DATE) AS as_of FROM intraday_bars)"

LATEST_BAR_PER_SYMBOL_SQL = "WITH" + _DAILY + ", " + _AS_OF + """
SELECT symbol, date, open, high, low, close, volume, (as_of - date)::INT AS days_old FROM (
  SELECT d.*, run_day.as_of, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM d, run_day WHERE date <= run_day.as_of
) WHERE rn = 1"""

STALE_SYMBOLS_SQL = "WITH" + _DAILY + ", " + _AS_OF + """,
last AS (SELECT symbol, max(date) AS last_date FROM d GROUP BY symbol)
SELECT s.symbol, l.last_date, CASE WHEN l.last_date IS NULL THEN 'no_bars' ELSE 'stale' END AS reason
FROM (SELECT DISTINCT symbol FROM symbol_master) s LEFT JOIN last l USING (symbol), run_day
WHERE l.last_date IS NULL OR l.last_date < run_day.as_of - 7"""

LOAD_WORK_LIST_SQL = """
WITH a AS (SELECT max(date) AS as_of FROM daily_history),
last AS (SELECT symbol, max(date) AS last_date FROM daily_history GROUP BY symbol)
SELECT s.symbol, l.last_date, coalesce(l.last_date + 1, DATE '2000-01-01') AS from_date, a.as_of AS to_date,
  coalesce(l.last_date + 1, DATE '2000-01-01') > a.as_of AS up_to_date
FROM (SELECT DISTINCT symbol FROM symbol_master) s LEFT JOIN last l USING (symbol), a"""

# Distinct trades with local open and close dates.
_TRADES = """
trades_d AS (
  SELECT id, any_value(symbol) AS symbol, any_value(ts_open) AS ts_open, any_value(ts_close) AS ts_close,
    any_value(entry_price) AS entry_price, any_value(exit_price) AS exit_price, any_value(qty) AS qty
  FROM trade_log WHERE id IS NOT NULL GROUP BY id
),
trades_l AS (
  SELECT *, (ts_open AT TIME ZONE 'Asia/Jakarta')::DATE AS d_open, (ts_close AT TIME ZONE 'Asia/Jakarta')::DATE AS d_close
  FROM trades_d
),
plans AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, week_start ORDER BY entry_min DESC NULLS LAST) AS rn
                 FROM plan_history) WHERE rn = 1
),
pt AS (
  SELECT p.symbol, p.week_start, t.id, t.entry_price, t.exit_price, t.qty
  FROM plans p LEFT JOIN trades_l t ON t.symbol = p.symbol AND t.d_open BETWEEN p.week_start AND p.week_start + 4
)"""

WEEK_TRADES_SQL = "WITH" + _TRADES + """,
wk AS (SELECT max(d_open) - (isodow(max(d_open)) - 1)::INT - 7 AS w FROM trades_l)
SELECT id, symbol, d_open, d_close, entry_price, exit_price, qty FROM trades_l, wk WHERE d_open BETWEEN wk.w AND wk.w + 4"""

PLAN_TRADES_SQL = "WITH" + _TRADES + "\nSELECT * FROM pt"

_EXT_OC = """
ext AS (
  SELECT p.symbol, p.week_start, min(d.low) AS min_low, max(d.high) AS max_high
  FROM plans p LEFT JOIN d ON d.symbol = p.symbol AND d.date BETWEEN p.week_start AND p.week_start + 4
  GROUP BY p.symbol, p.week_start
),
oc0 AS (
  SELECT pt.symbol, pt.week_start, pt.id, coalesce(pt.entry_price, (p.entry_min + p.entry_max) / 2) AS fill_price,
    pt.exit_price, p.entry_min - p.stop_loss AS risk_per_share, ext.min_low, ext.max_high, p.target_1, p.target_2, p.stop_loss
  FROM pt JOIN plans p USING (symbol, week_start) JOIN ext USING (symbol, week_start)
),
oc AS (
  SELECT symbol, week_start, id, fill_price, exit_price, risk_per_share, min_low, max_high,
    CASE WHEN exit_price IS NOT NULL THEN (exit_price - fill_price) / nullif(risk_per_share, 0)
         WHEN fill_price IS NULL THEN 0.0
         WHEN max_high >= target_2 THEN (target_2 - fill_price) / nullif(risk_per_share, 0)
         WHEN max_high >= target_1 THEN (target_1 - fill_price) / nullif(risk_per_share, 0)
         WHEN min_low <= stop_loss THEN (stop_loss - fill_price) / nullif(risk_per_share, 0)
         ELSE 0.0 END AS r_multiple
  FROM oc0
)"""

_OUTCOMES = _DAILY + "," + _TRADES + "," + _EXT_OC

TRADE_OUTCOMES_SQL = "WITH" + _OUTCOMES + "\nSELECT * FROM oc"

_TUNING = _SCORED + "," + _TRADES + "," + _EXT_OC + """,
wr AS (SELECT symbol, week_start, rsi_norm, atrp_norm, beta_norm, der_norm FROM weekly WHERE has_config),
joined AS (
  SELECT oc.*, wr.rsi_norm, wr.atrp_norm, wr.beta_norm, wr.der_norm, wr.symbol IS NOT NULL AS has_risk,
    coalesce(wr.symbol IS NOT NULL AND oc.r_multiple IS NOT NULL AND wr.rsi_norm IS NOT NULL AND wr.atrp_norm IS NOT NULL
             AND wr.beta_norm IS NOT NULL AND wr.der_norm IS NOT NULL, false) AS complete
  FROM oc LEFT JOIN wr USING (symbol, week_start)
),
samples AS (SELECT symbol, week_start, id, r_multiple, rsi_norm, atrp_norm, beta_norm, der_norm FROM joined WHERE complete),
corr AS (
  SELECT week_start, count(*)::BIGINT AS n,
    CASE WHEN count(*) < 5 OR round(var_pop(rsi_norm), 12) = 0 OR round(var_pop(r_multiple), 12) = 0 THEN 0.0
         ELSE greatest(least(covar_pop(rsi_norm, r_multiple) / sqrt(var_pop(rsi_norm) * var_pop(r_multiple)), 1), -1) END AS corr_rsi,
    CASE WHEN count(*) < 5 OR round(var_pop(atrp_norm), 12) = 0 OR round(var_pop(r_multiple), 12) = 0 THEN 0.0
         ELSE greatest(least(covar_pop(atrp_norm, r_multiple) / sqrt(var_pop(atrp_norm) * var_pop(r_multiple)), 1), -1) END AS corr_atr,
    CASE WHEN count(*) < 5 OR round(var_pop(beta_norm), 12) = 0 OR round(var_pop(r_multiple), 12) = 0 THEN 0.0
         ELSE greatest(least(covar_pop(beta_norm, r_multiple) / sqrt(var_pop(beta_norm) * var_pop(r_multiple)), 1), -1) END AS corr_beta,
    CASE WHEN count(*) < 5 OR round(var_pop(der_norm), 12) = 0 OR round(var_pop(r_multiple), 12) = 0 THEN 0.0
         ELSE greatest(least(covar_pop(der_norm, r_multiple) / sqrt(var_pop(der_norm) * var_pop(r_multiple)), 1), -1) END AS corr_der
  FROM samples GROUP BY week_start
)"""

TUNING_SAMPLES_SQL = "WITH" + _TUNING + "\nSELECT * FROM samples"
FACTOR_CORRELATIONS_SQL = "WITH" + _TUNING + "\nSELECT * FROM corr"

RETUNE_RISK_WEIGHTS_SQL = "WITH" + _TUNING + """,
wk AS (
  SELECT w.week_start, coalesce(j.n_joined, 0) AS n_joined, coalesce(c.n, 0) AS n,
    greatest(c.corr_rsi, 0) AS c1, greatest(c.corr_atr, 0) AS c2, greatest(c.corr_beta, 0) AS c3, greatest(c.corr_der, 0) AS c4
  FROM (SELECT DISTINCT week_start FROM plan_history) w
  LEFT JOIN (SELECT week_start, count(*) FILTER (WHERE has_risk) AS n_joined FROM joined GROUP BY week_start) j USING (week_start)
  LEFT JOIN corr c USING (week_start)
),
sh AS (
  SELECT *, CASE WHEN c1 + c2 + c3 + c4 = 0 THEN 1.0 ELSE c1 + c2 + c3 + c4 END AS s FROM wk
),
cl AS (
  SELECT *, least(greatest(c1 / s, 0.1), 0.5) AS k1, least(greatest(c2 / s, 0.1), 0.5) AS k2,
    least(greatest(c3 / s, 0.1), 0.5) AS k3, least(greatest(c4 / s, 0.1), 0.5) AS k4 FROM sh
)
SELECT week_start + 14 AS effective_from,
  CASE WHEN n_joined > 0 AND n >= 5 THEN k1 / (k1 + k2 + k3 + k4) ELSE 0.3 END AS w_rsi,
  CASE WHEN n_joined > 0 AND n >= 5 THEN k2 / (k1 + k2 + k3 + k4) ELSE 0.3 END AS w_atr,
  CASE WHEN n_joined > 0 AND n >= 5 THEN k3 / (k1 + k2 + k3 + k4) ELSE 0.2 END AS w_beta,
  CASE WHEN n_joined > 0 AND n >= 5 THEN k4 / (k1 + k2 + k3 + k4) ELSE 0.2 END AS w_der,
  CASE WHEN n_joined = 0 THEN 'no data' WHEN n < 5 THEN 'few samples' ELSE 'auto-tuned via tradelog' END AS note
FROM cl"""

_STATUS = _DAILY + """,
p_status AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, week_start ORDER BY entry_min) rn
                            FROM plan_history) WHERE rn = 1),
st AS (
  SELECT d.symbol, d.date, p.week_start, d.open, d.high, d.low, d.close,
    CASE WHEN d.high >= p.target_2 THEN 'TP2' WHEN d.high >= p.target_1 THEN 'TP1' WHEN d.low <= p.stop_loss THEN 'SL'
         WHEN d.low <= p.entry_max AND d.high >= p.entry_min THEN 'ENTRY' ELSE 'WATCH' END AS status,
    CASE WHEN d.open IS NULL OR d.open = 0 OR d.close IS NULL THEN NULL
         ELSE round((100 * (d.close - d.open) / d.open)::DECIMAL(38, 12), 2)::DOUBLE END AS pct_day
  FROM d JOIN p_status p ON p.symbol = d.symbol AND p.week_start = date_trunc('week', d.date)::DATE
),
rep AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY status, symbol)::INT AS pos FROM st)
  WHERE pos <= 30
)"""

EOD_REPORT_SQL = "WITH" + _STATUS + "\nSELECT * FROM rep"

EOD_DIGEST_SQL = "WITH" + _STATUS + """
SELECT date, count(*)::INT AS n_lines,
  string_agg(symbol || chr(9) || status || chr(9) || 'Δ' || printf('%.2f', coalesce(pct_day, 0.0)) || '%' || chr(9)
             || 'C:' || regexp_replace(regexp_replace(close::DECIMAL(38, 12)::VARCHAR, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''),
             chr(10) ORDER BY pos) AS digest
FROM rep GROUP BY date"""

PLAN_DIGEST_SQL = "WITH pl AS (" + WEEKLY_PLAN_SQL.strip() + """)
SELECT week_start, count(*)::INT AS n_lines,
  string_agg(symbol || chr(9) || 'R:' || printf('%.2f', risk_score) || chr(9) || 'W:' || printf('%.2f', reward_score)
    || chr(9) || 'RR:' || printf('%.2f', coalesce(rr_ratio, 0.0)) || chr(9) || 'Entry:' || printf('%.2f', entry_min)
    || '–' || printf('%.2f', entry_max) || chr(9) || 'SL:' || printf('%.2f', stop_loss) || chr(9) || 'TP1:'
    || printf('%.2f', target_1) || chr(9) || 'TP2:' || printf('%.2f', target_2) || chr(9) || 'Sz:' || position_sz::VARCHAR,
    chr(10) ORDER BY rr_rank) AS digest
FROM pl GROUP BY week_start"""

SCORE_HISTORY_SQL = "WITH" + _SCORED + """,
pk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, week_start ORDER BY entry_min DESC NULLS LAST) rn
                      FROM plan_history) WHERE rn = 1),
sym AS (SELECT symbol FROM pk GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 1),
r AS (SELECT week_start, score, CASE WHEN round(score, 9) < 0.30 THEN 'LOW' WHEN round(score, 9) < 0.60 THEN 'MED'
                                     ELSE 'HIGH' END AS bucket
      FROM weekly WHERE has_config AND symbol = (SELECT symbol FROM sym)),
w AS (SELECT week_start, reward_score FROM weekly WHERE symbol = (SELECT symbol FROM sym)),
pl AS (SELECT week_start, entry_min, stop_loss, target_1, position_sz FROM pk WHERE symbol = (SELECT symbol FROM sym)),
j AS (
  SELECT coalesce(r.week_start, w.week_start) AS week_start, r.score, r.bucket, w.reward_score
  FROM r FULL OUTER JOIN w ON r.week_start = w.week_start
)
SELECT coalesce(j.week_start, pl.week_start) AS week_start, j.score, j.bucket, j.reward_score, pl.entry_min, pl.stop_loss,
  pl.target_1, pl.position_sz, row_number() OVER (ORDER BY coalesce(j.week_start, pl.week_start) DESC)::INT AS pos
FROM j FULL OUTER JOIN pl ON j.week_start = pl.week_start"""

RISK_AS_OF_SQL = "WITH" + _ENRICHED + "," + _FUNDAMENTALS + ", " + _AS_OF + """,
lb AS (SELECT * FROM (SELECT ind.*, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
                      FROM ind, run_day WHERE date <= run_day.as_of) WHERE rn = 1),
cw AS (SELECT w.* FROM risk_weights w, run_day WHERE w.effective_from =
         (SELECT max(effective_from) FROM risk_weights WHERE effective_from <= run_day.as_of)),
cb AS (SELECT b.* FROM norm_bounds b, run_day WHERE b.effective_from =
         (SELECT max(effective_from) FROM norm_bounds WHERE effective_from <= run_day.as_of)),
dd AS (SELECT symbol, first(debt_equity ORDER BY fetched_at DESC, doc_id DESC) AS debt_equity FROM docs, run_day
       WHERE (fetched_at AT TIME ZONE 'Asia/Jakarta')::DATE <= run_day.as_of GROUP BY symbol),
f AS (
  SELECT lb.symbol, date_trunc('week', lb.date)::DATE AS week_start, cw.w_rsi, cw.w_atr, cw.w_beta, cw.w_der,
    least(greatest(coalesce(CASE WHEN cb.rsi_high - cb.rsi_low = 0 THEN NULL ELSE (lb.rsi_14 - cb.rsi_low) / (cb.rsi_high - cb.rsi_low) END, 0), 0), 1) AS rsi_norm,
    least(greatest(coalesce(CASE WHEN cb.atrp_high - cb.atrp_low = 0 THEN NULL ELSE (lb.atr_pct - cb.atrp_low) / (cb.atrp_high - cb.atrp_low) END, 0), 0), 1) AS atrp_norm,
    least(greatest(coalesce(CASE WHEN cb.beta_high - cb.beta_low = 0 THEN NULL ELSE (1.0 - cb.beta_low) / (cb.beta_high - cb.beta_low) END, 0), 0), 1) AS beta_norm,
    least(greatest(coalesce(CASE WHEN cb.der_high - cb.der_low = 0 THEN NULL ELSE (coalesce(dd.debt_equity, 1.0) - cb.der_low) / (cb.der_high - cb.der_low) END, 0), 0), 1) AS der_norm
  FROM lb CROSS JOIN cw CROSS JOIN cb LEFT JOIN dd ON dd.symbol = lb.symbol
)
SELECT symbol, week_start, rsi_norm, atrp_norm, beta_norm, der_norm,
  w_rsi * rsi_norm + w_atr * atrp_norm + w_beta * beta_norm + w_der * der_norm AS score,
  CASE WHEN round(w_rsi * rsi_norm + w_atr * atrp_norm + w_beta * beta_norm + w_der * der_norm, 9) < 0.30 THEN 'LOW'
       WHEN round(w_rsi * rsi_norm + w_atr * atrp_norm + w_beta * beta_norm + w_der * der_norm, 9) < 0.60 THEN 'MED'
       ELSE 'HIGH' END AS bucket
FROM f"""

WEEKLY_REWARD_COMPAT_SQL = "WITH" + _SCORED + """
SELECT symbol, week_start, 0.0 AS mom_norm, trend_norm, bb_norm, 0.0 AS vol_norm, sector_norm,
  0.25 * trend_norm + 0.20 * bb_norm + 0.15 * sector_norm AS reward_score
FROM weekly"""

SEED_RISK_WEIGHTS_SQL = """
WITH a AS (SELECT max(effective_from) + (7 - (isodow(max(effective_from)) - 1))::INT AS d FROM risk_weights)
SELECT * FROM risk_weights
UNION ALL
SELECT a.d, 0.3, 0.3, 0.2, 0.2, NULL, timezone('UTC', a.d::TIMESTAMP) FROM a
WHERE NOT EXISTS (SELECT 1 FROM risk_weights WHERE effective_from = a.d)"""

SEED_NORM_BOUNDS_SQL = """
WITH a AS (SELECT max(effective_from) + (7 - (isodow(max(effective_from)) - 1))::INT AS d FROM norm_bounds)
SELECT * FROM norm_bounds
UNION ALL
SELECT a.d, 30.0, 70.0, 1.5, 10.0, 0.6, 1.4, 0.3, 1.5, NULL, timezone('UTC', a.d::TIMESTAMP) FROM a
WHERE NOT EXISTS (SELECT 1 FROM norm_bounds WHERE effective_from = a.d)"""

PLAN_PERFORMANCE_SQL = "WITH" + _OUTCOMES + """,
hits AS (
  SELECT p.week_start, count(*)::BIGINT AS n_plans,
    avg(coalesce(e.max_high >= p.target_1, false)::INT::DOUBLE) AS share_target,
    avg(coalesce(e.min_low <= p.stop_loss, false)::INT::DOUBLE) AS share_stopped
  FROM plans p JOIN ext e USING (symbol, week_start) GROUP BY p.week_start
),
r AS (
  SELECT week_start, count(r_multiple)::BIGINT AS n_outcomes, avg(r_multiple) AS mean_r,
    quantile_cont(r_multiple, 0.5) AS median_r
  FROM oc GROUP BY week_start
)
SELECT hits.week_start, n_plans, share_target, share_stopped, coalesce(n_outcomes, 0)::BIGINT AS n_outcomes, mean_r, median_r
FROM hits LEFT JOIN r USING (week_start)"""

SYMBOL_CHURN_SQL = "WITH" + _LISTING + """,
per_fetch AS (
  SELECT fetched_at, symbol, sector FROM (
    SELECT fetched_at, symbol, sector,
      row_number() OVER (PARTITION BY fetched_at, symbol ORDER BY entry_id DESC) AS rn
    FROM (
      SELECT fetched_at, entry_id, sector,
        CASE WHEN regexp_replace(code, '^(.*?)\\.JK', '\\1') = '' THEN code
             ELSE regexp_replace(code, '^(.*?)\\.JK', '\\1') END AS symbol
      FROM listing WHERE contains(lower(type), 'stock')
    ) WHERE symbol IS NOT NULL
  ) WHERE rn = 1
),
fo AS (
  SELECT * FROM (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev_fetched_at
                 FROM (SELECT DISTINCT fetched_at FROM per_fetch)) WHERE prev_fetched_at IS NOT NULL
),
cur AS (SELECT fo.fetched_at, fo.prev_fetched_at, s.symbol, s.sector AS new_sector FROM per_fetch s JOIN fo USING (fetched_at)),
prv AS (SELECT fo.fetched_at, fo.prev_fetched_at, s.symbol, s.sector AS old_sector FROM per_fetch s
        JOIN fo ON s.fetched_at = fo.prev_fetched_at),
j AS (
  SELECT coalesce(c.fetched_at, p.fetched_at) AS fetched_at, coalesce(c.prev_fetched_at, p.prev_fetched_at) AS prev_fetched_at,
    coalesce(c.symbol, p.symbol) AS symbol,
    CASE WHEN p.symbol IS NULL THEN 'appeared' WHEN c.symbol IS NULL THEN 'vanished'
         WHEN p.old_sector IS DISTINCT FROM c.new_sector THEN 'sector_changed' END AS change,
    p.old_sector, c.new_sector
  FROM cur c FULL OUTER JOIN prv p ON c.fetched_at = p.fetched_at AND c.symbol = p.symbol
)
SELECT * FROM j WHERE change IS NOT NULL"""

# Query name -> statement, for the queries restated here.
# Index closes: the feed's days, and stored history for the days that the feed lacks.
_INDEX_CLOSES = _INDEX + """,
ic AS (
  SELECT date, close FROM idx
  UNION ALL
  SELECT date, max(close) FROM index_history WHERE date NOT IN (SELECT date FROM idx) GROUP BY date
)"""


def _fold(values: str, span: int) -> str:
    """The exponential average as the recurrence itself, folded over all values so far."""
    a = f"(2.0::DOUBLE / {span + 1})"
    return (f"list_reduce(list({values}) FILTER (WHERE {values} IS NOT NULL) OVER "
            f"(PARTITION BY symbol ORDER BY date), lambda p, x: (1 - {a}) * p + {a} * x)")


FILL_DECLARED_INDICATORS_SQL = "WITH" + _DAILY + "," + _INDEX_CLOSES + f""",
ema AS (SELECT symbol, date, close, {_fold("close", 12)} AS ema_12, {_fold("close", 26)} AS ema_26 FROM d),
macd AS (SELECT *, ema_12 - ema_26 AS macd FROM ema),
signal AS (SELECT *, {_fold("macd", 9)} AS macd_sig FROM macd),
steps AS (SELECT symbol, date, close, lag(date) OVER w AS p_date, lag(close) OVER w AS p_close FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date)),
pairs AS (
  SELECT s.symbol, s.date, s.close / s.p_close - 1 AS y, i.close / j.close - 1 AS x
  FROM steps s JOIN ic i ON i.date = s.date JOIN ic j ON j.date = s.p_date
  WHERE s.close > 0 AND s.p_close > 0 AND i.close > 0 AND j.close > 0
)
SELECT symbol, date, ema_12, ema_26, macd, macd_sig,
  (SELECT CASE WHEN count(*) >= 20 AND var_pop(x) > 1e-20 THEN covar_pop(y, x) / var_pop(x) END FROM pairs p
   WHERE p.symbol = signal.symbol AND p.date BETWEEN signal.date - 364 AND signal.date) AS beta_1y
FROM signal"""

# Replays (k, symbol, week_start, band, stop, first and last target, bars from a day on): the first touches, level by level.
_REPLAYED = """,
week_bars AS (SELECT pl.*, l.ts, l.low, l.high, l.close FROM pl LEFT JOIN latest l ON l.symbol = pl.symbol AND l.date BETWEEN pl.from_date AND pl.week_start + 4),
entries AS (SELECT k, symbol, week_start, min(ts) FILTER (WHERE low <= entry_max AND high >= entry_min) AS entered_at, arg_max(close, ts) AS last_close
            FROM week_bars GROUP BY ALL),
later AS (SELECT w.*, e.entered_at, e.last_close FROM entries e JOIN week_bars w USING (k, symbol, week_start)),
ends AS (
  SELECT k, symbol, week_start, entry_min, entry_max, stop_loss, target_2, entered_at, last_close,
    min(ts) FILTER (WHERE ts > entered_at AND low <= stop_loss) AS sl, min(ts) FILTER (WHERE ts > entered_at AND high >= target_1) AS t1,
    min(ts) FILTER (WHERE ts > entered_at AND high >= target_2) AS t2
  FROM later GROUP BY ALL
),
outcomes AS (
  SELECT *, CASE WHEN entered_at IS NULL THEN 'WATCH' WHEN sl <= coalesce(t2, sl) THEN 'SL' WHEN t2 IS NOT NULL THEN 'TP2' ELSE 'HELD' END AS outcome
  FROM ends
),
priced AS (SELECT *, CASE outcome WHEN 'SL' THEN stop_loss WHEN 'TP2' THEN target_2 WHEN 'HELD' THEN last_close END AS exit_price FROM outcomes),
replayed AS (
  SELECT *, CASE WHEN outcome = 'WATCH' THEN 0 WHEN entry_min - stop_loss <> 0
    THEN (exit_price - (entry_min + entry_max) / 2) / (entry_min - stop_loss) END::DOUBLE AS r_multiple
  FROM priced
)"""

PLAN_REPLAY_SQL = "WITH" + _LATEST_BARS + """,
pl AS (SELECT DISTINCT 0 AS k, symbol, week_start, week_start AS from_date, entry_min, entry_max, stop_loss, target_1, target_2 FROM plan_history)
""" + _REPLAYED + """
SELECT symbol, week_start, entered_at,
  CASE WHEN outcome = 'SL' AND t1 >= sl OR outcome = 'TP2' AND t1 > t2 THEN NULL ELSE t1 END AS target_1_at,
  CASE WHEN outcome = 'TP2' THEN t2 END AS target_2_at, CASE WHEN outcome = 'SL' THEN sl END AS stopped_at, outcome, exit_price, r_multiple
FROM replayed"""

_CANDIDATES = """,
cands AS (
  SELECT symbol, week_start, date AS as_of, score, close AS c, atr_14 AS a FROM scored
  WHERE has_config AND close <> 0 AND atr_14 <> 0
    AND (week_start, date) IN (SELECT week_start, min(date) FROM scored WHERE isodow(date) <= 5 GROUP BY week_start)
)"""

LEVEL_SWEEP_SQL = "WITH" + _SCORED + _CANDIDATES + f""",
grid AS (SELECT x.s AS stop_atr, y.t AS target_atr, (x.s * 10 + y.t)::DOUBLE AS k
         FROM (SELECT unnest([1.0, 1.5, 2.0, 3.0])::DOUBLE AS s) x, (SELECT unnest([1.5, 3.0, 4.5, 6.0])::DOUBLE AS t) y),
pl AS (
  SELECT k, symbol, week_start, as_of + 1 AS from_date, greatest(.98 * c, c - .5 * a) AS entry_min, least(1.02 * c, c + .5 * a) AS entry_max,
    c - stop_atr * a AS stop_loss, NULL::DOUBLE AS target_1, c + target_atr * a AS target_2
  FROM cands, grid
)""" + _REPLAYED + f"""
SELECT stop_atr, target_atr, {_BUCKET} AS bucket, count(*)::BIGINT AS n_plans, count(*) FILTER (WHERE outcome <> 'WATCH')::BIGINT AS n_entered,
  count(*) FILTER (WHERE outcome = 'SL')::BIGINT AS n_stopped, count(*) FILTER (WHERE outcome = 'TP2')::BIGINT AS n_target,
  avg(r_multiple) FILTER (WHERE outcome <> 'WATCH') AS mean_r
FROM replayed JOIN cands USING (symbol, week_start) JOIN grid USING (k) GROUP BY 1, 2, 3"""

# Usable trades, each id once, with their local dates.
_USABLE_TRADES = """
usable AS (
  SELECT DISTINCT id, symbol, (ts_open AT TIME ZONE 'Asia/Jakarta')::DATE AS d_open, (ts_close AT TIME ZONE 'Asia/Jakarta')::DATE AS d_close,
    entry_price, exit_price, qty
  FROM trade_log
  WHERE ts_open IS NOT NULL AND NOT coalesce(ts_close < ts_open, false) AND qty > 0 AND entry_price > 0 AND coalesce(exit_price, 1) > 0
    AND isodow((ts_open AT TIME ZONE 'Asia/Jakarta')::DATE) < 6
)"""

# Trade by trade for every day.
PORTFOLIO_BY_DAY_SQL = "WITH" + _DAILY + "," + _USABLE_TRADES + """,
closes AS (SELECT symbol, date, close FROM d WHERE close IS NOT NULL),
days AS (SELECT DISTINCT date FROM d WHERE date >= (SELECT min(d_open) FROM usable)),
held AS (SELECT days.date AS day, u.* FROM days JOIN usable u ON u.d_open <= days.date AND (u.d_close IS NULL OR u.d_close > days.date)),
value AS (
  SELECT day, count(*) AS n, sum(qty * coalesce(c.close, entry_price)) AS exposure, sum(qty * (coalesce(c.close, entry_price) - entry_price)) AS gain
  FROM held ASOF LEFT JOIN closes c ON c.symbol = held.symbol AND c.date <= held.day GROUP BY day
),
done AS (
  SELECT d_close, sum(qty * (coalesce(exit_price, c.close, entry_price) - entry_price)) AS gain
  FROM (SELECT * FROM usable WHERE d_close IS NOT NULL) u ASOF LEFT JOIN closes c ON c.symbol = u.symbol AND c.date <= u.d_close GROUP BY d_close
),
account AS (
  SELECT date, coalesce(n, 0)::BIGINT AS n_held, coalesce(exposure, 0)::DOUBLE AS exposure,
    coalesce((SELECT sum(gain) FROM done WHERE d_close <= days.date), 0)::DOUBLE AS realised, coalesce(gain, 0)::DOUBLE AS unrealised
  FROM days LEFT JOIN value ON day = date
)
SELECT *, 1e8 + realised + unrealised AS equity,
  realised + unrealised - coalesce(lag(realised + unrealised) OVER (ORDER BY date), 0) AS day_profit
FROM account"""

PLAN_DISCIPLINE_SQL = "WITH" + _USABLE_TRADES + """,
p AS (SELECT DISTINCT symbol, week_start, entry_min, entry_max, stop_loss, true AS planned FROM plan_history),
t AS (
  SELECT u.*, stop_loss, CASE WHEN planned IS NULL THEN 'NO_PLAN' WHEN entry_price BETWEEN entry_min AND entry_max THEN 'IN_BAND' ELSE 'OFF_BAND' END AS kind
  FROM usable u LEFT JOIN p ON p.symbol = u.symbol AND p.week_start = date_trunc('week', d_open)
)
SELECT date_trunc('month', d_open)::DATE AS month, kind, count(*)::BIGINT AS n_trades, count(exit_price)::BIGINT AS n_closed,
  count(*) FILTER (WHERE exit_price < stop_loss)::BIGINT AS n_past_stop,
  coalesce(sum(qty * entry_price) FILTER (WHERE exit_price IS NOT NULL), 0)::DOUBLE AS invested,
  coalesce(sum(qty * (exit_price - entry_price)), 0)::DOUBLE AS profit,
  sum(qty * (exit_price - entry_price)) / sum(qty * entry_price) FILTER (WHERE exit_price IS NOT NULL) AS profit_rate
FROM t GROUP BY 1, 2"""

# Every trading day a symbol could have, less those it has; successive ones are a hole.
HISTORY_GAPS_SQL = "WITH" + _DAILY + "," + _INDEX_CLOSES + """,
open_days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM ic),
missing AS (
  SELECT symbol, o.date, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS hole
  FROM (SELECT symbol, min(date) AS a, max(date) AS b FROM d GROUP BY symbol) s JOIN open_days o ON o.date BETWEEN a AND b
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = s.symbol AND d.date = o.date)
),
holes AS (SELECT symbol, min(date) AS from_date, max(date) AS to_date, count(*)::BIGINT AS n_days FROM missing GROUP BY symbol, hole)
SELECT *, (SELECT count(DISTINCT id) FROM trade_log t WHERE t.symbol = holes.symbol
           AND (ts_open AT TIME ZONE 'Asia/Jakarta')::DATE BETWEEN from_date AND to_date)::BIGINT AS n_trades
FROM holes"""

# The bars known on each day with any delivery, then runs of days with equal bars.
DAILY_BAR_VERSIONS_SQL = "WITH" + _CHECKED_BARS + """,
v AS (SELECT * EXCLUDE (reason), (received_at AT TIME ZONE 'Asia/Jakarta')::DATE AS got FROM checked WHERE reason IS NULL),
asked AS (SELECT DISTINCT symbol, date, got AS k FROM v),
known AS (
  SELECT v.*, k, row_number() OVER (PARTITION BY v.symbol, v.ts, k ORDER BY received_at DESC, close DESC, high DESC, volume DESC NULLS LAST,
                                    open DESC, low DESC NULLS LAST) AS rn
  FROM v JOIN asked a ON a.symbol = v.symbol AND a.date = v.date AND v.got <= a.k
),
rolled AS (
  SELECT symbol, date, k, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(coalesce(volume, 0)) AS volume
  FROM known WHERE rn = 1 GROUP BY symbol, date, k
),
changed AS (
  SELECT * FROM rolled
  WINDOW w AS (PARTITION BY symbol, date ORDER BY k)
  QUALIFY (lag(k) OVER w IS NULL) OR (open, high, low, close, round(volume, 3)) IS DISTINCT FROM
    lag((open, high, low, close, round(volume, 3))) OVER w
)
SELECT symbol, date, k AS known_from, (lead(k) OVER (PARTITION BY symbol, date ORDER BY k) - 1)::DATE AS known_to, open, high, low, close, volume
FROM changed"""

PLAN_LOSS_RISK_SQL = "WITH pl AS (" + WEEKLY_PLAN_SQL.strip() + ")," + _DAILY + """,
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM d WHERE isodow(date) < 6)),
weeks AS (SELECT date_trunc('week', date)::DATE AS week_start, min(n) AS last FROM days GROUP BY 1),
closes AS (SELECT symbol, date, close FROM d WHERE close IS NOT NULL),
grid AS (SELECT s.symbol, days.date, n FROM (SELECT DISTINCT symbol FROM pl) s, days),
prices AS (SELECT g.symbol, n, close FROM grid g ASOF LEFT JOIN closes c ON c.symbol = g.symbol AND c.date <= g.date),
spots AS (SELECT pl.symbol, week_start, position_sz * ref_close AS worth, last FROM pl JOIN weeks USING (week_start)),
moves AS (
  SELECT s.symbol, s.week_start, p.n, worth * CASE WHEN p.close <> 0 AND q.close <> 0 THEN p.close / q.close - 1 ELSE 0 END AS result
  FROM spots s JOIN prices p ON p.symbol = s.symbol AND p.n BETWEEN greatest(2, last - 249) AND last
  JOIN prices q ON q.symbol = s.symbol AND q.n = p.n - 1
),
together AS (SELECT week_start, n, sum(result) AS result FROM moves GROUP BY 1, 2),
sizes AS (SELECT week_start, count(*)::BIGINT AS n_days, ceil(count(*) / 20)::INT AS k FROM together GROUP BY 1),
tail AS (SELECT week_start, list_sort(list(result))[1:any_value(k)] AS worst FROM together JOIN sizes USING (week_start) GROUP BY 1),
alone AS (SELECT week_start, sum(v) AS alone_95 FROM (
  SELECT week_start, symbol, -(list_sort(list(result))[any_value(k)]) AS v FROM moves JOIN sizes USING (week_start) GROUP BY 1, 2) GROUP BY 1)
SELECT week_start, count(*)::BIGINT AS n_positions, sum(worth)::DOUBLE AS exposure, coalesce(any_value(n_days), 0)::BIGINT AS n_days,
  -any_value(worst[-1]) AS var_95, -any_value(list_avg(worst)) AS es_95, any_value(alone_95) AS alone_95
FROM spots LEFT JOIN sizes USING (week_start) LEFT JOIN tail USING (week_start) LEFT JOIN alone USING (week_start) GROUP BY week_start"""

# Indicator rows that deliveries after the last run (2024-12-13 10:00 UTC) can change.
CATCH_UP_RUN_SQL = "WITH" + _ENRICHED + """,
late AS (SELECT DISTINCT symbol, date, true AS touched FROM latest WHERE received_at > TIMESTAMPTZ '2024-12-13 10:00:00+00'),
marked AS (SELECT ind.*, coalesce(touched, false) AS touched FROM ind LEFT JOIN late USING (symbol, date)),
near AS (SELECT *, bool_or(touched) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS reached FROM marked)
SELECT symbol, date, touched, rsi_14, atr_14, sma_20, sma_50, bb_mid, bb_up, bb_dn FROM near WHERE reached"""

# Each sector against every other of its week.
SECTOR_RANKING_SQL = "WITH" + _SCORED + _SECTOR_DAYS + """,
momenta AS (SELECT week_start, sector, quantile_cont(ret_5, 0.5) AS m FROM sd WHERE sector <> 'UNKNOWN' GROUP BY 1, 2 HAVING count(ret_5) > 0),
strength AS (
  SELECT a.week_start, a.sector, avg(CASE WHEN abs(a.m - b.m) <= 1e-9 THEN .5 WHEN b.m < a.m THEN 1 ELSE 0 END) AS share
  FROM momenta a JOIN momenta b ON b.week_start = a.week_start AND b.sector <> a.sector GROUP BY 1, 2
),
old AS (""" + _RANKED + """ FROM weekly WHERE has_config),
named AS (
  SELECT old.*, coalesce(m.sector, 'UNKNOWN') AS sector
  FROM old LEFT JOIN (SELECT symbol, max(sector) AS sector FROM symbol_master GROUP BY symbol) m USING (symbol)
),
renewed AS (
  SELECT symbol, week_start, sector, coalesce(share, .5)::DOUBLE AS sector_norm, reward_score + .15 * (coalesce(share, .5) - .5) AS reward_score,
    risk_score, rr_rank AS old_rank
  FROM named LEFT JOIN strength USING (week_start, sector)
)
SELECT symbol, week_start, sector, sector_norm, reward_score::DOUBLE AS reward_score,
  row_number() OVER (PARTITION BY week_start ORDER BY reward_score DESC, risk_score, symbol)::INT AS rr_rank, old_rank
FROM renewed"""

BY_QUERY = {
    "fill_declared_indicators": FILL_DECLARED_INDICATORS_SQL,
    "plan_replay": PLAN_REPLAY_SQL,
    "level_sweep": LEVEL_SWEEP_SQL,
    "portfolio_by_day": PORTFOLIO_BY_DAY_SQL,
    "plan_discipline": PLAN_DISCIPLINE_SQL,
    "history_gaps": HISTORY_GAPS_SQL,
    "daily_bar_versions": DAILY_BAR_VERSIONS_SQL,
    "plan_loss_risk": PLAN_LOSS_RISK_SQL,
    "sector_ranking": SECTOR_RANKING_SQL,
    "validate_intraday_bars": VALIDATE_INTRADAY_BARS_SQL,
    "dedupe_intraday_bars": DEDUPE_INTRADAY_BARS_SQL,
    "build_daily_bars": BUILD_DAILY_BARS_SQL,
    "merge_daily_bars": MERGE_DAILY_BARS_SQL,
    "day_change": DAY_CHANGE_SQL,
    "compute_indicators": COMPUTE_INDICATORS_SQL,
    "true_range": TRUE_RANGE_SQL,
    "atr_14": ATR_14_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "bollinger_bands": BOLLINGER_BANDS_SQL,
    "rsi_14": RSI_14_SQL,
    "momentum_5": MOMENTUM_5_SQL,
    "trailing_volume_20": TRAILING_VOLUME_20_SQL,
    "advance_decline": ADVANCE_DECLINE_SQL,
    "market_breadth": MARKET_BREADTH_SQL,
    "market_breadth_compat": MARKET_BREADTH_COMPAT_SQL,
    "sector_rotation": SECTOR_ROTATION_SQL,
    "sector_rotation_compat": SECTOR_ROTATION_COMPAT_SQL,
    "symbol_coverage": SYMBOL_COVERAGE_SQL,
    "week_extremes": WEEK_EXTREMES_SQL,
    "dedupe_trade_log": DEDUPE_TRADE_LOG_SQL,
    "validate_trade_log": VALIDATE_TRADE_LOG_SQL,
    "parse_fundamentals": PARSE_FUNDAMENTALS_SQL,
    "risk_factors": RISK_FACTORS_SQL,
    "weekly_risk": WEEKLY_RISK_SQL,
    "reward_factors": REWARD_FACTORS_SQL,
    "weekly_reward": WEEKLY_REWARD_SQL,
    "risk_reward": RISK_REWARD_SQL,
    "top_picks": TOP_PICKS_SQL,
    "weekly_plan": WEEKLY_PLAN_SQL,
    "active_config": ACTIVE_CONFIG_SQL,
    "daily_plan_status": DAILY_PLAN_STATUS_SQL,
    "parse_index_feed": PARSE_INDEX_FEED_SQL,
    "parse_listing": PARSE_LISTING_SQL,
    "normalize_symbols": NORMALIZE_SYMBOLS_SQL,
    "split_tickers": SPLIT_TICKERS_SQL,
    "sync_symbol_master": SYNC_SYMBOL_MASTER_SQL,
    "seed_symbol_master": SEED_SYMBOL_MASTER_SQL,
    "load_fundamentals": LOAD_FUNDAMENTALS_SQL,
    "enrich_sectors": ENRICH_SECTORS_SQL,
    "register_index_symbol": REGISTER_INDEX_SYMBOL_SQL,
    "ingest_index_bars": INGEST_INDEX_BARS_SQL,
    "table_summary": TABLE_SUMMARY_SQL,
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
    "latest_bar_per_symbol": LATEST_BAR_PER_SYMBOL_SQL,
    "stale_symbols": STALE_SYMBOLS_SQL,
    "load_work_list": LOAD_WORK_LIST_SQL,
    "week_trades": WEEK_TRADES_SQL,
    "plan_trades": PLAN_TRADES_SQL,
    "trade_outcomes": TRADE_OUTCOMES_SQL,
    "tuning_samples": TUNING_SAMPLES_SQL,
    "factor_correlations": FACTOR_CORRELATIONS_SQL,
    "retune_risk_weights": RETUNE_RISK_WEIGHTS_SQL,
    "eod_report": EOD_REPORT_SQL,
    "eod_digest": EOD_DIGEST_SQL,
    "plan_digest": PLAN_DIGEST_SQL,
    "score_history": SCORE_HISTORY_SQL,
    "risk_as_of": RISK_AS_OF_SQL,
    "weekly_reward_compat": WEEKLY_REWARD_COMPAT_SQL,
    "seed_risk_weights": SEED_RISK_WEIGHTS_SQL,
    "seed_norm_bounds": SEED_NORM_BOUNDS_SQL,
    "plan_performance": PLAN_PERFORMANCE_SQL,
    "symbol_churn": SYMBOL_CHURN_SQL,
}
