"""One function per job.  Each takes a session and the folder holding the tables.

Jobs return a DataFrame and leave writing to the caller, except the whole runs
in ``equiscan.plans.runs``.  Parameters default to the data's own clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ, INDEX_SYMBOL
from equiscan.operators import bars as B
from equiscan.operators import breadth as BR
from equiscan.operators import config as C
from equiscan.operators import discipline as DI
from equiscan.operators import history as H
from equiscan.operators import indicators as I
from equiscan.operators import loss_risk as LR
from equiscan.operators import merge as M
from equiscan.operators import planning as P
from equiscan.operators import portfolio as PF
from equiscan.operators import quality as Q
from equiscan.operators import replay as R
from equiscan.operators import scoring as S
from equiscan.operators import sector_ranking as SR
from equiscan.operators import symbols as SY
from equiscan.operators import trades as T
from equiscan.operators import trend as TR
from equiscan.operators import tuning as TU
from equiscan.operators import weight_intervals as WI
from equiscan.operators.joins import broadcast_if_small
from equiscan.plans.inputs import (
    daily, monday_before, newest_bar_day, newest_trade_day, next_monday, scalar, scored, stocks, trading_days,
)
from equiscan.plans.store import Store
from equiscan.sources import feeds as FD
from equiscan.sources import landed
from equiscan.sources.tables import read_table, work_dir

# ---------------------------------------------------------------- bars


def validate_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday rows that cannot be used, each with the first rule it fails."""
    return B.quarantined_intraday_bars(read_table(spark, data_dir, "intraday_bars"))


def dedupe_intraday_bars(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One delivery per symbol and bar time, the latest arrival winning."""
    return B.dedupe_intraday_bars(B.valid_intraday_bars(read_table(spark, data_dir, "intraday_bars")), tz)


def build_daily_bars(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Valid, deduplicated 5-minute bars rolled up per symbol and local trading day."""
    return B.build_daily_bars(read_table(spark, data_dir, "intraday_bars"), tz)


def merge_daily_bars(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Stored daily history with fresh roll-ups replacing rows of the same day."""
    return daily(spark, data_dir, tz)


def daily_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily bar and the days it was in force, so that a backtest sees no later correction."""
    return H.daily_bar_versions(read_table(spark, data_dir, "intraday_bars"))


def _index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.index_closes(FD.parse_index_feed(read_table(spark, data_dir, "index_feed")), read_table(spark, data_dir, "index_history"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of trading days (days with index bars) missing within a symbol's history, and the trades made in them."""
    work_dir(spark)
    return H.history_gaps(daily(spark, data_dir).select("symbol", "date").checkpoint(), _index_closes(spark, data_dir).select("date"),
                          read_table(spark, data_dir, "trade_log"))


def day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-close percent change of every daily bar."""
    return B.day_change(daily(spark, data_dir))


def latest_bar_per_symbol(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each symbol's newest daily bar on or before ``as_of`` (default: newest delivered day)."""
    as_of = as_of or newest_bar_day(spark, data_dir)
    return B.latest_bar(daily(spark, data_dir), as_of)


def symbol_coverage(spark: SparkSession, data_dir: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """First and last day, day count and intraday row count per symbol."""
    work_dir(spark)
    built = B.build_daily_bars(read_table(spark, data_dir, "intraday_bars"), tz, F.count(F.lit(1)).alias("n_bars")).checkpoint()
    return Q.symbol_coverage(B.merge_daily_bars(read_table(spark, data_dir, "daily_history"), built), built)


def load_work_list(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per known symbol, the day range still to load up to ``as_of`` (default: newest stored day)."""
    hist = read_table(spark, data_dir, "daily_history")
    as_of = as_of or scalar(hist.agg(F.max("date")))
    return Q.load_work_list(read_table(spark, data_dir, "symbol_master"), hist, as_of)


def stale_symbols(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Symbols with no bar since ``cutoff`` (default: a week before the newest delivered day)."""
    cutoff = cutoff or (newest_bar_day(spark, data_dir) - dt.timedelta(days=7))
    return Q.stale_symbols(read_table(spark, data_dir, "symbol_master"), daily(spark, data_dir), cutoff)


# ---------------------------------------------------------------- indicators


def compute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI, ATR, moving averages and Bollinger bands for every daily bar."""
    return I.indicators(daily(spark, data_dir))


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.true_range(daily(spark, data_dir))


def atr_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.atr(daily(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.moving_averages(daily(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.bollinger(daily(spark, data_dir))


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rsi(daily(spark, data_dir))


def momentum_5(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.momentum(daily(spark, data_dir))


def trailing_volume_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.trailing_volume(daily(spark, data_dir))


def fill_declared_indicators(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Exponential averages, MACD and one-year beta of every daily bar.

    With ``store_dir`` they are also written into that store's indicator table,
    whose other columns stay; later runs there score risk with the stored beta.
    """
    filled = TR.declared_indicators(daily(spark, data_dir), _index_closes(spark, data_dir))
    if store_dir:
        computed = [F.lit(None).cast("double").alias(c) for c in I.COMPUTED]
        Store(spark, store_dir).upsert("indicators", filled.select("*", *computed).select(*I.INDICATOR_TABLE), keep=I.COMPUTED)
    return filled


# ---------------------------------------------------------------- breadth


def advance_decline(spark: SparkSession, data_dir: str, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return BR.advance_decline(stocks(daily(spark, data_dir), exclude))


def market_breadth(spark: SparkSession, data_dir: str, compat: bool = False, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    """Daily advance/decline counts and shares above the 20- and 50-bar averages (index excluded)."""
    return BR.market_breadth(stocks(daily(spark, data_dir), exclude), compat)


def market_breadth_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_breadth(spark, data_dir, compat=True)


def sector_rotation(spark: SparkSession, data_dir: str, compat: bool = False, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    """Weekly sector shares above averages and median one-week momentum (index excluded)."""
    return BR.sector_rotation(stocks(daily(spark, data_dir), exclude), read_table(spark, data_dir, "symbol_master"), compat)


def sector_rotation_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_rotation(spark, data_dir, compat=True)


def sector_momentum_approx(spark: SparkSession, data_dir: str, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return BR.sector_momentum_approx(stocks(daily(spark, data_dir), exclude), read_table(spark, data_dir, "symbol_master"))


# ---------------------------------------------------------------- symbols and feeds


def parse_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.parse_listing(read_table(spark, data_dir, "listing_snapshots"))


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return SY.normalize_symbols(read_table(spark, data_dir, "listing_snapshots"))


def split_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return SY.split_tickers(read_table(spark, data_dir, "listing_snapshots"))


def symbol_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing fetch, stock symbols that appeared, vanished or changed sector since the previous fetch."""
    return SY.symbol_churn(read_table(spark, data_dir, "listing_snapshots"))


def sync_symbol_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sync: the newest normalised listing merged into the symbol table."""
    incoming = SY.normalize_symbols(read_table(spark, data_dir, "listing_snapshots"))
    return SY.sync_symbol_master(read_table(spark, data_dir, "symbol_master"), incoming)


def _newest_fetch_time(spark: SparkSession, data_dir: str, table: str):
    return scalar(read_table(spark, data_dir, table).agg(F.max("fetched_at")))


def seed_symbol_master(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Monday sync stamped ``now`` (default: the time of the newest listing fetch)."""
    now = now or _newest_fetch_time(spark, data_dir, "listing_snapshots")
    tickers = SY.split_tickers(read_table(spark, data_dir, "listing_snapshots"))
    return SY.seed_symbol_master(read_table(spark, data_dir, "symbol_master"), tickers, now)


def parse_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.parse_fundamentals(read_table(spark, data_dir, "fundamental_docs"))


def load_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SY.load_fundamentals(read_table(spark, data_dir, "fundamental_docs"))


def enrich_sectors(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Sectors from the newest fundamentals, stamped ``now`` (default: newest fetch time)."""
    now = now or _newest_fetch_time(spark, data_dir, "fundamental_docs")
    return SY.enrich_sectors(read_table(spark, data_dir, "symbol_master"), read_table(spark, data_dir, "fundamental_docs"), now)


def register_index_symbol(spark: SparkSession, data_dir: str, now=None, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """The symbol table with the market index added (default stamp: the newest stored sync)."""
    master = read_table(spark, data_dir, "symbol_master")
    now = now or scalar(master.agg(F.max("last_synced_at")))
    return SY.register_index_symbol(master, now, symbol)


def landed_feed_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Vendor responses landed as files, as typed rows; with ``store_dir`` also written to that store's feed tables."""
    files = read_table(spark, data_dir, "landed_files")
    if store_dir:
        landed.load_landed_files(files, Store(spark, store_dir))
    return landed.landed_rows(files)


def parse_index_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.parse_index_feed(read_table(spark, data_dir, "index_feed"))


def ingest_index_bars(spark: SparkSession, data_dir: str, as_of=None, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Stored daily bars with index bars past the index's high-water mark upserted."""
    hist = read_table(spark, data_dir, "daily_history")
    parsed = FD.parse_index_feed(read_table(spark, data_dir, "index_feed"), symbol)
    return B.index_upsert(hist, parsed, symbol, as_of)


# ---------------------------------------------------------------- config


def active_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and bounds in force on every trading day of the daily bar table."""
    return C.active_config(trading_days(spark, data_dir), read_table(spark, data_dir, "risk_weights"),
                           read_table(spark, data_dir, "norm_bounds"))


def _seed_day(spark: SparkSession, data_dir: str, table: str) -> dt.date:
    newest = scalar(read_table(spark, data_dir, table).agg(F.max("effective_from")))
    return next_monday(newest) if newest else newest_bar_day(spark, data_dir)


def seed_risk_weights(spark: SparkSession, data_dir: str, as_of=None, now=None) -> DataFrame:
    """Default weights dated ``as_of`` (default: the Monday after the newest row) unless present."""
    as_of = as_of or _seed_day(spark, data_dir, "risk_weights")
    now = now or dt.datetime.combine(as_of, dt.time(0, 0), dt.timezone.utc)
    return C.seed_risk_weights(read_table(spark, data_dir, "risk_weights"), as_of, now)


def seed_norm_bounds(spark: SparkSession, data_dir: str, as_of=None, now=None) -> DataFrame:
    """Default bounds dated ``as_of`` (default: the Monday after the newest row) unless present."""
    as_of = as_of or _seed_day(spark, data_dir, "norm_bounds")
    now = now or dt.datetime.combine(as_of, dt.time(0, 0), dt.timezone.utc)
    return C.seed_norm_bounds(read_table(spark, data_dir, "norm_bounds"), as_of, now)


# ---------------------------------------------------------------- scores


def risk_factors(spark: SparkSession, data_dir: str, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return S.risk_factors(scored(spark, data_dir, exclude=exclude))


def weekly_risk(spark: SparkSession, data_dir: str, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return S.weekly_risk(S.last_bar_of_week(scored(spark, data_dir, exclude=exclude)))


def risk_as_of(spark: SparkSession, data_dir: str, as_of=None, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    as_of = as_of or newest_bar_day(spark, data_dir)
    return S.risk_as_of(stocks(daily(spark, data_dir), exclude), read_table(spark, data_dir, "fundamental_docs"),
                        read_table(spark, data_dir, "risk_weights"), read_table(spark, data_dir, "norm_bounds"), as_of)


def reward_factors(spark: SparkSession, data_dir: str, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return S.reward_factors(scored(spark, data_dir, exclude=exclude))


def weekly_reward(spark: SparkSession, data_dir: str, compat: bool = False, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return S.weekly_reward(S.last_bar_of_week(scored(spark, data_dir, compat, exclude=exclude)))


def weekly_reward_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_reward(spark, data_dir, compat=True)


def risk_reward(spark: SparkSession, data_dir: str, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return S.risk_reward_from_weekly(S.last_bar_of_week(scored(spark, data_dir, exclude=exclude)))


def top_picks(spark: SparkSession, data_dir: str, k: int = 5, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    return S.top_picks(S.last_bar_of_week(scored(spark, data_dir, exclude=exclude)), k)


def sector_ranking(spark: SparkSession, data_dir: str, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    """The weekly ranking with the sector factor taken from sector rotation, beside the old rank."""
    work_dir(spark)
    return SR.sector_ranking(scored(spark, data_dir, exclude=exclude).checkpoint(), read_table(spark, data_dir, "symbol_master"))


def score_history(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """One symbol's weekly risk, reward and plans, newest week first (default: the most planned symbol)."""
    plans = M.one_row_per_key(read_table(spark, data_dir, "plan_history"), ["symbol", "week_start"])
    if symbol is None:
        top = plans.groupBy("symbol").count().orderBy(F.desc("count"), F.asc("symbol")).first()
        symbol = top["symbol"] if top else ""
    weekly = S.last_bar_of_week(scored(spark, data_dir).where(F.col("symbol") == symbol))
    risk = S.weekly_risk(weekly).select("week_start", "score", "bucket")
    reward = S.weekly_reward(weekly).select("week_start", "reward_score")
    plan = plans.where(F.col("symbol") == symbol).select("week_start", "entry_min", "stop_loss", "target_1", "position_sz")
    j = risk.join(reward, "week_start", "full_outer").join(plan, "week_start", "full_outer")
    w = F.row_number().over(Window.orderBy(F.desc("week_start")))
    return j.withColumn("pos", w.cast("int")).select(
        "week_start", "score", "bucket", "reward_score", "entry_min", "stop_loss", "target_1", "position_sz", "pos")


# ---------------------------------------------------------------- plans and reports


def weekly_plan(spark: SparkSession, data_dir: str, k: int = 5, exclude=(INDEX_SYMBOL,)) -> DataFrame:
    """Every week's top picks with entry band, stop, targets and size."""
    return P.weekly_plan(scored(spark, data_dir, exclude=exclude), trading_days(spark, data_dir), k)


def plan_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each week's planned positions could lose together in a day, from a year of past moves."""
    work_dir(spark)
    days = trading_days(spark, data_dir)
    return LR.plan_loss_risk(weekly_plan(spark, data_dir).checkpoint(), P.planning_days(days), daily(spark, data_dir).checkpoint())


def plan_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.plan_digest(weekly_plan(spark, data_dir))


def daily_plan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_plan_status(daily(spark, data_dir), read_table(spark, data_dir, "plan_history"))


def eod_report(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    return P.eod_report(daily_plan_status(spark, data_dir), limit)


def eod_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.eod_digest(eod_report(spark, data_dir))


def plan_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored plan's week replayed in 5-minute bars: what came first, entry, stop or target."""
    return R.plan_replay(read_table(spark, data_dir, "plan_history"), read_table(spark, data_dir, "intraday_bars"))


def level_sweep(spark: SparkSession, data_dir: str, stop_atr=R.STOP_ATR, target_atr=R.TARGET_ATR,
                exclude=(INDEX_SYMBOL,)) -> DataFrame:
    """How each pair of stop and target distances would have done over all weeks' candidates, per risk bucket."""
    work_dir(spark)
    cands = P.week_candidates(scored(spark, data_dir, exclude=exclude), trading_days(spark, data_dir))
    # The size check and two joins read the candidates: their lineage is cut once.
    planned = P.plan_levels(cands).checkpoint()
    return R.level_sweep(planned, read_table(spark, data_dir, "intraday_bars"), stop_atr, target_atr)


# ---------------------------------------------------------------- trades and outcomes


def validate_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.quarantined_trades(read_table(spark, data_dir, "trade_log"))


def dedupe_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.dedupe_trade_log(read_table(spark, data_dir, "trade_log"))


def week_trades(spark: SparkSession, data_dir: str, week=None, as_of=None) -> DataFrame:
    """Trades opened in ``week`` (default: the week before ``as_of``, itself the newest trade day)."""
    if week is None:
        as_of = as_of or newest_trade_day(spark, data_dir)
        week = monday_before(as_of)
    return T.week_trades(read_table(spark, data_dir, "trade_log"), week)


def week_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.week_extremes(daily(spark, data_dir), read_table(spark, data_dir, "plan_history"))


def plan_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.plan_trades(read_table(spark, data_dir, "plan_history"), read_table(spark, data_dir, "trade_log"))


def trade_outcomes(spark: SparkSession, data_dir: str, week=None) -> DataFrame:
    return T.trade_outcomes(read_table(spark, data_dir, "plan_history"), read_table(spark, data_dir, "trade_log"),
                            daily(spark, data_dir), week)


def portfolio_by_day(spark: SparkSession, data_dir: str, start_equity: float = P.EQUITY) -> DataFrame:
    """The account per trading day: positions held, their value, profit and equity."""
    return PF.portfolio_by_day(read_table(spark, data_dir, "trade_log"), daily(spark, data_dir), start_equity)


def plan_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan week: plans reaching a target or the stop, and the mean and median R realised."""
    return T.plan_performance(read_table(spark, data_dir, "plan_history"), read_table(spark, data_dir, "trade_log"),
                              daily(spark, data_dir))


def plan_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, number and result of trades entered as planned, outside the entry band, or without a plan."""
    return DI.plan_discipline(read_table(spark, data_dir, "trade_log"), read_table(spark, data_dir, "plan_history"))


def _outcomes_and_risk(spark: SparkSession, data_dir: str):
    """Plans, their outcomes and the weekly risk of planned symbols; the daily table feeds both, so its lineage is cut once."""
    work_dir(spark)
    planned = read_table(spark, data_dir, "plan_history").select("symbol").distinct()
    d = stocks(daily(spark, data_dir)).join(broadcast_if_small(planned), "symbol", "left_semi").checkpoint()
    sc = S.scored_bars(d, read_table(spark, data_dir, "fundamental_docs"), read_table(spark, data_dir, "risk_weights"),
                       read_table(spark, data_dir, "norm_bounds"))
    risk = S.weekly_risk(S.last_bar_of_week(sc))
    plans = read_table(spark, data_dir, "plan_history")
    out = T.trade_outcomes(plans, read_table(spark, data_dir, "trade_log"), d)
    return plans, out, risk


def tuning_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out, risk = _outcomes_and_risk(spark, data_dir)
    return TU.tuning_samples(out, risk)


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out, risk = _outcomes_and_risk(spark, data_dir)
    return TU.factor_correlations(TU.tuning_samples(out, risk))


def retune_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    plans, out, risk = _outcomes_and_risk(spark, data_dir)
    return TU.retune_weights(plans, out, risk)


def weight_intervals(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """How certain each week's retuned weights are: the range that resampling its plans gives each weight."""
    plans, out, risk = _outcomes_and_risk(spark, data_dir)
    samples = TU.tuning_samples(out, risk).checkpoint()
    return WI.weight_intervals(samples, TU.retune_weights(plans, out, risk), seed)


# ---------------------------------------------------------------- audits


SUMMARY_TABLES = ("intraday_bars", "trade_log", "daily_history", "plan_history", "symbol_master",
                  "fundamental_docs", "listing_snapshots")


def table_summary(spark: SparkSession, data_dir: str, tables=SUMMARY_TABLES) -> DataFrame:
    return Q.table_summary({t: read_table(spark, data_dir, t) for t in tables})


AUDITED = ("intraday_bars", "trade_log", "daily_history", "plan_history", "symbol_master", "fundamental_docs",
           "risk_weights")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.constraint_audit({t: read_table(spark, data_dir, t) for t in AUDITED})
