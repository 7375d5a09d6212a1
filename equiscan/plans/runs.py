"""Whole runs that write the stored tables: backfill, after close and morning.

All runs read the input tables from ``data_dir`` and write to ``store_dir``
through ``Store``, which upserts fact tables month by month and rewrites small
tables through a staged copy.  Each run returns a small summary DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ, INDEX_SYMBOL
from equiscan.functions import local_date, week_start
from equiscan.operators import bars as B
from equiscan.operators import breadth as BR
from equiscan.operators import config as C
from equiscan.operators import indicators as I
from equiscan.operators import planning as P
from equiscan.operators import scoring as S
from equiscan.operators import symbols as SY
from equiscan.operators import trades as T
from equiscan.operators import tuning as TU
from equiscan.operators.joins import broadcast_if_small
from equiscan.operators.merge import changed_rows
from equiscan.plans.inputs import monday_before, newest_bar_day, stocks
from equiscan.plans.store import Store
from equiscan.sources import feeds as FD
from equiscan.sources import landed
from equiscan.sources.schemas import INPUTS
from equiscan.sources.tables import fresh_dir, read_table, work_dir

FACT_TABLES = ["daily_bars", "indicators", "weekly_risk", "weekly_reward", "weekly_plan", "plan_digest",
               "breadth_daily", "sector_rotation", "quarantine_intraday", "quarantine_trades", "symbol_master",
               "fundamentals", "risk_weights", "norm_bounds"]


# A calendar span that holds the bars a window looks back on, for all but rarely traded or new stocks.
LOOKBACK_DAYS = 120


def _with_lookback(store: Store, first: dt.date) -> DataFrame:
    """Daily bars from ``first`` on, and before it as many of each symbol's bars as the longest window needs.

    Only the last months are read, but for symbols with too few bars there.
    """
    recent = store.read_from("daily_bars", first - dt.timedelta(days=LOOKBACK_DAYS))
    before = F.count_if(F.col("date") < F.lit(first)) > I.REACH
    known = recent.groupBy("symbol").agg(F.max("date").alias("last"), before.alias("enough")).where(F.col("last") >= F.lit(first)).checkpoint()
    enough, short = known.where("enough").select("symbol"), known.where("NOT enough").select("symbol")
    bars = recent.join(broadcast_if_small(enough), "symbol", "left_semi")
    return bars if short.isEmpty() else bars.union(store.read("daily_bars").join(broadcast_if_small(short), "symbol", "left_semi"))


def _with_beta(store: Store, daily: DataFrame) -> DataFrame:
    """Daily bars with the betas stored in the indicator table, if it holds any; risk scores then use them."""
    betas = store.read("indicators").where(F.col("beta_1y").isNotNull()).select("symbol", "date", "beta_1y")
    return daily if betas.isEmpty() else daily.join(betas, ["symbol", "date"], "left")


def _derived(store: Store, docs: DataFrame, now, touched: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write indicators, weekly scores, breadth and rotation from the stored daily bars, symbols and settings.

    The windows run once; every table is made of their result.  With
    ``touched(symbol, date)``, the days whose bars changed, only rows that such a
    change can alter are written.  Returns the bars with their indicators, and
    those of the written indicator rows with a flag ``touched``.
    """
    work_dir(store.spark)
    first = None if touched is None else touched.agg(F.min("date")).first()[0]
    bars = store.read("daily_bars")
    if touched is not None:
        first = first or dt.date.max
        first -= dt.timedelta(days=first.weekday())  # rotation covers whole weeks
        bars = _with_lookback(store, first)
    if store.exists("indicators"):
        bars = _with_beta(store, bars)
    e = I.enriched_bars(bars).checkpoint()
    listed = stocks(e)
    scored = S.scored_from_enriched(listed, docs, store.read("risk_weights"), store.read("norm_bounds"))
    weekly = S.last_bar_of_week(scored)
    symbols = store.read("symbol_master")
    if touched is None:
        near = e.withColumn("touched", F.lit(True))
        breadth, rotation = BR.breadth_from_enriched(listed), BR.sector_rotation_from_enriched(listed, symbols)
    else:
        near = I.within_reach(e, broadcast_if_small(touched)).checkpoint()
        weekly = weekly.join(near.select("symbol", "date"), ["symbol", "date"], "left_semi")
        # One row a day: bounded by the calendar.
        days = F.broadcast(stocks(near).select("date").distinct())
        weeks = F.broadcast(stocks(near).select(week_start("date").alias("week_start")).distinct())
        breadth = BR.breadth_from_enriched(listed.join(days, "date", "left_semi"))
        rotation = BR.sector_rotation_from_enriched(listed.where(F.col("date") >= F.lit(first)), symbols).join(weeks, "week_start", "left_semi")
    store.upsert("indicators", I.indicator_rows(near), keep=I.UNCOMPUTED)
    store.upsert("weekly_risk", S.weekly_risk(weekly))
    store.upsert("weekly_reward", S.weekly_reward(weekly))
    store.upsert("breadth_daily", breadth.withColumn("created_at", F.lit(now).cast("timestamp")), keep=["created_at"])
    store.upsert("sector_rotation", rotation)
    return e, near


def _store(spark: SparkSession, store_dir: str | None) -> Store:
    """The store at ``store_dir``, or a new one under the work folder."""
    return Store(spark, store_dir or fresh_dir(spark, "store"))


def history_backfill(spark: SparkSession, data_dir: str, store_dir: str | None = None, now=None) -> DataFrame:
    """Rebuild every stored table for the full history in one pass from the raw inputs."""
    store = _store(spark, store_dir)
    now = now or dt.datetime.combine(newest_bar_day(spark, data_dir), dt.time(10, 0), dt.timezone.utc)
    bars, trades = read_table(spark, data_dir, "intraday_bars"), read_table(spark, data_dir, "trade_log")
    docs, weights = read_table(spark, data_dir, "fundamental_docs"), read_table(spark, data_dir, "risk_weights")
    bounds = read_table(spark, data_dir, "norm_bounds")
    store.upsert("quarantine_intraday", B.quarantined_intraday_bars(bars))
    store.upsert("quarantine_trades", T.quarantined_trades(trades))
    daily = B.daily_bar_table(bars, read_table(spark, data_dir, "daily_history"))
    daily = B.index_upsert(daily, FD.parse_index_feed(read_table(spark, data_dir, "index_feed")))
    store.upsert("daily_bars", daily)
    daily = store.read("daily_bars")
    master = SY.sync_symbol_master(read_table(spark, data_dir, "symbol_master"),
                                   SY.normalize_symbols(read_table(spark, data_dir, "listing_snapshots")))
    master = SY.register_index_symbol(SY.enrich_sectors(master, docs, now), now, INDEX_SYMBOL)
    store.replace("symbol_master", master)
    store.replace("fundamentals", SY.load_fundamentals(docs))
    store.replace("norm_bounds", bounds)
    store.replace("risk_weights", weights)
    enriched, _ = _derived(store, docs, now)
    plan = P.weekly_plan(S.scored_from_enriched(stocks(enriched), docs, weights, bounds), daily)
    store.upsert("weekly_plan", plan)
    store.upsert("plan_digest", P.plan_digest(store.read("weekly_plan")))
    plans = P.plan_rows(store.read("weekly_plan"))
    outcomes = T.trade_outcomes(plans, trades, daily)
    tuned = TU.retune_weights(plans, outcomes, store.read("weekly_risk")).withColumn(
        "created_at", F.lit(now).cast("timestamp"))
    store.upsert("risk_weights", tuned.select(*weights.columns), keep=["created_at"])
    return store.counts(FACT_TABLES)


def _ranked(snap: DataFrame, monday: dt.date) -> DataFrame:
    """The scored snapshot as ranked candidates of the week that begins on ``monday``."""
    cands = snap.select("symbol", F.lit(monday).alias("week_start"), F.col("score").alias("risk_score"),
                        F.coalesce(F.col("reward_score"), F.lit(0.0)).alias("reward_score"),
                        F.col("close").alias("ref_close"), "atr_14")
    cands = cands.withColumn("rr_ratio", F.when(F.col("risk_score") > 0, F.col("reward_score") / F.col("risk_score")))
    return cands.withColumn("rr_rank", S.rank_in_week(cands))


def new_deployment_run(spark: SparkSession, data_dir: str, store_dir: str | None = None, k: int = 5) -> DataFrame:
    """The first run of a deployment: nothing is stored yet, and the vendor feeds are the only input.

    Writes default settings dated the newest delivered day, the listed symbols
    and the index, their daily bars, all derived tables and that week's plan.
    Returns one row per symbol with its newest bar's day, scores and rank; the
    index, and symbols without bars, have none, and stocks that did not trade in
    that week have no rank.  Repeating the run changes nothing.
    """
    store = _store(spark, store_dir)
    work_dir(spark)
    docs = read_table(spark, data_dir, "fundamental_docs")
    built = B.build_daily_bars(read_table(spark, data_dir, "intraday_bars")).checkpoint()
    as_of = built.agg(F.max("date")).first()[0] or dt.date.today()
    now = dt.datetime.combine(as_of, dt.time(10, 0), dt.timezone.utc)
    none = {name: spark.createDataFrame([], INPUTS[name]) for name in ("symbol_master", "risk_weights", "norm_bounds")}
    store.replace("risk_weights", C.seed_risk_weights(none["risk_weights"], as_of, now))
    store.replace("norm_bounds", C.seed_norm_bounds(none["norm_bounds"], as_of, now))
    master = SY.sync_symbol_master(none["symbol_master"], SY.normalize_symbols(read_table(spark, data_dir, "listing_snapshots")))
    store.replace("symbol_master", SY.register_index_symbol(SY.enrich_sectors(master, docs, now), now, INDEX_SYMBOL))
    store.replace("fundamentals", SY.load_fundamentals(docs))
    weights, bounds, master = (store.read(name) for name in ("risk_weights", "norm_bounds", "symbol_master"))
    listed = built.join(broadcast_if_small(master.select("symbol")), "symbol", "left_semi")
    store.upsert("daily_bars", B.index_upsert(listed, FD.parse_index_feed(read_table(spark, data_dir, "index_feed"))))
    daily = store.read("daily_bars")
    _derived(store, docs, now)

    monday = as_of - dt.timedelta(days=as_of.weekday())
    snap = S.snapshot_scores(stocks(daily), docs, weights, bounds, as_of).checkpoint()
    ranked = _ranked(snap.where(F.col("date") >= F.lit(monday)), monday)
    store.upsert("weekly_plan", P.plan_levels(ranked.where(F.col("rr_rank") <= k)).select(*P.PLAN_COLS))
    store.upsert("plan_digest", P.plan_digest(store.read("weekly_plan").where(F.col("week_start") == F.lit(monday))))
    last = daily.groupBy("symbol").agg(F.max("date").alias("last_date"))
    scores = snap.select("symbol", F.col("score").alias("risk_score"), "bucket", "reward_score")
    return (master.select("symbol", "name", "sector").join(last, "symbol", "left").join(scores, "symbol", "left")
            .join(ranked.select("symbol", "rr_rank"), "symbol", "left")
            .select("symbol", "name", "sector", "last_date", "risk_score", "bucket", "reward_score", "rr_rank"))


def _seed(store: Store, spark: SparkSession, data_dir: str, now) -> None:
    """Start a store from the stored inputs when it is empty, derived tables included."""
    fresh = not store.exists("daily_bars")
    defaults = {"risk_weights": C.seed_risk_weights, "norm_bounds": C.seed_norm_bounds}
    if fresh:
        store.upsert("daily_bars", read_table(spark, data_dir, "daily_history"))
    for name in ("symbol_master", "risk_weights", "norm_bounds"):
        if not store.exists(name):
            table = read_table(spark, data_dir, name)
            # Without settings nothing could be scored: an empty table starts with the defaults.
            if name in defaults and table.isEmpty():
                table = defaults[name](table, now.date(), now)
            store.replace(name, table)
    if fresh:
        docs = read_table(spark, data_dir, "fundamental_docs").where(F.col("fetched_at") <= F.lit(now))
        _derived(store, docs, now)
    if not store.exists("weekly_plan"):
        store.upsert("weekly_plan", read_table(spark, data_dir, "plan_history").select(
            "symbol", "week_start", F.lit(None).cast("double").alias("risk_score"),
            F.lit(None).cast("double").alias("reward_score"), F.lit(None).cast("double").alias("rr_ratio"),
            F.lit(None).cast("int").alias("rr_rank"), F.lit(None).cast("double").alias("ref_close"),
            F.lit(None).cast("double").alias("atr_14"), "entry_min", "entry_max", "stop_loss", "target_1",
            "target_2", "position_sz"))


def touched_days(bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """(symbol, date) of every day that has a usable bar among ``bars``."""
    return B.valid_intraday_bars(bars).select("symbol", local_date("ts", tz).alias("date")).distinct()


def _rebuilt(bars: DataFrame, touched: DataFrame, tz: str) -> DataFrame:
    """Daily bars of the ``touched`` days, from all deliveries in ``bars``."""
    dated = B.valid_intraday_bars(bars).withColumn("date", local_date("ts", tz))
    return B.build_daily_bars(dated.join(broadcast_if_small(touched), ["symbol", "date"], "left_semi").drop("date"), tz)


def _write_changed_bars(store: Store, incoming: DataFrame) -> DataFrame:
    """Write those of the ``incoming`` daily bars that the store does not hold exactly, and return them."""
    incoming = incoming.checkpoint()
    first = incoming.agg(F.min("date")).first()[0]
    # Materialised before the write: afterwards the stored files it came from are replaced.
    changed = incoming if first is None else changed_rows(incoming, store.read_from("daily_bars", first), B.DAILY_COLS).checkpoint()
    store.upsert("daily_bars", changed)
    return changed


# When the last run took place, for a store that has none on record.
LAST_RUN = dt.datetime(2024, 12, 13, 10, tzinfo=dt.timezone.utc)


def catch_up_run(spark: SparkSession, data_dir: str, store_dir: str | None = None, since: dt.datetime = LAST_RUN,
                 tz: str = EXCHANGE_TZ) -> DataFrame:
    """Take in the deliveries received since the last run, and rewrite only the stored rows that they can change.

    An empty store is first filled as a run at ``since`` would have left it; a
    store with runs on record goes on from the newest.  Returns the indicator rows
    written: those of the ``touched`` bars and of the 49 bars after each.  The
    tables then equal those of a full run, and repeating the run changes nothing.
    """
    store = _store(spark, store_dir)
    bars, docs = read_table(spark, data_dir, "intraday_bars"), read_table(spark, data_dir, "fundamental_docs")
    if store.exists("completed_runs"):
        since = store.read("completed_runs").select(F.unix_micros(F.max("run_at"))).first()[0]
    else:
        for name in ("symbol_master", "risk_weights", "norm_bounds"):
            store.replace(name, read_table(spark, data_dir, name))
        known = bars.where(F.col("received_at") <= F.lit(since))
        store.upsert("daily_bars", B.daily_bar_table(known, read_table(spark, data_dir, "daily_history"), tz))
        _derived(store, docs, since)
        since = int(since.timestamp() * 1_000_000)
    new = bars.where(F.col("received_at") > F.timestamp_micros(F.lit(since)))
    touched = touched_days(new, tz).checkpoint()
    _write_changed_bars(store, _rebuilt(bars, touched, tz))
    newest = new.select(F.max("received_at").alias("run_at")).where(F.col("run_at").isNotNull())
    _, rows = _derived(store, docs, dt.datetime.fromtimestamp(since / 1_000_000, dt.timezone.utc), touched=touched)
    if not newest.isEmpty():
        store.upsert("completed_runs", newest)
    return rows.select("symbol", "date", "touched", *I.COMPUTED)


def landed_run(spark: SparkSession, data_dir: str, store_dir: str | None = None, k: int = 5) -> DataFrame:
    """From vendor responses landed as files to every week's plan.

    Loads the files, writes the listed stocks and their daily bars, the index's
    too, then all derived tables and the plans, which it returns.  Stocks that no
    listing names take no part.  A broken file costs only its own rows; the order
    of the files, and repeating the run, change nothing.
    """
    store = _store(spark, store_dir)
    landed.load_landed_files(read_table(spark, data_dir, "landed_files"), store)
    for name in ("risk_weights", "norm_bounds"):
        store.replace(name, read_table(spark, data_dir, name))
    # Of documents fetched at the same time, that with the greatest path is the newest.
    docs = store.read("landed_fundamentals").select(F.col("path").alias("doc_id"), "symbol", "fetched_at", "payload")
    bars = store.read("landed_intraday").withColumnRenamed("fetched_at", "received_at")
    now = bars.agg(F.max("received_at")).first()[0]
    store.upsert("quarantine_intraday", B.quarantined_intraday_bars(bars))
    master = SY.sync_symbol_master(spark.createDataFrame([], INPUTS["symbol_master"]), SY.landed_symbols(store.read("landed_listing")))
    store.replace("symbol_master", SY.register_index_symbol(SY.enrich_sectors(master, docs, now), now, INDEX_SYMBOL))
    store.replace("fundamentals", SY.load_fundamentals(docs))
    listed = store.read("symbol_master").select("symbol").where(F.col("symbol") != INDEX_SYMBOL)
    index = store.read("landed_index").where(F.col("date").isNotNull()).groupBy("symbol", "date").agg(
        F.max(F.struct("fetched_at", "close", "high", "low", "open", "volume")).alias("b")).select("symbol", "date", "b.*").select(*B.DAILY_COLS)
    built = B.build_daily_bars(bars.join(broadcast_if_small(listed), "symbol", "left_semi"))
    store.upsert("daily_bars", built.union(index))
    enriched, _ = _derived(store, docs, now)
    traded = stocks(enriched).select("date").distinct()
    scored = S.scored_from_enriched(stocks(enriched), docs, store.read("risk_weights"), store.read("norm_bounds"))
    store.upsert("weekly_plan", P.weekly_plan(scored, traded, k))
    return store.read("weekly_plan")


def after_close_run(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of=None,
                    tz: str = EXCHANGE_TZ) -> DataFrame:
    """One after-close run: bars and index received by the run, roll-up, merge, then derived tables.

    Days touched by deliveries since the last completed run are rebuilt from
    every delivery received by the run time (16:35 local), so late rows and
    corrections of earlier days land too, and so does what a stopped run left.  Derived tables are rewritten for
    the touched days and weeks only.
    """
    store = _store(spark, store_dir)
    work_dir(spark)
    as_of = dt.date.fromisoformat(str(as_of)) if as_of else newest_bar_day(spark, data_dir)
    run_at = dt.datetime.combine(as_of, dt.time(9, 35), dt.timezone.utc)
    _seed(store, spark, data_dir, run_at)
    bars = read_table(spark, data_dir, "intraday_bars").where(F.col("received_at") <= F.lit(run_at))
    # Everything received since the last run that ended; a run that stopped half-way is made up for.
    done = store.read("completed_runs").where(F.col("run_at") < F.lit(run_at)).agg(F.max("run_at")).first()[0] if store.exists("completed_runs") else None
    today = bars if done is None else bars.where(F.col("received_at") > F.lit(done))
    store.upsert("quarantine_intraday", B.quarantined_intraday_bars(today))
    touched = touched_days(today, tz)
    store.replace("symbol_master", SY.register_index_symbol(store.read("symbol_master"), run_at, INDEX_SYMBOL))
    feed = read_table(spark, data_dir, "index_feed").where(F.col("fetched_at") <= F.lit(run_at + dt.timedelta(hours=1)))
    incoming = _rebuilt(bars, touched, tz).union(B.index_updates(store.read("daily_bars"), FD.parse_index_feed(feed)))
    changed = _write_changed_bars(store, incoming)
    docs = read_table(spark, data_dir, "fundamental_docs").where(F.col("fetched_at") <= F.lit(run_at))
    _derived(store, docs, run_at, touched=changed.select("symbol", "date").union(touched).distinct())
    store.upsert("completed_runs", spark.createDataFrame([(run_at,)], "run_at timestamp"))
    return spark.createDataFrame([(as_of, changed.count())], "as_of date, changed_daily_rows bigint")


def morning_run(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of=None, k: int = 5) -> DataFrame:
    """Morning run: symbol sync (and fundamentals on Mondays), retune from last week, this week's plan.

    The plan sees bars before ``as_of`` only: each symbol's newest bar before
    the run day, scored under the settings in force on ``as_of``.
    """
    store = _store(spark, store_dir)
    work_dir(spark)
    as_of = dt.date.fromisoformat(str(as_of)) if as_of else newest_bar_day(spark, data_dir)
    now = dt.datetime.combine(as_of, dt.time(1, 0), dt.timezone.utc)
    _seed(store, spark, data_dir, now)
    listing = read_table(spark, data_dir, "listing_snapshots").where(F.col("fetched_at") <= F.lit(now))
    docs = read_table(spark, data_dir, "fundamental_docs").where(F.col("fetched_at") <= F.lit(now))
    master = store.read("symbol_master")
    if as_of.weekday() == 0:
        master = SY.seed_symbol_master(master, SY.split_tickers(listing), now)
        master = SY.enrich_sectors(master, docs, now)
        store.replace("fundamentals", SY.load_fundamentals(docs))
    else:
        master = SY.sync_symbol_master(master, SY.normalize_symbols(listing))
    store.replace("symbol_master", master)

    last_week = monday_before(as_of)
    daily = store.read("daily_bars")
    plans = P.plan_rows(store.read("weekly_plan")).where(F.col("week_start") == F.lit(last_week))
    # A trade still open at this hour has no exit yet.
    trades = read_table(spark, data_dir, "trade_log").where(F.col("ts_open") <= F.lit(now))
    closed = F.col("ts_close") <= F.lit(now)
    trades = trades.withColumns({"exit_price": F.when(closed | F.col("ts_close").isNull(), F.col("exit_price")), "ts_close": F.when(closed, F.col("ts_close"))})
    risk = store.read("weekly_risk") if store.exists("weekly_risk") else None
    if risk is not None:
        tuned = TU.retune_weights(plans, T.trade_outcomes(plans, trades, daily), risk).withColumn(
            "created_at", F.lit(now).cast("timestamp"))
        store.upsert("risk_weights", tuned.select(*store.read("risk_weights").columns), keep=["created_at"])

    monday = as_of - dt.timedelta(days=as_of.weekday())
    before = as_of - dt.timedelta(days=1)
    weights, bounds = store.read("risk_weights"), store.read("norm_bounds")
    # Bars before the run day, settings of the run day; a stock that did not trade in the last week is no candidate.
    seen = stocks(_with_beta(store, daily)).where(F.col("date") <= F.lit(before))
    snap = S.snapshot_scores(seen, docs, weights, bounds, as_of).where(F.col("date") >= F.lit(monday - dt.timedelta(days=7)))
    ranked = _ranked(snap, monday).where(F.col("rr_rank") <= k)
    plan = P.plan_levels(ranked).select(*P.PLAN_COLS)
    # A week is planned once: a later run of the same week keeps its picks.
    if store.read("weekly_plan").where(F.col("week_start") == F.lit(monday)).isEmpty():
        store.upsert("weekly_plan", plan)
    digest = P.plan_digest(store.read("weekly_plan").where(F.col("week_start") == F.lit(monday)))
    store.upsert("plan_digest", digest)
    return store.read("plan_digest").where(F.col("week_start") == F.lit(monday))
