"""Runs that take in only what is new leave the same tables as full ones."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from equiscan.plans import jobs, runs
from equiscan.plans.equivalent_sql import CATCH_UP_RUN_SQL, WEEKLY_PLAN_SQL
from equiscan.plans.store import Store
from equiscan.sources import landed
from equiscan.sources.tables import read_table
from tests.helpers import duck_over, duck_rows, rows_of

UTC = dt.timezone.utc
DERIVED = ["indicators", "weekly_risk", "weekly_reward", "breadth_daily", "sector_rotation", "daily_bars"]


def tables(store):
    return {n: rows_of(store.read(n).drop("created_at").collect()) for n in DERIVED}


@pytest.mark.parametrize("name", ["odd"])
def test_catching_up_equals_a_full_run_and_returns_what_can_change(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    caught_up, full = Store(spark, str(tmp_path / "caught_up")), Store(spark, str(tmp_path / "full"))
    found = runs.catch_up_run(spark, folder, caught_up.root)
    cols, expected = duck_rows(duck_over(folder), CATCH_UP_RUN_SQL)
    assert found.columns == cols and rows_of(found.collect()) == expected and expected
    # A store whose first run already sees everything.
    runs.catch_up_run(spark, folder, full.root, since=dt.datetime(2030, 1, 1, tzinfo=UTC))
    state = tables(caught_up)
    assert state == tables(full)
    assert runs.catch_up_run(spark, folder, caught_up.root).count() == 0
    assert tables(caught_up) == state


def test_plans_from_landed_files_equal_those_from_the_same_feeds(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store = Store(spark, str(tmp_path / "store"))
    plan = runs.landed_run(spark, folder, store.root)
    rows = jobs.landed_feed_load(spark, folder)
    con = duck_over(folder)

    def view(name, frame):
        frame.coalesce(1).write.parquet(str(tmp_path / name))
        instants = ", ".join(f"{c}::TIMESTAMPTZ AS {c}" for c, t in frame.dtypes if t == "timestamp")  # Spark writes them without a zone
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * {f'REPLACE ({instants})' if instants else ''} FROM '{tmp_path / name}/*.parquet'")

    stock = F.lower("type").contains("stock")
    listed = rows.where((F.col("feed") == "listing") & stock).select(F.regexp_replace("symbol", r"^(.*?)\.JK", "$1").alias("symbol")).distinct()
    view("intraday_bars", rows.where(F.col("feed") == "intraday").join(listed, "symbol", "left_semi").select(
        "symbol", "ts", *landed.PRICES, F.col("fetched_at").alias("received_at")))
    order = F.dense_rank().over(Window.orderBy("path"))
    view("fundamental_docs", rows.where(F.col("feed") == "fundamentals").select(order.alias("doc_id"), "symbol", "fetched_at", "payload"))
    view("daily_history", read_table(spark, folder, "daily_history").limit(0))
    cols, expected = duck_rows(con, WEEKLY_PLAN_SQL)
    assert plan.columns == cols and rows_of(plan.collect()) == expected and expected
    before = tables(store)
    assert rows_of(runs.landed_run(spark, folder, store.root).collect()) == expected and tables(store) == before
    assert "^CMPX" in {r.symbol for r in store.read("daily_bars").select("symbol").distinct().collect()}


def test_stored_beta_enters_the_risk_scores(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    store = Store(spark, str(tmp_path / "store"))
    since = dt.datetime(2030, 1, 1, tzinfo=UTC)
    runs.catch_up_run(spark, folder, store.root, since=since)
    assert store.read("weekly_risk").where(F.abs(F.col("beta_norm") - 0.5) > 1e-9).isEmpty()
    jobs.fill_declared_indicators(spark, folder, store.root)
    docs = read_table(spark, folder, "fundamental_docs")
    runs._derived(store, docs, since)
    assert store.read("weekly_risk").select("beta_norm").distinct().count() > 1
