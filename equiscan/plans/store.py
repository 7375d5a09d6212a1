"""The stored tables of a deployment, as Parquet folders under one root.

Fact tables are partitioned by month of their date (``period``) and upserted
partition by partition; small dimension and settings tables are rewritten whole
through a staged copy.  Files are sorted by key within partitions so date and
symbol filters prune row groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.operators.merge import changed_rows, upsert_columns, upsert_replace
from equiscan.sources.tables import fresh_dir, path_exists, remove_own_dir, upsert_partitions

PERIOD = "period"

# name -> (key columns, date column that sets the month partition; None for whole-table rewrites)
LAYOUT: dict[str, tuple[list[str], str | None]] = {
    "daily_bars": (["symbol", "date"], "date"),
    "indicators": (["symbol", "date"], "date"),
    "weekly_risk": (["symbol", "week_start"], "week_start"),
    "weekly_reward": (["symbol", "week_start"], "week_start"),
    "weekly_plan": (["symbol", "week_start"], "week_start"),
    "plan_digest": (["week_start"], "week_start"),
    "breadth_daily": (["date"], "date"),
    "sector_rotation": (["week_start", "sector"], "week_start"),
    "quarantine_intraday": ([], "received_at"),
    "quarantine_trades": ([], "ts_open"),
    "symbol_master": (["symbol"], None),
    "fundamentals": (["symbol"], None),
    "risk_weights": (["effective_from"], None),
    "norm_bounds": (["effective_from"], None),
    "completed_runs": (["run_at"], None),
    "landed_listing": (["path", "pos"], "fetched_at"),
    "landed_fundamentals": (["path", "pos"], "fetched_at"),
    "landed_intraday": (["path", "pos"], "fetched_at"),
    "landed_index": (["path", "pos"], "fetched_at"),
    "landed_rejected": (["path"], None),
}


def _replace_equal_rows(cur: DataFrame, upd: DataFrame) -> DataFrame:
    """Keyless log tables: rows equal to an incoming row are replaced by the incoming copies."""
    cols = list(cur.columns)
    return changed_rows(cur, upd, cols).unionByName(upd.select(*cols))


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def _schema_path(self, name: str) -> str:
        return f"{self.path(name)}/_schema"

    def _save_schema(self, name: str, schema: T.StructType) -> None:
        """Keep the table's schema beside its files, so an empty table still reads back."""
        self.spark.createDataFrame([(schema.json(),)], "s string").coalesce(1).write.mode("overwrite").text(
            self._schema_path(name))

    def read(self, name: str) -> DataFrame:
        schema = None
        if path_exists(self.spark, self._schema_path(name)):
            schema = T.StructType.fromJson(json.loads(self.spark.read.text(self._schema_path(name)).first()[0]))
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        df = reader.parquet(self.path(name))
        return df.drop(PERIOD) if PERIOD in df.columns else df

    def read_from(self, name: str, day) -> DataFrame:
        """Rows of a fact table dated ``day`` or later; months before it are not read."""
        date = LAYOUT[name][1]
        schema = T.StructType([*self.read(name).schema, T.StructField(PERIOD, T.DateType())])
        since = F.lit(day).cast("date")
        rows = self.spark.read.schema(schema).parquet(self.path(name)).where(F.col(PERIOD) >= F.trunc(since, "month"))
        return rows.where(F.col(date) >= since).drop(PERIOD)

    def _with_period(self, name: str, df: DataFrame) -> DataFrame:
        col = LAYOUT[name][1]
        return df.withColumn(PERIOD, F.trunc(F.to_date(F.col(col)), "month"))

    def upsert(self, name: str, updates: DataFrame, keep: Sequence[str] = ()) -> None:
        """Insert or replace rows by key; columns in ``keep`` keep their stored values on a match."""
        keys, period_col = LAYOUT[name]
        if period_col is None:
            current = self.read(name) if self.exists(name) else updates.limit(0)
            self.replace(name, self._merge(keys, keep)(current, updates.select(*current.columns)))
            return
        upd = self._with_period(name, updates)
        merge = self._merge(keys, keep) if keys else _replace_equal_rows
        fresh = not self.exists(name)
        upsert_partitions(self.spark, upd, self.path(name), PERIOD, merge, sort_within=keys)
        if fresh:
            self._save_schema(name, upd.schema)

    @staticmethod
    def _merge(keys: Sequence[str], keep: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
        if not keep:
            return lambda cur, upd: upsert_replace(cur, upd.select(*cur.columns), keys)

        def merge(cur: DataFrame, upd: DataFrame) -> DataFrame:
            cols = [c for c in cur.columns if c not in keys and c not in keep]
            return upsert_columns(cur, upd, keys, cols)
        return merge

    def replace(self, name: str, df: DataFrame) -> None:
        """Rewrite a small table whole; staged first because ``df`` may read the table itself."""
        stage = fresh_dir(self.spark, "stage")
        df.write.mode("overwrite").parquet(stage)
        self.spark.read.schema(df.schema).parquet(stage).write.mode("overwrite").parquet(self.path(name))
        self._save_schema(name, df.schema)
        remove_own_dir(self.spark, stage)

    def counts(self, names: Sequence[str]) -> DataFrame:
        rows = [(n, self.read(n).count()) for n in names if self.exists(n)]
        return self.spark.createDataFrame(rows, "table_name string, n_rows bigint")
