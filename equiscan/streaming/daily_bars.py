"""Streaming roll-up of intraday deliveries into daily bars.

Each micro-batch is handled by ``foreachBatch`` against three Parquet tables
under one output folder:

* ``quarantine`` - rows that fail validation, with their reason;
* ``deliveries`` - every valid delivery, partitioned by local day and batch;
* ``changes``    - the daily bars a batch changed, partitioned by batch.

A batch writes only partitions named by its own batch id, with dynamic
partition overwrite, so replaying a batch after a restart rewrites the same
files: nothing is lost or counted twice.  The days a batch touches are rebuilt
from all deliveries of those days with the batch roll-up itself, so corrections
and late rows land exactly as in batch.  The current table is the newest change
of every (symbol, day).

However late a row arrives, its day is rebuilt: the stored deliveries are the
state, so nothing needs to be dropped to bound it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equiscan import EXCHANGE_TZ
from equiscan.functions import local_date
from equiscan.operators import bars as B
from equiscan.sources.schemas import INTRADAY_BARS


def _write_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def process_batch(batch: DataFrame, batch_id: int, out: str, tz: str = EXCHANGE_TZ) -> None:
    """Validate, log and roll up one micro-batch (idempotent per batch id)."""
    spark = batch.sparkSession
    bid = F.lit(batch_id).cast("bigint")
    checked = batch.select(*B.BAR_COLS, B.intraday_reason().alias("reason")).persist()
    try:
        _write_partitions(checked.where(F.col("reason").isNotNull()).withColumn("batch_id", bid),
                          f"{out}/quarantine", ["batch_id"])
        good = checked.where(F.col("reason").isNull()).drop("reason").withColumn("date", local_date("ts", tz))
        _write_partitions(good.withColumn("batch_id", bid), f"{out}/deliveries", ["date", "batch_id"])
        touched = good.select("symbol", "date").distinct()
        log = spark.read.parquet(f"{out}/deliveries").where(F.col("batch_id") <= batch_id)
        # Deliveries of the touched days only: the date filter prunes partitions.
        days = [r[0] for r in touched.select("date").distinct().collect()]
        if not days:
            return
        affected = log.where(F.col("date").isin(days)).join(touched, ["symbol", "date"], "left_semi")
        rebuilt = B.daily_bars(B.dedupe_intraday_bars(affected.select(*B.BAR_COLS), tz).drop("n_deliveries"), tz)
        _write_partitions(rebuilt.withColumn("batch_id", bid), f"{out}/changes", ["batch_id"])
    finally:
        checked.unpersist()


def start_daily_bar_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int = 1, tz: str = EXCHANGE_TZ,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files landing under ``source``."""
    stream = (spark.readStream.schema(INTRADAY_BARS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out, tz))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_daily_bars(spark: SparkSession, out: str) -> DataFrame:
    """The daily bars after every processed batch: the newest change of each (symbol, day)."""
    changes = spark.read.parquet(f"{out}/changes")
    w = Window.partitionBy("symbol", "date").orderBy(F.desc("batch_id"))
    return changes.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").select(*B.DAILY_COLS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine")
