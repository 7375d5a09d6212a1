"""Streaming load of the index feed, merged by date into the daily bar table.

The feed is read as a file stream; ``foreachBatch`` parses each batch and merges
it into the index rows seen so far, the later fetch of a date winning.  The
merged index rows (one per trading day, a calendar-bounded table) are written as
a new version per batch id, so a replayed batch rewrites its own version and a
restart resumes from the checkpoint.  The daily bar table is the stored history
with the newest version upserted above the history's high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equiscan import INDEX_SYMBOL
from equiscan.operators.bars import index_upsert
from equiscan.operators.merge import newest_per_key
from equiscan.sources.feeds import parse_index_feed
from equiscan.sources.schemas import INDEX_FEED
from equiscan.sources.tables import path_exists

COLS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def _versions(spark: SparkSession, out: str) -> DataFrame | None:
    path = f"{out}/index_rows"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def process_batch(batch: DataFrame, batch_id: int, out: str, symbol: str = INDEX_SYMBOL) -> None:
    spark = batch.sparkSession
    fresh = parse_index_feed(batch, symbol, keep_fetch=True)
    prior = _versions(spark, out)
    rows = fresh
    if prior is not None:
        prev = prior.where(F.col("version") < batch_id)
        newest = prev.agg(F.max("version")).first()[0]
        if newest is not None:
            rows = prev.where(F.col("version") == newest).drop("version").unionByName(fresh)
    merged = newest_per_key(rows, ["date"], [F.col("fetched_at"), F.col("close"), F.col("high")])
    (merged.withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{out}/index_rows"))


def start_index_stream(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1,
                       symbol: str = INDEX_SYMBOL) -> StreamingQuery:
    stream = spark.readStream.schema(INDEX_FEED).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out, symbol))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_index_rows(spark: SparkSession, out: str) -> DataFrame:
    v = spark.read.parquet(f"{out}/index_rows")
    newest = v.agg(F.max("version")).first()[0]
    return v.where(F.col("version") == newest).drop("version")


def daily_with_index(history: DataFrame, index_rows: DataFrame, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Stored history with the streamed index rows upserted above its high-water mark."""
    return index_upsert(history, index_rows.select(*COLS), symbol)
