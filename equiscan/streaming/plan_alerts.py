"""Live alerts: each planned symbol once per level, as soon as a delivered bar touches it.

Deliveries that touch a level of a plan in force are grouped by plan.  The state of
a plan is the set of levels already reported, one number; Spark stores it with the
stream's progress, so a restart after any batch neither loses nor repeats an alert.
Plans are read when the stream starts: restart it after planning a week.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from equiscan import EXCHANGE_TZ
from equiscan.functions import local_date, week_start
from equiscan.operators import bars as B
from equiscan.operators.joins import broadcast_if_small
from equiscan.operators.merge import one_row_per_key
from equiscan.sources.schemas import INTRADAY_BARS

PLAN_KEY = ["symbol", "week_start"]
LEVELS = ["ENTRY", "SL", "TP1", "TP2"]
ALERT = "symbol string, week_start date, level string, alerted_at timestamp, ts timestamp"


def touches(bars: DataFrame, plans: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """(symbol, week_start, received_at, ts, levels) of every valid delivery that touches a level of its week's plan.

    ``levels`` has bit i set for the i-th of ``LEVELS``.  A NULL level is never touched.
    """
    p = one_row_per_key(plans.select(*PLAN_KEY, "entry_min", "entry_max", "stop_loss", "target_1", "target_2"), PLAN_KEY)
    lo, hi, day = F.col("low"), F.col("high"), F.col("__day")
    tests = [(lo <= F.col("entry_max")) & (hi >= F.col("entry_min")), lo <= F.col("stop_loss"),
             hi >= F.col("target_1"), hi >= F.col("target_2")]
    levels = sum(F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests))
    seen = B.valid_intraday_bars(bars).withColumn("__day", local_date("ts", tz)).withColumn("week_start", week_start(day))
    seen = seen.where(day <= F.date_add("week_start", 4)).join(broadcast_if_small(p), PLAN_KEY)
    return seen.select(*PLAN_KEY, "received_at", "ts", levels.alias("levels")).where(F.col("levels") > 0)


def _new_alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first delivery of each level not reported yet; a batch's rows come in no order."""
    sent = state.get[0] if state.exists else 0
    first: dict[int, tuple] = {}
    for rows in batches:
        for i in range(len(LEVELS)):
            found = rows[(rows["levels"].to_numpy() >> i & 1).astype(bool)]
            if not sent >> i & 1 and len(found):
                best = found.sort_values(["received_at", "ts"]).iloc[0]
                first[i] = min(first.get(i, (best["received_at"], best["ts"])), (best["received_at"], best["ts"]))
    if first:
        state.update((sent | sum(1 << i for i in first),))
        yield pd.DataFrame([(*key, LEVELS[i], *when) for i, when in first.items()],
                           columns=["symbol", "week_start", "level", "alerted_at", "ts"])


def start_alert_stream(spark: SparkSession, source: str, plans: DataFrame, out: str, checkpoint: str,
                       files_per_batch: int = 1, tz: str = EXCHANGE_TZ, available_now: bool = True) -> StreamingQuery:
    """Report alerts on bars landing as Parquet files under ``source`` into the table at ``out``."""
    bars = spark.readStream.schema(INTRADAY_BARS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    alerts = touches(bars, plans, tz).groupBy(*PLAN_KEY).applyInPandasWithState(
        _new_alerts, ALERT, "sent int", "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def sent_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert reported so far, one row per plan and level."""
    return spark.read.schema(ALERT).parquet(out)
