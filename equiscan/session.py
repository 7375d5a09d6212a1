"""A Spark session with the settings these jobs are tuned for.

Adaptive execution re-plans joins and partition counts from actual sizes, and
splits skewed partitions (one symbol may hold a large share of trades).  Input
splits and shuffle partitions target about 128 MB.  Settings already present
in the cluster's configuration win over these defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "equiscan", master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings are fixed once the session runs
                pass
    return spark
