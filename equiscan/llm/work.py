"""Intermediate tables in the folder that all executors share.

Writing a result and reading it back cuts its lineage: a lost executor costs
only the tasks it ran, and later steps never repeat earlier ones.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``.

    Only a session on this one machine may go without the setting; it gets a
    temporary folder.  On a cluster a machine's own folder would lose data, so a
    missing setting is an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def texts_in(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """The texts of a batch one by one: a batch may hold a whole file's, and a list of them would double it."""
    return (text.as_py() for text in batch["text"])


def staged(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet and read back with the same columns; shuffle files of its query go as soon as it is written."""
    spark = df.sparkSession
    path = shared_folder(spark)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
