"""Reading and writing stored tables as Parquet.

Parquet has no MERGE, so an upsert rewrites only the partitions it touches:
the affected partitions are merged, staged at a fresh path, then written back
with dynamic partition overwrite.  A plan never overwrites the path it reads.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.sources.schemas import INPUTS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(base_dir, name))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for staged writes, stream checkpoints and lineage cuts.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    which on a cluster names shared storage.  A session on one machine may go
    without either and gets a temporary folder; on a cluster that is an error, as
    executors would write to their own disks.  The folder is
    also registered as the context's checkpoint folder, so ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="equiscan-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the work folder (not yet created)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Looked up in the file system that Spark itself would use for ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def _by_partition(df: DataFrame, partition_by: Sequence[str], sort_within: Sequence[str]) -> DataFrame:
    """Rows of a partition together, but a large one split over several tasks, each sorted."""
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_within)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> None:
    """Overwrite a whole table; files are clustered by ``sort_within`` for range pruning."""
    out = df
    if partition_by:
        out = _by_partition(out, partition_by, sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    partition_col: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    sort_within: Sequence[str] = (),
) -> None:
    """Merge ``updates`` into the Parquet table at ``path``, one partition at a time.

    ``merge(current_rows, updates)`` returns the new rows of the affected
    partitions.  Only partitions that ``updates`` touches are read and replaced;
    the rest of the table is not rewritten.  The merged rows are staged at a
    fresh path first, so the final write never reads from its own target.
    """
    if not path_exists(spark, path):
        write_table(merge(updates.limit(0), updates), path, [partition_col], sort_within)
        return
    current = spark.read.schema(updates.schema).parquet(path)
    touched = updates.select(partition_col).distinct()
    # Rows without a date form a partition too, whose key is NULL.
    affected = current.join(touched, current[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
    merged = merge(affected, updates)
    stage = fresh_dir(spark, "stage")
    write_table(merged, stage, [partition_col], sort_within)
    staged = _by_partition(spark.read.schema(merged.schema).parquet(stage), [partition_col], sort_within)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    remove_own_dir(spark, stage)
