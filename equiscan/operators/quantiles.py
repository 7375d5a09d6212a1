"""Exact ranks and medians of groups too large for one task.

Rows are range-partitioned by group and order, numbered within their partition,
and shifted by how many rows of their group lie in earlier partitions.  A hot
group is thereby spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.sources.tables import work_dir


def _running_total(df: DataFrame, group_cols: Sequence[str], order: Sequence, weight: str, out_col: str) -> DataFrame:
    """Add the sum of ``weight`` over each row and those before it in its group by ``order``.

    The ranges are checkpointed, so that both passes see the same ones.
    """
    g = list(group_cols)
    work_dir(df.sparkSession)
    ranges = df.repartitionByRange(*g, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy(*g, "__part").agg(F.sum(weight).alias("__c"))
    before = Window.partitionBy(*g).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("__off", F.coalesce(F.sum("__c").over(before), F.lit(0))).drop("__c")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in [*g, "__part"]]
    so_far = Window.partitionBy(*g, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn("__n", F.sum(weight).over(so_far)).alias("r").join(offsets.alias("o"), same, "left")
    return summed.select(*[F.col(f"r.{c}") for c in df.columns], (F.col("__n") + F.col("__off")).alias(out_col))


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence, out_col: str = "rank") -> DataFrame:
    """Add 1, 2, 3... within each group by ``order``, a full order if ranks must be reproducible."""
    ranked = _running_total(df.withColumn("__one", F.lit(1)), group_cols, order, "__one", out_col)
    return ranked.drop("__one").withColumn(out_col, F.col(out_col).cast("int"))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """One row per group that has a non-NULL value: the group keys and the exact median.

    Equal values are counted where they are read, so however frequent a value is,
    one row of it per task moves.
    """
    g = list(group_cols)
    values = df.select(*g, F.col(value_col).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    counted = _running_total(values.groupBy(*g, "__v").agg(F.count(F.lit(1)).alias("__n")), g, [F.asc("__v")], "__n", "__upto")
    sizes = counted.groupBy(*g).agg(F.max("__upto").alias("__size"))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}")) for c in g]
    rows = counted.alias("v").join(sizes.alias("s"), same).select(*[F.col(f"v.{c}") for c in g], "__v", "__upto", "__size")
    # The two middle values, equal if their number is odd.
    low = F.min(F.when(2 * F.col("__upto") >= F.col("__size"), F.col("__v")))
    high = F.min(F.when(2 * F.col("__upto") > F.col("__size"), F.col("__v")))
    return rows.groupBy(*g).agg((low + (high - low) * 0.5).alias(out_col))
