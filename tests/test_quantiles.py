"""The distributed exact median equals Spark's exact percentile, also on a hot, tie-heavy group."""

import random

import pytest
from pyspark.sql import functions as F

from equiscan.operators.quantiles import exact_median


def _rows():
    rnd = random.Random(7)
    rows = [("hot", float(rnd.choice([0.0, 0.0, 0.0, 1.5, -2.0]) + rnd.random() * (i % 3))) for i in range(4000)]
    rows += [("hot", 0.0)] * 3000  # one value repeated many times
    rows += [("even", float(x)) for x in (4, 1, 3, 2)]
    rows += [("one", 5.0), ("nulls", None), ("nulls", 7.0), ("empty", None)]
    return rows


def test_matches_percentile(spark):
    df = spark.createDataFrame(_rows(), "k string, x double").repartition(6)
    want = {r.k: r.m for r in df.where("x IS NOT NULL").groupBy("k").agg(F.percentile("x", 0.5).alias("m")).collect()}
    got = {r.k: r.median for r in exact_median(df, ["k"], "x").collect()}
    assert set(got) == set(want) == {"hot", "even", "one", "nulls"}
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)
    assert got["even"] == 2.5


def _scores():
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        reward = rnd.choice([0.5, 0.5, 0.25]) if i % 4 == 0 else round(rnd.random(), 3)  # many ties
        rows.append(("2024-01-08", f"S{i:05d}", reward, round(rnd.random(), 2)))
    rows += [("2024-01-15", "A", 0.1, 0.2), ("2024-01-15", "B", 0.1, 0.1), ("2024-01-15", "C", None, 0.1)]
    return rows


def test_rank_matches_window(spark):
    from pyspark.sql import Window

    from equiscan.operators.quantiles import rank_within

    df = spark.createDataFrame(_scores(), "week_start string, symbol string, reward_score double, risk_score double")
    order = [F.desc("reward_score"), F.asc("risk_score"), F.asc("symbol")]
    want = {(r.week_start, r.symbol): r.rk for r in df.withColumn(
        "rk", F.row_number().over(Window.partitionBy("week_start").orderBy(*order))).collect()}
    got = {(r.week_start, r.symbol): r.rank for r in rank_within(
        df.repartition(5), ["week_start"], order).collect()}
    assert got == want
    assert got[("2024-01-15", "B")] == 1 and got[("2024-01-15", "C")] == 3
