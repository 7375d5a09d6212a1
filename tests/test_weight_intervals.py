"""Resampled weights against a bootstrap written as a plain loop."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiscan.operators import tuning as TU
from equiscan.operators import weight_intervals as WI
from equiscan.operators.scoring import RISK_FACTORS
from equiscan.plans import jobs

MONDAY = dt.date(2024, 1, 8)
SAMPLES = "symbol string, week_start date, id bigint, r_multiple double, " + ", ".join(f"{f} double" for f in RISK_FACTORS)
RETUNED = "effective_from date, w_rsi double, w_atr double, w_beta double, w_der double"


def samples(rng, symbols=12, outlier=0.0):
    rows = []
    for s in range(symbols):
        factors = [round(rng.random(), 3) for _ in range(3)]
        for i in range(rng.randrange(1, 4)):
            r = factors[0] * 2 - factors[1] + rng.gauss(0, 0.5) + (outlier if s == 0 else 0)
            rows.append((f"S{s:03d}", MONDAY, s * 10 + i, r, factors[0], factors[1], 0.5, factors[2]))
    return rows


def by_loop(rows, rng, times):
    """Weights of resamples drawn and correlated one by one."""
    symbols = sorted({r[0] for r in rows})
    out = []
    for _ in range(times):
        taken = dict(zip(symbols, rng.poisson(1, len(symbols))))
        x = np.array([r[3:] for r in rows for _ in range(taken[r[0]])])
        if len(x) < 5:
            out.append([0.3, 0.3, 0.2, 0.2])
            continue
        varies = [len(set(x[:, i])) > 1 for i in range(5)]
        c = np.array([max(0.0, np.corrcoef(x[:, 0], x[:, i])[0, 1]) if varies[0] and varies[i] else 0.0 for i in range(1, 5)])
        w = np.clip(c / (c.sum() or 1), 0.1, 0.5)
        out.append(w / w.sum())
    return np.array(out)


def intervals(spark, rows, seed=1):
    retuned = spark.createDataFrame([(MONDAY + dt.timedelta(days=14), 0.4, 0.3, 0.2, 0.1)], RETUNED)
    got = WI.weight_intervals(spark.createDataFrame(rows, SAMPLES), retuned, seed).collect()
    return {r.factor: r for r in got}


@pytest.mark.parametrize("symbols,outlier", [(12, 0.0), (12, 1e6), (3, 0.0), (1, 0.0)])
def test_ends_lie_within_the_allowed_quantiles(spark, symbols, outlier):
    rows = samples(random.Random(symbols), symbols, outlier)
    got = intervals(spark, rows)
    drawn = by_loop(rows, np.random.default_rng(0), 20_000)
    for i, factor in enumerate(WI.FACTORS):
        r, w = got[factor], drawn[:, i]
        assert r.n_plans == symbols and r.weight == [0.4, 0.3, 0.2, 0.1][i]
        assert (w < r.w_low - 1e-9).mean() <= 0.05 and (w <= r.w_low + 1e-9).mean() >= 0.005
        assert (w > r.w_high + 1e-9).mean() <= 0.05 and (w >= r.w_high - 1e-9).mean() >= 0.005


def test_same_seed_same_rows_in_any_order(spark):
    rows = samples(random.Random(2))
    again = intervals(spark, rows[::-1])
    first = intervals(spark, rows)
    assert {f: (pytest.approx(r.w_low), pytest.approx(r.w_high)) for f, r in again.items()} == {f: (r.w_low, r.w_high) for f, r in first.items()}
    assert intervals(spark, rows, seed=2) != first


def test_symbols_are_taken_once_on_average_and_independently(spark):
    draws = spark.range(200_000).select(F.col("id").alias("resample"), F.lit(MONDAY).alias("week_start"), F.lit("AAAA").alias("symbol"))
    both = draws.select(WI.times_taken(1).alias("a"), "resample", "week_start", F.lit("BBBB").alias("symbol")).withColumn("b", WI.times_taken(1))
    r = both.select(F.avg("a"), F.var_pop("a"), F.avg((F.col("a") == 0).cast("int")), F.corr("a", "b")).first()
    assert tuple(r) == (pytest.approx(1, abs=0.01), pytest.approx(1, abs=0.02), pytest.approx(np.exp(-1), abs=0.005), pytest.approx(0, abs=0.01))


def test_every_tuned_week_has_four_intervals_that_hold_its_weight_or_defaults(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.weight_intervals(spark, folder).collect()
    weeks = {r.week_start for r in jobs.tuning_samples(spark, folder).select("week_start").distinct().collect()}
    assert len(rows) == 4 * len(weeks) and {r.week_start for r in rows} == weeks
    assert all(TU.W_MIN / 1.6 <= r.w_low <= r.w_high <= 0.7 for r in rows)
