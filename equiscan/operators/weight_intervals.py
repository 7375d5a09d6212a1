"""How certain retuned risk weights are, by resampling the plans they came from.

Each resample takes every planned symbol a random number of times.  Correlations
only need sums, so a symbol's samples shrink to one row of sums first, and a
resample adds these up as often as it took the symbol.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.operators.config import DEFAULT_WEIGHTS
from equiscan.operators.scoring import RISK_FACTORS
from equiscan.operators.tuning import MIN_SAMPLES, WEIGHT_COLS, weights_from_correlations

RESAMPLES = 2000
# Shares of a Poisson distribution with mean 1 at or below 0, 1, 2...; beyond these, less than one in 10^15.
POISSON = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))
FACTORS = ["rsi", "atr", "beta", "der"]
# Values that differ by less are one value.
ONE_VALUE = 1e-6


def times_taken(seed: int) -> Column:
    """How often a resample takes a symbol: Poisson with mean 1, the same for the same seed whatever the row order."""
    bits = F.xxhash64(F.lit(seed), "resample", F.unix_date("week_start"), "symbol")
    share = F.shiftrightunsigned(bits, 11) * 2.0**-53
    return F.size(F.filter(F.array(*[F.lit(p) for p in POISSON]), lambda p: p <= share))


def weight_intervals(samples: DataFrame, retuned: DataFrame, seed: int = 1, resamples: int = RESAMPLES) -> DataFrame:
    """Per week of ``samples`` and factor: the retuned weight and the interval that holds 95 % of resampled weights.

    ``samples`` are tuning samples, ``retuned`` the weights made of them.  With 2000
    resamples the ends lie between the .5 % and 5 % quantiles on their side, but
    for less than one time in a million.
    """
    values = [*RISK_FACTORS, "r_multiple"]
    weeks = samples.groupBy("week_start").agg(F.count_distinct("symbol").alias("n_plans"), *[F.avg(v).alias(f"mean_{v}") for v in values])
    # Sums of deviations from the week's mean lose no digits when squared.  A row a week: bounded by the calendar.
    near = samples.join(F.broadcast(weeks), "week_start")
    near = near.select("week_start", "symbol", *[(F.col(v) - F.col(f"mean_{v}")).alias(v) for v in values])
    sums = {"n": F.lit(1.0), **{f"s_{v}": F.col(v) for v in values}, **{f"q_{v}": F.col(v) * F.col(v) for v in values},
            **{f"p_{v}": F.col(v) * F.col("r_multiple") for v in RISK_FACTORS}}
    by_symbol = near.groupBy("week_start", "symbol").agg(
        *[F.sum(c).alias(name) for name, c in sums.items()], *[f(v).alias(f"{f.__name__}_{v}") for v in values for f in (F.min, F.max)])

    drawn = by_symbol.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))).withColumn("k", times_taken(seed))
    taken = F.col("k") > 0
    spread = [(F.max(F.when(taken, F.col(f"max_{v}"))) - F.min(F.when(taken, F.col(f"min_{v}")))).alias(f"d_{v}") for v in values]
    total = drawn.groupBy("week_start", "resample").agg(*[F.sum(F.col("k") * F.col(name)).alias(name) for name in sums], *spread)

    def moment(product: str, a: str, b: str) -> Column:
        return F.col(product) - F.col(f"s_{a}") * F.col(f"s_{b}") / F.col("n")

    def correlation(v: str) -> Column:
        varies = (F.col(f"d_{v}") > ONE_VALUE) & (F.col("d_r_multiple") > ONE_VALUE)
        size = F.sqrt(moment(f"q_{v}", v, v) * moment("q_r_multiple", "r_multiple", "r_multiple"))
        return F.when(varies, moment(f"p_{v}", v, "r_multiple") / size).otherwise(0.0)

    total = total.select("week_start", (F.col("n") >= MIN_SAMPLES).alias("enough"), *[correlation(v).alias(v) for v in RISK_FACTORS])
    tuned = weights_from_correlations([F.col(v) for v in RISK_FACTORS])
    weights = [F.struct(F.lit(f).alias("factor"), F.when(F.col("enough"), t).otherwise(DEFAULT_WEIGHTS[w]).alias("w"))
               for f, w, t in zip(FACTORS, WEIGHT_COLS, tuned, strict=True)]
    ends = total.select("week_start", F.explode(F.array(*weights)).alias("e")).select("week_start", "e.*").groupBy("week_start", "factor").agg(
        F.expr("percentile_disc(0.025) within group (order by w)").alias("w_low"),
        F.expr("percentile_disc(0.975) within group (order by w)").alias("w_high"))
    named = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(w).alias("weight")) for f, w in zip(FACTORS, WEIGHT_COLS, strict=True)])
    used = retuned.select(F.date_sub("effective_from", 14).alias("week_start"), F.explode(named).alias("e")).select("week_start", "e.*")
    return ends.join(used, ["week_start", "factor"]).join(weeks, "week_start").select(
        "week_start", "factor", "n_plans", "weight", "w_low", "w_high")
