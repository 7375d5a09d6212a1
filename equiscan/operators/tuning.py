"""Retuning the risk weights from realised plan outcomes.

Per plan week: pair outcomes with that week's risk factors, correlate each
factor with the realised R, and turn the positive correlations into new
weights effective two weeks after the scored week began.  Everything is a
grouped aggregation per week with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.operators.config import DEFAULT_WEIGHTS
from equiscan.operators.scoring import RISK_FACTORS

CORR_COLS = ["corr_rsi", "corr_atr", "corr_beta", "corr_der"]
WEIGHT_COLS = ["w_rsi", "w_atr", "w_beta", "w_der"]
# Fewer complete samples than this keep the default weights.
MIN_SAMPLES = 5
# Each tuned weight is clipped to this range before renormalising.
W_MIN, W_MAX = 0.1, 0.5
NOTE_TUNED, NOTE_FEW, NOTE_NONE = "auto-tuned via tradelog", "few samples", "no data"


def _complete() -> Column:
    c = F.col("r_multiple").isNotNull() & F.col("__risk")
    for f in RISK_FACTORS:
        c = c & F.col(f).isNotNull()
    return F.coalesce(c, F.lit(False))


def _with_risk(outcomes: DataFrame, weekly_risk: DataFrame) -> DataFrame:
    """Outcomes with that week's risk factors of the symbol (NULL, and ``__risk`` false, when none)."""
    r = weekly_risk.select("symbol", "week_start", *RISK_FACTORS, F.lit(True).alias("__risk"))
    return outcomes.join(r, ["symbol", "week_start"], "left").withColumn(
        "__risk", F.coalesce(F.col("__risk"), F.lit(False)))


def tuning_samples(outcomes: DataFrame, weekly_risk: DataFrame) -> DataFrame:
    """Outcomes with that week's four risk factors of the symbol; complete rows only."""
    j = _with_risk(outcomes, weekly_risk)
    return j.where(_complete()).select("symbol", "week_start", "id", "r_multiple", *RISK_FACTORS)


def _corr(x: str, y: str) -> Column:
    """Population Pearson correlation; 0 when either variance is 0 (after rounding noise away)."""
    vx, vy = F.var_pop(x), F.var_pop(y)
    c = F.try_divide(F.covar_pop(x, y), F.sqrt(vx * vy))
    c = F.when((F.round(vx, 12) == 0) | (F.round(vy, 12) == 0), F.lit(0.0)).otherwise(c)
    return F.least(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(-1.0)), F.lit(1.0))


def _week_stats(j: DataFrame) -> DataFrame:
    """Per week: outcomes with a risk row, complete samples and the four correlations, in one aggregation."""
    ok = _complete()
    fs = [F.when(ok, F.col(f)).alias(f"__{f}") for f in RISK_FACTORS]
    x = j.select("week_start", F.col("__risk"), ok.alias("__ok"), F.when(ok, F.col("r_multiple")).alias("__r"), *fs)
    g = x.groupBy("week_start").agg(
        F.count_if("__risk").alias("n_joined"), F.count_if("__ok").alias("n"),
        *[_corr(f"__{f}", "__r").alias(c) for f, c in zip(RISK_FACTORS, CORR_COLS)],
    )
    return g.select(
        "week_start", "n_joined", "n",
        *[F.when(F.col("n") < MIN_SAMPLES, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in CORR_COLS],
    )


def factor_correlations(samples: DataFrame) -> DataFrame:
    """Per plan week: sample count and each factor's correlation with R (0 under 5 samples)."""
    stats = _week_stats(samples.withColumn("__risk", F.lit(True)))
    return stats.where(F.col("n") > 0).select("week_start", "n", *CORR_COLS)


def weights_from_correlations(corrs: list[Column]) -> list[Column]:
    """Floor at 0, share of the sum (1 if 0), clip to [.1, .5], renormalise."""
    pos = [F.greatest(c, F.lit(0.0)) for c in corrs]
    s = sum(pos)
    s = F.when(s == 0, F.lit(1.0)).otherwise(s)
    clipped = [F.least(F.greatest(p / s, F.lit(W_MIN)), F.lit(W_MAX)) for p in pos]
    total = sum(clipped)
    return [c / total for c in clipped]


def retune_weights(plans: DataFrame, outcomes: DataFrame, weekly_risk: DataFrame) -> DataFrame:
    """One proposed weights row per plan week, effective 14 days after the week began.

    Outcomes are joined to the weekly risk once and summarised per week in one
    aggregation (partial sums per task), so the outcomes are read once.
    """
    weeks = plans.select("week_start").where(F.col("week_start").isNotNull()).distinct()
    stats = _week_stats(_with_risk(outcomes, weekly_risk))
    g = weeks.join(stats, "week_start", "left")
    tuned = weights_from_correlations([F.col(c) for c in CORR_COLS])
    n_joined = F.coalesce(F.col("n_joined"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    note = F.when(n_joined == 0, NOTE_NONE).when(n < MIN_SAMPLES, NOTE_FEW).otherwise(NOTE_TUNED)
    out = [
        F.when(note == NOTE_TUNED, t).otherwise(F.lit(DEFAULT_WEIGHTS[w])).alias(w)
        for w, t in zip(WEIGHT_COLS, tuned)
    ]
    return g.select(F.date_add("week_start", 14).alias("effective_from"), *out, note.alias("note"))
