"""What leaving the plan costs: trades by whether they followed one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ
from equiscan.operators.joins import broadcast_if_small
from equiscan.operators.trades import PLAN_KEY, dated_trades, plan_keys, valid_trades


def plan_discipline(trades: DataFrame, plans: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per month and kind of entry: number of trades, and the result of those with an exit price.

    ``IN_BAND`` trades were opened within the entry band of their symbol's plan
    for that week, ``OFF_BAND`` ones outside it (or the plan has no full band),
    and ``NO_PLAN`` ones without a plan.  Unusable trades are left out.
    """
    bands = plan_keys(plans).select(*PLAN_KEY, "entry_min", "entry_max", "stop_loss", F.lit(True).alias("planned"))
    t = dated_trades(valid_trades(trades, tz), tz).join(broadcast_if_small(bands), PLAN_KEY, "left")
    price, sold = F.col("entry_price"), F.col("exit_price").isNotNull()
    kind = F.when(F.col("planned").isNull(), "NO_PLAN").when(
        (price >= F.col("entry_min")) & (price <= F.col("entry_max")), "IN_BAND").otherwise("OFF_BAND")
    invested = F.sum(F.when(sold, F.col("qty") * price).otherwise(0.0))
    profit = F.sum(F.when(sold, F.col("qty") * (F.col("exit_price") - price)).otherwise(0.0))
    g = t.groupBy(F.to_date(F.trunc("d_open", "month")).alias("month"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.count_if(sold).alias("n_closed"),
        F.count_if(F.col("exit_price") < F.col("stop_loss")).alias("n_past_stop"),
        invested.alias("invested"), profit.alias("profit"))
    return g.withColumn("profit_rate", F.when(F.col("n_closed") > 0, F.col("profit") / F.col("invested")))
