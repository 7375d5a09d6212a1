"""Equity screening analytics on Spark.

Rolls 5-minute bars up to daily prices, computes technical indicators, market
breadth and sector rotation, scores every symbol for risk and reward, turns the
best into sized weekly trading plans, tracks the plans against prices and
trades, and retunes the risk weights from the outcomes.  Every step is a
DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"

# The exchange whose sessions the daily bars follow: Indonesia's, on Jakarta time.
EXCHANGE_TZ = "Asia/Jakarta"

# Symbol under which the market index's daily bars are stored.
INDEX_SYMBOL = "^CMPX"
