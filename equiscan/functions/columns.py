"""Small column builders.

All of them compile to Spark's own expressions, so they stay inside whole-stage
code generation.  Divisions go through ``try_divide`` because ANSI mode raises
on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equiscan import EXCHANGE_TZ


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.try_divide(_col(num), _col(den))


def clamp01(x: Column | str) -> Column:
    """least(greatest(x, 0), 1); NULL becomes 0 because greatest skips NULLs."""
    return F.least(F.greatest(_col(x), F.lit(0.0)), F.lit(1.0))


def norm01(x: Column | str, low: Column | str, high: Column | str) -> Column:
    """Position of x between low and high, clamped to [0, 1]; a zero span gives 0."""
    return clamp01(safe_div(_col(x) - _col(low), _col(high) - _col(low)))


def round9(x: Column | str) -> Column:
    """Round to 9 decimals before comparing doubles, so float noise cannot flip a test."""
    return F.round(_col(x), 9)


def round_half_away(x: Column | str, scale: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(_col(x), scale)


def local_date(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Calendar date of an instant on the exchange's wall clock.

    ``convert_timezone`` without a source zone reads the instant in the session
    zone and renders it in ``tz``, so the session zone cancels out.
    """
    return F.to_date(F.convert_timezone(None, F.lit(tz), _col(ts)))


def week_start(d: Column | str) -> Column:
    """Monday of the week holding date d."""
    return F.trunc(_col(d), "week")


def weekday_index(d: Column | str) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(_col(d))


def fixed2(x: Column | str) -> Column:
    """Text with exactly two decimals, halves away from zero."""
    return F.format_string("%.2f", _col(x))


def plain_number(x: Column | str) -> Column:
    """Shortest plain decimal text of a double: 1235.0 -> '1235', 1235.5 -> '1235.5'."""
    txt = _col(x).cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(txt, r"(\.\d*?)0+$", "$1"), r"\.$", "")
