"""Column expressions shared by the operators."""

from equiscan.functions.columns import (
    clamp01,
    fixed2,
    local_date,
    norm01,
    plain_number,
    round9,
    round_half_away,
    safe_div,
    week_start,
    weekday_index,
)

__all__ = [
    "clamp01",
    "fixed2",
    "local_date",
    "norm01",
    "plain_number",
    "round9",
    "round_half_away",
    "safe_div",
    "week_start",
    "weekday_index",
]
