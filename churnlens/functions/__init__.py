"""Column-level helpers shared by the operators."""

from churnlens.functions.columns import (
    duration_days,
    flag_count,
    money_mean,
    month_label,
    month_start,
    status_label,
)
from churnlens.functions.rounding import round_half_even, round_half_up

__all__ = [
    "duration_days",
    "flag_count",
    "money_mean",
    "month_label",
    "month_start",
    "round_half_even",
    "round_half_up",
    "status_label",
]
