"""Column-level helpers: exact rounding and day parsing."""

from stockflow.functions.dates import day_or_fail, day_or_null, month_start, utc_day
from stockflow.functions.numeric import (
    hundredths,
    pct_half_up,
    pct_of_decimal_sums,
    ratio_half_up,
    round_half_even,
    round_whole_half_up,
    share_of_decimal_sums,
)

__all__ = [
    "day_or_fail",
    "day_or_null",
    "hundredths",
    "month_start",
    "pct_half_up",
    "pct_of_decimal_sums",
    "ratio_half_up",
    "round_half_even",
    "round_whole_half_up",
    "share_of_decimal_sums",
    "utc_day",
]
