"""Column helpers shared by the analyses."""

from lootaudit.functions.numeric import exact_ratio, exact_round_int, rounded_sqrt_var
from lootaudit.functions.ranking import approx_ntile, exact_ntile, share_of_total
from lootaudit.functions.timeparts import hour_start, month_start, wall_clock_date, wall_clock_hour

__all__ = [
    "exact_ratio",
    "exact_round_int",
    "rounded_sqrt_var",
    "exact_ntile",
    "approx_ntile",
    "share_of_total",
    "hour_start",
    "month_start",
    "wall_clock_date",
    "wall_clock_hour",
]
