"""Column expressions used by the models: exact decimal ratios, calendar fields, sizes."""

from shopmarts.functions.decimals import trunc_div, ratio_or_zero
from shopmarts.functions.calendar import (
    iso_day_of_week, wall_clock, week_start_sunday, month_start, year_month,
)
from shopmarts.functions.formatting import readable_size

__all__ = [
    "trunc_div", "ratio_or_zero", "iso_day_of_week", "week_start_sunday",
    "month_start", "year_month", "readable_size", "wall_clock",
]
