"""Exact decimal division that truncates toward zero.

Spark's decimal ``/`` rounds half-up at six or more places, so cutting that result to
four places is wrong whenever the rounding carries (0.12349996 would become 0.1235).
Integral division of the scaled dividend is exact and truncates toward zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integral division returns a signed 64-bit value (up to about 9.22e18); larger scaled
# quotients would wrap. The guard compares in double precision with a 2% margin.
LONG_LIMIT = 9.0e18


def trunc_div(numerator: Column, denominator: Column, scale: int,
              precision: int = 18) -> Column:
    """numerator / denominator cut toward zero at ``scale`` places, as decimal(precision, scale).

    NULL when either side is NULL or the denominator is 0. Fails loudly instead of
    wrapping when the scaled quotient does not fit in 64 bits.
    """
    factor = 10 ** scale
    scaled = numerator * F.lit(factor)
    safe_den = F.when(denominator != 0, denominator)
    integral = F.call_function("div", scaled, safe_den)
    guarded = F.when(
        F.abs(numerator.cast("double")) * F.lit(float(factor)) >= F.abs(safe_den.cast("double")) * F.lit(LONG_LIMIT),
        F.raise_error(F.lit("decimal ratio out of range")).cast("long"),
    ).otherwise(integral)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    return (guarded.cast("decimal(38,0)") * unit).cast(f"decimal({precision},{scale})")


def ratio_or_zero(numerator: Column, denominator: Column, scale: int = 4,
                  precision: int = 18) -> Column:
    """trunc_div when the denominator is positive, else 0 (also for NULL)."""
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return F.when(denominator > 0, trunc_div(numerator, denominator, scale, precision)).otherwise(zero)
