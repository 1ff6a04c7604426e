"""Human-readable byte counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary units, smallest first.
_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]


def readable_size(num_bytes: Column) -> Column:
    """'1.50 KiB': the largest binary unit whose value is at least 1, two decimals."""
    b = num_bytes.cast("double")
    expr = None
    for power in range(len(_UNITS) - 1, 0, -1):
        value = b / F.lit(float(1024 ** power))
        branch = F.format_string("%.2f %s", value, F.lit(_UNITS[power]))
        cond = b >= F.lit(float(1024 ** power))
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr.otherwise(F.format_string("%.2f %s", b, F.lit(_UNITS[0])))
