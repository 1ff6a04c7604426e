"""Run parameters shared by the models.

The marts depend on the date of the run (recency) and stamp a load time on every row.
Both are fixed once per run and passed explicitly, so a rerun reproduces its output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParams:
    """Parameters of one build.

    as_of: the reporting date; recency is measured up to it.
    loaded_at: the load time written into loaded_at / _loaded_at audit columns.
    high_value_threshold: lifetime value at or above which a customer is high-value.
    active_days: recency window of an active customer.
    """

    as_of: dt.date = dt.date(2026, 1, 2)
    loaded_at: dt.datetime = dt.datetime(2026, 1, 2, 0, 0, 0)
    high_value_threshold: int = 1000
    active_days: int = 90


# The bundled exports span 2023-01-01 to 2025-12-31 and are reported as of 2026-01-02.
DEFAULT_RUN = RunParams()
