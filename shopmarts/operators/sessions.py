"""Sessions from event times: a new session starts after a gap of inactivity.

Built on the bucketed ordered scans, so one very active user is spread over many tasks
(one per hour of activity) instead of landing in a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.ordered import with_last_marked, with_previous


def mark_gap_sessions(events: DataFrame, user: str, ts: str, tiebreak: str,
                      gap_seconds: int = 1800, bucket: Column | None = None) -> DataFrame:
    """Add ``session_start``: the time of the first event of the row's session. A row
    starts a session when it is the user's first or follows the previous row (in time,
    then ``tiebreak``) by more than ``gap_seconds``."""
    bucket = bucket if bucket is not None else F.date_trunc("hour", F.col(ts))
    order = [F.col(ts), F.col(tiebreak)]
    with_prev = with_previous(events, [user], bucket, order, [ts])
    lag_micros = F.expr(f"timestampdiff(MICROSECOND, prev_{ts}, {ts})")
    starts = with_prev.withColumn(
        "_is_start", F.col(f"prev_{ts}").isNull() | (lag_micros > F.lit(gap_seconds * 1_000_000)))
    return with_last_marked(starts, [user], bucket, order, F.col("_is_start"), F.col(ts),
                            "session_start").drop("_is_start", f"prev_{ts}")
