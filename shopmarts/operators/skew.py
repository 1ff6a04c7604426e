"""Joins that stay even when one key is on a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str, parts: int = PARTS) -> DataFrame:
    """Inner join of ``rows`` with the much smaller ``lookup`` on ``key``.

    Each key's rows are split into ``parts`` shares by a hash of column ``by``, and every row of
    ``lookup`` is sent to each share. A key on a third of all rows is then joined by many tasks,
    whatever the session's settings for skewed joins; NULL keys match nothing.

    The copies are never broadcast: Spark would judge them by the stored size of ``lookup``, and
    each task would then hold ``parts`` times the whole of it.
    """
    share = F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    return rows.withColumn("_share", share).join(lookup.withColumn("_share", copies).hint("merge"), [key, "_share"]).drop("_share")
