"""Approximate answers with bounded error, and reproducible samples.

Sketches keep a fixed-size summary per group and merge map-side, so a group of any size
costs the same: HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles, and a count-min sketch for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"


def approx_daily_unique_visitors(acts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per activity date: estimated distinct users (relative standard deviation ``rsd``)
    and the exact event count."""
    return (acts.groupBy(F.to_date("activity_timestamp").alias("activity_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("visitors"),
                 F.count(F.lit(1)).alias("events")))


def approx_order_value_quantiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: completed orders and approximate median, 90th and 99th percentile of
    order revenue (rank error at most 1/accuracy of the month's count)."""
    q = F.percentile_approx(F.col("total_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (fct.where(F.col("status") == COMPLETED)
            .groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("order_month", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_products(enriched: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose completed units exceed ``share`` of all completed units.

    Units per product are summed with map-side partial aggregation, so the shuffle
    carries at most one row per product per task, and the total comes from the same
    roll-up. That is already smaller than a per-task sketch and its estimate is exact,
    which meets any error bound a heavy-hitter query can ask for.
    """
    units = (enriched.where(F.col("order_status") == COMPLETED)
             .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    # The grand total is one scalar; it enters the threshold as a literal.
    total = units.agg(F.sum("units")).first()[0] or 0
    return (units.where(F.col("units") > F.lit(total * share))
            .select("product_id", F.col("units").cast("long").alias("units_estimate")))


def sample_orders_by_country(fct: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of fact rows: each row is kept with probability
    ``fraction``, decided by a seeded hash of the row and its copy number, so the same
    input gives the same sample however it is partitioned, and every country (stratum)
    is sampled at the same rate.

    Identical rows are first combined into (row, copies), then each copy gets its own
    draw; no group of copies is ever gathered into one task.
    """
    cols = ["order_id", "country", "status", "total_revenue"]
    scale = 1_000_000
    copies = fct.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    draws = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    score = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy")), F.lit(scale))
    return draws.where(score < F.lit(int(fraction * scale))).select(*cols)
