"""Demand of the coming weeks per product.

Single products sell too seldom, and in too uneven quantities, for their last month to tell much
about the next. A forecast therefore combines three rates that are each taken where enough rows
speak for them: the product's share of all lines over a long time, the shop's recent number of
lines, and the product's units per line, drawn towards the shop's mean while lines are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_DAYS = 730
RECENT_DAYS = 90
PRIOR_LINES = 200


def forecast_demand(enriched: DataFrame, at: dt.date, days: int = 30) -> DataFrame:
    """(product_id, forecast_units): units expected in ``days`` days from ``at`` on, for each
    product with a completed sale before ``at``.

    Nothing dated ``at`` or later, and nothing without a date, is used. A product that sold nothing
    in the last ``LONG_DAYS`` days gets 0."""
    age = F.datediff(F.lit(at), F.col("order_date"))
    units = F.coalesce("quantity", F.lit(0))
    sold = (enriched.where((F.col("order_status") == "completed") & F.col("product_id").isNotNull() & (F.col("order_date") < F.lit(at)))
            .groupBy("product_id").agg(F.count_if(age <= LONG_DAYS).alias("lines"), F.count_if(age <= RECENT_DAYS).alias("recent"),
                                       F.sum(F.when(age <= LONG_DAYS, units).otherwise(0)).alias("units")))
    shop = sold.agg(F.sum("lines").alias("all_lines"), F.sum("recent").alias("all_recent"), F.sum("units").alias("all_units"))
    expected_lines = F.try_divide(F.col("lines") * F.col("all_recent"), F.col("all_lines")) * (days / RECENT_DAYS)
    mean = F.try_divide("all_units", "all_lines")
    units_a_line = (F.col("units") + PRIOR_LINES * mean) / (F.col("lines") + PRIOR_LINES)
    forecast = F.greatest(F.coalesce(expected_lines * units_a_line, F.lit(0.0)), F.lit(0.0))
    # The shop's totals are one row.
    return sold.join(F.broadcast(shop)).select("product_id", forecast.cast("double").alias("forecast_units"))
