"""Staging models: every source row kept as it is, with derived columns added.

No row is filtered, deduplicated or trimmed here; quality problems are reported by the
checks, not repaired silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import (
    iso_day_of_week, month_start, trunc_div, wall_clock, week_start_sunday,
)
from shopmarts.settings import DEFAULT_RUN, RunParams


def _loaded_at(params: RunParams):
    return wall_clock(params.loaded_at)


def stg_customers(customers: DataFrame, params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Customers with is_active_flag (true only for is_active = 1) and loaded_at."""
    return customers.select(
        "customer_id", "customer_name", "email", "country", "signup_date", "is_active",
        F.col("is_active").eqNullSafe(1).alias("is_active_flag"),
        _loaded_at(params).alias("loaded_at"),
    )


def stg_products(products: DataFrame, params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Products with list margin and list margin ratio (truncated at 2 places)."""
    margin = (F.col("price") - F.col("cost")).cast("decimal(18,2)")
    return products.select(
        "product_id", "product_name", "category", "price", "cost", "created_at",
        margin.alias("profit_margin"),
        trunc_div(F.col("price") - F.col("cost"), F.col("price"), 2).alias("profit_margin_pct"),
        _loaded_at(params).alias("loaded_at"),
    )


def stg_orders(orders: DataFrame, params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Orders with calendar fields and completed / cancelled flags (exact status match)."""
    d = F.col("order_date")
    return orders.select(
        "order_id", "customer_id", "order_date", "order_timestamp", "total_amount", "status",
        F.hour("order_timestamp").cast("int").alias("order_hour"),
        iso_day_of_week(d).alias("order_day_of_week"),
        week_start_sunday(d).alias("order_week"),
        month_start(d).alias("order_month"),
        F.quarter(d).cast("int").alias("order_quarter"),
        F.year(d).cast("int").alias("order_year"),
        F.when(F.col("status") == "completed", 1).otherwise(0).alias("is_completed"),
        F.when(F.col("status") == "cancelled", 1).otherwise(0).alias("is_cancelled"),
        _loaded_at(params).alias("loaded_at"),
    )


def stg_order_items(items: DataFrame, params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Order lines with gross, discount (truncated at 4 places) and net amounts."""
    gross = (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
    discount = trunc_div(gross * F.col("discount_percent"), F.lit(100), 4)
    return (
        items.select(
            "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_percent",
            gross.alias("line_total_before_discount"),
            discount.alias("discount_amount"),
        )
        .withColumn("line_total",
                    (F.col("line_total_before_discount") - F.col("discount_amount")).cast("decimal(18,4)"))
        .withColumn("loaded_at", _loaded_at(params))
    )
