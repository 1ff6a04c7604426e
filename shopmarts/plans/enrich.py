"""Intermediate models: orders with their customer, lines with their order and product.

Both are inner equi-joins on single keys. Nothing is broadcast by hint: customers and
products grow with the business, so the join strategy is left to adaptive execution,
which broadcasts a side only after measuring it. One product may be on a tenth of all lines or
more, so a product's lines are joined in several shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import ratio_or_zero
from shopmarts.operators.skew import spread_join


def customer_segment(days_since_signup) -> F.Column:
    """'New' up to 30 days (negative ages too), 'Regular' up to 90, else 'Loyal'."""
    return (F.when(days_since_signup <= 30, "New")
            .when(days_since_signup <= 90, "Regular")
            .otherwise("Loyal"))


def int_customer_orders(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each order joined to its customer, with account age and segment."""
    c = stg_customers.select("customer_id", "customer_name", "email", "country",
                             "signup_date", "is_active_flag")
    o = stg_orders.select("order_id", "customer_id", "order_date", "order_timestamp",
                          "total_amount", "status", "order_month", "order_year")
    age = F.datediff(F.col("order_date"), F.col("signup_date"))
    return (
        o.join(c, "customer_id", "inner")
        .select(
            "customer_id", "customer_name", "email", "country", "signup_date", "is_active_flag",
            "order_id", "order_date", "order_timestamp", "total_amount", "status",
            "order_month", "order_year",
            age.cast("int").alias("days_since_signup"),
        )
        .withColumn("customer_segment", customer_segment(F.col("days_since_signup")))
    )


def int_order_items_enriched(stg_order_items: DataFrame, stg_orders: DataFrame,
                             stg_products: DataFrame) -> DataFrame:
    """Each line with its order's attributes, its product's current cost and line profit."""
    li = stg_order_items.select("order_item_id", "order_id", "product_id", "quantity",
                                "unit_price", "discount_percent", "line_total")
    o = stg_orders.select(
        "order_id", "customer_id", "order_date", "order_timestamp",
        F.col("status").alias("order_status"), "order_hour", "order_day_of_week",
        "order_week", "order_month", "order_year")
    p = stg_products.select("product_id", "product_name", "category",
                            F.col("cost").alias("product_cost"))
    line_cost = (F.col("quantity") * F.col("product_cost")).cast("decimal(18,2)")
    return (
        spread_join(li, p, "product_id", by="order_id")
        .join(o, "order_id", "inner")  # last, so that grouping lines by order needs no shuffle
        .select(
            "order_item_id", "order_id", "product_id", "quantity", "unit_price",
            "discount_percent", "line_total", "customer_id", "order_date", "order_timestamp",
            "order_status", "order_hour", "order_day_of_week", "order_week", "order_month",
            "order_year", "product_name", "category", "product_cost",
            line_cost.alias("line_cost"),
        )
        .withColumn("line_profit", (F.col("line_total") - F.col("line_cost")).cast("decimal(18,4)"))
        .withColumn("line_profit_margin_pct",
                    ratio_or_zero(F.col("line_profit"), F.col("line_total"), 4))
    )
