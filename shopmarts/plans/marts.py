"""The four marts: customer and product dimensions, the order fact and daily sales.

Each roll-up aggregates before it joins (one row per key meets the wider side), so the
join never multiplies line-level rows, and partial aggregation runs map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import ratio_or_zero, trunc_div, wall_clock
from shopmarts.settings import DEFAULT_RUN, RunParams


def _loaded_at(params: RunParams):
    return wall_clock(params.loaded_at).alias("_loaded_at")


def mean_as_double(total: F.Column, n: F.Column) -> F.Column:
    """Exact sum divided by the count as double; NULL over no rows."""
    return total.cast("double") / F.when(n > 0, n.cast("double"))


def customer_rollup(stg_orders: DataFrame) -> DataFrame:
    """Per customer_id, over all order rows: distinct orders, status row counts,
    completed header value and mean, first and last order date."""
    completed = F.col("is_completed") == 1
    return stg_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("is_completed").cast("long").alias("completed_orders"),
        F.sum("is_cancelled").cast("long").alias("cancelled_orders"),
        F.sum(F.when(completed, F.col("total_amount"))).alias("_completed_value"),
        F.count(F.when(completed, F.col("total_amount"))).alias("_completed_n"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame,
                  params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Every customer row with order counts, lifetime value, tenure, recency, high-value flag."""
    rollup = customer_rollup(stg_orders)
    value = F.coalesce(F.col("_completed_value"), F.lit(0)).cast("decimal(28,2)")
    return (
        stg_customers.join(rollup, "customer_id", "left")
        .select(
            "customer_id", "customer_name", "email", "country", "signup_date", "is_active_flag",
            F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce("completed_orders", F.lit(0)).cast("long").alias("completed_orders"),
            F.coalesce("cancelled_orders", F.lit(0)).cast("long").alias("cancelled_orders"),
            value.alias("lifetime_value"),
            "first_order_date", "last_order_date",
            F.coalesce(mean_as_double(F.col("_completed_value"), F.col("_completed_n")),
                       F.lit(0.0)).alias("avg_order_value"),
            F.coalesce(F.datediff("last_order_date", "first_order_date"), F.lit(0))
            .cast("int").alias("customer_tenure_days"),
            F.datediff(F.lit(params.as_of), F.col("last_order_date")).cast("int")
            .alias("days_since_last_order"),
            (value >= F.lit(params.high_value_threshold)).alias("is_high_value_customer"),
            _loaded_at(params),
        )
    )


def product_rollup(enriched: DataFrame) -> DataFrame:
    """Per product_id over completed lines: distinct orders, units, revenue, profit and the
    unweighted mean selling price (lines with quantity 0 or NULL left out)."""
    unit_price = F.when(F.col("quantity") != 0,
                        F.col("line_total").cast("double") / F.col("quantity"))
    return (
        enriched.where(F.col("order_status") == "completed")
        .groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("times_ordered"),
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("line_total").alias("total_revenue"),
            F.sum("line_profit").alias("total_profit"),
            F.avg(unit_price).alias("avg_selling_price"),
        )
    )


def dim_products(stg_products: DataFrame, enriched: DataFrame,
                 params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Every product row with completed sales and realized margin; unsold products fall
    back to list price and list margin."""
    rollup = product_rollup(enriched)
    revenue = F.coalesce("total_revenue", F.lit(0)).cast("decimal(28,4)")
    profit = F.coalesce("total_profit", F.lit(0)).cast("decimal(28,4)")
    realized = F.when(revenue > 0, trunc_div(profit, revenue, 4)).otherwise(
        F.col("profit_margin_pct").cast("decimal(18,4)"))
    return (
        stg_products.join(rollup, "product_id", "left")
        .select(
            "product_id", "product_name", "category", "price", "cost", "profit_margin",
            "profit_margin_pct", "created_at",
            F.coalesce("times_ordered", F.lit(0)).cast("long").alias("times_ordered"),
            F.coalesce("total_quantity_sold", F.lit(0)).cast("long").alias("total_quantity_sold"),
            revenue.alias("total_revenue"),
            profit.alias("total_profit"),
            F.coalesce(F.col("avg_selling_price"), F.col("price").cast("double")).alias("avg_selling_price"),
            realized.alias("realized_profit_margin_pct"),
            _loaded_at(params),
        )
    )


def order_rollup(enriched: DataFrame) -> DataFrame:
    """Per order_id over all lines, any status: revenue, cost, profit, products, items.

    Products are gathered as a set. Counting them as distinct values would first group all lines by
    order and product, twice, in the same tasks that sort them for the joins before and after.
    """
    return enriched.groupBy("order_id").agg(
        F.sum("line_total").alias("total_revenue"),
        F.sum("line_cost").alias("total_cost"),
        F.sum("line_profit").alias("total_profit"),
        F.size(F.collect_set("product_id")).cast("long").alias("distinct_products"),
        F.sum("quantity").alias("total_items"),
    )


FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "customer_name", "email", "country", "customer_segment",
    "order_date", "order_timestamp", "status", "order_month", "order_year", "total_amount",
    "total_revenue", "total_cost", "total_profit", "distinct_products", "total_items",
    "profit_margin_pct", "days_since_signup", "_loaded_at",
]


def fct_orders(customer_orders: DataFrame, enriched: DataFrame,
               params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Every order of a known customer with line totals; orders without lines get zeros."""
    rollup = order_rollup(enriched)
    revenue = F.coalesce("total_revenue", F.lit(0)).cast("decimal(28,4)")
    profit = F.coalesce("total_profit", F.lit(0)).cast("decimal(28,4)")
    return (
        customer_orders.join(rollup, "order_id", "left")
        .select(
            "order_id", "customer_id", "customer_name", "email", "country", "customer_segment",
            "order_date", "order_timestamp", "status", "order_month", "order_year",
            "total_amount",
            revenue.alias("total_revenue"),
            F.coalesce("total_cost", F.lit(0)).cast("decimal(28,2)").alias("total_cost"),
            profit.alias("total_profit"),
            F.coalesce("distinct_products", F.lit(0)).cast("long").alias("distinct_products"),
            F.coalesce("total_items", F.lit(0)).cast("long").alias("total_items"),
            ratio_or_zero(profit, revenue, 4).alias("profit_margin_pct"),
            "days_since_signup",
            _loaded_at(params),
        )
    )


DAILY_SALES_COLUMNS = [
    "sales_date", "total_orders", "completed_orders", "unique_customers", "total_revenue",
    "total_cost", "total_profit", "total_items_sold", "avg_order_value", "profit_margin_pct",
    "revenue_per_completed_order", "_loaded_at",
]


def daily_rollup(fct: DataFrame) -> DataFrame:
    """Per order_date: distinct orders and customers; completed sums and counts.

    An order counts on one of its rows of that date, a completed one if there is any. Customers are then
    the only distinct values left to count; with several kinds of them, Spark would repeat every row of
    the fact for each kind. The fact's rows are shuffled first, so that the tasks which join orders to
    their lines don't also hold what is grouped here.
    """
    done = F.col("status") == "completed"
    first = F.row_number().over(Window.partitionBy("order_id", "order_date").orderBy(done.desc())) == 1

    def done_sum(c):
        return F.coalesce(F.sum(F.when(done, F.col(c))), F.lit(0))

    rows = fct.repartition("order_id", "order_date").withColumn("_first", first)
    return rows.groupBy(F.col("order_date").alias("sales_date")).agg(
        F.count(F.when(F.col("_first"), F.col("order_id"))).alias("total_orders"),
        F.count(F.when(F.col("_first") & done, F.col("order_id"))).alias("completed_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        done_sum("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
        done_sum("total_cost").cast("decimal(28,2)").alias("total_cost"),
        done_sum("total_profit").cast("decimal(28,4)").alias("total_profit"),
        done_sum("total_items").cast("long").alias("total_items_sold"),
        F.count(F.when(done, F.col("total_revenue"))).alias("_completed_rows"),
    )


def daily_sales_summary(fct: DataFrame, params: RunParams = DEFAULT_RUN) -> DataFrame:
    """One row per order date of the fact: counts, completed revenue, cost, profit, margin."""
    return daily_sales_summary_from_rollup(daily_rollup(fct), params)


def daily_sales_summary_from_rollup(rollup: DataFrame, params: RunParams = DEFAULT_RUN) -> DataFrame:
    """The summary's ratios and audit column over per-date sums (``daily_rollup``'s
    columns, including ``_completed_rows``)."""
    return rollup.select(
        "sales_date", "total_orders", "completed_orders", "unique_customers", "total_revenue",
        "total_cost", "total_profit", "total_items_sold",
        mean_as_double(F.col("total_revenue"), F.col("_completed_rows")).alias("avg_order_value"),
        ratio_or_zero(F.col("total_profit"), F.col("total_revenue"), 4).alias("profit_margin_pct"),
        ratio_or_zero(F.col("total_revenue"), F.col("completed_orders"), 4)
        .alias("revenue_per_completed_order"),
        _loaded_at(params),
    )
