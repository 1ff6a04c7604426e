"""The ten models as SQL views for ad-hoc queries.

The views are SQL text, not DataFrame plans: Spark re-resolves a SQL view's text each
time it is read, so every query lists and reads the source files as they are then (a
DataFrame-backed view would keep the file listing of the moment it was created). The
definitions state the same rules as the DataFrame models in ``staging``, ``enrich`` and
``marts``; tests check that both return the same rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopmarts.functions.decimals import LONG_LIMIT
from shopmarts.plans.models import MODEL_NAMES
from shopmarts.settings import DEFAULT_RUN, RunParams
from shopmarts.sources.tables import SCHEMAS, SOURCE_TABLES


def _trunc(a: str, b: str, scale: int) -> str:
    """a / b cut toward zero at ``scale`` places (NULL when b is 0). Like
    ``functions.trunc_div`` it fails when the scaled quotient does not fit in 64 bits."""
    f = 10 ** scale
    large = f"abs(CAST(({a}) AS DOUBLE)) * {f} >= abs(CAST(NULLIF(({b}), 0) AS DOUBLE)) * {LONG_LIMIT}"
    whole = (f"CASE WHEN {large} THEN CAST(raise_error('decimal ratio out of range') AS BIGINT) "
             f"ELSE (({a}) * {f}) div NULLIF(({b}), 0) END")
    return (f"CAST(CAST(({whole}) AS DECIMAL(38,0)) "
            f"* CAST({1 / f:.{scale}f} AS DECIMAL({scale + 1},{scale})) AS DECIMAL(18,{scale}))")


def _ratio(a: str, b: str, scale: int = 4) -> str:
    return f"CASE WHEN ({b}) > 0 THEN {_trunc(a, b, scale)} ELSE CAST(0 AS DECIMAL(18,{scale})) END"


def view_definitions(prefix: str, params: RunParams = DEFAULT_RUN) -> dict[str, str]:
    """SQL text of each model, reading the raw tables from views named ``{prefix}<table>``."""
    ts = f"TIMESTAMP_NTZ '{params.loaded_at:%Y-%m-%d %H:%M:%S}'"
    as_of = f"DATE '{params.as_of:%Y-%m-%d}'"
    src = {t: f"{prefix}{t}" for t in SOURCE_TABLES}
    return {
        "stg_customers": f"""
SELECT customer_id, customer_name, email, country, signup_date, is_active,
       coalesce(is_active = 1, false) AS is_active_flag, {ts} AS loaded_at
FROM {src['customers']}""",
        "stg_products": f"""
SELECT product_id, product_name, category, price, cost, created_at,
       CAST(price - cost AS DECIMAL(18,2)) AS profit_margin,
       {_trunc('price - cost', 'price', 2)} AS profit_margin_pct, {ts} AS loaded_at
FROM {src['products']}""",
        "stg_orders": f"""
SELECT order_id, customer_id, order_date, order_timestamp, total_amount, status,
       CAST(hour(order_timestamp) AS INT) AS order_hour,
       CAST(weekday(order_date) + 1 AS INT) AS order_day_of_week,
       date_sub(order_date, dayofweek(order_date) - 1) AS order_week,
       trunc(order_date, 'MM') AS order_month,
       CAST(quarter(order_date) AS INT) AS order_quarter, CAST(year(order_date) AS INT) AS order_year,
       CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS is_completed,
       CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END AS is_cancelled,
       {ts} AS loaded_at
FROM {src['shop_orders']}""",
        "stg_order_items": f"""
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_percent,
       gross AS line_total_before_discount, discount AS discount_amount,
       CAST(gross - discount AS DECIMAL(18,4)) AS line_total, {ts} AS loaded_at
FROM (SELECT *, {_trunc('gross * discount_percent', '100', 4)} AS discount
      FROM (SELECT *, CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross FROM {src['order_items']}))""",
        "int_customer_orders": """
SELECT c.customer_id, c.customer_name, c.email, c.country, c.signup_date, c.is_active_flag,
       o.order_id, o.order_date, o.order_timestamp, o.total_amount, o.status, o.order_month, o.order_year,
       CAST(datediff(o.order_date, c.signup_date) AS INT) AS days_since_signup,
       CASE WHEN datediff(o.order_date, c.signup_date) <= 30 THEN 'New'
            WHEN datediff(o.order_date, c.signup_date) <= 90 THEN 'Regular'
            ELSE 'Loyal' END AS customer_segment
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id""",
        "int_order_items_enriched": f"""
SELECT *, {_ratio('line_profit', 'line_total')} AS line_profit_margin_pct
FROM (SELECT *, CAST(line_total - line_cost AS DECIMAL(18,4)) AS line_profit
      FROM (SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
                   i.discount_percent, i.line_total, o.customer_id, o.order_date, o.order_timestamp,
                   o.status AS order_status, o.order_hour, o.order_day_of_week, o.order_week,
                   o.order_month, o.order_year, p.product_name, p.category, p.cost AS product_cost,
                   CAST(i.quantity * p.cost AS DECIMAL(18,2)) AS line_cost
            FROM stg_order_items i
            JOIN stg_orders o ON i.order_id = o.order_id
            JOIN stg_products p ON i.product_id = p.product_id))""",
        "dim_customers": f"""
SELECT c.customer_id, c.customer_name, c.email, c.country, c.signup_date, c.is_active_flag,
       CAST(coalesce(r.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(r.completed_orders, 0) AS BIGINT) AS completed_orders,
       CAST(coalesce(r.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
       CAST(coalesce(r.completed_value, 0) AS DECIMAL(28,2)) AS lifetime_value,
       r.first_order_date, r.last_order_date,
       coalesce(CAST(r.completed_value AS DOUBLE) / NULLIF(CAST(r.completed_n AS DOUBLE), 0), 0.0) AS avg_order_value,
       CAST(coalesce(datediff(r.last_order_date, r.first_order_date), 0) AS INT) AS customer_tenure_days,
       CAST(datediff({as_of}, r.last_order_date) AS INT) AS days_since_last_order,
       CAST(coalesce(r.completed_value, 0) AS DECIMAL(28,2)) >= {params.high_value_threshold} AS is_high_value_customer,
       {ts} AS _loaded_at
FROM stg_customers c LEFT JOIN (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(is_completed) AS completed_orders,
         sum(is_cancelled) AS cancelled_orders,
         sum(CASE WHEN is_completed = 1 THEN total_amount END) AS completed_value,
         count(CASE WHEN is_completed = 1 THEN total_amount END) AS completed_n,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM stg_orders GROUP BY customer_id) r ON c.customer_id = r.customer_id""",
        "dim_products": f"""
SELECT p.product_id, p.product_name, p.category, p.price, p.cost, p.profit_margin, p.profit_margin_pct,
       p.created_at,
       CAST(coalesce(r.times_ordered, 0) AS BIGINT) AS times_ordered,
       CAST(coalesce(r.total_quantity_sold, 0) AS BIGINT) AS total_quantity_sold,
       CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,4)) AS total_revenue,
       CAST(coalesce(r.total_profit, 0) AS DECIMAL(28,4)) AS total_profit,
       coalesce(r.avg_selling_price, CAST(p.price AS DOUBLE)) AS avg_selling_price,
       CASE WHEN CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,4)) > 0
            THEN {_trunc('CAST(coalesce(r.total_profit, 0) AS DECIMAL(28,4))', 'CAST(r.total_revenue AS DECIMAL(28,4))', 4)}
            ELSE CAST(p.profit_margin_pct AS DECIMAL(18,4)) END AS realized_profit_margin_pct,
       {ts} AS _loaded_at
FROM stg_products p LEFT JOIN (
  SELECT product_id, count(DISTINCT order_id) AS times_ordered, sum(quantity) AS total_quantity_sold,
         sum(line_total) AS total_revenue, sum(line_profit) AS total_profit,
         avg(CASE WHEN quantity <> 0 THEN CAST(line_total AS DOUBLE) / quantity END) AS avg_selling_price
  FROM int_order_items_enriched WHERE order_status = 'completed' GROUP BY product_id) r
  ON p.product_id = r.product_id""",
        "fct_orders": f"""
SELECT order_id, customer_id, customer_name, email, country, customer_segment, order_date,
       order_timestamp, status, order_month, order_year, total_amount, total_revenue, total_cost,
       total_profit, distinct_products, total_items,
       {_ratio('total_profit', 'total_revenue')} AS profit_margin_pct, days_since_signup, {ts} AS _loaded_at
FROM (SELECT o.*, CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,4)) AS total_revenue,
             CAST(coalesce(r.total_cost, 0) AS DECIMAL(28,2)) AS total_cost,
             CAST(coalesce(r.total_profit, 0) AS DECIMAL(28,4)) AS total_profit,
             CAST(coalesce(r.distinct_products, 0) AS BIGINT) AS distinct_products,
             CAST(coalesce(r.total_items, 0) AS BIGINT) AS total_items
      FROM int_customer_orders o LEFT JOIN (
        SELECT order_id, sum(line_total) AS total_revenue, sum(line_cost) AS total_cost,
               sum(line_profit) AS total_profit, count(DISTINCT product_id) AS distinct_products,
               sum(quantity) AS total_items
        FROM int_order_items_enriched GROUP BY order_id) r ON o.order_id = r.order_id)""",
        "daily_sales_summary": f"""
SELECT sales_date, total_orders, completed_orders, unique_customers, total_revenue, total_cost,
       total_profit, total_items_sold,
       CAST(total_revenue AS DOUBLE) / NULLIF(CAST(completed_rows AS DOUBLE), 0) AS avg_order_value,
       {_ratio('total_profit', 'total_revenue')} AS profit_margin_pct,
       {_ratio('total_revenue', 'completed_orders')} AS revenue_per_completed_order,
       {ts} AS _loaded_at
FROM (SELECT order_date AS sales_date, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT CASE WHEN status = 'completed' THEN order_id END) AS completed_orders,
             count(DISTINCT customer_id) AS unique_customers,
             CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_revenue END), 0) AS DECIMAL(28,4)) AS total_revenue,
             CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_cost END), 0) AS DECIMAL(28,2)) AS total_cost,
             CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_profit END), 0) AS DECIMAL(28,4)) AS total_profit,
             CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_items END), 0) AS BIGINT) AS total_items_sold,
             count(CASE WHEN status = 'completed' THEN total_revenue END) AS completed_rows
      FROM fct_orders GROUP BY order_date)""",
    }


def publish_views(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_RUN,
                  prefix: str = "src_") -> list[str]:
    """Register the raw tables (``{prefix}<table>``) and the ten models as temporary SQL
    views. Nothing is stored; each query over a view reads the source files as they are."""
    for table in SOURCE_TABLES:
        columns = ", ".join(f"CAST(`{c.split()[0]}` AS {c.split(maxsplit=1)[1]}) AS `{c.split()[0]}`"
                            for c in SCHEMAS[table].split(", "))
        path = f"{source_dir.rstrip('/')}/{table}.parquet"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{table} AS SELECT {columns} FROM parquet.`{path}`")
    for name, sql in view_definitions(prefix, params).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return list(MODEL_NAMES)
