"""The ten models wired together as lazy DataFrames.

Nothing is materialized here: each model is a plan over the sources, and Catalyst
inlines the staging layers into whatever reads them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from shopmarts.plans import enrich, marts, staging
from shopmarts.settings import DEFAULT_RUN, RunParams

MODEL_NAMES = [
    "stg_customers", "stg_products", "stg_orders", "stg_order_items",
    "int_customer_orders", "int_order_items_enriched",
    "dim_customers", "dim_products", "fct_orders", "daily_sales_summary",
]


class Models:
    """Lazy plans of all ten models over one set of sources.

    Each model is composed on first access and then reused, so a job that needs only
    the order staging never builds (or analyzes) the marts.
    """

    def __init__(self, sources: dict[str, DataFrame], params: RunParams = DEFAULT_RUN,
                 fct_override: DataFrame | None = None, lines: DataFrame | None = None):
        self._sources = sources
        self._params = params
        self._fct_override = fct_override
        self._lines = lines

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self._sources["customers"], self._params)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self._sources["products"], self._params)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self._sources["shop_orders"], self._params)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self._sources["order_items"], self._params)

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return enrich.int_customer_orders(self.stg_customers, self.stg_orders)

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        if self._lines is not None:
            return self._lines
        return enrich.int_order_items_enriched(self.stg_order_items, self.stg_orders, self.stg_products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_orders, self._params)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.int_order_items_enriched, self._params)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.int_customer_orders, self.int_order_items_enriched, self._params)

    @cached_property
    def daily_sales_summary(self) -> DataFrame:
        fct = self.fct_orders if self._fct_override is None else self._fct_override
        return marts.daily_sales_summary(fct, self._params)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_NAMES}


def build_models(sources: dict[str, DataFrame], params: RunParams = DEFAULT_RUN,
                 fct_override: DataFrame | None = None, lines: DataFrame | None = None) -> Models:
    """The models over the four raw sources (composed lazily, on first use).

    ``fct_override`` lets a caller feed the daily summary from a stored fact instead of
    recomputing it (the build reads back the fact it has just written), and ``lines`` does
    the same for the enriched lines that two marts are rolled up from.
    """
    return Models(sources, params, fct_override, lines)


# Reference SQL (DuckDB dialect) stating what each model returns, over the raw tables
# registered as views under their own names. Decimal ratios are written as exact integer
# divisions of scaled values, which truncate toward zero like ``trunc_div``.
_RUN_TS = "TIMESTAMP '2026-01-02 00:00:00'"


def trunc_ratio_sql(a: str, b: str, scale: int) -> str:
    f = 10 ** scale
    return (f"CAST((CAST(({a})*{f} AS HUGEINT)*{f} // NULLIF(CAST(({b})*{f} AS HUGEINT), 0))"
            f" * {1 / f:.{scale}f} AS DECIMAL(18,{scale}))")


def ratio_or_zero_sql(a: str, b: str, scale: int = 4) -> str:
    return f"CASE WHEN ({b}) > 0 THEN {trunc_ratio_sql(a, b, scale)} ELSE CAST(0 AS DECIMAL(18,{scale})) END"


MODELS_CTE_SQL = f"""
WITH stg_customers AS (
  SELECT customer_id, customer_name, email, country, signup_date, is_active,
         coalesce(is_active = 1, false) AS is_active_flag, {_RUN_TS} AS loaded_at
  FROM customers
), stg_products AS (
  SELECT product_id, product_name, category, price, cost, created_at,
         CAST(price - cost AS DECIMAL(18,2)) AS profit_margin,
         {trunc_ratio_sql('price - cost', 'price', 2)} AS profit_margin_pct,
         {_RUN_TS} AS loaded_at
  FROM products
), stg_orders AS (
  SELECT order_id, customer_id, order_date, order_timestamp, total_amount, status,
         CAST(hour(order_timestamp) AS INT) AS order_hour,
         CAST(isodow(order_date) AS INT) AS order_day_of_week,
         CAST(order_date - CAST(dayofweek(order_date) AS INT) AS DATE) AS order_week,
         CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(quarter(order_date) AS INT) AS order_quarter,
         CAST(year(order_date) AS INT) AS order_year,
         CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS is_completed,
         CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END AS is_cancelled,
         {_RUN_TS} AS loaded_at
  FROM shop_orders
), items_gross AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_total_before_discount
  FROM order_items
), items_disc AS (
  SELECT *, CAST((CAST(line_total_before_discount * discount_percent * 10000 AS HUGEINT) // 100)
                 * 0.0001 AS DECIMAL(18,4)) AS discount_amount
  FROM items_gross
), stg_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_percent,
         line_total_before_discount, discount_amount,
         CAST(line_total_before_discount - discount_amount AS DECIMAL(18,4)) AS line_total,
         {_RUN_TS} AS loaded_at
  FROM items_disc
), int_customer_orders AS (
  SELECT c.customer_id, c.customer_name, c.email, c.country, c.signup_date, c.is_active_flag,
         o.order_id, o.order_date, o.order_timestamp, o.total_amount, o.status,
         o.order_month, o.order_year,
         CAST(datediff('day', c.signup_date, o.order_date) AS INT) AS days_since_signup,
         CASE WHEN datediff('day', c.signup_date, o.order_date) <= 30 THEN 'New'
              WHEN datediff('day', c.signup_date, o.order_date) <= 90 THEN 'Regular'
              ELSE 'Loyal' END AS customer_segment
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
), enriched_base AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
         i.discount_percent, i.line_total, o.customer_id, o.order_date, o.order_timestamp,
         o.status AS order_status, o.order_hour, o.order_day_of_week, o.order_week,
         o.order_month, o.order_year, p.product_name, p.category, p.cost AS product_cost,
         CAST(i.quantity * p.cost AS DECIMAL(18,2)) AS line_cost
  FROM stg_order_items i
  JOIN stg_orders o ON i.order_id = o.order_id
  JOIN stg_products p ON i.product_id = p.product_id
), enriched_profit AS (
  SELECT *, CAST(line_total - line_cost AS DECIMAL(18,4)) AS line_profit FROM enriched_base
), int_order_items_enriched AS (
  SELECT *, {ratio_or_zero_sql('line_profit', 'line_total')} AS line_profit_margin_pct
  FROM enriched_profit
), customer_rollup AS (
  SELECT customer_id,
         count(DISTINCT order_id) AS total_orders,
         sum(is_completed) AS completed_orders,
         sum(is_cancelled) AS cancelled_orders,
         sum(CASE WHEN is_completed = 1 THEN total_amount END) AS completed_value,
         count(CASE WHEN is_completed = 1 THEN total_amount END) AS completed_n,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM stg_orders GROUP BY customer_id
), dim_customers AS (
  SELECT c.customer_id, c.customer_name, c.email, c.country, c.signup_date, c.is_active_flag,
         CAST(coalesce(r.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(r.completed_orders, 0) AS BIGINT) AS completed_orders,
         CAST(coalesce(r.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
         CAST(coalesce(r.completed_value, 0) AS DECIMAL(28,2)) AS lifetime_value,
         r.first_order_date, r.last_order_date,
         coalesce(CAST(r.completed_value AS DOUBLE) / NULLIF(r.completed_n, 0), 0.0) AS avg_order_value,
         CAST(coalesce(datediff('day', r.first_order_date, r.last_order_date), 0) AS INT) AS customer_tenure_days,
         CAST(datediff('day', r.last_order_date, DATE '2026-01-02') AS INT) AS days_since_last_order,
         coalesce(r.completed_value, 0) >= 1000 AS is_high_value_customer,
         {_RUN_TS} AS _loaded_at
  FROM stg_customers c LEFT JOIN customer_rollup r ON c.customer_id = r.customer_id
), product_rollup AS (
  SELECT product_id,
         count(DISTINCT order_id) AS times_ordered,
         sum(quantity) AS total_quantity_sold,
         sum(line_total) AS total_revenue,
         sum(line_profit) AS total_profit,
         avg(CASE WHEN quantity <> 0 THEN CAST(line_total AS DOUBLE) / quantity END) AS avg_selling_price
  FROM int_order_items_enriched WHERE order_status = 'completed' GROUP BY product_id
), dim_products AS (
  SELECT p.product_id, p.product_name, p.category, p.price, p.cost, p.profit_margin,
         p.profit_margin_pct, p.created_at,
         CAST(coalesce(r.times_ordered, 0) AS BIGINT) AS times_ordered,
         CAST(coalesce(r.total_quantity_sold, 0) AS BIGINT) AS total_quantity_sold,
         CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,4)) AS total_revenue,
         CAST(coalesce(r.total_profit, 0) AS DECIMAL(28,4)) AS total_profit,
         coalesce(r.avg_selling_price, CAST(p.price AS DOUBLE)) AS avg_selling_price,
         CASE WHEN coalesce(r.total_revenue, 0) > 0
              THEN {trunc_ratio_sql('coalesce(r.total_profit, 0)', 'r.total_revenue', 4)}
              ELSE CAST(p.profit_margin_pct AS DECIMAL(18,4)) END AS realized_profit_margin_pct,
         {_RUN_TS} AS _loaded_at
  FROM stg_products p LEFT JOIN product_rollup r ON p.product_id = r.product_id
), order_rollup AS (
  SELECT order_id, sum(line_total) AS total_revenue, sum(line_cost) AS total_cost,
         sum(line_profit) AS total_profit, count(DISTINCT product_id) AS distinct_products,
         sum(quantity) AS total_items
  FROM int_order_items_enriched GROUP BY order_id
), fct_base AS (
  SELECT o.order_id, o.customer_id, o.customer_name, o.email, o.country, o.customer_segment,
         o.order_date, o.order_timestamp, o.status, o.order_month, o.order_year, o.total_amount,
         CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,4)) AS total_revenue,
         CAST(coalesce(r.total_cost, 0) AS DECIMAL(28,2)) AS total_cost,
         CAST(coalesce(r.total_profit, 0) AS DECIMAL(28,4)) AS total_profit,
         CAST(coalesce(r.distinct_products, 0) AS BIGINT) AS distinct_products,
         CAST(coalesce(r.total_items, 0) AS BIGINT) AS total_items,
         o.days_since_signup
  FROM int_customer_orders o LEFT JOIN order_rollup r ON o.order_id = r.order_id
), fct_orders AS (
  SELECT order_id, customer_id, customer_name, email, country, customer_segment, order_date,
         order_timestamp, status, order_month, order_year, total_amount, total_revenue,
         total_cost, total_profit, distinct_products, total_items,
         {ratio_or_zero_sql('total_profit', 'total_revenue')} AS profit_margin_pct,
         days_since_signup, {_RUN_TS} AS _loaded_at
  FROM fct_base
), daily_base AS (
  SELECT order_date AS sales_date,
         count(DISTINCT order_id) AS total_orders,
         count(DISTINCT CASE WHEN status = 'completed' THEN order_id END) AS completed_orders,
         count(DISTINCT customer_id) AS unique_customers,
         CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_revenue END), 0) AS DECIMAL(28,4)) AS total_revenue,
         CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_cost END), 0) AS DECIMAL(28,2)) AS total_cost,
         CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_profit END), 0) AS DECIMAL(28,4)) AS total_profit,
         CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_items END), 0) AS BIGINT) AS total_items_sold,
         avg(CASE WHEN status = 'completed' THEN CAST(total_revenue AS DOUBLE) END) AS avg_order_value
  FROM fct_orders GROUP BY order_date
), daily_sales_summary AS (
  SELECT sales_date, total_orders, completed_orders, unique_customers, total_revenue,
         total_cost, total_profit, total_items_sold, avg_order_value,
         {ratio_or_zero_sql('total_profit', 'total_revenue')} AS profit_margin_pct,
         {ratio_or_zero_sql('total_revenue', 'completed_orders')} AS revenue_per_completed_order,
         {_RUN_TS} AS _loaded_at
  FROM daily_base
)
"""

STG_CUSTOMERS_SQL = MODELS_CTE_SQL + "SELECT * FROM stg_customers"
STG_PRODUCTS_SQL = MODELS_CTE_SQL + "SELECT * FROM stg_products"
STG_ORDERS_SQL = MODELS_CTE_SQL + "SELECT * FROM stg_orders"
STG_ORDER_ITEMS_SQL = MODELS_CTE_SQL + "SELECT * FROM stg_order_items"
INT_CUSTOMER_ORDERS_SQL = MODELS_CTE_SQL + "SELECT * FROM int_customer_orders"
INT_ORDER_ITEMS_ENRICHED_SQL = MODELS_CTE_SQL + "SELECT * FROM int_order_items_enriched"
DIM_CUSTOMERS_SQL = MODELS_CTE_SQL + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = MODELS_CTE_SQL + "SELECT * FROM dim_products"
FCT_ORDERS_SQL = MODELS_CTE_SQL + "SELECT * FROM fct_orders"
DAILY_SALES_SUMMARY_SQL = MODELS_CTE_SQL + "SELECT * FROM daily_sales_summary"


def _model_counts_sql(names: list[str], label: str) -> str:
    return MODELS_CTE_SQL + "\nUNION ALL\n".join(
        f"SELECT '{n}' AS {label}, count(*) AS row_count FROM {n}" for n in names)


BUILD_MARTS_SQL = _model_counts_sql(
    ["dim_customers", "dim_products", "fct_orders", "daily_sales_summary"], "table_name")
PUBLISH_VIEWS_SQL = _model_counts_sql(MODEL_NAMES, "view_name")
ACTIVE_CUSTOMERS_SQL = MODELS_CTE_SQL + "SELECT * FROM dim_customers WHERE days_since_last_order <= 90"
DAILY_SALES_NEWEST_FIRST_SQL = MODELS_CTE_SQL + "SELECT * FROM daily_sales_summary ORDER BY sales_date DESC NULLS LAST"
WRITE_DIMENSIONS_SORTED_SQL = MODELS_CTE_SQL + """
SELECT 'dim_customers' AS table_name, count(*) AS row_count, min(customer_id) AS min_key, max(customer_id) AS max_key
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), min(product_id), max(product_id) FROM dim_products
"""
WRITE_MONTHLY_PARTITIONED_SQL = MODELS_CTE_SQL + """
SELECT 'shop_orders' AS table_name, CAST(year(order_date) * 100 + month(order_date) AS INT) AS ym, count(*) AS row_count
FROM shop_orders GROUP BY 2
UNION ALL
SELECT 'fct_orders', CAST(year(order_date) * 100 + month(order_date) AS INT), count(*) FROM fct_orders GROUP BY 2
UNION ALL
SELECT 'daily_sales_summary', CAST(year(sales_date) * 100 + month(sales_date) AS INT), count(*)
FROM daily_sales_summary GROUP BY 2
"""
LATEST_ACTIVITIES_SQL = """
SELECT activity_id, user_id, activity_type, activity_timestamp FROM user_activities
ORDER BY activity_timestamp DESC, activity_id DESC LIMIT 100
"""
