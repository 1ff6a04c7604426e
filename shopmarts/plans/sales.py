"""Sales reports over the enriched lines, the order fact and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import iso_day_of_week, ratio_or_zero, week_start_sunday
from shopmarts.operators.ranking import top_k_per_group

COMPLETED = "completed"


def completed_lines(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("order_status") == COMPLETED)


def completed_orders(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("status") == COMPLETED)


def category_monthly_sales(enriched: DataFrame) -> DataFrame:
    """Completed orders, units, revenue, profit and margin per category and month."""
    return (completed_lines(enriched)
            .groupBy("category", "order_month")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("line_total").cast("decimal(28,4)").alias("revenue"),
                 F.sum("line_profit").cast("decimal(28,4)").alias("profit"))
            .withColumn("margin_pct", ratio_or_zero(F.col("profit"), F.col("revenue"), 4)))


def daily_sales_by_category_country(enriched: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Completed sales per order date, product category and customer country: orders,
    units, revenue and profit. Each line meets every row of its customer, as the
    customer-order model does; lines of unknown customers are left out."""
    countries = stg_customers.select("customer_id", "country")
    return (completed_lines(enriched).join(countries, "customer_id")
            .groupBy(F.col("order_date").alias("sales_date"), "category", "country")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("line_total").cast("decimal(28,4)").alias("revenue"),
                 F.sum("line_profit").cast("decimal(28,4)").alias("profit")))


def country_monthly_sales(fct: DataFrame) -> DataFrame:
    """Completed orders, customers, revenue and profit per country (as stored) and month."""
    return (completed_orders(fct)
            .groupBy("country", "order_month")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("total_revenue").cast("decimal(28,4)").alias("revenue"),
                 F.sum("total_profit").cast("decimal(28,4)").alias("profit")))


def top_products_per_category(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest completed revenue per category (ties: lower id)."""
    revenue = (completed_lines(enriched)
               .groupBy("category", "product_id")
               .agg(F.sum("line_total").cast("decimal(28,4)").alias("revenue")))
    ranked = top_k_per_group(revenue, ["category"],
                             [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k)
    return ranked.select("category", "rank", "product_id", "revenue")


def discount_impact(enriched: DataFrame) -> DataFrame:
    """Completed lines, units, gross, revenue and profit per discount level."""
    gross = F.col("quantity") * F.col("unit_price")
    return (completed_lines(enriched)
            .groupBy("discount_percent")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum(gross).cast("decimal(28,2)").alias("gross"),
                 F.sum("line_total").cast("decimal(28,4)").alias("revenue"),
                 F.sum("line_profit").cast("decimal(28,4)").alias("profit")))


def loss_making_lines(enriched: DataFrame) -> DataFrame:
    """Completed lines sold at a loss, per product and month."""
    return (completed_lines(enriched).where(F.col("line_profit") < 0)
            .groupBy("product_id", "order_month")
            .agg(F.count(F.lit(1)).alias("loss_lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("line_profit").cast("decimal(28,4)").alias("loss")))


def hourly_order_profile(fct: DataFrame) -> DataFrame:
    """Orders (any status) and completed revenue by weekday (Monday 1) and hour."""
    done = F.col("status") == COMPLETED
    return (fct.groupBy(iso_day_of_week(F.col("order_date")).alias("day_of_week"),
                        F.hour("order_timestamp").cast("int").alias("hour"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum(F.when(done, F.col("total_revenue"))), F.lit(0))
                 .cast("decimal(28,4)").alias("completed_revenue")))


def weekly_sales_summary(fct: DataFrame) -> DataFrame:
    """Orders and completed revenue, cost and profit per Sunday-started week."""
    done = F.col("status") == COMPLETED

    def done_sum(c, t):
        return F.coalesce(F.sum(F.when(done, F.col(c))), F.lit(0)).cast(t)

    return (fct.groupBy(week_start_sunday(F.col("order_date")).alias("week_start"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct(F.when(done, F.col("order_id"))).alias("completed_orders"),
                 done_sum("total_revenue", "decimal(28,4)").alias("revenue"),
                 done_sum("total_cost", "decimal(28,2)").alias("cost"),
                 done_sum("total_profit", "decimal(28,4)").alias("profit")))


def header_line_mismatch(fct: DataFrame) -> DataFrame:
    """Fact rows whose header total differs from the revenue of their lines."""
    return (fct.where(F.col("total_amount") != F.col("total_revenue"))
            .select("order_id", "total_amount", "total_revenue",
                    (F.col("total_amount") - F.col("total_revenue")).cast("decimal(29,4)")
                    .alias("difference")))


def _calendar(daily: DataFrame, date_col: str, step: str) -> DataFrame:
    """Every day (or month) from the first to the last non-NULL value, one row each.
    Its size is bounded by the calendar span, not by the data."""
    bounds = daily.where(F.col(date_col).isNotNull()).agg(
        F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr(f"interval 1 {step}"))).alias(date_col))


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Completed revenue per calendar day with its trailing seven-day total and mean.

    Each day's revenue is added to itself and the six following days, then summed per
    target day: an aggregation that spreads over all tasks instead of one ordered window.
    """
    rev = daily.where(F.col("sales_date").isNotNull()).select("sales_date", "total_revenue")
    spread = (rev.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "sales_date", "total_revenue")
              .select(F.date_add("sales_date", F.col("_k")).alias("sales_date"), "total_revenue")
              .groupBy("sales_date").agg(F.sum("total_revenue").alias("_r7")))
    days = _calendar(daily, "sales_date", "day")
    day_rev = rev.groupBy("sales_date").agg(F.sum("total_revenue").alias("_r"))
    return (days.join(day_rev, "sales_date", "left").join(spread, "sales_date", "left")
            .select("sales_date",
                    F.coalesce("_r", F.lit(0)).cast("decimal(28,4)").alias("revenue"),
                    F.coalesce("_r7", F.lit(0)).cast("decimal(28,4)").alias("revenue_7d"))
            .withColumn("avg_7d", F.col("revenue_7d").cast("double") / F.lit(7.0)))


def month_over_month_growth(daily: DataFrame) -> DataFrame:
    """Monthly completed revenue, the previous month's, and the growth rate."""
    monthly = (daily.where(F.col("sales_date").isNotNull())
               .groupBy(F.trunc("sales_date", "month").alias("month"))
               .agg(F.sum("total_revenue").alias("_r")))
    months = _calendar(monthly, "month", "month")
    full = months.join(monthly, "month", "left").select(
        "month", F.coalesce("_r", F.lit(0)).cast("decimal(28,4)").alias("revenue"))
    prev = full.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue"))
    out = full.join(prev, "month", "left")
    return out.select(
        "month", "revenue", "prev_revenue",
        F.when(F.col("prev_revenue") != 0,
               (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
        .alias("growth"))


def basket_pairs(enriched: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs in at least ``min_orders`` completed baskets, with confidence.

    A pair can only reach the threshold if both products do, so baskets are first cut to
    products in at least ``min_orders`` baskets, and each (basket, product) appears once.
    The candidate pairs of one basket are therefore bounded by the number of frequent
    products, not by the basket's line count, and the join that forms them is split by
    the adaptive skew rule when one basket is very large. Pair counts combine map-side.
    """
    baskets = completed_lines(enriched).select("order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_orders))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("_oa"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("_ob"))
    return (pairs.join(fa, "product_a").join(fb, "product_b")
            .select("product_a", "product_b", F.col("together").cast("long"),
                    (F.col("together") / F.col("_oa")).cast("double").alias("confidence_ab"),
                    (F.col("together") / F.col("_ob")).cast("double").alias("confidence_ba")))


# Reference SQL (DuckDB) stating what each report returns, over the raw tables as views.
def _with(extra_ctes: str, select: str) -> str:
    from shopmarts.plans.models import MODELS_CTE_SQL
    return MODELS_CTE_SQL + (f", {extra_ctes}\n" if extra_ctes else "") + select


def _ratio(a: str, b: str) -> str:
    from shopmarts.plans.models import ratio_or_zero_sql
    return ratio_or_zero_sql(a, b, 4)


CATEGORY_MONTHLY_SALES_SQL = _with("", f"""
SELECT category, order_month, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue, CAST(sum(line_profit) AS DECIMAL(28,4)) AS profit,
       {_ratio('sum(line_profit)', 'sum(line_total)')} AS margin_pct
FROM int_order_items_enriched WHERE order_status = 'completed' GROUP BY category, order_month""")

COUNTRY_MONTHLY_SALES_SQL = _with("", """
SELECT country, order_month, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_revenue) AS DECIMAL(28,4)) AS revenue, CAST(sum(total_profit) AS DECIMAL(28,4)) AS profit
FROM fct_orders WHERE status = 'completed' GROUP BY country, order_month""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with("""rev AS (
  SELECT category, product_id, CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue
  FROM int_order_items_enriched WHERE order_status = 'completed' GROUP BY category, product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS INT) AS rk
  FROM rev)""", """SELECT category, rk AS "rank", product_id, revenue FROM ranked WHERE rk <= 5""")

DISCOUNT_IMPACT_SQL = _with("", """
SELECT discount_percent, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(28,2)) AS gross,
       CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue, CAST(sum(line_profit) AS DECIMAL(28,4)) AS profit
FROM int_order_items_enriched WHERE order_status = 'completed' GROUP BY discount_percent""")

LOSS_MAKING_LINES_SQL = _with("", """
SELECT product_id, order_month, count(*) AS loss_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_profit) AS DECIMAL(28,4)) AS loss
FROM int_order_items_enriched WHERE order_status = 'completed' AND line_profit < 0
GROUP BY product_id, order_month""")

HOURLY_ORDER_PROFILE_SQL = _with("", """
SELECT CAST(isodow(order_date) AS INT) AS day_of_week, CAST(hour(order_timestamp) AS INT) AS hour,
       count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_revenue END), 0) AS DECIMAL(28,4)) AS completed_revenue
FROM fct_orders GROUP BY 1, 2""")

WEEKLY_SALES_SUMMARY_SQL = _with("", """
SELECT CAST(order_date - CAST(dayofweek(order_date) AS INT) AS DATE) AS week_start,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN status = 'completed' THEN order_id END) AS completed_orders,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_revenue END), 0) AS DECIMAL(28,4)) AS revenue,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_cost END), 0) AS DECIMAL(28,2)) AS cost,
       CAST(coalesce(sum(CASE WHEN status = 'completed' THEN total_profit END), 0) AS DECIMAL(28,4)) AS profit
FROM fct_orders GROUP BY 1""")

HEADER_LINE_MISMATCH_SQL = _with("", """
SELECT order_id, total_amount, total_revenue, CAST(total_amount - total_revenue AS DECIMAL(29,4)) AS difference
FROM fct_orders WHERE total_amount <> total_revenue""")

ROLLING_7DAY_REVENUE_SQL = _with("""d AS (
  SELECT sales_date, total_revenue FROM daily_sales_summary WHERE sales_date IS NOT NULL
), cal AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sales_date
  FROM (SELECT CAST(min(sales_date) AS TIMESTAMP) AS lo, CAST(max(sales_date) AS TIMESTAMP) AS hi FROM d)
), r AS (
  SELECT c.sales_date, coalesce((SELECT sum(total_revenue) FROM d WHERE d.sales_date = c.sales_date), 0) AS revenue,
         coalesce((SELECT sum(total_revenue) FROM d WHERE d.sales_date BETWEEN c.sales_date - 6 AND c.sales_date), 0) AS r7
  FROM cal c)""", """
SELECT sales_date, CAST(revenue AS DECIMAL(28,4)) AS revenue, CAST(r7 AS DECIMAL(28,4)) AS revenue_7d,
       CAST(r7 AS DOUBLE) / 7 AS avg_7d
FROM r""")

MONTH_OVER_MONTH_GROWTH_SQL = _with("""m AS (
  SELECT CAST(date_trunc('month', sales_date) AS DATE) AS month, sum(total_revenue) AS revenue
  FROM daily_sales_summary WHERE sales_date IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT CAST(min(month) AS TIMESTAMP) AS lo, CAST(max(month) AS TIMESTAMP) AS hi FROM m)
), full_m AS (
  SELECT c.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(28,4)) AS revenue FROM cal c LEFT JOIN m USING (month)
)""", """
SELECT a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM full_m a LEFT JOIN full_m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)""")

BASKET_PAIRS_SQL = _with("""baskets AS (
  SELECT DISTINCT order_id, product_id FROM int_order_items_enriched WHERE order_status = 'completed'
), per_product AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 20)""", """
SELECT p.product_a, p.product_b, p.together,
       CAST(p.together AS DOUBLE) / pa.orders AS confidence_ab, CAST(p.together AS DOUBLE) / pb.orders AS confidence_ba
FROM pairs p JOIN per_product pa ON pa.product_id = p.product_a JOIN per_product pb ON pb.product_id = p.product_b""")

DAILY_SALES_BY_CATEGORY_COUNTRY_SQL = _with("", """
SELECT e.order_date AS sales_date, e.category, c.country, count(DISTINCT e.order_id) AS orders,
       CAST(sum(e.quantity) AS BIGINT) AS units, CAST(sum(e.line_total) AS DECIMAL(28,4)) AS revenue,
       CAST(sum(e.line_profit) AS DECIMAL(28,4)) AS profit
FROM int_order_items_enriched e JOIN stg_customers c ON e.customer_id = c.customer_id
WHERE e.order_status = 'completed'
GROUP BY e.order_date, e.category, c.country""")
