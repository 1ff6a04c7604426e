"""Customer behaviour: cohorts, RFM scores, repeat purchases, order gaps and history,
and identity groups of customers who signed up more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.operators.components import connected_components
from shopmarts.operators.ordered import with_previous, with_running
from shopmarts.operators.ranking import global_row_number
from shopmarts.settings import DEFAULT_RUN, RunParams

COMPLETED = "completed"


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup-month cohort and months since signup: customers with a completed order
    that month, against the cohort size."""
    signups = (customers.where(F.col("signup_date").isNotNull())
               .groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
               .select("customer_id", F.trunc("signup_date", "month").alias("cohort_month")))
    sizes = signups.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (orders.where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("_m"))
              .distinct()
              .join(signups, "customer_id")
              .select("customer_id", "cohort_month",
                      (_month_index(F.col("_m")) - _month_index(F.col("cohort_month")))
                      .cast("int").alias("months_since_signup")))
    counts = active.groupBy("cohort_month", "months_since_signup").agg(
        F.count_distinct("customer_id").alias("active_customers"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_signup", F.col("cohort_size").cast("long"),
                    F.col("active_customers").cast("long"),
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


def cohort_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup-month cohort and months since signup: the cohort's completed order value
    that month (header totals, every completed row counted, as lifetime value does), its
    running total since signup, and that running total per cohort member.

    The running total is a window over one cohort's month rows, bounded by the calendar
    span rather than by the data."""
    signups = (customers.where(F.col("signup_date").isNotNull())
               .groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
               .select("customer_id", F.trunc("signup_date", "month").alias("cohort_month")))
    sizes = signups.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    monthly = (orders.where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
               .join(signups, "customer_id")
               .groupBy("cohort_month",
                        (_month_index(F.trunc("order_date", "month")) - _month_index(F.col("cohort_month")))
                        .cast("int").alias("months_since_signup"))
               .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue")))
    running = Window.partitionBy("cohort_month").orderBy("months_since_signup").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (monthly.join(sizes, "cohort_month")
            .withColumn("cumulative_revenue", F.sum("revenue").over(running).cast("decimal(28,2)"))
            .select("cohort_month", "months_since_signup", F.col("cohort_size").cast("long"), "revenue",
                    "cumulative_revenue",
                    (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).alias("value_per_customer")))


def customer_rfm(orders: DataFrame, params: RunParams = DEFAULT_RUN) -> DataFrame:
    """Recency, frequency and monetary values and scores 1-5 per customer with a completed
    order. Scores come from each customer's exact rank among all n customers:
    score = 5 - floor(5 * (rank - 1) / n)."""
    per_order = (orders.where((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.max("total_amount").alias("amount"), F.max("order_date").alias("order_date")))
    rfm = per_order.groupBy("customer_id").agg(
        F.datediff(F.lit(params.as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).cast("long").alias("frequency"),
        F.sum("amount").cast("decimal(28,2)").alias("monetary"))
    cid = F.col("customer_id").asc()
    ranked = global_row_number(rfm, [F.col("recency_days").asc_nulls_last(), cid], "_r_rank")
    ranked = global_row_number(ranked, [F.col("frequency").desc_nulls_last(), cid], "_f_rank")
    ranked = global_row_number(ranked, [F.col("monetary").desc_nulls_last(), cid], "_m_rank")
    # The number of ranked customers is one scalar; it enters the plan as a literal.
    n = ranked.count()

    def score(rank_col):
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(n))).cast("int")

    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_r_rank").alias("r_score"), score("_f_rank").alias("f_score"),
                         score("_m_rank").alias("m_score"))


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Per month: customers with a completed order, and those who had one in an earlier
    month."""
    buys = (orders.where((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull()
                         & F.col("order_date").isNotNull())
            .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
            .distinct())
    first = buys.groupBy("customer_id").agg(F.min("order_month").alias("_first"))
    return (buys.join(first, "customer_id")
            .groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("order_month") > F.col("_first"), F.lit(1))).alias("repeat_buyers"))
            .select("order_month", F.col("buyers").cast("long"), F.col("repeat_buyers").cast("long"),
                    (F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("repeat_rate")))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Per customer with two or more distinct order dates: the number of dates, mean and
    longest gap in days between consecutive dates."""
    days = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    gaps = with_previous(days, ["customer_id"], F.trunc("order_date", "month"),
                         [F.col("order_date")], ["order_date"])
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_days"),
                 F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"),
                 F.max(F.datediff("order_date", "prev_order_date")).alias("max_gap_days"))
            .where(F.col("order_days") >= 2)
            .select("customer_id", F.col("order_days").cast("long"),
                    (F.datediff("_hi", "_lo") / (F.col("order_days") - 1)).cast("double").alias("mean_gap_days"),
                    F.col("max_gap_days").cast("int")))


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Each customer's distinct orders numbered in time order, with running completed
    spend and days since the previous order."""
    rows = (orders.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
            .distinct())
    order = [F.col("order_timestamp"), F.col("order_id"), F.col("total_amount"), F.col("status")]  # ascending: NULL first
    bucket = F.trunc(F.to_date("order_timestamp"), "month")
    spend = F.when(F.col("status") == COMPLETED, F.col("total_amount")).otherwise(F.lit(0))
    numbered = with_running(rows, ["customer_id"], bucket, order, {"running_completed": spend},
                            row_number="order_number")
    with_prev = with_previous(numbered, ["customer_id"], bucket, order, ["order_date"])
    return with_prev.select(
        "customer_id", "order_id", "order_number",
        F.col("running_completed").cast("decimal(28,2)"),
        F.datediff("order_date", "prev_order_date").cast("int").alias("days_since_previous"))


def normalized_email(email) -> F.Column:
    """Address with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(email))


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids linked (transitively) by a shared normalized e-mail address, for ids
    that share their group with another: the group's smallest id and its size."""
    links = (customers.select("customer_id", normalized_email(F.col("email")).alias("email"))
             .where(F.col("email").isNotNull() & (F.col("email") != "") & F.col("customer_id").isNotNull())
             .distinct())
    groups = connected_components(links, "customer_id", "email")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "component").where(F.col("group_size") > 1)
            .select("customer_id", F.col("component").alias("group_id"),
                    F.col("group_size").cast("long")))


def customer_base_changes(customers: DataFrame, orders: DataFrame, active_days: int = DEFAULT_RUN.active_days) -> DataFrame:
    """Per month: customers active on its last day, and how many were won, came back or lapsed.

    A customer is active for ``active_days`` (at least 31) after an order. Of a customer's orders in one month only
    the last can matter for later month ends, so the windows hold a row per customer and month."""
    last = (orders.where(F.col("order_date").isNotNull()).join(customers, "customer_id", "left_semi")
            .groupBy("customer_id", F.trunc("order_date", "month").alias("ordered"))
            .agg(F.max("order_date").alias("order_date")))
    # The latest month whose last day is still covered is the one before the first uncovered day's.
    until = F.add_months(F.trunc(F.date_add("order_date", active_days + 1), "month"), -1)
    month = F.explode(F.sequence("ordered", until, F.make_ym_interval(months=F.lit(1))))
    active = last.select("customer_id", month.alias("month")).distinct()
    mine = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag("month").over(mine), F.lead("month").over(mine)
    following = F.add_months("month", 1)
    steps = active.select("month", following.alias("following"), before.isNull().alias("new"),
                          (before < F.add_months("month", -1)).alias("back"),
                          (after.isNull() | (after > following)).alias("lapses"))
    stay = steps.groupBy("month").agg(F.count("*").alias("active"), F.count_if("new").alias("new_customers"),
                                      F.count_if("back").alias("returned"))
    gone = steps.groupBy(F.col("following").alias("month")).agg(F.count_if("lapses").alias("lapsed"))
    span = last.agg(F.min("ordered").alias("first"), F.max("ordered").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.make_ym_interval(months=F.lit(1)))).alias("month"))
    return months.join(stay, "month", "left").join(gone, "month", "left").fillna(0)


# Reference SQL (DuckDB) stating what each report returns, over the raw tables as views.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH signups AS (
  SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month
  FROM customers WHERE signup_date IS NOT NULL GROUP BY customer_id
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM signups GROUP BY cohort_month
), act AS (
  SELECT s.cohort_month, o.customer_id,
         CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(s.cohort_month) * 12 + month(s.cohort_month)) AS INT) AS months_since_signup
  FROM shop_orders o JOIN signups s ON o.customer_id = s.customer_id
  WHERE o.status = 'completed' AND o.order_date IS NOT NULL
)
SELECT a.cohort_month, a.months_since_signup, z.cohort_size, count(DISTINCT a.customer_id) AS active_customers,
       CAST(count(DISTINCT a.customer_id) AS DOUBLE) / z.cohort_size AS retention
FROM act a JOIN sizes z USING (cohort_month)
GROUP BY a.cohort_month, a.months_since_signup, z.cohort_size
"""

CUSTOMER_RFM_SQL = """
WITH per_order AS (
  SELECT customer_id, order_id, max(total_amount) AS amount, max(order_date) AS order_date
  FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY customer_id, order_id
), rfm AS (
  SELECT customer_id, CAST(datediff('day', max(order_date), DATE '2026-01-02') AS INT) AS recency_days,
         count(*) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS monetary
  FROM per_order GROUP BY customer_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY recency_days ASC NULLS LAST, customer_id) AS rr,
            row_number() OVER (ORDER BY frequency DESC NULLS LAST, customer_id) AS fr,
            row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS mr,
            count(*) OVER () AS n
  FROM rfm
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INT) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS INT) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INT) AS m_score
FROM ranked
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH buys AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (SELECT customer_id, min(order_month) AS first_month FROM buys GROUP BY customer_id)
SELECT b.order_month, count(*) AS buyers, count(*) FILTER (WHERE b.order_month > f.first_month) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE b.order_month > f.first_month) AS DOUBLE) / count(*) AS repeat_rate
FROM buys b JOIN firsts f USING (customer_id) GROUP BY b.order_month
"""

CUSTOMER_ORDER_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
  SELECT customer_id, order_date,
         datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
  FROM days
)
SELECT customer_id, count(*) AS order_days,
       CAST(datediff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INT) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
"""

CUSTOMER_ORDER_HISTORY_SQL = """
WITH rows_ AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), w AS (
  SELECT customer_id, order_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id, total_amount NULLS FIRST, status NULLS FIRST) AS order_number,
         sum(CASE WHEN status = 'completed' THEN total_amount ELSE 0 END) OVER (
             PARTITION BY customer_id ORDER BY order_timestamp, order_id, total_amount NULLS FIRST, status NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_completed,
         datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id, total_amount NULLS FIRST, status NULLS FIRST), order_date) AS days_since_previous
  FROM rows_
)
SELECT customer_id, order_id, order_number, CAST(running_completed AS DECIMAL(28,2)) AS running_completed,
       CAST(days_since_previous AS INT) AS days_since_previous
FROM w
"""

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT customer_id, lower(trim(email)) AS email FROM customers
  WHERE email IS NOT NULL AND trim(email) <> '' AND customer_id IS NOT NULL
), edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b ON a.email = b.email
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS customer_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) > 1
"""

COHORT_LIFETIME_VALUE_SQL = """
WITH signups AS (
  SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month
  FROM customers WHERE signup_date IS NOT NULL GROUP BY customer_id
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM signups GROUP BY cohort_month
), monthly AS (
  SELECT s.cohort_month,
         CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(s.cohort_month) * 12 + month(s.cohort_month)) AS INT) AS months_since_signup,
         CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
  FROM shop_orders o JOIN signups s ON o.customer_id = s.customer_id
  WHERE o.status = 'completed' AND o.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.cohort_month, m.months_since_signup, z.cohort_size, m.revenue,
       CAST(sum(m.revenue) OVER (PARTITION BY m.cohort_month ORDER BY m.months_since_signup
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_revenue,
       CAST(sum(m.revenue) OVER (PARTITION BY m.cohort_month ORDER BY m.months_since_signup
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / z.cohort_size AS value_per_customer
FROM monthly m JOIN sizes z USING (cohort_month)
"""

CUSTOMER_BASE_CHANGES_SQL = """
WITH o AS (
  SELECT DISTINCT customer_id, order_date FROM shop_orders
  WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM o
), firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS first_month FROM o GROUP BY customer_id
), state AS (
  SELECT month, customer_id, first_month,
         bool_or(order_date <= last_day(month) AND order_date >= last_day(month) - 90) AS now,
         bool_or(order_date < month AND order_date >= month - 1 - 90) AS earlier
  FROM months CROSS JOIN o JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT month, count(*) FILTER (WHERE now) AS active, count(*) FILTER (WHERE now AND first_month = month) AS new_customers,
       count(*) FILTER (WHERE now AND NOT earlier AND first_month < month) AS returned,
       count(*) FILTER (WHERE earlier AND NOT now) AS lapsed
FROM state GROUP BY month
"""
