"""Site-activity reports: sessions, funnel, conversion, pages, late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.operators.ordered import with_last_marked
from shopmarts.operators.sessions import mark_gap_sessions

COMPLETED = "completed"


def sessionize_activities(acts: DataFrame) -> DataFrame:
    """One row per recorded session id: user, start, end, events, page views, distinct
    URLs, non-negative duration and whether it reached checkout."""
    dur = F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))
    return (acts.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min("activity_timestamp").alias("started_at"),
                 F.max("activity_timestamp").alias("ended_at"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("activity_type") == "page_view", F.lit(1))).alias("page_views"),
                 F.count_distinct("page_url").alias("distinct_urls"),
                 F.coalesce(F.sum(dur), F.lit(0)).cast("long").alias("total_duration_seconds"),
                 F.coalesce(F.bool_or(F.col("activity_type") == "checkout"), F.lit(False)).alias("has_checkout")))


def session_by_gap(acts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions rebuilt from activity times per user: a gap over 30 minutes starts a new
    one. Recorded session ids are ignored."""
    events = acts.where(F.col("user_id").isNotNull()).select(
        "user_id", "activity_id", "activity_timestamp", "activity_type")
    marked = mark_gap_sessions(events, "user_id", "activity_timestamp", "activity_id", gap_seconds)
    return (marked.groupBy("user_id", "session_start")
            .agg(F.max("activity_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("activity_type").alias("distinct_types")))


def activity_funnel(acts: DataFrame) -> DataFrame:
    """Per date of a session's first event: sessions, and those that viewed a page,
    added to cart and checked out (exact type names)."""
    t = F.col("activity_type")
    sessions = (acts.where(F.col("session_id").isNotNull())
                .groupBy("session_id")
                .agg(F.to_date(F.min("activity_timestamp")).alias("activity_date"),
                     F.bool_or(t == "page_view").alias("_v"),
                     F.bool_or(t == "add_to_cart").alias("_c"),
                     F.bool_or(t == "checkout").alias("_o")))
    return sessions.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("_v"), F.lit(1))).alias("viewed"),
        F.count(F.when(F.col("_c"), F.lit(1))).alias("carted"),
        F.count(F.when(F.col("_o"), F.lit(1))).alias("checked_out"))


def checkout_conversion(acts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date: users who reached checkout, and those with an order the same day."""
    checkouts = (acts.where(F.col("activity_type") == "checkout")
                 .select("user_id", F.to_date("activity_timestamp").alias("activity_date"))
                 .where(F.col("user_id").isNotNull()).distinct())
    ordered = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .select(F.col("customer_id").alias("user_id"), F.col("order_date").alias("activity_date"))
               .distinct().withColumn("_placed", F.lit(True)))
    return (checkouts.join(ordered, ["user_id", "activity_date"], "left")
            .groupBy("activity_date")
            .agg(F.count(F.lit(1)).alias("checkout_users"),
                 F.count("_placed").alias("converted_users"))
            .withColumn("conversion_rate", (F.col("converted_users") / F.col("checkout_users")).cast("double")))


def page_path(url) -> F.Column:
    """The URL up to, not including, the first '?'."""
    return F.substring_index(url, "?", 1)


def top_pages(acts: DataFrame, k: int = 20) -> DataFrame:
    """The k most visited paths (ties by path in code-point order), with distinct users."""
    counted = (acts.where(F.col("page_url").isNotNull())
               .groupBy(page_path(F.col("page_url")).alias("path"))
               .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users")))
    top = counted.orderBy(F.col("visits").desc(), F.col("path").asc()).limit(k)
    # At most k rows remain, so this final ordered window is tiny.
    w = Window.orderBy(F.col("visits").desc(), F.col("path").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "visits", "users")


def late_arrivals_report(acts: DataFrame) -> DataFrame:
    """Per activity date: rows, rows stored over an hour after they happened, and the
    largest lag in whole seconds."""
    lag = F.expr("timestampdiff(MICROSECOND, activity_timestamp, created_at)")
    return (acts.withColumn("_lag", lag)
            .groupBy(F.to_date("activity_timestamp").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("_lag") > F.lit(3_600_000_000), F.lit(1))).alias("late_events"),
                 F.max("_lag").alias("_max"))
            .select("activity_date", "events", "late_events",
                    (F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds")))


def product_view_conversion(acts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per product and month: product-page views and viewers against completed units."""
    views = (acts.where((F.col("activity_type") == "page_view")
                        & F.col("page_url").rlike(r"^/products/[0-9]+$"))
             .select(F.substring(F.col("page_url"), 11, 1_000_000).try_cast("bigint").alias("product_id"),
                     F.trunc(F.to_date("activity_timestamp"), "month").alias("month"), "user_id")
             .where(F.col("product_id").isNotNull())
             .groupBy("product_id", "month")
             .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")))
    units = (enriched.where(F.col("order_status") == COMPLETED)
             .groupBy("product_id", F.col("order_month").alias("month"))
             .agg(F.sum("quantity").alias("units")))
    joined = views.join(units, ["product_id", "month"], "full")
    return joined.select(
        "product_id", "month",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.when(F.col("views") > 0, F.lit(100.0) * F.coalesce("units", F.lit(0)) / F.col("views"))
        .cast("double").alias("units_per_100_views"))


def abandoned_carts(activities: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Products that a user put in the cart and neither removed nor ordered since.

    Both sides are reduced to their latest time per user and product before they meet, so
    repeated activities, orders and lines add nothing to the join."""
    added, removed = (F.col("activity_type") == t for t in ("add_to_cart", "remove_from_cart"))
    product = F.regexp_extract("page_url", r"\A/products/([0-9]+)(\?|\z)", 1).try_cast("long")
    carts = (activities.where(added | removed)
             .select("user_id", product.alias("product_id"), "activity_type", "activity_timestamp")
             .where("user_id is not null and product_id is not null").groupBy("user_id", "product_id")
             .agg(F.max(F.when(added, F.col("activity_timestamp"))).alias("added_at"), F.count_if(added).alias("times_added"),
                  F.max(F.when(removed, F.col("activity_timestamp"))).alias("removed_at"))
             .where("added_at is not null and (removed_at is null or removed_at <= added_at)"))
    placed = (orders.where("customer_id is not null and order_timestamp is not null")
              .groupBy("order_id", F.col("customer_id").alias("user_id")).agg(F.max("order_timestamp").alias("ordered_at")))
    ordered = (items.select("order_id", "product_id").distinct().join(placed, "order_id")
               .groupBy("user_id", "product_id").agg(F.max("ordered_at").alias("ordered_at")))
    return (carts.join(ordered, ["user_id", "product_id"], "left")
            .where("ordered_at is null or ordered_at < added_at")
            .select("user_id", "product_id", "added_at", "times_added"))


def search_term(url: Column) -> Column:
    """The decoded and normalized value of q in a search address; NULL if there is none, if it is
    empty, or if its escapes are malformed or not UTF-8."""
    raw = F.regexp_extract(url, r"(?s)\A/search\?(?:[^#]*?&)?q=([^&?#]*)", 1)
    # Each part behind a percent sign starts with the two digits of its byte; the rest is text.
    parts = F.split(F.translate(raw, "+", " "), "%")
    digits = F.transform(parts, lambda part, i: F.when(i == 0, F.hex(part)).otherwise(
        F.concat(F.substring(part, 1, 2), F.hex(F.substring(part, 3, 2**31 - 1)))))
    text = F.try_validate_utf8(F.unhex(F.array_join(digits, "")).cast("string"))
    plain = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})") & (plain != ""), plain)


def search_terms(activities: DataFrame) -> DataFrame:
    """Per search term: searches, users, sessions, and the sessions that went on to fill the cart."""
    searches = (activities.where((F.col("activity_type") == "search") & F.col("page_url").startswith("/search?"))
                .select(search_term(F.col("page_url")).alias("term"), "user_id", "session_id", "activity_timestamp")
                .where("term is not null"))
    totals = searches.groupBy("term").agg(F.count("*").alias("searches"), F.count_distinct("user_id").alias("users"))
    first = (searches.where("session_id is not null").groupBy("term", "session_id")
             .agg(F.min("activity_timestamp").alias("searched_at")))
    filled = (activities.where("activity_type = 'add_to_cart' and session_id is not null")
              .groupBy("session_id").agg(F.max("activity_timestamp").alias("filled_at")))
    sessions = (first.join(filled, "session_id", "left").groupBy("term")
                .agg(F.count("*").alias("sessions"), F.count_if(F.col("filled_at") >= F.col("searched_at")).alias("cart_sessions")))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sessions", "cart_sessions")]
    return (totals.join(sessions, "term", "left").select("term", "searches", "users", *counts)
            .withColumn("cart_rate", F.when(F.col("sessions") > 0, F.col("cart_sessions") / F.col("sessions"))))


def attribute_orders(activities: DataFrame, orders: DataFrame) -> DataFrame:
    """Each completed order with the customer's last site visit that began before or with it.

    A visit is a user's recorded session; its entry page is the first page seen, without the query
    string. Visits and orders are put in one time order per customer, split by month, and every
    order takes the latest visit before it, so no pairs of visits and orders are formed."""
    page = F.struct("activity_timestamp", "activity_id", F.substring_index("page_url", "?", 1).alias("page"))
    visits = (activities.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id")
              .agg(F.min("activity_timestamp").alias("at"), F.min(F.when(F.col("page_url").isNotNull(), page)).alias("entry"))
              .groupBy(F.col("user_id").alias("customer_id"), "at")  # of visits that begin together, the first session id
              .agg(F.min(F.struct("session_id", F.col("entry.page").alias("entry_page"))).alias("visit")))
    amount = F.struct("order_timestamp", "customer_id", F.col("total_amount").isNull().alias("unknown"),
                      (-F.col("total_amount")).alias("owed"))
    bought = (orders.where((F.col("status") == "completed") & F.col("customer_id").isNotNull()
                           & F.col("order_timestamp").isNotNull())
              .groupBy("order_id").agg(F.min(amount).alias("o"))
              .select("order_id", F.col("o.customer_id").alias("customer_id"), F.col("o.order_timestamp").alias("at"),
                      (-F.col("o.owed")).cast("decimal(10,2)").alias("total_amount")))
    events = visits.unionByName(bought, allowMissingColumns=True)
    months = F.year("at") * 12 + F.month("at")
    is_order = F.col("order_id").isNotNull()
    found = with_last_marked(events, ["customer_id"], months, [F.col("at"), is_order, F.col("order_id")],
                             F.col("visit").isNotNull(), F.struct("at", "visit"), "last")
    return found.where(is_order).select(
        "order_id", "customer_id", F.col("at").alias("order_timestamp"), "total_amount",
        F.col("last.visit.session_id").alias("session_id"), F.col("last.at").alias("visit_start"),
        F.col("last.visit.entry_page").alias("entry_page"))


# Reference SQL (DuckDB) stating what each report returns, over the raw tables as views.
SESSIONIZE_ACTIVITIES_SQL = """
SELECT session_id, min(user_id) AS user_id, min(activity_timestamp) AS started_at,
       max(activity_timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE activity_type = 'page_view') AS page_views,
       count(DISTINCT page_url) AS distinct_urls,
       CAST(coalesce(sum(CASE WHEN duration_seconds >= 0 THEN duration_seconds END), 0) AS BIGINT) AS total_duration_seconds,
       coalesce(bool_or(activity_type = 'checkout'), false) AS has_checkout
FROM user_activities WHERE session_id IS NOT NULL GROUP BY session_id
"""

SESSION_BY_GAP_SQL = """
WITH e AS (
  SELECT user_id, activity_id, activity_timestamp, activity_type,
         lag(activity_timestamp) OVER (PARTITION BY user_id ORDER BY activity_timestamp, activity_id) AS prev_ts
  FROM user_activities WHERE user_id IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR date_diff('microsecond', prev_ts, activity_timestamp) > 1800000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY activity_timestamp, activity_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM e
)
SELECT user_id, min(activity_timestamp) AS session_start, max(activity_timestamp) AS session_end,
       count(*) AS events, count(DISTINCT activity_type) AS distinct_types
FROM s GROUP BY user_id, sid
"""

ACTIVITY_FUNNEL_SQL = """
WITH s AS (
  SELECT session_id, CAST(min(activity_timestamp) AS DATE) AS activity_date,
         bool_or(activity_type = 'page_view') AS v, bool_or(activity_type = 'add_to_cart') AS c,
         bool_or(activity_type = 'checkout') AS o
  FROM user_activities WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT activity_date, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewed,
       count(*) FILTER (WHERE c) AS carted, count(*) FILTER (WHERE o) AS checked_out
FROM s GROUP BY activity_date
"""

CHECKOUT_CONVERSION_SQL = """
WITH c AS (
  SELECT DISTINCT user_id, CAST(activity_timestamp AS DATE) AS activity_date
  FROM user_activities WHERE activity_type = 'checkout' AND user_id IS NOT NULL
), o AS (SELECT DISTINCT customer_id, order_date FROM shop_orders)
SELECT c.activity_date, count(*) AS checkout_users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM o WHERE o.customer_id = c.user_id AND o.order_date = c.activity_date)) AS converted_users,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM o WHERE o.customer_id = c.user_id AND o.order_date = c.activity_date)) AS DOUBLE) / count(*) AS conversion_rate
FROM c GROUP BY c.activity_date
"""

TOP_PAGES_SQL = """
WITH p AS (
  SELECT split_part(page_url, '?', 1) AS path, count(*) AS visits, count(DISTINCT user_id) AS users
  FROM user_activities WHERE page_url IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, path) AS INT) AS "rank", path, visits, users
FROM p ORDER BY visits DESC, path LIMIT 20
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT CAST(activity_timestamp AS DATE) AS activity_date, count(*) AS events,
       count(*) FILTER (WHERE date_diff('microsecond', activity_timestamp, created_at) > 3600000000) AS late_events,
       CAST(trunc(max(date_diff('microsecond', activity_timestamp, created_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM user_activities GROUP BY 1
"""


def _product_view_sql() -> str:
    from shopmarts.plans.models import MODELS_CTE_SQL
    return MODELS_CTE_SQL + """, views AS (
  SELECT TRY_CAST(substr(page_url, 11) AS BIGINT) AS product_id,
         CAST(date_trunc('month', activity_timestamp) AS DATE) AS month,
         count(*) AS views, count(DISTINCT user_id) AS viewers
  FROM user_activities
  WHERE activity_type = 'page_view' AND regexp_full_match(page_url, '/products/[0-9]+')
    AND TRY_CAST(substr(page_url, 11) AS BIGINT) IS NOT NULL
  GROUP BY 1, 2
), units AS (
  SELECT product_id, order_month AS month, sum(quantity) AS units FROM int_order_items_enriched
  WHERE order_status = 'completed' GROUP BY 1, 2
)
SELECT coalesce(v.product_id, u.product_id) AS product_id, coalesce(v.month, u.month) AS month,
       CAST(coalesce(v.views, 0) AS BIGINT) AS views, CAST(coalesce(v.viewers, 0) AS BIGINT) AS viewers,
       CAST(coalesce(u.units, 0) AS BIGINT) AS units,
       CASE WHEN v.views > 0 THEN 100.0 * coalesce(u.units, 0) / v.views END AS units_per_100_views
FROM views v FULL OUTER JOIN units u ON v.product_id = u.product_id AND v.month = u.month
"""


PRODUCT_VIEW_CONVERSION_SQL = _product_view_sql()

ABANDONED_CARTS_SQL = """
WITH cart AS (
  SELECT user_id, TRY_CAST(regexp_extract(page_url, '^/products/([0-9]+)($|\\?)', 1) AS BIGINT) AS product_id,
         activity_type, activity_timestamp
  FROM user_activities WHERE activity_type IN ('add_to_cart', 'remove_from_cart')
    AND regexp_matches(page_url, '^/products/[0-9]+($|\\?)')
), held AS (
  SELECT user_id, product_id, max(activity_timestamp) FILTER (WHERE activity_type = 'add_to_cart') AS added_at,
         count(*) FILTER (WHERE activity_type = 'add_to_cart') AS times_added,
         max(activity_timestamp) FILTER (WHERE activity_type = 'remove_from_cart') AS removed_at
  FROM cart WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, product_id, added_at, times_added FROM held
WHERE times_added > 0 AND (removed_at IS NULL OR removed_at <= added_at) AND NOT EXISTS (
  SELECT 1 FROM shop_orders o JOIN order_items i USING (order_id)
  WHERE o.customer_id = held.user_id AND i.product_id = held.product_id AND o.order_timestamp >= held.added_at)
"""

ATTRIBUTE_ORDERS_SQL = """
WITH bought AS (
  SELECT order_id, customer_id, order_timestamp, total_amount FROM shop_orders
  WHERE status = 'completed' AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp, customer_id, total_amount DESC NULLS LAST) = 1
), starts AS (
  SELECT user_id, session_id, min(activity_timestamp) AS visit_start FROM user_activities
  WHERE session_id IS NOT NULL GROUP BY ALL
), entries AS (
  SELECT user_id, session_id, split_part(page_url, '?', 1) AS entry_page FROM user_activities
  WHERE session_id IS NOT NULL AND page_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY activity_timestamp, activity_id) = 1
)
SELECT order_id, customer_id, order_timestamp, total_amount, s.session_id, visit_start, entry_page
FROM bought b LEFT JOIN starts s ON s.user_id = b.customer_id AND s.visit_start <= b.order_timestamp
LEFT JOIN entries e ON e.user_id = s.user_id AND e.session_id = s.session_id
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY visit_start DESC NULLS LAST, s.session_id) = 1
"""
