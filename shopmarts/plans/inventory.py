"""Stock: current state from the change log, positions, warehouses, stockout risk and
version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.operators.changes import apply_changes, version_history
from shopmarts.operators.ordered import with_last_marked, with_running

STATE_COLUMNS = ["product_id", "warehouse_location", "quantity_available", "quantity_reserved",
                 "last_restocked_at", "updated_at"]


def current_inventory(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Inventory after every change: latest change per inventory_id wins, deletes remove."""
    return apply_changes(inventory, changes, "inventory_id", "change_seq", STATE_COLUMNS)


def inventory_position(current: DataFrame) -> DataFrame:
    """Per product: stock rows, available, reserved and free units."""
    return (current.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("warehouses"),
                 F.sum("quantity_available").cast("long").alias("available"),
                 F.sum("quantity_reserved").cast("long").alias("reserved"))
            .withColumn("free_units", F.col("available") - F.col("reserved")))


def warehouse_summary(current: DataFrame) -> DataFrame:
    """Per warehouse: products held, units available and reserved, empty slots."""
    return (current.groupBy("warehouse_location")
            .agg(F.count_distinct("product_id").alias("products"),
                 F.sum("quantity_available").cast("long").alias("available"),
                 F.sum("quantity_reserved").cast("long").alias("reserved"),
                 F.count(F.when(F.col("quantity_available") <= 0, F.lit(1))).alias("out_of_stock")))


def stockout_risk(current: DataFrame, enriched: DataFrame,
                  window_end: dt.date = dt.date(2025, 12, 31), window_days: int = 30,
                  cover_days: int = 14) -> DataFrame:
    """Products whose free stock covers fewer than ``cover_days`` days of their mean daily
    completed sales over the ``window_days`` days ending ``window_end``."""
    start = window_end - dt.timedelta(days=window_days - 1)
    demand = (enriched.where((F.col("order_status") == "completed")
                             & F.col("order_date").between(F.lit(start), F.lit(window_end)))
              .groupBy("product_id")
              .agg((F.sum("quantity") / F.lit(float(window_days))).cast("double").alias("daily_demand"))
              .where(F.col("daily_demand") > 0))
    free = inventory_position(current).select("product_id", "free_units")
    return (demand.join(free, "product_id", "left")
            .select("product_id", F.coalesce("free_units", F.lit(0)).cast("long").alias("free_units"),
                    "daily_demand")
            .withColumn("days_of_cover", F.col("free_units") / F.col("daily_demand"))
            .where(F.col("days_of_cover") < cover_days))


def snapshot_inventory(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-2 history of every stock row: base version, then each insert or update."""
    cols = ["product_id", "warehouse_location", "quantity_available", "quantity_reserved"]
    return version_history(inventory, changes, "inventory_id", "change_seq", cols,
                           valid_from="updated_at", deleted_at="commit_ts").select(
        "inventory_id", "version_seq", *cols, "valid_from", "valid_to", "is_current")


def monthly_stock(inventory: DataFrame, changes: DataFrame, months: DataFrame) -> DataFrame:
    """(product_id, month, mean_stock): mean units at the end of the day, over all days of the month.

    A stock row keeps its last state of a day until the next day on which it changes; these
    stretches are cut at the ends of months and weighted by their days, so no row per day is
    needed. A deleted row and days before a row exists count as 0. Commit times must ascend with
    the change sequence. ``months`` holds first days of months.
    """
    span = months.agg(F.min("month"), F.add_months(F.max("month"), 1)).first()
    if span[0] is None:
        return months.select(F.lit(None).cast("long").alias("product_id"), "month", F.lit(None).cast("double").alias("mean_stock"))
    begin, end = F.lit(span[0]), F.lit(span[1])
    state = F.struct("op", "product_id", "quantity_available")
    before = inventory.select("inventory_id", F.lit("0001-01-01").cast("date").alias("day"), F.struct(
        F.lit("B").alias("op"), "product_id", "quantity_available").alias("state"))
    daily = (changes.where("commit_ts is not null").groupBy("inventory_id", F.to_date("commit_ts").alias("day"))
             .agg(F.max_by(state, "change_seq").alias("state")))
    # One row per stock row and day on which it changed: the window is bounded by the calendar.
    later = F.lead("day").over(Window.partitionBy("inventory_id").orderBy("day"))
    held = (before.unionByName(daily).withColumn("until", F.least(F.coalesce(later, end), end))
            .withColumn("since", F.greatest("day", begin)).where("since < until and state.op != 'D'"))
    month = F.explode(F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"),
                                 F.make_ym_interval(months=F.lit(1))))
    days = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("since", "month"))
    return (held.select(F.col("state.product_id").alias("product_id"), F.coalesce("state.quantity_available", F.lit(0)).alias("units"),
                        "since", "until", month.alias("month"))
            .where("product_id is not null")
            .groupBy("product_id", "month").agg(F.sum(F.col("units").cast("long") * days).alias("unit_days"))
            .join(months, "month", "left_semi")
            .select("product_id", "month", (F.col("unit_days") / F.datediff(F.add_months("month", 1), F.col("month")))
                    .alias("mean_stock")))


def inventory_turnover(inventory: DataFrame, changes: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per product and month with any completed sale: units sold, mean stock and their ratio.

    Unsold stock shows with 0 units; the ratio is NULL where there is no stock to relate to."""
    sold = (enriched.where((F.col("order_status") == "completed") & F.col("order_month").isNotNull())
            .groupBy("product_id", F.col("order_month").alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")))
    stock = monthly_stock(inventory, changes, sold.select("month").distinct())
    return (sold.where("product_id is not null").join(stock, ["product_id", "month"], "full")
            .select("product_id", "month", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    F.coalesce("mean_stock", F.lit(0.0)).alias("mean_stock"))
            .where("units != 0 or mean_stock != 0")
            .withColumn("turnover", F.when(F.col("mean_stock") > 0, F.col("units") / F.col("mean_stock"))))


OPEN = ("processing", "pending")
UNITS_A_BUCKET = 100_000


def open_demand(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_id, product_id, ordered_at, units) still to be shipped: orders that are open in all
    their rows, with exact copies of a line counted once. Orders without a time come last."""
    waiting = (orders.groupBy("order_id")
               .agg(F.min("order_timestamp").alias("ordered_at"),
                    F.bool_and(F.coalesce(F.col("status").isin(*OPEN), F.lit(False))).alias("open"))
               .where("open").drop("open")
               .withColumn("ordered_at", F.coalesce("ordered_at", F.lit("9999-12-31").cast("timestamp_ntz"))))
    return (lines.where("product_id is not null and order_id is not null").join(waiting, "order_id").dropDuplicates(lines.columns)
            .groupBy("order_id", "product_id", "ordered_at").agg(F.sum("quantity").cast("long").alias("units"))
            .where("units > 0"))


def allocate_open_orders(orders: DataFrame, lines: DataFrame, current: DataFrame) -> DataFrame:
    """What each open order gets from which stock row, oldest order first; what no stock covers
    has no inventory_id.

    A product's demand and its stock are both laid out along one line of units. Every place where
    an order or a stock row begins starts a stretch that one order takes from one stock row, so the
    two are merged in order instead of being paired. The line is split into buckets of
    ``UNITS_A_BUCKET`` units, which bounds what one task holds of a much-ordered product."""
    free = F.coalesce("quantity_available", F.lit(0)).cast("long") - F.coalesce("quantity_reserved", F.lit(0))
    stock = current.select("product_id", "inventory_id", "warehouse_location", free.alias("units")).where(
        "product_id is not null and units > 0")
    months = F.year("ordered_at") * 12 + F.month("ordered_at")
    demand = with_running(open_demand(orders, lines), ["product_id"], months,
                          [F.col("ordered_at"), F.col("order_id")], {"end": F.col("units")})
    stock = with_running(stock, ["product_id"], F.floor(F.col("inventory_id") / UNITS_A_BUCKET), [F.col("inventory_id")],
                         {"end": F.col("units")})
    begin = (F.col("end") - F.col("units")).alias("at")
    points = (demand.select("product_id", begin, F.struct("end", "order_id").alias("order"))
              .unionByName(stock.select("product_id", begin, F.struct("end", "inventory_id", "warehouse_location").alias("stock")),
                           allowMissingColumns=True)
              .unionByName(stock.select("product_id", F.col("end").alias("at")), allowMissingColumns=True)
              .groupBy("product_id", "at").agg(F.max("order").alias("order"), F.max("stock").alias("stock")))
    for side in ("order", "stock"):  # ends ascend along the line, so the latest is the greatest
        points = with_last_marked(points, ["product_id"], F.floor(F.col("at") / UNITS_A_BUCKET), [F.col("at")],
                                  F.col(side).isNotNull(), F.col(side), f"this_{side}")
    in_stock = F.col("this_stock.end") > F.col("at")
    until = F.least("this_order.end", F.when(in_stock, F.col("this_stock.end")))
    return points.where(F.col("this_order.end") > F.col("at")).select(
        F.col("this_order.order_id").alias("order_id"), "product_id",
        F.when(in_stock, F.col("this_stock.inventory_id")).alias("inventory_id"),
        F.when(in_stock, F.col("this_stock.warehouse_location")).alias("warehouse_location"),
        (until - F.col("at")).alias("units"))


# Reference SQL (DuckDB) stating what each report returns, over the raw tables as views.
CURRENT_INVENTORY_CTE_SQL = """
WITH ev AS (
  SELECT inventory_id, -9223372036854775808 AS change_seq, 'B' AS op, product_id, warehouse_location,
         quantity_available, quantity_reserved, last_restocked_at, updated_at FROM inventory
  UNION ALL
  SELECT inventory_id, change_seq, op, product_id, warehouse_location, quantity_available, quantity_reserved,
         last_restocked_at, updated_at FROM inventory_changes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY change_seq DESC) AS rn FROM ev
), current_inventory AS (
  SELECT inventory_id, product_id, warehouse_location, quantity_available, quantity_reserved,
         last_restocked_at, updated_at
  FROM ranked WHERE rn = 1 AND op <> 'D'
)
"""

APPLY_INVENTORY_CHANGES_SQL = CURRENT_INVENTORY_CTE_SQL + "SELECT * FROM current_inventory"

INVENTORY_POSITION_SQL = CURRENT_INVENTORY_CTE_SQL + """
SELECT product_id, count(*) AS warehouses, CAST(sum(quantity_available) AS BIGINT) AS available,
       CAST(sum(quantity_reserved) AS BIGINT) AS reserved,
       CAST(sum(quantity_available) - sum(quantity_reserved) AS BIGINT) AS free_units
FROM current_inventory WHERE product_id IS NOT NULL GROUP BY product_id
"""

WAREHOUSE_SUMMARY_SQL = CURRENT_INVENTORY_CTE_SQL + """
SELECT warehouse_location, count(DISTINCT product_id) AS products,
       CAST(sum(quantity_available) AS BIGINT) AS available, CAST(sum(quantity_reserved) AS BIGINT) AS reserved,
       count(*) FILTER (WHERE quantity_available <= 0) AS out_of_stock
FROM current_inventory GROUP BY warehouse_location
"""

SNAPSHOT_INVENTORY_SQL = """
WITH ev AS (
  SELECT inventory_id, 0 AS version_seq, 'B' AS op, product_id, warehouse_location, quantity_available,
         quantity_reserved, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS event_time
  FROM inventory
  UNION ALL
  SELECT DISTINCT inventory_id, change_seq, op, product_id, warehouse_location, quantity_available,
         quantity_reserved, updated_at, CASE WHEN op = 'D' THEN commit_ts ELSE updated_at END
  FROM inventory_changes
), linked AS (
  SELECT *, lead(event_time) OVER (PARTITION BY inventory_id ORDER BY version_seq) AS valid_to,
         lead(version_seq) OVER (PARTITION BY inventory_id ORDER BY version_seq) AS following FROM ev
)
SELECT inventory_id, version_seq, product_id, warehouse_location, quantity_available, quantity_reserved,
       valid_from, valid_to, following IS NULL AS is_current
FROM linked WHERE op <> 'D'
"""


def _stockout_sql() -> str:
    from shopmarts.plans.models import MODELS_CTE_SQL
    inv = CURRENT_INVENTORY_CTE_SQL.strip()[len("WITH"):]
    return MODELS_CTE_SQL + ", " + inv + """, demand AS (
  SELECT product_id, CAST(sum(quantity) AS DOUBLE) / 30 AS daily_demand FROM int_order_items_enriched
  WHERE order_status = 'completed' AND order_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
  GROUP BY product_id HAVING sum(quantity) > 0
), free AS (
  SELECT product_id, sum(quantity_available) - sum(quantity_reserved) AS free_units
  FROM current_inventory WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT d.product_id, CAST(coalesce(f.free_units, 0) AS BIGINT) AS free_units, d.daily_demand,
       coalesce(f.free_units, 0) / d.daily_demand AS days_of_cover
FROM demand d LEFT JOIN free f USING (product_id)
WHERE coalesce(f.free_units, 0) / d.daily_demand < 14
"""


STOCKOUT_RISK_SQL = _stockout_sql()


def _turnover_sql() -> str:
    """Every stock row's state on every single day."""
    from shopmarts.plans.models import MODELS_CTE_SQL
    return MODELS_CTE_SQL + """, sold AS (
  SELECT product_id, order_month AS month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM int_order_items_enriched
  WHERE order_status = 'completed' AND order_month IS NOT NULL GROUP BY ALL
), months AS (SELECT DISTINCT month FROM sold
), days AS (
  SELECT month, CAST(unnest(generate_series(CAST(month AS TIMESTAMP), month + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM months
), ev AS (
  SELECT inventory_id, -1 AS seq, 'B' AS op, product_id, quantity_available, TIMESTAMP '0001-01-01 00:00:00' AS commit_ts FROM inventory
  UNION ALL
  SELECT inventory_id, change_seq, op, product_id, quantity_available, commit_ts FROM inventory_changes
), states AS (
  SELECT month, day, inventory_id, arg_max({'op': op, 'product_id': product_id, 'n': coalesce(quantity_available, 0)}, seq) AS s
  FROM days JOIN ev ON ev.commit_ts < day + INTERVAL 1 DAY GROUP BY ALL
), stock AS (
  SELECT s.product_id AS product_id, month, CAST(sum(s.n) AS DOUBLE) / max(datediff('day', month, month + INTERVAL 1 MONTH)) AS mean_stock
  FROM states WHERE s.op <> 'D' AND s.product_id IS NOT NULL GROUP BY s.product_id, month
), both_ AS (
  SELECT product_id, month, coalesce(units, 0) AS units, coalesce(mean_stock, 0) AS mean_stock
  FROM (SELECT * FROM sold WHERE product_id IS NOT NULL) FULL JOIN stock USING (product_id, month)
)
SELECT product_id, month, units, mean_stock, CASE WHEN mean_stock > 0 THEN units / mean_stock END AS turnover
FROM both_ WHERE units <> 0 OR mean_stock <> 0
"""


INVENTORY_TURNOVER_SQL = _turnover_sql()

ALLOCATE_OPEN_ORDERS_SQL = CURRENT_INVENTORY_CTE_SQL + """, waiting AS (
  SELECT order_id, min(order_timestamp) AS ordered_at FROM shop_orders GROUP BY order_id
  HAVING bool_and(coalesce(status IN ('processing', 'pending'), false))
), wanted AS (
  SELECT order_id, product_id, ordered_at, sum(coalesce(quantity, 0)) AS units
  FROM (SELECT DISTINCT * FROM order_items) JOIN waiting USING (order_id)
  WHERE product_id IS NOT NULL GROUP BY ALL HAVING sum(coalesce(quantity, 0)) > 0
), demand AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY ordered_at NULLS LAST, order_id) AS until FROM wanted
), stock AS (
  SELECT *, sum(free) OVER (PARTITION BY product_id ORDER BY inventory_id) AS until
  FROM (SELECT product_id, inventory_id, warehouse_location, coalesce(quantity_available, 0) - coalesce(quantity_reserved, 0) AS free
        FROM current_inventory) WHERE free > 0 AND product_id IS NOT NULL
), total AS (SELECT product_id, sum(free) AS free FROM stock GROUP BY product_id
)
SELECT order_id, d.product_id, inventory_id, warehouse_location,
       CAST(least(d.until, s.until) - greatest(d.until - d.units, s.until - s.free) AS BIGINT) AS units
FROM demand d JOIN stock s ON d.product_id = s.product_id AND d.until - d.units < s.until AND s.until - s.free < d.until
UNION ALL
SELECT order_id, d.product_id, NULL, NULL, CAST(least(d.units, d.until - coalesce(t.free, 0)) AS BIGINT)
FROM demand d LEFT JOIN total t USING (product_id) WHERE d.until > coalesce(t.free, 0)
"""
