"""The declared data tests of the sources, staging models and marts, and the reports
built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.quality import (
    Check, accepted_values_violations, null_columns, relationship_violations,
    unique_violations,
)

ORDER_STATUSES = ["completed", "processing", "cancelled", "pending"]

# Key column of each raw source.
SOURCE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
}

# Columns each raw source must fill.
REQUIRED_SOURCE_COLUMNS = {
    "customers": ["customer_id", "email", "signup_date"],
    "products": ["product_id", "price"],
    "shop_orders": ["order_id", "customer_id", "order_date", "total_amount"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity"],
}


def _unique_not_null(table: str, column: str) -> list[Check]:
    return [Check(table, column, "unique"), Check(table, column, "not_null")]


def declared_checks() -> list[Check]:
    """The 39 declared tests: 12 unique, 25 not_null, 1 accepted_values, 1 relationships."""
    checks: list[Check] = []
    for table, columns in REQUIRED_SOURCE_COLUMNS.items():
        checks.append(Check(table, SOURCE_KEYS[table], "unique"))
        checks += [Check(table, c, "not_null") for c in columns]
    checks.append(Check("shop_orders", "status", "accepted_values", tuple(ORDER_STATUSES)))
    checks += _unique_not_null("stg_customers", "customer_id")
    checks += _unique_not_null("stg_products", "product_id")
    checks += _unique_not_null("stg_orders", "order_id")
    checks.append(Check("stg_orders", "customer_id", "not_null"))
    checks.append(Check("stg_orders", "customer_id", "relationships",
                        parent="stg_customers", parent_field="customer_id"))
    checks += _unique_not_null("stg_order_items", "order_item_id")
    checks.append(Check("stg_order_items", "line_total", "not_null"))
    checks += _unique_not_null("fct_orders", "order_id")
    checks.append(Check("fct_orders", "customer_id", "not_null"))
    checks += _unique_not_null("dim_customers", "customer_id")
    checks.append(Check("dim_customers", "lifetime_value", "not_null"))
    checks += _unique_not_null("dim_products", "product_id")
    checks += _unique_not_null("daily_sales_summary", "sales_date")
    return checks


def failure_count(check: Check, violations: DataFrame) -> DataFrame:
    """One-row (failures) for a check's violations: distinct values for unique and
    accepted_values, rows for not_null and relationships."""
    return violations.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def check_unique_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Key values of the raw sources that occur in more than one row."""
    parts = [
        unique_violations(sources[t], k).select(
            F.lit(t).alias("table_name"), F.col("value").cast("long").alias("key_value"),
            F.col("n_records").cast("long").alias("n_records"))
        for t, k in SOURCE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source row and required column that is NULL in it (one scan per table)."""
    parts = [
        null_columns(sources[t], cols, SOURCE_KEYS[t]).select(
            F.lit(t).alias("table_name"), "column_name", F.col("row_key").cast("long"))
        for t, cols in REQUIRED_SOURCE_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_status(orders: DataFrame) -> DataFrame:
    """Order statuses outside the four allowed values, with their row counts."""
    return accepted_values_violations(orders, "status", ORDER_STATUSES).select(
        F.col("value").alias("status"), F.col("n_records").cast("long"))


def check_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose non-NULL customer_id matches no customer."""
    return relationship_violations(orders, "customer_id", customers, "customer_id").select(
        "order_id", "customer_id")


def check_orphan_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order or product does not exist; a line may fail both."""
    no_order = relationship_violations(items, "order_id", orders, "order_id").select(
        "order_item_id", F.lit("order").alias("missing"), F.col("order_id").alias("missing_id"))
    no_product = relationship_violations(items, "product_id", products, "product_id").select(
        "order_item_id", F.lit("product").alias("missing"), F.col("product_id").alias("missing_id"))
    return no_order.unionByName(no_product)


def duplicate_rows_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source: rows, distinct whole rows, extra copies and keys with conflicting rows.

    Rows are grouped on all columns once (NULL groups with NULL, exact copies combine
    map-side); the per-key roll-up of those versions then yields all four figures.
    """
    parts = []
    for table, key in SOURCE_KEYS.items():
        df = sources[table]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(key).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count(F.when(F.col("_versions") > 1, F.lit(1))).cast("long").alias("conflicting_keys"),
        ).select(
            F.lit(table).alias("table_name"), "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
            "conflicting_keys"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the check reports, over the raw tables as views.
CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS n_records "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in SOURCE_KEYS.items())

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({SOURCE_KEYS[t]} AS BIGINT) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in REQUIRED_SOURCE_COLUMNS.items() for c in cols)

CHECK_ACCEPTED_STATUS_SQL = (
    "SELECT status, count(*) AS n_records FROM shop_orders WHERE status IS NOT NULL AND status NOT IN ("
    + ", ".join(f"'{s}'" for s in ORDER_STATUSES) + ") GROUP BY status")

CHECK_ORPHAN_ORDERS_SQL = """
SELECT o.order_id, o.customer_id FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

CHECK_ORPHAN_LINES_SQL = """
SELECT i.order_item_id, 'order' AS missing, i.order_id AS missing_id FROM order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT i.order_item_id, 'product' AS missing, i.product_id AS missing_id FROM order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1))
         AS conflicting_keys"""
    for t, k in SOURCE_KEYS.items())

SOURCE_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {t}"
    for t in SOURCE_KEYS)

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in [*SOURCE_KEYS, "payment_transactions", "user_activities", "inventory"])


def _suite_sql() -> str:
    from shopmarts.plans.models import MODELS_CTE_SQL
    parts = []
    for c in declared_checks():
        rel = c.table
        if c.kind == "unique":
            q = (f"SELECT count(*) FROM (SELECT {c.column} FROM {rel} WHERE {c.column} IS NOT NULL "
                 f"GROUP BY {c.column} HAVING count(*) > 1)")
        elif c.kind == "not_null":
            q = f"SELECT count(*) FROM {rel} WHERE {c.column} IS NULL"
        elif c.kind == "accepted_values":
            vals = ", ".join(f"'{v}'" for v in c.values)
            q = f"SELECT count(DISTINCT {c.column}) FROM {rel} WHERE {c.column} NOT IN ({vals})"
        else:
            q = (f"SELECT count(*) FROM {rel} x WHERE x.{c.column} IS NOT NULL AND NOT EXISTS "
                 f"(SELECT 1 FROM {c.parent} p WHERE p.{c.parent_field} = x.{c.column})")
        parts.append(f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
                     f"({q}) AS failures, ({q}) = 0 AS passed")
    return MODELS_CTE_SQL + "\nUNION ALL\n".join(parts)


QUALITY_SUITE_SQL = _suite_sql()
