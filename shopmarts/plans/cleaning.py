"""Deduplicated, normalized copies of the raw sources, with rejected rows quarantined.

Rules, applied per table after normalizing text:
- rows with a NULL key, or values that break a declared rule, are rejected with a reason;
- exact copies collapse into one row (counted as removed copies);
- when one key still has several versions, the greatest version (by a fixed column
  order) is kept and the others are quarantined as 'superseded_version';
- orders of unknown customers and lines of unknown orders or products are quarantined.
Nothing is dropped silently: every input row is either clean, a removed exact copy, or
quarantined with its reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.plans.checks import ORDER_STATUSES, SOURCE_KEYS

# Order status spellings mapped to the accepted values.
STATUS_SPELLINGS = {"canceled": "cancelled"}


# The time that tells which version of a row is the latest.
VERSION_TIME = {"customers": "signup_date", "products": "created_at", "shop_orders": "order_timestamp"}


def normalize_customers(df: DataFrame) -> DataFrame:
    """Trimmed texts, lower-case addresses, and each country as it is written most often."""
    names = (df.groupBy(F.trim("country").alias("country")).count()
             .groupBy(F.lower("country").alias("_lower"))
             .agg(F.max_by("country", F.struct("count", "country")).alias("_usual")))
    return (df.withColumn("_lower", F.lower(F.trim("country"))).join(names, "_lower", "left").select(
        "customer_id", F.trim("customer_name").alias("customer_name"),
        F.lower(F.trim("email")).alias("email"), F.col("_usual").alias("country"), "signup_date", "is_active"))


def normalize_products(df: DataFrame) -> DataFrame:
    return df.select("product_id", F.trim("product_name").alias("product_name"),
                     F.trim("category").alias("category"), "price", "cost", "created_at")


def normalize_orders(df: DataFrame) -> DataFrame:
    status = F.lower(F.trim("status"))
    for wrong, right in STATUS_SPELLINGS.items():
        status = F.when(status == wrong, F.lit(right)).otherwise(status)
    return df.select("order_id", "customer_id", "order_date", "order_timestamp", "total_amount",
                     status.alias("status"))


def normalize_items(df: DataFrame) -> DataFrame:
    return df


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


RULES = {
    "customers": lambda: [
        ("null_key", F.col("customer_id").isNull()),
        ("invalid_is_active", F.col("is_active").isNotNull() & ~F.col("is_active").isin(0, 1)),
    ],
    "products": lambda: [
        ("null_key", F.col("product_id").isNull()),
        ("missing_price", F.col("price").isNull()),
        ("zero_price", F.col("price") <= 0),
        ("missing_cost", F.col("cost").isNull()),
    ],
    "shop_orders": lambda: [
        ("null_key", F.col("order_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_order_date", F.col("order_date").isNull()),
        ("unknown_status", F.col("status").isNull() | ~F.col("status").isin(ORDER_STATUSES)),
    ],
    "order_items": lambda: [
        ("null_key", F.col("order_item_id").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("non_positive_quantity", F.col("quantity") <= 0),
        ("missing_unit_price", F.col("unit_price").isNull()),
        ("missing_discount", F.col("discount_percent").isNull()),
    ],
}

NORMALIZE = {
    "customers": normalize_customers, "products": normalize_products,
    "shop_orders": normalize_orders, "order_items": normalize_items,
}


def split_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean, quarantined with reject_reason, exact copies removed) for one table."""
    key = SOURCE_KEYS[table]
    norm = NORMALIZE[table](df)
    cols = norm.columns
    flagged = norm.withColumn("reject_reason", _first_failure(RULES[table]()))
    rejected = flagged.where(F.col("reject_reason").isNotNull())
    versions = (flagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    copies = versions.where(F.col("_copies") > 1).select(
        *cols, (F.col("_copies") - 1).alias("removed_copies"))
    values = sorted((c for c in cols if c != key), key=lambda c: c != VERSION_TIME.get(table))
    best = versions.groupBy(key).agg(F.max(F.struct(*values)).alias("_best"))
    ranked = versions.join(best, key).withColumn(
        "_keep", F.struct(*values) == F.col("_best"))
    clean = ranked.where("_keep").select(*cols)
    # One quarantined row per superseded version; its extra exact copies are counted
    # with the removed copies like any other.
    superseded = (ranked.where(~F.col("_keep")).select(*cols)
                  .withColumn("reject_reason", F.lit("superseded_version")))
    return clean, rejected.unionByName(superseded), copies


def clean_sources(sources: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None,
                  ) -> dict[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """Clean every source; orders and lines are also checked against their parents.
    ``stored`` has clean tables that are at hand already, so they aren't cleaned again."""
    out = {t: split_table(sources[t], t) for t in SOURCE_KEYS}
    for table, clean in (stored or {}).items():
        out[table] = (clean, *out[table][1:])
    customers, products = out["customers"][0], out["products"][0]
    orders, orders_q, orders_c = out["shop_orders"]
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    orphan_orders = (orders.join(customers.select("customer_id"), "customer_id", "left_anti")
                     .withColumn("reject_reason", F.lit("unknown_customer")))
    out["shop_orders"] = (known.select(orders.columns), orders_q.unionByName(orphan_orders), orders_c)
    items, items_q, items_c = out["order_items"]
    no_order = items.join(known.select("order_id").distinct(), "order_id", "left_anti")
    no_product = items.join(products.select("product_id").distinct(), "product_id", "left_anti")
    kept = (items.join(known.select("order_id").distinct(), "order_id", "left_semi")
            .join(products.select("product_id").distinct(), "product_id", "left_semi"))
    orphans = (no_order.withColumn("reject_reason", F.lit("unknown_order"))
               .unionByName(no_product.join(no_order.select("order_item_id"), "order_item_id", "left_anti")
                            .withColumn("reject_reason", F.lit("unknown_product"))))
    out["order_items"] = (kept.select(items.columns), items_q.unionByName(orphans.select(*items.columns, "reject_reason")), items_c)
    return out


def write_clean_sources(sources: dict[str, DataFrame], target: str, spark) -> DataFrame:
    """Store clean and quarantined copies under ``target``; report per table the input
    rows, clean rows, quarantined rows and removed exact copies."""
    rows, stored = [], {}
    for table in ("customers", "products"):
        split_table(sources[table], table)[0].write.mode("overwrite").parquet(f"{target}/clean/{table}")
        stored[table] = spark.read.parquet(f"{target}/clean/{table}")
    for table, (clean, quarantined, copies) in clean_sources(sources, stored).items():
        if table not in stored:
            clean.write.mode("overwrite").parquet(f"{target}/clean/{table}")
        quarantined.write.mode("overwrite").parquet(f"{target}/quarantine/{table}")
        removed = copies.agg(F.coalesce(F.sum("removed_copies"), F.lit(0))).collect()[0][0]
        rows.append((table, sources[table].count(),
                     spark.read.parquet(f"{target}/clean/{table}").count(),
                     spark.read.parquet(f"{target}/quarantine/{table}").count(), int(removed)))
    return spark.createDataFrame(
        rows, "table_name string, input_rows bigint, clean_rows bigint, quarantined_rows bigint, removed_copies bigint")
