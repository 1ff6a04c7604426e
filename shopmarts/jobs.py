"""Runnable jobs: each takes a Spark session and the folder holding the raw tables
(``{source_dir}/{table}.parquet``) and returns the job's result as a DataFrame.

These are the entry points a scheduler calls; the logic lives in ``shopmarts.plans``,
``shopmarts.operators`` and ``shopmarts.streaming``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.plans import activity, approx, checks, customers, forecast, inventory, payments, profile, recommend, repurchase, sales
from shopmarts.plans.cleaning import write_clean_sources
from shopmarts.plans.models import build_models
from shopmarts.plans.pipeline import build_marts as build
from shopmarts.plans.pipeline import labelled_counts, run_checks, run_concurrently
from shopmarts.plans.pipeline import source_gate as gate
from shopmarts.plans.publish import write_monthly, write_sorted
from shopmarts.plans.views import publish_views as publish_sql_views
from shopmarts.session import fresh_dir
from shopmarts.settings import DEFAULT_RUN, RunParams
from shopmarts.sources import OPERATIONAL_TABLES, SOURCE_TABLES, read_sources
from shopmarts.sources.tables import SCHEMAS

# The last quarter of the bundled exports is what recommendations and scores look ahead to.
RECENT_QUARTER = dt.date(2025, 10, 1)
SCORE_DATE = dt.date(2025, 10, 2)
FORECAST_DATE = dt.date(2025, 12, 1)


def models(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_RUN):
    """All ten models over the raw tables in ``source_dir``."""
    return build_models(read_sources(spark, source_dir), params)


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_customers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_products


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_order_items


def int_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).int_customer_orders


def int_order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).int_order_items_enriched


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).dim_products


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).fct_orders


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).daily_sales_summary


# ---------------------------------------------------------------- checks and gate

def _sources(spark: SparkSession, source_dir: str, names=None):
    return read_sources(spark, source_dir, names)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique_keys(_sources(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(_sources(spark, source_dir))


def check_accepted_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_accepted_status(_sources(spark, source_dir, ["shop_orders"])["shop_orders"])


def check_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir, ["shop_orders", "customers"])
    return checks.check_orphan_orders(s["shop_orders"], s["customers"])


def check_orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _sources(spark, source_dir, ["order_items", "shop_orders", "products"])
    return checks.check_orphan_lines(s["order_items"], s["shop_orders"], s["products"])


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_rows_report(_sources(spark, source_dir))


def quality_suite(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Evaluate the 39 declared checks; failing rows are stored below ``target``.

    The marts feed several checks each, so they are first written once to ``target``
    (cutting their lineage) and the checks read them back.
    """
    target = target or fresh_dir(spark, "quality_suite")
    sources = _sources(spark, source_dir)
    built = build_models(sources, DEFAULT_RUN).as_dict()
    names = ["dim_customers", "dim_products", "fct_orders", "daily_sales_summary"]
    run_concurrently([lambda n=n: built[n].write.mode("overwrite").parquet(f"{target}/marts/{n}")
                      for n in names])
    for n in names:
        built[n] = spark.read.parquet(f"{target}/marts/{n}")
    return run_checks(spark, {**sources, **built}, f"{target}/test_results")


def source_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return gate(spark, _sources(spark, source_dir))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    names = SOURCE_TABLES + list(OPERATIONAL_TABLES)
    return labelled_counts(_sources(spark, source_dir, names))


# ---------------------------------------------------------------- build and publish

def build_marts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The daily batch; returns rows written per mart."""
    written, _report = build(spark, _sources(spark, source_dir),
                             target or fresh_dir(spark, "marts"), DEFAULT_RUN)
    return written


def write_dimensions_sorted(spark: SparkSession, source_dir: str,
                            target: str | None = None) -> DataFrame:
    """Store both dimensions in key order and report rows and key range read back."""
    target = target or fresh_dir(spark, "dimensions")
    m = models(spark, source_dir)
    parts = []
    for name, key, df in (("dim_customers", "customer_id", m.dim_customers),
                          ("dim_products", "product_id", m.dim_products)):
        write_sorted(df, f"{target}/{name}", [key])
        parts.append(spark.read.parquet(f"{target}/{name}").agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.min(key).cast("long").alias("min_key"),
            F.max(key).cast("long").alias("max_key"),
        ).select(F.lit(name).alias("table_name"), "row_count", "min_key", "max_key"))
    return reduce(DataFrame.unionByName, parts)


def write_monthly_partitioned(spark: SparkSession, source_dir: str,
                              target: str | None = None) -> DataFrame:
    """Store orders, the fact and the daily summary by month; report rows per partition."""
    target = target or fresh_dir(spark, "monthly")
    sources = _sources(spark, source_dir)
    m = build_models(sources, DEFAULT_RUN)
    layout = [
        ("shop_orders", sources["shop_orders"], "order_date", ["customer_id", "order_date", "order_id"]),
        ("fct_orders", m.fct_orders, "order_date", ["customer_id", "order_date", "order_id"]),
        ("daily_sales_summary", m.daily_sales_summary, "sales_date", ["sales_date"]),
    ]
    parts = []
    for name, df, date_col, keys in layout:
        write_monthly(df, f"{target}/{name}", date_col, keys)
        parts.append(spark.read.parquet(f"{target}/{name}").groupBy("ym").agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
        ).select(F.lit(name).alias("table_name"), F.col("ym").cast("int"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the ten models as SQL views over the raw tables and report the rows a
    full read of each view returns."""
    names = publish_sql_views(spark, source_dir, DEFAULT_RUN)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, parts)


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per column of all raw tables: missing, blank, distinct and frequent values, range."""
    return profile.profile_tables(spark, read_sources(spark, source_dir, list(SCHEMAS)))


# ---------------------------------------------------------------- simple reports

def preview_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten rows of the orders table."""
    return read_sources(spark, source_dir, ["shop_orders"])["shop_orders"].limit(10)


def daily_sales_newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).daily_sales_summary.orderBy(F.col("sales_date").desc_nulls_last())


def latest_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most recent activities (ties by higher activity_id), newest first."""
    acts = read_sources(spark, source_dir, ["user_activities"])["user_activities"]
    return (acts.select("activity_id", "user_id", "activity_type", "activity_timestamp")
            .orderBy(F.col("activity_timestamp").desc(), F.col("activity_id").desc())
            .limit(100))


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_customers rows whose last order is at most 90 days before as_of."""
    return models(spark, source_dir).dim_customers.where(
        F.col("days_since_last_order") <= DEFAULT_RUN.active_days)


# ---------------------------------------------------------------- sales

def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.category_monthly_sales(models(spark, source_dir).int_order_items_enriched)


def daily_sales_by_category_country(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return sales.daily_sales_by_category_country(m.int_order_items_enriched, m.stg_customers)


def country_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.country_monthly_sales(models(spark, source_dir).fct_orders)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_products_per_category(models(spark, source_dir).int_order_items_enriched)


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.discount_impact(models(spark, source_dir).int_order_items_enriched)


def loss_making_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.loss_making_lines(models(spark, source_dir).int_order_items_enriched)


def hourly_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.hourly_order_profile(models(spark, source_dir).fct_orders)


def weekly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.weekly_sales_summary(models(spark, source_dir).fct_orders)


def header_line_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.header_line_mismatch(models(spark, source_dir).fct_orders)


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.rolling_7day_revenue(models(spark, source_dir).daily_sales_summary)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.month_over_month_growth(models(spark, source_dir).daily_sales_summary)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.basket_pairs(models(spark, source_dir).int_order_items_enriched)


def forecast_demand(spark: SparkSession, source_dir: str, at: dt.date = FORECAST_DATE) -> DataFrame:
    """Units of each product expected to sell in the 30 days from ``at`` on."""
    return forecast.forecast_demand(models(spark, source_dir).int_order_items_enriched, at)


# ---------------------------------------------------------------- customers

def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["customers", "shop_orders"])
    return customers.customer_cohort_retention(s["customers"], s["shop_orders"])


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["customers", "shop_orders"])
    return customers.cohort_lifetime_value(s["customers"], s["shop_orders"])


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm(read_sources(spark, source_dir, ["shop_orders"])["shop_orders"])


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(read_sources(spark, source_dir, ["shop_orders"])["shop_orders"])


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_order_gaps(read_sources(spark, source_dir, ["shop_orders"])["shop_orders"])


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_order_history(read_sources(spark, source_dir, ["shop_orders"])["shop_orders"])


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_identity_groups(read_sources(spark, source_dir, ["customers"])["customers"])


def customer_base_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["customers", "shop_orders"])
    return customers.customer_base_changes(s["customers"], s["shop_orders"])


def product_recommendations(spark: SparkSession, source_dir: str, before: dt.date = RECENT_QUARTER) -> DataFrame:
    """Ten products for each customer, learned from completed purchases dated earlier than ``before``."""
    return recommend.recommend_products(models(spark, source_dir).int_order_items_enriched, before)


def repurchase_scores(spark: SparkSession, source_dir: str, at: dt.date = SCORE_DATE,
                      model_path: str | None = None) -> DataFrame:
    """Each customer's chance of a completed order in the 90 days from ``at`` on.

    Trains and stores a model first, unless ``model_path`` names one that is stored already."""
    orders = read_sources(spark, source_dir, ["shop_orders"])["shop_orders"]
    activities = _activities(spark, source_dir)
    if model_path is None:
        model_path = fresh_dir(spark, "repurchase-model")
        repurchase.train_repurchase_model(orders, activities, at, model_path)
    return repurchase.score_repurchase(orders, activities, at, model_path)


# ---------------------------------------------------------------- payments

def _payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sources(spark, source_dir, ["payment_transactions"])["payment_transactions"]


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_sources(spark, source_dir, ["shop_orders"])["shop_orders"]
    return payments.payment_reconciliation(orders, _payments(spark, source_dir))


def order_payment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.order_payment_status(_payments(spark, source_dir))


def payment_method_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_method_daily(_payments(spark, source_dir))


def payment_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_failure_rate(_payments(spark, source_dir))


def payment_settlement_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_sources(spark, source_dir, ["shop_orders"])["shop_orders"]
    return payments.payment_settlement_lag(orders, _payments(spark, source_dir))


def declined_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.declined_payments(_payments(spark, source_dir))


# ---------------------------------------------------------------- site activity

def _activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sources(spark, source_dir, ["user_activities"])["user_activities"]


def sessionize_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.sessionize_activities(_activities(spark, source_dir))


def session_by_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.session_by_gap(_activities(spark, source_dir))


def activity_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.activity_funnel(_activities(spark, source_dir))


def checkout_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_sources(spark, source_dir, ["shop_orders"])["shop_orders"]
    return activity.checkout_conversion(_activities(spark, source_dir), orders)


def top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.top_pages(_activities(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.late_arrivals_report(_activities(spark, source_dir))


def product_view_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.product_view_conversion(
        _activities(spark, source_dir), models(spark, source_dir).int_order_items_enriched)


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["shop_orders", "order_items"])
    return activity.abandoned_carts(_activities(spark, source_dir), s["shop_orders"], s["order_items"])


def attribute_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_sources(spark, source_dir, ["shop_orders"])["shop_orders"]
    return activity.attribute_orders(_activities(spark, source_dir), orders)


def search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.search_terms(_activities(spark, source_dir))


# ---------------------------------------------------------------- inventory

def _current_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["inventory", "inventory_changes"])
    return inventory.current_inventory(s["inventory"], s["inventory_changes"])


def apply_inventory_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current_inventory(spark, source_dir)


def inventory_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_position(_current_inventory(spark, source_dir))


def warehouse_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.warehouse_summary(_current_inventory(spark, source_dir))


def stockout_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.stockout_risk(_current_inventory(spark, source_dir),
                                   models(spark, source_dir).int_order_items_enriched)


def snapshot_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["inventory", "inventory_changes"])
    return inventory.snapshot_inventory(s["inventory"], s["inventory_changes"])


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["inventory", "inventory_changes"])
    return inventory.inventory_turnover(s["inventory"], s["inventory_changes"],
                                        models(spark, source_dir).int_order_items_enriched)


def allocate_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["shop_orders", "order_items"])
    return inventory.allocate_open_orders(s["shop_orders"], s["order_items"], _current_inventory(spark, source_dir))


# ---------------------------------------------------------------- approximate and samples

def approx_daily_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_unique_visitors(_activities(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(models(spark, source_dir).fct_orders)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(models(spark, source_dir).int_order_items_enriched)


def sample_orders_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sample_orders_by_country(models(spark, source_dir).fct_orders)


def clean_sources(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Clean and quarantined copies of the four sources; returns per-table counts."""
    return write_clean_sources(_sources(spark, source_dir), target or fresh_dir(spark, "clean"), spark)
