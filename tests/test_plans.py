"""Physical-plan properties: pruning and pushdown reach the scans, top-k is cut before
the shuffle, and no batch job evaluates Python row by row or forms a Cartesian product."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.plans.publish import read_monthly, write_monthly
from shopmarts.session import fresh_dir
from tests.oracle import data_dir

BATCH_JOBS = [
    "daily_sales_summary", "dim_customers", "dim_products", "category_monthly_sales",
    "country_monthly_sales", "top_products_per_category", "discount_impact", "basket_pairs",
    "rolling_7day_revenue", "month_over_month_growth", "customer_cohort_retention",
    "customer_order_history", "customer_order_gaps", "repeat_purchase_rate",
    "payment_reconciliation", "order_payment_status", "session_by_gap", "sessionize_activities",
    "activity_funnel", "checkout_conversion", "top_pages", "product_view_conversion",
    "apply_inventory_changes", "snapshot_inventory", "stockout_risk", "approx_top_products",
    "sample_orders_by_country", "check_orphan_lines", "duplicate_rows_report",
    "daily_sales_by_category_country", "cohort_lifetime_value", "customer_rfm",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_and_no_cartesian_products(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_top_k_is_cut_before_the_shuffle(spark):
    plan = plan_of(jobs.top_products_per_category(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.category_monthly_sales(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("order_item_id" in s or "customer_name" in s for s in schemas)


def test_status_and_date_filters_reach_the_order_scan(spark):
    plan = plan_of(jobs.stockout_risk(spark, data_dir("sf0.001")))
    assert "EqualTo(status,completed)" in plan and "GreaterThanOrEqual(order_date,2025-12-02)" in plan


def test_month_reads_prune_partitions(spark):
    path = fresh_dir(spark, "prune-test")
    rows = [(i, dt.date(2024, 1 + i % 6, 1)) for i in range(60)]
    write_monthly(spark.createDataFrame(rows, "id long, d date"), path, "d", ["id"])
    df = read_monthly(spark, path, "d", dt.date(2024, 2, 1), dt.date(2024, 3, 31))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(ym" in plan and "ym#" in plan
    assert df.agg(F.count(F.lit(1))).first()[0] == 20
