"""Every report with a stated result agrees with its reference SQL, on the given tables
and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from shopmarts import jobs
from shopmarts.plans import activity, checks, customers, inventory, models, payments, profile, sales
from tests.oracle import assert_same, data_dir

CASES = {
    "check_unique_keys": checks.CHECK_UNIQUE_KEYS_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_accepted_status": checks.CHECK_ACCEPTED_STATUS_SQL,
    "check_orphan_orders": checks.CHECK_ORPHAN_ORDERS_SQL,
    "check_orphan_lines": checks.CHECK_ORPHAN_LINES_SQL,
    "duplicate_rows_report": checks.DUPLICATE_ROWS_REPORT_SQL,
    "source_gate": checks.SOURCE_GATE_SQL,
    "row_counts": checks.ROW_COUNTS_SQL,
    "quality_suite": checks.QUALITY_SUITE_SQL,
    "build_marts": models.BUILD_MARTS_SQL,
    "publish_views": models.PUBLISH_VIEWS_SQL,
    "active_customers": models.ACTIVE_CUSTOMERS_SQL,
    "write_dimensions_sorted": models.WRITE_DIMENSIONS_SORTED_SQL,
    "write_monthly_partitioned": models.WRITE_MONTHLY_PARTITIONED_SQL,
    "category_monthly_sales": sales.CATEGORY_MONTHLY_SALES_SQL,
    "country_monthly_sales": sales.COUNTRY_MONTHLY_SALES_SQL,
    "daily_sales_by_category_country": sales.DAILY_SALES_BY_CATEGORY_COUNTRY_SQL,
    "top_products_per_category": sales.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "discount_impact": sales.DISCOUNT_IMPACT_SQL,
    "loss_making_lines": sales.LOSS_MAKING_LINES_SQL,
    "hourly_order_profile": sales.HOURLY_ORDER_PROFILE_SQL,
    "weekly_sales_summary": sales.WEEKLY_SALES_SUMMARY_SQL,
    "header_line_mismatch": sales.HEADER_LINE_MISMATCH_SQL,
    "rolling_7day_revenue": sales.ROLLING_7DAY_REVENUE_SQL,
    "month_over_month_growth": sales.MONTH_OVER_MONTH_GROWTH_SQL,
    "basket_pairs": sales.BASKET_PAIRS_SQL,
    "customer_cohort_retention": customers.CUSTOMER_COHORT_RETENTION_SQL,
    "customer_rfm": customers.CUSTOMER_RFM_SQL,
    "cohort_lifetime_value": customers.COHORT_LIFETIME_VALUE_SQL,
    "repeat_purchase_rate": customers.REPEAT_PURCHASE_RATE_SQL,
    "customer_order_gaps": customers.CUSTOMER_ORDER_GAPS_SQL,
    "customer_order_history": customers.CUSTOMER_ORDER_HISTORY_SQL,
    "customer_identity_groups": customers.CUSTOMER_IDENTITY_GROUPS_SQL,
    "payment_reconciliation": payments.PAYMENT_RECONCILIATION_SQL,
    "order_payment_status": payments.ORDER_PAYMENT_STATUS_SQL,
    "payment_method_daily": payments.PAYMENT_METHOD_DAILY_SQL,
    "payment_failure_rate": payments.PAYMENT_FAILURE_RATE_SQL,
    "payment_settlement_lag": payments.PAYMENT_SETTLEMENT_LAG_SQL,
    "sessionize_activities": activity.SESSIONIZE_ACTIVITIES_SQL,
    "session_by_gap": activity.SESSION_BY_GAP_SQL,
    "activity_funnel": activity.ACTIVITY_FUNNEL_SQL,
    "checkout_conversion": activity.CHECKOUT_CONVERSION_SQL,
    "top_pages": activity.TOP_PAGES_SQL,
    "late_arrivals_report": activity.LATE_ARRIVALS_REPORT_SQL,
    "product_view_conversion": activity.PRODUCT_VIEW_CONVERSION_SQL,
    "apply_inventory_changes": inventory.APPLY_INVENTORY_CHANGES_SQL,
    "inventory_position": inventory.INVENTORY_POSITION_SQL,
    "warehouse_summary": inventory.WAREHOUSE_SUMMARY_SQL,
    "stockout_risk": inventory.STOCKOUT_RISK_SQL,
    "inventory_turnover": inventory.INVENTORY_TURNOVER_SQL,
    "profile_sources": profile.PROFILE_SOURCES_SQL,
    "abandoned_carts": activity.ABANDONED_CARTS_SQL,
    "attribute_orders": activity.ATTRIBUTE_ORDERS_SQL,
    "allocate_open_orders": inventory.ALLOCATE_OPEN_ORDERS_SQL,
    "customer_base_changes": customers.CUSTOMER_BASE_CHANGES_SQL,
    "declined_payments": payments.DECLINED_PAYMENTS_SQL,
    "snapshot_inventory": inventory.SNAPSHOT_INVENTORY_SQL,
}

ORDERED = {
    "daily_sales_newest_first": models.DAILY_SALES_NEWEST_FIRST_SQL,
    "latest_activities": models.LATEST_ACTIVITIES_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, dataset):
    src = data_dir(dataset)
    assert_same(getattr(jobs, name)(spark, src), src, CASES[name])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_report_matches_reference_sql(spark, name, dataset):
    src = data_dir(dataset)
    assert_same(getattr(jobs, name)(spark, src), src, ORDERED[name], ordered=True)
