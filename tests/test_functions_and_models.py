"""Edge cases of the column functions and models on small rows built here (all values
are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmarts.functions import (
    iso_day_of_week, readable_size, trunc_div, week_start_sunday,
)
from shopmarts.plans import staging
from shopmarts.plans.models import build_models

D = Decimal


def test_trunc_div_cuts_toward_zero(spark):
    df = spark.createDataFrame(
        [(D("2.00"), D("3.00")), (D("-2.00"), D("3.00")), (D("14.99"), D("29.99")), (D("1.00"), D("0.00")),
         (None, D("1.00"))],
        "a decimal(10,2), b decimal(10,2)")
    got = [r[0] for r in df.select(trunc_div(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [D("0.66"), D("-0.66"), D("0.49"), None, None]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),), (dt.date(2024, 1, 21),)], "d date")
    got = df.select(iso_day_of_week(F.col("d")), week_start_sunday(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(1, dt.date(2024, 1, 14)), (7, dt.date(2024, 1, 21))]


def test_readable_size(spark):
    df = spark.createDataFrame([(512,), (1536,), (3 * 1024 ** 3,), (0,)], "b long")
    got = [r[0] for r in df.select(readable_size(F.col("b"))).collect()]
    assert got == ["512.00 B", "1.50 KiB", "3.00 GiB", "0.00 B"]


CUSTOMERS = "customer_id bigint, customer_name string, email string, country string, signup_date date, is_active smallint"
PRODUCTS = "product_id bigint, product_name string, category string, price decimal(10,2), cost decimal(10,2), created_at timestamp_ntz"
ORDERS = "order_id bigint, customer_id bigint, order_date date, order_timestamp timestamp_ntz, total_amount decimal(10,2), status string"
ITEMS = "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), discount_percent decimal(5,2)"


def _ts(d):
    return dt.datetime.combine(d, dt.time(10, 30))


@pytest.fixture(scope="module")
def shop(spark):
    day = dt.date(2024, 3, 1)
    customers = spark.createDataFrame([
        (1, "A", "a@x", "X", dt.date(2024, 2, 29), 1),   # ordered 1 day after signup
        (2, "B", "b@x", "X", dt.date(2024, 1, 31), 0),   # 30 days
        (3, "C", "c@x", "X", dt.date(2024, 1, 30), 2),   # 31 days
        (4, "D", "d@x", "X", dt.date(2023, 12, 3), None),  # 90 days (orders 2024-03-02)
        (5, "E", "e@x", "X", dt.date(2023, 12, 1), 1),   # 91 days
        (6, "F", "f@x", "X", dt.date(2024, 3, 2), 1),    # -1 days
        (7, "G", "g@x", "X", dt.date(2020, 1, 1), 1),    # no orders
    ], CUSTOMERS)
    products = spark.createDataFrame([
        (10, "p10", "c", D("100.00"), D("50.00"), None),
        (11, "p11", "c", D("0.00"), D("1.00"), None),     # zero price
        (12, "p12", "c", D("30.00"), D("10.00"), None),   # never sold
    ], PRODUCTS)
    orders = spark.createDataFrame([
        (100, 1, day, _ts(day), D("999.99"), "completed"),
        (101, 2, day, _ts(day), D("1000.00"), "completed"),
        (102, 3, day, _ts(day), D("5.00"), "completed"),   # completed, no lines
        (103, 4, dt.date(2024, 3, 2), _ts(day), D("7.00"), "cancelled"),
        (104, 5, day, _ts(day), D("1.00"), "Completed"),
        (105, 6, day, _ts(day), D("1.00"), "pending"),
    ], ORDERS)
    items = spark.createDataFrame([
        (1, 100, 10, 1, D("100.00"), D("12.50")),   # 12.5% off
        (2, 100, 10, 1, D("100.00"), D("100.00")),  # 100% off
        (3, 101, 10, 1, D("10.00"), D("0.00")),
        (4, 101, 10, 9, D("20.00"), D("0.00")),
        (5, 101, 10, 0, D("20.00"), D("0.00")),     # zero quantity
        (6, 103, 11, 1, D("5.00"), D("0.00")),
    ], ITEMS)
    return {"customers": customers, "products": products, "shop_orders": orders, "order_items": items}


def test_active_flag_and_segments(spark, shop):
    m = build_models(shop)
    flags = {r.customer_id: r.is_active_flag for r in m.stg_customers.collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True, 7: True}
    seg = {r.customer_id: (r.days_since_signup, r.customer_segment) for r in m.int_customer_orders.collect()}
    assert seg[1] == (1, "New") and seg[2] == (30, "New") and seg[3] == (31, "Regular")
    assert seg[4] == (90, "Regular")
    assert seg[5] == (91, "Loyal") and seg[6] == (-1, "New")


def test_line_amounts_truncate_discounts(spark, shop):
    lines = {r.order_item_id: r for r in staging.stg_order_items(shop["order_items"]).collect()}
    assert lines[1].discount_amount == D("12.5000") and lines[1].line_total == D("87.5000")
    assert lines[2].line_total == D("0.0000")
    enriched = {r.order_item_id: r for r in build_models(shop).int_order_items_enriched.collect()}
    assert enriched[2].line_profit_margin_pct == D("0.0000")


def test_dimensions_follow_fallbacks(spark, shop):
    m = build_models(shop)
    cust = {r.customer_id: r for r in m.dim_customers.collect()}
    assert cust[1].is_high_value_customer is False and cust[2].is_high_value_customer is True
    none = cust[7]
    assert (none.total_orders, none.lifetime_value, none.avg_order_value, none.customer_tenure_days) == (0, 0, 0.0, 0)
    assert none.first_order_date is None and none.days_since_last_order is None
    assert cust[4].lifetime_value == 0 and cust[4].avg_order_value == 0.0
    prod = {r.product_id: r for r in m.dim_products.collect()}
    assert prod[10].avg_selling_price == pytest.approx((87.5 + 0.0 + 10.0 + 20.0) / 4)
    assert prod[12].avg_selling_price == 30.0 and prod[12].total_revenue == 0
    assert prod[12].realized_profit_margin_pct == D("0.6600")
    assert prod[11].profit_margin_pct is None


def test_fact_and_daily_zero_cases(spark, shop):
    m = build_models(shop)
    fct = {r.order_id: r for r in m.fct_orders.collect()}
    assert (fct[102].total_revenue, fct[102].total_items, fct[102].profit_margin_pct) == (0, 0, 0)
    daily = {r.sales_date: r for r in m.daily_sales_summary.collect()}
    only_cancelled = daily[dt.date(2024, 3, 2)]
    assert only_cancelled.total_revenue == 0 and only_cancelled.avg_order_value is None
    assert only_cancelled.revenue_per_completed_order == 0
    first = daily[dt.date(2024, 3, 1)]
    # Orders 100, 101, 102 are completed; 102 has no lines and counts in the mean as 0.
    assert first.completed_orders == 3
    assert first.avg_order_value == pytest.approx(float(first.total_revenue) / 3)


def test_unknown_customer_orders_leave_the_fact(spark, shop):
    orders = shop["shop_orders"].unionByName(spark.createDataFrame(
        [(106, 99, dt.date(2024, 3, 1), _ts(dt.date(2024, 3, 1)), D("1.00"), "completed")], ORDERS))
    m = build_models({**shop, "shop_orders": orders})
    assert 106 not in {r.order_id for r in m.fct_orders.collect()}


def test_results_do_not_depend_on_partitioning(spark, shop):
    a = build_models(shop).daily_sales_summary
    b = build_models({k: v.repartition(7) for k, v in shop.items()}).daily_sales_summary
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
