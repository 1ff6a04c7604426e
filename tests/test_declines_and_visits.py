"""Decline codes in damaged answers, and allocation and attribution of small made-up orders."""

import datetime as dt

from pyspark.sql import functions as F

from shopmarts.plans import activity, inventory, payments


def test_decline_code_needs_one_whole_object(spark):
    texts = {  # made-up processor answers, some of them damaged on purpose
        '{"code": "05"}': "05", ' {"a": [1, {"code": "7"}],"code":"5"} ': "5", '{"code": 5}': None, '{"code": null}': None,
        '{"status": "declined", "code": "05"': None, '{"code": "05"} {"code": "06"}': None, '{"code": "05"}]': None,
        '["code"]': None, '"05"': None, "": None, '{"other": {"code": "05"}}': None, '{"code": ""}': "", None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(rows.select("t", payments.decline_code(F.col("t"))).collect())
    assert got == texts


def test_stock_goes_to_the_oldest_orders(spark):
    day = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame(
        [(1, None, "pending"), (2, day, "processing"), (3, day, "pending"), (4, day, "completed"), (5, day, "pending"), (5, day, "cancelled")],
        "order_id long, order_timestamp timestamp_ntz, status string")
    lines = [(1, 1, 7, 4), (2, 2, 7, 150_000), (3, 3, 7, 10), (3, 3, 7, 10), (4, 3, 7, 5), (5, 4, 7, 9), (6, 5, 7, 9), (7, 2, 8, 1), (8, 2, None, 3)]
    lines = spark.createDataFrame(lines, "order_item_id long, order_id long, product_id long, quantity int")
    stock = spark.createDataFrame(
        [(31, 7, "north", 150_003, None), (30, 7, "south", 5, 2), (32, 7, "west", 3, 3), (33, 9, "west", 8, 0)],
        "inventory_id long, product_id long, warehouse_location string, quantity_available int, quantity_reserved int")
    got = {tuple(r) for r in inventory.allocate_open_orders(orders, lines, stock).collect()}
    assert got == {(2, 7, 30, "south", 3), (2, 7, 31, "north", 149_997), (3, 7, 31, "north", 6), (3, 7, None, None, 9),
                   (1, 7, None, None, 4), (2, 8, None, None, 1)}


def test_order_takes_the_latest_visit(spark):
    def at(hour):
        return dt.datetime(2025, 1, 31, 12) + dt.timedelta(hours=hour)
    seen = [(1, 5, "b", at(0), None), (2, 5, "b", at(1), "/tea?x=1"), (3, 5, "a", at(0), None), (4, 5, "c", at(20), "/late"),
            (5, 5, None, at(3), "/none"), (6, 6, "d", at(0), "/other")]
    seen = spark.createDataFrame(seen, "activity_id long, user_id long, session_id string, activity_timestamp timestamp_ntz, page_url string")
    orders = [(1, 5, at(0), 3, "completed"), (2, 5, at(900), 3, "completed"), (3, 5, at(-1), None, "completed"), (4, 5, at(2), 1, "pending"),
              (5, 7, at(2), 1, "completed"), (5, 6, at(1), 2, "completed")]
    orders = (spark.createDataFrame(orders, "order_id long, customer_id long, order_timestamp timestamp_ntz, total_amount int, status string")
              .withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)")))
    got = {r.order_id: (r.customer_id, r.session_id, r.visit_start, r.entry_page) for r in activity.attribute_orders(seen, orders).collect()}
    assert got == {1: (5, "a", at(0), None), 2: (5, "c", at(20), "/late"), 3: (5, None, None, None), 5: (6, "d", at(0), "/other")}
