"""Differences between two builds, demand forecasts, and joins on a key with most of the rows."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.operators.changes import changed_keys
from shopmarts.operators.skew import spread_join
from shopmarts.plans import forecast
from tests.oracle import data_dir

ROW = "id long, name string, n int, rate double, _loaded_at int"


def test_changed_keys_compares_multisets(spark):
    old = [(1, "a", 1, 0.5, 1), (2, "a", 1, 0.5, 1), (3, None, None, None, 1), (4, "a", 1, 1e6, 1), (5, "a", 1, 1.0, 1),
           (6, "a", 1, 0.1, 1), (6, "b", 1, 0.2, 1), (7, "a", 1, 1.0, 1), (7, "a", 1, 1.0, 1), (8, None, 5, 1.0, 1), (9, "a", 1, None, 1)]
    new = [(2, "a", 1, 0.5, 2), (3, None, None, None, 2), (4, "a", 1, 1e6 + 1e-5, 2), (5, "a", 1, 1.001, 2),
           (6, "b", 1, 0.2, 2), (6, "a", 1, 0.1, 2), (7, "a", 1, 1.0, 2), (8, "5", None, 1.0, 2), (9, "a", 1, 0.0, 2), (10, "x", 0, 0.0, 2)]
    got = changed_keys(spark.createDataFrame(old, ROW), spark.createDataFrame(new, ROW), "id", ignore=("_loaded_at",))
    assert sorted(map(tuple, got.collect())) == [
        (1, "delete", 1, 0), (5, "update", 1, 1), (7, "update", 2, 1), (8, "update", 1, 1), (9, "update", 1, 1), (10, "insert", 0, 1)]


def test_forecast_is_near_what_sold(spark):
    src = data_dir("sf0.1")
    rows = [tuple(r) for r in jobs.forecast_demand(spark, src).collect()]
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE sales AS SELECT product_id, order_date AS day, coalesce(quantity, 0) AS units
        FROM '{src}/order_items.parquet' JOIN '{src}/shop_orders.parquet' o USING (order_id)
        JOIN '{src}/products.parquet' USING (product_id) WHERE o.status = 'completed' AND order_date IS NOT NULL""")

    def sold(first: str, last: str) -> dict:
        return dict(con.execute(f"SELECT product_id, sum(units) FROM sales WHERE day BETWEEN '{first}' AND '{last}' GROUP BY 1").fetchall())
    known = {r[0] for r in con.execute("SELECT DISTINCT product_id FROM sales WHERE day < '2025-12-01'").fetchall()}
    real, month_before = sold("2025-12-01", "2025-12-30"), sold("2025-11-01", "2025-11-30")
    assert {p for p, _ in rows} == known and len(rows) == len(known) and min(f for _, f in rows) >= 0
    total = sum(real.get(p, 0) for p in known)
    assert abs(sum(f for _, f in rows) - total) <= 0.25 * total
    repeated = sum(abs(month_before.get(p, 0) - real.get(p, 0)) for p in known)
    assert sum(abs(f - real.get(p, 0)) for p, f in rows) <= 0.85 * repeated


def test_forecast_uses_nothing_later(spark):
    at = dt.date(2025, 5, 1)
    before = [(1, dt.date(2025, 4, 1), "completed", 2), (2, dt.date(2020, 4, 1), "completed", 9), (1, dt.date(2025, 4, 2), "pending", 7)]
    later = [(1, at, "completed", 1000), (3, at, "completed", 5), (1, None, "completed", 1000), (None, dt.date(2025, 4, 1), "completed", 3)]
    schema = "product_id long, order_date date, order_status string, quantity int"
    got = {tuple(r) for r in forecast.forecast_demand(spark.createDataFrame(before + later, schema), at).collect()}
    assert got == {tuple(r) for r in forecast.forecast_demand(spark.createDataFrame(before, schema), at).collect()}
    assert {p: f > 0 for p, f in got} == {1: True, 2: False}
    assert forecast.forecast_demand(spark.createDataFrame([], schema), at).count() == 0


def test_spread_join_splits_a_hot_key(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("key"), F.col("id").alias("line"))
    lookup = rows.select("key", (F.col("key") * 2).alias("twice")).distinct()
    before = {n: spark.conf.get(n) for n in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = spread_join(rows, lookup, "key", by="line").withColumn("task", F.spark_partition_id())
        sizes = joined.groupBy("task").count().toPandas()["count"]
        assert sizes.sum() == 4000 and sizes.max() < 2000
        assert joined.where("twice != key * 2").count() == 0 and joined.select("line").distinct().count() == 4000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
