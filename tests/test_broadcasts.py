"""Tables that grow with the business are not gathered in the driver, however small their files are."""

import datetime as dt
import re

from pyspark.sql import functions as F

from shopmarts.llm import near_duplicates
from shopmarts.operators.components import linked_components
from shopmarts.operators.skew import spread_join
from shopmarts.plans import marts, recommend
from shopmarts.session import fresh_dir, measured_broadcasts


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_files_of_many_rows_are_not_broadcast(spark):
    path = fresh_dir(spark, "many-rows")
    spark.range(400_000).select("id", F.lit("a long text that all rows share " * 4).alias("text")).write.parquet(path)
    rows = spark.range(10)
    with measured_broadcasts(spark):
        assert "BroadcastExchange" not in executed_plan(rows.join(spark.read.parquet(path), "id", "left"))


def test_components_and_near_duplicates_measure_first(spark, monkeypatch):
    seen = []
    compare = near_duplicates._compare
    monkeypatch.setattr(near_duplicates, "_compare", lambda *a, **b: seen.append(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")) or compare(*a, **b))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    text = "one two three four five six seven eight nine ten eleven twelve"  # made up for the test
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "other")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert seen and set(seen) == {"-1"}
    assert linked_components(spark.createDataFrame([(3, 2), (2, 1)], "a long, b long"), "a", "b").count() == 3
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_texts_of_large_clusters_are_looked_up_once(spark, monkeypatch):
    lookups = []
    compare = near_duplicates._cluster_components
    monkeypatch.setattr(near_duplicates, "_cluster_components", lambda with_text, *rest: compare(
        lambda nodes: lookups.append(1) or with_text(nodes), *rest))
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    text = " ".join(f"word{i}" for i in range(60))  # made up for the test
    docs = spark.createDataFrame([(i, f"{text} end{i}") for i in range(7)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}
    assert len(lookups) == 1


def test_recommendations_join_customers_by_sorting(spark):
    lines = spark.createDataFrame(
        [(c, p, f"c{p % 2}", "completed", dt.date(2025, 1, 1)) for c in range(6) for p in range(c % 3 + 1)],
        "customer_id long, product_id long, category string, order_status string, order_date date")
    plan = executed_plan(recommend.recommend_products(lines, dt.date(2025, 10, 1), count=2, groups=2))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("SortMergeJoin") == 2


def test_copies_for_shares_are_not_broadcast(spark):
    path = fresh_dir(spark, "products")
    spark.range(50).select("id", F.lit("name").alias("name")).write.parquet(path)
    rows = spark.range(1000).select((F.col("id") % 60).alias("id"), F.col("id").alias("order_id"))
    joined = spread_join(rows, spark.read.parquet(path), "id", by="order_id")
    assert "BroadcastExchange" not in executed_plan(joined)
    assert joined.count() == 840


def test_orders_are_rolled_up_without_grouping_lines_by_product(spark):
    lines = spark.createDataFrame(
        [(1, 7, 2), (1, 7, 3), (1, 8, 1), (1, None, 1), (2, None, 4)], "order_id long, product_id long, quantity int")
    lines = lines.withColumns({c: F.lit(1).cast("decimal(18,4)") for c in ("line_total", "line_cost", "line_profit")})
    rollup = marts.order_rollup(lines)
    assert {r.order_id: (r.distinct_products, r.total_items) for r in rollup.collect()} == {1: (2, 7), 2: (0, 4)}
    assert dict(rollup.dtypes)["distinct_products"] == "bigint"
    assert not re.search(r"keys=\[order_id#\d+L?, product_id", executed_plan(rollup))


def test_days_are_rolled_up_without_repeating_the_fact(spark):
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    fct = spark.createDataFrame(
        [(1, 10, day, "cancelled", 1), (1, 11, day, "completed", 2), (1, 11, day, "completed", 2), (2, 10, day, None, 4),
         (1, 10, other, "pending", 8), (3, 12, None, "completed", 16), (3, 12, None, "completed", 16)],
        "order_id long, customer_id long, order_date date, status string, total_items long")
    fct = fct.withColumns({c: F.col("total_items").cast("decimal(28,4)") for c in ("total_revenue", "total_cost", "total_profit")})
    rollup = marts.daily_rollup(fct)
    assert {r.sales_date: (r.total_orders, r.completed_orders, r.unique_customers, r.total_items_sold, r._completed_rows)
            for r in rollup.collect()} == {day: (2, 1, 2, 4, 2), other: (1, 0, 1, 0, 0), None: (1, 1, 1, 32, 2)}
    assert "Expand" not in executed_plan(rollup)
