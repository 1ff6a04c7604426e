"""Results after a change of the data, a stop in between, or a change of file layout."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopmarts.operators.components import connected_components
from shopmarts.plans.cleaning import normalize_customers, split_table
from shopmarts.plans.pipeline import run_checks
from shopmarts.sources import read_sources
from shopmarts.sources.csv import files_by_header, read_csv
from shopmarts.sources.files import storage_size_report


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_repaired_nulls_leave_the_stored_failures(spark, data_root, folder):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    good = sources["customers"].where("customer_id is not null")
    bad = good.withColumn("customer_id", F.when(F.col("customer_id") % 2 == 0, F.col("customer_id")))
    key = (F.col("column_name") == "customer_id") & (F.col("check_name") == "not_null")

    def failures(customers):
        report = run_checks(spark, {"customers": customers}, folder, tables=["customers"], kinds=["not_null"])
        return report.where(key).first().failures
    assert failures(bad) > 0
    assert failures(good) == 0


def test_csv_files_with_other_column_orders(spark, folder):
    with open(f"{folder}/a.csv", "w") as f:
        f.write("order_item_id,order_id,product_id,quantity,unit_price,discount_percent\n1,2,3,4,5.00,0\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("order_id,order_item_id,product_id,quantity,unit_price,discount_percent\n20,10,30,4,5.00,0\n")
    rows = read_csv(spark, folder, "order_items").select("order_item_id", "order_id").collect()
    assert sorted(map(tuple, rows)) == [(1, 2), (10, 20)]
    with open(f"{folder}/c.csv", "w") as f:
        f.write("order_id,product_id\n1,2\n")
    with pytest.raises(ValueError):
        read_csv(spark, folder, "order_items")


def test_long_chain_of_links(spark):
    pairs = [(i, f"v{i}") for i in range(300)] + [(i + 1, f"v{i}") for i in range(299)]
    rows = connected_components(spark.createDataFrame(pairs, "id long, value string"), "id", "value").collect()
    assert len(rows) == 300 and {r.component for r in rows} == {0}


def test_countries_keep_their_usual_spelling(spark):
    rows = [(1, "a", "e", c, None, 1) for c in ["USA", "USA", "usa", "Côte d'Ivoire", "UK"]]
    customers = spark.createDataFrame(
        rows, "customer_id long, customer_name string, email string, country string, signup_date date, is_active short")
    assert sorted(r.country for r in normalize_customers(customers).collect()) == ["Côte d'Ivoire", "UK", "USA", "USA", "USA"]


def test_latest_version_of_an_order_stays(spark):
    orders = spark.sql("""SELECT 1L order_id, c customer_id, DATE'2024-01-01' order_date, t order_timestamp,
        CAST(1 AS DECIMAL(10,2)) total_amount, 'completed' status
        FROM VALUES (9L, TIMESTAMP_NTZ'2024-01-01 01:00:00'), (5L, TIMESTAMP_NTZ'2024-01-01 02:00:00') AS v(c, t)""")
    clean, _, _ = split_table(orders, "shop_orders")
    assert [r.customer_id for r in clean.collect()] == [5]


def test_storage_report_counts_hidden_files_and_empty_tables(spark, folder):
    import os
    os.makedirs(f"{folder}/full")
    os.makedirs(f"{folder}/empty")
    for name in ("_hidden", ".dot", "plain"):
        with open(f"{folder}/full/{name}", "w") as f:
            f.write("12345")
    assert {r.table_name: r.total_bytes for r in storage_size_report(spark, folder).collect()} == {"full": 15, "empty": 0}


def test_headers_of_many_files_are_read_in_one_job(spark, folder):
    """Files with columns in different orders, an empty file and one in a folder with a blank."""
    folder = f"{folder}/many files"
    os.makedirs(folder)
    for i in range(12):
        header, row = ("product_id,order_id", f"{100 + i},{i}") if i % 3 else ("order_id,product_id", f"{i},{100 + i}")
        rest = ",order_item_id,quantity,unit_price,discount_percent"
        with open(f"{folder}/{i}.csv", "w") as out:
            out.write(f"{header}{rest}\n{row},{i},1,2.50,0\n" if i else "")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("headers", "")
    groups = files_by_header(spark, folder)
    assert len(tracker.getJobIdsForGroup("headers")) <= 2  # one lists the files
    spark.sparkContext.setJobGroup("rest", "")
    assert sorted(map(len, groups.values())) == [3, 8]
    got = read_csv(spark, folder, "order_items").select("order_id", "product_id").collect()
    assert sorted(map(tuple, got)) == [(i, 100 + i) for i in range(1, 12)]
