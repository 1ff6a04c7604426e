"""Queries whose exact rows are open, checked against brute force: approximate answers
within their bounds, the sample's reproducibility and size, the preview, and the storage
report against file sizes on disk."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.session import fresh_dir
from shopmarts.sources.files import storage_size_report
from tests.oracle import data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", SETS)
def test_unique_visitors_within_five_percent(spark, dataset):
    src = data_dir(dataset)
    got = {r.activity_date: (r.visitors, r.events) for r in jobs.approx_daily_unique_visitors(spark, src).collect()}
    acts = jobs.read_sources(spark, src, ["user_activities"])["user_activities"]
    exact = acts.groupBy(F.to_date("activity_timestamp").alias("d")).agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        visitors, events = got[r.d]
        assert events == r.n and abs(visitors - r.u) <= 0.05 * r.u


@pytest.mark.parametrize("dataset", SETS)
def test_quantiles_within_rank_error(spark, dataset):
    src = data_dir(dataset)
    got = {r.order_month: r for r in jobs.approx_order_value_quantiles(spark, src).collect()}
    fct = jobs.fct_orders(spark, src).where(F.col("status") == "completed")
    values = {}
    for r in fct.select("order_month", F.col("total_revenue").cast("double").alias("v")).collect():
        values.setdefault(r.order_month, []).append(r.v)
    assert set(got) == set(values)
    for month, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[month].orders == n
        for q, value in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            lo = sum(v < value for v in vs)
            hi = sum(v <= value for v in vs)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (month, q)


@pytest.mark.parametrize("dataset", SETS)
def test_heavy_hitters(spark, dataset):
    src = data_dir(dataset)
    got = {r.product_id: r.units_estimate for r in jobs.approx_top_products(spark, src).collect()}
    lines = jobs.int_order_items_enriched(spark, src).where(F.col("order_status") == "completed")
    exact = {r.product_id: r.u or 0 for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    for pid, units in exact.items():
        if units > 0.01 * total:
            assert pid in got
        if units < 0.005 * total:
            assert pid not in got
    for pid, estimate in got.items():
        assert abs(estimate - exact[pid]) <= 0.005 * total


@pytest.mark.parametrize("dataset", SETS)
def test_sample_is_reproducible_and_sized(spark, dataset):
    src = data_dir(dataset)
    first = sorted(map(tuple, jobs.sample_orders_by_country(spark, src).collect()), key=str)
    again = sorted(map(tuple, jobs.sample_orders_by_country(spark, src).collect()), key=str)
    assert first == again
    population = jobs.fct_orders(spark, src)
    sizes = {r.country: r.n for r in population.groupBy("country").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {}
    for row in first:
        kept[row[1]] = kept.get(row[1], 0) + 1
    for country, n in sizes.items():
        assert abs(kept.get(country, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, country
    pop = population.select("order_id", "country", "status", "total_revenue")
    assert spark.createDataFrame(first, pop.schema).exceptAll(pop).count() == 0


def test_preview_rows_come_from_the_table(spark):
    src = data_dir("odd")
    preview = jobs.preview_table(spark, src)
    rows = preview.collect()
    assert len(rows) == 10
    table = jobs.read_sources(spark, src, ["shop_orders"])["shop_orders"]
    assert preview.exceptAll(table).count() == 0


def test_storage_report_matches_file_sizes(spark):
    root = fresh_dir(spark, "storage-test")
    local = root[len("file:"):] if root.startswith("file:") else root
    sizes = {"small": [10, 20], "big": [2048], "mid": [1536]}
    for table, files in sizes.items():
        os.makedirs(f"{local}/{table}/sub", exist_ok=True)
        for i, size in enumerate(files):
            with open(f"{local}/{table}/sub/f{i}.bin", "wb") as fh:
                fh.write(b"x" * size)
    rows = [tuple(r) for r in storage_size_report(spark, local).collect()]
    assert rows == [("big", 2048, "2.00 KiB"), ("mid", 1536, "1.50 KiB"), ("small", 30, "30.00 B")]
