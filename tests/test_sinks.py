"""Round trips of the sinks: sorted files, month partitions, schema evolution, views."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.plans.publish import read_monthly, write_monthly, write_sorted
from shopmarts.session import fresh_dir
from tests.oracle import data_dir


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_sorted_files_ascend_and_do_not_overlap(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id").alias("v"))
    path = fresh_dir(spark, "sorted-test")
    write_sorted(df.repartition(5), path, ["k"])
    ranges = []
    for f in sorted(glob.glob(f"{_local(path)}/part-*.parquet")):
        keys = pq.ParquetFile(f).read(columns=["k"]).column("k").to_pylist()
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == 5000


def test_monthly_partitions_round_trip(spark):
    rows = [(i, dt.date(2024, 1 + i % 3, 1 + i % 28)) for i in range(300)] + [(999, None)]
    df = spark.createDataFrame(rows, "id long, d date")
    path = fresh_dir(spark, "monthly-test")
    write_monthly(df, path, "d", ["id"])
    dirs = sorted(os.path.basename(p) for p in glob.glob(f"{_local(path)}/ym=*"))
    assert dirs == ["ym=202401", "ym=202402", "ym=202403", "ym=__HIVE_DEFAULT_PARTITION__"]
    for f in glob.glob(f"{_local(path)}/ym=*/part-*.parquet"):
        ids = pq.ParquetFile(f).read(columns=["id"]).column("id").to_pylist()
        assert ids == sorted(ids)
    back = spark.read.parquet(path)
    assert back.count() == 301 and back.where(F.col("ym").isNull()).count() == 1
    feb = read_monthly(spark, path, "d", dt.date(2024, 2, 1), dt.date(2024, 2, 28))
    assert feb.count() == 100


def test_build_is_rerunnable(spark):
    src = data_dir("sf0.001")
    target = fresh_dir(spark, "build-test")
    first = sorted(tuple(r) for r in jobs.build_marts(spark, src, target).collect())
    second = sorted(tuple(r) for r in jobs.build_marts(spark, src, target).collect())
    assert first == second
    fct_back = spark.read.parquet(f"{target}/fct_orders").drop("ym")
    assert fct_back.count() == jobs.fct_orders(spark, src).count()
    assert os.path.isdir(_local(f"{target}/test_results/unique__customers__customer_id"))


def test_views_reflect_the_models(spark):
    src = data_dir("sf0.001")
    counts = {r.view_name: r.row_count for r in jobs.publish_views(spark, src).collect()}
    assert counts["fct_orders"] == spark.sql("SELECT * FROM fct_orders").count()
    assert len(counts) == 10
