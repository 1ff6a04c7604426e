"""Sinks: sorted and month-partitioned Parquet tables.

Sorted layouts let readers skip files by key range through Parquet min/max statistics;
month partitions let date-range reads prune whole directories. Every write replaces its
target, so a rerun leaves the same output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import year_month
from shopmarts.operators.changes import changed_keys


def write_sorted(df: DataFrame, target: str, keys: list[str], compression: str = "zstd") -> None:
    """Store ``df`` range-partitioned and sorted by ``keys``: each file ascends by key and
    the key ranges of different files do not overlap."""
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("compression", compression).parquet(target))


def with_year_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("ym", year_month(F.col(date_col)))


def write_monthly(df: DataFrame, target: str, date_col: str, sort_by: list[str],
                  dynamic: bool = False, compression: str = "zstd") -> None:
    """Store ``df`` partitioned by ym = year*100 + month of ``date_col``, sorted by
    ``sort_by`` within each partition (NULL dates go to the NULL partition).

    Range partitioning on (ym, *sort_by) gives each task a contiguous slice, so a large
    month is split over several tasks and each directory gets few, sorted files.
    ``dynamic`` replaces only the months present in ``df``; otherwise the whole target.
    """
    keyed = with_year_month(df, date_col)
    (keyed.repartitionByRange("ym", *sort_by).sortWithinPartitions("ym", *sort_by)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .option("compression", compression).partitionBy("ym").parquet(target))


def read_monthly(spark: SparkSession, path: str, date_col: str, start=None, end=None) -> DataFrame:
    """Read a month-partitioned table for dates in [start, end]. The matching ym bounds
    are added next to the date filter, so whole month directories are pruned (a filter
    on the date column alone cannot prune partitions)."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where((F.col("ym") >= start.year * 100 + start.month) & (F.col(date_col) >= F.lit(start)))
    if end is not None:
        df = df.where((F.col("ym") <= end.year * 100 + end.month) & (F.col(date_col) <= F.lit(end)))
    return df


MART_KEYS = {"dim_customers": "customer_id", "dim_products": "product_id", "fct_orders": "order_id"}


def publish_mart_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], target: str) -> DataFrame:
    """(table_name, key_value, change, old_rows, new_rows) for all keys that differ between two
    builds of the marts in ``MART_KEYS``, load times aside.

    The list is stored at ``{target}/changes``, and the new rows of inserted and updated keys, with all
    of a mart's columns, at ``{target}/{mart}``. A system that deletes the listed keys and
    loads these rows holds the new build. A rerun replaces both."""
    found = [changed_keys(old[name], new[name], key, ignore=("_loaded_at",)).select(
        F.lit(name).alias("table_name"), F.col("key_value").cast("long"), "change", "old_rows", "new_rows")
        for name, key in MART_KEYS.items()]
    spark = found[0].sparkSession
    reduce(DataFrame.unionByName, found).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{target}/changes")
    changes = spark.read.parquet(f"{target}/changes")
    for name, key in MART_KEYS.items():
        load = changes.where((F.col("table_name") == name) & (F.col("change") != "delete")).select("key_value")
        (new[name].join(load, new[name][key].eqNullSafe(load.key_value), "left_semi")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{target}/{name}"))
    return changes
