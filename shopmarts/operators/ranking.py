"""Ranking without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. ``global_row_number``
instead range-partitions and sorts the data and tags each row with its partition index
and a position that ascends within the partition. That tagged data is written once to
the shared folder, so every later pass sees the same tags even if tasks are retried;
the row counts per partition (one number each) become offsets, and each row's rank is
its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.session import fresh_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position of each row in the total ``order`` (ties broken arbitrarily,
    so callers pass a total order)."""
    spark = df.sparkSession
    path = fresh_dir(spark, "ranked")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_mid", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    # One count per partition: bounded by the partition count, not the data.
    counts = sorted((r["_pid"], r["_n"], r["_m0"]) for r in tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")).collect())
    offsets, before = [], 0
    for pid, n, m0 in counts:
        offsets.append((pid, m0, before))
        before += n
    table = spark.createDataFrame(offsets, "_pid int, _m0 long, _off long")
    return (tagged.join(F.broadcast(table), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long"))
            .drop("_pid", "_mid", "_m0", "_off"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so
    each task sends at most ``k`` rows per group however large a group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
