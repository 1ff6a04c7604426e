"""Storage accounting by table folder."""

from __future__ import annotations

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import readable_size


def plain_store(spark: SparkSession, path: JavaObject) -> JavaObject:
    """The file system of a Hadoop ``path``. Where one hides checksum files, it's the one below, which shows them."""
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hides = is_instance_of(spark.sparkContext._gateway, store, "org.apache.hadoop.fs.ChecksumFileSystem")
    return store.getRawFileSystem() if hides else store


def folder_sizes(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """(name, bytes) of every folder in ``root``: one summary each from the file system, which
    counts all files at any depth, hidden ones too."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = plain_store(spark, path)
    return [(s.getPath().getName(), store.getContentSummary(s.getPath()).getLength())
            for s in store.listStatus(path) if s.isDirectory()]


def storage_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes stored per table folder below ``root``, largest first, human-readable."""
    return (spark.createDataFrame(folder_sizes(spark, root), "table_name string, total_bytes bigint")
            .select("table_name", "total_bytes", readable_size(F.col("total_bytes")).alias("readable_size"))
            .orderBy(F.col("total_bytes").desc(), F.col("table_name").asc()))
