"""Privacy erasure: remove persons from stored tables while sales figures stay the same.

The job can stop at any point and be run again with the same work folder. What it has to
know is stored before anything changes: first the ids to erase, since the e-mail addresses that
tie a person's ids together are erased too, then for each table its counts and the rewritten
rows. Only then is the table replaced from that copy. A step is marked when it is complete; a
rerun skips marked steps and repeats the one that was interrupted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.plans.customers import customer_identity_groups
from shopmarts.streaming.common import read_or_empty


@dataclass(frozen=True)
class StoredTable:
    """How a stored table refers to persons: by ``key``; their rows are deleted or masked."""

    name: str
    key: str = "customer_id"
    delete: bool = False
    partition: str | None = None
    sorted_by: tuple[str, ...] = ()


TABLES = (
    StoredTable("customers"),
    StoredTable("user_activities", key="user_id", delete=True),
    StoredTable("dim_customers", sorted_by=("customer_id",)),
    StoredTable("fct_orders", partition="ym", sorted_by=("ym", "customer_id", "order_date", "order_id")),
)


def ids_of_persons(customers: DataFrame, requested: DataFrame) -> DataFrame:
    """(customer_id) of the requested customers and of all ids that belong to the same persons."""
    asked = requested.select("customer_id").where("customer_id is not null").distinct()
    groups = customer_identity_groups(customers)
    touched = groups.join(asked, "customer_id", "left_semi").select("group_id").distinct()
    return asked.unionByName(groups.join(touched, "group_id").select("customer_id")).distinct()


def _once(spark: SparkSession, path: str, store: Callable[[], None]) -> None:
    """Run ``store`` unless an earlier run completed it."""
    if read_or_empty(spark, f"{path}.done", "done boolean").first() is None:
        store()
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(f"{path}.done")


def _erased(rows: DataFrame, table: StoredTable) -> DataFrame:
    """The table's rows after erasure; ``_erased`` marks those of erased persons."""
    if table.delete:
        return rows.where("_erased is null").drop("_erased")
    masked = {"customer_name": F.lit("erased"), "email": F.concat(F.lit("erased-"), F.col(table.key).cast("string"))}
    return rows.select([F.when(F.col("_erased"), masked[c]).otherwise(F.col(c)).alias(c) if c in masked else F.col(c)
                        for c in rows.columns if c != "_erased"])


def _erase(spark: SparkSession, table: StoredTable, path: str, work: str) -> None:
    ids = spark.read.parquet(f"{work}/ids").select(F.col("customer_id").alias(table.key), F.lit(True).alias("_erased"))
    staged = f"{work}/{table.name}"
    layout = [table.partition] if table.partition else []

    def stage() -> None:
        rows = spark.read.parquet(path)
        columns = rows.columns
        rows = rows.join(ids, table.key, "left").select(*columns, "_erased")
        (rows.groupBy(*layout).agg(F.count("*").alias("rows"), F.count("_erased").alias("erased"))
         .write.mode("overwrite").parquet(f"{staged}.counts"))
        if layout:  # other partitions stay as they are
            touched = spark.read.parquet(f"{staged}.counts").where("erased > 0").select(*layout)
            rows = rows.join(F.broadcast(touched), rows[table.partition].eqNullSafe(touched[table.partition]), "left_semi")
        _erased(rows, table).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{staged}.rows")

    def replace() -> None:
        rows = spark.read.parquet(f"{staged}.rows")
        if table.sorted_by:
            rows = rows.repartitionByRange(*table.sorted_by).sortWithinPartitions(*table.sorted_by)
        writer = rows.write.mode("overwrite")
        if layout:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*layout)
        writer.parquet(path)

    _once(spark, f"{staged}.rows", stage)
    _once(spark, f"{staged}.replaced", replace)
    # The copy has served. It goes, since the next request may name persons that it still holds.
    (spark.createDataFrame([], spark.read.parquet(f"{staged}.rows").schema)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{staged}.rows"))


def erase_customers(spark: SparkSession, requested: DataFrame, folder: str, work: str,
                    tables: tuple[StoredTable, ...] = TABLES) -> DataFrame:
    """Erase the persons behind the ``requested`` customer_ids from the tables below ``folder``.

    All ids of a person are found through shared e-mail addresses in the stored ``customers``.
    Their rows get the name 'erased' and the e-mail 'erased-<customer_id>'; site activity is
    deleted. All other rows and values stay, repeats included. Returns (table_name, rows_before,
    rows_erased, rows_after). ``work`` is a folder of this request alone; to finish an
    interrupted run, call again with the same one.
    """
    def find_ids() -> None:
        ids_of_persons(spark.read.parquet(f"{folder}/customers"), requested).write.mode("overwrite").parquet(f"{work}/ids")

    _once(spark, f"{work}/ids", find_ids)
    report = None
    for table in tables:
        _erase(spark, table, f"{folder}/{table.name}", work)
        counts = spark.read.parquet(f"{work}/{table.name}.counts").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("erased"), F.lit(0)).alias("rows_erased"))
        after = F.col("rows_before") - (F.col("rows_erased") if table.delete else F.lit(0))
        counts = counts.select(F.lit(table.name).alias("table_name"), "rows_before", "rows_erased", after.alias("rows_after"))
        report = counts if report is None else report.unionByName(counts)
    return report
