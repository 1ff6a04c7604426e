"""The daily batch: gate the sources, build the models, write the marts, run the checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.plans.checks import declared_checks
from shopmarts.plans.models import build_models
from shopmarts.plans.publish import write_monthly, write_sorted
from shopmarts.session import drop_dir, fresh_dir
from shopmarts.settings import DEFAULT_RUN, RunParams
from shopmarts.sources import SOURCE_TABLES
from shopmarts.sources.tables import nothing_stored


class EmptySourceError(RuntimeError):
    """A source table has no rows; downstream work must not run."""


def labelled_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One (name, row_count) row per table, as a union of count aggregates."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias(label), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def source_gate(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """Row count and emptiness per source; raises EmptySourceError after counting when
    any source is empty."""
    rows = labelled_counts({t: sources[t] for t in SOURCE_TABLES}).collect()
    report = spark.createDataFrame(
        [(r["table_name"], r["row_count"], r["row_count"] == 0) for r in rows],
        "table_name string, row_count bigint, is_empty boolean")
    empty = [r["table_name"] for r in rows if r["row_count"] == 0]
    if empty:
        raise EmptySourceError(f"empty source tables: {', '.join(empty)}")
    return report


def run_concurrently(tasks: list, workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads so their jobs share the
    cluster instead of queueing one after another; results keep the order of ``tasks``."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def run_checks(spark: SparkSession, relations: dict[str, DataFrame], failures_dir: str,
               workers: int = 8, tables: set[str] | None = None,
               kinds: set[str] | None = None) -> DataFrame:
    """Evaluate the declared checks -- all of them, or only those on ``tables`` and/or of
    ``kinds`` -- store each one's violations under ``failures_dir`` (replacing the last
    run's) and report (table_name, column_name, check_name, failures, passed).

    The not-null checks of one relation run as one job: a single pass finds every NULL
    of the checked columns and stores the failing rows partitioned by column
    (``not_null__<table>/column_name=<column>``). Every other check stores its violations
    under its own folder. Jobs are independent and run concurrently."""
    selected = [c for c in declared_checks()
                if (tables is None or c.table in tables) and (kinds is None or c.kind in kinds)]
    not_null: dict[str, list[str]] = {}
    for c in selected:
        if c.kind == "not_null":
            not_null.setdefault(c.table, []).append(c.column)

    def single(check):
        def task():
            path = f"{failures_dir}/{check.label}"
            check.violations(relations).write.mode("overwrite").parquet(path)
            return {(check.table, check.column, check.kind): spark.read.parquet(path).count()}
        return task

    def nulls_of(table, columns):
        def task():
            path = f"{failures_dir}/not_null__{table}"
            df = relations[table]
            flags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                             lambda x: x.isNotNull())
            (df.withColumn("_nulls", flags).where(F.size("_nulls") > 0)
             .withColumn("column_name", F.explode("_nulls")).drop("_nulls")
             .write.mode("overwrite").option("partitionOverwriteMode", "static")  # columns without failures go too
             .partitionBy("column_name").parquet(path))
            found = {r["column_name"]: r["n"] for r in read_failures(spark, path)
                     .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
            return {(table, c, "not_null"): found.get(c, 0) for c in columns}
        return task

    tasks = [single(c) for c in selected if c.kind != "not_null"]
    tasks += [nulls_of(t, cols) for t, cols in not_null.items()]
    failures: dict = {}
    for part in run_concurrently(tasks, workers):
        failures.update(part)
    rows = [(c.table, c.column, c.kind, failures[(c.table, c.column, c.kind)],
             failures[(c.table, c.column, c.kind)] == 0) for c in selected]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, check_name string, failures bigint, passed boolean")


def read_failures(spark: SparkSession, path: str) -> DataFrame:
    """Stored failing rows of a check folder (no rows if the check found none)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], "column_name string")


# What the roll-ups of lines by product and by order read.
LINE_COLUMNS = ["order_id", "product_id", "order_status", "quantity", "line_total", "line_cost", "line_profit"]
MART_LAYOUT = {
    "dim_customers": ("sorted", ["customer_id"]),
    "dim_products": ("sorted", ["product_id"]),
    "fct_orders": ("monthly", "order_date", ["customer_id", "order_date", "order_id"]),
    "daily_sales_summary": ("monthly", "sales_date", ["sales_date"]),
}


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A stored mart with its model columns (the ym partition column dropped)."""
    df = spark.read.parquet(f"{target}/{name}")
    return df.drop("ym") if "ym" in df.columns else df


def build_marts(spark: SparkSession, sources: dict[str, DataFrame], target: str,
                params: RunParams = DEFAULT_RUN) -> tuple[DataFrame, DataFrame]:
    """Gate, build and store the four marts under ``target``, then run the checks.

    Returns (rows written per mart, check report). Failing checks are stored under
    ``{target}/test_results`` and reported; they do not stop the build. An empty source
    stops the run before anything is written.
    """
    source_gate(spark, sources)
    models = build_models(sources, params)
    lines = fresh_dir(spark, "enriched-lines")  # joined once, for both marts that need them
    run_concurrently([
        lambda: write_sorted(models.dim_customers, f"{target}/dim_customers", ["customer_id"]),
        lambda: models.int_order_items_enriched.select(LINE_COLUMNS).write.parquet(lines),
    ])
    from_lines = build_models(sources, params, lines=spark.read.parquet(lines))
    run_concurrently([
        lambda: write_sorted(from_lines.dim_products, f"{target}/dim_products", ["product_id"]),
        lambda: write_monthly(from_lines.fct_orders, f"{target}/fct_orders", "order_date",
                              ["customer_id", "order_date", "order_id"]),
    ])
    drop_dir(spark, lines)
    stored_fct = read_mart(spark, target, "fct_orders")
    daily = build_models(sources, params, fct_override=stored_fct).daily_sales_summary
    write_monthly(daily, f"{target}/daily_sales_summary", "sales_date", ["sales_date"])

    marts = {name: read_mart(spark, target, name) for name in MART_LAYOUT}
    relations = {**sources, **models.as_dict(), **marts}
    report = run_checks(spark, relations, f"{target}/test_results")
    counts = run_concurrently([lambda n=name: marts[n].count() for name in MART_LAYOUT])
    written = spark.createDataFrame(
        list(zip(MART_LAYOUT, counts)),
        "table_name string, row_count bigint")
    return written, report



def table_census(spark: SparkSession, namespace: str) -> DataFrame:
    """Every table registered in ``namespace`` with its row count."""
    names = sorted({t.name.lower() for t in spark.catalog.listTables(namespace) if not t.isTemporary})
    return labelled_counts({n: spark.table(f"`{namespace}`.`{n}`") for n in names})
