"""Header CSV exports into typed raw tables.

Columns bind by header name, never by position, so an export with reordered columns
loads correctly. Every value is cast to the declared type; an empty field stays NULL.
A value that does not parse, or a negative id, fails the load: the check is an
expression inside the write job, so a bad file aborts the job before its output is
committed and the target is never half-loaded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.sources.tables import schema_of

ID_SUFFIX = "_id"


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The files below ``path`` by their header line; files without any line are left out.

    One job reads all headers. Each file is a task of its own, which ends after its first rows."""
    settings = {"spark.sql.files.maxPartitionBytes": str(2**40), "spark.sql.files.openCostInBytes": str(2**40)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        lines = (spark.read.text(path).select(F.input_file_name().alias("file"), "value")
                 .mapInArrow(_first_row, "file string, value string").collect())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    groups: dict[str, list[str]] = {}
    for file, header in sorted(lines):
        groups.setdefault(header, []).append(unquote(file))
    return groups


def _first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.slice(0, 1)
            return


def read_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Typed rows of ``table`` from header CSV files, each read by its own header."""
    groups = files_by_header(spark, path)
    if not groups:
        return spark.createDataFrame([], schema_of(table))
    return reduce(DataFrame.unionByName, [_typed(spark, files, table) for files in groups.values()])


def _typed(spark: SparkSession, files: list[str], table: str) -> DataFrame:
    """Typed rows of files with one header (strings parsed by name)."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "FAILFAST").option("escape", '"').csv(files))
    missing = [f.name for f in schema_of(table).fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table}: export lacks columns {missing}")
    out = []
    for f in schema_of(table).fields:
        text = F.col(f"`{f.name}`")
        value = text.try_cast(f.dataType)
        bad = text.isNotNull() & value.isNull()
        if f.name.endswith(ID_SUFFIX):
            bad = bad | (value < 0)
        checked = F.when(bad, F.raise_error(F.concat(
            F.lit(f"{table}.{f.name}: cannot load value '"), text, F.lit("'"))).cast(f.dataType)
        ).otherwise(value)
        out.append(checked.alias(f.name))
    return raw.select(out)


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the catalog namespace (database) at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def load_csv_tables(spark: SparkSession, exports: dict[str, str], namespace: str,
                    location: str, replace: bool = False) -> DataFrame:
    """Load each table's CSV export into ``namespace.table``.

    Appends (no deduplication; loading twice doubles the rows) unless ``replace``, which
    swaps the table's contents for exactly the rows of its files. Returns
    (table_name, row_count) of the targets afterwards.
    """
    ensure_namespace(spark, namespace, location)
    rows = []
    for table, path in exports.items():
        typed = read_csv(spark, path, table)
        (typed.write.mode("overwrite" if replace else "append").format("parquet")
         .saveAsTable(f"`{namespace}`.`{table}`"))
        rows.append((table, spark.table(f"`{namespace}`.`{table}`").count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
