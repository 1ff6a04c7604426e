"""A profile of every column, to notice when an export has changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def _values(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, value) for every cell, as text."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in table.columns))
    return table.select(F.lit(name).alias("table_name"), F.explode(cells).alias("cell")).select("table_name", "cell.*")


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: rows, NULLs, blanks, distinct values, rows of the most frequent value, range.

    Each table is read once. Equal values of a column are counted within every task before they
    meet, so a frequent value costs one row per task. Dates and times as text sort by value;
    numbers are compared as numbers. Columns of an empty table have counts of 0 and no range.
    """
    fields = [(name, f.name, isinstance(f.dataType, StringType), isinstance(f.dataType, NumericType))
              for name, table in tables.items() for f in table.schema]
    columns = spark.createDataFrame(fields, "table_name string, column_name string, is_text boolean, is_number boolean")
    values = reduce(DataFrame.unionByName, (_values(name, table) for name, table in tables.items()))
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    has = F.col("value").isNotNull()
    ranked = F.when(has, F.struct(F.when(F.col("is_number"), F.col("value").try_cast("decimal(38,6)")).alias("number"), "value"))
    found = (counted.join(F.broadcast(columns), ["table_name", "column_name"])  # one row per declared column
             .groupBy("table_name", "column_name").agg(
                 F.sum("n").alias("row_count"), F.sum(F.when(~has, F.col("n"))).alias("null_count"),
                 F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("n"))).alias("blank_count"),
                 F.count("value").alias("distinct_count"), F.max(F.when(has, F.col("n"))).alias("top_count"),
                 F.min(ranked)["value"].alias("min_value"), F.max(ranked)["value"].alias("max_value")))
    counts = ["row_count", "null_count", "blank_count", "distinct_count", "top_count"]
    return (columns.join(found, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                    "min_value", "max_value"))


def _profile_sql() -> str:
    """Reference SQL (DuckDB): one query per column of the declared tables."""
    from shopmarts.sources.tables import SCHEMAS
    parts = []
    for table, ddl in SCHEMAS.items():
        for name, kind in (c.rsplit(" ", 1) for c in ddl.split(", ")):
            blank = f"count(*) FILTER (WHERE {name} <> '' AND trim({name}, ' ') = '' OR {name} = '')" if kind == "string" else "0"
            # Fractions of seconds lose their trailing zeros.
            text = (f"rtrim(rtrim(strftime({{}}({name}), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')" if kind == "timestamp_ntz"
                    else f"CAST({{}}({name}) AS VARCHAR)")
            seconds = f"strftime({{}}({name}), '%Y-%m-%d %H:%M:%S')" if kind == "timestamp_ntz" else None
            if seconds:
                text = f"CASE WHEN microsecond({{0}}({name})) % 1000000 = 0 THEN {seconds.replace('{}', '{0}')} ELSE {text.replace('{}', '{0}')} END"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
                f"{blank} AS blank_count, count(DISTINCT {name}) AS distinct_count, "
                f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name})), 0) AS top_count, "
                f"{text.format('min')} AS min_value, {text.format('max')} AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_SOURCES_SQL = _profile_sql()
