"""Data-quality checks. Each returns its violations; a check passes when there are none.

unique:          non-NULL values that occur more than once, with their row counts
not_null:        the rows where a column is NULL
accepted_values: values outside an allowed set (NULL passes), with their row counts
relationships:   child rows whose non-NULL key has no parent
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """(value, n_records) for each non-NULL value occurring in more than one row."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def null_columns(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """One row per (row, NULL column) for several columns in a single pass:
    (key value, column name)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(key).alias("row_key"),
                      F.filter(names, lambda x: x.isNotNull()).alias("_nulls"))
            .where(F.size("_nulls") > 0)
            .select("row_key", F.explode("_nulls").alias("column_name")))


def accepted_values_violations(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """(value, n_records) for each non-NULL value outside ``values`` (exact comparison)."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``.

    The parent keys are deduplicated before the anti join, so the probe side stays as
    small as the key set; a skewed child key is split by the adaptive skew-join rule.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


@dataclass(frozen=True)
class Check:
    """One declared test on a relation's column."""

    table: str
    column: str
    kind: str  # unique | not_null | accepted_values | relationships
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None

    @property
    def label(self) -> str:
        return f"{self.kind}__{self.table}__{self.column}"

    def violations(self, relations: dict[str, DataFrame]) -> DataFrame:
        df = relations[self.table]
        if self.kind == "unique":
            return unique_violations(df, self.column)
        if self.kind == "not_null":
            return not_null_violations(df, self.column)
        if self.kind == "accepted_values":
            return accepted_values_violations(df, self.column, list(self.values))
        if self.kind == "relationships":
            return relationship_violations(df, self.column, relations[self.parent], self.parent_field)
        raise ValueError(f"unknown check kind {self.kind}")
