"""Readers and writers at the edges: Parquet tables, header CSV exports, JDBC, file listings."""

from shopmarts.sources.tables import (
    SCHEMAS, SOURCE_TABLES, OPERATIONAL_TABLES, read_table, read_sources, conform, schema_of,
)

__all__ = ["SCHEMAS", "SOURCE_TABLES", "OPERATIONAL_TABLES", "read_table", "read_sources", "conform", "schema_of"]
