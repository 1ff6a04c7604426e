"""Declared schemas (DDL) of the raw tables and the Parquet reader.

Four tables come from the shop's flat-file exports and carry no constraints; four come
from the operational database. Money is decimal(10,2), percentages decimal(5,2) and
times are wall-clock timestamps without zone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id bigint, customer_name string, email string, country string, "
        "signup_date date, is_active smallint"),
    "products": (
        "product_id bigint, product_name string, category string, price decimal(10,2), "
        "cost decimal(10,2), created_at timestamp_ntz"),
    "shop_orders": (
        "order_id bigint, customer_id bigint, order_date date, order_timestamp timestamp_ntz, "
        "total_amount decimal(10,2), status string"),
    "order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(10,2), discount_percent decimal(5,2)"),
    "payment_transactions": (
        "transaction_id bigint, order_id bigint, payment_method string, "
        "transaction_amount decimal(10,2), transaction_status string, "
        "transaction_timestamp timestamp_ntz, processor_response string, created_at timestamp_ntz"),
    "user_activities": (
        "activity_id bigint, user_id bigint, activity_type string, activity_timestamp timestamp_ntz, "
        "session_id string, page_url string, duration_seconds int, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    "inventory": (
        "inventory_id bigint, product_id bigint, warehouse_location string, quantity_available int, "
        "quantity_reserved int, last_restocked_at timestamp_ntz, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    "inventory_changes": (
        "change_seq bigint, op string, inventory_id bigint, product_id bigint, "
        "warehouse_location string, quantity_available int, quantity_reserved int, "
        "last_restocked_at timestamp_ntz, updated_at timestamp_ntz, commit_ts timestamp_ntz"),
}

# The four flat-file exports the models are built from.
SOURCE_TABLES = ["customers", "products", "shop_orders", "order_items"]
# Tables of the operational database, keyed by primary key.
OPERATIONAL_TABLES = {
    "payment_transactions": "transaction_id",
    "user_activities": "activity_id",
    "inventory": "inventory_id",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``{source_dir}/{name}.parquet`` with the declared schema.

    Parquet columns bind by name; giving the schema up front skips reading file footers
    to infer it, and a file whose column types differ fails the scan instead of being
    silently reinterpreted.
    """
    return spark.read.schema(schema_of(name)).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because its path is absent or holds no data files yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class LazySources(dict):
    """Raw-table scans by name, each opened when first looked up."""

    def __init__(self, spark: SparkSession, source_dir: str, names: list[str]):
        super().__init__()
        self._spark, self._dir, self._names = spark, source_dir, list(names)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        df = read_table(self._spark, self._dir, name)
        self[name] = df
        return df

    def __iter__(self):
        return iter(self._names)

    def __len__(self):
        return len(self._names)

    def __contains__(self, name):
        return name in self._names

    def keys(self):
        return list(self._names)

    def items(self):
        return [(n, self[n]) for n in self._names]

    def values(self):
        return [self[n] for n in self._names]


def read_sources(spark: SparkSession, source_dir: str,
                 names: list[str] | None = None) -> dict[str, DataFrame]:
    """Scans of several raw tables by name, each opened on first use."""
    return LazySources(spark, source_dir, names or SOURCE_TABLES)
