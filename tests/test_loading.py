"""CSV loading into catalog tables, with exports made up for the test."""

import uuid

from shopmarts.session import fresh_dir
from shopmarts.sources.csv import load_csv_tables

HEADER = "order_id,status,total_amount,order_timestamp,order_date,customer_id\n"
ROWS = ("1,completed,10.50,2024-01-02 10:00:00,2024-01-02,7\n"
        '2,"pending, maybe",,2024-01-03 11:30:00,2024-01-03,\n')


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_append_then_replace(spark, tmp_path):
    export = tmp_path / "orders"
    export.mkdir()
    (export / "part-1.csv").write_text(HEADER + ROWS)
    ns = f"loadtest_{uuid.uuid4().hex[:8]}"
    location = fresh_dir(spark, "load-test")
    first = load_csv_tables(spark, {"shop_orders": str(export)}, ns, location).collect()
    second = load_csv_tables(spark, {"shop_orders": str(export)}, ns, location).collect()
    assert [tuple(r) for r in first] == [("shop_orders", 2)]
    assert [tuple(r) for r in second] == [("shop_orders", 4)]
    replaced = load_csv_tables(spark, {"shop_orders": str(export)}, ns, location, replace=True).collect()
    assert [tuple(r) for r in replaced] == [("shop_orders", 2)]
    row = spark.table(f"{ns}.shop_orders").where("order_id = 2").first()
    assert row.status == "pending, maybe" and row.total_amount is None and row.customer_id is None
