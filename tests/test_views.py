"""The SQL views return exactly the rows of the DataFrame models, and follow the source
files when they change."""

import os
import shutil

import pytest

from shopmarts import jobs
from shopmarts.plans.views import publish_views, view_definitions
from shopmarts.session import fresh_dir
from tests.oracle import data_dir


def test_views_follow_replaced_sources(spark):
    work = fresh_dir(spark, "views-test")
    local = work[len("file:"):] if work.startswith("file:") else work
    os.makedirs(local)
    for t in ("customers", "products", "shop_orders", "order_items"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), f"{local}/{t}.parquet")
    publish_views(spark, local)
    before = spark.sql("SELECT count(*) FROM fct_orders").first()[0]
    os.remove(f"{local}/shop_orders.parquet")
    shutil.copyfile(os.path.join(data_dir("sf0.01"), "shop_orders.parquet"), f"{local}/shop_orders.parquet")
    after = spark.sql("SELECT count(*) FROM fct_orders").first()[0]
    assert after != before
    assert after == jobs.fct_orders(spark, local).count()


def test_ratio_out_of_range_fails_in_views(spark):
    # Sums made up for the test: a profit so large that its ratio leaves 64 bits.
    spark.sql("""CREATE OR REPLACE TEMPORARY VIEW huge_products AS SELECT 1L product_id, 'p' product_name, 'c' category,
        CAST(0.01 AS DECIMAL(28,2)) price, CAST(-99999999999999999 AS DECIMAL(28,2)) cost, TIMESTAMP_NTZ'2024-01-01' created_at""")
    with pytest.raises(Exception, match="out of range"):
        spark.sql(view_definitions("huge_")["stg_products"]).select("profit_margin_pct").collect()
