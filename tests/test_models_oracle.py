"""The ten models agree with their reference SQL on the given tables and the odd copy."""

import pytest

from shopmarts import jobs
from shopmarts.plans import models as m
from tests.oracle import assert_same, data_dir

CASES = {
    "stg_customers": m.STG_CUSTOMERS_SQL,
    "stg_products": m.STG_PRODUCTS_SQL,
    "stg_orders": m.STG_ORDERS_SQL,
    "stg_order_items": m.STG_ORDER_ITEMS_SQL,
    "int_customer_orders": m.INT_CUSTOMER_ORDERS_SQL,
    "int_order_items_enriched": m.INT_ORDER_ITEMS_ENRICHED_SQL,
    "dim_customers": m.DIM_CUSTOMERS_SQL,
    "dim_products": m.DIM_PRODUCTS_SQL,
    "fct_orders": m.FCT_ORDERS_SQL,
    "daily_sales_summary": m.DAILY_SALES_SUMMARY_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_reference_sql(spark, name, dataset):
    src = data_dir(dataset)
    assert_same(getattr(jobs, name)(spark, src), src, CASES[name])
