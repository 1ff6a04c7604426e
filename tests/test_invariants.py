"""Invariants across the marts, on the cleaned copy of the given tables (clean keys, no
rejected rows), where line, order and day totals must agree exactly."""

import pytest
from pyspark.sql import functions as F

from shopmarts.plans.cleaning import clean_sources
from shopmarts.plans.models import build_models
from shopmarts.sources import read_sources
from tests.oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def clean_models(spark, request):
    cleaned = clean_sources(read_sources(spark, data_dir(request.param)))
    return build_models({t: parts[0] for t, parts in cleaned.items()})


def test_profit_is_revenue_minus_cost(clean_models):
    bad = clean_models.fct_orders.where(
        F.col("total_profit") != F.col("total_revenue") - F.col("total_cost")).count()
    assert bad == 0


def test_completed_revenue_agrees_across_marts(clean_models):
    fct = clean_models.fct_orders.where(F.col("status") == "completed").agg(F.sum("total_revenue")).first()[0]
    daily = clean_models.daily_sales_summary.agg(F.sum("total_revenue")).first()[0]
    products = clean_models.dim_products.agg(F.sum("total_revenue")).first()[0]
    assert fct == daily == products


def test_clean_keys_are_unique(clean_models):
    for name, key in [("stg_customers", "customer_id"), ("stg_products", "product_id"),
                      ("stg_orders", "order_id"), ("stg_order_items", "order_item_id")]:
        df = getattr(clean_models, name)
        assert df.count() == df.select(key).distinct().count(), name


def test_every_input_row_is_accounted_for(spark):
    sources = read_sources(spark, data_dir("odd"))
    for table, (clean, quarantined, copies) in clean_sources(sources).items():
        removed = copies.agg(F.coalesce(F.sum("removed_copies"), F.lit(0))).first()[0]
        assert clean.count() + quarantined.count() + removed == sources[table].count(), table
