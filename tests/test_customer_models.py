"""Recommendations and repurchase scores against what customers did later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.plans import recommend, repurchase
from shopmarts.session import fresh_dir
from tests.oracle import data_dir


def test_recommendations_of_a_small_shop(spark):
    early, late = dt.date(2025, 1, 1), dt.date(2025, 11, 1)
    # Customers 1 to 4 buy tea, 5 to 8 tools; 9 has bought everything.
    rows = [(c, p, "tea", early, "completed") for c, p in [(1, 10), (1, 11), (2, 10), (2, 12), (3, 11), (4, 10), (4, 12)]]
    rows += [(c, p, None, early, "completed") for c, p in [(5, 20), (5, 21), (6, 20), (7, 21), (8, 21)]]
    rows += [(9, p, "tea", early, "completed") for p in (10, 11, 12, 20, 21)] + rows[:3]
    rows += [(1, 99, "tea", late, "completed"), (1, 98, "tea", None, "completed"), (1, 97, "tea", early, "pending"),
             (None, 96, "tea", early, "completed")]
    lines = spark.createDataFrame(rows, "customer_id long, product_id long, category string, order_date date, order_status string")
    got = recommend.recommend_products(lines, dt.date(2025, 10, 1), count=3, groups=2, prior=1.0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.customer_id, r.rank)):
        found.setdefault(r.customer_id, []).append((r.rank, r.product_id, r.score))
    assert set(found) == set(range(1, 9))
    for customer, places in found.items():
        others = {10, 11, 12, 20, 21} - {p for c, p, _, d, s in rows if (c, d, s) == (customer, early, "completed")}
        assert [r for r, _, _ in places] == list(range(1, min(3, len(others)) + 1))
        assert len({p for _, p, _ in places}) == len(places) and {p for _, p, _ in places} <= others
        assert all(a[2] >= b[2] for a, b in zip(places, places[1:]))
    assert found[3][0][1] in (10, 12) and found[6][0][1] == 21
    assert recommend.recommend_products(lines.limit(0), late).count() == 0


def test_recommendations_are_bought_later(spark):
    src = data_dir("sf0.1")
    lines = (jobs.int_order_items_enriched(spark, src).where("order_status = 'completed' and customer_id is not null")
             .select("customer_id", "product_id", "order_date").distinct().toPandas())
    early = lines[lines.order_date < jobs.RECENT_QUARTER]
    later = set(zip(*lines[lines.order_date >= jobs.RECENT_QUARTER][["customer_id", "product_id"]].T.to_numpy()))
    owned = early.groupby("customer_id").product_id.agg(set)
    popular = early.groupby("product_id").customer_id.nunique().reset_index().sort_values(
        ["customer_id", "product_id"], ascending=[False, True]).product_id.tolist()
    plain = 0
    for customer, have in owned.items():
        offered = [p for p in popular[:len(have) + 10] if p not in have][:10]
        plain += sum((customer, p) in later for p in offered)
    got = jobs.product_recommendations(spark, src).collect()
    assert {r.customer_id for r in got} == set(owned.index)
    assert not any(r.product_id in owned[r.customer_id] for r in got)
    hits = sum((r.customer_id, r.product_id) in later for r in got)
    assert plain < 100 or hits >= 0.5 * plain, (hits, plain)


def test_repurchase_scores(spark):
    src = data_dir("sf0.1")
    at = jobs.SCORE_DATE
    orders, activities = (jobs.read_sources(spark, src, [t])[t] for t in ("shop_orders", "user_activities"))
    path = fresh_dir(spark, "test-model")
    # The model and the features must not see anything from the score date on.
    before = orders.where(F.col("order_date") < F.lit(at)), activities.where(F.to_date("activity_timestamp") < F.lit(at))
    repurchase.train_repurchase_model(*before, at, path)
    scores = {r.customer_id: r.score for r in jobs.repurchase_scores(spark, src, model_path=path).collect()}
    assert scores == pytest.approx({r.customer_id: r.score for r in repurchase.score_repurchase(*before, at, path).collect()})
    done = orders.where("status = 'completed' and customer_id is not null and order_date is not null").toPandas()
    count = done[done.order_date < at].groupby("customer_id").order_id.nunique()
    came = set(done[(done.order_date >= at) & (done.order_date < at + dt.timedelta(days=90))].customer_id)
    assert set(scores) == set(count.index) and all(0 <= s <= 1 for s in scores.values())
    share = sum(c in came for c in scores) / len(scores)
    assert abs(sum(scores.values()) / len(scores) - share) <= 0.1

    def ranked(value):
        """Share of pairs in which the customer who came back has the higher value."""
        import pandas as pd
        ranks = pd.Series({c: value[c] for c in scores}).rank()
        back = ranks[[c in came for c in ranks.index]]
        n, m = len(back), len(ranks) - len(back)
        return (back.sum() - n * (n + 1) / 2) / (n * m)
    assert ranked(scores) >= ranked(count) - 0.05
