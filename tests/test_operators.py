"""Operators checked against brute force on small rows built here (made up for the
tests), including odd rows: NULLs, ties, repeated keys and late changes."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmarts.operators.changes import apply_changes, version_history
from shopmarts.operators.components import connected_components
from shopmarts.operators.ordered import with_last_marked, with_next, with_previous, with_running
from shopmarts.operators.quality import (
    accepted_values_violations, null_columns, relationship_violations, unique_violations,
)
from shopmarts.operators.ranking import global_row_number, top_k_per_group
from shopmarts.operators.sessions import mark_gap_sessions


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        key = rng.choice([1, 1, 1, 2, 3])          # key 1 is hot
        t = rng.randrange(0, 40)                    # many ties
        rows.append((key, i, t, rng.choice([None, 1, 2, 5])))
    return spark.createDataFrame(rows, "k long, id long, t long, v int")


def test_ordered_scans_match_single_window(spark, events):
    order = [F.col("t"), F.col("id")]
    bucket = (F.col("t") / 7).cast("long")
    got = with_running(events, ["k"], bucket, order, {"run": F.coalesce(F.col("v"), F.lit(0))}, "rn")
    got = with_previous(got, ["k"], bucket, order, ["id"])
    got = with_next(got, ["k"], bucket, order, ["id"])
    got = with_last_marked(got, ["k"], bucket, order, F.col("v") == 5, F.col("t"), "last5")
    w = Window.partitionBy("k").orderBy("t", "id")
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = events.select(
        "k", "id", F.row_number().over(w).cast("long").alias("rn"),
        F.sum(F.coalesce(F.col("v"), F.lit(0))).over(frame).alias("run"),
        F.lag("id").over(w).alias("prev_id"), F.lead("id").over(w).alias("next_id"),
        F.max(F.when(F.col("v") == 5, F.col("t"))).over(frame).alias("last5"))
    cols = ["k", "id", "rn", "run", "prev_id", "next_id", "last5"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_global_row_number_is_a_total_order(spark, events):
    ranked = global_row_number(events, [F.col("t").desc(), F.col("id")], "pos")
    got = [(r.pos, r.id) for r in ranked.collect()]
    want = sorted(events.collect(), key=lambda r: (-r.t, r.id))
    assert sorted(got) == [(i + 1, r.id) for i, r in enumerate(want)]


def test_top_k_per_group(spark, events):
    top = top_k_per_group(events, ["k"], [F.col("t").desc(), F.col("id")], 3)
    got = {(r.k, r["rank"], r.id) for r in top.collect()}
    want = set()
    for k in (1, 2, 3):
        rows = sorted((r for r in events.collect() if r.k == k), key=lambda r: (-r.t, r.id))[:3]
        want |= {(k, i + 1, r.id) for i, r in enumerate(rows)}
    assert got == want


def test_connected_components_follow_chains(spark):
    # a-b share x, b-c share y, d alone, e-f share z
    edges = spark.createDataFrame(
        [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "w"), (5, "z"), (6, "z"), (6, "z")],
        "cid long, email string")
    got = {r.cid: r.component for r in connected_components(edges, "cid", "email").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


STATE = ["v"]


def test_apply_changes_keeps_deletes_and_ignores_replays(spark):
    base = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "id long, v int")
    changes = spark.createDataFrame([
        (1, 5, "U", 11), (1, 5, "U", 11),          # replayed copy
        (2, 9, "D", None), (2, 7, "U", 22),        # older update arrives after the delete
        (4, 3, "I", 40),
    ], "id long, seq long, op string, v int")
    got = {r.id: r.v for r in apply_changes(base, changes, "id", "seq", STATE).collect()}
    assert got == {1: 11, 3: 30, 4: 40}


def test_version_history(spark):
    t = dt.datetime
    base = spark.createDataFrame([(1, 10, t(2024, 1, 1))], "id long, v int, updated_at timestamp_ntz")
    changes = spark.createDataFrame([
        (1, 5, "U", 11, t(2024, 1, 5), t(2024, 1, 5, 0, 0, 1)),
        (1, 5, "U", 11, t(2024, 1, 5), t(2024, 1, 5, 0, 0, 1)),
        (1, 8, "D", None, None, t(2024, 2, 1)),
        (1, 9, "I", 12, t(2024, 3, 1), t(2024, 3, 1)),
    ], "id long, seq long, op string, v int, updated_at timestamp_ntz, commit_ts timestamp_ntz")
    got = sorted(tuple(r) for r in version_history(
        base, changes, "id", "seq", STATE, "updated_at", "commit_ts").collect())
    assert got == [
        (1, 0, 10, t(2024, 1, 1), t(2024, 1, 5), False),
        (1, 5, 11, t(2024, 1, 5), t(2024, 2, 1), False),
        (1, 9, 12, t(2024, 3, 1), None, True),
    ]


def test_gap_sessions_boundary(spark):
    t0 = dt.datetime(2024, 1, 1, 23, 50)
    rows = [(1, 1, t0), (1, 2, t0 + dt.timedelta(minutes=30)),                 # exactly 30 min: same
            (1, 3, t0 + dt.timedelta(minutes=60, microseconds=1)),             # just over: new
            (2, 4, t0), (2, 5, t0)]                                            # ties
    df = spark.createDataFrame(rows, "u long, id long, ts timestamp_ntz")
    got = {r.id: r.session_start for r in mark_gap_sessions(df, "u", "ts", "id").collect()}
    assert got[1] == got[2] == t0 and got[3] == t0 + dt.timedelta(minutes=60, microseconds=1)
    assert got[4] == got[5] == t0


def test_quality_checks(spark):
    df = spark.createDataFrame(
        [(1, "completed"), (1, "Completed"), (1, None), (None, " completed"), (2, "pending")],
        "k long, status string")
    assert [tuple(r) for r in unique_violations(df, "k").collect()] == [(1, 3)]
    assert sorted(tuple(r) for r in accepted_values_violations(df, "status", ["completed", "pending"]).collect()) \
        == [(" completed", 1), ("Completed", 1)]
    assert sorted((r.row_key, r.column_name) for r in null_columns(df, ["k", "status"], "k").collect()
                  if r.row_key is not None) == [(1, "status")]
    parent = spark.createDataFrame([(2,)], "k long")
    assert sorted(r.k for r in relationship_violations(df, "k", parent, "k").collect()) == [1, 1, 1]


def test_csv_binds_by_name_and_fails_fast(spark, tmp_path):
    from shopmarts.sources.csv import read_csv
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text(
        'is_active,signup_date,country,email,customer_name,customer_id\n'
        '1,2024-01-02,X,a@x,"Doe, Jane",4294967295\n'
        ',,,,,7\n')
    rows = read_csv(spark, str(good), "customers").collect()
    assert rows[0].customer_id == 4294967295 and rows[0].customer_name == "Doe, Jane"
    assert rows[1].email is None and rows[1].is_active is None
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "a.csv").write_text("customer_id,customer_name,email,country,signup_date,is_active\n-3,a,b,c,2024-01-01,1\n")
    with pytest.raises(PySparkException):
        read_csv(spark, str(bad), "customers").collect()
    junk = tmp_path / "junk"
    junk.mkdir()
    (junk / "a.csv").write_text("customer_id,customer_name,email,country,signup_date,is_active\n1,a,b,c,not-a-date,1\n")
    with pytest.raises(PySparkException):
        read_csv(spark, str(junk), "customers").collect()


def test_source_gate_stops_on_empty(spark):
    from shopmarts.plans.pipeline import EmptySourceError, source_gate
    one = spark.createDataFrame([(1,)], "x long")
    sources = {"customers": one, "products": one, "shop_orders": one, "order_items": one.limit(0)}
    with pytest.raises(EmptySourceError):
        source_gate(spark, sources)


def test_check_selection(spark):
    from shopmarts.plans.pipeline import run_checks
    from shopmarts.session import fresh_dir
    from shopmarts.sources import read_sources
    from tests.oracle import data_dir
    sources = read_sources(spark, data_dir("sf0.001"))
    report = run_checks(spark, sources, fresh_dir(spark, "checks-test"), tables={"shop_orders"})
    assert {r.table_name for r in report.collect()} == {"shop_orders"} and report.count() == 6
    report = run_checks(spark, sources, fresh_dir(spark, "checks-test"), kinds={"unique"},
                        tables={"customers", "products"})
    assert sorted(r.table_name for r in report.collect()) == ["customers", "products"]
