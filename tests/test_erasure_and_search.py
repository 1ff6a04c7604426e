"""Erasure that is stopped and run again, and search terms with odd escapes."""

import datetime as dt
import glob
import urllib.parse

import pyarrow.parquet as pq
import pytest

from shopmarts import jobs
from shopmarts.plans import activity, erasure
from shopmarts.session import fresh_dir
from shopmarts.sources.tables import schema_of
from shopmarts.streaming.leveled import LeveledTable
from tests.oracle import data_dir

T = dt.datetime(2025, 1, 1)


class Stopped(Exception):
    """A stop in the middle of the job."""


@pytest.fixture
def stored(spark):
    """Two small tables; the people in them are made up for the test."""
    folder = fresh_dir(spark, "erasure-test")
    people = [(1, "Ann", "a@x.org"), (2, "Ann B", " A@X.org"), (3, "Bob", "b@x.org"), (4, None, None), (3, "Bob", "b@x.org"),
              (None, "Zoe", "z@x.org")]
    customers = spark.createDataFrame([(*p, "DE", None, 1) for p in people], schema_of("customers"))
    customers.write.parquet(f"{folder}/customers")
    facts = [(i, *people[i % 6], 202500 + i % 3 if i % 4 else None) for i in range(40)]
    (spark.createDataFrame(facts, "order_id long, customer_id long, customer_name string, email string, ym int")
     .write.partitionBy("ym").parquet(f"{folder}/fct_orders"))
    seen = spark.createDataFrame([(i, u) for i, u in enumerate([1, 2, 3, 3, None, 9])], "activity_id long, user_id long")
    seen.write.parquet(f"{folder}/user_activities")
    tables = tuple(t for t in erasure.TABLES if t.name != "dim_customers")
    tables = tuple(t if t.name != "fct_orders" else erasure.StoredTable("fct_orders", partition="ym", sorted_by=("ym", "order_id"))
                   for t in tables)
    return folder, customers, facts, tables, spark.createDataFrame([(2,), (4,), (77,), (None,)], "customer_id long")


def check_erased(spark, stored, report):
    folder, customers, facts, _, _ = stored
    assert sorted(map(tuple, report.collect())) == [
        ("customers", 6, 3, 6), ("fct_orders", 40, sum(f[1] in (1, 2, 4) for f in facts), 40), ("user_activities", 6, 2, 4)]

    def erased(row):
        return (*row[:-3], "erased", f"erased-{row[-4]}", row[-1]) if row[-4] in (1, 2, 4) else tuple(row)
    got = spark.read.parquet(f"{folder}/fct_orders").select("order_id", "customer_id", "customer_name", "email", "ym").collect()
    assert sorted(map(tuple, got)) == sorted(erased(f) for f in facts)
    assert sorted(str(r.user_id) for r in spark.read.parquet(f"{folder}/user_activities").collect()) == ["3", "3", "9", "None"]
    for file in glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(file).read().to_pydict()
        assert not {"Ann", "Ann B"} & set(table.get("customer_name", [])), file
        assert not {"a@x.org", " A@X.org"} & set(table.get("email", [])), file


def test_erasure(spark, stored):
    folder, _, _, tables, requested = stored
    check_erased(spark, stored, erasure.erase_customers(spark, requested, folder, f"{folder}/work", tables))
    check_erased(spark, stored, erasure.erase_customers(spark, requested, folder, f"{folder}/work", tables))


@pytest.mark.parametrize("step", ["customers.rows", "customers.replaced", "fct_orders.rows", "fct_orders.replaced",
                                  "user_activities.replaced"])
def test_erasure_finishes_after_a_stop(spark, stored, step, monkeypatch):
    folder, _, _, tables, requested = stored
    once = erasure._once

    def stopping(session, path, store):
        if path.endswith(step):
            store()  # done, but not marked as done
            if step == "customers.replaced":  # half of the table is missing
                session.read.schema(schema_of("customers")).parquet(f"{folder}/work/customers.rows").limit(2).write.mode(
                    "overwrite").parquet(f"{folder}/customers")
            raise Stopped
        once(session, path, store)
    monkeypatch.setattr(erasure, "_once", stopping)
    with pytest.raises(Stopped):
        erasure.erase_customers(spark, requested, folder, f"{folder}/work", tables)
    monkeypatch.setattr(erasure, "_once", once)
    check_erased(spark, stored, erasure.erase_customers(spark, requested, folder, f"{folder}/work", tables))


def decoded(url):
    """The term of a search address, decoded byte by byte."""
    if not url or not url.startswith("/search?"):
        return None
    query = url[len("/search?"):].split("#")[0]
    value = next((p[2:] for p in query.split("&") if p.startswith("q=")), "").split("?")[0].replace("+", " ")
    if any(len(p) < 2 or not set(p[:2]) <= set("0123456789abcdefABCDEF") for p in value.split("%")[1:]):
        return None
    try:
        return " ".join(urllib.parse.unquote_to_bytes(value).decode().lower().split()) or None
    except UnicodeDecodeError:
        return None


def test_search_term_decoding(spark):
    urls = ["/search?q=Red+Shoes", "/search?q=%20caf%C3%A9%20%20au lait ", "/search?q=caf%E9", "/search?q=100%", "/search?q=%zz", "/search?q=%+1",
            "/search?q=", "/search?q=+%20", "/search?p=1&q=a&q=b", "/search?xq=1", "/search?q=%41%62c#q=z", "/search?q=a?b", "/search", None,
            "/search?q=%E3%83%8E%E3%83%BC", "/search?q=ÉCRAN%25", "/search?q=%2541", "/search?q=%C0%80", "/search?q=a%0Ab%09c", "/search?#&q=x",
            "/search?q=%C2%A0x", "/search?q=日本%F0%9F%98%80", "/search?q=%ED%A0%80", "/products/1?q=a"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    got = {r.i: r.term for r in rows.select("i", activity.search_term(rows.url).alias("term")).collect()}
    assert got == {i: decoded(u) for i, u in enumerate(urls)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_search_terms(spark, dataset):
    src = data_dir(dataset)
    acts = jobs.read_sources(spark, src, ["user_activities"])["user_activities"].toPandas()
    carts = acts[(acts.activity_type == "add_to_cart") & acts.session_id.notna()].groupby("session_id").activity_timestamp.max()
    found = {}
    for r in acts[acts.activity_type == "search"].itertuples():
        if (term := decoded(r.page_url)) is not None:
            entry = found.setdefault(term, [0, set(), {}])
            entry[0] += 1
            entry[1].add(r.user_id)
            if isinstance(r.session_id, str):
                entry[2][r.session_id] = min(entry[2].get(r.session_id, r.activity_timestamp), r.activity_timestamp)
    want = set()
    for term, (n, users, sessions) in found.items():
        filled = sum(s in carts.index and carts[s] >= t for s, t in sessions.items())
        want.add((term, n, len(users), len(sessions), filled, filled / len(sessions) if sessions else None))
    assert set(map(tuple, jobs.search_terms(spark, src).collect())) == want and want


def test_leveled_table_keeps_few_levels(spark):
    path = fresh_dir(spark, "leveled-test")
    table = LeveledTable(spark, path, "k long, v long", lambda rows: rows.groupBy("k").agg({"v": "max"}).toDF("k", "v"))
    assert table.read().count() == 0
    want = {}
    for batch in range(11):
        keys = [batch % 3, batch % 5, 100 + batch]
        for _ in range(2 if batch in (3, 7) else 1):  # a batch that is repeated after a stop
            table.add(spark.createDataFrame([(k, batch) for k in keys], "k long, v long"), batch)
        want |= dict.fromkeys(keys, batch)
        if batch in (0, 3, 6, 7, 10):
            assert dict(map(tuple, table.read().collect())) == want
    assert len(glob.glob(f"{path.removeprefix('file:')}/level-*")) == 4
