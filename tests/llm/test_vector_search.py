"""Vector searches against all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmarts.llm.curve_search import nearest_on_curves
from shopmarts.llm.exact_search import largest_products

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(4)
    rows = [(i, random.normal(size=16).round(3).tolist(), 0) for i in range(400)]
    rows += [(400 + i, rows[i][1], 0) for i in range(30)]
    rows += [(500, None, 0), (501, [math.nan] * 16, 0), (502, [None] * 16, 0), (503, [0.0] * 16, 0), (504, [1.0, 2.0], 0),
             (505, [], 0), (None, [1.0] * 16, 0), (7, rows[7][1], 0)]
    return spark.createDataFrame(rows, SCHEMA)


def nearest(vectors, k, step, change):
    found = {}
    for vec_id, vector, _ in vectors.collect():
        if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            found[vec_id] = change(np.array(vector + [0.0] * (16 - len(vector))))
    for query in (i for i in found if i % step == 0):
        scores = sorted((-float(found[query] @ v), i) for i, v in found.items() if i != query)[:k]
        yield from ((query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores))


def test_exact_search(vectors):
    got = largest_products(vectors, F.col("vec_id") % 50 == 0, 5).collect()
    assert sorted(map(tuple, got)) == sorted(nearest(vectors, 5, 50, lambda v: np.floor(256 * v)))


def test_curve_search_recall(vectors):
    got = {(r.query_id, r.vec_id) for r in nearest_on_curves(vectors, F.col("vec_id") % 20 == 0, 20).collect()}
    want = {(q, i) for q, _, i, _ in nearest(vectors, 20, 20, lambda v: v)}
    assert len(got & want) >= 0.9 * len(want)


def test_empty_table(vectors):
    assert largest_products(vectors.limit(0), F.lit(True)).count() == 0
    assert nearest_on_curves(vectors.limit(0), F.lit(True)).count() == 0


def test_curve_search_recall_of_mixed_lengths(spark):
    random = np.random.default_rng(8)
    rows = random.normal(size=(4000, 32)) * np.exp(random.normal(size=(4000, 1)) * 0.7)
    table = spark.createDataFrame([(i, row) for i, row in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_on_curves(table, F.col("vec_id") % 20 == 0, 20).collect()}
    scores = rows[::20] @ rows.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    want = {(20 * q, i) for q, near in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for i in near}
    assert len(got & want) >= 0.9 * len(want)
