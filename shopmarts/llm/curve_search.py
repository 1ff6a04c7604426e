"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected on a few random directions, shifted, and ordered along a Hilbert curve;
this is repeated for ``CURVES`` projections. Each order is cut into ``RANGES`` ranges of equal
size. A query is compared with its own range and ``REACH`` ranges to either side, and
the curves' best lists are merged. Scores are inner products of the original vectors.

A candidate's length is turned into one more coordinate before projecting. A query is placed by
its direction, with 0 as that coordinate, so whatever its own length, the nearest in the longer
space is the candidate with the greatest inner product.

Recall depends on the share of vectors that the windows cover. The defaults reach 0.94 on
vectors without structure, where no order can help much; for embeddings that form
clusters, fewer curves or more ranges give the same recall for less work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.hilbert import hilbert_keys
from shopmarts.llm.vectors import Best, matrix, pair_products, ranked, search_groups, share, usable_vectors
from shopmarts.session import fresh_dir

CURVES = 12
RANGES = 24
REACH = 1
DIMENSIONS = 8
BITS = 6
QUERY_BLOCK = 1024
STRIPE = 8192


def _projections(width: int, curves: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions and shifts for each curve."""
    random = np.random.default_rng(11)
    size = min(DIMENSIONS, width + 1)
    turns = [np.linalg.qr(random.normal(size=(width + 1, size)))[0] for _ in range(curves)]
    return np.stack(turns), random.uniform(0, 1, (curves, size))


def _keys(width: int, longest: float, curves: int):
    turns, shifts = _projections(width, curves)
    # Projections of vectors of one length spread by about 1 / sqrt(width) of it.
    cell = 8 / np.sqrt(width + 1) / (1 << BITS)

    def place(rows: np.ndarray, last: np.ndarray) -> np.ndarray:
        rows = np.column_stack([rows, last])
        keys = [hilbert_keys(np.clip((rows @ turn) / cell + (1 << BITS - 1) + shift, 0, (1 << BITS) - 1), BITS)
                for turn, shift in zip(turns, shifts)]
        return np.stack(keys, axis=1).ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            asks = np.asarray(batch.column("asks").fill_null(False))
            asking = rows[asks] / np.abs(rows[asks]).max(axis=1, keepdims=True)
            asking /= np.sqrt((asking ** 2).sum(axis=1, keepdims=True))
            rows = rows / longest
            ends = [np.arange(len(rows) + 1) * curves, np.append(0, np.cumsum(asks)) * curves]
            keys = [place(rows, np.sqrt(np.maximum(0, 1 - (rows ** 2).sum(axis=1)))), place(asking, np.zeros(len(asking)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"),
                 *[pa.ListArray.from_arrays(pa.array(end, pa.int32()), pa.array(own)) for end, own in zip(ends, keys)]],
                names=["vec_id", "vector", "keys", "query_keys"])
    return run


def _search(width: int, k: int):
    def search(queries: list[pa.RecordBatch], candidates: Iterator[pa.RecordBatch]) -> Best:
        query = np.concatenate([matrix(q.column("vector"), width) for q in queries])
        ids = np.concatenate([np.asarray(q.column("vec_id")) for q in queries])
        best = Best(len(ids), k, np.float64)
        for batch in candidates:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                other, names = matrix(part.column("vector"), width), np.asarray(part.column("vec_id"))
                score = query @ other.T
                score[ids[:, None] == names] = -np.inf
                need = best.least
                if len(names) > k:
                    need = np.maximum(need, np.partition(score, len(names) - k, axis=1)[:, -k])
                slack = 1e-12 * np.abs(query).sum(axis=1) * np.abs(other).max()
                i, j = np.nonzero((score >= (need - slack)[:, None]) & (score > -np.inf))
                best.add(i, names[j], pair_products(query, other, i, j))
        return best
    return search


def nearest_on_curves(vectors: DataFrame, queries: Column, k: int = 20, curves: int = CURVES,
                      ranges: int = RANGES, reach: int = REACH) -> DataFrame:
    """(query_id, rank, vec_id, score): for every vector that meets ``queries``, the ``k``
    others found with the greatest inner product, ties to the smaller vec_id.

    Which rows take part, and how repeated ids count, is stated at ``usable_vectors``; vectors of
    length zero take no part, and those shorter than the longest end in zeros. A query whose
    ranges hold fewer than ``k`` others gets those. An empty table gives an empty result.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    work = fresh_dir(spark, "curves")
    usable_vectors(vectors, nonzero=True).withColumn("asks", queries).write.parquet(f"{work}/vectors")
    rows = spark.read.parquet(f"{work}/vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, asked, width, longest = rows.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(length)).first()
    rows.mapInArrow(_keys(width or 1, longest or 1.0, curves), "vec_id long, vector array<double>, "
                    "keys array<long>, query_keys array<long>").write.parquet(f"{work}/keys")
    keyed = spark.read.parquet(f"{work}/keys")
    # A small table is one range, so that every query meets k others.
    ranges = max(1, min(ranges, count // (4 * k)))
    edges = [[] for _ in range(curves)]
    if ranges > 1:
        steps = [n / ranges for n in range(1, ranges)]
        found = keyed.agg(*[F.percentile_approx(F.col("keys")[c], steps, 10_000) for c in range(curves)]).first()
        edges = [sorted(set(cuts)) for cuts in found]
    cuts = F.array(*[F.array(*[F.lit(x) for x in own]).cast("array<long>") for own in edges])

    def placed(keys: str) -> DataFrame:
        rows = keyed.select("vec_id", "vector", F.posexplode(keys).alias("curve", "key"))
        return rows.withColumn("range", F.size(F.filter(cuts[F.col("curve")], lambda cut: cut < F.col("key"))))
    stripes = max(1, -(-count // (ranges * STRIPE)))
    blocks = max(1, -(-asked * (2 * reach + 1) // (ranges * QUERY_BLOCK)))
    candidates = placed("keys").select(
        "curve", "range", share("vec_id", stripes).alias("stripe"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(0).alias("query"), "vec_id", "vector")
    asking = (placed("query_keys")
              .withColumn("range", F.explode(F.sequence(F.col("range") - reach, F.col("range") + reach)))
              .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
              .select("curve", "range", "stripe", share("vec_id", blocks).alias("block"), F.lit(1).alias("query"), "vec_id", "vector"))
    both = candidates.unionByName(asking).withColumn("order", F.col("vec_id"))
    return ranked(search_groups(both, ["curve", "range", "stripe", "block"], "double", _search(width or 1, k)), k)


def curve_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_on_curves(vectors, F.col("vec_id") % 20 == 0)
