"""Shared parts of the vector searches: usable rows, arrays in tasks and running best lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score "


def usable_vectors(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """(vec_id, vector) of all rows with an id and finite components only.

    NULL and empty vectors and those with a NULL, NaN or infinite component are left out,
    with ``nonzero`` also those of length zero. Rows that repeat a vec_id count as one: the
    greatest of their vectors in array order.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    if nonzero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List rows as a matrix; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    values = np.asarray(column.flatten())
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), values.dtype)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


class Best:
    """Each query's ``k`` best (score, id), greatest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int, kind: type):
        self.k = k
        self.query, self.ids, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
        self.least = np.full(queries, -np.inf)  # what a new score has to reach

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.ids, ids])
        score = np.concatenate([self.score, score])
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, place, query = order[place < self.k], place[place < self.k], query[place < self.k]
        self.query, self.ids, self.score = query, ids[order], score[order]
        last = place == self.k - 1
        self.least[query[last]] = self.score[last]


def pair_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of chosen row pairs, each summed alike, so equal vectors score equal."""
    out = np.empty(len(i), a.dtype)
    for s in range(0, len(i), 20_000):
        out[s:s + 20_000] = (a[i[s:s + 20_000]] * b[j[s:s + 20_000]]).sum(axis=1)
    return out


def search_groups(rows: DataFrame, keys: list[str], kind: str,
                  search: Callable[[list, Iterator[pa.RecordBatch]], Best]) -> DataFrame:
    """(query_id, vec_id, score) found in each group of ``rows`` by ``keys``.

    Rows have ``query`` (1 for a query, 0 for a candidate), ``vec_id`` and what ``search``
    reads. It gets the group's queries and then its candidates batch by batch, by ``order``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                if batch.num_rows:
                    key = np.stack([np.asarray(batch.column(k)) for k in [*keys, "query"]])
                    cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
                    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                        yield tuple(key[:-1, a].tolist()), bool(key[-1, a]), batch.slice(a, b - a)

        def result(ids: np.ndarray, best: Best) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[best.query]), pa.array(best.ids), pa.array(best.score)], names=["query_id", "vec_id", "score"])

        stream, waiting = parts(), None
        part = next(stream, None)
        while part:
            key, queries, candidates = part[0], [], False

            def others() -> Iterator[pa.RecordBatch]:
                nonlocal part
                while part and part[0] == key:
                    yield part[2]
                    part = next(stream, None)
            while part and part[0] == key and part[1]:
                queries.append(part[2])
                part = next(stream, None)
            if queries:
                found = search(queries, others())
                yield result(np.concatenate([np.asarray(q.column("vec_id")) for q in queries]), found)
            for _ in others():
                pass
    order = [*keys, F.col("query").desc(), "order"]
    return (rows.repartition(*keys).sortWithinPartitions(*order)
            .mapInArrow(run, RESULT + kind))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of what the groups found."""
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def share(column: str, parts: int) -> Column:
    """A row's place among ``parts`` equal shares."""
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
