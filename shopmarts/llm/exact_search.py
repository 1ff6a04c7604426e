"""Exact top-k inner products over norm-sorted vectors.

All vectors are turned by the singular vectors of the whole table, so that the first
coordinates hold most of their length. Candidates come by descending length. Their products
are summed some coordinates at a time; by Cauchy-Schwarz the rest adds at most the product of
the remaining lengths, and a pair that can't reach the query's k-th best is given up. Once the
longest vector left can't reach any query's k-th best, the search ends. Survivors are scored
in whole numbers, so the turn's rounding decides nothing.

Queries are split into blocks and candidates into stripes of bounded size; a task searches one
stripe for one block, and the stripes' best lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.vectors import Best, matrix, pair_products, ranked, search_groups, share, usable_vectors
from shopmarts.session import fresh_dir

SCALE = 256
QUERY_BLOCK = 1024
STRIPE = 8192


def _products(width: int):
    """Sums of all products of two coordinates over the partition's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column("whole"), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])
    return run


def _singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, from its width x width product matrix."""
    cells = (vectors.select("whole").mapInArrow(_products(width), "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    square = np.zeros(width * width)
    for cell, value in cells:
        square[cell] = value
    return np.linalg.eigh(square.reshape(width, width))[1][:, ::-1].copy()


def _search(turn: np.ndarray, k: int):
    width = len(turn)
    stages = sorted({max(1, width * part // 8) for part in (2, 4, 6, 7)} | {width})

    def lengths(turned: np.ndarray) -> np.ndarray:
        """What is left of each row's length from each stage on."""
        rest = np.cumsum((turned ** 2)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.append(rest, np.zeros((len(rest), 1)), axis=1))

    def search(queries: list[pa.RecordBatch], candidates: Iterator[pa.RecordBatch]) -> Best:
        whole = np.concatenate([matrix(q.column("whole"), width) for q in queries])
        ids = np.concatenate([np.asarray(q.column("vec_id")) for q in queries])
        query = whole @ turn
        left = lengths(query)
        best = Best(len(ids), k, np.int64)
        step = 64
        for batch in candidates:
            start = 0
            while start < batch.num_rows:
                part = batch.slice(start, step)
                start, step = start + step, min(2 * step, 2048)
                other, names = matrix(part.column("whole"), width), np.asarray(part.column("vec_id"))
                turned = other @ turn
                rest = lengths(turned)
                slack = 1 + 1e-9 * left[:, :1] * rest[:, 0].max()  # rounding of the turned sums
                need = best.least[:, None] - slack
                if (left[:, :1] * rest[:, 0].max() < need).all():
                    return best
                alive, total, begin = ids[:, None] != names, np.zeros((len(ids), len(names))), 0
                for end in stages:
                    total += query[:, begin:end] @ turned[:, begin:end].T
                    alive &= total + left[:, end:end + 1] * rest[:, end] >= need
                    begin = end
                i, j = np.nonzero(alive)
                best.add(i, names[j], pair_products(whole, other, i, j))
        return best
    return search


def largest_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): for every vector that meets ``queries``, the ``k``
    other vectors with the greatest inner product, ties to the smaller vec_id.

    Components count as floor(scale * x). Which rows take part, and how repeated ids count, is
    stated at ``usable_vectors``; vectors shorter than the longest end in zeros. A query with
    fewer than ``k`` others gets all. An empty table gives an empty result. Other columns are
    ignored. Products are summed as 64-bit numbers, which components under 2**28 never exceed.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "whole-vectors")
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    (usable_vectors(vectors).select("vec_id", whole.alias("whole"), queries.alias("asks"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    count, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("whole"))).first()
    stripes, blocks = max(1, -(-count // STRIPE)), max(1, -(-asked // QUERY_BLOCK))
    turn = _singular_vectors(rows, width or 1)
    length = F.aggregate("whole", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    candidates = rows.select(
        share("vec_id", stripes).alias("stripe"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(0).alias("query"), "vec_id", "whole", (-length).alias("order"))
    asking = rows.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), share("vec_id", blocks).alias("block"),
        F.lit(1).alias("query"), "vec_id", "whole", F.lit(0.0).alias("order"))
    found = search_groups(candidates.unionByName(asking), ["stripe", "block"], "long", _search(turn, k))
    return ranked(found, k)


def exact_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the greatest inner product for every 50th vector."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return largest_products(vectors, F.col("vec_id") % 50 == 0)
