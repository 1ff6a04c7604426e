"""Mine hard negatives: rows of another label that score nearly as high as a true match.

Every vector is cut into segments, and of each segment the mean and the deviation are kept. The
product of two segments is their means' product plus or minus at most the product of their
deviations, so a few numbers bound a pair's score from both sides. Pairs that can't matter fall
at coarse segments, others at finer ones, and only the rest are scored.

Anchors are searched in blocks of bounded size against the stored table, first for their
positives, then for the negatives that lie just below these. A task reads its part of the
table once and returns only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.vectors import Best, matrix
from shopmarts.session import fresh_dir

SCALE = 256
ANCHOR_BLOCK = 8192
SEGMENTS = (4, 16)  # per vector, from coarse to fine
_ROWS = 512
_EXACT = 2.0 ** 53  # below it, sums of whole numbers are exact in double precision
_FOUND = "list long, vec_id long, score long"


def summaries(rows: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each row's segments, scaled so that the sum of products of two
    rows' means, plus or minus that of their deviations, bounds the rows' inner product."""
    cuts = np.linspace(0, rows.shape[1], min(segments, rows.shape[1]) + 1).astype(int)
    sizes = np.diff(cuts)
    sums = np.add.reduceat(rows, cuts[:-1], axis=1)
    squares = np.add.reduceat(rows ** 2, cuts[:-1], axis=1)
    means = sums / np.sqrt(sizes)
    return means, np.sqrt(np.maximum(squares - means ** 2, 0))


class Anchors:
    """A block of anchors and, per anchor, the range of scores that is still of use."""

    def __init__(self, whole: np.ndarray, segments: tuple[int, ...]):
        self.whole, self.segments = whole, segments
        self.values = whole.astype(float)
        self.levels = [summaries(self.values, s) for s in segments]
        self.length = np.sqrt((self.values ** 2).sum(axis=1))

    def pairs(self, other: np.ndarray, wanted: np.ndarray, least: np.ndarray,
              most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of the ``wanted`` pairs whose score may lie in the anchor's range."""
        values = other.astype(float)
        length = np.sqrt((values ** 2).sum(axis=1))
        slack = 1e-9 * self.length * length.max(initial=0) + 1e-6  # rounding of the bounds
        low, high = (least - slack)[:, None], (most + slack)[:, None]
        i, j = np.arange(len(self.whole)), np.arange(len(other))
        for segments, (means, deviations) in zip(self.segments, self.levels):
            if not wanted.size:
                break
            own_means, own_deviations = summaries(values[j], segments)
            middle, spread = means[i] @ own_means.T, deviations[i] @ own_deviations.T
            wanted = wanted & (middle + spread >= low[i]) & (middle - spread <= high[i])
            rows, columns = wanted.any(axis=1), wanted.any(axis=0)
            i, j, wanted = i[rows], j[columns], wanted[rows][:, columns]
        if self.length.max(initial=0) * length.max(initial=0) < _EXACT:
            score = (self.values[i] @ values[j].T).astype(np.int64)
        else:
            score = self.whole[i] @ other[j].T
        a, b = np.nonzero(wanted & (score >= least[i][:, None]) & (score <= most[i][:, None]))
        return i[a], j[b], score[a, b]


def _result(best: Best) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.ids), pa.array(best.score)],
                                      names=["list", "vec_id", "score"])


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield (matrix(part.column("whole"), width), *(np.asarray(part.column(c)) for c in ("row", "vec_id", "label")))


def _positives(anchors: pa.Table, width: int, count: int, segments: tuple[int, ...]):
    """Per anchor the task's best other rows of its label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Anchors(matrix(anchors["whole"], width), segments)
        row, label = np.asarray(anchors["row"]), np.asarray(anchors["label"])
        best, most = Best(len(row), count, np.int64), np.full(len(row), np.inf)
        for whole, rows, ids, labels in _parts(batches, width):
            wanted = (label[:, None] == labels) & (row[:, None] != rows)
            i, j, score = block.pairs(whole, wanted, best.least, most)
            best.add(i, ids[j], score)
        yield _result(best)
    return run


def _negatives(anchors: pa.Table, anchor: np.ndarray, goal: np.ndarray, width: int, count: int, percent: int,
               segments: tuple[int, ...]):
    """Per positive (the ``anchor`` it belongs to and its score, ``goal``) the task's best rows
    of another label from ``percent`` of the goal up to the goal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, label = Anchors(matrix(anchors["whole"], width), segments), np.asarray(anchors["label"])
        floor = -(-percent * goal // 100)
        most = np.full(len(label), -np.inf)
        np.maximum.at(most, anchor, goal)
        order = np.argsort(anchor, kind="stable")
        first, last = (np.searchsorted(anchor[order], np.arange(len(label)), side) for side in ("left", "right"))
        best = Best(len(goal), count, np.int64)
        for whole, _, ids, labels in _parts(batches, width):
            least = np.full(len(label), np.inf)
            np.minimum.at(least, anchor, np.maximum(floor, best.least))
            i, j, score = block.pairs(whole, label[:, None] != labels, least, most)
            for place in range(int((last - first).max(initial=0))):  # each anchor's positives in turn
                has = np.flatnonzero(first[i] + place < last[i])
                positive = order[first[i[has]] + place]
                fits = (score[has] >= np.maximum(floor, best.least)[positive]) & (score[has] <= goal[positive])
                best.add(positive[fits], ids[j[has[fits]]], score[has[fits]])
        yield _result(best)
    return run


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("list").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = SCALE, block: int = ANCHOR_BLOCK, segments: tuple[int, ...] = SEGMENTS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Every row that meets ``anchors`` has as positives its ``positives`` best other rows of the
    same label. For each of them, the ``negatives`` best rows of another label are returned whose
    score is at most the positive's and at least ``percent`` of it; fewer where there are fewer.
    Scores are inner products of components floor(scale * x); ties go to the smaller vec_id.

    Rows with a NULL vec_id, label or vector, an empty vector or a component that is NULL, NaN or
    infinite take no part. Exact copies of a row count once; rows that share only their vec_id
    are rows of their own. Shorter vectors end in zeros. Other columns are ignored, and an
    empty table gives an empty result. Anchors are handed to the tasks in blocks of about
    ``block``. Sums are exact while they stay below 2**63.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "labelled-vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
     .select("vec_id", "label", whole.alias("whole"), F.coalesce("anchor", F.lit(False)).alias("anchor")).distinct()
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    asked, width = stored.agg(F.count_if("anchor"), F.max(F.size("whole"))).first()
    blocks = -(-asked // block)
    results = fresh_dir(spark, "hard-negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for number in range(blocks):
        share = F.pmod(F.xxhash64("row"), F.lit(blocks)) == number
        own = stored.where(F.col("anchor") & share).select("row", "vec_id", "label", "whole").toArrow()
        if not own.num_rows:
            continue
        near = _best(stored.mapInArrow(_positives(own, width, positives, segments), _FOUND), positives).toArrow()
        anchor, goal = np.asarray(near["list"]), np.asarray(near["score"])
        ids = pa.table({"list": np.arange(len(goal)), "anchor_id": np.asarray(own["vec_id"])[anchor],
                        "positive_id": near["vec_id"], "positive_score": goal})
        search = _negatives(own, anchor, goal, width, negatives, percent, segments)
        (_best(stored.mapInArrow(search, _FOUND), negatives).join(spark.createDataFrame(ids), "list")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(results))
    return spark.read.schema(schema).parquet(results) if blocks else spark.createDataFrame([], schema)
