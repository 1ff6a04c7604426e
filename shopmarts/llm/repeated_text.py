"""Remove text that repeats earlier text, byte by byte, across all documents.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a document with a
smaller doc_id, or before in the same one. Comparing all such strings of a corpus would take a row
per byte, so strings are first grouped by a mark that they carry in themselves: the smallest hash of
their shorter stretches. Equal strings have equal marks, and neighbouring strings mostly share
theirs, so a document becomes runs of neighbouring strings with one mark.

1. Runs whose mark occurs once in all repeat nothing and are dropped; these are nearly all.
2. Of runs that are equal from end to end, all but the first are removed whole.
3. First runs that share a mark, but not the whole run, stand at the edges of repeated passages;
   others hold their mark twice and may repeat themselves. Their strings stay open.

This is done with short stretches for whole texts, with longer ones for what is left open, and at
last string by string. Minima and counts are combined before each shuffle, so a passage that is in
every document costs one row per task. Positions are numbers that ascend with doc_id and place,
which makes "earlier" a comparison of two numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.words import ByteHashes, slices, utf8
from shopmarts.session import drop_dir, fresh_dir, short_shuffles

LENGTH = 100
# Lengths of the stretches that marks are chosen from, for strings of LENGTH bytes.
GRAMS = (40, 88, 100)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each document's place: its partition, and the bytes and documents before it there."""
    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        _, offsets = utf8(batch.column("body"))
        yield pa.RecordBatch.from_arrays([pa.array(offsets[:-1] - offsets[0] + np.arange(batch.num_rows) + place), *batch.columns],
                                         names=["place", *batch.schema.names])
        place += int(offsets[-1] - offsets[0]) + batch.num_rows


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _marks(data: np.ndarray, length: int, gram: int) -> tuple[ByteHashes, np.ndarray, np.ndarray]:
    """The mark of every string of ``length`` bytes, and the hashes it is chosen from."""
    hashes = ByteHashes(data)
    grams = hashes.all(gram)
    return hashes, window_minima(grams, length - gram + 1).view(np.int64), grams.view(np.int64)


def _recurs(grams: np.ndarray, mark: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each run holds its mark more than once, as it does if a string recurs within it."""
    before = np.cumsum(size) - size
    at = np.arange(int(size.sum())) + np.repeat(start - before, size)
    return np.add.reduceat(grams[at] == np.repeat(mark, size), before, dtype=np.int64) > 1


RUN = "mark long, run long, place long, start long, strings long, recurs boolean"


def _listed(cuts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (start, strings) of the rows' cuts, and where each row's begin; NULL has none."""
    ends = np.cumsum(np.asarray(cuts.value_lengths().fill_null(0)), dtype=np.int64)
    flat = cuts.flatten()
    return np.asarray(flat.field("start")), np.asarray(flat.field("strings")), np.append(0, ends)


def _strings(offsets: np.ndarray, cuts: pa.ListArray | None, length: int) -> np.ndarray:
    """Where strings start that lie in one document and, if given, in its ``cuts``."""
    if cuts is None:
        start, size = offsets[:-1], np.maximum(0, np.diff(offsets) - length + 1)
    else:
        start, size, rows = _listed(cuts)
        start = start + np.repeat(offsets[:-1], np.diff(rows))
    return np.arange(int(size.sum())) + np.repeat(start - (np.cumsum(size) - size), size)


def _runs(length: int, gram: int):
    """Runs of neighbouring strings with one mark; with ``gram`` = ``length`` every string alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("body"))
            places = np.asarray(batch.column("place"))
            cuts = batch.column("cuts") if "cuts" in batch.schema.names else None
            for a, b in slices(offsets):
                own = offsets[a:b + 1] - offsets[a]
                at = _strings(own, None if cuts is None else cuts.slice(a, b - a), length)
                if not len(at):
                    continue
                hashes, marks, grams = _marks(data[int(offsets[a]):int(offsets[b])], length, gram)
                row, mark = np.searchsorted(own, at, "right") - 1, marks[at]
                edge = np.ones(len(at) + 1, bool)
                if gram < length:
                    edge[1:-1] = (mark[1:] != mark[:-1]) | (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])
                edge = np.flatnonzero(edge)
                first, strings = edge[:-1], np.diff(edge)
                start, row, mark = at[first], row[first], mark[first]
                recurs = _recurs(grams, mark, start, strings + length - gram)
                yield pa.RecordBatch.from_arrays([
                    pa.array(mark), pa.array(hashes.of(start, start + strings - 1 + length).view(np.int64)),
                    pa.array(places[a:b][row]), pa.array(start - own[row]), pa.array(strings), pa.array(recurs)],
                    names=["mark", "run", "place", "start", "strings", "recurs"])
    return run


def _cut(length: int):
    """Removes the bytes that the strings in ``cuts`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, strings, rows = _listed(batch.column("cuts"))
            kept, sizes, spans, counts = [], [], [np.zeros((0, 2), np.int64)], []
            for n, value in enumerate(batch.column("body")):
                body = value.as_py()
                start = starts[rows[n]:rows[n + 1]]
                sizes.append(len(body))
                counts.append(0)
                if len(start):
                    order = np.argsort(start, kind="stable")
                    start = start[order]
                    end = np.maximum.accumulate(start + strings[rows[n]:rows[n + 1]][order] - 1 + length)
                    apart = np.flatnonzero(start[1:] > end[:-1])
                    own = np.column_stack([start[np.append(0, apart + 1)], end[np.append(apart, len(end) - 1)]])
                    edges = [0, *own.ravel().tolist(), len(body)]
                    body = b"".join([body[a:b] for a, b in zip(edges[::2], edges[1::2])])
                    spans.append(own)
                    counts[-1] = len(own)
                kept.append(body)
            own = np.concatenate(spans)
            places = pa.StructArray.from_arrays([pa.array(own[:, 0]), pa.array(own[:, 1])], ["start", "end"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), places),
                pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``docs`` (doc_id, text).

    ``removed`` lists the removed stretches of the text's UTF-8 bytes as (start, end), end
    exclusive, and ``kept`` holds the remaining bytes. A NULL or empty text has neither. Rows that
    repeat a doc_id count as documents of their own, one after another; NULL ids come first. An
    empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "repeats")
    with short_shuffles(spark):
        body = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
        (docs.select(F.col("doc_id").cast("long"), body.alias("body"))
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(_number, "place long, doc_id long, body binary").write.parquet(f"{work}/texts"))
        texts = spark.read.parquet(f"{work}/texts")
        open_texts = texts.select("place", "body")
        for level, gram in enumerate(GRAMS):
            open_texts = _resolve(open_texts, texts, length, min(gram, length), f"{work}/{level}")
        removed = [spark.read.parquet(f"{work}/{level}/removed") for level in range(len(GRAMS))]
        (reduce(DataFrame.unionByName, removed).groupBy("place")
         .agg(F.collect_list(F.struct("start", "strings")).alias("cuts")).write.parquet(f"{work}/cuts"))
        for level in range(len(GRAMS)):
            drop_dir(spark, f"{work}/{level}")
    cuts = spark.read.parquet(f"{work}/cuts")
    return texts.join(cuts, "place", "left").select("doc_id", "body", "cuts").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def _resolve(open_texts: DataFrame, texts: DataFrame, length: int, gram: int, folder: str) -> DataFrame:
    """Store the runs that are equal to earlier ones; returns the texts with the runs left open."""
    spark = texts.sparkSession
    runs = open_texts.mapInArrow(_runs(length, gram), RUN)
    common = (runs.groupBy("mark").agg(F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("held"))
              .where("held > 1").drop("held"))
    runs.join(common, "mark").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    at = F.col("place") + F.col("start")
    key = ["mark", "run", "strings"]
    (runs.groupBy(*key).agg(F.min(F.struct(at.alias("at"), "place", "start")).alias("first"),
                            F.max("recurs").alias("recurs")).write.parquet(f"{folder}/first"))
    first = spark.read.parquet(f"{folder}/first")
    (runs.join(first.select(*key, "first.at"), key).where(at > F.col("at"))
     .select("place", "start", "strings").write.parquet(f"{folder}/removed"))
    if gram == length:
        return texts.limit(0)
    mixed = (first.groupBy("mark").agg(F.count("*").alias("runs"), F.max("recurs").alias("recurs"))
             .where("runs > 1 or recurs").select("mark"))
    cuts = (first.join(mixed, "mark").select("first.place", "first.start", "strings").groupBy("place")
            .agg(F.sort_array(F.collect_list(F.struct("start", "strings"))).alias("cuts")))
    cuts.write.parquet(f"{folder}/open")
    return texts.join(spark.read.parquet(f"{folder}/open"), "place").select("place", "body", "cuts")


def removal_digests(removed: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of documents without their repeats."""
    return removed.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that came before."""
    return removal_digests(remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet")))
