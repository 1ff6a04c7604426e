"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Every document is a set of word shingles with a signature of ``COORDINATES`` minima. Two
sets agree in a coordinate with a probability equal to their Jaccard similarity. Each
coordinate-value pair is a posting; documents that agree in at least ``LEAST_MATCHES``
coordinates are candidates (a pair at 0.8 is missed with a probability of 4e-7), and
candidates are decided on their full sets.

- Copies of one set are joined first and take part as one document.
- Prefix: a document's postings are ordered from the rarest to the most common. A pair that
  agrees in T of k coordinates shares one of the first k - T + 1, so only those are joined.
  Postings held by one document join nothing, which leaves most documents without any.
- Skip: a prefix posting with over ``LONG_LIST`` documents isn't joined with itself. Its
  documents are put into one cluster instead, whatever their matches.
- Clusters of candidates are compared on full sets in blocks of about ``BLOCK`` documents, so
  a large cluster is spread over many tasks. Documents found to be near copies of
  each other go on as one. A task returns a spanning tree of its links, not all pairs.

Documents without words have an empty set and are linked with nothing. Rows that repeat a
doc_id are rows of their own, with the component that their text gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.groups import by_key
from shopmarts.llm.words import mix, shingle_sets, utf8
from shopmarts.operators.components import linked_components
from shopmarts.session import drop_dir, fresh_dir, measured_broadcasts, short_shuffles, small_batches

COORDINATES = 24
LEAST_MATCHES = 9
LONG_LIST = 64
BLOCK = 256

_random = np.random.default_rng(7)
_FLIP = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64)[:, None]
_SPREAD = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64)[:, None] | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The set's posting keys: one hash per coordinate and minimum."""
    least = np.full((COORDINATES, 1), np.uint64(2**64 - 1))
    for start in range(0, len(shingles), 1 << 15):
        part = (shingles[start:start + (1 << 15)] ^ _FLIP) * _SPREAD
        least = np.minimum(least, part.min(axis=1, keepdims=True))
    return mix(least + _FLIP)[:, 0].view(np.int64)


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell one set from another."""
    both = np.array([shingles.sum(), mix(shingles ^ np.uint64(0x5DEECE66D)).sum()], np.uint64)
    return tuple(both.view(np.int64).tolist())


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sets = shingle_sets(*utf8(batch.column(1)), words)
            prints = [_fingerprint(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + len(sets)), pa.int64()), batch.column(0), batch.column(2),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([p[0] for p in prints], pa.int64()), pa.array([p[1] for p in prints], pa.int64()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["node", "doc_id", "digest", "n_shingles", "high", "low", "postings"])
            row += len(sets)
    return run


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all sets with each other."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.flatnonzero(np.bincount(column, minlength=len(values)) > 1)
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(shared), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        counts += part @ part.T
    return counts.astype(np.int64)


def similar(shared, size_a, size_b, percent: int):
    """Whether intersection over union reaches ``percent`` / 100, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that join the sets into the components of the similarity."""
    if len(sets) < 2:
        return []
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if similar(shared, *size, percent) else []
    close = similar(_shared_counts(sets), size[:, None], size[None, :], percent)
    links, free = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if free[first]:
            free[first] = False
            front = [first]
            while front:
                found = np.flatnonzero(close[front].any(axis=0) & free)
                free[found] = False
                links += [(first, x) for x in found.tolist()]
                front = found.tolist()
    return links


def _compare(texts: DataFrame, words: int, percent: int, path: str, name: str = "node") -> None:
    """Store at ``path`` the links (a, b) between the ``name`` of similar rows in each group (cluster, left,
    right) of ``texts``. Between nodes, every b is joined with the smallest node of its component in the group."""
    def prepare(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(*utf8(batch.column("text")), words)
        return list(zip(batch.column("node").to_pylist(), zip(batch.column("name").to_pylist(), sets)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, items in by_key(batches, ["cluster", "left", "right"], prepare):
            found = dict(items)  # rows that repeat an id and a text are one node
            names, sets = zip(*(found[node] for node in sorted(found)))
            links = {(names[i], names[j]) for i, j in spanning_links(sets, percent) if names[i] != names[j]}
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in zip(*links)], names=["a", "b"])
    key = ["cluster", "left", "right"]
    (texts.select(*key, "node", F.col(name).alias("name"), "text").repartition(*key).sortWithinPartitions(*key)
     .mapInArrow(run, "a long, b long").write.parquet(path))


def _in_one_block(seed: int) -> list[Column]:
    block = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks")).cast("int")
    return [block.alias("left"), block.alias("right")]


def _blocks(count: Column) -> Column:
    return F.ceil(count / F.lit(BLOCK)).cast("int")


def _cluster_components(with_text: Callable[[DataFrame], DataFrame], clusters: DataFrame, work: str, words: int, percent: int) -> DataFrame:
    """(node, component): the components of the similarity among the documents of ``clusters``
    (cluster, node), named by their smallest node; ``with_text`` adds ``text`` to rows of nodes.

    A cluster of one block is compared at once. In a larger one, each block is compared in itself
    first. One document of each component found goes on to the next round, in new blocks, as long
    as rounds at least halve a cluster. In the end only pairs that aren't both in
    the cluster's largest component can still matter, so the documents outside it are compared with
    all. A great many near copies of one text thus meet a few times, not all in pairs.
    """
    spark = clusters.sparkSession
    sizes = clusters.groupBy("cluster").agg(_blocks(F.count("*")).alias("blocks"))
    clusters.join(sizes, "cluster").write.parquet(f"{work}/round-0")
    active, paths = spark.read.parquet(f"{work}/round-0"), [f"{work}/links-0"]
    # Looking up texts moves all documents, so it is done once for all comparisons.
    with_text(active).select("node", "text", "cluster", "blocks").write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    _compare(texts.select("*", *_in_one_block(0)), words, percent, paths[0])
    if active.where("blocks > 1").isEmpty():
        return _followed(spark, active, paths).select("node", "component")
    texts = texts.where("blocks > 1").drop("blocks")

    while True:
        joined = spark.read.parquet(paths[-1]).select(F.col("b").alias("node"), F.lit(True).alias("joined"))
        marked = active.where("blocks > 1").drop("blocks").join(joined, "node", "left")
        left = F.count("*") - F.count("joined")
        halved = marked.groupBy("cluster").agg(_blocks(left).alias("blocks"), (2 * left <= F.count("*")).alias("halved"))
        (marked.where("joined is null").drop("joined").join(halved.where("halved").drop("halved"), "cluster")
         .write.parquet(f"{work}/round-{len(paths)}"))
        active = spark.read.parquet(f"{work}/round-{len(paths)}")
        if active.isEmpty():
            break
        paths.append(f"{work}/links-{len(paths)}")
        _compare(texts.join(active.drop("cluster"), "node").select("*", *_in_one_block(len(paths))), words, percent, paths[-1])

    _followed(spark, spark.read.parquet(f"{work}/round-0"), paths).write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")
    largest = (parts.where("blocks > 1").groupBy("cluster", "component").agg(F.count("*").alias("held")).groupBy("cluster")
               .agg(F.max_by("component", F.struct("held", "component")).alias("largest"), F.max("held").alias("inside"),
                    _blocks(F.sum("held") - F.max("held")).alias("outer"))
               .where("outer > 0").withColumn("inner", _blocks(F.col("inside"))))
    outside = F.col("component") != F.col("largest")
    # Blocks from 0 to outer - 1 hold what is outside the largest component, and meet all others.
    own = F.when(outside, F.pmod(F.xxhash64("node"), F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(F.xxhash64("node"), F.col("inner"))).cast("int")
    others = F.sequence(F.lit(0), F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)
    meet = (parts.join(largest, "cluster").withColumn("own", own)
            .withColumn("other", F.explode(F.array_except(others, F.array("own"))))
            .select("node", "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")))
    # Components that are linked after all become one. Their links are few, those of documents aren't followed again.
    _compare(texts.join(meet, "node"), words, percent, f"{work}/last-links", name="component")
    merged = (linked_components(spark.read.parquet(f"{work}/last-links"), "a", "b")
              .select(F.col("node").alias("component"), F.col("component").alias("whole")))
    return parts.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def _followed(spark: SparkSession, nodes: DataFrame, paths: list[str]) -> DataFrame:
    """``nodes`` with ``component``, the document that went on for each of them, round after round."""
    nodes = nodes.withColumn("component", F.col("node"))
    for path in paths:
        links = spark.read.parquet(path)
        nodes = (nodes.join(links, F.col("component") == links.b, "left")
                 .withColumn("component", F.coalesce("a", "component")).drop("a", "b"))
    return nodes


def _candidates(sets: DataFrame, work: str, percent: int) -> DataFrame:
    """(a, b): pairs that agree in enough coordinates, and each document of a long prefix
    posting with the posting's first document, once per posting."""
    spark = sets.sparkSession
    postings = sets.select(F.explode("postings").alias("posting"), "node")
    common = postings.groupBy("posting").agg(F.count("*").alias("held")).where("held > 1")
    (postings.join(common, "posting").groupBy("node")
     .agg(F.sort_array(F.collect_list(F.struct("held", "posting"))).alias("shared"))
     .where(F.size("shared") >= LEAST_MATCHES)
     .join(sets.select("node", "n_shingles"), "node")
     .write.parquet(f"{work}/shared"))
    prefix = (spark.read.parquet(f"{work}/shared")
              .select("node", "n_shingles", F.col("shared.posting").alias("all"),
                      F.explode(F.slice("shared", F.lit(1), F.size("shared") - (LEAST_MATCHES - 1))).alias("own"))
              .select("node", "n_shingles", "all", "own.posting", "own.held"))
    short = prefix.where(F.col("held") <= LONG_LIST).drop("held")
    a, b = short.alias("a"), short.alias("b")
    agree = F.array_intersect("a.all", "b.all")
    pairs = (a.join(b, (F.col("a.posting") == F.col("b.posting")) & (F.col("a.node") < F.col("b.node"))
                    & (100 * F.least("a.n_shingles", "b.n_shingles")
                       >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
                    & (F.size(agree) >= LEAST_MATCHES) & (F.element_at(agree, 1) == F.col("a.posting")))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    long = prefix.where(F.col("held") > LONG_LIST).select("posting", "node")
    first = long.groupBy("posting").agg(F.min("node").alias("b"))
    return pairs.unionByName(long.join(first, "posting").select(F.col("node").alias("a"), "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, digest, component) for every row of ``docs``.

    Documents whose shingle sets reach ``percent`` / 100 in Jaccard similarity are linked.
    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` tells whether
    that is the document itself; ``digest`` is the text's xxhash64. ``component`` numbers
    the components, also those that share a component_id because ids are NULL or repeated; it is
    NULL without shingles. A NULL or empty text has 0 shingles and its own component; a NULL doc_id never names a component that has another id. An empty table gives an empty
    result. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    work = fresh_dir(spark, "near-duplicates")
    with short_shuffles(spark), measured_broadcasts(spark), small_batches(spark):
        digested = docs.withColumn("digest", F.xxhash64("text"))
        digested.mapInArrow(_sign(words), "node long, doc_id long, digest long, n_shingles long, high long, low long, "
                                      "postings array<long>").write.parquet(f"{work}/rows")
        rows = spark.read.parquet(f"{work}/rows")
        (rows.where("n_shingles > 0").groupBy("high", "low")
         .agg(F.min_by(F.struct("node", "doc_id", "digest", "n_shingles", "postings"), F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
         .select("high", "low", "first.*").write.parquet(f"{work}/sets"))
        sets = spark.read.parquet(f"{work}/sets")

        clusters = linked_components(_candidates(sets, work, percent), "a", "b")
        clusters.select("node", F.col("component").alias("cluster")).write.parquet(f"{work}/clusters")
        clusters = spark.read.parquet(f"{work}/clusters")
        members = clusters.join(sets, "node").select("node", F.col("doc_id").alias("own_id"), F.col("digest").alias("own_digest"))

        def with_text(nodes: DataFrame) -> DataFrame:
            placed = members.join(nodes, "node")  # before the texts, which are then moved once
            return digested.join(placed, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")))
        linked = _cluster_components(with_text, clusters, f"{work}/compared", words, percent)
        named = sets.select("high", "low", "node", "doc_id").join(linked, "node", "left")
        named = named.withColumn("component", F.coalesce("component", "node"))
        smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        named.join(smallest, "component").select("high", "low", "component", "component_id").write.parquet(f"{work}/named")
        for done in ("sets", "shared", "clusters", "compared"):
            drop_dir(spark, f"{work}/{done}")
    named = spark.read.parquet(f"{work}/named")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.join(named.hint("merge"), ["high", "low"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"), "digest", "component"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Documents without words are in no group and all stay. Of a group's rows that share the smallest
    doc_id, the one with the smallest text digest stays. A group whose ids are all NULL keeps
    one row too. Different groups keep a row each, whether or not their ids differ.
    """
    groups = near_duplicates(docs, words, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    first = (groups.where("component is not null").groupBy("component")
             .agg(F.min_by(F.struct("doc_id", "digest"), order).alias("first")).select("first.*", F.lit(False).alias("_empty")))
    empty = groups.where("component is null").select("doc_id", "digest", F.lit(True).alias("_empty")).distinct()
    chosen = first.unionByName(empty).select(F.col("doc_id").alias("_chosen"), F.col("digest").alias("_digest"), "_empty")
    own = docs.withColumn("_own", F.xxhash64(F.col("text").cast("string")))
    # Copies of a chosen row are dropped; rows without words count one by one.
    copy = F.when(F.col("_empty"), F.monotonically_increasing_id()).otherwise(-1)
    return (own.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col("_chosen")) & (F.col("_own") == F.col("_digest")))
            .withColumn("_copy", copy).dropDuplicates(["_chosen", "_digest", "_copy"]).select(*docs.columns))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document on shingles of four words."""
    groups = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4)
    return groups.drop("digest", "component")
