"""Mine fixed phrases of two to four words by dynamic itemset counting.

The corpus is split into shards that are scanned in turn, over and over. Single words are counted
from the first scan on. As soon as both shorter phrases inside a longer one have reached the
threshold, wherever in the cycle that is, the longer one is counted too, until it has seen
every shard once. So phrases of all lengths are counted in the same scans, and most of the many
rare ones are never counted at all.

Tasks look up in a table of fixed size when a phrase reached the threshold. Two phrases may share
a place there; then something is counted early, for a full cycle all the same, which costs time
but changes no result. A last scan spells the phrases found and counts them by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.words import ByteHashes, slices, utf8
from shopmarts.session import drop_dir, fresh_dir, short_shuffles

LONGEST = 4
SHARDS = 2
PLACES = 24  # the table of frequent phrases has 2**24 places of one byte
PARTS = 64  # in which a language's phrases are ranked first
UNKNOWN = "und"
NEVER = 255
_SLICE = 4 << 20
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = ".,;:!?\n\x0b\x0c\r"
_CORPUS = "lang string, text string, shard int"


def _texts(docs: DataFrame, shards: int) -> DataFrame:
    """Lower-case texts with one space between words and a line feed between pieces."""
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER + _BREAKS + "\t",
                       _UPPER.lower() + "\n" * len(_BREAKS) + " ")
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.concat(F.regexp_replace(text, " {2,}", " "), F.lit("\n")).alias("text"),
                       F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))


class Phrases:
    """All runs of one to ``LONGEST`` words in a stretch of the corpus, by their first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        begin = int(offsets[0])
        self.data = data[begin:int(offsets[-1])]
        word = (self.data != 32) & (self.data != 10)
        edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
        self.starts, self.ends = edge[::2], edge[1::2]
        row = np.searchsorted(offsets - begin, self.starts, "right") - 1
        self.row, self.seeds, self.hashes = row, seeds, ByteHashes(self.data)
        joined = np.zeros(len(self.starts), bool)
        joined[:-1] = (self.starts[1:] == self.ends[:-1] + 1) & (self.data[self.ends[:-1]] == 32)
        self.runs = [np.ones(len(self.starts), bool)]
        for _ in range(LONGEST - 1):
            longer = joined & np.append(self.runs[-1][1:], False)
            self.runs.append(longer)

    def keys(self, first: np.ndarray, words: int) -> np.ndarray:
        """One number for each phrase and language; the lowest two bits are its length."""
        found = self.hashes.of(self.starts[first], self.ends[first + words - 1]) ^ self.seeds[self.row[first]]
        return found & np.uint64(2**64 - 4) | np.uint64(words - 1)

    def active(self, reached: np.ndarray, step: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(words, first word, key, step since which it is counted) of the phrases whose parts
        had all reached the threshold by ``step``; ``reached`` is the table of such steps."""
        since = np.zeros(len(self.starts), np.uint8)
        for words in range(1, LONGEST + 1):
            first = np.flatnonzero(self.runs[words - 1] & (since <= step))
            keys = self.keys(first, words)
            yield words, first, keys, since[first]
            known = np.full(len(self.starts), NEVER, np.uint8)
            known[first] = np.maximum(since[first], reached[place(keys, reached)])
            since = np.maximum(known, np.append(known[1:], np.uint8(NEVER)))


def place(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(2) & np.uint64(len(table) - 1)).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, pa.RecordBatch]]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        seeds = np.asarray(batch.column("seed")).view(np.uint64)
        for a, b in slices(offsets, _SLICE):
            yield Phrases(data, offsets[a:b + 1], seeds[a:b]), batch.slice(a, b - a)


def _count(reached, step: int, shards: int):
    """(key, since, n) of the phrases that are counted in this step."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, _ in _stretches(batches):
            keys, sinces = [], []
            for _, _, key, since in phrases.active(reached.value, step):
                running = since.astype(int) + shards > step
                keys.append(key[running])
                sinces.append(since[running])
            key, example, n = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.concatenate(sinces)[example].astype(np.int32)),
                                              pa.array(n)], names=["key", "since", "n"])
    return run


def _spell(reached):
    """(lang, phrase, words, n) of the phrases that have reached the threshold, and the number
    of all words of each language as a phrase of no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, rows in _stretches(batches):
            data, langs = phrases.data.tobytes(), rows.column("lang").to_pylist()
            out = [(langs[row], b"", 0, n) for row, n in
                   zip(*(x.tolist() for x in np.unique(phrases.row, return_counts=True)))]
            for words, first, keys, _ in phrases.active(reached.value, NEVER - 1):
                frequent = reached.value[place(keys, reached.value)] < NEVER
                first = first[frequent]
                _, example, n = np.unique(keys[frequent], return_index=True, return_counts=True)
                first = first[example]
                out += [(langs[row], data[a:b], words, count) for row, a, b, count in zip(
                    phrases.row[first].tolist(), phrases.starts[first].tolist(), phrases.ends[first + words - 1].tolist(), n.tolist())]
            lang, phrase, words, n = zip(*out) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(words, pa.int32()),
                 pa.array(n, pa.int64())], names=["lang", "phrase", "words", "n"])
    return run


def frequent_phrases(docs: DataFrame, threshold: int = 30, shards: int = SHARDS, places: int = PLACES) -> DataFrame:
    """(lang, phrase, words, n): every run of one to four words within a piece of text that
    occurs at least ``threshold`` times in its language, and with an empty phrase of no words the
    number of all words of each language.

    A-Z count as a-z, pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs. A NULL
    text is empty, a NULL language is ``und``; repeated rows count each time. An empty table
    gives an empty result, and other columns are ignored. 2**``places`` bytes are broadcast; in a
    corpus with more frequent phrases than that the search is right, but counts more than it has to.
    """
    if not 0 < 4 * shards < NEVER:
        raise ValueError("shards must lie between 1 and 63")
    spark, threshold = docs.sparkSession, max(threshold, 1)
    folder = fresh_dir(spark, "phrases")
    _texts(docs, shards).write.partitionBy("shard").parquet(f"{folder}/texts")
    corpus = (spark.read.schema(_CORPUS).parquet(f"{folder}/texts")
              .select("lang", "text", F.xxhash64("lang").alias("seed"), "shard"))
    table = np.full(1 << places, NEVER, np.uint8)
    totals, step, last = None, 0, 0
    with short_shuffles(spark):
        while step < last + shards:
            reached = spark.sparkContext.broadcast(table)
            counted = (corpus.where(F.col("shard") == step % shards).drop("shard")
                       .mapInArrow(_count(reached, step, shards), "key long, since int, n long"))
            both = (counted.unionByName(totals) if totals else counted).groupBy("key").agg(
                F.min("since").alias("since"), F.sum("n").alias("n"))
            # What is below the threshold after its full cycle can't reach it any more.
            (both.where((F.col("n") >= threshold) | (F.col("since") + shards > step + 1))
             .withColumn("frequent", F.col("n") >= threshold).write.partitionBy("frequent").parquet(f"{folder}/{step}"))
            reached.destroy()
            stored = spark.read.schema("key long, since int, n long, frequent boolean").parquet(f"{folder}/{step}")
            totals = stored.where("not frequent").drop("frequent")
            slot = F.shiftrightunsigned("key", 2).bitwiseAND(F.lit((1 << places) - 1))
            bits = (stored.where("frequent")
                    .groupBy(F.shiftright(slot, 5).alias("part"), (F.col("key").bitwiseAND(F.lit(3)) < LONGEST - 1).alias("short"))
                    .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, 2) & 31 as int))")).alias("bits")).toArrow())
            if step:
                drop_dir(spark, f"{folder}/{step - 1}")
            step += 1
            part, value = np.asarray(bits["part"]), np.asarray(bits["bits"])
            row, bit = np.nonzero(value[:, None] >> np.arange(32) & 1)
            found = part[row] * 32 + bit
            new = table[found] == NEVER
            table[found[new]] = step
            if (new & np.asarray(bits["short"])[row]).any():
                last = step
        drop_dir(spark, f"{folder}/{step - 1}")
        reached = spark.sparkContext.broadcast(table)
        spelled = (corpus.drop("shard").mapInArrow(_spell(reached), "lang string, phrase string, words int, n long")
                   .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))
        spelled.where((F.col("n") >= threshold) | (F.col("words") == 0)).write.parquet(f"{folder}/found")
        reached.destroy()
        drop_dir(spark, f"{folder}/texts")
    return spark.read.parquet(f"{folder}/found")


def _part(start: int, words: int) -> F.Column:
    """The words ``start`` to ``start + words`` of the phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, words), " ")


def score_phrases(found: DataFrame, covered_percent: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for phrases of two and more words.

    ``a`` counts the phrase. It is cut in two where floor(2000000 * a / (l + r)) is least, first
    at the left; ``l`` and ``r`` count the two parts and ``n`` all words of the language. Left out
    are phrases that lie inside a longer one which has at least ``covered_percent`` of their count.
    """
    counts = found.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    longer = found.where("words > 1").withColumnRenamed("n", "a")
    cuts = longer.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), _part(0, F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("left"), _part(F.col("k"), F.col("words") - F.col("k")).alias("part")))).alias("side"))
    joined = (sides.select("lang", "phrase", "a", "k", "side.*").join(counts, ["lang", "part"])
              .groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"),
                                                       F.max(F.when(~F.col("left"), F.col("f"))).alias("r")))
    # Whole numbers of 38 digits: the product may not fit 64 bits, the quotient is at most a million.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    best = joined.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = [(start, words) for words in range(2, LONGEST) for start in range(LONGEST - words + 1)]
    inside = (longer.where("words > 2").select("lang", "a", "words", "phrase", F.explode(F.array(*(
        F.struct(F.lit(s).alias("start"), F.lit(w).alias("size")) for s, w in spans))).alias("span"))
        .where("span.size < words and span.start + span.size <= words")
        .select("lang", _part(F.col("span.start"), F.col("span.size")).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("most")))
    totals = found.where("words = 0").select("lang", F.col("n"))
    kept = (best.join(inside, ["lang", "phrase"], "left")
            .where(F.expr(f"most is null or cast(100 as decimal(3,0)) * most < cast({int(covered_percent)} as decimal(3,0)) * a")))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, threshold: int = 30, most: int = 2000, covered_percent: int = 80,
                 shards: int = SHARDS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` best phrases.

    Higher scores come first, then higher counts, then phrases by the order of their bytes.
    ``frequent_phrases`` and ``score_phrases`` state how rows count and what the numbers are.
    """
    scored = score_phrases(frequent_phrases(docs, threshold, shards), covered_percent)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language may hold most phrases: its parts name their best first, each in a task of its own.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    scored = (scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
              .where(F.col("rank") <= most))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (scored.withColumn("rank", best.cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
