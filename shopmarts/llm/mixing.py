"""Mix sources to target weights, in DataFrame operations only.

The words of each source, document after document, are packed into blocks of fixed length.
A source takes as many words as its target says: whole rounds over all its blocks, then part
of one. In each round, slot j takes the block that a pseudorandom permutation of the source's
block numbers gives for j, so no order is sorted or stored. Every slot draws its output shard
at random: given the sources' totals, the number of blocks that a shard gets from each source
is multinomial. The slots are then joined with the blocks' contents by block number, and the
mixed documents are stored shard by shard in the order of their slots.

All random choices are hashes of the seed and the numbers involved, so reruns agree. A source
of any size is spread over as many tasks as its blocks need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.session import fresh_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
SHARD_WORDS = 1 << 20
ROUNDS = 24
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def _permuted(value: Column, size: Column, key: Column, seed: int, back: bool = False) -> Column:
    """Place of ``value`` in a pseudorandom permutation of 0 to ``size`` - 1, or back.

    Each round pairs the numbers whose sum is the round's constant modulo ``size`` and
    exchanges a pair if a hash of it says so; rounds undo themselves in reverse order.
    """
    def step(x: Column, n: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, n, F.lit(seed)), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), n, key, F.lit(seed)) % 2 == 0, x).otherwise(other)
    order = range(ROUNDS, 0, -1) if back else range(1, ROUNDS + 1)
    return F.aggregate(F.array(*[F.lit(n) for n in order]), value.cast("long"), step)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, number, source_size, target) per source of ``sizes`` (source, size).

    Sources in code point order, NULL last, have the weights in turn and share the sum of all
    sizes. A target stops at ``most`` times its source's size, and the others share the excess
    by weight until none is above. The windows here hold one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.array(*map(F.lit, weights))[F.col("number") % len(weights)])
            .withColumn("limit", F.col("source_size") * most)
            .withColumn("level", rest / shares)  # what a unit of weight gets once all before are at their limit
            .withColumn("full", F.col("limit") < F.col("weight") * F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "number", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("level"))
                    .cast("double").alias("target")))


def _placed(sizes: DataFrame, rows: int) -> DataFrame:
    """Documents with ``first``, the words before them in their source.

    Sums run within buckets of some hundred documents and then over the buckets' totals.
    """
    sizes = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(rows // 512 + 1)))
    inside = (Window.partitionBy("number", "bucket").orderBy("doc_id", "digest", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = sizes.groupBy("number", "bucket").agg(F.sum("size").alias("sum"))
    over = Window.partitionBy("number").orderBy("bucket")
    totals = totals.select("number", "bucket", (F.sum("sum").over(over) - F.col("sum")).alias("before"))
    return (sizes.withColumn("first", F.sum("size").over(inside) - F.col("size")).join(totals, ["number", "bucket"])
            .withColumn("first", F.col("first") + F.col("before")).drop("bucket", "before"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The documents' places in their sources, and the pieces of them that the mix takes.

    Documents: (doc_id, source, size, digest, number, source_size, target, first). Pieces:
    (shard, slot, repeat, number, first, doc_id, digest, from_word, words), a piece being
    ``words`` words of a document from ``from_word`` on in one slot of one output shard.

    A size is a text's number of words; a NULL or empty text has 0 and is never taken. A NULL
    source is a source of its own, repeated rows take part one by one, and an empty table gives
    empty results. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "mixing")
    (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                 F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                 F.xxhash64(F.col("text").cast("string")).alias("digest")).write.parquet(f"{work}/sizes"))
    sizes = spark.read.parquet(f"{work}/sizes")
    source_targets(sizes, weights, most).write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")
    named = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).drop(sources.source)
    _placed(named, sizes.count()).write.parquet(f"{work}/placed")
    placed = spark.read.parquet(f"{work}/placed")

    # Each document's parts by the blocks that they lie in.
    start = F.greatest("first", F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words)
    parts = (placed.where("size > 0")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block_words),
                                                       F.floor((F.col("first") + F.col("size") - 1) / block_words))))
             .select("number", "source_size", "target", "block", "first", "doc_id", "digest",
                     (start - F.col("first")).alias("from_word"), (end - start).alias("words"),
                     (start - F.col("block") * block_words).alias("at")))

    size, number = F.col("source_size"), F.col("number")
    blocks = F.ceil(size / block_words)
    takes = F.least(F.round("target").cast("long"), size * most)
    lacking = blocks * block_words - size  # words by which the last block is shorter
    slot = F.col("slot")
    # A source's slots have the numbers of its blocks, each of which has one part at its start.
    slots = (parts.where("at = 0").withColumnRenamed("block", "slot")
             .withColumn("block", _permuted(slot, blocks, number, seed))
             .withColumn("short", _permuted(blocks - 1, blocks, number, seed, back=True))
             .withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(takes / size))))
             .withColumn("left", takes - F.col("repeat") * size - slot * block_words
                         + F.when(slot > F.col("short"), lacking).otherwise(0))
             .where("left > 0"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shard = F.pmod(F.xxhash64(number, "repeat", "slot", F.lit(seed)), F.lit(total // shard_words + 1))
    slots = slots.select("number", "block", "slot", "repeat", "left", shard.alias("shard"))
    taken = F.least("words", F.col("left") - F.col("at"))
    pieces = (slots.join(parts, ["number", "block"]).where(F.col("left") > F.col("at"))
              .select("shard", "slot", "repeat", "number", "first", "doc_id", "digest", "from_word", taken.alias("words")))
    return placed, pieces


def mixed_documents(docs: DataFrame, with_shard: bool = False, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``, ``with_shard`` also the number ``shard``.

    A document that a round takes whole keeps its text; of one taken in part, each part is a row
    with the part's words, one space between them. Column n_chars, if there, is renewed.

    Each shard lies in one partition, in the order of its slots, so every stretch of the stored result
    has the drawn mix of sources. A row that fills several slots is at the place of its first.
    """
    _, pieces = mix_sources(docs, **options)
    columns = docs.columns
    # Parts of one document in one round that follow each other are one part again.
    run = Window.partitionBy("number", "first", "doc_id", "digest", "repeat").orderBy("from_word")
    begins = F.coalesce(F.col("from_word") > F.lag(F.col("from_word") + F.col("words")).over(run), F.lit(False))
    parts = (pieces.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(run))
             .groupBy("number", "first", "doc_id", "digest", "repeat", "part")
             .agg(F.min("from_word").alias("from_word"), F.sum("words").alias("words"),
                  F.min_by(F.struct("shard", "slot"), "from_word").alias("place"))
             .select(*_text_key("digest"), "from_word", "words", "place"))
    # The join needs the partitioning by which repeated rows were dropped, so texts are shuffled once for both.
    key = ["known_id", "no_id", "text_digest"]
    texts = docs.select("*", *_text_key(F.xxhash64(F.col("text").cast("string")))).dropDuplicates(key)
    words = F.filter(F.split("text", SPACE), lambda word: word != "")
    text = F.when(F.regexp_count("text", F.lit(WORD)) == F.col("words"), F.col("text")).otherwise(
        F.array_join(F.slice(words, (F.col("from_word") + 1).cast("int"), F.col("words").cast("int")), " "))
    shard = F.col("place.shard")
    out = (texts.join(parts, key).withColumn("text", text).repartition(shard)
           .sortWithinPartitions(shard, "place.slot", "known_id", "text_digest", "from_word")
           .select(*columns, *([shard.alias("shard")] if with_shard else [])))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else out


def _text_key(digest: Column | str) -> list[Column]:
    """Columns without NULL that name a document's id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [F.coalesce(doc_id, F.lit(0)).alias("known_id"), doc_id.isNull().alias("no_id"),
            (F.col(digest) if isinstance(digest, str) else digest).alias("text_digest")]


def taken_words(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): the words that the mix takes of each document."""
    taken = pieces.groupBy("number", "first").agg(F.sum("words").alias("taken"))
    filled = placed.where("size > 0").join(taken, ["number", "first"], "left")
    rows = filled.unionByName(placed.where("size = 0"), allowMissingColumns=True)
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    return taken_words(*mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet")))
