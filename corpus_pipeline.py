"""From raw documents to packed training sequences.

Each stage gets the documents that the one before kept, and its result is written to the shared
folder before the next reads it: a lost executor repeats part of one stage at most.

Documents have the columns doc_id, text, lang, source and n_chars; any others are passed on as they
are by all stages but the last. NULL and empty texts have no language and go in the first stage.
Repeated rows count as near duplicates, of which one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.language import UNKNOWN, label_languages
from shopmarts.llm.mixing import mixed_documents
from shopmarts.llm.near_duplicates import without_near_duplicates
from shopmarts.llm.packing import pack_documents
from shopmarts.llm.secret_spans import redact_documents
from shopmarts.session import fresh_dir


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def carrying(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of a stage that keeps its columns. Columns other than those of documents travel in
    one struct, so their names can't meet those that the stage makes for itself."""
    others = [c for c in docs.columns if c not in COLUMNS]
    if not others:
        return stage(docs)
    packed = docs.select(*(c for c in docs.columns if c in COLUMNS), F.struct(*(F.col(f"`{c}`") for c in others)).alias("carried"))
    return stage(packed).select(*(F.col("carried")[c].alias(c) if c in others else F.col(c) for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    def known(rows: DataFrame) -> DataFrame:
        return label_languages(rows).where(f"not rejected and lang_pred != '{UNKNOWN}'").select(*rows.columns)
    return carrying(docs, known)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, on shingles of five words."""
    return carrying(docs, without_near_duplicates)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with credentials replaced."""
    return carrying(docs, redact_documents)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, repeated or in part, so that sources have their target weights."""
    return carrying(docs, mixed_documents)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = fresh_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
