"""Language identification by character models with interpolated Kneser-Ney smoothing.

Texts are read as letters in lower case with one gap for everything between words. Letters are
dealt to an alphabet of ``SYMBOLS``, so a model holds at most SYMBOLS ** 3 trigrams a language,
however large the corpus. Trigram counts come from all labelled documents that aren't held
out; lower orders count the different contexts of a letter, as Kneser and Ney proposed.

The trigrams' keys lie in one sorted array with a row of log probabilities, one per language. A
text gets the language with the lowest cross-entropy per letter. A text is rejected if it fits
its best language much worse than labelled training documents of that language and about its
length do. The limit lies some spreads above their median, so single odd documents don't move it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from shopmarts.session import fresh_dir, small_batches

SYMBOLS = 128
UNKNOWN = "und"
# Letters beyond which more text makes a score no surer.
SURE = 40
# A limit is the median plus so many times the distance from there to the 90th percentile, and at
# least so many nats: in a uniform corpus, clean texts of another kind would fall outside else.
SPREADS = 4
LEAST_MARGIN = 1.5
# Documents that a limit needs, and the standard error of a one-letter text, in nats, without them.
LEAST_DOCUMENTS = 50
LETTER_ERROR = 8


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 for all but letters, Latin-1 letters one each."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            if 97 <= low <= 122:
                table[point] = low - 96
            elif 0xDF <= low <= 0xFF:
                table[point] = 27 + low - 0xDF
            else:
                table[point] = 60 + (low * 0x9E3779B1 >> 7) % (SYMBOLS - 60)
    return table


def trigrams(text: str | None) -> np.ndarray:
    """Keys of the text's symbol trigrams, the first two symbols standing on a gap."""
    if not text:
        return np.zeros(0, np.int32)
    row = _symbols()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = row > 0
    if not keep.any():
        return np.zeros(0, np.int32)
    keep[1:] |= row[:-1] > 0
    row = np.concatenate([np.zeros(2, np.int32), row[keep].astype(np.int32)])
    return (row[:-2] * SYMBOLS + row[1:-1]) * SYMBOLS + row[2:]


@dataclass
class LanguageModel:
    """Log probabilities: of known trigrams, of letters after one letter, and the weight that
    each two-letter context leaves to the latter."""

    languages: list[str]
    keys: np.ndarray
    known: np.ndarray
    pairs: np.ndarray
    backoff: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """From (language number, trigram key, count) rows."""
        every = np.unique(keys)
        size = len(languages)
        known = np.zeros((len(every), size), np.float32)
        pairs = np.zeros((SYMBOLS * SYMBOLS, size), np.float32)
        backoff = np.zeros((SYMBOLS * SYMBOLS, size), np.float32)
        for n in range(size):
            own, times = keys[language == n], counts[language == n].astype(float)
            context, pair = own // SYMBOLS, own % (SYMBOLS * SYMBOLS)
            # Orders one and two: in how many contexts a letter or pair occurs.
            kinds = np.bincount(pair, minlength=SYMBOLS ** 2).astype(float).reshape(SYMBOLS, SYMBOLS)
            letters = (kinds > 0).sum(axis=0).astype(float)
            discount = _discount(letters)
            single = np.maximum(letters - discount, 0) / letters.sum()
            single += discount * (letters > 0).sum() / letters.sum() / SYMBOLS
            discount, total = _discount(kinds), kinds.sum(axis=1, keepdims=True)
            free = np.where(total > 0, discount * (kinds > 0).sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
            double = np.maximum(kinds - discount, 0) / np.maximum(total, 1) + free * single
            discount = _discount(times)
            total = np.bincount(context, times, SYMBOLS ** 2)
            free = np.where(total > 0, discount * np.bincount(context, minlength=SYMBOLS ** 2) / np.maximum(total, 1), 1)
            full = np.zeros(len(every))
            full[np.searchsorted(every, own)] = np.maximum(times - discount, 0) / total[context]
            full += free[every // SYMBOLS] * double.ravel()[every % (SYMBOLS * SYMBOLS)]
            known[:, n], pairs[:, n], backoff[:, n] = np.log(full), np.log(double.ravel()), np.log(free)
        return cls(languages, every, known, pairs, backoff)

    def cross_entropy(self, text: str | None) -> tuple[np.ndarray, int]:
        """Nats per symbol in every language, and the number of symbols."""
        found = trigrams(text)
        if not len(found) or not self.languages:
            return np.zeros(0), 0
        keys, times = np.unique(found, return_counts=True)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        total = times[hit] @ self.known[at[hit]].astype(float)
        keys, times = keys[~hit], times[~hit]
        total += times @ (self.backoff[keys // SYMBOLS] + self.pairs[keys % (SYMBOLS * SYMBOLS)]).astype(float)
        return -total / len(found), len(found)


def _discount(counts: np.ndarray) -> float:
    """Kneser and Ney's estimate from the counts of one and two."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return once / (once + 2 * twice) if once and twice else 0.5


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of the partition."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def merge(lang: str) -> None:
        keys, times = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        if lang in counts:
            old, before = counts[lang]
            both, at = np.unique(np.concatenate([old, keys]), return_inverse=True)
            keys, times = both, np.bincount(at, np.concatenate([before, times])).astype(np.int64)
        counts[lang] = keys, times
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            own = waiting.setdefault(lang, [])
            own.append(trigrams(text.as_py()))
            if len(own) == 512:
                merge(lang)
    for lang in list(waiting):
        merge(lang)
    for lang, (keys, times) in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.int32()),
                                          pa.array(times, pa.int64())], names=["lang", "key", "count"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of every non-NULL ``lang`` of ``labelled`` (text, lang). The counts that reach the
    driver are bounded by the alphabet, not by the corpus."""
    rows = (labelled.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(_count, "lang string, key int, count long")
            .groupBy("lang", "key").agg(F.sum("count").alias("count")).toArrow())
    lang = rows.column("lang").to_pylist()
    languages = sorted(set(lang))
    number = {name: n for n, name in enumerate(languages)}
    return LanguageModel.fit(languages, np.array([number[x] for x in lang], np.int64),
                             np.asarray(rows.column("key")).astype(np.int64), np.asarray(rows.column("count")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: crc32 of its id as text is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def identify_languages(docs: DataFrame, model: LanguageModel, columns: list[str] | None = None) -> DataFrame:
    """``docs`` (or some of its columns) with lang_pred, score, cross_entropy and _letters.

    ``lang_pred`` is ``und`` for a NULL text, one without letters, and without any language
    learned; then score is 0 and cross_entropy NULL. ``score`` is the language's share of the
    likelihood per letter, counted for up to ``SURE`` letters. Columns that already have one of
    the new names are replaced.
    """
    new = ["lang_pred", "score", "cross_entropy", "_letters"]
    kept = [c for c in (columns if columns is not None else docs.columns) if c not in new]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores, fits, sizes = [], [], [], []
            for text in batch.column(batch.num_columns - 1):
                nats, size = model.cross_entropy(text.as_py())
                sizes.append(size)
                if size:
                    best = int(np.argmin(nats))
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp((nats[best] - nats) * min(size, SURE)).sum()))
                    fits.append(float(nats[best]))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    fits.append(None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64()),
                 pa.array(sizes, pa.int64())],
                names=[*batch.schema.names[:-1], *new])
    schema = StructType([docs.schema[c] for c in kept] + [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("cross_entropy", DoubleType()),
        StructField("_letters", LongType())])
    return docs.select(*kept, F.col("text").cast("string").alias("_text")).mapInArrow(run, schema)


def with_rejections(identified: DataFrame) -> DataFrame:
    """Adds ``rejected`` to identified documents that have ``lang`` and ``held_out``.

    A language has a limit for each length, in powers of two, from the training documents that carry it
    and were given it. Lengths with few of them take the limit of the whole language, or a
    higher one if the error of a text of that length is greater. Languages with few documents reject only what
    is worse than random letters too. Documents above their limit, and those without one, are rejected.
    """
    identified = identified.withColumn("_length", F.length(F.bin("_letters")))
    right = ~F.col("held_out") & (F.col("lang") == F.col("lang_pred"))
    found = (identified.where(right).rollup("lang_pred", "_length")
             .agg(F.count("*"), F.percentile_approx("cross_entropy", [0.5, 0.9], 1000)).where("lang_pred is not null").collect())
    own = {(lang, length): (middle, max(SPREADS * (high - middle), LEAST_MARGIN))
           for lang, length, count, (middle, high) in found if length is None or count >= LEAST_DOCUMENTS}
    few = {lang for lang, length, count, _ in found if length is None and count < LEAST_DOCUMENTS}
    limit = F.lit(None).cast("double")
    for lang in sorted(lang for lang, length in own if length is None):
        least = float(np.log(SYMBOLS)) if lang in few else 0.0
        middle, margin = own[lang, None]
        limits = [sum(own.get((lang, n), (middle, max(margin, LETTER_ERROR / 2 ** ((n - 1) / 2))))) for n in range(1, 64)]
        limits = F.array(*[F.lit(float(max(x, least))) for x in limits])
        limit = F.when(F.col("lang_pred") == lang, F.get(limits, F.col("_length") - 1)).otherwise(limit)
    rejected = ~F.coalesce(F.col("cross_entropy") <= limit, F.lit(False)).cast(BooleanType())
    return identified.withColumn("rejected", rejected).drop("_length")


def label_languages(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Learn from the labelled documents that aren't held out and identify all of them.

    Returns ``columns`` (by default all) with held_out, lang_pred, score, cross_entropy and
    rejected. NULL ids are held out, repeated rows count each time, and an empty table gives an
    empty result.
    """
    docs = docs.withColumn("held_out", held_out())
    wanted = [c for c in dict.fromkeys([*(columns or docs.columns), "held_out"]) if c != "rejected"]
    path = fresh_dir(docs.sparkSession, "languages")
    with small_batches(docs.sparkSession):
        model = learn_languages(docs.where("not held_out"))
        identify_languages(docs, model, list(dict.fromkeys([*wanted, "lang"]))).write.parquet(path)
    found = with_rejections(docs.sparkSession.read.parquet(path))
    return found.select(*wanted, "lang_pred", "score", "cross_entropy", "rejected")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    found = label_languages(spark.read.parquet(f"{source_dir}/documents.parquet"), ["doc_id"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
