"""Credentials in texts: fixed patterns, and a conditional random field for what they miss.

Three patterns find assignments to names like ``password``, access keys and long hexadecimal
strings. The field tags all tokens as begin, inside or outside of a secret, from their shape, the
words before and after, and features of the whole text; Viterbi gives the best tags. A secret
holds no white space, so each word is a chain of its own. Most words are outside whatever stands
around them, apart from names like ``password``; this is decided once for all their places.

The field learns from what the patterns find in a bounded sample of words, without seeing
which pattern matched.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopmarts.session import TEXTS_AT_ONCE, drop_dir, fresh_dir, small_batches

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")

# Words that the field is fitted on; more are never brought to the driver.
SAMPLE = 2000
LONGEST_LEARNED = 2000  # characters of a word that the field may be fitted on
EPOCHS = 8
RATE = 0.5
SHRINK = 1e-4
# Probability that each token of an added span has to have.
SURE = 0.8

TAGS = ("outside", "begin", "inside")
# Words remembered as outside of secrets, in each task.
REMEMBERED = 200_000

TOKEN = re.compile(r"[A-Za-z0-9]+|[^\s\x00-\x7F]+|[^\sA-Za-z0-9]")
WORD = re.compile(r"\S+")
DIGITS = re.compile(r"[0-9]")
NAMING = re.compile(r"(?i)pass|pwd|secret|token|key|auth|bearer|credential|private|signature")
SURROUNDINGS = ("named ", "name ", "ends ", "next ", "before ", "after ", "glued ", "code ", "long ")
PLACEHOLDER = "[secret]"

Span = tuple[str, int, int]


def pattern_spans(text: str, value: int = 0) -> list[Span]:
    """(kind, start, end) of what the fixed patterns match, by start and kind; with ``value``
    1, an assignment counts from its value on."""
    spans = [("assign", m.start(value), m.end(value)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


Shape = tuple


def _shape(token: str) -> Shape:
    """What the field sees of a token by itself."""
    if not token.isascii():
        return ("wide",)
    if not token.isalnum():
        return (token,)
    kind = "a" * (token != token.upper()) + "A" * (token != token.lower()) + "9" * (not token.isalpha())
    turns = 0 if len(kind) == 1 else min(sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])), 5)
    return kind, min(len(token).bit_length(), 7), turns, min(len(set(token)) // 4, 5)


@lru_cache(maxsize=4096)
def _shape_features(shape: Shape) -> list[str]:
    if len(shape) == 1:
        return ["mark", f"mark {shape[0]}"]
    kind, size, turns, variety = shape
    return [f"kind {kind}", f"size {size}", f"kind {kind} size {size}", f"turns {turns}", f"variety {variety}"]


def read_word(word: str) -> tuple[list[tuple[int, int]], tuple[Shape, ...], tuple[bool, ...]]:
    """Places and shapes of the word's tokens, and which of them name a secret."""
    places = [m.span() for m in TOKEN.finditer(word)]
    named = NAMING.search(word) is not None
    return (places, tuple([_shape(word[a:b]) for a, b in places]),
            tuple([named and NAMING.search(word, a, b) is not None for a, b in places]))


def surroundings(before: list[str], after: list[str]) -> tuple[str, ...]:
    """Features of up to two words before a word and one after it."""
    return (f"named {any(map(NAMING.search, before))}", f"ends {before[-1][-1] if before else ''}",
            f"next {after[0][:1].isupper() if after else ''}")


def token_features(shapes: tuple[Shape, ...], naming: tuple[bool, ...], around: tuple[str, ...]) -> list[list[str]]:
    """Features of a word's tokens; ``around`` has those that all of them share."""
    features, last = [], len(shapes) - 1
    shown = [_shape_features(shape) for shape in shapes]
    for i, own in enumerate(shown):
        own = ["", *own, *around]
        own += [f"before {x}" for x in (shown[i - 1][:2] if i else ["first"])]
        own += [f"after {x}" for x in (shown[i + 1][:2] if i < last else ["last"])]
        own += [f"glued {i > 0} {i < last}", f"name {any(naming[max(0, i - 4):i])}"]
        features.append(own)
    return features


def text_features(text: str) -> tuple[str, ...]:
    """What the whole text looks like."""
    return f"code {'{' in text and ';' in text}", f"long {min(len(text).bit_length() // 3, 5)}"


class SecretField:
    """Linear-chain conditional random field over the three tags."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.weights = np.zeros((0, 3))
        # From tag to tag; a word starts after an outside token, and inside only follows a secret.
        self.steps = np.zeros((3, 3))
        self.allowed = np.where([[False, False, True], [False] * 3, [False] * 3], -np.inf, 0.0)
        self.dull: set[str] = set()
        self.decided: dict[tuple, list[tuple[int, int]]] = {}

    def scores(self, features: list[list[str]]) -> np.ndarray:
        get = self.number.get
        return np.array([self.weights[[n for f in own if (n := get(f)) is not None]].sum(axis=0) for own in features])

    def _passes(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Forward and backward log sums and the log of the total."""
        steps = self.steps + self.allowed
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0] + steps[0]
        for i in range(1, len(scores)):
            forward[i] = scores[i] + np.logaddexp.reduce(forward[i - 1][:, None] + steps, axis=0)
        for i in range(len(scores) - 2, -1, -1):
            backward[i] = np.logaddexp.reduce(steps + scores[i + 1] + backward[i + 1], axis=1)
        return forward, backward, np.logaddexp.reduce(forward[-1])

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each tag for each token."""
        forward, backward, total = self._passes(scores)
        return np.exp(forward + backward - total)

    def fit(self, words: list[tuple[list[list[str]], list[int]]]) -> SecretField:
        """Maximise the likelihood of the tags by adaptive gradient steps, word by word.

        Every other pass hides the surroundings of words with digits, so that secrets without a
        telling name before them are known by their shape too. Letters alone have no telling shape.
        """
        for features, _ in words:
            for own in features:
                for f in own:
                    self.number.setdefault(f, len(self.number))
        self.weights = np.zeros((len(self.number), 3))
        past, past_steps = np.ones_like(self.weights), np.ones((3, 3))
        for epoch in range(EPOCHS):
            for features, tags in words:
                if epoch % 2 == 0 and any(f.startswith("kind ") and "9" in f for own in features for f in own):
                    features = [[f for f in own if not f.startswith(SURROUNDINGS)] for own in features]
                scores = self.scores(features)
                forward, backward, total = self._passes(scores)
                change = -np.exp(forward + backward - total)
                change[np.arange(len(tags)), tags] += 1
                moves = np.zeros((3, 3))
                steps = self.steps + self.allowed
                for i in range(1, len(tags)):
                    moves -= np.exp(forward[i - 1][:, None] + steps + scores[i] + backward[i] - total)
                    moves[tags[i - 1], tags[i]] += 1
                past_steps += moves ** 2
                self.steps += RATE * moves / np.sqrt(past_steps)
                for own, step in zip(features, change):
                    if np.abs(step).max() > 1e-3:
                        at = [self.number[f] for f in own]
                        step = step - SHRINK * self.weights[at]
                        past[at] += step ** 2
                        self.weights[at] += RATE * step / np.sqrt(past[at])
        return self

    def decode(self, scores: np.ndarray) -> list[int]:
        """The most probable tags (Viterbi)."""
        steps = self.steps + self.allowed
        best, back = scores[0] + steps[0], []
        for row in scores[1:]:
            paths = best[:, None] + steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for row in reversed(back):
            tags.append(int(row[tags[-1]]))
        return tags[::-1]

    def most_from_around(self) -> np.ndarray:
        """The most that any surroundings without a telling name add to a tag over outside."""
        most = np.zeros(3)
        for group in ("ends ", "next ", "code ", "long "):
            own = self.weights[[n for f, n in self.number.items() if f.startswith(group)]]
            most += (own - own[:, :1]).max(axis=0, initial=0)
        return most

    def telling(self, words: set[str]) -> set[str]:
        """Those of the words that name secrets, or that can be one without a name before them."""
        if len(self.dull) > REMEMBERED:
            self.dull.clear()
        found = set()
        for word in words - self.dull:
            if not NAMING.search(word):
                shapes = tuple(map(_shape, TOKEN.findall(word)))
                if not self.secrets(shapes, (False,) * len(shapes), None):
                    self.dull.add(word)
                    continue
            found.add(word)
        return found

    def secrets(self, shapes: tuple[Shape, ...], naming: tuple[bool, ...], around: tuple[str, ...] | None) -> list[tuple[int, int]]:
        """First token and end of each secret in a word. Without ``around``, those that the word
        could have in the surroundings that speak most for one, short of a telling name."""
        key = shapes, naming, around
        if key in self.decided:
            return self.decided[key]
        scores = self.scores(token_features(shapes, naming, ("named False",) if around is None else around))
        if around is None:
            scores = scores + self.most_from_around()
        tags, found = self.decode(scores), []
        if any(tags):
            sure = (self.chances(scores)[:, 0] < 1 - SURE) | (around is None)
            for i in [i for i, tag in enumerate(tags) if tag == 1]:
                j = i + 1
                while j < len(tags) and tags[j] == 2:
                    j += 1
                if sure[i:j].all():
                    found.append((i, j))
        if len(shapes) <= 50:
            if len(self.decided) > REMEMBERED // 4:
                self.decided.clear()
            self.decided[key] = found
        return found

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """Secrets of the field that lie in none of the ``known`` spans; they may overlap them."""
        words = text.split()
        telling = self.telling(set(words)) if len(self.weights) else set()
        if not telling:
            return []
        chosen = set()
        for i, word in enumerate(words):
            if word in telling:
                chosen.update((i, i + 1, i + 2) if NAMING.search(word) else (i,))
        found, starts, whole = [], None, text_features(text)
        for i in sorted(chosen):
            if i < len(words):
                places, shapes, naming = read_word(words[i])
                around = surroundings(words[max(0, i - 2):i], words[i + 1:i + 2])
                for first, end in self.secrets(shapes, naming, around + whole):
                    starts = starts or [m.start() for m in WORD.finditer(text)]
                    a, b = starts[i] + places[first][0], starts[i] + places[end - 1][1]
                    if not any(s <= a and b <= e for _, s, e in known):
                        found.append(("learned", a, b))
        return found


def _tagged(places: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    tags, last = [], None
    for a, b in places:
        hit = next(((s, e) for _, s, e in spans if s <= a and b <= e), None)
        tags.append(0 if hit is None else 2 if hit == last else 1)
        last = hit
    return tags


def _plain_words(words: list[str], start: int) -> set[int]:
    """Numbers of some words from ``start`` on: the first, and the next with a digit and after a name."""
    found = {start}
    near = range(start, min(start + 200, len(words)))
    found.update([i for i in near if DIGITS.search(words[i])][:1])
    found.update([i + 1 for i in near if NAMING.search(words[i]) and i + 1 < len(words)][:1])
    return found


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words as training rows: all that hold a pattern's span, and a few others of each text."""
    names = ["word", "before", "after", "spans", "whole"]
    for batch in batches:
        rows = []
        for value in batch.column(0):
            text = value.as_py() or ""
            words = text.split()
            if not words:
                continue
            own: dict[int, list[Span]] = {i: [] for i in _plain_words(words, crc32(text.encode("utf-8", "replace")) % len(words))}
            spans = pattern_spans(text, value=1)
            starts = [m.start() for m in WORD.finditer(text)] if spans else []
            for kind, start, end in spans:
                i = bisect_right(starts, start) - 1
                own.setdefault(i, []).append((kind, start - starts[i], end - starts[i]))
            whole = " ".join(text_features(text))
            rows += [(words[i], " ".join(words[max(0, i - 2):i]), " ".join(words[i + 1:i + 2]), written(known), whole)
                     for i, known in own.items() if len(words[i]) <= LONGEST_LEARNED]
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=names)


def learn_secrets(docs: DataFrame, sample: int = SAMPLE) -> SecretField:
    """Fit the field on at most ``sample`` words, half of them with a secret if there are as many.

    The words are those with the smallest hashes, so reruns agree; a word counts once with the same
    neighbours. Words of more than ``LONGEST_LEARNED`` characters are found later, but not learned
    from. The corpus is read once, and about twice the sample is looked at to choose it."""
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "secret-words")
    with small_batches(spark):
        (docs.select(F.col("text").cast("string"))
         .mapInArrow(_examples, "word string, before string, after string, spans string, whole string")
         .withColumn("order", F.xxhash64("word", "before", "after")).write.parquet(path))
    found, rows = spark.read.parquet(path), []
    for kind in (F.col("spans") != "", F.col("spans") == ""):
        words = found.where(kind)
        count = words.agg(F.approx_count_distinct("order")).first()[0]
        limit = min(2**63 - 1, int(-2**63 + 2**64 * min(1.0, sample / max(count, 1))))
        rows += (words.where(F.col("order") <= F.lit(limit)).groupBy("order").agg(F.min(F.struct(*found.columns[:-1])).alias("row"))
                 .orderBy("order").limit(sample // 2).select("row.*").collect())
    drop_dir(spark, path)
    examples = []
    for word, before, after, spans, whole in rows:
        whole = tuple(f"{a} {b}" for a, b in zip(*[iter(whole.split())] * 2))
        places, shapes, naming = read_word(word)
        features = token_features(shapes, naming, surroundings(before.split(), after.split()) + whole)
        known = [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in spans.split(",") if x)]
        examples.append((features, _tagged(places, known)))
    np.random.default_rng(3).shuffle(examples)
    return SecretField().fit(examples)


def find_secrets(docs: DataFrame, field: SecretField, columns: list[str] | None = None) -> DataFrame:
    """``docs`` (or some of its columns) with pattern_spans and spans: the spans that the patterns
    find and all spans, each as kind:start:end in code points, end exclusive, joined by commas.

    A NULL or empty text has none. Columns that already have one of the new names are replaced.
    """
    new = ["pattern_spans", "spans"]
    kept = [c for c in (columns if columns is not None else docs.columns) if c not in new]
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            fixed, every = [], []
            for value in batch.column(batch.num_columns - 1):
                text = value.as_py() or ""
                spans = pattern_spans(text)
                fixed.append(written(spans))
                every.append(written(in_order(spans + field.spans(text, spans))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fixed, pa.string()), pa.array(every, pa.string())],
                                             names=[*batch.schema.names[:-1], *new])
    schema = StructType([docs.schema[c] for c in kept] + [StructField(name, StringType()) for name in new])
    return docs.select(*kept, F.col("text").cast("string").alias("_text")).mapInArrow(run, schema)


def redact(text: str | None, spans: str) -> str | None:
    """The text with every span, or overlapping spans together, replaced by a placeholder."""
    if not spans:
        return text
    parts, last = [], 0
    for _, start, end in sorted((x.split(":") for x in spans.split(",")), key=lambda x: int(x[1])):
        start, end = int(start), int(end)
        if start >= last:
            parts += [text[last:start], PLACEHOLDER]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS_AT_ONCE``, so that few changed texts are held."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with the columns they had and all secrets replaced; n_chars, if there, is renewed."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_secrets(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in _in_parts(batches):
            texts = []
            for value in batch.column("text"):
                text = value.as_py()
                spans = pattern_spans(text or "")
                texts.append(redact(text, written(spans + field.spans(text or "", spans))))
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.column(at).type))
    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: numbers by pattern, a checksum of the patterns' spans, and
    all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = find_secrets(docs, learn_secrets(docs), ["doc_id"])
    counts = [F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")
