"""Window packing, phrase mining and hard negatives against brute-force versions on odd rows."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmarts.llm import hard_negatives, phrases, window_packing


def ordered(values):
    return sorted(values, key=lambda v: tuple((x is not None, x) for x in v))


# ------------------------------------------------------------------ windows


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(3)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 9))) for _ in range(pick.randint(0, 200)))
             for _ in range(60)]
    texts += [None, "", " \n\t  ", "x" * 5000, "a<|endoftext|>b", "ñandú 日本語 ½ it's  WE'LL   \r\n 12½", "\x00\x1f é́ 👩‍👩‍👧",
              " ".join(texts[:40]) * 5]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], "clash")], "doc_id long, text string, start string")


@pytest.mark.parametrize("parts", [1, 7])
def test_windows(docs, parts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = window_packing.fill_windows(docs.repartition(parts), length=128, pool=5000).collect()
    pieces, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
        windows[r.sequence_id].append((r.offset, len(ids)))
    want = collections.defaultdict(list)
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        want[r.doc_id, len(ids)] += ids
    assert {k: sum(len(ids) for _, ids in v) for k, v in pieces.items()} == {k: len(v) for k, v in want.items()}
    for key, ids in want.items():
        if key[1] == len(ids):  # the id isn't repeated
            assert [i for _, part in sorted(pieces[key]) for i in part] == ids
            assert [s for s, _ in sorted(pieces[key])] == [0, *np.cumsum([len(p) for _, p in sorted(pieces[key])])[:-1]]
    lengths = []
    for held in windows.values():
        held.sort()
        assert [o for o, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]]
        lengths.append(sum(n for _, n in held))
    assert all(n <= 128 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 128 for n in lengths) <= 7 * parts


def test_closest_fill_is_closest():
    pick = random.Random(1)
    for _ in range(300):
        sizes = [pick.randint(1, 30) for _ in range(pick.randint(0, 9))]
        room = pick.randint(0, 60)
        counts = collections.Counter(sizes)
        chosen = window_packing.closest_fill(dict(counts), room)
        assert all(0 < n <= counts[s] for s, n in chosen.items())
        sums = {0}
        for size in sizes:
            sums |= {s + size for s in sums if s + size <= room}
        assert sum(s * n for s, n in chosen.items()) == max(sums)


# ------------------------------------------------------------------ phrases


def mined(rows, threshold, most):
    counts, words = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for (lang, *phrase), a in counts.items():
        if len(phrase) < 2 or a < threshold:
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, phrase, a, left, right, words[lang], score))
    kept = []
    for row in out:
        text = " ".join(row[1])
        if not any(o[0] == row[0] and len(o[1]) > len(row[1]) and f" {text} " in f" {' '.join(o[1])} "
                   and 100 * o[2] >= 80 * row[2] for o in out):
            kept.append((row[0], text, *row[2:]))
    result = []
    for lang in words:
        best = sorted((r for r in kept if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:most]
        result += [(lang, i + 1, *r[1:]) for i, r in enumerate(best)]
    return result


@pytest.mark.parametrize("shards", [1, 4])
def test_collocations(spark, shards):
    pick = random.Random(5)
    words = ["new", "York", "city", "the", "of", "é", "日本", "\x01", "don't", "|"]
    rows = [(pick.choice(["en", "de", None, "und"]),
             "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", " ,", "\n", "\r\n"])
                     for _ in range(pick.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "New york City hall")] * 40 + [("en", None), ("de", ""), ("fr", " \t."), ("late", "x y"), ("en", "z " * 3000)]
    rows += [("slow", "once upon a time")] * 31
    table = spark.createDataFrame([(t, lang, "clash") for lang, t in rows], "text string, lang string, key string")
    got = phrases.collocations(table.repartition(3), most=20, shards=shards).collect()
    assert ordered(map(tuple, got)) == ordered(mined(rows, 30, 20))


def test_colliding_places_change_no_count(spark):
    rows = [(" ".join(random.Random(i).choices("abcdefgh", k=30)), "en") for i in range(200)]
    table = spark.createDataFrame(rows, "text string, lang string")
    few, many = (set(map(tuple, phrases.frequent_phrases(table, 5, places=p).collect())) for p in (5, 20))
    assert few == many and len(many) > 300


# ------------------------------------------------------------------ hard negatives


def negatives(rows, step):
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
              if None not in (i, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    for anchor in (r for r in usable if r[0] % step == 0):
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r[1]) for r in usable if r != anchor)
        for score, positive, _ in [r for r in scored if r[2] == anchor[1]][:5]:
            fitting = [r for r in scored if r[2] != anchor[1] and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            yield from ((anchor[0], positive, n + 1, r[1], -score, -r[0]) for n, r in enumerate(fitting))


@pytest.mark.parametrize("block", [8192, 3])
def test_hard_negatives(spark, block):
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 24)) * 0.3
    rows = [(i, (centres[i % 6] + random.normal(size=24) * 0.1).round(2).tolist(), int(random.integers(0, 4)))
            for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(40)] + [rows[20], rows[7]]
    rows += [(400, None, 1), (420, [math.nan] * 24, 1), (440, [None] * 24, 1), (460, [0.0] * 24, 1), (480, [1.0, 2.0], 2),
             (500, [], 0), (None, [1.0] * 24, 0), (520, rows[5][1], None), (20, rows[9][1], rows[9][2])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0, block=block).collect()
    assert ordered(map(tuple, got)) == ordered(negatives(rows, 20)) and len(got) > 100


def test_summaries_bound_products():
    random = np.random.default_rng(6)
    rows = random.integers(-300, 300, (80, 19)).astype(float)
    for segments in (1, 4, 16, 40):
        means, deviations = hard_negatives.summaries(rows, segments)
        middle, spread = means @ means.T, deviations @ deviations.T
        assert (np.abs(rows @ rows.T - middle) <= spread + 1e-6).all()


def test_empty_tables(docs, spark):
    empty = docs.limit(0)
    assert window_packing.fill_windows(empty).count() == 0
    assert phrases.collocations(empty.withColumn("lang", F.lit("en"))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0
