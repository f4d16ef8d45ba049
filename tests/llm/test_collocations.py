"""Collocations against brute force, and the packing of phrases."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from gridsentry.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, n string"


def brute(rows, least, top=2000):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found = counts.setdefault(lang or "und", Counter())
            totals[lang or "und"] += len(words)
            found.update(" ".join(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and " " in p}
        ranked = []
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * b >= 80 * a for q, b in often.items()):
                continue
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])], k) for k in range(1, len(words))]
            score, _, l, r = min((floor(Fraction(2000000 * a, l + r)), k, l, r) for l, r, k in cuts)
            ranked.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def texts():
    draw = random.Random(4)
    words = ["New", "york", "city", "the", "of", "\u00e9t\u00e9", "a\u00a0b", "x\x00", "tea", "cup"]
    rows = []
    for i in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]) for _ in range(draw.randint(0, 60)))
        text += draw.choice(["new York City hall ", "one two three four five", ""])
        rows.append((i, text, draw.choice(["en", "fr", None]), "x"))
    return rows + [(None, None, "en", "x"), (1, "", None, "x"), (2, " .\n", "de", "x"), (3, "the of " * 30000, "xx", "x")] + rows[:20]


@pytest.mark.parametrize("range_words, spread", [(1 << 20, 12), (3000, 12), (2000, 2)])
def test_equals_brute_force(spark, monkeypatch, range_words, spread):
    monkeypatch.setattr(co, "RANGE_WORDS", range_words)
    monkeypatch.setattr(co, "SPREAD_BITS", spread)
    found = co.collocations(spark.createDataFrame(texts(), SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == brute(texts(), 30)


def test_only_the_first_are_returned(spark):
    found = co.collocations(spark.createDataFrame(texts(), SCHEMA), least=5, top=7)
    assert sorted(map(tuple, found.collect())) == brute(texts(), 5, 7)


def test_no_rows_and_no_phrases(spark):
    table = spark.createDataFrame(texts(), SCHEMA)
    assert co.collocations(table.limit(0)).count() == 0
    assert co.collocations(table.limit(3)).count() == 0


@pytest.mark.parametrize("bits", [2, 8, 36, 64])
def test_permutation_can_be_undone(bits):
    draw = np.random.default_rng(bits)
    left, right = draw.integers(0, 2**bits - 1, (2, 5000), dtype=np.uint64, endpoint=True)
    spread = co.permuted(left, right, bits)
    assert max(int(half.max()) for half in spread) < 2**bits
    assert all((a == b).all() for a, b in zip(co.restored(*spread, bits), (left, right)))


def test_vocabulary_is_read_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(co, "PART_WORDS", 30)
    spark.range(100).selectExpr("cast(cast(id AS string) AS binary) AS word").repartition(7).write.parquet(scratch + "/words")
    words = [str(k).encode() for k in range(-5, 105)]
    numbers = co.numbers_of(words, scratch + "/words")
    assert len(co.parts(scratch + "/words")) > 1
    assert sorted(numbers[5:105].tolist()) == list(range(1, 101)) and not numbers[:5].any() and not numbers[105:].any()
    assert co.words_of(numbers, scratch + "/words").tolist() == [b""] * 5 + words[5:105] + [b""] * 5
