"""Importance resampling against a plain count of every n-gram. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortspark.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _grams(text: str | None, most: int) -> tuple[int, list[str]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def _text(r: random.Random, words: int) -> str:
    return "".join(r.choice(["a", "Bc", "é9", "世界", "z" * 70, "q" * 5000, "and", "THE"]) + r.choice([" ", "\n", "--", "\x00", "_"])
                   for _ in range(words))


def test_checksums_equal_those_of_the_ngrams_own_bytes():
    r = random.Random(0)
    for _ in range(60):
        text = _text(r, r.randint(0, 12))
        words, found = resampling.ngram_checksums(text.encode(), 3)
        expected = _grams(text, 3)
        assert words == expected[0] and found.tolist() == [zlib.crc32(g.encode()) for g in expected[1]]


@pytest.mark.parametrize("most", [1, 2])
def test_weights_and_ranks_equal_a_plain_count(spark, most):
    r = random.Random(1)
    rows = [(i, _text(r, r.randint(0, 60))) for i in range(150)] + [(150, None), (151, ""), (None, "a " * 30), (None, "a " * 30)]
    rows += [(7000 + i // 40, "and so on " * 9) for i in range(80)]
    target = [("t1", "and a THE"), ("t2", None), ("t3", "new words é9")]
    docs = spark.createDataFrame([(d, t, 1, 2, 3) for d, t in rows], "doc_id bigint, text string, score int, part int, rank int")
    found = resampling.resample(docs.repartition(5), spark.createDataFrame(target, "item_id string, text string"),
                                percent=30, most_words=most, buckets=97, least_words=20, seed=5).collect()

    count = lambda texts: Counter(zlib.crc32(g.encode()) % 97 for t in texts for g in _grams(t, most)[1])
    own, wanted = count(t for _, t in rows), count(t for _, t in target)
    s, t = sum(own.values()) + 97, sum(wanted.values()) + 97
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in range(97)]
    expected = []
    for doc_id, text in rows:
        words, grams = _grams(text, most)
        weight = sum(gain[zlib.crc32(g.encode()) % 97] for g in grams) // max(len(grams), 1)
        h = int(hashlib.sha256(f"5:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), words))
    able = sorted((e for e in expected if e[4] >= 20), key=lambda e: (-e[3], e[0] is None, e[0] or 0))
    drawn = able[:30 * len(able) // 100]
    assert Counter(tuple(f)[:4] for f in found) == Counter(e[:4] for e in expected)
    ranked = sorted((f for f in found if f.rank), key=lambda f: f.rank)
    assert [(f.rank, f.doc_id, f.score) for f in ranked] == [(i, e[0], e[3]) for i, e in enumerate(drawn, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert resampling.resample(docs, docs).count() == 0
    one = spark.createDataFrame([(1, "word " * 20)], "doc_id bigint, text string")
    assert [tuple(r)[:3] for r in resampling.resample(one, docs, percent=100).collect()] == [
        (1, 20, math.floor(1000 * math.log(10020 / (21 * 10000))))]


def test_long_moves_take_several_lookups():
    for length in (0, 1, 63, 64, 4095, 4096, 300_001):
        whole = zlib.crc32(b"ab" + b"x" * length)
        value = resampling.moved_by(np.array([zlib.crc32(b"ab")], np.uint32), np.array([length]))[0]
        assert whole == value ^ zlib.crc32(b"x" * length)
