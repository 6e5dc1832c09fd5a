"""The compression classifier on held-out texts and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortspark.llm import compression

SCHEMA = "doc_id bigint, text string, label int, good string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(0)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(200)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n)) + "."
    junk = lambda n: " ".join(r.choice(words).upper() + r.choice(["!!", "***"]) for _ in range(n))
    return [(i, (prose if i % 3 else junk)(r.choice([8, 40, 300]))) for i in range(400)]


def test_held_out_texts_are_told_apart(spark, rows):
    docs = spark.createDataFrame([(i, t, 9, "clash") for i, t in rows] + [(900, None, 9, ""), (901, "", 9, ""), (902, "x" * 300_000, 9, ""),
                                                                       (0, rows[0][1], 9, "")], SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(900, None), (5, None), (7777, 1), (None, 0)],
                                   "doc_id bigint, quality int")
    found = compression.good_probabilities(docs, labels, where=F.col("doc_id") % 4 > 0).collect()
    assert len(found) == len(rows) + 4 and all(0 <= f.good <= 1 for f in found)
    unseen = [f for f in found if f.doc_id < 400 and f.doc_id % 4 == 0]
    assert sum((f.good >= 0.5) == (f.doc_id % 3 > 0) for f in unseen) >= 0.95 * len(unseen)
    assert len({f.good for f in found if f.doc_id == 0}) == 1 and len({f.good for f in found if f.doc_id in (900, 901)}) == 1


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    for labels in ([], [(1, 1), (2, 1)]):
        table = spark.createDataFrame(labels, "doc_id bigint, quality int")
        assert {f.good for f in compression.good_probabilities(docs, table).collect()} == {0.5}
    assert compression.good_probabilities(docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0


def test_few_labels_give_probabilities(spark):
    docs = spark.createDataFrame([(1, "some words " * 9), (2, "@@ !! " * 9)], "doc_id bigint, text string")
    found = compression.good_probabilities(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")).collect()
    assert {f.doc_id: f.good > 0.5 for f in found} == {1: True, 2: False}
