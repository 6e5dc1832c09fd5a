"""Rows that repeat an id with other content, and names that a text repeats. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from cohortspark.llm import mixing, neighbours, similarity, surrogates

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)


def test_names_are_replaced_wherever_the_text_repeats_them(spark):
    rows = [(1, "Mr. Anders Lindqvist came. Later Lindqvist left. Anders Lindqvist signed, as Anders does; Lindqvists do."),
            (None, "Ms. Clara Oswin called."), (None, "Lindqvist and Clara called 555-010-1234."), (1, "Clara is no name here, 555-010-9999.")]
    found = [r.text for r in surrogates.replace_personal_data(_docs(spark, rows), "key").collect()]
    text = next(t for t in found if t.startswith("Mr."))
    given, surname = text.split()[1], text.split()[2]
    assert text == f"Mr. {given} {surname} came. Later {surname} left. {given} {surname} signed, as {given} does; Lindqvists do."
    assert {given, surname}.isdisjoint({"Anders", "Lindqvist"})
    # Other rows keep their own words, also those that share an id or have none.
    assert any(t.startswith("Lindqvist and Clara called") and "1234" not in t for t in found)
    assert any(t.startswith("Clara is no name here") for t in found) and not any("Oswin" in t for t in found)


def test_short_addresses_do_not_run_out(spark):
    rows = [(i, f"Write to a@b.x{a}{b}") for i, (a, b) in enumerate((a, b) for a in "abcdefghijklmn" for b in "abcdefghijklmn")]
    found = {r.text for r in surrogates.replace_personal_data(_docs(spark, rows), "key").collect()}
    assert len(found) == len(rows) and found.isdisjoint({t for _, t in rows})


def test_every_text_of_a_repeated_id_is_compared(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(1, text(1)), (5, text(1)), (5, text(2)), (9, text(2) + " more"), (7, text(3))]
    found = {r.doc_id: r.component_id for r in similarity.similar_documents(_docs(spark, rows)).collect()}
    assert found == {1: 1, 5: 1, 9: 1, 7: 7}


def test_empty_documents_are_taken_twice_at_most(spark):
    rows = [(i, "") for i in range(20)] + [(30, "some words"), (31, None)]
    assert max(r.copies for r in mixing.mix_sources(_docs(spark, rows), share=9).collect()) == 2


def test_vectors_of_repeated_ids_and_unequal_lengths(spark):
    r = random.Random(0)
    rows = [(i, [r.gauss(0, 1) for _ in range(r.choice([3, 4]))]) for i in range(40)]
    rows += [(i, [r.gauss(0, 1) for _ in range(4)]) for i in range(0, 40, 2)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), every=39, k=3, probed=1.0)
    unit = np.array([v + [0.0] * (4 - len(v)) for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = np.array([i for i, _ in rows])
    scores = unit[39] @ unit.T
    best = [(int(ids[j]), round(float(scores[j]), 9)) for j in np.lexsort((ids, -scores)) if ids[j] != 39][:3]
    assert [(x.vec_id, round(x.score, 9)) for x in found.where("query_id = 39").orderBy("rank").collect()] == best
