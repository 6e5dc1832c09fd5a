"""Documents without a doc_id of their own stay in the corpus, once. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

from cohortspark.llm import mixing, similarity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_mix_takes_documents_without_id(spark):
    rows = [(None if i % 2 else i, f"text number {i} of some words", "en", "s", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = Counter(r.text for r in mixing.mixed_documents(docs, share=2).collect())
    assert found == {text: 2 for _, text, *_ in rows}
    taken = mixing.mix_sources(docs, share=0.5).collect()
    assert 0 < sum(r.copies for r in taken if r.doc_id is None) < 20


def test_equal_rows_stay_once(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(1, text(1)), (1, text(1)), (1, text(2)), (2, text(3)), (None, text(3)), (None, text(4)), (None, text(4)),
            (None, text(4) + " more"), (None, text(5)), (3, None), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    found = [(r.doc_id, r.text) for r in similarity.without_similar(docs).collect()]
    fours = [f for f in found if f[1] and f[1].startswith(text(4))]
    assert len(fours) == 1
    assert Counter(f for f in found if f not in fours) == Counter([(1, text(1)), (1, text(2)), (2, text(3)), (None, text(5)), (3, None), (4, "")])
