"""Hard negatives against all scores of every pair. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cohortspark.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, ids string"


def _expected(rows, every, positives, wanted, window):
    sound = {(i, tuple(v), y) for i, v, y in rows
             if None not in (i, v, y) and all(x is not None and np.isfinite(x) for x in v)}
    width = max((len(v) for _, v, _ in sound), default=0)
    rows = [(i, np.array([int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (width - len(v)), object), y) for i, v, y in sound]
    found = set()
    for a, v, label in rows:
        if a % every:
            continue
        scores = sorted((-int(v @ w), i, y) for i, w, y in rows if i != a)
        for p, positive, _ in [x for x in scores if x[2] == label][:positives]:
            inside = [x for x in scores if x[2] != label and window[0] * -p <= 100 * -x[0] <= window[1] * -p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside[:wanted], 1)}
    return found


@pytest.mark.parametrize("near", [0.02, 1.0])
def test_equal_to_all_pairs(spark, monkeypatch, near):
    monkeypatch.setattr(negatives, "TREE", 4)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "LEAST_ROWS", 40)
    r = np.random.default_rng(0)
    middle = r.normal(size=(4, 6))
    rows = [(i, (middle[i % 4] + near * r.normal(size=6)).tolist(), int(r.integers(3))) for i in range(150)]
    rows += [(200 + i, rows[5][1], i % 2) for i in range(30)]  # equal vectors under two labels
    rows += [(300, None, 1), (305, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (310, [float("nan")] * 6, 1), (315, [float("inf")] * 6, 1),
             (320, [0.0] * 6, 0), (325, [1.0, -2.0], 0), (330, [], 2), (335, rows[0][1], None), (None, rows[0][1], 0)]
    rows += rows[:7]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)
    found = [tuple(x) for x in negatives.hard_negatives(table, every=5, positives=4, negatives=2).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(rows, 5, 4, 2, (50, 95))


def test_few_or_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1, "", "")], SCHEMA)
    assert negatives.hard_negatives(one).count() == 0


def test_bounds_spare_most_scores():
    r = np.random.default_rng(1)
    anchors = r.normal(size=8) + 1e-3 * r.normal(size=(50, 8))
    vectors, scored = r.normal(size=(4000, 8)), []
    for anchor, rows, scores in negatives.scores_by_tree(anchors, vectors, lambda a, low, high: high >= 5):
        assert np.allclose(scores, vectors[rows] @ anchors[anchor])
        assert set(np.flatnonzero(vectors @ anchors[anchor] >= 5)) <= set(rows)
        scored.append(len(rows))
    assert sum(scored[1:]) < 0.2 * 49 * 4000
