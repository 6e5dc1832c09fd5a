"""Scores of texts do not depend on the rows beside them."""

from __future__ import annotations

import numpy as np

from cohortspark.llm import quality


def test_score_ignores_neighbouring_texts():
    model = np.random.default_rng(0).standard_normal(4 * quality.BUCKETS + 2)
    score = lambda texts: quality._assess(texts, model)[-1]
    alone = score(["some short text"])[0]
    assert score(["some short text", "zebra", "", "some short text", "other words"])[[0, 3]].tolist() == [alone, alone]
    assert score([""]).shape == (1,)
