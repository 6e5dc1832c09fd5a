"""Hazard ratios, design differences, balance and diverging scores against plain loops. All records are made up."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest

from cohortspark.operators import contrasts as CT
from cohortspark.operators.hazard import hazard_ratios
from cohortspark.operators.panel import score_column

TIMES = "child_id string, family_id string, maternal_pregnancy_exposure int, age_days bigint, event boolean"


def plain_cox(rows, stratum):
    """(ratio, error) by bisection over whole risk sets; rows are (family, x, day, event)."""
    def terms(b):
        for f, x, t, e in rows:
            if e:
                at_risk = [r for r in rows if stratum(r) == stratum((f, x, t, e)) and r[2] >= t]
                w = sum(math.exp(b * r[1]) for r in at_risk)
                yield (f, x, t, e), sum(r[1] * math.exp(b * r[1]) for r in at_risk) / w, w

    low, high = -10.0, 10.0
    for _ in range(60):
        b = (low + high) / 2
        low, high = (b, high) if sum(r[1] - m for r, m, _ in terms(b)) > 0 else (low, b)
    events = list(terms(b))
    families = {}
    for row in rows:
        f, x, t, _ = row
        residual = -sum(math.exp(b * x) * (x - m) / w for r, m, w in events if stratum(r) == stratum(row) and r[2] <= t)
        families[f] = families.get(f, 0) + residual
    for (f, x, *_), m, _ in events:
        families[f] += x - m
    return math.exp(b), math.sqrt(sum(v * v for v in families.values())) / sum(m * (1 - m) for _, m, _ in events)


def test_hazard_ratios_equal_a_plain_fit(spark):
    r = random.Random(3)
    rows = [(f"f{r.randint(0, 40)}", r.randint(0, 1), r.randint(0, 25), r.random() < 0.5) for _ in range(150)]
    odd = [("none", None, 1, 5, True), ("unknown", "f1", None, 5, True)]
    frame = spark.createDataFrame([(str(i), *row) for i, row in enumerate(rows)] + odd, TIMES)
    found = {row.model: row for row in hazard_ratios(frame).collect()}
    mixed = {f for f, *_ in rows if {x for g, x, *_ in rows if g == f} == {0, 1}}
    siblings = [row for row in rows if row[0] in mixed]
    for model, chosen, stratum in (("cohort", rows, lambda row: 0), ("sibling", siblings, lambda row: row[0])):
        ratio, error = plain_cox(chosen, stratum)
        row = found[model]
        assert (row.hazard_ratio, row.standard_error) == pytest.approx((ratio, error), rel=1e-6)
        assert row.ci_low == pytest.approx(ratio * math.exp(-1.96 * error), rel=1e-6)
        assert (row.n_children, row.n_families, row.n_events) == (
            len(chosen), len({f for f, *_ in chosen}), sum(e for *_, e in chosen))


def test_hazard_ratio_without_a_finite_value(spark):
    only_exposed = [("a", "f", 1, 3, True), ("b", "f", 0, 9, False)]
    for rows, counts in ((only_exposed, (2, 1, 1)), ([], (0, 0, 0))):
        for row in hazard_ratios(spark.createDataFrame(rows, TIMES)).collect():
            assert row[1:5] == (None,) * 4 and row[5:] == counts


def test_diverging_scores(spark):
    r = random.Random(8)
    names = [score_column(a, "literacy") for a in (8, 10, 12, 14)]
    rows = []
    for i in range(60):
        x = i % 2
        rows.append((f"c{i}", f"f{i // 3}", x, *[None if r.random() < 0.2 else 1 - 0.1 * a - 0.5 * x - 0.05 * a * x + r.gauss(0, 0.1)
                                                 for a in (0, 2, 4, 6)], 0.5))
    schema = ("child_id string, family_id string, maternal_pregnancy_exposure int, " + ", ".join(f"{n} double" for n in names)
              + f", {score_column(8, 'numeracy')} double")
    frame = spark.createDataFrame(rows, schema)
    for a in (10, 12, 14):
        frame = frame.selectExpr("*", f"CAST(NULL AS double) AS {score_column(a, 'numeracy')}")
    found = {(g.assessment_domain, g.term): g for g in CT.trajectory_divergence(frame).collect()}
    points = [(f, x, a, y) for _, f, x, *scores, _ in rows for a, y in zip((0, 2, 4, 6), scores) if y is not None]
    X = np.array([[1, a, x, a * x] for _, x, a, _ in points], float)
    y = np.array([p[3] for p in points])
    inverse = np.linalg.inv(X.T @ X)
    beta = inverse @ X.T @ y
    sums = {}
    for row, e, p in zip(X, y - X @ beta, points):
        sums[p[0]] = sums.get(p[0], 0) + row * e
    g, n = len(sums), len(points)
    V = g / (g - 1) * (n - 1) / (n - 4) * inverse @ sum(np.outer(s, s) for s in sums.values()) @ inverse
    for term, i in (("gap_at_8", 2), ("gap_change_per_year", 3)):
        row = found["literacy", term]
        assert (row.estimate, row.standard_error) == pytest.approx((beta[i], math.sqrt(V[i, i])))
        assert (row.n_scores, row.n_families) == (n, g)
        # One age only: the change a year cannot be told, so nothing is estimated.
        assert found["numeracy", term][2:] == (None, None, None, None, 60, 60, 20)
