"""Survival curves against a count by hand and a plain loop. All records are made up for the tests."""

from __future__ import annotations

import random

from cohortspark.operators.survival import survival_curve, times_to_event

TIMES = "child_id string, maternal_pregnancy_exposure int, age_days bigint, event boolean"


def test_small_curve_by_hand(spark):
    # At day 5 a child is censored on the day of another's event: it still counts as at risk.
    rows = [("a", 1, 3, True), ("b", 1, 5, True), ("c", 1, 5, False), ("d", 1, 5, True), ("e", 1, 9, True), ("f", 0, 4, False)]
    found = [tuple(r) for r in survival_curve(spark.createDataFrame(rows, TIMES)).orderBy("age_days").collect()]
    assert [f[:4] for f in found] == [(1, 3, 5, 1), (1, 5, 4, 2), (1, 9, 1, 1)]
    assert [round(f[4], 12) for f in found] == [0.8, 0.4, 0.0]


def test_equals_a_plain_loop(spark):
    r = random.Random(0)
    rows = [(str(i), r.choice([None, 0, 1]), r.randint(0, 40), r.random() < 0.4) for i in range(500)]
    expected = {}
    for group in (None, 0, 1):
        share = 1.0
        for day in range(41):
            events = sum(e for _, g, d, e in rows if g == group and d == day)
            at_risk = sum(g == group and d >= day for _, g, d, _ in rows)
            if events:
                share *= 1 - events / at_risk
                expected[group, day] = (at_risk, events, round(share, 10))
    found = survival_curve(spark.createDataFrame(rows, TIMES).repartition(4)).collect()
    assert {(f[0], f[1]): (f[2], f[3], round(f[4], 10)) for f in found} == expected


def test_which_event_and_end_count(spark):
    children = spark.createDataFrame([(c, b) for c, b in [
        ("early", "2000-01-01"), ("outside", "2000-01-01"), ("unseen", "2000-01-01"), ("no_end", "2000-01-01"), ("no_birth", "junk"),
        ("ended_before", "2000-01-01")]], "child_id string, birth_date string")
    wide = children.selectExpr("child_id", "1 AS maternal_pregnancy_exposure")
    kind = "self_harm_related_hospital_presentation"
    outcomes = spark.createDataFrame([
        ("early", kind, "2001-01-01", True), ("early", kind, "2000-01-11", True), ("early", "other", "2000-01-02", True),
        ("outside", kind, "2012-01-01", True), ("outside", kind, "1999-01-01", True), ("unseen", kind, "2001-01-01", False),
        ("unseen", kind, "2001-01-01", None), ("unseen", kind, "junk", True)],
        "child_id string, outcome_type string, event_date string, event_observed boolean")
    follow_up = spark.createDataFrame(
        [(c, "2010-01-01", 1, 1) for c in ("early", "outside", "no_birth")]
        + [("unseen", "2002-01-01", 1, 1), ("unseen", "2000-01-31", 2, 1), ("unseen", "2003-01-01", 1, 9),
           ("no_end", "2010-01-01", 1, 1), ("no_end", "junk", 2, 1), ("ended_before", "1999-12-31", 1, 1)],
        "child_id string, follow_up_end_date string, record_created_at int, follow_up_id int")
    found = {r.child_id: (r.age_days, r.event) for r in times_to_event(children, wide, outcomes, follow_up).collect()}
    assert found == {"early": (10, True), "outside": (3653, False), "unseen": (30, False)}
