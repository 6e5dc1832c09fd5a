"""Exposure counts against a brute-force Python version, with and without hot-parent splitting."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortspark.operators import exposure as X

CHILDREN = [
    # child, family, mother, father, birth, conception
    ("c1", "f1", "m1", "p1", "2010-06-01", "2009-09-01"),
    ("c2", "f1", "m1", "p1", "2012-03-15", "2011-06-20"),
    ("c3", "f2", "m1", None, "2011-01-10", "2010-04-10"),
    ("c4", "f3", "m2", "p2", "2013-02-30", "2012-05-01"),   # not a real day: no windows
    ("c5", "f4", None, "p1", "2014-07-07", "2013-10-01"),
    ("c6", "f5", "m3", "p3", "2010-01-01", "2010-05-01"),   # conception after birth: no windows
]

EVENTS = [
    ("m1", "2009-01-01"), ("m1", "2009-01-01"), ("m1", "2010-02-02"), ("m1", "2010-06-02"),
    ("m1", "2011-08-01"), ("m1", "2013-01-01"), ("m1", "bad-date"), ("p1", "2009-08-31"),
    ("p1", "2012-03-15"), ("p1", "2014-07-08"), ("p1", "2016-07-06"), ("m2", "2012-06-01"),
    (None, "2010-01-01"), ("zz", "2010-01-01"),
]


def brute_force(spec=X.DEFAULT_WINDOWS):
    day = dt.date.fromisoformat
    events = {}
    for pid, d in EVENTS:
        try:
            events.setdefault(pid, []).append(day(d))
        except ValueError:
            pass
    out = {}
    for child, _family, mother, father, birth, conception in CHILDREN:
        try:
            b, c = day(birth), day(conception)
        except ValueError:
            continue
        if c > b:
            continue
        windows = {"preconception": (c - dt.timedelta(spec.preconception_days), c - dt.timedelta(1)),
                   "pregnancy": (c, b),
                   "postnatal_0_2": (b + dt.timedelta(1), b + dt.timedelta(spec.postnatal_days))}
        for role, pid in (("mother", mother), ("father", father)):
            for name, (lo, hi) in windows.items():
                hits = [e for e in events.get(pid, []) if pid is not None and lo <= e <= hi]
                out[(child, role, name)] = (len(hits), min(hits) if hits else None)
    return out


def frames(spark):
    children = spark.createDataFrame(
        CHILDREN, "child_id string, family_id string, mother_id string, father_id string, "
                  "birth_date string, conception_date string")
    events = spark.createDataFrame(EVENTS, "parent_id string, event_date string")
    return children, events


@pytest.mark.parametrize("hot", [1, 2, 100_000])
def test_exposure_long_matches_brute_force(spark, hot):
    children, events = frames(spark)
    rows = X.exposure_long(children, events, hot_parent_windows=hot).collect()
    got = {(r["child_id"], r["parent_role"], r["window"]): (r["event_count"], r["first_event_date"])
           for r in rows}
    assert len(rows) == len(got)
    assert got == brute_force()
    assert all(r["binary_exposure"] == int(r["event_count"] > 0) for r in rows)


def test_hot_parent_threshold_must_be_positive(spark):
    children, events = frames(spark)
    with pytest.raises(ValueError):
        X.exposure_long(children, events, hot_parent_windows=0)


def test_windows_are_not_grouped_after_the_join(spark):
    """Each window is a group of its own, so grouping them would hold them all in memory."""
    children = spark.createDataFrame([], ", ".join(f"{c} string" for c in X.CHILD_COLUMNS))
    long = X.exposure_long(children, spark.createDataFrame([], "parent_id string, event_date string"))
    plan = long._jdf.queryExecution().analyzed().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "window_start" in line]


def test_severities_are_counted_in_one_pass(spark):
    children = spark.createDataFrame([("a", "f", "m", "p", "2010-06-01", "2009-09-01")], ", ".join(f"{c} string" for c in X.CHILD_COLUMNS))
    events = spark.createDataFrame([("e1", "m", "2010-01-01"), ("e1", "m", "2010-01-01"), ("e2", "m", "2010-01-01"), ("e3", "p", "2009-01-01")],
                                   "event_id string, parent_id string, event_date string")
    reviews = spark.createDataFrame([("e1", " Mild", 1, 1), ("e1", "severe", 1, 2), ("e3", "grave", 1, 3)],
                                    "event_id string, reviewed_severity string, record_created_at int, severity_code_id int")
    by = X.exposure_by_severity(children, events, reviews)
    rows = {(r.parent_role, r.window, r.severity): (r.n_children, r.exposed_children, r.total_events) for r in by.collect()}
    hits = {("mother", "pregnancy", "severe"): 2, ("mother", "pregnancy", "uncoded"): 1, ("father", "preconception", "uncoded"): 1}
    assert rows == {(r, w, s): (1, int((r, w, s) in hits), hits.get((r, w, s), 0))
                    for r in X.ROLES for w in X.WINDOWS for s in X.SEVERITIES}
    plan = by._jdf.queryExecution().analyzed().toString()
    assert plan.count("collect_list") == 1
