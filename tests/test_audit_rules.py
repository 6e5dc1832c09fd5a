"""Each audit rule on one record that breaks it and one that does not. All records are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortspark.operators import audit as A
from cohortspark.operators import faults as FT
from cohortspark.operators.dedupe import first_copy
from cohortspark.plans import queries as Q
from cohortspark.sources.schemas import raw_schema


def _table(spark, name, rows):
    names = [f.name for f in raw_schema(name).fields]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], raw_schema(name))


def _issues(df):
    return {(r.rule_id, r.record_id) for r in df.select("rule_id", "record_id").collect()}


def _child(child_id, **changes):
    return {"child_id": child_id, "family_id": "F1", "mother_id": "M1", "father_id": "P1", "conception_date": "2000-01-01",
            "birth_date": "2000-10-07", "gestational_age_weeks": 40, "birth_order": 1, "multiple_birth": False} | changes


def test_children_and_siblings(spark):
    good = [_child("a"), _child("b", birth_order=2, conception_date="2003-01-01", birth_date="2003-10-08")]
    rows = good + [_child("late", family_id="F2", conception_date="2001-01-01"),
                   _child("weeks", family_id="F3", gestational_age_weeks=30),
                   _child("x1", family_id="F4"), _child("x2", family_id="F4", birth_date="2003-10-07"),
                   _child("gap1", family_id="F5"), _child("gap3", family_id="F5", birth_order=3, birth_date="2004-10-07"),
                   _child("m1", family_id="F6"), _child("m2", family_id="F6", birth_order=2, mother_id="M9", birth_date="2005-10-07"),
                   _child("near1", family_id="F7"), _child("near2", family_id="F7", birth_order=2, birth_date="2000-12-07")]
    children = _table(spark, "children_births", rows)
    found = _issues(A.audit_child_chronology(children))
    assert {i for i in found if i[0] == "CHR001"} == {("CHR001", "late")}
    assert ("CHR002", "weeks") in found and not found & {("CHR002", "a"), ("CHR002", "b")}
    found = _issues(A.audit_siblings(children))
    assert {i for i in found if i[0] in ("SIB001", "SIB003")} == {("SIB001", "x1"), ("SIB001", "x2"), ("SIB003", "m1"), ("SIB003", "m2")}
    families = {"SIB002": {"x1", "x2", "gap1", "gap3"}, "SIB004": {"near1", "near2"}}
    for rule, allowed in families.items():
        hit = {record for r, record in found if r == rule}
        assert hit and hit <= allowed


def test_child_keys_and_links(spark):
    rows = [_child("a"), _child("twice"), _child("twice"), _child("none", family_id=None), _child("lost", family_id="F99"),
            _child("no_mother", mother_id="M99"), _child("no_father", father_id="P99"), _child("other", mother_id="M2"),
            _child("same", father_id="M1")]
    children = _table(spark, "children_births", rows)
    families = _table(spark, "families", [{"family_id": "F1"}, {"family_id": "F2"}])
    parents = _table(spark, "parents", [{"parent_id": p, "family_id": f} for p, f in (("M1", "F1"), ("P1", "F1"), ("M2", "F2"))])
    assert _issues(A.audit_child_keys(children, families)) == {("KEY001", "twice"), ("KEY002", "none"), ("KEY002", "lost")}
    found = _issues(A.audit_child_links(children, parents))
    assert {("CH001", "no_mother"), ("CH002", "no_father"), ("CH003", "other"), ("CH004", "same")} <= found
    assert not {record for _, record in found} & {"a", "twice"}


def test_events(spark):
    parents = _table(spark, "parents", [{"parent_id": "M1", "family_id": "F1", "birth_year": 1980}])
    events = [("fine", "1994-01-01"), ("junk", "1994-02-30"), ("young", "1993-12-31"), ("twice", "2000-01-01"), ("twice", "2000-01-01")]
    table = _table(spark, "parental_mh_events", [{"event_id": e, "parent_id": "M1", "event_date": d} for e, d in events])
    assert _issues(A.audit_events(table, parents)) == {("KEY003", "twice"), ("EVT001", "junk"), ("EVT002", "young")}


def test_outcomes(spark):
    good = {"child_id": "a", "outcome_type": "t", "event_date": "2010-10-07", "event_observed": True, "event_age_years": 10.0,
            "censor_age_years": 18.0}
    changes = {"fine": {}, "early": {"event_date": "2000-10-06", "event_age_years": 0.0}, "unseen": {"event_observed": False},
               "age": {"event_age_years": 10.2}, "censored": {"censor_age_years": 9.0}}
    table = _table(spark, "offspring_outcomes", [good | {"outcome_event_id": k} | c for k, c in changes.items()])
    assert _issues(A.audit_outcomes(table, _table(spark, "children_births", [_child("a")]))) == {
        ("OUT001", "early"), ("OUT002", "unseen"), ("OUT003", "age"), ("OUT004", "censored")}


def _sitting(assessment_id, **changes):
    return {"assessment_id": assessment_id, "child_id": "a", "assessment_age_years": 8, "assessment_domain": "literacy",
            "assessment_date": "2008-10-07", "assessment_status": "observed", "standardised_score": 0.1} | changes


def test_assessments_of_crowded_children_are_judged_alike(spark):
    rows = [_sitting("one"), _sitting("again"), _sitting("words", assessment_domain="numeracy"),
            _sitting("off", child_id="b", assessment_date="2010-10-07"), _sitting("lost", child_id="c"),
            *[_sitting("copied", child_id="d")] * 7]
    table = _table(spark, "education_assessments", rows)
    children = _table(spark, "children_births", [_child(c) for c in "abd"])
    found = A.audit_assessments(table, children).groupBy("rule_id", "record_id").count().collect()
    assert {tuple(r) for r in found} == {("KEY004", "copied", 7), ("EDU005", "copied", 7), ("EDU005", "one", 1),
                                         ("EDU005", "again", 1), ("EDU006", "off", 1), ("EDU006", "lost", 1)}
    births = A._first_birth(children)
    usual, crowded = [A._with_birth_and_sittings(table, births, hot_rows=n) for n in (100, 2)]
    assert sorted(map(str, usual.collect())) == sorted(map(str, crowded.collect()))


def test_blocked_children_need_no_events(spark, tmp_path):
    rows = {"families": {"family_id": "F1"}, "parents": {"parent_id": "M1"}, "children_births": _child("a"),
            "parental_mh_events": {"event_id": "e", "parent_id": "M1"}, "education_assessments": _sitting("s"),
            "offspring_outcomes": {"outcome_event_id": "o", "child_id": "a"}}
    tables = {}
    for name, row in rows.items():
        _table(spark, name, [row]).write.parquet(str(tmp_path / name))
        tables[name] = spark.read.parquet(str(tmp_path / name))
    audit = A.linkage_audit(tables, ordered=False)
    read = lambda df: {name for name in rows for file in df.inputFiles() if f"/{name}/" in file}
    assert read(audit) == set(rows)
    assert read(A.blocked_children(audit)) == set(rows) - {"parental_mh_events"}


def test_every_planted_fault_is_found(spark, small_dir):
    found = {r.expected_rule_id: (r.planted, r.found) for r in Q.fault_detection(spark, small_dir).collect()}
    assert len(found) == 21 and set(found.values()) == {(3, 3)}


def test_faults_are_planned_from_few_rows(spark):
    ids = spark.range(20_000).select(F.concat(F.lit("r"), F.col("id")).alias("id"), (F.col("id") % 400 == 0).alias("rare"))
    rules, seen = {"COMMON": F.lit(True), "RARE": F.col("rare")}, []

    def rows(some):
        seen.append(some.count())
        return some

    found = FT.Candidates(ids, "id", 1, {"COMMON": F.lit(True)}, rows=rows)
    assert len(seen) == 1 and seen[0] < 1000
    everything = FT.Candidates(ids, "id", 1, {"COMMON": F.lit(True)}, size=1)
    assert found.rows["COMMON"] == everything.rows["COMMON"] and len(found.rows["COMMON"]) == FT.TARGETS
    assert FT.Candidates(ids, "id", 1, rules).rows == FT.Candidates(ids, "id", 1, rules, size=1).rows


def test_repeated_exposure_rows(spark):
    day = "2000-01-01"
    rows = [("a", "P1", "mother", day), ("a", "P1", "father", day), ("b", None, "mother", day), ("b", None, "father", day),
            ("c", "P2", "mother", day), ("c", "P3", "father", "2000-03-01")]
    long = spark.createDataFrame(rows, "child_id string, parent_id string, parent_role string, start string").select(
        "child_id", F.lit("F1").alias("family_id"), "parent_id", F.lit("pregnancy").alias("window"),
        F.to_date("start").alias("window_start"), F.to_date(F.lit("2000-02-01")).alias("window_end"))
    found = A.audit_exposure_rows(long)
    assert sorted((r.rule_id, r.record_id) for r in found.collect()) == [("EXP001", "c|P3|pregnancy")] + [
        ("EXP002", r) for r in ("a|P1|pregnancy", "a|P1|pregnancy", "b||pregnancy", "b||pregnancy")]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan  # it would hold every exposure row of a task in memory


def test_rules_start_from_stored_first_copies(spark):
    children = [_child("a"), _child("a", gestational_age_weeks=30), _child("b", family_id="F2", gestational_age_weeks=20)]
    early, late = "2001-01-01 00:00:00", "2001-01-02 00:00:00"
    born = _table(spark, "children_births", children).drop("record_created_at")
    born = born.withColumn("record_created_at", F.to_timestamp(F.when(F.col("gestational_age_weeks") == 40, early).otherwise(late)))
    tables = {n: _table(spark, n, []) for n in ("families", "parents", "parental_mh_events", "education_assessments", "offspring_outcomes")}
    tables["children_births"] = born
    alone, shared = A.linkage_audit(tables), A.linkage_audit(tables, first=first_copy(born).localCheckpoint())
    assert sorted(map(str, alone.collect())) == sorted(map(str, shared.collect()))
    assert {("CHR002", "b"), ("KEY001", "a")} <= _issues(shared) and ("CHR002", "a") not in _issues(shared)
    chosen = [a._jdf.queryExecution().analyzed().toString().count(") AS _v#") for a in (alone, shared)]
    assert chosen[1] < chosen[0]
