"""Keyed tables, resumed feeds and the exposure refresh. All records are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cohortspark.operators.dedupe import latest_copy
from cohortspark.operators.exposure import exposure_long
from cohortspark.plans.refresh import ExposureStore
from cohortspark.sources.keyed import KeyedTable
from cohortspark.sources.schemas import raw_schema
from cohortspark.sources.tables import SourceTables
from cohortspark.streaming import feeds


def _set(df):
    return sorted(map(str, df.collect()))


def test_batches_rewrite_only_their_buckets(spark, tmp_path):
    schema = "id string, value int, record_created_at int"
    table = KeyedTable(spark, str(tmp_path), "id", schema, buckets=8)
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    assert table.read().count() == 0
    assert feeds.upsert(table, batch(*[(str(i), 0, 1) for i in range(40)]), 0)
    before = table._state()[1]
    assert feeds.upsert(table, batch(("3", 1, 2), ("3", 5, 0), ("new", 2, 1), ("7", 9, 0)), 1)
    assert sum(before.get(b) != folder for b, folder in table._state()[1].items()) <= 3
    found = {r.id: r.value for r in table.read().collect()}
    assert found == {**{str(i): 0 for i in range(40)}, "3": 1, "new": 2}
    assert not feeds.upsert(table, batch(("3", 77, 99)), 1) and {r.id: r.value for r in table.read().collect()} == found
    # A bucket can lose its last row, and a state file that a stopped run left half written is passed over.
    table.update(table.read(), lambda old, new: old.where("id = 'new'"), 2)
    with open(os.path.join(tmp_path, "states", "000000000003.x.json"), "w") as f:
        f.write('{"1": "2')
    assert [r.id for r in table.read().collect()] == ["new"]


def test_a_stopped_feed_goes_on_without_loss_or_repeats(spark, small_dir, tmp_path, monkeypatch):
    events = SourceTables(spark, small_dir).events
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for part in range(4):
        events.where(F.abs(F.xxhash64("event_id", "record_created_at")) % 4 == part).coalesce(1).write.mode("append").parquet(source)
    run = lambda: feeds.upsert_stream(spark, source, "parental_mh_events", "event_id", work)
    merged, calls = feeds.upsert, []

    def stops_at_the_third(table, batch, number):
        calls.append(number)
        if len(calls) == 3:
            merged(table, batch, number)  # stored, but the stream does not hear of it
            raise RuntimeError("stopped")
        return merged(table, batch, number)

    monkeypatch.setattr(feeds, "upsert", stops_at_the_third)
    with pytest.raises(Exception, match="stopped"):
        run()
    assert _set(run()) == _set(latest_copy(events, "event_id"))
    assert calls == [0, 1, 2, 2, 3]
    assert _set(run()) == _set(latest_copy(events, "event_id")) and len(calls) == 5


def test_quarantine_is_not_repeated_after_a_restart(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "education_assessments.parquet")
    first = [x.count() for x in feeds.validate_assessments(spark, source, str(tmp_path))]
    assert min(first) > 0 and [x.count() for x in feeds.validate_assessments(spark, source, str(tmp_path))] == first


def test_refreshed_exposures_equal_a_full_build(spark, tmp_path):
    r = random.Random(2)
    day = lambda: f"20{r.randint(10, 13)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}"
    children, events = [], []
    for i in range(60):
        child = {"child_id": f"c{r.randint(0, 40)}", "family_id": "f", "mother_id": f"m{r.randint(0, 9)}", "father_id": None,
                 "conception_date": "2011-02-01", "birth_date": r.choice(["2011-11-01", "2012-01-05", "junk"]), "stamp": i}
        children.append(child)
        events += [{"event_id": f"e{r.randint(0, 80)}", "parent_id": f"m{r.randint(0, 9)}", "event_date": day(), "stamp": i} for _ in range(2)]

    def table(name, rows):
        schema = raw_schema(name)
        stamp = F.timestamp_seconds(F.col("stamp").cast("long") * 3600)
        made = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'stamp' else 'string'}" for c in rows[0]))
        return made.select(*[(stamp if f.name == "record_created_at" else F.col(f.name) if f.name in rows[0] else F.lit(None))
                             .cast(f.dataType).alias(f.name) for f in schema.fields])

    store, seen, before = ExposureStore(spark, str(tmp_path), buckets=4), 0, {}
    kids, stays = table("children_births", children), table("parental_mh_events", events)
    hour = lambda n: F.timestamp_seconds(F.lit(n * 3600))
    for number, until in enumerate((25, 40, 60)):
        part = lambda df: df.where((F.col("record_created_at") >= hour(seen)) & (F.col("record_created_at") < hour(until)))
        changes = {(c.child_id, c.parent_role, c.window): c.change for c in store.deliver(part(kids), part(stays), number).collect()}
        known = lambda df, key: latest_copy(df.where(F.col("record_created_at") < hour(until)), key)
        columns = store.exposures.schema.names
        full = exposure_long(known(kids, "child_id"), known(stays, "event_id")).select(*columns)
        assert _set(store.exposures.read()) == _set(full)
        now = {(x.child_id, x.parent_role, x.window): x for x in full.collect()}
        assert changes == {k: "added" if k not in before else "removed" if k not in now else "changed"
                           for k in before.keys() | now.keys() if before.get(k) != now.get(k)}
        seen, before = until, now
    assert store.deliver(kids, stays, 3).count() == 0 and _set(store.exposures.read()) == _set(full)


def test_a_long_backlog_takes_few_batches(spark, tmp_path):
    schema = raw_schema("parental_mh_events")
    row = lambda n: [f"e{n % 9}" if f.name == "event_id" else "x" if f.dataType.typeName() == "string" else None for f in schema.fields]
    source = str(tmp_path / "in")
    spark.createDataFrame([row(n) for n in range(24)], schema).repartition(12).write.parquet(source)
    current = feeds.upsert_stream(spark, source, "parental_mh_events", "event_id", str(tmp_path / "work"))
    assert current.count() == 9
    assert len(os.listdir(tmp_path / "work" / "current" / "states")) <= 2 * feeds.BACKLOG_BATCHES  # each with its checksum file


def test_a_row_is_quarantined_if_and_only_if_it_breaks_a_rule(spark):
    # Assessments made up for the test: one sound, one for each way to break a rule, one with nulls throughout.
    sound = dict(age=8, score=0.5, status="observed", date="2008-10-07", domain="literacy")
    changes = [{}, {"age": 9}, {"score": None}, {"status": "missing"}, {"score": 4.5}, {"date": "2008-02-30"},
               {"domain": "art"}, {"status": None}, dict.fromkeys(sound)]
    rows = spark.createDataFrame([tuple((sound | c).values()) for c in changes],
                                 "assessment_age_years int, standardised_score double, assessment_status string, "
                                 "assessment_date string, assessment_domain string")
    judged = rows.select(feeds.breaks_a_rule().alias("broken"), feeds.broken_rules(rows).alias("rules")).collect()
    assert [r.broken for r in judged] == [bool(r.rules) for r in judged] == [False] + [True] * 8
