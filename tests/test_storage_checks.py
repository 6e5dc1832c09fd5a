"""Written tables read back unchanged, and checks see the columns that are really stored."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortspark.operators.audit import audit_child_keys
from cohortspark.operators.exposure import exposure_by_severity, exposure_long, exposure_prevalence
from cohortspark.operators.dedupe import first_copy
from cohortspark.operators.panel import attrition_by_exposure
from cohortspark.sources.schemas import SOURCE_TABLES
from cohortspark.sources.storage import new_run_id
from cohortspark.sources.tables import read_source_tables, read_written_table, write_sorted, write_source_tables


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_source_tables_read_back_unchanged(spark, small_dir, tmp_path):
    tables = read_source_tables(spark, small_dir)
    write_source_tables(tables, str(tmp_path))
    for name in SOURCE_TABLES:
        assert _same_rows(tables[name], read_written_table(spark, str(tmp_path), name)), name


def test_later_runs_sort_last():
    ids = [new_run_id() for _ in range(200)]
    assert [i.split("-")[0] for i in ids] == sorted(i.split("-")[0] for i in ids) and len({i.split("-")[0] for i in ids}) > 100


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_sorted_write_keeps_text_and_order(spark, tmp_path, fmt):
    # Text made up to be hard on delimited files.
    rows = [(1, "b", "two\nlines\r\nand \"quotes\", commas\\"), (2, "a", ""), (3, "é", None), (4, None, "  padded\t "), (5, "c", "\\N x")]
    df = spark.createDataFrame(rows, "id bigint, name string, content string").repartition(3)
    write_sorted(df.where("id < 3"), str(tmp_path / "t"), ["name"], fmt)
    back = write_sorted(df, str(tmp_path / "t"), ["name"], fmt)
    assert sorted(map(tuple, back.collect())) == rows
    files = sorted({r.f for r in back.select(F.input_file_name().alias("f")).collect()})
    names = [r.name for f in files for r in back.where(F.input_file_name() == f).collect()]
    assert names == ["a", "b", "c", "é", None]


def test_white_space_family_counts_as_missing(spark, small_dir):
    tables = read_source_tables(spark, small_dir)
    child = tables.children.limit(1).withColumns({"child_id": F.lit("CH-1"), "family_id": F.lit("\t ")})
    rows = audit_child_keys(child, tables.families).collect()
    assert [(r.rule_id, r.family_id, r.child_id) for r in rows] == [("KEY002", None, "CH-1")]


def test_severities_add_up_to_all_events(spark, small_dir):
    tables = read_source_tables(spark, small_dir)
    reviews = spark.read.parquet(os.path.join(small_dir, "event_severity_codes.parquet"))
    children = first_copy(tables.children)
    by = exposure_by_severity(children, tables.events, reviews)
    whole = exposure_prevalence(exposure_long(children, tables.events)).select("parent_role", "window", "total_events")
    assert by.count() == 24
    assert _same_rows(by.groupBy("parent_role", "window").agg(F.sum("total_events").alias("total_events")), whole)


def test_attrition_counts_lost_and_unknown(spark):
    children = spark.createDataFrame([("a", "2010-01-01"), ("b", "2010-01-01"), ("c", "2010-01-01"), ("d", "2017-01-01"), ("e", "x")],
                                     "child_id string, birth_date string")
    wide = spark.createDataFrame([(c, 1) for c in "abcde"], "child_id string, maternal_pregnancy_exposure int")
    ends = spark.createDataFrame([("a", 1, "2019-01-01", 1), ("a", 2, "2028-01-01", 2), ("b", 3, "2019-01-01", 1)],
                                 "child_id string, follow_up_id bigint, follow_up_end_date string, record_created_at int")
    rows = {r.assessment_age_years: tuple(r)[2:] for r in attrition_by_exposure(children, wide, ends).collect()}
    assert rows[8] == (4, 2, 0, 0.0) and rows[10] == (3, 1, 1, 0.5) and set(rows) == {8, 10, 12, 14}
