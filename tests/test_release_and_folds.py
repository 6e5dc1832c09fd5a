"""The release gate, CSV text that looks like a null, balanced folds and weights for missing scores. All records are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from cohortspark.operators import models as ML
from cohortspark.plans import jobs
from cohortspark.sources.schemas import SOURCE_TABLES, raw_schema
from cohortspark.sources.tables import write_sorted


def test_a_forbidden_column_blocks_the_release(spark, tmp_path):
    for name in SOURCE_TABLES:
        table = spark.createDataFrame([], raw_schema(name))
        (table.withColumn("email", F.lit("")) if name == "families" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([], raw_schema("authored_files")).write.parquet(str(tmp_path / "authored_files.parquet"))
    with pytest.raises(jobs.ReleaseBlocked, match="1 finding"):
        jobs.privacy_scan_job(spark, str(tmp_path), str(tmp_path / "out"))
    found = jobs.privacy_scan_job(spark, str(tmp_path), str(tmp_path / "out"), fail=False).collect()
    assert [(r.pattern, r.value) for r in found] == [("forbidden_source_column", "email")]


def test_text_like_the_null_mark_stays_text(spark, tmp_path):
    rows = [(1, None), (2, "\\N"), (3, "\\\\N"), (4, "\\"), (5, ""), (6, 'a "b"\r\n\\')]
    found = write_sorted(spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "t"), ["id"], "csv")
    assert [tuple(r) for r in found.orderBy("id").collect()] == rows


def test_folds_share_positives_but_no_family(spark):
    r = random.Random(0)
    rows = [(f"F{f}", f"C{f}-{i}", int(f < 12 and i < 4)) for f in range(90) for i in range(r.choice([5, 6]) if f < 12 else 1)]
    folded = ML.assign_folds(spark.createDataFrame(rows, f"{ML.GROUP} string, child_id string, {ML.LABEL} int"))
    assert folded.groupBy(ML.GROUP).agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    assert [r.n_positive for r in ML.fold_summary(folded).collect()] == [24, 24]
