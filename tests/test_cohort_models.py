"""Cohort facts, hot keys, effects by window and the choice of the number of trees."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from cohortspark.functions.joins import join_spreading_hot_keys
from cohortspark.operators import cohort as C
from cohortspark.operators import models as ML
from cohortspark.operators import panel as P
from cohortspark.sources.tables import SourceTables


def test_facts_equal_the_cohort_without_flags(spark, small_dir):
    tables = SourceTables(spark, small_dir)
    facts = C.cohort_facts(tables)
    cohort = C.analysis_cohort(tables)
    assert cohort.columns == C.COHORT_COLUMNS
    both = cohort.select(*facts.columns)
    assert facts.count() == tables.children.select("child_id").distinct().count()
    assert facts.exceptAll(both).count() == 0 and both.exceptAll(facts).count() == 0


def test_unused_lookups_are_dropped(spark, small_dir):
    plan = C.cohort_filter(C.cohort_facts(SourceTables(spark, small_dir))).select("child_id", "region_code")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "event_date" not in text and "standardised_score" not in text


def test_hot_keys_join_as_a_plain_join(spark):
    rows = spark.createDataFrame([("hot", f"a{i}") for i in range(40)] + [("one", "b"), ("none", "c"), (None, "d")],
                                 "k string, id string")
    lookup = spark.createDataFrame([("hot", 1), ("one", 2)], "k string, v int")
    joined = join_spreading_hot_keys(rows, lookup, "k", spread_by="id", hot_rows=5)
    key = lambda r: str(tuple(r))
    assert sorted(joined.select("k", "id", "v").collect(), key=key) == sorted(
        rows.join(lookup, "k", "left").select("k", "id", "v").collect(), key=key)


def test_trajectories_by_exposure_pool_the_rows(spark):
    scores = [("x", s) for s in (0.5, -1.0, 2.0)] + [("y", s) for s in (1.5, 1.0)] + [("z", 0.25)]
    rows = spark.createDataFrame(
        [(f"E{i}", c, 12, "literacy", s, "observed") for i, (c, s) in enumerate(scores)],
        "assessment_id string, child_id string, assessment_age_years long, assessment_domain string, "
        "standardised_score double, assessment_status string")
    exposure = spark.createDataFrame([("x", 1), ("y", 1), ("z", 0)], "child_id string, maternal_pregnancy_exposure int")
    got = {r["maternal_pregnancy_exposure"]: r for r in P.trajectory_summary(rows, exposure).collect()}
    pooled = [s for c, s in scores if c != "z"]
    half = 1.96 * statistics.stdev(pooled) / len(pooled) ** 0.5
    assert got[1]["n"] == 5 and abs(got[1]["mean_score"] - statistics.mean(pooled)) < 1e-12
    assert abs(got[1]["ci_high"] - statistics.mean(pooled) - half) < 1e-12
    assert got[0]["n"] == 1 and got[0]["ci_low"] is None


def test_number_of_trees_has_the_least_held_out_loss(spark):
    # A label that follows one feature with a tenth of it flipped, made up for the test.
    rows = spark.range(600).select(
        F.col("id").cast("string").alias("child_id"), F.concat(F.lit("f"), F.col("id") % 200).alias("family_id"),
        F.when(F.col("id") % 10 == 0, 1 - F.col("id") % 2).otherwise(F.col("id") % 2).cast("int").alias("label"),
        *[(F.col("id") % 2 if c == "birth_order" else F.col("id") * 7 % 13).cast("double").alias(c)
          for c in ML.NUMERIC_FEATURES], *[F.lit("a").alias(c) for c in ML.CATEGORICAL_FEATURES])
    prep = ML.Preprocessing.fit(rows)
    model = ML.fit_boosted(rows, 2, prep, rounds=6)
    assert 1 <= model.stages[-1].getNumTrees <= 6
    everyone_seen = ML.fit_boosted(rows, 2, prep, rounds=3, validation_share=0.0)
    assert everyone_seen.stages[-1].getNumTrees == 3
    assert ML.score(model, rows).agg(F.avg(F.abs(F.col("p") - F.col("label")))).collect()[0][0] < 0.4
