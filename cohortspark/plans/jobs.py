"""End-to-end jobs: build and publish the cohort, run the audit, compare designs, predict, gate a release.

Every job reads the source tables under their declared raw schema and fails,
naming the table, when one is missing. Outputs are published as new committed
versions under an output folder, so a rerun replaces what readers see and a
stopped run leaves every output whole (old or new). Shared intermediate
results are checkpointed once and reused, cutting lineage for the many
products built from them.
"""

from __future__ import annotations

import json
import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import audit as A
from cohortspark.operators import cohort as C
from cohortspark.operators import effects as E
from cohortspark.operators import exposure as X
from cohortspark.operators import models as ML
from cohortspark.operators import panel as P
from cohortspark.operators import privacy as PV
from cohortspark.operators import provenance as PR
from cohortspark.operators.dedupe import STAMP, first_copy
from cohortspark.plans.prediction import evaluate_models
from cohortspark.sources.schemas import SOURCE_TABLES
from cohortspark.sources.storage import materialize, new_run_id, publish, shared_dir, write_text
from cohortspark.sources.tables import CSV_OPTIONS, read_source_tables, sorted_for_write

LOG = logging.getLogger(__name__)
ISSUE_ORDER = ["rule_id", "record_id"]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or os.path.join(shared_dir(spark), job)


def _csv(df: DataFrame, root: str, name: str, run: str, order: list[str]) -> None:
    publish(sorted_for_write(df, order), os.path.join(root, name), run, "csv", **CSV_OPTIONS)


def _parquet(df: DataFrame, root: str, name: str, run: str, order: list[str]) -> None:
    publish(sorted_for_write(df, order), os.path.join(root, name), run)


def cohort_build(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """Read, derive exposures, audit, assemble cohorts and summaries, publish; return headline counts."""
    t = read_source_tables(spark, directory)
    root, run = _out(spark, out_dir, "cohort_build"), new_run_id()
    children_first = materialize(first_copy(t.children))
    long = materialize(X.exposure_long(children_first, t.events))
    wide = X.exposure_wide(children_first, long)
    pivot = P.score_pivot(t.assessments)
    audit = materialize(A.linkage_audit(t, long, ordered=False, first=children_first))
    inputs = C.CohortInputs(children_first, long, wide, pivot, audit)
    cohort = materialize(C.analysis_cohort(t, inputs))
    sib = C.sibling_cohort(cohort)
    products = [
        (long, "exposure_long", ["child_id", "parent_role", "window"], "parquet"),
        (wide, "exposure_wide", ["child_id"], "parquet"),
        (cohort, "analysis_cohort", ["child_id"], "parquet"),
        (sib, "sibling_cohort", ["child_id"], "parquet"),
        (P.trajectory_summary(t.assessments, wide), "trajectory_summary",
         ["assessment_age_years", "assessment_domain", "maternal_pregnancy_exposure"], "parquet"),
        (P.missingness_summary(t.assessments, children_first, t.families), "missingness_summary",
         ["assessment_age_years", "assessment_domain", "region_code", "socioeconomic_quintile", "area_context"],
         "parquet"),
        (C.cohort_flow(cohort), "cohort_flow", ["step"], "csv"),
        (audit, "linkage_issues", ["severity", "rule_id", "record_id"], "csv"),
        (A.linkage_summary(audit), "linkage_summary", ["severity", "rule_id", "table_name"], "csv"),
        (A.rulebook(spark), "rulebook", ["rule_id"], "csv"),
    ]
    for df, name, order, fmt in products:
        (_csv if fmt == "csv" else _parquet)(df, root, name, run, order)
    counts = cohort.agg(F.count(F.lit(1)).alias("n_children"), F.count_distinct("family_id").alias("n_families"))
    blocking = audit.agg(F.count_if(F.col("blocks_analysis")).alias("n_blocking_issues"))
    return counts.crossJoin(blocking)


def linkage_audit_job(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """Source-table rules only (no exposure rows); write issues and summary as CSV; return the summary."""
    t = read_source_tables(spark, directory)
    root, run = _out(spark, out_dir, "linkage_audit"), new_run_id()
    issues = materialize(A.linkage_audit(t, None, ordered=False))
    summary = A.linkage_summary(issues)
    _csv(issues, root, "linkage_issues", run, ISSUE_ORDER)
    _csv(summary, root, "linkage_summary", run, ["rule_id", "table_name"])
    return summary


ISSUE_KEY = ["rule_id", "record_id", "field_name"]


def issue_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Issues found by only one of two audits: ``new`` in the later one, ``resolved`` since the earlier one.

    An issue is a rule, record and field; repeats count once, and another observed value is no other issue.
    """
    both = (earlier.select(*ISSUE_KEY, "severity", F.lit(False).alias("_late"))
            .unionByName(later.select(*ISSUE_KEY, "severity", F.lit(True).alias("_late"))))
    found = both.groupBy(*ISSUE_KEY).agg(F.first("severity").alias("severity"), F.bool_and("_late").alias("_new"),
                                         F.bool_or("_late").alias("_now"))
    return found.where(F.col("_new") == F.col("_now")).select(
        *ISSUE_KEY, "severity", F.when(F.col("_new"), "new").otherwise("resolved").alias("change"))


def linkage_issue_changes_job(spark: SparkSession, directory: str, out_dir: str | None = None,
                              cut_off: datetime = datetime(2005, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """What the records stored since ``cut_off`` did to the linkage audit: the issues they brought and resolved.

    The source-table rules run over the rows stored before and over all rows. The
    issues of both audits and the changes are written; the changes are returned.
    """
    t = read_source_tables(spark, directory)
    root, run = _out(spark, out_dir, "linkage_issue_changes"), new_run_id()
    before = {name: t[name].where(F.col(STAMP) < F.lit(cut_off)) for name in SOURCE_TABLES}
    earlier, later = [materialize(A.linkage_audit(tables, None, ordered=False)) for tables in (before, t)]
    changes = materialize(issue_changes(earlier, later))
    _csv(earlier, root, "earlier_issues", run, ISSUE_ORDER)
    _csv(later, root, "later_issues", run, ISSUE_ORDER)
    _csv(changes, root, "issue_changes", run, ISSUE_KEY)
    return changes


# The study comparison's fixed configuration; its hash goes into the run metadata.
CAUSAL_CONFIG = {"outcome": E.OUTCOME, "exposure": E.EXPOSURE, "cluster": E.CLUSTER, "true_effect": -0.20,
                 "adjusted_numeric": E.ADJUSTED_NUMERIC, "adjusted_categorical": E.ADJUSTED_CATEGORICAL,
                 "label": "simulation comparison, not a causal finding"}


def causal_comparison_job(spark: SparkSession, directory: str, out_dir: str | None = None,
                          true_effect: float = -0.20, created_at: datetime | None = None) -> DataFrame:
    """Fit the three designs, write the estimates and run metadata, return the comparison.

    The estimates describe a comparison of designs on simulated records, not a
    causal finding; the metadata says so. Nothing is written if a fit fails.
    """
    t = read_source_tables(spark, directory)
    root, run = _out(spark, out_dir, "causal_comparison"), new_run_id()
    cohort = materialize(C.analysis_cohort(t))
    naive = E.effect_naive(cohort)
    adjusted = E.effect_adjusted(cohort)
    sibling = E.effect_sibling(E.within_family_demean(C.sibling_cohort(cohort)))
    comparison = materialize(E.design_comparison(naive, adjusted, sibling, true_effect))
    _csv(comparison, root, "causal_estimates", run, ["model"])
    created = created_at or datetime.now(timezone.utc).replace(tzinfo=None)
    config = {**CAUSAL_CONFIG, "true_effect": true_effect}
    manifest = PR.run_manifest(cohort, t.authored_files, config, created).collect()[0]
    doc = json.loads(PR.manifest_json(manifest))
    doc["interpretation"] = "simulation comparison of study designs; not a causal finding"
    write_text(spark, os.path.join(root, "causal_run_metadata", f"v={run}.json"),
               json.dumps(doc, indent=2, sort_keys=True))
    return comparison


def _figures(df: DataFrame, section: str, item, measures: dict[str, str]) -> DataFrame:
    """Columns of an aggregate table as rows of the report; ``measures`` names the figure each column gives."""
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("value"))
                       for name, c in measures.items()])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(values))


def full_report_job(spark: SparkSession, directory: str, out_dir: str | None = None, true_effect: float = -0.20,
                    created_at: datetime | None = None) -> DataFrame:
    """One run over everything: audit, cohort, designs and risk models, gathered into one table of figures.

    The table, the held-out metrics and calibration bins of both classifiers, and
    the run's metadata are written; none holds a row about a single child. Nothing
    is written if a design can't be fitted.
    """
    t = read_source_tables(spark, directory)
    root, run = _out(spark, out_dir, "full_report"), new_run_id()
    inputs = C.derive_inputs(t)
    inputs.audit = materialize(inputs.audit)
    cohort = materialize(C.analysis_cohort(t, inputs))
    designs = E.design_comparison(E.effect_naive(cohort), E.effect_adjusted(cohort),
                                  E.effect_sibling(E.within_family_demean(C.sibling_cohort(cohort))), true_effect)
    dataset = cohort.agg(F.count_distinct("family_id").alias("families"), F.count(F.lit(1)).alias("children"),
                         F.avg("adverse_educational_trajectory").alias("adverse_trajectory_prevalence"))
    same = lambda *names: {n: n for n in names}
    parts = [
        _figures(dataset, "dataset", F.lit("cohort"), same(*dataset.columns)),
        _figures(C.cohort_flow(cohort), "cohort_flow", F.col("step"), same("remaining_n", "excluded_n", "percentage_retained")),
        _figures(A.linkage_summary(inputs.audit), "linkage_summary", F.col("rule_id"), same("issue_count", "blocking_count")),
        _figures(designs, "design_comparison", F.col("model"),
                 same("estimate", "standard_error", "ci_low", "ci_high", "n_children", "n_families", "absolute_error",
                      "relative_sample_size")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    report = materialize(report)
    held_out = evaluate_models(ML.modelling_frame(cohort.select(*ML.FRAME_COLUMNS)), with_importance=False)
    _csv(report, root, "report", run, ["section", "item", "measure"])
    _csv(held_out.metrics, root, "model_metrics", run, ["model"])
    _csv(held_out.bins, root, "calibration_bins", run, ["model", "bin"])
    created = created_at or datetime.now(timezone.utc).replace(tzinfo=None)
    manifest = PR.run_manifest(cohort, t.authored_files, {**CAUSAL_CONFIG, "true_effect": true_effect}, created).first()
    write_text(spark, os.path.join(root, "run_metadata", f"v={run}.json"), PR.manifest_json(manifest))
    return report


class ReleaseBlocked(RuntimeError):
    """The privacy scan found something; the release must not proceed."""


def privacy_scan_job(spark: SparkSession, directory: str, out_dir: str | None = None,
                     fail: bool = True) -> DataFrame:
    """Scan text and tables as they are stored, write the findings and their number, and fail when any exists.

    With ``fail`` off the findings are returned instead, for a look at what blocks a release.
    """
    t = read_source_tables(spark, directory, declared=False)
    findings = materialize(PV.privacy_findings(PV.text_privacy_scan(t.authored_files), PV.table_privacy_scan(t)))
    root, run = _out(spark, out_dir, "privacy_scan"), new_run_id()
    _csv(findings, root, "privacy_findings", run, ["scan", "location", "line", "pattern", "value"])
    n = findings.count()
    write_text(spark, os.path.join(root, "privacy_scan_result", f"v={run}.json"), json.dumps({"findings": n, "passed": n == 0}))
    (LOG.warning if n else LOG.info)("privacy scan: %d finding(s), written to %s", n, root)
    if n and fail:
        raise ReleaseBlocked(f"privacy scan found {n} finding(s); see {root}")
    return findings
