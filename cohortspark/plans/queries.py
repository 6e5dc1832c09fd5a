"""Named queries over a dataset directory.

Each function takes a SparkSession and the directory holding the source
tables and returns a lazy DataFrame. They are thin compositions of operators;
the operators hold the logic.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import audit as A
from cohortspark.operators import cohort as C
from cohortspark.operators import contrasts as CT
from cohortspark.operators import exposure as X
from cohortspark.operators import faults as FT
from cohortspark.operators import hazard as HZ
from cohortspark.operators import metrics as M
from cohortspark.operators import models as ML
from cohortspark.operators import panel as P
from cohortspark.operators import survival as SV
from cohortspark.operators.dedupe import STAMP, first_copy
from cohortspark.plans import jobs as J
from cohortspark.plans import refresh as RF
from cohortspark.sources import tables as IO
from cohortspark.streaming import feeds as ST
from cohortspark.sources.storage import materialize, new_run_id, publish, read_current, shared_dir, write_text
from cohortspark.sources.tables import SourceTables, read_source_tables


def _tables(spark: SparkSession, directory: str) -> SourceTables:
    return SourceTables(spark, directory)


def _first_children(t: SourceTables) -> DataFrame:
    """First copies of the columns that exposures need; chosen before grouping, so that only they are read."""
    return first_copy(t.children.select(*X.CHILD_COLUMNS, STAMP))


def _long(t: SourceTables) -> DataFrame:
    return X.exposure_long(_first_children(t), t.events)


def _wide(t: SourceTables) -> DataFrame:
    first = _first_children(t)
    return X.exposure_wide(first, X.exposure_long(first, t.events))


# ------------------------------------------------------------------ exposure


def window_bounds(spark: SparkSession, directory: str) -> DataFrame:
    return X.window_bounds(_first_children(_tables(spark, directory)))


def child_parent_links(spark: SparkSession, directory: str) -> DataFrame:
    return X.child_parent_links(_first_children(_tables(spark, directory)))


def exposure_long(spark: SparkSession, directory: str) -> DataFrame:
    return _long(_tables(spark, directory))


def exposure_wide(spark: SparkSession, directory: str) -> DataFrame:
    return _wide(_tables(spark, directory))


def any_parent_exposure(spark: SparkSession, directory: str) -> DataFrame:
    return X.any_parent_exposure(_wide(_tables(spark, directory)))


def sibling_discordance(spark: SparkSession, directory: str) -> DataFrame:
    return X.sibling_discordance(_wide(_tables(spark, directory)))


def exposure_duplicates(spark: SparkSession, directory: str) -> DataFrame:
    return X.exposure_duplicates(_long(_tables(spark, directory)))


def exposure_prevalence(spark: SparkSession, directory: str) -> DataFrame:
    return X.exposure_prevalence(_long(_tables(spark, directory)))


def exposure_by_severity(spark: SparkSession, directory: str) -> DataFrame:
    """Exposure prevalence by role, window and reviewed severity of the parents' events."""
    t = _tables(spark, directory)
    reviews = spark.read.parquet(IO.table_path(directory, "event_severity_codes"))
    return X.exposure_by_severity(_first_children(t), t.events, reviews)


def attrition_by_exposure(spark: SparkSession, directory: str) -> DataFrame:
    """Share of children lost to follow-up before each assessment age, by maternal pregnancy exposure."""
    t = _tables(spark, directory)
    follow_up = spark.read.parquet(IO.table_path(directory, "child_follow_up"))
    return P.attrition_by_exposure(_first_children(t), _wide(t), follow_up)


def exposure_refresh_job(spark: SparkSession, directory: str) -> DataFrame:
    """The exposure rows that records stored since 2005 changed, in a table kept up to date by deliveries."""
    return RF.exposure_refresh_job(spark, directory)


def family_timeline(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    first = _first_children(t)
    long = X.exposure_long(first, t.events)
    return X.family_timeline(long, X.sibling_discordance(X.exposure_wide(first, long)))


def episode_sequence(spark: SparkSession, directory: str) -> DataFrame:
    return X.episode_sequence(_tables(spark, directory).events)


def event_arrival_lag(spark: SparkSession, directory: str) -> DataFrame:
    return X.event_arrival_lag(_tables(spark, directory).events)


# ------------------------------------------------------------------ audit


def audit_families(spark: SparkSession, directory: str) -> DataFrame:
    return A.audit_families(_tables(spark, directory).families)


def audit_parents(spark: SparkSession, directory: str) -> DataFrame:
    return A.audit_parents(_tables(spark, directory).parents)


def audit_child_keys(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return A.audit_child_keys(t.children, t.families)


def audit_child_links(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return A.audit_child_links(t.children, t.parents)


def audit_child_chronology(spark: SparkSession, directory: str) -> DataFrame:
    return A.audit_child_chronology(_tables(spark, directory).children)


def audit_siblings(spark: SparkSession, directory: str) -> DataFrame:
    return A.audit_siblings(_tables(spark, directory).children)


def audit_events(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return A.audit_events(t.events, t.parents)


def audit_assessments(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return A.audit_assessments(t.assessments, t.children)


def audit_outcomes(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return A.audit_outcomes(t.outcomes, t.children)


def audit_exposure_rows(spark: SparkSession, directory: str) -> DataFrame:
    return A.audit_exposure_rows(_long(_tables(spark, directory)))


def _full_audit(t: SourceTables, ordered: bool = True) -> DataFrame:
    first = materialize(first_copy(t.children))
    return A.linkage_audit(t, X.exposure_long(first, t.events), ordered=ordered, first=first)


def linkage_audit(spark: SparkSession, directory: str) -> DataFrame:
    return _full_audit(_tables(spark, directory))


def linkage_summary(spark: SparkSession, directory: str) -> DataFrame:
    return A.linkage_summary(_full_audit(_tables(spark, directory), ordered=False))


def audit_totals(spark: SparkSession, directory: str) -> DataFrame:
    return A.audit_totals(_full_audit(_tables(spark, directory), ordered=False))


# ------------------------------------------------------------------ panel


def observed_assessments(spark: SparkSession, directory: str) -> DataFrame:
    return P.observed_assessments(_tables(spark, directory).assessments)


def score_pivot(spark: SparkSession, directory: str) -> DataFrame:
    return P.score_pivot(_tables(spark, directory).assessments)


def trajectory_summary(spark: SparkSession, directory: str) -> DataFrame:
    return P.trajectory_summary(_tables(spark, directory).assessments)


def trajectory_by_exposure(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return P.trajectory_summary(t.assessments, _wide(t))


def missingness_summary(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return P.missingness_summary(t.assessments, _first_children(t), t.families)


def missingness_by_wave(spark: SparkSession, directory: str) -> DataFrame:
    return P.missingness(_tables(spark, directory).assessments, ["assessment_age_years", "assessment_domain"])


def score_change(spark: SparkSession, directory: str) -> DataFrame:
    return P.score_change(P.score_pivot(_tables(spark, directory).assessments))


def adverse_trajectory(spark: SparkSession, directory: str) -> DataFrame:
    return P.adverse_trajectory(P.score_pivot(_tables(spark, directory).assessments))


def score_percentiles_approx(spark: SparkSession, directory: str) -> DataFrame:
    return P.score_percentiles_approx(_tables(spark, directory).assessments)


# ------------------------------------------------------------------ cohort


def _cohort(t: SourceTables) -> DataFrame:
    return C.analysis_cohort(t)


def _facts(t: SourceTables, *columns: str) -> DataFrame:
    """Chosen cohort columns that need no linkage audit, computed once for the several passes of an estimate."""
    return materialize(C.cohort_facts(t).select(*columns))


def analysis_cohort(spark: SparkSession, directory: str) -> DataFrame:
    return _cohort(_tables(spark, directory))


def sibling_cohort(spark: SparkSession, directory: str) -> DataFrame:
    return C.sibling_cohort(_cohort(_tables(spark, directory)))


def cohort_flow(spark: SparkSession, directory: str) -> DataFrame:
    return C.cohort_flow(_cohort(_tables(spark, directory)))


def cohort_filter(spark: SparkSession, directory: str) -> DataFrame:
    return C.cohort_filter(C.cohort_facts(_tables(spark, directory))).select(
        "child_id", "family_id", "region_code", "area_context")


def cohort_overview(spark: SparkSession, directory: str) -> DataFrame:
    return C.cohort_overview(_cohort(_tables(spark, directory)))


def outcome_by_exposure(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    first = _first_children(t)
    wide = X.exposure_wide(first, X.exposure_long(first, t.events))
    return C.outcome_by_exposure(wide, C.outcome_flag(first, t.outcomes))


def _times_to_event(t: SourceTables) -> DataFrame:
    follow_up = t.spark.read.parquet(IO.table_path(t.directory, "child_follow_up"))
    return SV.times_to_event(_first_children(t), _wide(t), t.outcomes, follow_up)


def outcome_survival(spark: SparkSession, directory: str) -> DataFrame:
    """Share of children free of a self-harm related presentation by age, per maternal pregnancy exposure."""
    return SV.survival_curve(_times_to_event(_tables(spark, directory)))


def outcome_hazard_ratio(spark: SparkSession, directory: str) -> DataFrame:
    """Hazard ratio of a self-harm related presentation by maternal pregnancy exposure, in all children and between siblings."""
    t = _tables(spark, directory)
    families = _first_children(t).select("child_id", "family_id")
    return HZ.hazard_ratios(_times_to_event(t).join(families, "child_id"))


def outcome_flag(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return C.outcome_flag(_first_children(t), t.outcomes)


def cohort_eligibility(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    i = C.derive_inputs(t)
    return C.eligibility(i.children_first, i.pivot, i.audit)


# ------------------------------------------------------------------ effects


def _effects_cohort(t: SourceTables) -> DataFrame:
    return materialize(_cohort(t))


def baseline_balance(spark: SparkSession, directory: str) -> DataFrame:
    """Baseline characteristics of exposed and unexposed children, in the whole cohort and the sibling sample."""
    return CT.baseline_balance(_cohort(_tables(spark, directory)))


# ------------------------------------------------------------------ metrics


def _scored(t: SourceTables) -> DataFrame:
    first = first_copy(t.children.select("child_id", "birthweight_g", STAMP))
    return M.scored_rows(P.adverse_trajectory(P.score_pivot(t.assessments)), first)


def binary_metrics(spark: SparkSession, directory: str) -> DataFrame:
    return M.binary_metrics(_scored(_tables(spark, directory)))


def calibration_fit(spark: SparkSession, directory: str) -> DataFrame:
    return M.calibration_fit(_scored(_tables(spark, directory)))


def calibration_bins(spark: SparkSession, directory: str) -> DataFrame:
    return M.calibration_bins(_scored(_tables(spark, directory)))


def calibration_bins_approx(spark: SparkSession, directory: str) -> DataFrame:
    return M.calibration_bins(_scored(_tables(spark, directory)), approximate=True)


def threshold_metrics(spark: SparkSession, directory: str) -> DataFrame:
    return M.threshold_metrics(_scored(_tables(spark, directory)))


def roc_points(spark: SparkSession, directory: str) -> DataFrame:
    return M.roc_points(_scored(_tables(spark, directory)))


def precision_recall_points(spark: SparkSession, directory: str) -> DataFrame:
    return M.precision_recall_points(_scored(_tables(spark, directory)))


def value_bands(spark: SparkSession, directory: str) -> DataFrame:
    return M.value_bands(_tables(spark, directory).families)


def subgroup_metrics(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    cohort = C.cohort_facts(t).select("child_id", "area_context", "region_code", "child_sex_recorded",
                               M.band(F.col("socioeconomic_quintile")).alias("socioeconomic_band"))
    rows = _scored(t).join(cohort, "child_id", "left")
    return M.subgroup_metrics(rows, ["area_context", "region_code", "child_sex_recorded", "socioeconomic_band"])


# ------------------------------------------------------------------ models


def _frame(t: SourceTables) -> DataFrame:
    return ML.modelling_frame(_facts(t, *ML.FRAME_COLUMNS))


def modelling_frame(spark: SparkSession, directory: str) -> DataFrame:
    return _frame(_tables(spark, directory))


def group_holdout_split(spark: SparkSession, directory: str) -> DataFrame:
    return ML.split_summary(ML.assign_split(_frame(_tables(spark, directory))))


def _development(t: SourceTables) -> DataFrame:
    return ML.assign_split(_frame(t)).filter(F.col("split") == "development").drop("split")


def group_folds(spark: SparkSession, directory: str) -> DataFrame:
    return ML.fold_summary(ML.assign_folds(_development(_tables(spark, directory))))


def numeric_features(spark: SparkSession, directory: str) -> DataFrame:
    return ML.numeric_constants(_frame(_tables(spark, directory)))


def categorical_features(spark: SparkSession, directory: str) -> DataFrame:
    return ML.categorical_levels(_frame(_tables(spark, directory)))


def logistic_model(spark: SparkSession, directory: str) -> DataFrame:
    train = _frame(_tables(spark, directory))
    prep = ML.Preprocessing.fit(train)
    model = ML.fit_logistic(train, 0.5, prep)
    return spark.createDataFrame(ML.logistic_terms(model, prep), ML.TERM_SCHEMA)


# ------------------------------------------------------------------ contracts and sources


def dedupe_first(spark: SparkSession, directory: str) -> DataFrame:
    return first_copy(_tables(spark, directory).children)


def source_tables_read(spark: SparkSession, directory: str) -> DataFrame:
    return IO.read_report(read_source_tables(spark, directory))


def source_tables_write(spark: SparkSession, directory: str) -> DataFrame:
    out = os.path.join(shared_dir(spark), "source-tables")
    return IO.write_source_tables(read_source_tables(spark, directory), out)


# ------------------------------------------------------------------ privacy and provenance


def csv_sorted_write(spark: SparkSession, directory: str) -> DataFrame:
    """The authored files, written as CSV in path order and read back."""
    return IO.write_sorted(_tables(spark, directory).authored_files,
                           os.path.join(shared_dir(spark), "authored-files-csv"), ["file_path"], "csv")


def parquet_sorted_write(spark: SparkSession, directory: str) -> DataFrame:
    """The exposure rows, written as Parquet in child, role and window order and read back."""
    return IO.write_sorted(_long(_tables(spark, directory)), os.path.join(shared_dir(spark), "exposure-long"),
                           ["child_id", "parent_role", "window"])


def privacy_scan_job(spark: SparkSession, directory: str) -> DataFrame:
    """All findings; the release gate itself (failing on any finding) is :func:`jobs.privacy_scan_job`."""
    return J.privacy_scan_job(spark, directory, fail=False)


# A fixed configuration and creation time, so the manifest query is repeatable.
MANIFEST_CONFIG = {"seed": 20260715, "repository_version": "0.1.0", "rulebook_version": "1",
                   "analysis": {"outcome": "age12_literacy_standardised_score",
                                "exposure": "maternal_pregnancy_exposure", "true_effect": -0.20,
                                "min_subgroup_n": 40, "min_subgroup_positive": 8}}
MANIFEST_TIME = datetime(2026, 7, 15, 0, 0, 0, tzinfo=timezone.utc)


# ------------------------------------------------------------------ streaming


def _stream_dir(spark: SparkSession, name: str, directory: str) -> str:
    """A feed's own folder: the same for each run over the same source, so that a stopped run is taken up again."""
    return os.path.join(shared_dir(spark), "streams", name, hashlib.sha256(directory.encode()).hexdigest()[:16])


def event_stream_exposure(spark: SparkSession, directory: str) -> DataFrame:
    t = _tables(spark, directory)
    return ST.exposure_monitor(spark, _first_children(t), IO.table_path(directory, "parental_mh_events"),
                               _stream_dir(spark, "event_stream_exposure", directory))


def event_latest_upsert(spark: SparkSession, directory: str) -> DataFrame:
    return ST.upsert_stream(spark, IO.table_path(directory, "parental_mh_events"), "parental_mh_events", "event_id",
                            _stream_dir(spark, "event_latest_upsert", directory))


def child_record_upsert(spark: SparkSession, directory: str) -> DataFrame:
    return ST.upsert_stream(spark, IO.table_path(directory, "children_births"), "children_births", "child_id",
                            _stream_dir(spark, "child_record_upsert", directory))


def assessment_stream_audit(spark: SparkSession, directory: str) -> DataFrame:
    _, quarantine = ST.validate_assessments(spark, IO.table_path(directory, "education_assessments"),
                                            _stream_dir(spark, "assessment_stream_audit", directory))
    return quarantine


# ------------------------------------------------------------------ planted faults


def _plant(spark: SparkSession, directory: str):
    """Plan faults, write corrupted copies and the manifest as a new run; return (manifest, copies)."""
    t = read_source_tables(spark, directory)
    plan = FT.plan_faults(t)
    root = os.path.join(shared_dir(spark), "faults", new_run_id())
    copies = {}
    for name, df in FT.corrupt(t, plan).items():
        publish(df, os.path.join(root, f"{name}_corrupted"), "1")
        copies[name] = read_current(spark, os.path.join(root, f"{name}_corrupted"))
    manifest = FT.manifest_frame(spark, plan)
    publish(manifest, os.path.join(root, "fault_manifest"), "1")
    return read_current(spark, os.path.join(root, "fault_manifest")), copies


def fault_injection(spark: SparkSession, directory: str) -> DataFrame:
    manifest, _ = _plant(spark, directory)
    return manifest


def fault_detection(spark: SparkSession, directory: str) -> DataFrame:
    manifest, copies = _plant(spark, directory)
    first = materialize(first_copy(copies["children_births"]))
    audit = A.linkage_audit(copies, X.exposure_long(first, copies["parental_mh_events"]), ordered=False, first=first)
    return FT.fault_detection(manifest, audit)


# ------------------------------------------------------------------ end-to-end jobs


def cohort_build(spark: SparkSession, directory: str) -> DataFrame:
    return J.cohort_build(spark, directory)


def linkage_audit_job(spark: SparkSession, directory: str) -> DataFrame:
    return J.linkage_audit_job(spark, directory)


def causal_comparison_job(spark: SparkSession, directory: str) -> DataFrame:
    return J.causal_comparison_job(spark, directory)


def linkage_issue_changes_job(spark: SparkSession, directory: str) -> DataFrame:
    """Linkage issues that the records stored since 2005 brought, and those they resolved."""
    return J.linkage_issue_changes_job(spark, directory)


def full_report_job(spark: SparkSession, directory: str) -> DataFrame:
    """Aggregate figures of the audit, the cohort and the designs; the risk models' results are written beside them."""
    return J.full_report_job(spark, directory)
