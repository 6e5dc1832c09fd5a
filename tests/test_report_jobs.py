"""Changes between two linkage audits, and the report over everything. The issues compared by hand are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from cohortspark.plans import jobs as J
from cohortspark.plans import queries as Q
from cohortspark.sources.storage import committed_versions

ISSUE = "rule_id string, record_id string, field_name string, severity string, observed_value string"


def test_changes_by_hand(spark):
    issue = lambda record, value="x", field="f": ("R1", record, field, "error", value)
    earlier = spark.createDataFrame([issue("kept"), issue("gone"), issue("gone"), issue(None)], ISSUE)
    later = spark.createDataFrame([issue("kept", "other"), issue("come"), issue("come"), issue("Kept"), issue("kept", field="g")], ISSUE)
    found = sorted((r.change, str(r.record_id), r.field_name) for r in J.issue_changes(earlier, later).collect())
    assert found == [("new", "Kept", "f"), ("new", "come", "f"), ("new", "kept", "g"), ("resolved", "None", "f"), ("resolved", "gone", "f")]


def test_changes_add_up(spark, small_dir, tmp_path):
    out = str(tmp_path / "changes")
    changes = {r.change: r["count"] for r in J.linkage_issue_changes_job(spark, small_dir, out).groupBy("change").count().collect()}
    audits = [spark.read.csv(committed_versions(spark, f"{out}/{name}")[-1], header=True).select(*J.ISSUE_KEY).distinct().count()
              for name in ("earlier_issues", "later_issues")]
    assert audits[1] == audits[0] + changes.get("new", 0) - changes.get("resolved", 0)
    late = datetime(2100, 1, 1, tzinfo=timezone.utc)
    assert J.linkage_issue_changes_job(spark, small_dir, out, cut_off=late).count() == 0


def test_report_holds_the_figures_of_its_parts(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    report = J.full_report_job(spark, small_dir, out)
    figures = {(r.section, r["item"], r.measure): r.value for r in report.collect()}
    assert len(figures) == report.count()
    overview = Q.cohort_overview(spark, small_dir).first()
    assert figures["dataset", "cohort", "families"] == overview.n_families
    assert figures["dataset", "cohort", "children"] == overview.n_children
    for r in Q.cohort_flow(spark, small_dir).collect():
        assert figures["cohort_flow", str(r.step), "remaining_n"] == r.remaining_n
    for r in Q.linkage_summary(spark, small_dir).collect():
        assert figures["linkage_summary", r.rule_id, "issue_count"] == r.issue_count
    for name in ("report", "model_metrics", "calibration_bins"):
        written = spark.read.csv(committed_versions(spark, f"{out}/{name}")[-1], header=True)
        assert written.count() and "child_id" not in written.columns
    assert (tmp_path / "report" / "run_metadata").is_dir()
