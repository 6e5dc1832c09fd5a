"""Linkage audit: 32 integrity rules over the six source tables.

Every rule reports issue rows and repairs nothing. Rules that read the same
table are evaluated in one pass: each row builds an array of candidate issue
structs (null when a rule passes), and ``inline`` of the compacted array emits
the issues, so the number of scans does not grow with the number of rules.

Rules that compare a row with other rows (repeated roles, sibling checks)
aggregate first and join the small per-key result back, so a hot key is combined
map-side instead of being gathered into one window task. An issue of a repeated
identifier says no more than the identifier, so it comes from the counts alone.

Child rules other than KEY001 see each child's first received copy; duplicate
key rules report every copy. An issue row names a child only when the rule is
about a child, and only such issues can exclude a child from analysis.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import MISSING_TEXT, display_value, exact_in, valid_date
from cohortspark.functions.joins import hot_keys, join_keys, join_spreading_hot_keys
from cohortspark.operators.dedupe import STAMP, first_copy
from cohortspark.sources.schemas import ASSESSMENT_AGES, ASSESSMENT_STATUSES, PARENT_ROLES, REGION_CODES

ISSUE_COLUMNS = ["rule_id", "record_id", "family_id", "child_id", "parent_id", "field_name", "observed_value"]
AUDIT_COLUMNS = ["rule_id", "severity", "table_name", "record_id", "family_id", "child_id", "parent_id",
                 "field_name", "observed_value", "issue_message", "suggested_action", "blocks_analysis"]

ISSUE_STRUCT = T.StructType([T.StructField(c, T.StringType(), True) for c in ISSUE_COLUMNS])

# Rulebook: rule id, severity, source table, blocking flag, short description and
# remedy. Ids, severities, tables and blocking flags are the audit's contract;
# the wording is ours. Every rule blocks analysis except SIB002, a warning.
RULES: list[tuple[str, str, str, bool, str, str]] = [
    ("FAM001", "error", "families", True, "Region code missing or outside the code list",
     "Set the region to one of the listed codes"),
    ("FAM002", "error", "families", True, "Socioeconomic quintile missing or not 1 to 5",
     "Record the quintile as a whole number 1 to 5"),
    ("PAR001", "error", "parents", True, "Parent role missing or not mother/father",
     "Record the role as mother or father"),
    ("PAR002", "error", "parents", True, "Family has more than one parent in the same role",
     "Keep a single parent record per role"),
    ("KEY001", "error", "children_births", True, "Child identifier repeated",
     "Resolve the repeated child records to one"),
    ("KEY002", "error", "children_births", True, "Child family missing or unknown",
     "Link the child to an existing family"),
    ("KEY003", "error", "parental_mh_events", True, "Event identifier repeated",
     "Resolve the repeated event records to one"),
    ("KEY004", "error", "education_assessments", True, "Assessment identifier repeated",
     "Resolve the repeated assessment records to one"),
    ("CH001", "error", "children_births", True, "Mother link does not resolve",
     "Link the child to an existing mother record"),
    ("CH002", "error", "children_births", True, "Father link does not resolve",
     "Link the child to an existing father record"),
    ("CH003", "error", "children_births", True, "Linked parent belongs to another family",
     "Correct the child or parent family link"),
    ("CH004", "error", "children_births", True, "Mother and father are the same record",
     "Give each role its own parent record"),
    ("CHR001", "error", "children_births", True, "Conception dated after birth",
     "Correct the conception or birth date"),
    ("CHR002", "error", "children_births", True, "Gestation weeks disagree with the dates",
     "Reconcile gestational age with conception and birth dates"),
    ("SIB001", "error", "children_births", True, "Singleton siblings share a birth order",
     "Renumber the siblings' birth order"),
    ("SIB002", "warning", "children_births", False, "Birth orders are not 1 to n",
     "Check the family's birth order sequence"),
    ("SIB003", "error", "children_births", True, "Siblings link to different parent pairs",
     "Reconcile the siblings' parent links"),
    ("SIB004", "error", "children_births", True, "Sibling births closer than plausible",
     "Check the siblings' birth dates"),
    ("EVT001", "error", "parental_mh_events", True, "Event date unreadable",
     "Record the event date as yyyy-MM-dd"),
    ("EVT002", "error", "parental_mh_events", True, "Event before the parent could plausibly be involved",
     "Check the event date and the parent's birth year"),
    ("EDU001", "error", "education_assessments", True, "Assessment age not a scheduled age",
     "Record the age as 8, 10, 12 or 14"),
    ("EDU002", "error", "education_assessments", True, "Observed sitting without a score",
     "Add the score or mark the sitting missing"),
    ("EDU003", "error", "education_assessments", True, "Missed sitting with a score",
     "Remove the score or mark the sitting observed"),
    ("EDU004", "error", "education_assessments", True, "Score outside the plausible range",
     "Check the standardised score"),
    ("EDU005", "error", "education_assessments", True, "Child sat the same age and domain twice",
     "Keep one sitting per child, age and domain"),
    ("EDU006", "error", "education_assessments", True, "Sitting date inconsistent with birth and age",
     "Check the sitting date and the child's birth date"),
    ("OUT001", "error", "offspring_outcomes", True, "Outcome dated before birth",
     "Correct the outcome or birth date"),
    ("OUT002", "error", "offspring_outcomes", True, "Observed flag disagrees with the event date",
     "Reconcile the observed flag and the event date"),
    ("OUT003", "error", "offspring_outcomes", True, "Stated event age disagrees with the dates",
     "Recompute the event age from the dates"),
    ("OUT004", "error", "offspring_outcomes", True, "Follow-up ends before the event",
     "Check the censoring and event ages"),
    ("EXP001", "error", "exposure_windows", True, "Exposure window bounds missing or reversed",
     "Correct the window bounds"),
    ("EXP002", "error", "exposure_windows", True, "Exposure row repeated for a child, parent and window",
     "Keep one row per child, parent and window"),
]

RULEBOOK_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType()), T.StructField("short_name", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("source_table", T.StringType()),
    T.StructField("rationale", T.StringType()), T.StructField("suggested_remediation", T.StringType()),
    T.StructField("blocks_analysis", T.BooleanType()),
])


@dataclass(frozen=True)
class AuditSpec:
    """Tolerances and ranges used by the rules."""

    gestation_tolerance_days: int = 14
    min_parent_age_at_event: int = 14
    min_sibling_gap_days: int = 140
    score_min: float = -4.0
    score_max: float = 4.0
    assessment_tolerance_days: int = 120
    outcome_age_tolerance_years: float = 0.1
    days_per_year: float = 365.25


DEFAULT_AUDIT = AuditSpec()


def rulebook(spark: SparkSession) -> DataFrame:
    """The rule registry: one row per rule with severity, table, remedy and blocking flag."""
    rows = [(rid, short, sev, table, short, remedy, blocks) for rid, sev, table, blocks, short, remedy in RULES]
    return spark.createDataFrame(rows, RULEBOOK_SCHEMA)


def _issue(rule_id: str, cond: Column, record_id: Column, field: str, observed: Column,
           family_id: Column | None = None, child_id: Column | None = None,
           parent_id: Column | None = None) -> tuple[Column, Column]:
    """Whether a row breaks the rule, and the issue to report then."""
    null = F.lit(None).cast("string")
    s = F.struct(F.lit(rule_id).alias("rule_id"), record_id.cast("string").alias("record_id"),
                 (family_id if family_id is not None else null).cast("string").alias("family_id"),
                 (child_id if child_id is not None else null).cast("string").alias("child_id"),
                 (parent_id if parent_id is not None else null).cast("string").alias("parent_id"),
                 F.lit(field).alias("field_name"), observed.cast("string").alias("observed_value"))
    return F.coalesce(cond, F.lit(False)), s


def _emit(df: DataFrame, issues: Sequence[tuple[Column, Column]], names_child: bool = True) -> DataFrame:
    """Rows of ``df`` → one row per broken rule.

    Rows that break no rule go first, as a plain condition is judged much faster than an array is filtered.
    Say so if no rule names a child: Spark then leaves the table out where only blocked children are wanted.
    """
    arr = F.filter(F.array(*[F.when(cond, issue) for cond, issue in issues]), lambda x: x.isNotNull())
    broken = reduce(or_, [cond for cond, _ in issues])
    no_child = F.lit(None).cast("string").alias("child_id")
    return df.filter(broken).select(F.inline(arr)).select(*[no_child if c == "child_id" and not names_child else F.col(c)
                                             for c in ISSUE_COLUMNS])


def _repeat_counts(df: DataFrame, keys: Sequence[str], name: str = "_n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _repeated_ids(df: DataFrame, rule_id: str, key: str) -> DataFrame:
    """An issue for every row whose identifier occurs more than once; the rows themselves aren't joined back.

    A count becomes rows in two steps, so that no array has more than about its square root of elements.
    """
    counts = _repeat_counts(df.filter(F.col(key).isNotNull()), [key]).filter(F.col("_n") > 1)
    width = F.ceil(F.sqrt("_n")).cast("long")
    begins = counts.select(key, "_n", width.alias("_width"), F.explode(F.sequence(F.lit(0), F.col("_n") - 1, width)).alias("_at"))
    copies = begins.select(F.col(key).cast("string").alias("_id"), F.explode(
        F.sequence(F.lit(1), F.least("_width", F.col("_n") - F.col("_at")))))
    values = {"rule_id": F.lit(rule_id), "record_id": F.col("_id"), "field_name": F.lit(key), "observed_value": F.col("_id")}
    return copies.select(*[values.get(c, F.lit(None).cast("string")).alias(c) for c in ISSUE_COLUMNS])


# ---------------------------------------------------------------- families


def audit_families(families: DataFrame) -> DataFrame:
    """FAM001 (region) and FAM002 (quintile); each row is judged on its own."""
    q = F.col("socioeconomic_quintile").cast("double")
    whole = F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))
    return _emit(families, [
        _issue("FAM001", ~exact_in("region_code", REGION_CODES), F.col("family_id"), "region_code",
               display_value("region_code"), family_id=F.col("family_id")),
        _issue("FAM002", q.isNull() | ~whole.between(1, 5), F.col("family_id"), "socioeconomic_quintile",
               display_value("socioeconomic_quintile"), family_id=F.col("family_id")),
    ], names_child=False)


# ---------------------------------------------------------------- parents


def audit_parents(parents: DataFrame) -> DataFrame:
    """PAR001 (role vocabulary) and PAR002 (a valid role held twice in a family)."""
    valid = exact_in("parent_role", PARENT_ROLES)
    dup = (_repeat_counts(parents.filter(valid), ["family_id", "parent_role"], "_role_n")
           .filter(F.col("_role_n") > 1))
    p = join_keys(parents, dup, ["family_id", "parent_role"], "left")
    return _emit(p, [
        _issue("PAR001", ~valid, F.col("parent_id"), "parent_role", display_value("parent_role"),
               family_id=F.col("family_id"), parent_id=F.col("parent_id")),
        _issue("PAR002", valid & F.col("_role_n").isNotNull(), F.col("parent_id"), "parent_role",
               display_value("parent_role"), family_id=F.col("family_id"), parent_id=F.col("parent_id")),
    ], names_child=False)


# ---------------------------------------------------------------- children


def audit_child_keys(children: DataFrame, families: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """KEY001 on every copy of a repeated child id; KEY002 on each child's first copy."""
    key001 = _repeated_ids(children, "KEY001", "child_id")
    first = first_copy(children) if first is None else first
    fam_keys = families.select(F.col("family_id").alias("_fam")).distinct()
    joined = first.join(fam_keys, first["family_id"] == fam_keys["_fam"], "left")
    blank = F.col("family_id").isNull() | F.col("family_id").rlike(r"(?U)^\s*$")
    key002 = _emit(joined, [
        _issue("KEY002", blank, F.col("child_id"), "family_id", display_value("family_id"),
               child_id=F.col("child_id")),
        _issue("KEY002", ~blank & F.col("_fam").isNull(), F.col("child_id"), "family_id",
               display_value("family_id"), family_id=F.col("family_id"), child_id=F.col("child_id")),
    ])
    return key001.unionByName(key002)


def _parent_families(parents: DataFrame) -> DataFrame:
    """parent_id → family_id of the parent's first row (ids are unique in a clean table)."""
    return parents.groupBy("parent_id").agg(F.min("family_id").alias("_pfam"), F.lit(True).alias("_found"))


def audit_child_links(children: DataFrame, parents: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """CH001–CH004: unresolved mother or father, parent from another family, same parent twice."""
    first = first_copy(children) if first is None else first
    pf = _parent_families(parents)
    m = pf.select(F.col("parent_id").alias("_mid"), F.col("_pfam").alias("_mfam"), F.col("_found").alias("_mfound"))
    f = pf.select(F.col("parent_id").alias("_fid"), F.col("_pfam").alias("_ffam"), F.col("_found").alias("_ffound"))
    j = (first.join(m, first["mother_id"] == m["_mid"], "left")
         .join(f, first["father_id"] == f["_fid"], "left"))
    fam, cid = F.col("family_id"), F.col("child_id")
    mfound, ffound = F.col("_mfound").isNotNull(), F.col("_ffound").isNotNull()
    return _emit(j, [
        _issue("CH001", ~mfound, cid, "mother_id", display_value("mother_id"), fam, cid, F.col("mother_id")),
        _issue("CH002", ~ffound, cid, "father_id", display_value("father_id"), fam, cid, F.col("father_id")),
        _issue("CH003", mfound & fam.isNotNull() & ~fam.eqNullSafe(F.col("_mfam")), cid, "mother_id",
               display_value("mother_id"), fam, cid, F.col("mother_id")),
        _issue("CH003", ffound & fam.isNotNull() & ~fam.eqNullSafe(F.col("_ffam")), cid, "father_id",
               display_value("father_id"), fam, cid, F.col("father_id")),
        _issue("CH004", F.col("mother_id") == F.col("father_id"), cid, "mother_id,father_id",
               display_value("mother_id"), fam, cid, F.col("mother_id")),
    ])


def audit_child_chronology(children: DataFrame, spec: AuditSpec = DEFAULT_AUDIT,
                           first: DataFrame | None = None) -> DataFrame:
    """CHR001 (conception after birth) and CHR002 (gestation weeks off the dates)."""
    first = first_copy(children) if first is None else first
    b, c = valid_date("birth_date"), valid_date("conception_date")
    both = b.isNotNull() & c.isNotNull()
    gap = F.abs(F.datediff(b, c) - 7 * F.col("gestational_age_weeks"))
    fam, cid = F.col("family_id"), F.col("child_id")
    return _emit(first, [
        _issue("CHR001", both & (c > b), cid, "conception_date", display_value("conception_date"), fam, cid),
        _issue("CHR002", both & F.col("gestational_age_weeks").isNotNull() & (gap > spec.gestation_tolerance_days),
               cid, "gestational_age_weeks", display_value("gestational_age_weeks"), fam, cid),
    ])


def audit_siblings(children: DataFrame, spec: AuditSpec = DEFAULT_AUDIT, first: DataFrame | None = None) -> DataFrame:
    """SIB001–SIB004 over each non-null family's first copies.

    Family facts are grouped aggregates joined back to the rows: the sorted set
    of birth orders and the parent-pair extremes are bounded per family, and
    birth-date gaps are taken over one row per (family, birth day), which is
    bounded by the number of calendar days however large a family is.
    """
    first = (first_copy(children) if first is None else first).filter(F.col("family_id").isNotNull())
    singleton = ~F.coalesce(F.col("multiple_birth"), F.lit(True))
    order_dups = (first.filter(singleton).groupBy("family_id", "birth_order")
                  .agg(F.count(F.lit(1)).alias("_order_n")).filter(F.col("_order_n") > 1))
    pair = F.struct("mother_id", "father_id")
    fam = first.groupBy("family_id").agg(
        F.min(F.struct("birth_order", "child_id")).getField("child_id").alias("_first_child"),
        F.array_sort(F.collect_set("birth_order")).alias("_orders"),
        (F.min(pair) != F.max(pair)).alias("_mixed_parents"))
    day = valid_date("birth_date")
    days = (first.select("family_id", day.alias("_day")).filter(F.col("_day").isNotNull())
            .groupBy("family_id", "_day").agg(F.count(F.lit(1)).alias("_n_day")))
    prev = F.lag("_day").over(Window.partitionBy("family_id").orderBy("_day"))
    close = (days.withColumn("_gap", F.datediff(F.col("_day"), prev))
             .groupBy("family_id")
             .agg(F.max((F.col("_n_day") > 1) | (F.col("_gap") < spec.min_sibling_gap_days)).alias("_close")))
    j = (first.join(order_dups, ["family_id", "birth_order"], "left")
         .join(fam, "family_id", "left").join(close, "family_id", "left"))
    orders = F.col("_orders")
    sequential = (F.size(orders) == F.array_max(orders)) & (F.array_min(orders) == 1)
    is_first = F.col("child_id") == F.col("_first_child")
    order_text = F.concat(F.lit("["), F.array_join(F.transform(orders, lambda o: o.cast("string")), ", "),
                          F.lit("]"))
    fam_c, cid = F.col("family_id"), F.col("child_id")
    pair_text = F.concat(F.coalesce(F.col("mother_id"), F.lit("")), F.lit("|"),
                         F.coalesce(F.col("father_id"), F.lit("")))
    return _emit(j, [
        _issue("SIB001", singleton & F.col("_order_n").isNotNull(), cid, "birth_order",
               display_value("birth_order"), fam_c, cid),
        _issue("SIB002", is_first & (F.size(orders) > 0) & ~sequential, cid, "birth_order", order_text, fam_c, cid),
        _issue("SIB003", F.col("_mixed_parents"), cid, "mother_id,father_id", pair_text, fam_c, cid),
        _issue("SIB004", is_first & F.coalesce(F.col("_close"), F.lit(False)), cid, "birth_date",
               F.lit("overlap"), fam_c, cid),
    ])


# ---------------------------------------------------------------- events


def audit_events(events: DataFrame, parents: DataFrame, spec: AuditSpec = DEFAULT_AUDIT) -> DataFrame:
    """KEY003 (repeated event id), EVT001 (unreadable date), EVT002 (event before the parent was 14)."""
    years = (parents.filter(F.col("birth_year").isNotNull()).groupBy("parent_id")
             .agg(F.min("birth_year").alias("_birth_year")))
    j = events.join(years, "parent_id", "left")
    d = valid_date("event_date")
    eid, pid = F.col("event_id"), F.col("parent_id")
    dates = _emit(j, [
        _issue("EVT001", d.isNull(), eid, "event_date", display_value("event_date"), parent_id=pid),
        _issue("EVT002", d.isNotNull() & (F.year(d) < F.col("_birth_year") + spec.min_parent_age_at_event),
               eid, "event_date", display_value("event_date"), parent_id=pid),
    ], names_child=False)
    return _repeated_ids(events, "KEY003", "event_id").unionByName(dates)


# ---------------------------------------------------------------- assessments


def _first_birth(children: DataFrame, first: DataFrame | None = None) -> DataFrame:
    first = first_copy(children.select("child_id", "birth_date", STAMP)) if first is None else first
    return first.select("child_id", valid_date("birth_date").alias("_birth"))


def _with_birth_and_sittings(assessments: DataFrame, births: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """Assessments with the child's birth date and ``_cell_n``, the sittings of that child, age and domain.

    A child's few rows are sent to one task once, which does both. Children with more than
    ``hot_rows`` rows, such as a placeholder id, are spread over tasks and counted by groups.
    """
    keys = ["child_id", "assessment_age_years", "assessment_domain"]
    hot = F.broadcast(hot_keys(assessments, "child_id", hot_rows).select("child_id"))
    sittings = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    usual = (assessments.join(hot, "child_id", "left_anti").repartition("child_id")
             .withColumn("_cell_n", sittings).join(births, "child_id", "left"))
    crowded = assessments.join(hot, "child_id", "left_semi")
    born = join_spreading_hot_keys(crowded, births, "child_id", spread_by="assessment_id", hot_rows=hot_rows)
    return usual.unionByName(join_keys(born, _repeat_counts(crowded, keys, "_cell_n"), keys, "left"))


def audit_assessments(assessments: DataFrame, children: DataFrame, spec: AuditSpec = DEFAULT_AUDIT,
                      first: DataFrame | None = None) -> DataFrame:
    """KEY004 and EDU001–EDU006. Rules about a row alone are judged where the row is read."""
    age, score, status = F.col("assessment_age_years"), F.col("standardised_score"), F.col("assessment_status")
    age_ok = exact_in("assessment_age_years", ASSESSMENT_AGES)
    test = valid_date("assessment_date")
    drift = F.abs(F.floor(F.datediff(test, F.col("_birth")) - age * spec.days_per_year))
    aid, cid = F.col("assessment_id"), F.col("child_id")
    cell_text = F.concat_ws("|", F.coalesce(cid, F.lit("")), F.coalesce(age.cast("string"), F.lit("")),
                            F.coalesce(F.col("assessment_domain"), F.lit("")))
    score_text = display_value("standardised_score")
    alone = _emit(assessments, [
        _issue("EDU001", ~age_ok, aid, "assessment_age_years", display_value("assessment_age_years"), child_id=cid),
        _issue("EDU002", (status == ASSESSMENT_STATUSES[0]) & score.isNull(), aid, "standardised_score",
               score_text, child_id=cid),
        _issue("EDU003", (status == ASSESSMENT_STATUSES[1]) & score.isNotNull(), aid, "standardised_score",
               score_text, child_id=cid),
        _issue("EDU004", score.isNotNull() & ~score.between(spec.score_min, spec.score_max), aid,
               "standardised_score", score_text, child_id=cid),
    ])
    compared = _emit(_with_birth_and_sittings(assessments, _first_birth(children, first)), [
        _issue("EDU005", F.col("_cell_n") > 1, aid, "child_id,assessment_age_years,assessment_domain",
               cell_text, child_id=cid),
        _issue("EDU006", age_ok & (test.isNull() | F.col("_birth").isNull()
                                   | (drift > spec.assessment_tolerance_days)),
               aid, "assessment_date", display_value("assessment_date"), child_id=cid),
    ])
    return _repeated_ids(assessments, "KEY004", "assessment_id").unionByName(alone).unionByName(compared)


# ---------------------------------------------------------------- outcomes


def audit_outcomes(outcomes: DataFrame, children: DataFrame, spec: AuditSpec = DEFAULT_AUDIT,
                   first: DataFrame | None = None) -> DataFrame:
    """OUT001–OUT004: event before birth, flag and date disagree, age off the dates, censoring first."""
    j = outcomes.join(_first_birth(children, first), "child_id", "left")
    ev, birth = valid_date("event_date"), F.col("_birth")
    observed = F.coalesce(F.col("event_observed"), F.lit(True))
    age = F.col("event_age_years")
    computed = F.datediff(ev, birth) / spec.days_per_year
    oid, cid = F.col("outcome_event_id"), F.col("child_id")
    return _emit(j, [
        _issue("OUT001", ev.isNotNull() & birth.isNotNull() & (ev < birth), oid, "event_date",
               display_value("event_date"), child_id=cid),
        _issue("OUT002", (observed & ev.isNull()) | (~observed & ev.isNotNull()), oid, "event_date",
               display_value("event_date"), child_id=cid),
        _issue("OUT003", observed & ev.isNotNull() & birth.isNotNull() & age.isNotNull()
               & (F.abs(computed - age) > spec.outcome_age_tolerance_years),
               oid, "event_age_years", display_value("event_age_years"), child_id=cid),
        _issue("OUT004", age.isNotNull() & (F.col("censor_age_years") < age), oid, "censor_age_years",
               display_value("censor_age_years"), child_id=cid),
    ])


# ---------------------------------------------------------------- exposure rows


def audit_exposure_rows(long: DataFrame) -> DataFrame:
    """EXP001 (missing or reversed bounds) and EXP002 (repeated child, parent and window).

    Repeats are counted in a window over the key. Hardly any key repeats, so a grouped
    count would first hold every exposure row of a task in memory, and the rows would
    be derived a second time to meet their counts. A key has at most one row a parent role.
    """
    keys = ["child_id", "parent_id", "window"]
    j = long.withColumn("_dup_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    s, e = F.col("window_start"), F.col("window_end")
    rid = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    bounds = F.concat(F.coalesce(F.date_format(s, "yyyy-MM-dd"), F.lit("")), F.lit("|"),
                      F.coalesce(F.date_format(e, "yyyy-MM-dd"), F.lit("")))
    ids = dict(family_id=F.col("family_id"), child_id=F.col("child_id"), parent_id=F.col("parent_id"))
    return _emit(j, [
        _issue("EXP001", s.isNull() | e.isNull() | (s > e), rid, "window_start,window_end", bounds, **ids),
        _issue("EXP002", F.col("_dup_n") > 1, rid, "child_id,parent_id,window", F.col("window"), **ids),
    ])


# ---------------------------------------------------------------- whole audit


def source_issues(tables, spec: AuditSpec = DEFAULT_AUDIT, first: DataFrame | None = None) -> DataFrame:
    """Issue rows of the 30 source-table rules (all but the two exposure-row rules)."""
    parts = [
        audit_families(tables["families"]),
        audit_parents(tables["parents"]),
        audit_child_keys(tables["children_births"], tables["families"], first),
        audit_child_links(tables["children_births"], tables["parents"], first),
        audit_child_chronology(tables["children_births"], spec, first),
        audit_siblings(tables["children_births"], spec, first),
        audit_events(tables["parental_mh_events"], tables["parents"], spec),
        audit_assessments(tables["education_assessments"], tables["children_births"], spec, first),
        audit_outcomes(tables["offspring_outcomes"], tables["children_births"], spec, first),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_rulebook(issues: DataFrame, spark: SparkSession) -> DataFrame:
    """Add severity, table, message, remedy and blocking flag from the rulebook.

    The rulebook has one row per rule (32 rows), so broadcasting it is bounded.
    """
    book = rulebook(spark).select(
        "rule_id", "severity", F.col("source_table").alias("table_name"),
        F.col("short_name").alias("_short"), F.col("suggested_remediation").alias("suggested_action"),
        "blocks_analysis")
    j = issues.join(F.broadcast(book), "rule_id", "left")
    message = F.concat(F.col("_short"), F.lit(": "), F.col("field_name"), F.lit(" = "),
                       F.coalesce(F.col("observed_value"), F.lit(MISSING_TEXT)))
    return j.select(*[message.alias(c) if c == "issue_message" else F.col(c) for c in AUDIT_COLUMNS])


def linkage_audit(tables, long: DataFrame | None = None, spec: AuditSpec = DEFAULT_AUDIT,
                  ordered: bool = True, first: DataFrame | None = None) -> DataFrame:
    """All issues, with rulebook facts, ordered by severity, rule and record.

    ``long`` (exposure rows) adds the two exposure-row rules; without it they are skipped.
    Give ``first``, each child's first received copy, if it is stored already: several
    rules start from it, and each would choose the copies again.
    """
    issues = source_issues(tables, spec, first)
    if long is not None:
        issues = issues.unionByName(audit_exposure_rows(long))
    spark = tables["families"].sparkSession
    out = with_rulebook(issues, spark)
    return out.orderBy("severity", "rule_id", "record_id") if ordered else out


def linkage_summary(audit: DataFrame) -> DataFrame:
    """Issue and blocking counts per (severity, rule, table)."""
    return (audit.groupBy("severity", "rule_id", "table_name")
            .agg(F.count(F.lit(1)).alias("issue_count"),
                 F.count_if(F.col("blocks_analysis")).alias("blocking_count")))


def audit_totals(audit: DataFrame) -> DataFrame:
    """One row: all issues, errors, warnings and blocking issues."""
    return audit.agg(F.count(F.lit(1)).alias("total_issues"),
                     F.count_if(F.col("severity") == "error").alias("errors"),
                     F.count_if(F.col("severity") == "warning").alias("warnings"),
                     F.count_if(F.col("blocks_analysis")).alias("blocking"))


def blocked_children(audit: DataFrame) -> DataFrame:
    """Distinct child ids named by a blocking issue; issues without a child block nobody."""
    return (audit.filter(F.col("blocks_analysis") & F.col("child_id").isNotNull())
            .select("child_id").distinct())
