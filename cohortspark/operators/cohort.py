"""The analysis cohort: one row per child with every fact the analyses need.

Children are taken once (first received copy). Lookups are left joins, so a
child without a match keeps its row with nulls; a lookup side that repeats its
key fails the query instead of multiplying rows. Ineligible children are
flagged, never dropped; analyses choose their rows with the flags.

All child-keyed inputs (exposures, scores, outcome, blocking issues) are
aggregated to one row per child before joining, so the joins are between
co-partitioned one-row-per-key sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import valid_date
from cohortspark.operators import exposure as X
from cohortspark.operators import panel as P
from cohortspark.operators.audit import blocked_children
from cohortspark.operators.dedupe import first_copy
from cohortspark.sources.schemas import SELF_HARM_OUTCOME

BIRTH_COLUMNS = ["child_id", "family_id", "mother_id", "father_id", "birth_date", "conception_date",
                 "birth_order", "child_sex_recorded", "gestational_age_weeks", "birthweight_g",
                 "multiple_birth", "early_support_contact"]
FAMILY_COLUMNS = ["region_code", "area_context", "socioeconomic_quintile", "protective_context_score"]
ANY_PARENT_COLUMNS = [f"any_parent_{w}_exposure" for w in X.WINDOWS]
SIBLING_COLUMNS = ["sibling_count", "multi_child_family", "maternal_pregnancy_discordant_family"]
ELIGIBILITY_COLUMNS = ["linkage_blocking_issue", "conventional_cohort_eligible", "sibling_fixed_effects_eligible",
                       "prediction_eligible"]
COHORT_COLUMNS = (BIRTH_COLUMNS + FAMILY_COLUMNS + ["maternal_age_at_first_child", "paternal_age_at_first_child"]
                  + [c for *_, c in X.wide_columns()] + ANY_PARENT_COLUMNS + P.PIVOT_COLUMNS
                  + [SELF_HARM_OUTCOME, "adverse_educational_trajectory", "age8_to_age12_literacy_change",
                     "age12_literacy_missing"] + SIBLING_COLUMNS + ELIGIBILITY_COLUMNS)


class JoinCardinalityError(ValueError):
    """A join side that must be unique on its key repeats a key."""


def unique_on(df: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` with a guard that fails the query when ``key`` repeats.

    The guard is a filter on a per-key count, so Catalyst cannot prune it; the
    aggregate on the key also gives the following join its partitioning.
    """
    others = [c for c in df.columns if c != key]
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in others])
    guard = F.when(F.col("_copies") > 1, F.raise_error(
        F.concat(F.lit(f"{what}: key {key} repeats: "), F.coalesce(F.col(key).cast("string"), F.lit("null")))))
    return g.filter(guard.isNull()).drop("_copies")


def typed_children(children: DataFrame) -> DataFrame:
    """Children with the two anchor dates parsed (invalid text becomes null); nothing else changes."""
    return children.withColumns({"birth_date": valid_date("birth_date"),
                                 "conception_date": valid_date("conception_date")})


def outcome_flag(children_first: DataFrame, outcomes: DataFrame, outcome_type: str = SELF_HARM_OUTCOME) -> DataFrame:
    """Per child: the observed flag of its one outcome row of this type; false when absent or null."""
    o = unique_on(outcomes.filter(F.col("outcome_type") == outcome_type).select("child_id", "event_observed"),
                  "child_id", "outcome rows")
    return (children_first.select("child_id").join(o, "child_id", "left")
            .select("child_id", F.coalesce(F.col("event_observed"), F.lit(False)).alias(outcome_type)))


def eligibility(children_first: DataFrame, pivot: DataFrame, audit: DataFrame) -> DataFrame:
    """Per child: blocked by a child-level blocking issue; conventional and prediction eligibility."""
    blocked = blocked_children(audit).withColumn("_blocked", F.lit(True))
    labels = P.adverse_trajectory(pivot).select("child_id", "adverse_educational_trajectory",
                                                P.score_column(12, "literacy"))
    j = (children_first.select("child_id").join(labels, "child_id", "left").join(blocked, "child_id", "left"))
    b = F.coalesce(F.col("_blocked"), F.lit(False))
    return j.select("child_id", b.alias("linkage_blocking_issue"),
                    (F.col(P.score_column(12, "literacy")).isNotNull() & ~b).alias("conventional_cohort_eligible"),
                    (F.col("adverse_educational_trajectory").isNotNull() & ~b).alias("prediction_eligible"))


def _parent_ages(parents: DataFrame, role: str, name: str) -> DataFrame:
    p = parents.filter(F.col("parent_role") == role).select(
        F.col("parent_id").alias(f"{role}_id"), F.col("baseline_age_at_first_child").alias(name))
    return unique_on(p, f"{role}_id", f"{role} lookup")


def sibling_flags(cohort: DataFrame, exposure: str = "maternal_pregnancy_exposure") -> DataFrame:
    """``sibling_fixed_effects_eligible`` per child.

    Candidates are conventional-eligible children of multi-child families; a
    family qualifies with at least two candidates holding two distinct non-null
    exposure levels. Family facts are a grouped aggregate joined back.
    """
    cand = (F.coalesce(F.col("conventional_cohort_eligible"), F.lit(False))
            & F.coalesce(F.col("multi_child_family"), F.lit(False)) & F.col("family_id").isNotNull())
    fam = (cohort.filter(cand).groupBy("family_id")
           .agg(F.count(F.lit(1)).alias("_cands"), F.count_distinct(exposure).alias("_levels"))
           .filter((F.col("_cands") >= 2) & (F.col("_levels") >= 2))
           .select("family_id", F.lit(True).alias("_qual")))
    return (cohort.join(fam, "family_id", "left")
            .withColumn("sibling_fixed_effects_eligible", cand & F.coalesce(F.col("_qual"), F.lit(False)))
            .drop("_qual"))


@dataclass
class CohortInputs:
    """Derived tables that several cohort products share."""

    children_first: DataFrame
    long: DataFrame
    wide: DataFrame
    pivot: DataFrame
    audit: DataFrame


def derive_inputs(tables, audit: DataFrame | None = None) -> CohortInputs:
    """First copies, exposure long/wide, score pivot and the full audit (with exposure-row rules).

    The first copies, the exposure tables and the pivot each feed several products, so they are
    computed once and checkpointed (see :func:`materialize`); the plans built on
    them then start from stored rows instead of repeating the range join and the
    assessment aggregation for every consumer.
    """
    from cohortspark.operators.audit import linkage_audit
    from cohortspark.sources.storage import materialize
    children_first = materialize(first_copy(tables["children_births"]))
    long = materialize(X.exposure_long(children_first, tables["parental_mh_events"]))
    wide = materialize(X.exposure_wide(children_first, long))
    pivot = materialize(P.score_pivot(tables["education_assessments"]))
    if audit is None:
        audit = linkage_audit(tables, long, ordered=False, first=children_first)
    return CohortInputs(children_first, long, wide, pivot, audit)


def cohort_facts(tables, children_first: DataFrame | None = None, wide: DataFrame | None = None,
                 pivot: DataFrame | None = None) -> DataFrame:
    """One row per distinct child with every cohort column but the eligibility flags.

    No linkage rule is evaluated and nothing is computed ahead of time, so a
    query pays only for the columns it reads: Spark drops the lookups whose
    columns go unused. Every child-keyed side holds one row per child, so the
    joins never multiply rows. Columns that are functions of one side (any-parent
    flags, the label, the score change) are computed on the joined row.
    """
    first = first_copy(tables["children_births"]) if children_first is None else children_first
    if wide is None:
        wide = X.exposure_wide(first, X.exposure_long(first, tables["parental_mh_events"]))
    if pivot is None:
        pivot = P.score_pivot(tables["education_assessments"])
    fam = unique_on(tables["families"].select("family_id", *FAMILY_COLUMNS), "family_id", "family lookup")
    mothers = _parent_ages(tables["parents"], "mother", "maternal_age_at_first_child")
    fathers = _parent_ages(tables["parents"], "father", "paternal_age_at_first_child")
    sizes = X.family_discordance(wide).drop("exposure_levels")
    c = (typed_children(first).select(*BIRTH_COLUMNS)
         .join(wide.drop("family_id"), "child_id", "left").join(pivot, "child_id", "left")
         .join(outcome_flag(first, tables["offspring_outcomes"]), "child_id", "left")
         .join(sizes, "family_id", "left").join(fam, "family_id", "left")
         .join(mothers, "mother_id", "left").join(fathers, "father_id", "left"))
    s8, s12 = F.col(P.score_column(8, "literacy")), F.col(P.score_column(12, "literacy"))
    any_parent = {f"any_parent_{w}_exposure": F.greatest(F.col(f"{X.wide_prefix('mother', w)}_exposure"),
                                                        F.col(f"{X.wide_prefix('father', w)}_exposure"))
                  for w in X.WINDOWS}
    return c.withColumns({
        **any_parent,
        "adverse_educational_trajectory": P.adverse_label(s8, s12),
        "age8_to_age12_literacy_change": s12 - s8,
        "age12_literacy_missing": s12.isNull(),
    }).select(*[x for x in COHORT_COLUMNS if x not in ELIGIBILITY_COLUMNS])


def analysis_cohort(tables, inputs: CohortInputs | None = None) -> DataFrame:
    """The facts of :func:`cohort_facts` with the eligibility flags, which need the full linkage audit."""
    from cohortspark.sources.storage import materialize
    i = inputs or derive_inputs(tables)
    blocked = materialize(blocked_children(i.audit).withColumn("_blocked", F.lit(True)))
    b = F.coalesce(F.col("_blocked"), F.lit(False))
    c = (cohort_facts(tables, i.children_first, i.wide, i.pivot).join(blocked, "child_id", "left").withColumns({
        "linkage_blocking_issue": b,
        "conventional_cohort_eligible": F.col(P.score_column(12, "literacy")).isNotNull() & ~b,
        "prediction_eligible": F.col("adverse_educational_trajectory").isNotNull() & ~b,
    }).drop("_blocked"))
    return sibling_flags(materialize(c)).select(*COHORT_COLUMNS)


def sibling_cohort(cohort: DataFrame) -> DataFrame:
    """Children eligible for the within-family comparison."""
    return cohort.filter(F.col("sibling_fixed_effects_eligible")).select(
        "child_id", "family_id", "birth_order", "maternal_pregnancy_exposure", P.score_column(12, "literacy"))


FLOW_STAGES = [
    (1, "All children", "none"),
    (2, "Family, mother and father linked", "missing family or parent identifier"),
    (3, "Maternal pregnancy exposure derived", "no exposure windows"),
    (4, "Age-12 literacy observed", "no age-12 literacy score"),
    (5, "Conventional cohort", "blocking linkage issue or no age-12 literacy"),
    (6, "In a multi-child family", "only child"),
    (7, "In an exposure-discordant family", "siblings share the same exposure"),
    (8, "Sibling fixed-effects cohort", "fewer than two eligible discordant siblings"),
    (9, "Prediction cohort", "blocking linkage issue or no label"),
]


def _true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def cohort_flow(cohort: DataFrame) -> DataFrame:
    """Nine-stage count of children remaining and excluded; one aggregate pass over the cohort."""
    linked = F.col("family_id").isNotNull() & F.col("mother_id").isNotNull() & F.col("father_id").isNotNull()
    s3 = linked & F.col("maternal_pregnancy_exposure").isNotNull()
    s4 = s3 & F.col(P.score_column(12, "literacy")).isNotNull()
    conv = _true("conventional_cohort_eligible")
    s6 = conv & _true("multi_child_family")
    conds: list[Column] = [F.lit(True), linked, s3, s4, conv, s6, s6 & _true("maternal_pregnancy_discordant_family"),
                           _true("sibling_fixed_effects_eligible"), _true("prediction_eligible")]
    counts = cohort.agg(F.array(*[F.count_if(c) for c in conds]).alias("_n"))
    stages = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(name).alias("cohort_stage"),
                                F.lit(reason).alias("exclusion_reason")) for s, name, reason in FLOW_STAGES])
    rows = counts.select("_n", F.inline(stages))
    remaining = F.element_at("_n", F.col("step"))
    previous = F.when(F.col("step") > 1, F.element_at("_n", F.col("step") - 1))
    total = F.element_at("_n", 1)
    return rows.select(
        F.col("step").cast("int").alias("step"), "cohort_stage", remaining.alias("remaining_n"),
        F.coalesce(F.greatest(previous - remaining, F.lit(0)), F.lit(0)).cast("bigint").alias("excluded_n"),
        F.when(total > 0, F.round(100.0 * remaining / total, 2)).otherwise(F.lit(0.0)).alias("percentage_retained"),
        "exclusion_reason")


def cohort_filter(cohort: DataFrame, regions: Sequence[str] = ("REGION_A", "REGION_B"),
                  areas: Sequence[str] = ("metropolitan", "regional")) -> DataFrame:
    """Rows whose region and area are exactly in the chosen lists (null never matches)."""
    return cohort.filter(F.col("region_code").isin(list(regions)) & F.col("area_context").isin(list(areas)))


def cohort_overview(cohort: DataFrame) -> DataFrame:
    """Headline figures of the cohort in one aggregate."""
    fam = F.col("family_id")
    parents = cohort.select(F.explode(F.array("mother_id", "father_id")).alias("p")).agg(
        F.count_distinct("p").alias("n_parents"))
    main = cohort.agg(
        F.count_distinct(fam).alias("n_families"), F.count(F.lit(1)).alias("n_children"),
        F.count_distinct(F.when(F.col("multi_child_family"), fam)).alias("multi_child_families"),
        F.count_distinct(F.when(F.col("maternal_pregnancy_discordant_family"), fam)).alias("discordant_families"),
        F.count_if(F.col(SELF_HARM_OUTCOME)).alias("observed_outcomes"),
        F.avg("adverse_educational_trajectory").alias("label_prevalence"))
    return main.crossJoin(parents).select(
        "n_families", "n_parents", "n_children", "multi_child_families", "discordant_families", "observed_outcomes",
        "label_prevalence", (F.col("observed_outcomes") / F.col("n_children")).alias("outcome_prevalence"))


def outcome_by_exposure(wide: DataFrame, flag: DataFrame, outcome: str = SELF_HARM_OUTCOME) -> DataFrame:
    """Outcome rate among children with and without each maternal window exposure."""
    j = wide.join(flag, "child_id", "left")
    per_window = F.array(*[F.struct(F.lit(w).alias("window"),
                                    F.col(f"{X.wide_prefix('mother', w)}_exposure").alias("maternal_exposure"))
                           for w in X.WINDOWS])
    rows = j.select(F.coalesce(F.col(outcome), F.lit(False)).alias("_y"), F.inline(per_window))
    return (rows.groupBy("window", "maternal_exposure")
            .agg(F.count(F.lit(1)).alias("n_children"), F.count_if("_y").alias("n_outcome"))
            .withColumn("outcome_rate", F.col("n_outcome") / F.col("n_children")))
