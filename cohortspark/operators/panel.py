"""Repeated school assessments: the long panel, its pivot and summaries.

A child sits literacy and numeracy tests at ages 8, 10, 12 and 14. A missed
sitting is a row with status ``missing``. Summaries are grouped aggregates
(partial aggregation keeps the placeholder child, which holds a large share of
rows, from funnelling into one task); the pivot has declared cells, so its
schema is known without running a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import valid_date
from cohortspark.sources.schemas import ASSESSMENT_AGES, ASSESSMENT_DOMAINS

Z95 = 1.96


def score_column(age: int, domain: str) -> str:
    return f"age{age}_{domain}_standardised_score"


PIVOT_COLUMNS = [score_column(a, d) for a in ASSESSMENT_AGES for d in ASSESSMENT_DOMAINS]


def observed_assessments(assessments: DataFrame) -> DataFrame:
    """Rows that were sat and scored: status exactly ``observed`` and a score present."""
    return assessments.filter((F.col("assessment_status") == "observed") & F.col("standardised_score").isNotNull())


def score_pivot(assessments: DataFrame, ages: Sequence[int] = ASSESSMENT_AGES,
                domains: Sequence[str] = ASSESSMENT_DOMAINS) -> DataFrame:
    """One row per child with an observed declared cell; each cell holds its first sitting's score.

    "First" is the least assessment id, then the least score, so a re-sit (a
    later id) never replaces the first sitting.
    """
    obs = observed_assessments(assessments).filter(
        F.col("assessment_age_years").isin(list(ages)) & F.col("assessment_domain").isin(list(domains)))
    first = F.struct("assessment_id", "standardised_score")
    aggs = []
    for a in ages:
        for d in domains:
            hit = (F.col("assessment_age_years") == a) & (F.col("assessment_domain") == d)
            aggs.append(F.min(F.when(hit, first)).getField("standardised_score").alias(score_column(a, d)))
    return obs.groupBy("child_id").agg(*aggs)


def _interval(n: str = "n", mean: str = "mean_score", sd: str = "_sd", z: float = Z95):
    half = F.when(F.col(n) > 1, z * F.col(sd) / F.sqrt(F.col(n)))
    return [(F.col(mean) - half).alias("ci_low"), (F.col(mean) + half).alias("ci_high")]


def _moments(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, mean and sum of squared deviations of the scores per group."""
    return obs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("standardised_score").alias("_mean"),
        (F.var_pop("standardised_score") * F.count(F.lit(1))).alias("_dev"))


def _pooled(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, mean and sample deviation of the union of groups given by their moments.

    The spread between groups is sum n m^2 - N M^2, which keeps its precision
    because standardised scores lie near zero.
    """
    n, m = F.sum("_n"), F.sum(F.col("_n") * F.col("_mean"))
    between = F.sum(F.col("_n") * F.col("_mean") ** 2) - m * m / n
    sd = F.when(n > 1, F.sqrt(F.greatest(F.sum("_dev") + between, F.lit(0.0)) / (n - 1)))
    return moments.groupBy(*keys).agg(n.alias("n"), (m / n).alias("mean_score"), sd.alias("_sd"))


def trajectory_summary(assessments: DataFrame, exposure: DataFrame | None = None,
                       exposure_col: str = "maternal_pregnancy_exposure") -> DataFrame:
    """Mean observed score with a 95% normal interval by age and domain (and exposure).

    ``exposure`` holds one row per child with ``exposure_col``; rows without a
    match fall into the null exposure group. The interval is null when n = 1.
    Scores are summed per child, age and domain before that join, so a placeholder
    child with a large share of the rows brings one row a sitting to it.
    """
    obs = observed_assessments(assessments)
    keys = ["assessment_age_years", "assessment_domain"]
    if exposure is not None:
        sums = _moments(obs, ["child_id", *keys])
        keys.append(exposure_col)
        g = _pooled(sums.join(exposure.select("child_id", exposure_col), "child_id", "left"), keys)
    else:
        g = obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("standardised_score").alias("mean_score"),
                                   F.stddev_samp("standardised_score").alias("_sd"))
    return g.select(*keys, "n", "mean_score", *_interval())


def missingness(assessments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows, rows with status exactly ``missing`` and their share, per group (nulls kept as groups)."""
    return (assessments.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("assessment_status") == "missing").alias("missing_n"))
            .withColumn("missing_fraction", F.col("missing_n") / F.col("n")))


def missingness_summary(assessments: DataFrame, children_first: DataFrame, families: DataFrame) -> DataFrame:
    """Missed share by age, domain, region, quintile and area.

    ``children_first`` holds one row per child. The two lookups are reduced to
    the key and the needed columns before joining, and the count is pre-aggregated
    per (child, age, domain) so the large assessments table is combined before
    any join shuffle.
    """
    pre = (assessments.groupBy("child_id", "assessment_age_years", "assessment_domain")
           .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("assessment_status") == "missing").alias("_m")))
    fam = families.select("family_id", "region_code", "socioeconomic_quintile", "area_context")
    j = (pre.join(children_first.select("child_id", "family_id"), "child_id", "left")
         .join(fam, "family_id", "left"))
    keys = ["assessment_age_years", "assessment_domain", "region_code", "socioeconomic_quintile", "area_context"]
    return (j.groupBy(*keys).agg(F.sum("_n").alias("n"), F.sum("_m").alias("missing_n"))
            .withColumn("missing_fraction", F.col("missing_n") / F.col("n")))


def score_change(pivot: DataFrame, domain: str = "literacy", from_age: int = 8, to_age: int = 12) -> DataFrame:
    """Later minus earlier score of one domain, not divided by years."""
    name = f"age{from_age}_to_age{to_age}_{domain}_change"
    return pivot.select("child_id", (F.col(score_column(to_age, domain))
                                     - F.col(score_column(from_age, domain))).alias(name))


@dataclass(frozen=True)
class TrajectoryLabel:
    """Adverse trajectory: low age-12 literacy, or a steep fall since age 8 (strict comparisons)."""

    low_score: float = -1.0
    decline: float = 0.75


def adverse_label(s8, s12, spec: TrajectoryLabel = TrajectoryLabel()):
    """1/0 label column, null when the later score is missing; a missing earlier score means no fall."""
    fall = F.coalesce(s8 - s12 > spec.decline, F.lit(False))
    return F.when(s12.isNotNull(), ((s12 < spec.low_score) | fall).cast("int"))


def adverse_trajectory(pivot: DataFrame, spec: TrajectoryLabel = TrajectoryLabel()) -> DataFrame:
    """Per pivot row: age-8 and age-12 literacy and the adverse trajectory label."""
    s8, s12 = F.col(score_column(8, "literacy")), F.col(score_column(12, "literacy"))
    return pivot.select("child_id", s8.alias(score_column(8, "literacy")), s12.alias(score_column(12, "literacy")),
                        adverse_label(s8, s12, spec).alias("adverse_educational_trajectory"))


def score_percentiles_approx(assessments: DataFrame, probs: Sequence[float] = (0.1, 0.5, 0.9),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of observed scores by age and domain (bounded-memory sketch)."""
    obs = observed_assessments(assessments)
    pct = F.percentile_approx("standardised_score", list(probs), accuracy)
    g = obs.groupBy("assessment_age_years", "assessment_domain").agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return g.select("assessment_age_years", "assessment_domain", "n",
                    *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def follow_up_ends(follow_up: DataFrame) -> DataFrame:
    """Per child the date that its latest follow-up row gives as the end; null if that is unreadable."""
    return (follow_up.groupBy("child_id")
            .agg(F.max_by("follow_up_end_date", F.struct("record_created_at", "follow_up_id")).alias("_end"))
            .select("child_id", valid_date("_end").alias("_end")))


def attrition_by_exposure(children: DataFrame, wide: DataFrame, follow_up: DataFrame, until: str = "2026-06-30",
                          ages: tuple[int, ...] = (8, 10, 12, 14)) -> DataFrame:
    """Children lost to follow-up before each assessment age, by maternal pregnancy exposure.

    ``children`` holds one row a child. Those who reach the age by ``until`` count.
    The latest follow-up row tells when a child's follow-up ends; without one, or
    with an unreadable date, the end is unknown and left out of the share.
    """
    days = lambda later, earlier: F.datediff(later, earlier)
    reached = F.col("assessment_age_years") * 365.25
    rows = (children.select("child_id", valid_date("birth_date").alias("_birth")).where("_birth is not null")
            .join(wide.select("child_id", "maternal_pregnancy_exposure"), "child_id", "left").join(follow_up_ends(follow_up), "child_id", "left")
            .withColumn("assessment_age_years", F.explode(F.array(*[F.lit(a).cast("long") for a in ages])))
            .where(days(F.lit(until).cast("date"), F.col("_birth")) >= reached))
    counted = rows.groupBy("assessment_age_years", F.col("maternal_pregnancy_exposure").cast("int").alias("maternal_pregnancy_exposure")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("_end").isNull()).alias("n_unknown"),
        F.count_if(days(F.col("_end"), F.col("_birth")) < reached).alias("n_lost"))
    known = F.col("n_children") - F.col("n_unknown")
    return counted.withColumn("lost_share", F.when(known > 0, F.col("n_lost") / known))
