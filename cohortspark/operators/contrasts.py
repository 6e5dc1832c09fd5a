"""Comparisons around the effect estimates: designs with each other, exposed with unexposed children, age with age."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators import effects as E
from cohortspark.operators.panel import score_column
from cohortspark.sources.schemas import ASSESSMENT_AGES, ASSESSMENT_DOMAINS
from cohortspark.sources.storage import materialize

# ------------------------------------------------------------------ designs

DIFFERENCE_SCHEMA = ("model_a string, model_b string, difference double, standard_error double, ci_low double, "
                     "ci_high double, shared_families bigint")


def family_influence(rows: DataFrame, y: str, design: Sequence, position: int) -> tuple[float, DataFrame]:
    """A coefficient, and per family how far it moves the estimate (``influence``).

    The squares of the influences add up to the squared clustered standard error.
    """
    fit = E.least_squares(rows, y, design)
    row = fit.inverse[position]
    moved = sum(float(row[i]) * x for i, x in enumerate(fit.columns)) * fit.residual
    families = materialize(rows.groupBy(E.CLUSTER).agg(F.sum(moved).alias("influence")))
    g, n, k = families.count(), fit.n, len(design)
    factor = math.sqrt(g / (g - 1) * (n - 1) / (n - k)) if g > 1 and n > k else math.nan
    return float(fit.beta[position]), families.withColumn("influence", F.col("influence") * factor)


def _varying(rows: DataFrame, model: str, x: str = E.EXPOSURE) -> DataFrame:
    found = rows.agg(F.min(x).alias("low"), F.max(x).alias("high")).first()
    if found.low is None or found.low == found.high:
        raise E.EstimationError(f"{model}: exposure does not vary")
    return rows


def design_difference(cohort: DataFrame, demeaned: DataFrame, y: str = E.OUTCOME, x: str = E.EXPOSURE) -> DataFrame:
    """Differences between the naive, adjusted and sibling estimates, with errors that allow for shared families.

    The three fits use overlapping children, so their errors do not add up as
    those of separate samples would. A family's influence on a difference is the
    difference of its influences, zero where a fit leaves the family out.
    ``demeaned`` is the result of :func:`effects.within_family_demean`. Fails if a fit does.
    """
    plain = _varying(E.complete_cases(cohort, [y, x, E.CLUSTER]), "naive", x)
    full = _varying(E.complete_cases(plain, [*E.ADJUSTED_NUMERIC, *E.ADJUSTED_CATEGORICAL]), "adjusted", x)
    within = _varying(demeaned, "sibling", "exposure_demeaned")
    fits = {"naive": family_influence(plain, y, [F.lit(1.0), F.col(x)], 1),
            "adjusted": family_influence(full, y, E.adjusted_design(full, x)[0], 1),
            "sibling_fixed_effects": family_influence(within, "outcome_demeaned", [F.col("exposure_demeaned")], 0)}
    stacked = None
    for model, (_, families) in fits.items():
        part = families.withColumn("model", F.lit(model))
        stacked = part if stacked is None else stacked.unionByName(part)
    wide = stacked.groupBy(E.CLUSTER).agg(*[F.sum(F.when(F.col("model") == m, F.col("influence"))).alias(m) for m in fits])
    pairs = list(combinations(fits, 2))
    sums = wide.agg(*[F.sum((F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0))) ** 2).alias(f"v{i}")
                      for i, (a, b) in enumerate(pairs)],
                    *[F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n{i}")
                      for i, (a, b) in enumerate(pairs)]).first()
    rows = []
    for i, (a, b) in enumerate(pairs):
        difference, error = fits[a][0] - fits[b][0], math.sqrt(sums[f"v{i}"])
        rows.append((a, b, difference, error, difference - E.Z95 * error, difference + E.Z95 * error, sums[f"n{i}"]))
    return cohort.sparkSession.createDataFrame(rows, DIFFERENCE_SCHEMA)


# ------------------------------------------------------------------ balance

SIBLINGS = "sibling_fixed_effects_eligible"


def baseline_balance(cohort: DataFrame, numeric: Sequence[str] = E.ADJUSTED_NUMERIC,
                     categorical: Sequence[str] = E.ADJUSTED_CATEGORICAL, x: str = E.EXPOSURE) -> DataFrame:
    """How exposed and unexposed children differ at baseline, in the whole cohort and in the sibling sample.

    One row per numeric variable and per level of a categorical one, whose mean
    is the level's share. Children of unknown exposure are left out; missing
    values are counted. ``standardised_difference`` is in units of the pooled
    standard deviation, null where that is undefined or zero.
    """
    def variable(name, level, value):
        return F.struct(F.lit(name).alias("variable"), level.alias("level"), value.cast("double").alias("value"))

    none = F.lit(None)
    values = F.array(*[variable(c, none.cast("string"), F.col(c)) for c in numeric],
                     *[variable(c, F.col(c), none) for c in categorical])
    samples = F.when(F.col(SIBLINGS), F.array(F.lit("cohort"), F.lit("sibling"))).otherwise(F.array(F.lit("cohort")))
    long = (cohort.where(F.col(x).isNotNull()).select((F.col(x) == 1).alias("_x"), samples.alias("_in"), F.inline(values))
            .select("_x", F.explode("_in").alias("population"), "variable", "level", "value"))
    keys, exposed = ["population", "variable", "level"], F.col("_x")
    measures = {}
    for side, here in (("1", exposed), ("0", ~exposed)):
        value = F.when(here, F.col("value"))
        measures |= {f"rows{side}": F.count_if(here), f"n{side}": F.count(value), f"m{side}": F.avg(value), f"v{side}": F.var_samp(value)}
    found = long.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])

    # Every numeric variable keeps its row in a sample without children.
    every = cohort.sparkSession.range(1).select(F.explode(F.array(F.lit("cohort"), F.lit("sibling"))).alias("population")).select(
        "population", F.explode(F.array(*[F.lit(c) for c in numeric])).alias("variable"))
    numbers = every.join(found, ["population", "variable"], "left").select(
        *keys, *[F.coalesce(f"n{s}", F.lit(0)).alias(f"n{s}") for s in "10"],
        *[F.coalesce(F.col(f"rows{s}") - F.col(f"n{s}"), F.lit(0)).alias(f"missing{s}") for s in "10"], "m1", "m0", "v1", "v0")

    whole = Window.partitionBy("population", "variable")  # one row a level
    known = F.col("level").isNotNull()
    levels = found.where(F.col("variable").isin(list(categorical))).withColumns(
        {f"n{s}": F.sum(F.when(known, F.col(f"rows{s}")).otherwise(0)).over(whole) for s in "10"}
        | {f"missing{s}": F.sum(F.when(known, 0).otherwise(F.col(f"rows{s}"))).over(whole) for s in "10"})
    levels = levels.where(known).withColumns({f"m{s}": F.try_divide(f"rows{s}", f"n{s}") for s in "10"})
    levels = levels.withColumns({f"v{s}": F.col(f"m{s}") * (1 - F.col(f"m{s}")) for s in "10"})
    spread = F.sqrt((F.col("v1") + F.col("v0")) / 2)
    return numbers.unionByName(levels.select(*numbers.columns)).select(
        *keys, F.col("n1").alias("n_exposed"), F.col("n0").alias("n_unexposed"),
        F.col("missing1").alias("missing_exposed"), F.col("missing0").alias("missing_unexposed"),
        F.col("m1").alias("mean_exposed"), F.col("m0").alias("mean_unexposed"),
        F.try_divide(F.col("m1") - F.col("m0"), F.when(spread > 0, spread)).alias("standardised_difference"))


# ------------------------------------------------------------------ trajectories

GAP_SCHEMA = ("assessment_domain string, term string, estimate double, standard_error double, ci_low double, "
              "ci_high double, n_scores bigint, n_children bigint, n_families bigint")


def trajectory_divergence(scores: DataFrame, x: str = E.EXPOSURE, domains: Sequence[str] = ASSESSMENT_DOMAINS) -> DataFrame:
    """Per domain, the score gap of exposed children at the first age and its change a year, clustered by family.

    ``scores`` holds one row a child: its family, exposure and the cells of the
    score pivot. Children without a family or an exposure are left out. Where the
    scores cannot tell the terms apart the figures are null and the counts stay.
    """
    first = min(ASSESSMENT_AGES)
    rows = []
    for domain in domains:
        cells = F.array(*[F.struct(F.lit(age - first).alias("years"), F.col(score_column(age, domain)).alias("score"))
                          for age in ASSESSMENT_AGES])
        long = materialize(E.complete_cases(scores.select("child_id", E.CLUSTER, x, F.inline(cells)), [E.CLUSTER, x, "score"]))
        fit = E.clustered_ols(long, "score", [F.lit(1.0), F.col("years"), F.col(x), F.col("years") * F.col(x)])
        children = long.agg(F.count_distinct("child_id")).first()[0]
        enough = fit["rank"] == fit["k"] and fit["n"] > fit["k"] and fit["g"] >= 2
        for term, i in (("gap_at_8", 2), ("gap_change_per_year", 3)):
            figures = [None] * 4
            if enough:
                estimate, error = float(fit["beta"][i]), math.sqrt(fit["cov"][i, i])
                figures = [estimate, error, estimate - E.Z95 * error, estimate + E.Z95 * error]
            rows.append((domain, term, *figures, fit["n"], children, fit["g"]))
    return scores.sparkSession.createDataFrame(rows, GAP_SCHEMA)
