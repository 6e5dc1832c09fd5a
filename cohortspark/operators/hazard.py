"""Hazard ratio of a two-level exposure, across all children or between siblings.

A proportional-hazards fit with one 0/1 covariate needs no row of its own for
each child: who is at risk at an event is two counts, unexposed and exposed.
Children are therefore first counted per family and day of age, the counts at
risk are running sums over days, and the fit works on event days alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.sources.storage import materialize

HAZARD_SCHEMA = ("model string, hazard_ratio double, standard_error double, ci_low double, ci_high double, "
                 "n_children bigint, n_families bigint, n_events bigint")
COUNTS = ["n0", "n1", "d0", "d1"]
Z95 = 1.96


def family_days(times: DataFrame, exposure: str = "maternal_pregnancy_exposure") -> DataFrame:
    """Children (n) and events (d) per family and day their follow-up ended, unexposed (0) and exposed (1).

    ``times`` holds one row a child, as :func:`survival.times_to_event` gives
    them, with ``family_id``. Children without a family or an exposure are left out.
    """
    exposed, event = F.col(exposure) == 1, F.col("event")
    return (times.where(F.col("family_id").isNotNull() & F.col(exposure).isNotNull()).groupBy("family_id", "age_days")
            .agg(F.count_if(~exposed).alias("n0"), F.count_if(exposed).alias("n1"),
                 F.count_if(~exposed & event).alias("d0"), F.count_if(exposed & event).alias("d1")))


def discordant(days: DataFrame) -> DataFrame:
    """The days of families that have exposed and unexposed children."""
    both = days.groupBy("family_id").agg(F.sum("n0").alias("_n0"), F.sum("n1").alias("_n1")).where("_n0 > 0 AND _n1 > 0")
    return days.join(both.select("family_id"), "family_id", "left_semi")


def at_risk(days: DataFrame, strata: Sequence[str]) -> DataFrame:
    """``days`` with r0 and r1, the children of the stratum still followed on that day.

    A window holds one row per day of age, however many children a stratum has.
    """
    later = Window.partitionBy(*(strata or [F.lit(0)])).orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumns({"r0": F.sum("n0").over(later), "r1": F.sum("n1").over(later)})


def log_hazard_ratio(risk: DataFrame, tolerance: float = 1e-10) -> float | None:
    """The coefficient b at which observed and expected exposed events agree, with tied events sharing one risk set.

    Only risk sets holding both exposures inform b. Equal ones are added up and
    stored first, so that each step is one small aggregate. None if the events
    there are all exposed or all unexposed, as then no finite b is best.
    """
    sets = materialize(risk.where("d0 + d1 > 0 AND r0 > 0 AND r1 > 0").groupBy("r0", "r1")
                       .agg(F.sum("d0").alias("d0"), F.sum("d1").alias("d1")))
    total = sets.agg(F.sum("d0").alias("d0"), F.sum("d1").alias("d1")).first()
    if not total.d0 or not total.d1:
        return None
    low, high, b = -math.inf, math.inf, 0.0
    while True:
        mean = 1 / (1 + F.col("r0") / F.col("r1") * math.exp(-b))
        events = F.col("d0") + F.col("d1")
        at = sets.agg(F.sum(events * mean).alias("expected"), F.sum(events * mean * (1 - mean)).alias("information")).first()
        surplus = total.d1 - at.expected
        low, high = (b, high) if surplus > 0 else (low, b)
        step = max(-2.0, min(2.0, surplus / at.information)) if at.information > 0 else math.copysign(2.0, surplus)
        following = b + step
        if not low <= following <= high:
            following = (low + high) / 2
        if abs(following - b) < tolerance:
            return following
        b = following


def robust_error(days: DataFrame, risk: DataFrame, strata: Sequence[str], b: float) -> float:
    """Standard error of ``b`` from the children's score residuals, added up by family."""
    ratio = math.exp(b)
    weight = F.col("r0") + ratio * F.col("r1")
    mean, events = ratio * F.col("r1") / weight, F.col("d0") + F.col("d1")
    until = Window.partitionBy(*(strata or [F.lit(0)])).orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    curve = risk.withColumns({"_mean": mean, "_past0": F.sum(-events / weight * mean).over(until),
                              "_past1": F.sum(ratio * events / weight * (1 - mean)).over(until)})
    information = risk.agg(F.sum(events * mean * (1 - mean))).first()[0]
    if not strata:  # one row per day of age, at most some ten thousand
        curve = days.join(F.broadcast(curve.select("age_days", "_mean", "_past0", "_past1")), "age_days")
    residual = (F.col("d1") * (1 - F.col("_mean")) - F.col("d0") * F.col("_mean")
                - F.col("n1") * F.col("_past1") - F.col("n0") * F.col("_past0"))
    families = curve.groupBy("family_id").agg(F.sum(residual).alias("_residual"))
    return math.sqrt(families.agg(F.sum(F.col("_residual") ** 2)).first()[0]) / information


def _fit(model: str, days: DataFrame, strata: Sequence[str]) -> tuple:
    counts = days.agg(F.sum(F.col("n0") + F.col("n1")), F.count_distinct("family_id"), F.sum(F.col("d0") + F.col("d1"))).first()
    pooled = days if strata else days.groupBy("age_days").agg(*[F.sum(c).alias(c) for c in COUNTS])
    risk = materialize(at_risk(pooled, strata))
    b = log_hazard_ratio(risk)
    figures = [None] * 4
    if b is not None:
        error = robust_error(days, risk, strata, b)
        figures = [math.exp(b), error, math.exp(b - Z95 * error), math.exp(b + Z95 * error)]
    return (model, *figures, *[int(n or 0) for n in counts])


def hazard_ratios(times: DataFrame, exposure: str = "maternal_pregnancy_exposure") -> DataFrame:
    """The hazard ratio in the whole cohort, and between the siblings of families with both exposures.

    The sibling row compares each child only with its own siblings, so whatever
    a family shares cancels out. ``standard_error`` is that of the log ratio,
    clustered by family. Without a finite estimate the figures are null and the
    counts stay.
    """
    days = materialize(family_days(times, exposure))
    rows = [_fit("cohort", days, []), _fit("sibling", materialize(discordant(days)), ["family_id"])]
    return times.sparkSession.createDataFrame(rows, HAZARD_SCHEMA)
