"""Survival curves of children whose follow-up ends at different ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions import valid_date
from cohortspark.operators.panel import follow_up_ends
from cohortspark.sources.schemas import SELF_HARM_OUTCOME


def times_to_event(children: DataFrame, wide: DataFrame, outcomes: DataFrame, follow_up: DataFrame,
                   outcome_type: str = SELF_HARM_OUTCOME) -> DataFrame:
    """Per child its exposure, the days from birth to the first event or the end of follow-up, and which it was.

    ``children`` and ``wide`` hold one row a child. Children without a readable
    birth date or a known end of follow-up, or whose end is before birth, are left
    out. Events outside follow-up don't count.
    """
    followed = (children.select("child_id", valid_date("birth_date").alias("_birth"))
                .join(wide.select("child_id", "maternal_pregnancy_exposure"), "child_id", "left")
                .join(follow_up_ends(follow_up), "child_id").where(F.col("_end") >= F.col("_birth")))
    events = (outcomes.where((F.col("outcome_type") == outcome_type) & F.col("event_observed"))
              .select(F.col("child_id").alias("_child"), valid_date("event_date").alias("_event")))
    inside = (F.col("child_id") == F.col("_child")) & F.col("_event").between(F.col("_birth"), F.col("_end"))
    first = (followed.join(events, inside, "left").groupBy("child_id", "maternal_pregnancy_exposure", "_birth", "_end")
             .agg(F.min("_event").alias("_event")))
    return first.select("child_id", "maternal_pregnancy_exposure",
                        F.datediff(F.coalesce("_event", "_end"), "_birth").cast("bigint").alias("age_days"),
                        F.col("_event").isNotNull().alias("event"))


def survival_curve(times: DataFrame, group: str = "maternal_pregnancy_exposure") -> DataFrame:
    """Product-limit estimate: one row per group and age at which an event occurs.

    A child counts as at risk up to and including the day of its event or censoring,
    so on a shared day events come before censoring. Children are first counted per
    group and day, so the running sums are over days, not children.
    """
    days = times.groupBy(group, "age_days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("event").alias("n_events"))
    from_here = Window.partitionBy(group).orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, 0)
    until_here = Window.partitionBy(group).orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("n_at_risk", F.sum("_n").over(from_here)).where("n_events > 0")
            .select(group, "age_days", "n_at_risk", "n_events",
                    F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(until_here).alias("survival")))
