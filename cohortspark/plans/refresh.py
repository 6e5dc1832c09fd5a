"""The exposure table kept up to date by deliveries of child and event records.

Beside the exposure rows, the current record of each child and event is stored.
A delivery can change the windows of the children it holds, and the counts of all
children of parents whose events it adds, corrects or moves to somebody else.
Only these children are counted anew, from the current events of their parents.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import exposure as X
from cohortspark.operators.dedupe import STAMP, latest_copy
from cohortspark.sources.keyed import KeyedTable
from cohortspark.sources.schemas import raw_schema
from cohortspark.sources.storage import committed_versions, materialize, new_run_id, publish, read_current, shared_dir
from cohortspark.sources.tables import SourceTables

ROW = ["child_id", "parent_role", "window"]
LONG_SCHEMA = ("child_id string, family_id string, parent_id string, parent_role string, window string, window_start date, "
               "window_end date, event_count bigint, binary_exposure int, first_event_date date")


def _news(delivered: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The latest delivered version of each key, where it is later than the stored one."""
    known = stored.select(key, F.col(STAMP).alias("_known"))
    return (latest_copy(delivered, key).join(known, key, "left")
            .where(F.col("_known").isNull() | (F.col(STAMP) > F.col("_known"))).drop("_known"))


def _parents_of(children: DataFrame) -> DataFrame:
    return children.select(F.explode(F.array(*X.ROLE_KEY.values())).alias("parent_id")).where("parent_id is not null").distinct()


def exposure_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Exposure rows that two tables do not share: added, removed, or changed in any column."""
    both = old.select(*ROW, F.struct(*old.columns).alias("_old")).join(
        new.select(*ROW, F.struct(*old.columns).alias("_new")), ROW, "full")
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed"))
    return both.select(*ROW, change.alias("change"), F.col("_old.event_count").alias("old_event_count"),
                       F.col("_new.event_count").alias("new_event_count")).where("change is not null")


class ExposureStore:
    """Exposure rows under one folder, with the records they rest on."""

    def __init__(self, spark: SparkSession, directory: str, buckets: int = 32):
        self.spark, self.directory = spark, directory
        table = lambda name, key, schema: KeyedTable(spark, os.path.join(directory, name), key, schema, buckets)
        self.children = table("children", "child_id", raw_schema("children_births"))
        self.events = table("events", "event_id", raw_schema("parental_mh_events"))
        self.exposures = table("exposures", "child_id", LONG_SCHEMA)

    def deliver(self, children: DataFrame, events: DataFrame, number: int) -> DataFrame:
        """Take in one delivery and return the exposure rows that it changed.

        Later versions replace earlier ones; repeated records and those older than
        the stored ones change nothing. Deliveries are numbered upwards. One that
        was stopped can be given again under its number, and does what was left.
        """
        report = os.path.join(self.directory, "changes", f"{number:012d}")
        if not committed_versions(self.spark, report):
            self._count_anew(children, events, number, report)
        # The records come last: until they are stored, a repeated delivery finds the same news.
        for table, rows in ((self.children, children), (self.events, events)):
            news = materialize(_news(rows, table.read(), table.key))
            table.update(news, lambda old, new, key=table.key: old.join(new, key, "left_anti").unionByName(new), number)
        return read_current(self.spark, report)

    def _count_anew(self, children: DataFrame, events: DataFrame, number: int, report: str) -> None:
        stored_children, stored_events = self.children.read(), self.events.read()
        new_children = materialize(_news(children, stored_children, "child_id"))
        new_events = materialize(_news(events, stored_events, "event_id"))
        replaced = stored_events.join(new_events.select("event_id"), "event_id", "left_semi")
        parents = new_events.select("parent_id").unionByName(replaced.select("parent_id")).distinct()

        current_children = stored_children.join(new_children, "child_id", "left_anti").unionByName(new_children)
        theirs = [current_children.join(parents.select(F.col("parent_id").alias(key)), key, "left_semi").select("child_id")
                  for key in X.ROLE_KEY.values()]
        touched = materialize(reduce(DataFrame.unionByName, theirs, new_children.select("child_id")).distinct())
        affected = materialize(current_children.join(touched, "child_id", "left_semi"))
        current_events = stored_events.join(new_events, "event_id", "left_anti").unionByName(new_events)
        rows = materialize(X.exposure_long(affected, current_events.join(_parents_of(affected), "parent_id", "left_semi")))

        before = self.exposures.read().join(touched, "child_id", "left_semi")
        changes = materialize(exposure_changes(before, rows))
        # The report is published after the rows it describes; if the run stops in between, it is kept beside them.
        kept = f"{report}-prepared"
        if not committed_versions(self.spark, kept):
            publish(changes, kept, new_run_id())
        self.exposures.update(touched, lambda old, new: old.join(new, "child_id", "left_anti").unionByName(rows), number)
        publish(read_current(self.spark, kept), report, new_run_id())


def exposure_refresh_job(spark: SparkSession, directory: str, cut_off: datetime = datetime(2005, 1, 1, tzinfo=timezone.utc),
                         out_dir: str | None = None) -> DataFrame:
    """Deliver the records stored before ``cut_off``, then the others; return the exposure rows that the second delivery changed."""
    t = SourceTables(spark, directory)
    store = ExposureStore(spark, out_dir or os.path.join(shared_dir(spark), "exposure-refresh", new_run_id()))
    early = F.col(STAMP) < F.lit(cut_off)
    store.deliver(t.children.where(early), t.events.where(early), 1)
    return store.deliver(t.children.where(~early), t.events.where(~early), 2)
