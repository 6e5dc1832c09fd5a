"""Streaming jobs over arriving source rows.

Each job is a Structured Streaming query with its progress in a checkpoint
folder below ``work_dir``. Give a feed the same folder each time: a job that was
stopped then goes on where it was, and one that has seen everything returns what
it stored.

Batches reach their tables through ``foreachBatch``. Current records are kept in
keyed tables (:mod:`cohortspark.sources.keyed`), of which a batch rewrites only the
buckets it touches; validated rows are appended, one folder a batch. Both skip a
batch that they already hold, so a batch that is replayed after a failure
neither loses nor doubles rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import exact_in, valid_date
from cohortspark.operators import exposure as X
from cohortspark.operators.dedupe import latest_copy
from cohortspark.sources.keyed import KeyedTable
from cohortspark.sources.schemas import ASSESSMENT_AGES, ASSESSMENT_DOMAINS, ASSESSMENT_STATUSES, raw_schema
from cohortspark.sources.storage import committed_versions, materialize, publish

BATCH = "_batch"
BACKLOG_BATCHES = 4


def stream_source(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of a source table under its declared schema.

    ``path`` is a folder that files arrive in, or one Parquet file (read as a
    one-file stream through a glob naming just that file). Unless
    ``files_per_trigger`` is given, a backlog is dealt over at most
    ``BACKLOG_BATCHES`` batches: each batch may read or rewrite everything stored
    so far, so a batch for every file would cost the square of the backlog.
    """
    if files_per_trigger is None:
        waiting = len(spark.read.schema(raw_schema(table)).parquet(path).inputFiles())
        files_per_trigger = max(1, -(-waiting // BACKLOG_BATCHES))
    reader = spark.readStream.schema(raw_schema(table)).option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _batch_dir(log_dir: str, batch_id: int) -> str:
    return os.path.join(log_dir, f"batch={batch_id:012d}")


def append_once(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Append one micro-batch to a change log unless that batch is already committed."""
    target = _batch_dir(log_dir, batch_id)
    if committed_versions(df.sparkSession, target):
        return
    publish(df.withColumn(BATCH, F.lit(batch_id).cast("long")), target, f"{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def read_log(spark: SparkSession, log_dir: str, schema=None) -> DataFrame:
    """All committed rows of a change log (uncommitted batch folders are ignored)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(log_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            done = committed_versions(spark, st.getPath().toString())
            if done:
                paths.append(done[0])
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batches under {log_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, recording progress in ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ------------------------------------------------------------------ keyed upserts


def upsert(table: KeyedTable, batch: DataFrame, number: int) -> bool:
    """Merge versioned rows into a keyed table, where the latest version of each key stays."""
    newest = batch.persist()
    try:
        return table.update(newest, lambda old, new: latest_copy(old.unionByName(new), table.key), number)
    finally:
        newest.unpersist()


def upsert_stream(spark: SparkSession, source: str, table: str, key: str, work_dir: str) -> DataFrame:
    """Merge a stream of versioned rows into a keyed table; returns the current table.

    A row with a new key is inserted, one with a later stamp than the stored row
    replaces it. Replaying a batch changes nothing.
    """
    current = KeyedTable(spark, os.path.join(work_dir, "current"), key, raw_schema(table))
    run_available(stream_source(spark, source, table), lambda batch, number: upsert(current, batch, number) and None,
                  os.path.join(work_dir, "checkpoint"))
    return current.read()


# ------------------------------------------------------------------ exposure monitor


def exposure_monitor(spark: SparkSession, children_first: DataFrame, events_source: str, work_dir: str,
                     spec: X.WindowSpec = X.DEFAULT_WINDOWS) -> DataFrame:
    """Window event counts kept current as parental events arrive; returns the prevalence table.

    Arriving events are joined to the static child windows on the parent key
    with the date range in the join condition, and counted per child, role and
    window by a streaming aggregate whose state lives in the checkpoint. There
    is no watermark, so an event arriving years late still updates its
    windows. Each batch replaces the changed counts in a keyed table; the result
    joins them back to every child window (windows without events count zero) and
    summarises them as the batch prevalence query does.
    """
    windows = materialize(X.child_windows(children_first, spec))  # every batch reads them again
    events = stream_source(spark, events_source, "parental_mh_events")
    ev = (events.select("parent_id", valid_date("event_date").alias("event_day"))
          .filter(F.col("event_day").isNotNull()))
    keys = ["child_id", "parent_role", "window"]
    w = windows.select("child_id", "parent_role", "window", F.col("parent_id").alias("_pid"),
                       "window_start", "window_end")
    hits = ev.join(w, (ev["parent_id"] == w["_pid"]) & ev["event_day"].between(w["window_start"], w["window_end"]))
    counts = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"), F.min("event_day").alias("first_event_date"))
    current = KeyedTable(spark, os.path.join(work_dir, "counts"), "child_id",
                         "child_id string, parent_role string, window string, event_count bigint, first_event_date date")

    def process(batch: DataFrame, number: int) -> None:
        changed = batch.persist()
        try:
            current.update(changed, lambda old, new: old.join(new, keys, "left_anti").unionByName(new), number)
        finally:
            changed.unpersist()

    q = (counts.writeStream.outputMode("update").foreachBatch(process)
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    long = (windows.join(current.read(), keys, "left")
            .withColumn("event_count", F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint"))
            .withColumn("binary_exposure", (F.col("event_count") > 0).cast("int")))
    return X.exposure_prevalence(long)


# ------------------------------------------------------------------ assessment validation


def assessment_rule_checks() -> list[tuple[str, Column]]:
    """Row-level rules: (rule id, breaks-the-rule condition)."""
    age, score, status = F.col("assessment_age_years"), F.col("standardised_score"), F.col("assessment_status")
    return [
        ("EDU001", ~exact_in("assessment_age_years", ASSESSMENT_AGES)),
        ("EDU002", (status == "observed") & score.isNull()),
        ("EDU003", (status == "missing") & score.isNotNull()),
        ("EDU004", score.isNotNull() & ~score.between(-4.0, 4.0)),
        ("BADDATE", valid_date("assessment_date").isNull()),
        ("BADCODE", ~exact_in("assessment_domain", ASSESSMENT_DOMAINS) | ~exact_in("assessment_status",
                                                                                   ASSESSMENT_STATUSES)),
    ]


def broken_rules(df: DataFrame) -> Column:
    """Array of the rule ids a row breaks (empty when clean)."""
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in assessment_rule_checks()]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def breaks_a_rule() -> Column:
    """Whether a row breaks any rule; judged much faster than the array of :func:`broken_rules` is built."""
    return reduce(or_, [F.coalesce(cond, F.lit(False)) for _, cond in assessment_rule_checks()])


def validate_assessments(spark: SparkSession, source: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split arriving assessment rows into clean rows and quarantined (row, rule) pairs.

    Returns (clean, quarantine) read back from their change logs. A batch is read
    once for each, which costs less than keeping all its rows in between.
    """
    clean_dir, quarantine_dir = os.path.join(work_dir, "clean"), os.path.join(work_dir, "quarantine")
    columns = [f.name for f in raw_schema("education_assessments").fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        append_once(batch.filter(~breaks_a_rule()).select(*columns), clean_dir, batch_id)
        broken = batch.filter(breaks_a_rule())
        append_once(broken.select("assessment_id", "child_id", "record_created_at",
                                  F.explode(broken_rules(broken)).alias("rule_id")), quarantine_dir, batch_id)

    run_available(stream_source(spark, source, "education_assessments"), process,
                  os.path.join(work_dir, "checkpoint"))
    q_schema = "assessment_id string, child_id string, record_created_at timestamp, rule_id string, _batch long"
    clean = read_log(spark, clean_dir, raw_schema("education_assessments").add(BATCH, "long")).drop(BATCH)
    quarantine = read_log(spark, quarantine_dir, q_schema).drop(BATCH)
    return clean, quarantine
