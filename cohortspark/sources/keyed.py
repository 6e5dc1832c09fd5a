"""Tables of keyed records that arriving batches bring up to date.

Rows lie in buckets by a hash of their key. A batch reads and rewrites the
buckets that hold its keys and leaves the others as they are, so reading always
costs one snapshot. A small state file names the current folder of each bucket;
it is written last, so a stopped batch changes nothing, and its name holds the
batch's number, so a batch that is delivered again is skipped.

Choose ``buckets`` so that one bucket is about one task's work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.sources.storage import list_names, new_run_id, read_text, write_text

BUCKET = "_bucket"


class KeyedTable:
    """Current rows under one folder, keyed by ``key``; several rows can share a key."""

    def __init__(self, spark: SparkSession, directory: str, key: str, schema: T.StructType | str, buckets: int = 32):
        self.spark, self.directory, self.key, self.buckets = spark, directory, key, buckets
        self.schema = spark.createDataFrame([], schema).schema

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _state(self) -> tuple[int, dict[str, str]]:
        """Number of the last batch, -1 before the first, and the folder of each bucket that has rows."""
        states = os.path.join(self.directory, "states")
        for name in sorted(list_names(self.spark, states), reverse=True):
            try:
                return int(name.split(".")[0]), json.loads(read_text(self.spark, os.path.join(states, name)))
            except ValueError:  # the run was stopped while it wrote this file
                continue
        return -1, {}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All current rows, or those of some buckets."""
        folders = self._state()[1]
        chosen = folders if buckets is None else [str(b) for b in buckets if str(b) in folders]
        paths = [os.path.join(self.directory, "rows", folders[b], f"{BUCKET}={b}") for b in chosen]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def update(self, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame], batch: int) -> bool:
        """Replace the rows of all buckets that hold a key of ``changes`` by ``merged(rows, changes)``.

        ``changes`` is read twice and must stay the same. Returns False, and does
        nothing, if this or a later batch is already in the table.
        """
        last, folders = self._state()
        if batch <= last:
            return False
        touched = sorted(r[0] for r in changes.select(self._bucket()).distinct().collect())  # ``buckets`` rows at most
        if touched:
            run = new_run_id()
            rows = merged(self.read(touched), changes).select(*self.schema.names).withColumn(BUCKET, self._bucket())
            rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(os.path.join(self.directory, "rows", run))
            written = {n.split("=")[1] for n in list_names(self.spark, os.path.join(self.directory, "rows", run)) if n.startswith(BUCKET)}
            folders = {b: f for b, f in folders.items() if int(b) not in touched} | {b: run for b in written}
        write_text(self.spark, os.path.join(self.directory, "states", f"{batch:012d}.{new_run_id()}.json"), json.dumps(folders))
        return True
