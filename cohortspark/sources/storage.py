"""Where jobs keep their outputs, and how an output is published whole.

Jobs write under a shared folder the cluster names: ``cohortspark.output.dir``
if set, else the session's checkpoint folder (``spark.checkpoint.dir`` or the
SparkContext's). A machine-local default is never invented.

Publishing never deletes. Each write goes to a fresh version folder
``<table>/v=<run id>``; the version becomes current only when its data is
complete and a ``_COMMITTED`` marker is written after it. Readers take the
newest committed version, so a stopped run leaves the previous version
current and a rerun replaces it.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "cohortspark.output.dir"
COMMIT_MARKER = "_COMMITTED"


class MissingOutputDir(RuntimeError):
    """No shared output folder is configured for the session."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write under, read from the session's settings."""
    for key in (OUTPUT_CONF, "spark.checkpoint.dir"):
        v = spark.conf.get(key, None)
        if v:
            return v
    v = spark.sparkContext.getCheckpointDir()
    if v:
        return v
    raise MissingOutputDir(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the nanosecond, as two runs may share a second, then a random suffix."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{rest:09d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is absent."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create one small text file (markers, metadata) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish(df: DataFrame, table_dir: str, run_id: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of a table and mark it committed; returns the version path."""
    version = os.path.join(table_dir, f"v={run_id}")
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(version)
    write_text(df.sparkSession, os.path.join(version, COMMIT_MARKER), run_id)
    return version


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/" + COMMIT_MARKER)):
            out.append(os.path.join(table_dir, name))
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> str:
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return versions[-1]


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(current_version(spark, table_dir))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later actions, and cut its lineage.

    The rows are written to the shared folder as Parquet, so they survive the loss
    of executors and later steps read only the columns they need. The files are
    removed when the application ends.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "intermediate", new_run_id())
    fs, p = _fs(spark, path)
    df.write.parquet(path)
    fs.deleteOnExit(p)
    return spark.read.schema(df.schema).parquet(path)
