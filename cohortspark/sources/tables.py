"""Reading and writing the source tables.

Tables are read with their declared raw schema, never inferred, so text keeps
its case, padding and junk for the audit. A missing table fails the read and
names the table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.sources.schemas import SOURCE_TABLES, TABLE_SORT_KEYS, raw_schema
from cohortspark.sources.storage import new_run_id, publish, read_current


#: Delimited text that reads back as it was: padding, line breaks, empty text, nulls and microseconds included.
CSV_OPTIONS = {
    "header": "true", "lineSep": "\n", "multiLine": "true", "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType)})


def escaped(df: DataFrame) -> DataFrame:
    """Text for CSV: one backslash more where it begins with one, so that no text looks like the mark of a null."""
    return _text_columns(df, lambda c: F.regexp_replace(c, r"^\\", r"\\\\"))


def unescaped(df: DataFrame) -> DataFrame:
    """Undo :func:`escaped` after reading."""
    return _text_columns(df, lambda c: F.regexp_replace(c, r"^\\\\", r"\\"))


class MissingTableError(FileNotFoundError):
    """A required source table is absent."""


def table_path(directory: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(directory, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(directory, name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, directory: str, name: str, fmt: str = "parquet", declared: bool = True) -> DataFrame:
    """Read one table under its declared schema; fail naming it when absent.

    Without ``declared`` a Parquet table comes with the columns that are really
    stored, as checks of the columns themselves need.
    """
    path = table_path(directory, name, fmt)
    if not _exists(spark, path):
        raise MissingTableError(f"source table '{name}' not found at {path}")
    schema = raw_schema(name)
    if fmt == "parquet":
        return (spark.read.schema(schema) if declared else spark.read).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    raise ValueError(f"unsupported format {fmt}")


@dataclass
class SourceTables:
    """Lazily read handles to the source tables of one dataset directory."""

    spark: SparkSession
    directory: str
    fmt: str = "parquet"
    declared: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.directory, name, self.fmt, self.declared)
        return self._cache[name]

    @property
    def families(self) -> DataFrame:
        return self["families"]

    @property
    def parents(self) -> DataFrame:
        return self["parents"]

    @property
    def children(self) -> DataFrame:
        return self["children_births"]

    @property
    def events(self) -> DataFrame:
        return self["parental_mh_events"]

    @property
    def assessments(self) -> DataFrame:
        return self["education_assessments"]

    @property
    def outcomes(self) -> DataFrame:
        return self["offspring_outcomes"]

    @property
    def authored_files(self) -> DataFrame:
        return self["authored_files"]

    def require_all(self) -> None:
        """Fail, naming the table, when any of the six source tables is missing."""
        for name in SOURCE_TABLES:
            self[name]


def read_source_tables(spark: SparkSession, directory: str, fmt: str = "parquet", declared: bool = True) -> SourceTables:
    """Handles to the six source tables; every table must exist."""
    tables = SourceTables(spark, directory, fmt, declared)
    tables.require_all()
    return tables


def sorted_for_write(df: DataFrame, sort_by: list[str]) -> DataFrame:
    """Rows in key order, nulls last; a global range-partitioned sort, no single-task funnel."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])


def write_sorted(df: DataFrame, directory: str, sort_by: list[str], fmt: str = "parquet") -> DataFrame:
    """Write a table in a stated order as its new current version, and return it as read back.

    ``fmt`` is parquet or csv. The files, in name order, hold the rows in order.
    Earlier versions stay on disk, but readers see the last one.
    """
    if fmt == "csv":
        publish(escaped(sorted_for_write(df, sort_by)), directory, new_run_id(), fmt, **CSV_OPTIONS)
        return unescaped(read_current(df.sparkSession, directory, fmt, schema=df.schema, **CSV_OPTIONS))
    publish(sorted_for_write(df, sort_by), directory, new_run_id(), fmt)
    return read_current(df.sparkSession, directory, fmt, schema=df.schema)


def read_report(tables: SourceTables) -> DataFrame:
    """Per source table: rows read (repeats included) and declared columns."""
    out = None
    for name in SOURCE_TABLES:
        df = tables[name]
        r = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(raw_schema(name).fields)).alias("n_columns"))
        out = r if out is None else out.unionByName(r)
    return out


def write_source_tables(tables: SourceTables, directory: str) -> DataFrame:
    """Write each source table as header CSV in its own key order; report rows written per table.

    Each table goes to its own folder as a new committed version, so a rerun
    into the same folder replaces what readers see without deleting anything.
    The sort is a range-partitioned global sort: part files in name order hold
    the rows in key order, with no single-task funnel.
    """
    spark = tables.spark
    run = new_run_id()
    counts = []
    for name in SOURCE_TABLES:
        df = tables[name]
        sorted_df = sorted_for_write(df, TABLE_SORT_KEYS[name])
        publish(escaped(sorted_df), os.path.join(directory, name), run, "csv", **CSV_OPTIONS)
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def read_written_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read back the current version of a table written by :func:`write_source_tables`."""
    return unescaped(read_current(spark, os.path.join(directory, name), "csv", schema=raw_schema(name), **CSV_OPTIONS))
