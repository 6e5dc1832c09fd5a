"""Loading a delivery: one CSV file a table, stored as typed tables with a report of what can't be read.

A delivery may hold plain tables (``families.csv``), copies with known faults
(``families_corrupted.csv``), or some of each. Its text is stored as received
first; the typed tables and the report are both made from that copy, so that
the CSV files are parsed once and nothing a type can't hold is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import valid_date
from cohortspark.sources.schemas import DATE_COLUMNS, SOURCE_TABLES, raw_schema
from cohortspark.sources.storage import new_run_id, path_exists, publish, read_current
from cohortspark.sources.tables import MissingTableError

DELIVERY_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
REPORT_SCHEMA = ("table_name string, column_name string, file_name string, n_rows bigint, n_filled bigint, "
                 "n_unreadable bigint")


def delivered_file(spark: SparkSession, directory: str, name: str, corrupted: bool | None = None) -> str:
    """Name of a table's file: the corrupted copy, the plain one, or (``None``) the plain one if there is one."""
    plain, copy = f"{name}.csv", f"{name}_corrupted.csv"
    wanted = [plain, copy] if corrupted is None else [copy if corrupted else plain]
    for file_name in wanted:
        if path_exists(spark, os.path.join(directory, file_name)):
            return file_name
    raise MissingTableError(f"delivery has no {' or '.join(wanted)} in {directory}")


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Text as a value of a type, null if it isn't one. Whole numbers may be written with decimals, like 3.0."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        number = text.try_cast("decimal(38,18)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return text.try_cast(dtype)


def is_filled(text: Column, dtype: T.DataType) -> Column:
    """Whether a cell holds anything: not null, not empty, and in a column of numbers not NaN. White space is text."""
    filled = text.isNotNull() & (text != "")
    if isinstance(dtype, (T.LongType, T.DoubleType)):
        filled &= F.lower(text) != "nan"
    return filled


def typed_table(received: DataFrame, name: str) -> DataFrame:
    """A received table under its declared types; dates stay text, as the linkage audit reports bad ones."""
    return received.select(*[F.when(is_filled(F.col(f.name), f.dataType), typed_value(F.col(f.name), f.dataType)).alias(f.name)
                             for f in raw_schema(name)])


def unreadable_report(received: DataFrame, name: str, file_name: str) -> list[tuple]:
    """Per column: records, filled values, and those that aren't of the column's type. One pass over the table."""
    fields = raw_schema(name).fields
    measures = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        text = F.col(f.name)
        filled = is_filled(text, f.dataType)
        value = valid_date(text) if f.name in DATE_COLUMNS else typed_value(text, f.dataType)
        measures += [F.count_if(filled).alias(f"f{i}"), F.count_if(filled & value.isNull()).alias(f"u{i}")]
    r = received.agg(*measures).first()
    return [(name, f.name, file_name, r["n"], r[f"f{i}"], r[f"u{i}"]) for i, f in enumerate(fields)]


def read_delivered(spark: SparkSession, path: str, name: str, line_breaks: bool = True) -> DataFrame:
    """A delivered file as text, with its columns found by their names in the header. Fails if a declared one is absent.

    ``path`` is a file, or a folder of part files that each have the header.
    Values may hold line breaks, so a file is read by one task; without
    ``line_breaks`` Spark splits large files.
    """
    rows = spark.read.options(**DELIVERY_OPTIONS, multiLine=line_breaks).csv(path)
    absent = [c for c in raw_schema(name).names if c not in rows.columns]
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    return rows.select(*raw_schema(name).names)


def load_delivery(spark: SparkSession, directory: str, out_dir: str, corrupted: bool | None = None,
                  line_breaks: bool = True) -> DataFrame:
    """Store all six tables of a delivery below ``out_dir``, and report per column what was filled and unreadable.

    ``received/NAME`` keeps the text, ``tables/NAME`` the typed rows; each load is
    a new version of both. Nothing is stored if a file is missing.
    """
    files = {name: delivered_file(spark, directory, name, corrupted) for name in SOURCE_TABLES}
    run, report = new_run_id(), []
    for name, file_name in files.items():
        store = os.path.join(out_dir, "received", name)
        publish(read_delivered(spark, os.path.join(directory, file_name), name, line_breaks), store, run)
        received = read_current(spark, store)
        publish(typed_table(received, name), os.path.join(out_dir, "tables", name), run)
        report += unreadable_report(received, name, file_name)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def loaded_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The typed tables of the last load, as audits and cohort builds take them."""
    return {name: read_current(spark, os.path.join(out_dir, "tables", name), schema=raw_schema(name)) for name in SOURCE_TABLES}
