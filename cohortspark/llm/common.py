"""Helpers shared by the text operators: reading, storing between steps, bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.sources.storage import new_run_id, shared_dir

#: A word: a run of characters other than the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: The columns of the documents table, in order.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """One table of a dataset folder."""
    return spark.read.parquet(f"{directory}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's true size when it chooses how to join it.
    """
    path = os.path.join(shared_dir(df.sparkSession), f"{name}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_in(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bounded(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of ``column``, or one row.

    Keeps a task's memory flat when a few texts are far longer than the rest.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def rows_of(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A column of vectors as the rows of a matrix at least ``width`` wide; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    found[np.arange(found.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found


class Remembered(dict):
    """Answers of ``make``, each worked out once."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value
