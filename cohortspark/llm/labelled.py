"""Fit a small model on a bounded, repeatable sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    where: Column | None = None) -> DataFrame:
    """text and label of at most ``rows`` labelled documents, chosen by a hash of doc_id."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if where is not None:
        known = known.where(where)
    chosen = (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most `rows` ids are broadcast.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def short_labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, most_chars: int,
                          where: Column | None = None) -> DataFrame:
    """As ``labelled_sample``, with one text a doc_id and none above ``most_chars``, so its bytes are bounded too."""
    brief = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= most_chars)
    return labelled_sample(brief, labels, label, rows, where).groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label"))


def fit_in_task(sample: DataFrame, fit: Callable[[list[str], np.ndarray], Any]) -> Any:
    """Run ``fit(texts, labels)`` in one task over a bounded sample and bring back what it returns.

    None if the sample lacks one of the two classes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((d, t, y) for b in batches for d, t, y in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "label"))))
        labels = np.array([y for *_, y in rows], np.float64)
        if 0 < labels.sum() < len(labels):
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit([t for _, t, _ in rows], labels))])], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(bytes(found[0]["model"])) if found else None


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a small dense logistic regression by Newton's method; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w
