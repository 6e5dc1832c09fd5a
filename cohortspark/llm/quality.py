"""Keep or drop documents by counting rules and a calibrated text classifier.

The classifier is a logistic regression over hashed n-grams of words and of
characters. Hashes of a whole Arrow batch are worked out at once, from one array
of code points, and weights are looked up in a fixed table, so scoring needs no
vocabulary and its memory does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import bounded
from cohortspark.llm.hashing import HashedTexts
from cohortspark.llm.labelled import fit_in_task, labelled_sample, logistic_fit, sigmoid

SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 17
CHARACTER_GRAMS = (1, 4)
WORD_GRAMS = (1, 2)
#: Words in a row that count as repeated when a text holds them twice.
REPEAT = 5


def _grams(hashed: HashedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, bucket numbers in text order and the place where each text's begin.

    No n-gram reaches into the next text.
    """
    for values, starts, sizes in ((hashed.codes, hashed.starts, CHARACTER_GRAMS), (hashed.words, hashed.word_starts, WORD_GRAMS)):
        values = (values if values is hashed.words else values.astype(np.uint64)) + np.uint64(1)
        for size in sizes:
            grams = np.zeros(len(values), np.uint64)
            for i in range(size):
                grams[:len(values) - i] = grams[:len(values) - i] * np.uint64(0x9E3779B97F4A7C15) + values[i:]
            grams = (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 17)
            inside = np.arange(size, len(values) + size) <= np.repeat(starts[1:], np.diff(starts))
            yield grams[inside].astype(np.int64), np.concatenate([[0], np.cumsum(inside)])[starts]


def _frequencies(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, buckets and shares of every n-gram kind, for training."""
    hashed = HashedTexts(texts)
    for kind, (grams, starts) in enumerate(_grams(hashed)):
        counts = np.diff(starts)
        rows = np.repeat(np.arange(len(texts)), counts)
        yield rows, grams + kind * BUCKETS, 1 / np.maximum(counts, 1)[rows]


def learn(texts: list[str], labels: np.ndarray, rounds: int = 80, rate: float = 0.5) -> np.ndarray:
    """Weights of all buckets, then slope and intercept that calibrate their sum.

    Four documents in five fit the weights, with both classes weighing the same;
    the fifth sets slope and intercept, so probabilities hold for texts not seen.
    """
    found: dict[int, list] = {0: [], 1: [], 2: []}
    for at in range(0, len(texts), 500):
        for rows, grams, share in _frequencies(texts[at:at + 500]):
            keys, where = np.unique(rows * (4 * BUCKETS) + grams, return_inverse=True)
            for k, v in enumerate((keys // (4 * BUCKETS) + at, keys % (4 * BUCKETS), np.bincount(where, share))):
                found[k].append(v.astype(np.float32 if k == 2 else np.int32))
    rows, buckets, shares = (np.concatenate(found[k]) for k in range(3))
    train = np.arange(len(texts)) % 5 > 0
    if not 0 < labels[train].sum() < train.sum():
        train[:] = True
    balance = np.where(labels > 0, 0.5 / labels[train].sum(), 0.5 / (1 - labels[train]).sum()) * train
    weights, squares, intercept = np.zeros(4 * BUCKETS), np.full(4 * BUCKETS, 1e-12), 0.0
    for _ in range(rounds):
        margin = np.bincount(rows, shares * weights[buckets], len(texts)) + intercept
        error = (sigmoid(margin) - labels) * balance
        slope = np.bincount(buckets, shares * error[rows], 4 * BUCKETS) + 1e-7 * weights
        squares += slope ** 2
        weights -= rate * slope / np.sqrt(squares)
        intercept -= rate * error.sum()
    margin = np.bincount(rows, shares * weights[buckets], len(texts))
    rest = ~train if 0 < labels[~train].sum() < (~train).sum() else train
    return np.concatenate([weights, logistic_fit(margin[rest, None], labels[rest], ridge=1e-3)])


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")] if "\n" in text else ()
    return len(lines) - len(set(lines))


def _assess(texts: list[str], model: np.ndarray | None) -> list[np.ndarray]:
    hashed = HashedTexts(texts)
    good = np.ones(len(texts))
    if model is not None:
        margin = np.zeros(len(texts))
        for kind, (grams, starts) in enumerate(_grams(hashed)):
            counts = np.diff(starts)
            # Summed text by text, so that rounding does not depend on the texts before.
            margin += np.bincount(np.repeat(np.arange(len(texts)), counts), model[kind * BUCKETS:][grams], len(texts)) / np.maximum(counts, 1)
        good = sigmoid(margin * model[-2] + model[-1])
    return [hashed.n_words(), hashed.per_text(hashed.lengths, hashed.word_starts),
            np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64),
            np.array([_repeated_lines(t) for t in texts], np.int64), hashed.repeated_words(REPEAT), good]


def quality_verdicts(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, least_words: int = 10,
                     most_repeated: int = 20, training_rows: int = 6000) -> DataFrame:
    """Per document its counts, whether it fails the rules, and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than ``least_words`` words, or more than ``most_repeated``
    percent repeated), kept (passes, and good with a probability of at least
    ``threshold``) and good_probability.

    The classifier is fitted on at most ``training_rows`` labelled documents.
    Null texts count as empty and fail. Repeated rows get equal verdicts; an
    empty table gives no rows; other columns are ignored. Without labels of both
    kinds the rules alone decide.
    """
    model = fit_in_task(labelled_sample(docs, labels, "quality", training_rows), learn)
    weights = docs.sparkSession.sparkContext.broadcast(model)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = _assess([t or "" for t in batch.column("text").to_pylist()], weights.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)],
                                             names=["doc_id", *counts, "good_probability"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in counts) + ", good_probability double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return scored.select("doc_id", *counts, failed.alias("base_failed"),
                         (~failed & (F.col("good_probability") >= threshold)).alias("kept"), "good_probability")
