"""Draw documents that resemble a target corpus, by importance weights of hashed n-grams.

A text is reduced to its words with one space between them, and read once. The
CRC-32 of everything before is kept at each word's begin and end. Checksums are
linear over GF(2): the checksum of any run of words is that of the text up to its
end, xor that of the text up to its begin moved on by the run's length. So n-grams
of any length get the checksum of their own bytes without being read again.

Each n-gram's bucket has a gain, the logarithm of how much likelier it is in the
target. A document's score is its mean gain plus keyed Gumbel noise; the highest
scores are then a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import bounded, stored

#: Bytes after normalisation: digits, letters in lower case and whatever is not ASCII; all else separates words.
NORMALISED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Zero bytes by which one lookup can move a checksum on; longer moves take one lookup for each digit to this base.
STEP = 64


def _times(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Product over GF(2) of a 32 x 32 matrix, given by its columns, with each value."""
    bits = (values[:, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)
    return np.bitwise_xor.reduce(bits * columns, axis=1)


@lru_cache(8)
def _moves(digit: int) -> np.ndarray:
    """For 0 to STEP - 1 times STEP ** digit zero bytes, what each byte of a checksum becomes: (STEP, 4, 256)."""
    unit = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if digit:
        below = _moves(digit - 1)
        one = moved(moved(unit, below[STEP - 1]), below[1])
    else:
        # A zero byte moves the checksum's register on by eight bits; xor takes out the constant part.
        one = np.array([zlib.crc32(b"\0", int(v)) ^ zlib.crc32(b"\0", 0) for v in unit], np.uint32)
    bytes_ = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
    found = [bytes_]
    for _ in range(STEP - 1):
        found.append(_times(one, found[-1]))
    return np.array(found, np.uint32).reshape(STEP, 4, 256)


def moved(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksums after the zero bytes that ``table``, of shape (4, 256), stands for."""
    return (table[0][values & 255] ^ table[1][(values >> 8) & 255] ^ table[2][(values >> 16) & 255] ^ table[3][values >> 24])


def moved_by(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum moved on by its own number of zero bytes."""
    digit = 0
    while len(lengths) and lengths.max():
        table, by = _moves(digit), lengths % STEP
        at = np.flatnonzero(by)
        some, by = values[at], by[at]
        values = values.copy()
        values[at] = (table[by, 0, some & 255] ^ table[by, 1, (some >> 8) & 255]
                      ^ table[by, 2, (some >> 16) & 255] ^ table[by, 3, some >> 24])
        lengths, digit = lengths // STEP, digit + 1
    return values


def ngram_checksums(text: bytes, most: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the CRC-32 of every run of 1 to ``most`` of its words."""
    words = text.translate(NORMALISED).split()
    if not words:
        return 0, np.zeros(0, np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    words[1:] = [b" " + w for w in words[1:]]
    ends = np.fromiter(accumulate(words, lambda before, word: zlib.crc32(word, before), initial=0), np.uint32, len(words) + 1)
    space = np.array([zlib.crc32(b" ", i) for i in range(256)], np.uint32)
    begins = space[ends[:-1] & 255] ^ (ends[:-1] >> 8)
    begins[0] = 0
    found = []
    for n in range(1, min(most, len(words)) + 1):
        lengths = np.convolve(sizes, np.ones(n, np.int64), "valid") + n - 1
        found.append(ends[n:] ^ moved_by(begins[:len(lengths)], lengths))
    return len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, most: int, buckets: int) -> DataFrame:
    """bucket and n: how many n-grams of all texts fall into each bucket. A task sends one row a bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in bounded(batches, "text"):
            for text in batch.column("text").to_pylist():
                if text:
                    total += np.bincount(ngram_checksums(text, most)[1] % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    return (texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, most: int, buckets: int) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, rounded down."""
    def counts(texts: DataFrame) -> list[int]:
        found = {r.bucket: r.n for r in bucket_counts(texts, most, buckets).collect()}  # ``buckets`` rows at most
        return [found.get(b, 0) for b in range(buckets)]

    own, wanted = counts(docs), counts(target)
    s, t = sum(own) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log(float(b + 1) * s / (float(a + 1) * t))) for a, b in zip(own, wanted)], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a digest of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(drawn)))


def _ranked(able: DataFrame, percent: int) -> DataFrame:
    """``able`` with the rank of the ``percent`` highest scores, ties to the smaller doc_id; no task sorts them all.

    Scores are whole thousandths within a range that logarithms bound, so the table
    of how many documents have each score is small whatever the input.
    """
    counts = able.groupBy("score").agg(F.count(F.lit(1)).alias("_n")).withColumn("_block", F.floor(F.col("score") / 256))
    above = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("_block").agg(F.sum("_n").alias("_sum"))
              .select("_block", F.coalesce(F.sum("_sum").over(above), F.lit(0)).alias("_above"),
                      F.sum("_sum").over(Window.partitionBy(F.lit(0))).alias("_all")))
    higher = Window.partitionBy("_block").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = (counts.join(F.broadcast(blocks), "_block")
              .select("score", (F.col("_above") + F.coalesce(F.sum("_n").over(higher), F.lit(0))).alias("_before"),
                      F.floor(F.col("_all") * percent / 100).alias("_drawn")))
    rows = able.join(F.broadcast(places), "score")
    near = rows.where(F.col("_before") < F.col("_drawn"))
    # Rows that repeat a doc_id and a score are numbered within the part they were written in.
    key = ["score", "doc_id", "part"]
    order = [F.asc_nulls_last("doc_id"), F.asc("part")]
    earlier = Window.partitionBy("score").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = (near.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .select(*[F.col(c).alias(f"_{c}") for c in key], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    rank = F.col("_before") + F.col("_earlier") + F.row_number().over(Window.partitionBy(*key).orderBy("weight"))
    drawn = near.join(runs, same).withColumn("rank", rank)
    keep = lambda df, rank: df.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
    return (keep(drawn, F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
            .unionByName(keep(rows.where(F.col("_before") >= F.col("_drawn")), F.lit(None))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, most_words: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document's importance for the target, and the rank of those drawn.

    Features are all runs of 1 to ``most_words`` words. Returns doc_id, n_features,
    weight (the mean gain, rounded down), score (weight plus noise) and rank, from
    1 by falling score, for ``percent`` percent of the documents with at least
    ``least_words`` words; the others' rank is null.

    Null and empty texts have no features and weight 0. Documents without a doc_id
    share one noise and come last among equal scores. Repeated rows are drawn each
    for itself, next to each other; an empty table gives no rows; other columns are
    ignored, and of the target only ``text`` is read.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, most_words, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                words, checksums = ngram_checksums(text or b"", most_words)
                total = int(gains.value[checksums % buckets].sum())
                found.append((words, len(checksums), total // max(len(checksums), 1)))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
                    .withColumn("part", F.spark_partition_id()), "importance")
    short = scored.where(F.col("n_words") < least_words).select(
        "doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    return _ranked(scored.where(F.col("n_words") >= least_words), percent).unionByName(short)
