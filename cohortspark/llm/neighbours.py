"""Nearest vectors by cosine, with candidates abandoned early inside probed lists.

Vectors are kept in lists around centres. A query probes the lists whose centres
are nearest. All vectors are turned by one random rotation, so that any block of
columns is a fair sample of a distance. After each block, a hypothesis test
compares the distance so far, scaled up, with the best distances already known;
candidates that are surely farther go on to no further block. The few that stay
to the end are measured exactly on the original vectors.

Equal vectors are searched once. Lists and queries are cut into slices, so no
task holds more than a fixed number of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import rows_of, stored

COLUMNS = 16
#: How sure a test is before it abandons a candidate: this many deviations, as a share of the distance.
CAUTION = 2.1
LIST_ROWS, LIST_SLICE, QUERY_SLICE = 1000, 2000, 500


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """``count`` unit vectors in the middle of the sample's densest directions."""
    sample = _unit(sample)
    found = sample[np.random.default_rng(0).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.maximum(length, 1e-12), found)
    return found


def search_list(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and cosines of each query's ``k`` nearest, or a few more that tie for a place."""
    size = queries.shape[1]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]
    q, v = ((_unit(x) @ turn).astype(np.float32) for x in (queries, vectors))
    first = 2 - 2 * q @ v[:64 + k].T
    limit = np.partition(first, k - 1, axis=1)[:, k - 1] + 1e-5 if first.shape[1] >= k else np.full(len(q), np.inf)
    of = at = apart = None
    for begin in range(0, size, COLUMNS):
        end = min(size, begin + COLUMNS)
        a, b = q[:, begin:end], v[:, begin:end]
        if of is None:
            apart = ((a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None, :] - 2 * a @ b.T).ravel()
            of, at = np.divmod(np.arange(len(q) * len(v)), len(v))
        else:
            apart = apart + ((a[of] - b[at]) ** 2).sum(1)
        slack = (1 + CAUTION / np.sqrt(end)) ** 2 if end < size else 1
        stay = apart * (size / end) <= limit[of] * slack
        of, at, apart = of[stay], at[stay], apart[stay]
    lengths = np.linalg.norm(queries, axis=1)[of] * np.linalg.norm(vectors, axis=1)[at]
    cosine = np.einsum("ij,ij->i", queries[of], vectors[at]) / lengths
    order = np.lexsort((-cosine, of))
    of, at, cosine = of[order], at[order], cosine[order]
    starts = np.searchsorted(of, np.arange(len(q)))
    worst = cosine[np.minimum(starts + k - 1, len(of) - 1)]
    keep = (np.arange(len(of)) - starts[of] < k) | (cosine >= worst[of])
    return of[keep], at[keep], cosine[keep]


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, probed: float = 0.8,
                    sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose vec_id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score (cosine), ties to the
    smaller vec_id. Queries probe a share ``probed`` of the lists; the centres are
    fitted on at most ``sample_rows`` vectors, and every vector is in a list.

    Vectors that are null or zero or hold nulls or non-finite numbers take no
    part. Of vectors of unequal length the shorter counts as ending in zeros. With
    fewer than ``k`` candidates all are returned. Equal rows count once; rows that
    share a vec_id but differ count each. An empty table gives no rows; other columns
    are ignored.
    """
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    key = [F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(1), "embedding").alias("key2")]
    rows = vectors.where(e.isNotNull() & sound).select(F.col("vec_id").cast("long"), *key, "embedding")
    vector = ["first", "key"]  # tell a vector by its smallest vec_id, and by its digest where that repeats
    # A query needs no more than the k + 1 first ids of equal vectors.
    place = F.row_number().over(Window.partitionBy("key", "key2").orderBy("vec_id"))
    distinct = stored(rows.dropDuplicates(["vec_id", "key", "key2"]).withColumn("place", place).where(F.col("place") <= k + 1)
                      .groupBy("key", "key2").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"),
                                                  F.min_by("embedding", "vec_id").alias("embedding"))
                      .withColumn("first", F.col("ids")[0]), "distinct-vectors")
    asked = (rows.where(F.col("vec_id") % every == 0).select("vec_id", "key", "key2").distinct()
             .join(distinct.select("key", "key2", "first"), ["key", "key2"]).select(F.col("vec_id").alias("query_id"), *vector))
    asked = stored(asked, "queries")

    sample = distinct.select("embedding").orderBy(F.xxhash64("first"), "first").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = distinct.agg(F.max(F.size("embedding"))).first()[0]
    matrix = lambda column: rows_of(column, width)
    count = max(1, min(distinct.count() // LIST_ROWS, sample.num_rows // 20))
    middle = centres(matrix(sample.column("embedding")), count)
    wide = max(1, int(np.ceil(count * probed)))

    def near(how_many: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists = np.argsort(-(_unit(matrix(batch.column("embedding"))) @ middle.T), axis=1, kind="stable")[:, :how_many]
                    ends = np.arange(len(lists) + 1, dtype=np.int32) * how_many
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(lists.ravel().astype(np.int32)))],
                        names=[*batch.schema.names, "lists"])
        return run

    chosen = distinct.select(*vector, "embedding")
    element = dict(chosen.dtypes)["embedding"]
    schema = f"first bigint, key bigint, embedding {element}, lists array<int>"
    listed = stored(chosen.mapInArrow(near(1), schema).withColumn("list", F.col("lists")[0]).drop("lists"), "vector-lists")
    slices = listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / LIST_SLICE).cast("int").alias("slices"))
    query_slices = max(1, -(-asked.count() // QUERY_SLICE))
    left = (chosen.join(asked.select(*vector).distinct(), vector).select(*vector, "embedding").mapInArrow(near(wide), schema)
            .withColumn("list", F.explode("lists")).drop("lists").join(slices, "list")
            .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .withColumn("part", F.pmod(F.xxhash64("first"), F.lit(query_slices)).cast("int")))
    right = (listed.join(slices, "list").withColumn("slice", F.pmod(F.xxhash64("first"), "slices").cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_slices - 1)))))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({c: pa.array([], pa.float64() if c == "score" else pa.int64()) for c in [*vector, "found", "found_key", "score"]})
        of, at, cosine = search_list(matrix(queries.column("embedding")), matrix(candidates.column("embedding")), k + 1)
        ids = lambda table, rows: [table.column(c).to_numpy()[rows] for c in vector]
        return pa.table([*ids(queries, of), *ids(candidates, at), cosine], names=[*vector, "found", "found_key", "score"])

    keys = ["list", "slice", "part"]
    found = (left.select(*keys, *vector, "embedding").groupBy(*keys).cogroup(right.select(*keys, *vector, "embedding").groupBy(*keys))
             .applyInArrow(search, "first bigint, key bigint, found bigint, found_key bigint, score double"))
    best = Window.partitionBy(*vector).orderBy(F.desc("score"), "found")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(top, vector)
            .join(distinct.select(F.col("first").alias("found"), F.col("key").alias("found_key"), "ids"), ["found", "found_key"])
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
