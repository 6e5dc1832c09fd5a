"""Hard negatives for training pairs: vectors of another label that score nearly as high as a true match.

Every vector is scored against many anchors. Anchors that lie near each other are
joined to a spanning tree. What a candidate scores at an anchor differs from its
score at the anchor's parent by no more than the length of the edge between them
times the candidate's own length. So the parent's score gives lower and upper
bounds at the child, and only candidates whose bounds overlap the window of wanted
scores are scored again. The others pass their bounds on, widened by each edge.

Anchors and candidates are cut into parts of bounded size, and each pair of parts
is one piece of work. Equal vectors of one label are scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import rows_of, stored

#: Anchors in a tree, anchors in a part, and least and most candidates in a part.
TREE, ANCHORS, LEAST_ROWS, MOST_ROWS = 128, 8192, 4096, 32768
#: Candidates are dealt to about so many parts, as long as those keep within their bounds.
PARTS = 64


def near_parts(anchors: np.ndarray, size: int = TREE) -> Iterator[np.ndarray]:
    """Row numbers of the anchors in parts of at most ``size``, halved along the widest column again and again."""
    left = [np.arange(len(anchors))]
    while left:
        rows = left.pop()
        if len(rows) <= size:
            yield rows
        else:
            rows = rows[np.argsort(anchors[rows, anchors[rows].var(axis=0).argmax()], kind="stable")]
            left += [rows[:len(rows) // 2], rows[len(rows) // 2:]]


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each anchor after its parent, with the edge's length; the first has the parent -1. No tree has shorter edges."""
    distance, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    outside = np.ones(len(anchors), bool)
    for _ in range(len(anchors)):
        rows = np.flatnonzero(outside)
        new = int(rows[np.argmin(distance[rows])])
        yield new, int(parent[new]), float(distance[new])
        outside[new] = False
        apart = np.linalg.norm(anchors - anchors[new], axis=1)
        nearer = outside & (apart < distance)
        distance[nearer], parent[nearer] = apart[nearer], new


def scores_by_tree(anchors: np.ndarray, vectors: np.ndarray,
                   wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its row, the candidates that are wanted by their bounds, and their exact scores.

    ``wanted(anchor, low, high)`` gets bounds of all candidates' scores and says
    which candidates to score.
    """
    lengths = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
    for part in near_parts(anchors):
        middle, slack = np.zeros((len(part), len(vectors))), np.full((len(part), len(vectors)), np.inf)
        for child, parent, edge in spanning_tree(anchors[part]):
            if parent >= 0:
                middle[child] = middle[parent]
                # The last term covers rounding of the edge's length.
                slack[child] = slack[parent] + (edge * (1 + 1e-9)) * lengths
            rows = np.flatnonzero(wanted(part[child], middle[child] - slack[child], middle[child] + slack[child]))
            anchor = anchors[part[child]]
            scores = vectors @ anchor if 2 * len(rows) > len(vectors) else vectors[rows] @ anchor
            scores = scores[rows] if len(scores) > len(rows) else scores
            middle[child, rows], slack[child, rows] = scores, 0
            yield int(part[child]), rows, scores


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        able = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        able = np.arange(len(scores))
    return able[np.lexsort((ids[able], -scores[able]))[:k]]


def same_label(anchors: np.ndarray, labels: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, candidate and score of each anchor's ``k`` highest candidates of its own label."""
    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = own == labels[anchor]
        sure = low[same]
        # So many candidates surely score as much; none below can be among the highest.
        least = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) > k else -np.inf
        return same & (high >= least)

    found = []
    for anchor, rows, scores in scores_by_tree(anchors, vectors, wanted):
        best = _highest(scores, ids[rows], k)
        found.append((np.full(len(best), anchor), rows[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def other_labels(anchors: np.ndarray, labels: np.ndarray, positives: list[np.ndarray], vectors: np.ndarray, own: np.ndarray,
                 ids: np.ndarray, k: int, window: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, positive's score, candidate and score: for each positive the ``k`` highest candidates in its window."""
    bounds = [(np.ceil(window[0] * p / 100), np.floor(window[1] * p / 100)) for p in positives]

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        least, most = bounds[anchor]
        return (own != labels[anchor]) & (high >= least.min()) & (low <= most.max())

    found = []
    for anchor, rows, scores in scores_by_tree(anchors, vectors, wanted):
        for positive, least, most in zip(positives[anchor], *bounds[anchor]):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            best = inside[_highest(scores[inside], ids[rows[inside]], k)]
            found.append((np.full(len(best), anchor), np.full(len(best), positive), rows[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _sound(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def _in_parts(anchors: DataFrame, candidates: DataFrame, rows: int, count: int, search: Callable[[pa.Table, pa.Table], pa.Table],
              schema: str) -> DataFrame:
    """``search`` for each part of the anchors with each part of the candidates."""
    parts = max(1, -(-rows // min(MOST_ROWS, max(LEAST_ROWS, rows // PARTS))))
    slices = max(1, -(-count // ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("key", "key2"), F.lit(n)).cast("int")
    left = anchors.withColumn("slice", dealt(slices)).withColumn("part", every(parts))
    # Anchors come from the same table; new column names keep the two apart.
    right = candidates.toDF(*candidates.columns).withColumn("part", dealt(parts)).withColumn("slice", every(slices))

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        return search(some, others) if some.num_rows and others.num_rows else pa.table(
            {"key": [], "key2": [], "positive_score": [], "ids": [], "score": []}).cast(empty)

    empty = pa.schema([("key", pa.int64()), ("key2", pa.int64()), ("positive_score", pa.int64()),
                       ("ids", pa.list_(pa.int64())), ("score", pa.int64())])
    return left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice")).applyInArrow(run, schema)


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives`` best matches.

    Reads vec_id, embedding and label. Anchors are the rows whose vec_id is
    divisible by ``every``. A score is the inner product of ``floor(scale * x)`` of
    both vectors, exact up to 2 ** 53. Positives are the highest-scoring other
    rows of the anchor's label; negatives the highest of other labels that score at
    least ``window[0]`` and at most ``window[1]`` percent of the positive. Ties go
    to the smaller vec_id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null vec_id or label, or a vector that is null or holds nulls or
    non-finite numbers, take no part. Of vectors of unequal length the shorter
    counts as ending in zeros. Rows that are equal in all three columns count once;
    rows that share a vec_id but differ count each, and none is a match of its own
    vec_id. Anchors without a positive or without a negative in the window have no
    rows; an empty table gives none; other columns are ignored.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _sound(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                    F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(1), "embedding", "label").alias("key2")))
    # No anchor needs more than the first ids of equal vectors, one of which can be its own.
    first = Window.partitionBy("key", "key2").orderBy("vec_id")
    distinct = stored(rows.dropDuplicates(["vec_id", "key", "key2"]).withColumn("place", F.row_number().over(first))
                      .where(F.col("place") <= positives + 1).groupBy("key", "key2")
                      .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"), F.min_by("embedding", "vec_id").alias("embedding"),
                           F.min("label").alias("label")), "labelled-vectors")
    asked = stored(rows.where(F.col("vec_id") % every == 0).select("vec_id", "key", "key2").distinct(), "anchors")
    anchors = distinct.join(asked.select("key", "key2").distinct(), ["key", "key2"]).select("key", "key2", "label", "embedding")
    size, count = distinct.count(), asked.count()
    schema = "key bigint, key2 bigint, positive_score bigint, ids array<bigint>, score bigint"

    def vectors_of(some: pa.Table, others: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        own = rows_of(some.column("embedding"))
        candidates = rows_of(others.column("embedding"), own.shape[1])
        return tuple(np.floor(scale * x) for x in (rows_of(some.column("embedding"), candidates.shape[1]), candidates))

    def found(some: pa.Table, others: pa.Table, at: np.ndarray, positive: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> pa.Table:
        key, key2 = _columns(some, "key", "key2")
        return pa.table({"key": key[at], "key2": key2[at], "positive_score": positive.astype(np.int64),
                         "ids": others.column("ids").take(pa.array(rows)), "score": scores.astype(np.int64)})

    def first_ids(others: pa.Table) -> np.ndarray:
        return pc.list_element(others.column("ids"), 0).to_numpy()

    def match(some: pa.Table, others: pa.Table) -> pa.Table:
        own, candidates = vectors_of(some, others)
        at, rows, scores = same_label(own, *_columns(some, "label"), candidates, *_columns(others, "label"), first_ids(others),
                                      positives + 1)
        return found(some, others, at, scores, rows, scores)

    def oppose(some: pa.Table, others: pa.Table) -> pa.Table:
        own, candidates = vectors_of(some, others)
        wanted = [np.array(x, np.float64) for x in some.column("wanted").to_pylist()]
        at, positive, rows, scores = other_labels(own, *_columns(some, "label"), wanted, candidates, *_columns(others, "label"),
                                                  first_ids(others), negatives, window)
        return found(some, others, at, positive, rows, scores)

    def highest(found: DataFrame, k: int, *key: str) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return (found.withColumn("vec_id", F.explode("ids")).withColumn("place", F.row_number().over(order))
                .where(F.col("place") <= k))

    matches = stored(highest(_in_parts(anchors, distinct, size, count, match, schema), positives + 1, "key", "key2")
                     .groupBy("key", "key2").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("matches")),
                     "matches")
    wanted = anchors.join(matches, ["key", "key2"]).withColumn("wanted", F.array_distinct("matches.score")).drop("matches")
    opposed = (highest(_in_parts(wanted, distinct, size, count, oppose, schema), negatives, "key", "key2", "positive_score")
               .groupBy("key", "key2", F.col("positive_score"))
               .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("negatives"))
               .groupBy("key", "key2").agg(F.map_from_entries(F.collect_list(F.struct("positive_score", "negatives"))).alias("negatives")))
    others = F.slice(F.filter("matches", lambda m: m["vec_id"] != F.col("vec_id")), 1, positives)
    return (asked.join(matches, ["key", "key2"]).join(opposed, ["key", "key2"])
            .select(F.col("vec_id").alias("anchor_id"), F.explode(others).alias("match"), "negatives")
            .select("anchor_id", "match", F.explode(F.col("negatives")[F.col("match.score")]).alias("negative"))
            .select("anchor_id", F.col("match.vec_id").alias("positive_id"), F.col("negative.place").cast("int").alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), F.col("match.score").alias("positive_score"),
                    F.col("negative.score").alias("negative_score")))
