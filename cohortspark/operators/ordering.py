"""Running counts and order statistics without a single-task global sort.

Curves (ROC, precision-recall), rank metrics and exact quantiles all need
cumulative counts in value order. A window ordered over a whole table runs in
one task, so these helpers work in three bounded steps:

1. rows are reduced to one row per (group, distinct value) with summed weights;
2. each group's distinct values are cut into at most ``buckets`` ranges by
   approximate quantile edges, and per-bucket totals (at most ``buckets`` rows
   per group) give each bucket the running total of the buckets before it;
3. a window partitioned by (group, bucket) adds the within-bucket running sum.

Every window therefore sees either one bucket of distinct values or one
group's bucket totals, both bounded independently of the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.joins import join_keys
from cohortspark.sources.storage import materialize

DEFAULT_BUCKETS = 256


def _bucket_of(value: Column, edges: Column, most: int) -> Column:
    """Number of edges strictly below ``value``, found by halving; edges ascend and are at most ``most``."""
    steps = F.array(*[F.lit(2 ** k) for k in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        F.get(edges, below + step - 1) < value, below + step).otherwise(below))


def ordered_counts(df: DataFrame, value: str, weights: Mapping[str, Column],
                   group_cols: Sequence[str] = (), descending: bool = False,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per (group, distinct non-null value) with weights, running sums and position.

    For each weight ``w`` the result has ``w`` (its sum at this value), ``cum_w``
    (sum over this value and all values before it in the chosen order) and the
    group total ``total_w``. ``idx`` is the 0-based position of the value among the
    group's distinct values in that order.
    """
    g = list(group_cols)
    names = list(weights)
    per_value = (df.filter(F.col(value).isNotNull())
                 .groupBy(*g, value).agg(*[F.sum(w).alias(n) for n, w in weights.items()]))
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    edges = per_value.groupBy(*g).agg(
        F.array_distinct(F.percentile_approx(value, probs, 10 * buckets)).alias("_edges"))
    b = _bucket_of(F.col(value), F.col("_edges"), buckets)
    bucket = (F.lit(buckets) - b) if descending else b
    # Stored before it is used twice: edges are approximate, and a task that ran again after a lost
    # executor could cut the ranges elsewhere than the totals assume.
    with_bucket = materialize(join_keys(per_value, edges, g).withColumn("_bucket", bucket).drop("_edges"))
    bucket_totals = with_bucket.groupBy(*g, "_bucket").agg(
        F.count(F.lit(1)).alias("_nvals"), *[F.sum(n).alias(f"_b_{n}") for n in names])
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = bucket_totals.select(
        *g, "_bucket",
        F.coalesce(F.sum("_nvals").over(before), F.lit(0)).alias("_off_idx"),
        *[F.coalesce(F.sum(f"_b_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_b_{n}").over(whole).alias(f"total_{n}") for n in names])
    order = F.col(value).desc() if descending else F.col(value).asc()
    within = Window.partitionBy(*g, "_bucket").orderBy(order)
    running = Window.partitionBy(*g, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = join_keys(with_bucket, offsets, [*g, "_bucket"])
    return out.select(
        *g, value, *names,
        *[(F.col(f"_off_{n}") + F.sum(n).over(running)).alias(f"cum_{n}") for n in names],
        *[F.col(f"total_{n}") for n in names],
        (F.col("_off_idx") + F.row_number().over(within) - 1).alias("idx"))


def exact_quantiles(df: DataFrame, value: str, probs: Iterable[float],
                    group_cols: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    The quantile at ``q`` over ``n`` non-null values sits at 0-based rank
    ``(n - 1) * q``; it is the value of order statistic ``floor`` plus the
    fraction times the gap to order statistic ``ceil`` (the usual "linear"
    definition, so the median of an even count is the mean of the two middle
    values). Returns one row per group and ``q``: group columns, ``q``, ``value``
    (null when the group has no values).
    """
    g = list(group_cols)
    # The running counts (one row per distinct value) feed three branches below;
    # computing them once keeps each branch from repeating the bucketed sort.
    counts = materialize(ordered_counts(df, value, {"n": F.lit(1)}, g, buckets=buckets))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    totals = counts.select(*g, "total_n").distinct()
    wanted = totals.select(*g, "total_n", F.explode(qs).alias("q")).withColumn(
        "_r", (F.col("total_n") - 1) * F.col("q"))
    wanted = wanted.withColumns({"_lo": F.floor("_r"), "_hi": F.ceil("_r")})
    ranks = wanted.select(*[F.col(c).alias(f"_g_{c}") for c in g],
                          F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_j")).distinct()
    # Order statistic j is the value whose running count first exceeds j.
    cond = [F.col(f"_g_{c}").eqNullSafe(F.col(c)) for c in g] + [
        F.col("cum_n") - F.col("n") <= F.col("_j"), F.col("_j") < F.col("cum_n")]
    if not g:
        ranks = F.broadcast(ranks)  # two rows a probability
    stats = ranks.join(counts.select(*g, value, "n", "cum_n"), cond, "inner").select(
        *[F.col(f"_g_{c}").alias(c) for c in g], "_j", F.col(value).alias("_v"))
    lo = stats.select(*g, F.col("_j").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = stats.select(*g, F.col("_j").alias("_hi"), F.col("_v").alias("_vhi"))
    res = join_keys(join_keys(wanted, lo, [*g, "_lo"], "left"), hi, [*g, "_hi"], "left")
    frac = F.col("_r") - F.col("_lo")
    return res.select(*g, "q", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias(value))
