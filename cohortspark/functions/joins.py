"""Joins on key columns where null keys match each other, as grouping does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              null_safe: bool = True) -> DataFrame:
    """Join on equally named key columns, keeping one copy of each key.

    With ``null_safe`` a null key part matches a null, so groups formed by
    ``groupBy`` (where nulls form their own group) join back to their rows.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    if not null_safe:
        return left.join(right, keys, how)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        fixed = {k: F.coalesce(left[k], r[f"_rk_{k}"]) for k in keys}
        return joined.withColumns(fixed).drop(*[f"_rk_{k}" for k in keys])
    return joined.drop(*[f"_rk_{k}" for k in keys])


def hot_keys(rows: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, and how many (``_n``); at most rows / ``hot_rows`` of them."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_rows)


def join_spreading_hot_keys(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str,
                            hot_rows: int = 100_000) -> DataFrame:
    """Left join of ``rows`` to ``lookup`` (one row a key) that sends no key's rows to a single task.

    A key with more than ``hot_rows`` rows is split into buckets by a hash of
    ``spread_by``, and its lookup row is copied into each. At most
    rows / ``hot_rows`` keys are hot, which bounds the table that is broadcast.
    """
    hot = F.broadcast(hot_keys(rows, key, hot_rows)
                      .select(key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_buckets")))
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    left = (rows.join(hot, key, "left")
            .withColumn("_bucket", F.pmod(F.xxhash64(spread_by), buckets).cast("int")).drop("_buckets"))
    right = (lookup.join(hot, key, "left")
             .withColumn("_bucket", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_buckets"))
    return left.join(right, [key, "_bucket"], "left").drop("_bucket")
