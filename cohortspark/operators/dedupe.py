"""Keep one version of each keyed record.

Re-sent records repeat their key with a later ``record_created_at``; rows equal
in key and stamp are identical copies. Keeping the earliest (or latest) version
is a grouped aggregate, not a window: the partial aggregate collapses copies on
the map side, so a key holding a large share of rows never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAMP = "record_created_at"


def _one_version(df: DataFrame, key: str, stamp: str, latest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in (key, stamp)]
    picked = F.struct(F.col(stamp).alias("_stamp"), *[F.col(c) for c in others])
    agg = F.max(picked) if latest else F.min(picked)
    return (df.groupBy(key).agg(agg.alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in others], F.col("_v._stamp").alias(stamp))
            .select(*df.columns))


def first_copy(df: DataFrame, key: str = "child_id", stamp: str = STAMP) -> DataFrame:
    """One row per key: the version with the earliest stamp, all columns unchanged."""
    return _one_version(df, key, stamp, latest=False)


def latest_copy(df: DataFrame, key: str = "child_id", stamp: str = STAMP) -> DataFrame:
    """One row per key: the version with the latest stamp, all columns unchanged."""
    return _one_version(df, key, stamp, latest=True)


def repeated_keys(df: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Distinct key tuples that occur on more than one row, with their row count.

    Computed with a partially aggregated ``groupBy`` so hot keys are combined map-side.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


def rows_with_repeated_key(df: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Every row whose key tuple occurs more than once (all copies).

    The repeat list is joined back to the rows. With ``null_safe`` null key parts
    compare equal, as a grouping does.
    """
    dup = repeated_keys(df, keys).drop("_n")
    if not null_safe:
        return df.join(dup, on=keys, how="left_semi")
    renamed = dup.select(*[F.col(k).alias(f"_dup_{k}") for k in keys])
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"_dup_{k}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "left_semi")
