"""Evaluation of probability scores against a binary label.

Every metric takes a DataFrame with a 0/1 label and a probability column and
optional group columns, so one pass evaluates many models or subgroups.
Rank-based metrics (AUROC, average precision, curves) share one step: counts
of positives and negatives per distinct score with running sums in descending
score order, computed by :func:`ordered_counts` without a one-task global sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.joins import join_keys
from cohortspark.operators.ordering import exact_quantiles, ordered_counts

Y, P = "y", "p"
LOG_LOSS_EPS = 1e-15


def birthweight_score(birthweight: Column, centre: float = 3000.0, scale: float = 600.0) -> Column:
    """A fixed risk score falling with birthweight: 1 / (1 + exp((w - centre) / scale))."""
    return 1.0 / (1.0 + F.exp((birthweight.cast("double") - centre) / scale))


def scored_rows(labels: DataFrame, children_first: DataFrame, label: str = "adverse_educational_trajectory") -> DataFrame:
    """Children with a label and a birthweight, scored by :func:`birthweight_score`."""
    w = children_first.filter(F.col("birthweight_g").isNotNull()).select("child_id", "birthweight_g")
    return (labels.filter(F.col(label).isNotNull()).join(w, "child_id", "inner")
            .select("child_id", F.col(label).cast("int").alias(Y), birthweight_score(F.col("birthweight_g")).alias(P)))


def _pos(y: str) -> Column:
    return (F.col(y) == 1).cast("long")


def _neg(y: str) -> Column:
    return (F.col(y) == 0).cast("long")


def score_counts(df: DataFrame, y: str = Y, p: str = P, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score (descending): pos, neg, cum_pos, cum_neg, totals and 0-based idx."""
    return ordered_counts(df, p, {"pos": _pos(y), "neg": _neg(y)}, group_cols, descending=True)


def rank_metrics(df: DataFrame, y: str = Y, p: str = P, group_cols: Sequence[str] = ()) -> DataFrame:
    """AUROC (ties count half) and average precision per group; null with one class."""
    c = score_counts(df, y, p, group_cols)
    auc_term = F.col("neg") * (F.col("cum_pos") - F.col("pos") + 0.5 * F.col("pos"))
    ap_term = F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    g = c.groupBy(*group_cols).agg(
        F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"),
        F.first("total_pos").alias("_P"), F.first("total_neg").alias("_N"))
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    return g.select(*group_cols,
                    F.when(both, F.col("_auc") / (F.col("_P") * F.col("_N"))).alias("auroc"),
                    F.when(both, F.col("_ap") / F.col("_P")).alias("average_precision"))


def accuracy_metrics(df: DataFrame, y: str = Y, p: str = P, group_cols: Sequence[str] = ()) -> DataFrame:
    """n, positives, prevalence, Brier score and clipped log loss per group."""
    q = F.least(F.greatest(F.col(p), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    yy = F.col(y).cast("double")
    ll = -(yy * F.log(q) + (1 - yy) * F.log(1 - q))
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).cast("bigint").alias("positives"),
        F.avg(yy).alias("prevalence"), F.avg(F.pow(F.col(p) - yy, 2)).alias("brier"), F.avg(ll).alias("log_loss"))


def binary_metrics(df: DataFrame, y: str = Y, p: str = P, group_cols: Sequence[str] = ()) -> DataFrame:
    """n, prevalence, AUROC, average precision, Brier score and log loss per group."""
    acc = accuracy_metrics(df, y, p, group_cols)
    rank = rank_metrics(df, y, p, group_cols)
    return join_keys(acc, rank, list(group_cols), "left").select(
        *group_cols, "n", "prevalence", "auroc", "average_precision", "brier", "log_loss")


@dataclass(frozen=True)
class CalibrationSpec:
    clip: float = 1e-6
    ridge: float = 5e-7
    max_iter: int = 100
    tol: float = 1e-10


def calibration_fit(df: DataFrame, y: str = Y, p: str = P, spec: CalibrationSpec = CalibrationSpec()) -> DataFrame:
    """Calibration intercept and slope: logistic fit of y on logit(p), slope lightly penalised.

    Newton steps with step halving; each step is one aggregate of five sums,
    so the driver only ever holds 2 x 2 numbers. Null when y has one class.
    """
    spark = df.sparkSession
    schema = T.StructType([T.StructField("calibration_intercept", T.DoubleType()),
                           T.StructField("calibration_slope", T.DoubleType())])
    q = F.least(F.greatest(F.col(p), F.lit(spec.clip)), F.lit(1 - spec.clip))
    rows = df.select(F.col(y).cast("double").alias("_y"), F.log(q / (1 - q)).alias("_z")).cache()
    try:
        classes = rows.agg(F.min("_y"), F.max("_y")).collect()[0]
        if classes[0] is None or classes[0] == classes[1]:
            return spark.createDataFrame([(None, None)], schema)

        def objective_and_steps(a: float, b: float):
            eta = F.lit(a) + F.lit(b) * F.col("_z")
            mu = 1 / (1 + F.exp(-eta))
            ll = F.when(F.col("_y") == 1, F.log1p(F.exp(-eta))).otherwise(F.log1p(F.exp(eta)))
            w = mu * (1 - mu)
            r = rows.agg(F.sum(ll), F.sum(F.col("_y") - mu), F.sum((F.col("_y") - mu) * F.col("_z")),
                         F.sum(w), F.sum(w * F.col("_z")), F.sum(w * F.col("_z") * F.col("_z"))).collect()[0]
            f = r[0] + spec.ridge * b * b
            grad = np.array([-r[1], -r[2] + 2 * spec.ridge * b])
            hess = np.array([[r[3], r[4]], [r[4], r[5] + 2 * spec.ridge]])
            return f, grad, hess

        a, b = 0.0, 1.0
        f, grad, hess = objective_and_steps(a, b)
        for _ in range(spec.max_iter):
            step = np.linalg.solve(hess + 1e-12 * np.eye(2), grad)
            t = 1.0
            while True:
                na, nb = a - t * step[0], b - t * step[1]
                nf, ngrad, nhess = objective_and_steps(na, nb)
                if nf <= f + 1e-12 or t < 1e-8:
                    break
                t /= 2
            done = abs(f - nf) <= spec.tol * (1 + abs(f))
            a, b, f, grad, hess = na, nb, nf, ngrad, nhess
            if done or np.max(np.abs(grad)) < 1e-9:
                break
        return spark.createDataFrame([(float(a), float(b))], schema)
    finally:
        rows.unpersist()


def calibration_bins(df: DataFrame, y: str = Y, p: str = P, n_bins: int = 10, approximate: bool = False,
                     accuracy: int = 100_000) -> DataFrame:
    """Mean score and observed rate in quantile bins of the score.

    Edges are the k / n_bins quantiles (exact with linear interpolation, or a
    bounded-memory sketch when ``approximate``); a score on an edge goes to the
    lower bin; empty bins vanish and the rest are renumbered from 1. The edges
    are n_bins - 1 numbers, so passing them as a literal is bounded.
    """
    probs = [k / n_bins for k in range(1, n_bins)]
    if approximate:
        row = df.agg(F.percentile_approx(p, probs, accuracy).alias("e")).collect()[0]
        edges = list(row["e"] or [])
    else:
        q = exact_quantiles(df, p, probs).collect()
        edges = [r[p] for r in sorted(q, key=lambda r: r["q"]) if r[p] is not None]
    arr = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    raw = 1 + F.size(F.filter(arr, lambda e: e < F.col(p)))
    g = (df.withColumn("_raw", raw).groupBy("_raw")
         .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_predicted"),
              F.avg(F.col(y).cast("double")).alias("observed_rate")))
    # At most n_bins rows remain, so a global window is bounded here.
    return g.select(F.dense_rank().over(Window.orderBy("_raw")).cast("int").alias("bin"),
                    "n", "mean_predicted", "observed_rate")


def threshold_metrics(df: DataFrame, y: str = Y, p: str = P, thresholds: Sequence[float] = (0.20, 0.35)) -> DataFrame:
    """Confusion counts, sensitivity, specificity and predictive values at fixed thresholds (p >= t)."""
    t = df.select(y, p, F.explode(F.array(*[F.lit(float(v)) for v in thresholds])).alias("threshold"))
    pred, pos = F.col(p) >= F.col("threshold"), F.col(y) == 1
    g = t.groupBy("threshold").agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"))

    def ratio(a: str, b: str) -> Column:
        d = F.col(a) + F.col(b)
        return F.when(d > 0, F.col(a) / d)

    return g.select("threshold", "tp", "fp", "tn", "fn", ratio("tp", "fn").alias("sensitivity"),
                    ratio("tn", "fp").alias("specificity"), ratio("tp", "fp").alias("ppv"),
                    ratio("tn", "fn").alias("npv"))


def _second_diff(before: str, at: str, after: str) -> Column:
    return F.col(after) - 2 * F.col(at) + F.col(before)


def roc_points(df: DataFrame, y: str = Y, p: str = P) -> DataFrame:
    """ROC points per distinct score, collinear inner points dropped, after a (+inf, 0, 0) origin.

    Neighbours come from equi-joins on the distinct-score position, not from a
    global window.
    """
    c = score_counts(df, y, p).select("idx", p, F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                                      "total_pos", "total_neg")
    last = c.agg(F.max("idx").alias("_last"))
    prev = c.select((F.col("idx") + 1).alias("idx"), F.col("tp").alias("_tp0"), F.col("fp").alias("_fp0"))
    nxt = c.select((F.col("idx") - 1).alias("idx"), F.col("tp").alias("_tp2"), F.col("fp").alias("_fp2"))
    j = c.join(prev, "idx", "left").join(nxt, "idx", "left").crossJoin(last)
    keep = ((F.col("idx") == 0) | (F.col("idx") == F.col("_last"))
            | (_second_diff("_fp0", "fp", "_fp2") != 0) | (_second_diff("_tp0", "tp", "_tp2") != 0))
    kept = j.filter(keep).select(
        F.col("idx"), F.col(p).alias("threshold"),
        (F.col("fp") / F.col("total_neg")).alias("fpr"), (F.col("tp") / F.col("total_pos")).alias("tpr"))
    origin = df.sparkSession.createDataFrame([(-1, float("inf"), 0.0, 0.0)], "idx long, threshold double, fpr double, tpr double")
    pts = origin.unionByName(kept)
    # Renumber the kept points 0, 1, ...: ranks come from per-point counts of
    # dropped points before them, via the same bounded running-count helper.
    ranked = ordered_counts(pts.select(F.col("idx").alias("_i"), F.lit(1).alias("_one")), "_i",
                            {"_k": F.col("_one")})
    numbered = ranked.select("_i", (F.col("cum__k") - 1).cast("int").alias("point"))
    return (pts.join(numbered, pts["idx"] == numbered["_i"])
            .select("point", "threshold", "fpr", "tpr"))


def precision_recall_points(df: DataFrame, y: str = Y, p: str = P) -> DataFrame:
    """Precision and recall at each distinct score, plus the end point (precision 1, recall 0)."""
    c = score_counts(df, y, p)
    pts = c.select(F.col(p).alias("threshold"),
                   (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                   (F.col("cum_pos") / F.col("total_pos")).alias("recall"))
    end = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(end)


def value_bands(families: DataFrame, col: str = "socioeconomic_quintile") -> DataFrame:
    """low for [0, 2], middle for (2, 4], high for (4, 5]; null otherwise."""
    return families.select("family_id", col, band(F.col(col)).alias("socioeconomic_band"))


def band(q: Column) -> Column:
    return (F.when((q >= 0) & (q <= 2), "low").when((q > 2) & (q <= 4), "middle")
            .when((q > 4) & (q <= 5), "high"))


@dataclass(frozen=True)
class SubgroupSpec:
    min_n: int = 40
    min_positive: int = 8


def subgroup_metrics(df: DataFrame, columns: Sequence[str], y: str = Y, p: str = P,
                     spec: SubgroupSpec = SubgroupSpec(), extra_groups: Sequence[str] = ()) -> DataFrame:
    """Per (variable, value), nulls a group of their own: counts always, metrics only above the limits."""
    long = df.select(*extra_groups, y, p, F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("value")) for c in columns])))
    keys = [*extra_groups, "variable", "value"]
    m = binary_metrics(long, y, p, keys)
    acc = long.groupBy(*keys).agg(F.sum(F.col(y)).cast("bigint").alias("positives"))
    j = join_keys(m, acc, keys)
    ok = ((F.col("n") >= spec.min_n) & (F.col("positives") >= spec.min_positive)
          & (F.col("positives") > 0) & (F.col("positives") < F.col("n")))
    return j.select(*keys, "n", "positives",
                    F.when(ok, F.col("auroc")).alias("auroc"),
                    F.when(ok, F.col("average_precision")).alias("average_precision"),
                    F.when(ok, F.col("brier")).alias("brier"),
                    F.when(ok, F.lit("reported")).otherwise(F.lit("suppressed")).alias("status"))
