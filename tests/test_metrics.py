"""Score metrics against hand-checked fixtures and brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import metrics as M
from cohortspark.operators.ordering import _bucket_of

Y8 = [0, 0, 1, 1, 0, 1, 0, 1]
P8 = [0.1, 0.4, 0.4, 0.8, 0.8, 0.6, 0.2, 0.3]


def frame(spark, ys, ps, group=None):
    rows = [(int(y), float(p), group) for y, p in zip(ys, ps)]
    return spark.createDataFrame(rows, "y int, p double, g string")


def brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def brute_ap(ys, ps):
    total = sum(ys)
    ap, prev_recall = 0.0, 0.0
    for t in sorted(set(ps), reverse=True):
        sel = [y for y, p in zip(ys, ps) if p >= t]
        tp = sum(sel)
        recall = tp / total
        ap += (recall - prev_recall) * tp / len(sel)
        prev_recall = recall
    return ap


def test_binary_metrics_fixture(spark):
    r = M.binary_metrics(frame(spark, Y8, P8)).collect()[0]
    assert r["n"] == 8
    assert r["auroc"] == pytest.approx(0.6875)
    assert r["average_precision"] == pytest.approx(0.608333, abs=1e-6)
    assert r["brier"] == pytest.approx(0.2375)
    assert r["log_loss"] == pytest.approx(0.662875, abs=1e-6)


def test_binary_metrics_match_brute_force_on_ties(spark):
    rng = np.random.default_rng(7)
    ys = rng.integers(0, 2, 300).tolist()
    ps = (rng.integers(0, 40, 300) / 40).tolist()
    r = M.binary_metrics(frame(spark, ys, ps)).collect()[0]
    assert r["auroc"] == pytest.approx(brute_auc(ys, ps))
    assert r["average_precision"] == pytest.approx(brute_ap(ys, ps))


def test_one_class_gives_null_rank_metrics(spark):
    r = M.binary_metrics(frame(spark, [0, 0, 0], [0.1, 0.2, 0.3])).collect()[0]
    assert r["auroc"] is None and r["average_precision"] is None
    assert r["n"] == 3


def test_calibration_fit_fixture(spark):
    r = M.calibration_fit(frame(spark, Y8, P8)).collect()[0]
    assert r["calibration_intercept"] == pytest.approx(0.156271, abs=1e-4)
    assert r["calibration_slope"] == pytest.approx(0.601989, abs=1e-4)


def test_calibration_bins_fixture_edges(spark):
    ps = [0.1, 0.3, 0.8, 0.7, 0.2, 0.6]
    rows = M.calibration_bins(frame(spark, [0, 1, 1, 0, 0, 1], ps), n_bins=3).orderBy("bin").collect()
    edges = np.quantile(ps, [1 / 3, 2 / 3])
    assert edges == pytest.approx([0.266667, 0.633333], abs=1e-6)
    assert [r["n"] for r in rows] == [2, 2, 2]
    assert rows[0]["mean_predicted"] == pytest.approx(0.15)


def test_calibration_bins_drop_empty_and_renumber(spark):
    ps = [0.5] * 9 + [0.9]
    rows = M.calibration_bins(frame(spark, [1] * 5 + [0] * 5, ps), n_bins=4).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == [1, 2]
    assert [r["n"] for r in rows] == [9, 1]


def test_threshold_metrics(spark):
    rows = {r["threshold"]: r for r in M.threshold_metrics(frame(spark, Y8, P8), thresholds=(0.35, 0.9)).collect()}
    r = rows[0.35]
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (3, 2, 2, 1)
    assert r["sensitivity"] == pytest.approx(0.75)
    none = rows[0.9]
    assert none["ppv"] is None and none["tp"] == 0


def test_roc_points_drop_collinear(spark):
    rows = M.roc_points(frame(spark, Y8, P8)).orderBy("point").collect()
    assert rows[0]["threshold"] == math.inf and rows[0]["fpr"] == 0 and rows[0]["tpr"] == 0
    assert [r["point"] for r in rows] == list(range(len(rows)))
    pts = [(r["fpr"], r["tpr"]) for r in rows]
    assert pts[-1] == (1.0, 1.0)
    # (p=0.8: fp 1, tp 1), (0.6: 1, 2), (0.4: 2, 3), (0.3: 2, 4), (0.2: 3, 4), (0.1: 4, 4)
    assert pts[1:] == [(0.25, 0.25), (0.25, 0.5), (0.5, 0.75), (0.5, 1.0), (1.0, 1.0)]


def test_precision_recall_points(spark):
    rows = M.precision_recall_points(frame(spark, Y8, P8)).collect()
    by_t = {r["threshold"]: r for r in rows}
    assert by_t[None]["precision"] == 1.0 and by_t[None]["recall"] == 0.0
    assert by_t[0.8]["precision"] == pytest.approx(0.5)
    assert len(rows) == len(set(P8)) + 1


def test_subgroup_fixture_with_small_limits(spark):
    rows = [(y, p, "A") for y, p in zip([0, 1, 0, 1, 0, 1], [0.1, 0.2, 0.3, 0.4, 0.5, 0.6])]
    rows += [(0, 0.3, "B"), (0, 0.4, "B")]
    rows += [(1, 0.5, None)]
    df = spark.createDataFrame(rows, "y int, p double, g string")
    out = {r["value"]: r for r in M.subgroup_metrics(df, ["g"], spec=M.SubgroupSpec(5, 2)).collect()}
    a = out["A"]
    assert a["status"] == "reported"
    assert a["auroc"] == pytest.approx(0.666667, abs=1e-6)
    assert a["average_precision"] == pytest.approx(0.755556, abs=1e-6)
    assert a["brier"] == pytest.approx(0.251667, abs=1e-6)
    assert out["B"]["status"] == "suppressed" and out["B"]["auroc"] is None
    assert out[None]["n"] == 1


def test_value_bands(spark):
    fam = spark.createDataFrame([("F1", 0), ("F2", 2), ("F3", 3), ("F4", 5), ("F5", 6), ("F6", None), ("F7", -1)],
                                "family_id string, socioeconomic_quintile bigint")
    got = {r["family_id"]: r["socioeconomic_band"] for r in M.value_bands(fam).collect()}
    assert got == {"F1": "low", "F2": "low", "F3": "middle", "F4": "high", "F5": None, "F6": None, "F7": None}


def test_buckets_are_found_by_halving(spark):
    for edges in ([], [0.5], [k / 7 for k in range(1, 7)], [k / 256 for k in range(1, 256)]):
        listed = F.array(*map(F.lit, edges)).cast("array<double>")
        rows = spark.range(0, 300).select((F.col("id") / 256 - 0.01).alias("v")).union(spark.createDataFrame([(e,) for e in edges], "v double"))
        bucket = _bucket_of(F.col("v"), listed, 256)
        assert all(r.b == sum(e < r.v for e in edges) for r in rows.select("v", bucket.alias("b")).collect())
    # The work a row takes grows with the digits of the number of edges, not with the number.
    assert str(_bucket_of(F.col("v"), F.col("e"), 256)).count("filter") == 0
