"""Early-life risk models evaluated on held-out families.

Features are those known by age two; the label is the adverse educational
trajectory. Families never cross a split or a fold, so evaluation measures
generalisation to new families. Preprocessing constants (medians, means,
standard deviations, category levels) are fitted with aggregates on training
rows only and baked into a Spark ML pipeline as a ``SQLTransformer``, so the
saved model carries its preprocessing. Only aggregates leave the evaluation;
no per-person score is written.

Family ranks for splits and folds, and donor rows for permutation, come from
seeded hashes ranked with the bounded running-count helper, not from a global
window or ``rand`` (whose stream depends on partitioning).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.joins import join_keys
from cohortspark.operators.metrics import binary_metrics, rank_metrics
from cohortspark.operators.ordering import exact_quantiles, ordered_counts

EXPOSURE_FLAGS = ["maternal_preconception_exposure", "maternal_pregnancy_exposure",
                  "maternal_postnatal_0_2_exposure", "paternal_preconception_exposure",
                  "paternal_pregnancy_window_exposure", "paternal_postnatal_0_2_exposure"]
NUMERIC_FEATURES = EXPOSURE_FLAGS + ["socioeconomic_quintile", "maternal_age_at_first_child",
                                     "paternal_age_at_first_child", "gestational_age_weeks", "birthweight_g",
                                     "birth_order", "protective_context_score", "early_support_contact"]
CATEGORICAL_FEATURES = ["area_context", "region_code", "child_sex_recorded"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "label"
GROUP = "family_id"
FRAME_COLUMNS = ["child_id", GROUP, "adverse_educational_trajectory", *FEATURES]  # what the modelling frame reads

# Name fragments that mark a feature as leaking later outcomes, latent values or
# identifiers; matched ignoring case.
LEAKING_FRAGMENTS = ["age8_", "age10_", "age12_", "age14_", "self_harm", "outcome", "u_family", "u_child",
                     "u_pregnancy", "family_id", "child_id", "mother_id", "father_id"]


class FeatureLeakError(ValueError):
    """A requested feature name could leak the outcome or identify a person."""


class SingleClassError(ValueError):
    """The label has only one class."""


def check_feature_names(names: Sequence[str]) -> None:
    bad = [n for n in names if any(f in n.lower() for f in LEAKING_FRAGMENTS)]
    if bad:
        raise FeatureLeakError(f"features not allowed for early-life prediction: {bad}")


def modelling_frame(cohort: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                    categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Labelled children with features known by age two; fails on leaking names or one class."""
    check_feature_names([*numeric, *categorical])
    cols = []
    for c in numeric:
        cols.append(F.col(c).cast("int").alias(c) if c == "early_support_contact" else F.col(c))
    frame = (cohort.filter(F.col("adverse_educational_trajectory").isNotNull())
             .select("child_id", GROUP, F.col("adverse_educational_trajectory").cast("int").alias(LABEL),
                     *cols, *[F.col(c) for c in categorical]))
    classes = frame.agg(F.min(LABEL), F.max(LABEL)).collect()[0]
    if classes[0] is None or classes[0] == classes[1]:
        raise SingleClassError("label has one class")
    return frame


# ------------------------------------------------------------------ splits


def _hash_text(seed: int, *cols: Column) -> Column:
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols]))


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A 60-bit number from the md5 of seed and keys; stable across engines and partitionings."""
    return F.conv(F.substring(_hash_text(seed, *cols), 1, 15), 16, 10).cast("bigint")


def low_hash(share: float, seed: int, *cols: Column) -> Column:
    """Whether :func:`seeded_hash` lies in the lowest ``share`` (below 1) of its range, compared as hexadecimal text."""
    return _hash_text(seed, *cols) < f"{int(share * 2 ** 60):015x}"


def _ranked(df: DataFrame, key: str, order: Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """0-based rank of each row by a numeric ``order`` within groups, ties broken by key.

    The running count per distinct order value gives where its rows start; the
    rare rows sharing an order value are numbered by a window over that value
    alone. ``order`` should be a hash, so that no value holds many rows.
    """
    g = list(group_cols)
    flat = df.withColumn("_h", order.cast("bigint"))
    counts = ordered_counts(flat, "_h", {"_one": F.lit(1)}, g)
    start = counts.select(*g, "_h", (F.col("cum__one") - F.col("_one")).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*g, "_h").orderBy(key)) - 1
    return (join_keys(flat, start, [*g, "_h"]).withColumn("_rank", F.col("_start") + within)
            .drop("_h", "_start"))


def assign_split(frame: DataFrame, seed: int = 20260715, development_share: float = 0.75) -> DataFrame:
    """Frame rows with ``split``: floor(share x G) families by seeded hash go to development.

    Rows with a null family form no family and are left out.
    """
    fams = frame.filter(F.col(GROUP).isNotNull()).select(GROUP).distinct()
    ranked = _ranked(fams, GROUP, seeded_hash(seed, F.col(GROUP)))
    g = ranked.agg(F.count(F.lit(1)).alias("_g"))
    split = ranked.crossJoin(g).select(
        GROUP, F.when(F.col("_rank") < F.floor(F.col("_g") * development_share), "development")
        .otherwise("test").alias("split"))
    return frame.join(split, GROUP, "inner")


def split_summary(split_frame: DataFrame) -> DataFrame:
    """Families and children per split, and the count of families in both splits."""
    per = split_frame.groupBy("split").agg(F.count_distinct(GROUP).alias("n_families"),
                                           F.count(F.lit(1)).alias("n_children"))
    overlap = (split_frame.groupBy(GROUP).agg(F.count_distinct("split").alias("_k"))
               .agg(F.count_if(F.col("_k") > 1).alias("family_overlap")))
    return per.crossJoin(overlap).select("split", "n_families", "n_children", "family_overlap")


def assign_folds(dev: DataFrame, seed: int = 20260715, n_folds: int = 2) -> DataFrame:
    """Deal whole families to folds in turn, those with most positives first, then the largest, ties by seeded hash.

    Neighbours in that order are alike, so folds differ by no more positives than
    one family has.
    """
    def most(n: Column, bits: int) -> Column:
        return F.lit(2 ** bits - 1) - F.least(n, F.lit(2 ** bits - 1))

    fam = dev.groupBy(GROUP).agg(F.sum(LABEL).cast("bigint").alias("_positives"), F.count(F.lit(1)).alias("_size"))
    order = (most(F.col("_positives"), 15) * 2 ** 15 + most(F.col("_size"), 15)) * 2 ** 32 + seeded_hash(seed + 1, F.col(GROUP))
    folds = _ranked(fam, GROUP, order).select(GROUP, (F.col("_rank") % n_folds + 1).cast("int").alias("fold"))
    return dev.join(folds, GROUP, "inner")


def fold_summary(folded: DataFrame) -> DataFrame:
    return folded.groupBy("fold").agg(F.count_distinct(GROUP).alias("n_families"),
                                      F.count(F.lit(1)).alias("n_children"),
                                      F.sum(LABEL).cast("bigint").alias("n_positive"))


# ------------------------------------------------------------------ preprocessing


def numeric_constants(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature: median of non-null values; mean and population std after median fill."""
    long = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                    F.col(c).cast("double").alias("value")) for c in numeric])))
    med = exact_quantiles(long, "value", [0.5], ["feature"]).select("feature", F.col("value").alias("median"))
    mom = long.groupBy("feature").agg(F.count(F.lit(1)).alias("_n"), F.count("value").alias("_nn"),
                                      F.sum("value").alias("_s"), F.sum(F.col("value") ** 2).alias("_ss"))
    j = mom.join(med, "feature", "left")
    fill = F.coalesce(F.col("median"), F.lit(0.0))
    miss = F.col("_n") - F.col("_nn")
    mean = (F.coalesce(F.col("_s"), F.lit(0.0)) + miss * fill) / F.col("_n")
    ex2 = (F.coalesce(F.col("_ss"), F.lit(0.0)) + miss * fill * fill) / F.col("_n")
    out = j.select("feature", "median", mean.alias("mean"),
                   F.sqrt(F.greatest(ex2 - mean * mean, F.lit(0.0))).alias("std"))
    order = F.array_position(F.array(*[F.lit(c) for c in numeric]), F.col("feature"))
    return out.orderBy(order)


def categorical_levels(train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical feature and level (after filling nulls with the most frequent value): rows and fill flag."""
    long = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                                           for c in categorical])))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    fill = (counts.filter(F.col("value").isNotNull()).groupBy("feature")
            .agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v"))).getField("v").alias("_fill")))
    nulls = counts.filter(F.col("value").isNull()).select("feature", F.col("_n").alias("_nulls"))
    j = counts.filter(F.col("value").isNotNull()).join(fill, "feature", "left").join(nulls, "feature", "left")
    is_fill = F.col("value") == F.col("_fill")
    return j.select("feature", F.col("value").alias("level"),
                    (F.col("_n") + F.when(is_fill, F.coalesce(F.col("_nulls"), F.lit(0))).otherwise(0))
                    .cast("bigint").alias("n_rows"), is_fill.alias("is_fill"))


@dataclass(frozen=True)
class Preprocessing:
    """Fitted constants: (feature, median, mean, std) and (feature, level, is_fill)."""

    numeric: list[tuple[str, float | None, float, float]]
    categorical: list[tuple[str, str, bool]]

    @classmethod
    def fit(cls, train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
            categorical: Sequence[str] = CATEGORICAL_FEATURES) -> "Preprocessing":
        num = {r["feature"]: (r["median"], r["mean"], r["std"]) for r in numeric_constants(train, numeric).collect()}
        cat = categorical_levels(train, categorical).collect()
        levels = sorted(((r["feature"], r["level"], bool(r["is_fill"])) for r in cat),
                        key=lambda t: (list(categorical).index(t[0]), t[1]))
        return cls([(c, *num[c]) for c in numeric], levels)

    def terms(self) -> list[str]:
        return [n for n, *_ in self.numeric] + [f"{f}={lv}" for f, lv, _ in self.categorical]

    def statement(self, scale: bool = True) -> str:
        """SQL for the ``SQLTransformer`` stage: fill, optionally standardise, one-hot encode."""
        def lit(v) -> str:
            return "NULL" if v is None else repr(float(v))

        def text(v: str) -> str:
            return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

        parts = []
        for i, (c, med, mean, std) in enumerate(self.numeric):
            x = f"coalesce(CAST(`{c}` AS DOUBLE), {lit(med if med is not None else 0.0)})"
            if scale:
                x = f"({x} - {lit(mean)}) / {lit(std if std and std > 0 else 1.0)}"
            parts.append(f"{x} AS `_f{i}`")
        fills = {f: lv for f, lv, is_fill in self.categorical if is_fill}
        for j, (f, lv, _) in enumerate(self.categorical):
            v = f"coalesce(CAST(`{f}` AS STRING), {text(fills.get(f, ''))})" if f in fills else f"CAST(`{f}` AS STRING)"
            parts.append(f"CASE WHEN {v} = {text(lv)} THEN 1.0 ELSE 0.0 END AS `_c{j}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def columns(self) -> list[str]:
        return [f"_f{i}" for i in range(len(self.numeric))] + [f"_c{j}" for j in range(len(self.categorical))]

    def stages(self, scale: bool = True) -> list:
        return [SQLTransformer(statement=self.statement(scale)),
                VectorAssembler(inputCols=self.columns(), outputCol="features")]


# ------------------------------------------------------------------ models


def balanced_weights(train: DataFrame) -> DataFrame:
    """Row weight n / (2 x rows of its class)."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_nc"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    return (train.join(F.broadcast(counts), LABEL).crossJoin(total)
            .withColumn("weight", F.col("_n") / (2.0 * F.col("_nc"))).drop("_nc", "_n"))


def fit_logistic(train: DataFrame, c: float = 0.5, prep: Preprocessing | None = None,
                 max_iter: int = 1500, tol: float = 1e-10) -> PipelineModel:
    """L2 logistic regression with balanced class weights on standardised, one-hot features.

    Minimises 1/2 |w|^2 + C sum(weight x log loss): with weights summing to n,
    that is Spark's weighted mean loss plus regParam / 2 |w|^2 with
    regParam = 1 / (C n), standardisation off and the intercept unpenalised.
    """
    prep = prep or Preprocessing.fit(train)
    weighted = balanced_weights(train)
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    return Pipeline(stages=[*prep.stages(scale=True), lr]).fit(weighted)


def logistic_terms(model: PipelineModel, prep: Preprocessing) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + list(zip(prep.terms(), map(float, lr.coefficients.toArray())))


def fit_boosted(train: DataFrame, depth: int = 4, prep: Preprocessing | None = None, rounds: int = 70,
                rate: float = 0.08, seed: int = 20260715, validation_share: float = 0.1) -> PipelineModel:
    """Gradient-boosted trees on unscaled, imputed features, cut at the round with the least held-out loss.

    All rounds are fitted without a tenth of the families, whose log loss after
    each round then chooses the number of trees. The model that is returned has so
    many trees and is fitted on all rows.
    """
    prep = prep or Preprocessing.fit(train)
    ready = Pipeline(stages=prep.stages(scale=False)).fit(train)
    held = F.coalesce(seeded_hash(seed + 7, F.col(GROUP)) % 1000 < int(validation_share * 1000), F.lit(False))
    kept, unseen = ready.transform(train.filter(~held)), ready.transform(train.filter(held))
    best = rounds
    gbt = GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=rounds, stepSize=rate, maxDepth=depth,
                        seed=seed)
    if not unseen.isEmpty():
        losses = gbt.fit(kept).evaluateEachIteration(unseen)
        best = losses.index(min(losses)) + 1
    model = gbt.fit(ready.transform(train), {gbt.maxIter: best})
    return PipelineModel(stages=[*ready.stages, model])


def score(model: PipelineModel, df: DataFrame, name: str = "p") -> DataFrame:
    """Rows of ``df`` with the positive-class probability; preprocessing columns dropped."""
    out = model.transform(df)
    return out.select(*df.columns, vector_to_array("probability")[1].alias(name))


@dataclass(frozen=True)
class GridSpec:
    """Candidate settings. Fold fits use the solver settings of the final fit."""

    penalties: tuple[float, ...] = (0.5, 1.0)
    depths: tuple[int, ...] = (4, 5)


def grid_search(folded: DataFrame, spec: GridSpec = GridSpec(), parallelism: int = 8) -> list[tuple[str, str, float, float]]:
    """(model, parameter, value, mean fold AUROC) for every candidate setting.

    Preprocessing is fitted inside each fold, once per fold and shared by all
    settings, so no fold sees its held-out rows' constants. The fits are
    independent and each is a chain of small Spark jobs, so up to ``parallelism``
    of them run side by side.
    """
    from cohortspark.sources.storage import materialize
    rows = materialize(folded)
    folds = sorted(r[0] for r in rows.select("fold").distinct().collect())
    candidates = ([("logistic", "C", float(c)) for c in spec.penalties]
                  + [("boosted", "max_depth", float(d)) for d in spec.depths])

    def side_by_side(step, items: list) -> list:
        with ThreadPool(max(1, min(parallelism, len(items)))) as pool:
            return pool.map(inheritable_thread_target(folded.sparkSession)(step), items)

    def fit_constants(fold: int) -> Preprocessing:
        return Preprocessing.fit(rows.filter(F.col("fold") != fold))

    def held_out_auroc(job: tuple) -> float | None:
        (model, _, value), fold = job
        train = rows.filter(F.col("fold") != fold)
        fitted = (fit_logistic(train, value, preps[fold]) if model == "logistic"
                  else fit_boosted(train, int(value), preps[fold]))
        held = score(fitted, rows.filter(F.col("fold") == fold))
        return rank_metrics(held, LABEL, "p").collect()[0]["auroc"]

    preps = dict(zip(folds, side_by_side(fit_constants, folds)))
    jobs = [(c, f) for c in candidates for f in folds]
    found = dict(zip(jobs, side_by_side(held_out_auroc, jobs)))
    out = []
    for c in candidates:
        valid = [found[c, f] for f in folds if found[c, f] is not None]
        out.append((*c, sum(valid) / len(valid) if valid else float("nan")))
    return out


def best_settings(results: list[tuple[str, str, float, float]]) -> dict[str, float]:
    best: dict[str, tuple[float, float]] = {}
    for model, _, value, auc in results:
        if model not in best or (auc == auc and auc > best[model][1]):
            best[model] = (value, auc)
    return {m: v for m, (v, _) in best.items()}


# ------------------------------------------------------------------ permutation importance


def permutation_importance(model: PipelineModel, test: DataFrame, model_name: str,
                           features: Sequence[str] = FEATURES, repeats: int = 3, seed: int = 20260715) -> DataFrame:
    """Drop in AUROC when one raw feature is shuffled across rows; mean and population std over repeats.

    In each repeat every row is paired with a donor: the row whose rank by key
    equals this row's rank by a seeded hash. Ranks come from the bounded
    running-count helper and donors from an equi-join on rank, so the shuffle is
    a permutation computed without collecting rows. The features take their
    donor's value one at a time; all copies are scored in one transform and
    evaluated in one grouped pass.
    """
    from cohortspark.sources.storage import materialize
    base = rank_metrics(materialize(score(model, test).select(LABEL, "p")), LABEL, "p").collect()[0]["auroc"]
    keyed = materialize(_ranked(test.select("child_id", LABEL, *FEATURES), "child_id",
                                seeded_hash(seed, F.lit("row"), F.col("child_id"))))
    copies = keyed.drop("_rank").withColumn("repeat", F.explode(F.array(*[F.lit(r) for r in range(repeats)])))
    shuffled = _ranked(copies, "child_id", seeded_hash(seed, F.col("repeat"), F.col("child_id")), ["repeat"])
    donors = keyed.select("_rank", F.struct(*features).alias("_donor"))
    pairs = shuffled.join(donors, "_rank").withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features])))
    permuted = pairs.select("feature", "repeat", LABEL, *[
        F.when(F.col("feature") == f, F.col(f"_donor.{f}")).otherwise(F.col(f)).alias(f) if f in features else F.col(f)
        for f in FEATURES])
    scored = materialize(score(model, permuted).select("feature", "repeat", LABEL, "p"))
    per = rank_metrics(scored, LABEL, "p", ["feature", "repeat"])
    return (per.withColumn("_drop", F.lit(base) - F.col("auroc")).groupBy("feature")
            .agg(F.avg("_drop").alias("importance_mean"), F.stddev_pop("_drop").alias("importance_std"))
            .select(F.lit(model_name).alias("model"), "feature", "importance_mean", "importance_std"))


def importance_summary(importance: DataFrame) -> DataFrame:
    """Mean importance per feature across models, largest first."""
    return (importance.groupBy("feature").agg(F.avg("importance_mean").alias("mean_importance"))
            .orderBy(F.col("mean_importance").desc(), "feature"))


def evaluate(scored: DataFrame, model_name: str) -> DataFrame:
    """Aggregate discrimination and accuracy of one model's held-out scores."""
    return binary_metrics(scored, LABEL, "p").select(F.lit(model_name).alias("model"), "*")


TERM_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
