"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key whose rate is its quality weight
(Efraimidis-Spirakis): taking the smallest keys first is a weighted sample of
any size. A source whose target exceeds its size is first taken whole as many
times as fit; the rest of its target is filled in key order.

Keys are cut into equal ranges within each source. Sums over ranges give every
range its starting point, so a source that holds a third of all words is
sorted and summed in many small pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import DOCUMENT_COLUMNS, stored, words_in


def text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of mark-up and filler symbols a word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]+")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(words_in(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source. ``sizes`` has source, source_size and source_rows.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` of all words. No target exceeds ``max_repeats`` times its source;
    what is cut off goes to the others by weight. With sources in order of the
    level at which each is full, the common level is the largest of the levels
    that remain after filling every shorter prefix.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.element_at(turns, (F.row_number().over(order) - 1) % len(weights) + 1))
    cap = F.col("source_size") * float(max_repeats)
    full = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(cap).over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (weighted.withColumn("level", (F.sum("source_size").over(everything) * float(share) - filled) / open_weight)
            .withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "source_rows", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_repeats: float = 2, seed: int = 17, rows_per_range: int = 5000,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (of the source),
    copies and the columns ``carried``. A source's taken words differ from its
    target by at most half of one document. Keys depend on ``seed`` and doc_id
    alone, or on the text where doc_id is null, so reruns agree.

    Null texts have size 0; a null source is a source of its own. Rows that
    repeat a doc_id are sampled one by one. A source without words has target
    0 and is not taken. An empty table gives no rows; other columns are ignored.
    """
    # Nulls do not change a hash.
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))
    uniform = (F.xxhash64("doc_id", unnamed, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    keyed = stored(docs.select("doc_id", "source", words_in(F.col("text")).alias("size"),
                               (-F.log(uniform) / text_quality(F.col("text"))).alias("key"), *carried), "mix-keys")
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")

    ranges = F.ceil(F.col("source_rows") / rows_per_range)
    rows = keyed.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .select(F.col("source").alias("s"), F.col("range").alias("r"),
                      F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")))

    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    end = F.col("range_start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    # Where whole epochs reach the target, nothing more is taken, not even empty documents.
    more = (left > 0) & (F.col("end") - F.col("size") / 2 <= left)
    return (rows.join(stored(starts, "mix-ranges"), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("end", end)
            .select("doc_id", "source", "size", "source_size", "target",
                    (epochs + F.when(more, 1).otherwise(0)).cast("int").alias("copies"), *carried))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as :func:`mix_sources` takes it, with the documents' columns."""
    carried = tuple(c for c in DOCUMENT_COLUMNS if c not in ("doc_id", "source"))
    return (mix_sources(docs, carried=carried, **options).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*DOCUMENT_COLUMNS))
