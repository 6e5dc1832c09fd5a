"""The text operators applied to whole tables: (spark, dataset folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import (bpe, compression, mixing, neighbours, packing, pages, quality, resampling, sharding, similarity,
                             surrogates, toxicity)
from cohortspark.llm.common import read


def token_digests(spark: SparkSession, directory: str) -> DataFrame:
    """Encode every document, decode it again, and report length and digests of both."""
    return bpe.token_digests(read(spark, directory, "documents"))


def quality_verdicts(spark: SparkSession, directory: str) -> DataFrame:
    """Counts and the keep-or-drop verdict of every document."""
    return quality.quality_verdicts(read(spark, directory, "documents"), read(spark, directory, "labels"))


def packed_rows(spark: SparkSession, directory: str) -> DataFrame:
    """All documents as training rows of 2048 token ids."""
    return packing.pack_documents(read(spark, directory, "documents"))


def source_mix(spark: SparkSession, directory: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_sources(read(spark, directory, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def byte_shards(spark: SparkSession, directory: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of nearly equal bytes."""
    return sharding.balanced_shards(read(spark, directory, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, directory: str) -> DataFrame:
    """Toxicity score of every document, with the documents whose labels were held out marked."""
    scores = toxicity.toxicity_scores(read(spark, directory, "documents"), read(spark, directory, "labels"))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def surrogate_documents(spark: SparkSession, directory: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return surrogates.replace_personal_data(read(spark, directory, "documents"), surrogates.surrogate_key(spark))


def similar_documents(spark: SparkSession, directory: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity.similar_documents(read(spark, directory, "documents"))


def nearest_vectors(spark: SparkSession, directory: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_vectors(read(spark, directory, "embeddings"))


def main_text(spark: SparkSession, directory: str) -> DataFrame:
    """The article text of every page and its length."""
    return pages.extract_main_text(read(spark, directory, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def resampled_documents(spark: SparkSession, directory: str) -> DataFrame:
    """The tenth of all documents that a draw weighted by likeness to the benchmark takes, in order, and all weights."""
    return resampling.resample(read(spark, directory, "documents"), read(spark, directory, "benchmark"))


def compression_quality(spark: SparkSession, directory: str) -> DataFrame:
    """How likely every document is of good quality, by how well it packs beside good and bad texts."""
    held_out = toxicity.held_out(F.col("doc_id"))
    found = compression.good_probabilities(read(spark, directory, "documents"), read(spark, directory, "labels"), where=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("good").alias("score"),
                        (F.col("good") >= 0.3).cast("int").alias("predicted"))
