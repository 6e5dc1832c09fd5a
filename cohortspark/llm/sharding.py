"""Contiguous shards of nearly equal byte size, from global prefix sums.

Rows are laid out in key order over range partitions. Each partition's total is
summed alone; the running sum of those few totals tells every partition where
it starts, so the global prefix sum needs no single ordered pass. Cutting it at
equal byte targets gives contiguous shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import stored


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every document to one of ``shards`` contiguous ranges of ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (from 0) and slot (place in the shard, from 0 without gaps). A document
    belongs to the shard that holds the middle of its bytes, so a shard's size
    is off the target by at most half a document at either end.

    A null text counts as empty. Null doc_ids come first. Rows with equal
    doc_ids are ordered by checksum and size, so equal rows are
    interchangeable. An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    # Stored once: the partition numbers must stay as they are for both the totals and the rows.
    placed = stored(sized.repartitionByRange("doc_id", "text_crc32")
                    .withColumn("part", F.spark_partition_id()), "shard-rows")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = (placed.groupBy("part").agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("part_rows"))
             .select("part",
                     F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("size_before"),
                     F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
                     F.sum("part_size").over(everything).alias("total")))

    inside = Window.partitionBy("part").orderBy(F.col("doc_id").asc_nulls_first(), "text_crc32", "size")
    start = F.col("size_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    numbered = (stored(placed.join(parts, "part")
                       .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
                       .withColumn("start", start)
                       .withColumn("shard", F.expr(f"cast(((2 * start + size) * {shards}) div (2 * total) as int)"))
                       .select("doc_id", "size", "text_crc32", "shard", "row"), "shard-numbers"))
    firsts = numbered.groupBy("shard").agg(F.min("row").alias("first_row"))
    # One row a shard, so the broadcast side has at most `shards` rows.
    return (numbered.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))
