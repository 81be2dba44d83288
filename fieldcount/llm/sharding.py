"""Contiguous shards of nearly equal size in bytes.

Documents are sorted into ranges of ids once.  Each range reports its total size, running
sums over these few totals tell where each range begins in the whole table, and a running
sum within the range then places every document.  A document goes to the shard in whose
equal part of all bytes its middle lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcount.llm.frames import written

SHARDS = 16


def assign_shards(docs: DataFrame, n_shards: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes of the text and 1 more),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without
    gaps).

    Shards follow the order of ids, and their sizes differ by about one document at most.
    A missing text counts as empty.  Missing ids come first; rows that share an id are
    ordered by checksum and size, and equal rows are interchangeable.  A shard stays empty
    if one document is larger than its part of all bytes.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    slim = docs.select(F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    order = ["id", "text_crc32", "size"]
    ranged = written(slim.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("range").orderBy(*order)
    end = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    shard = F.floor((2 * end - F.col("size")) / (2 * F.col("all_bytes")) * n_shards)
    # One row per range and per shard: both are small at any size of the table.
    placed = ranged.join(F.broadcast(ranges), "range").select(
        *order, F.least(shard, F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in 16 shards of nearly equal size in bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
