"""Shards of near-equal size for groups of documents that must stay together.

Longest-processing-time scheduling: groups, largest first, go to the least
loaded shard through a heap. The schedule runs on the Spark driver, so the number
of items it sees is bounded: a group of at least ``1 / items`` of all bytes is
an item of its own (there are at most ``items`` of those), and the smaller
groups are first gathered by hash into ``items`` bundles. Each bundle holds
about ``1 / items`` of the bytes, which is also how far shards can differ when
no single group is larger than a shard.

Defined results: a null text counts as an empty one; equal texts always share
a shard; rows with the same id are kept and numbered apart; an empty table
gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import documents, stored

#: Bytes that each document needs besides its text (its length and its end).
ROW_BYTES = 8
#: Rows that one task numbers at most, on average.
NUMBERED_TOGETHER = 100_000


def schedule(loads: list[tuple], n_shards: int) -> list[tuple]:
    """Items ``(*key, size)`` as ``(*key, shard)``: largest first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = []
    for *key, size in sorted(loads, key=lambda item: (-item[-1], item[:-1])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((*key, shard))
    return placed


def shard_by_size(docs: DataFrame, n_shards: int = 24, items: int = 8192) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: equal texts together, slots gapless from 0 in each shard."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "shard-sizes",
    )
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    large = F.col("size") * items >= F.lit(total)
    loads = (
        sized.groupBy("group").agg(F.sum("size").alias("size"))
        .select(large.alias("large"), F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(items))).alias("item"), "size")
        .groupBy("large", "item").agg(F.sum("size").alias("size"))
        .collect()
    )
    placed = schedule([tuple(r) for r in loads], n_shards)

    def shards_of(large_items: bool, key: str, shard: str) -> DataFrame:
        chosen = [(item, s) for is_large, item, s in placed if is_large == large_items]
        return F.broadcast(spark.createDataFrame(chosen, f"{key} long, {shard} int"))

    parts = rows // NUMBERED_TOGETHER + 1
    sharded = (
        sized.join(shards_of(True, "group", "own_shard"), "group", "left")
        .withColumn("bundle", F.pmod("group", F.lit(items)))
        .join(shards_of(False, "bundle", "bundle_shard"), "bundle", "left")
        .select(
            "doc_id", "size", "text_crc32",
            F.coalesce("own_shard", "bundle_shard").alias("shard"),
            F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"),
        )
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sharded.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        sharded.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 24) -> None:
    """Write the documents under ``path``, one ``shard=`` folder per shard."""
    shards = (
        shard_by_size(docs, n_shards)
        .select(F.col("doc_id").alias("placed_id"), F.col("text_crc32").alias("placed_crc"), "shard").distinct()
    )
    same = docs["doc_id"].eqNullSafe(shards["placed_id"]) & (F.crc32(F.coalesce(docs["text"], F.lit(""))) == shards["placed_crc"])
    docs.join(shards, same).select(docs["*"], shards["shard"]).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_by_size(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
