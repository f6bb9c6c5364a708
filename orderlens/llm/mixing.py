"""Mix sources to target weights: choose whole documents until each source meets its word budget.

Every document has a fixed draw, a hash of its id. A source takes the
documents whose draw lies under its threshold, so a larger budget always takes
a superset. Thresholds come from histograms: words are summed by source and by
the leading bits of the draw, the bucket in which a source's budget runs out
is found, and only that bucket is split by the next bits. No documents are
sorted, and the same input always gives the same mix.

Defined results: a null or blank text has no words and takes none; rows with a
null source form a source of their own, ranked last; rows with equal ids share
their draw and are taken together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import documents, stored, word_count

#: The draw has LEVELS * BITS bits; each level of histograms reads BITS of them.
LEVELS, BITS = 3, 16


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """One row per source: its words, and its target in words.

    Sources share ``share`` times all words by weight. A target stops at ``most`` times
    its source's words and the excess goes to the others, again by weight: every
    target is then ``min(most * words, level * weight)`` for one common level, found
    by filling the sources up in the order of the level at which they are full.
    """
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", cycle[F.pmod(F.col("rank") - 1, F.lit(len(weights)))])
        .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    )
    upto = filling.rowsBetween(Window.unboundedPreceding, -1)
    levels = ranked.withColumn(
        "level",
        (share * F.sum("source_size").over(everywhere) - most * F.coalesce(F.sum("source_size").over(upto), F.lit(0)))
        / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))),
    )
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(everywhere)
    cap = (most * F.col("source_size")).cast("double")
    return levels.select(
        "source", "source_size",
        F.least(cap, F.coalesce(common["level"] * F.col("weight"), cap)).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document."""
    sizes = stored(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - LEVELS * BITS).alias("draw"),
        ),
        "mix-sizes",
    )
    targets = stored(
        source_targets(sizes, weights, share, most)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")),
        "mix-targets",
    )
    bounds = targets.select(F.col("source").alias("of"), "need", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        buckets = (
            sizes.join(
                bounds,
                sizes["source"].eqNullSafe(bounds["of"]) & (F.shiftright("draw", shift + BITS) == F.col("prefix")),
            )
            .groupBy("of", "need", F.shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        rising = Window.partitionBy("of").orderBy("bucket")
        bounds = (
            buckets.withColumn("total", F.sum("words").over(rising))
            .filter(F.col("total") > F.col("need"))
            .groupBy("of")
            .agg(F.min(F.struct("bucket", (F.col("need") - F.col("total") + F.col("words")).alias("need"), "words")).alias("first"))
            .select("of", F.col("first.need").alias("need"), F.col("first.bucket").alias("prefix"), F.col("first.words").alias("words"))
        )
    # The last bucket is a single document as a rule: take it where that comes nearer to the budget.
    under = F.col("prefix") + F.when(F.col("words") <= 2 * F.col("need"), 1).otherwise(0)
    limits = targets.join(bounds.select("of", under.alias("under")), targets["source"].eqNullSafe(bounds["of"]), "left")
    limits = limits.select(F.col("source").alias("of"), "source_size", "target", "whole", F.coalesce("under", F.lit(0)).alias("under"))
    return sizes.join(limits, sizes["source"].eqNullSafe(limits["of"])).select(
        "doc_id", "source", "size", "source_size", "target",
        F.least(F.col("whole") + (F.col("draw") < F.col("under")).cast("long"), F.lit(most)).alias("copies"),
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns, as often as it takes them."""
    taken = mix_sources(docs).filter("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    taken = taken.select(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), F.sequence(F.lit(1), F.col("copies")).alias("times"))
    same = docs["doc_id"].eqNullSafe(taken["taken_id"]) & docs["source"].eqNullSafe(taken["taken_source"])
    columns = [docs[x] for x in docs.columns]
    return docs.join(taken, same).select(*columns, F.explode(taken["times"]).alias("time")).select(*columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, as the words taken from each."""
    return mix_sources(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
