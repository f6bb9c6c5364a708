"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

The join uses parity sketches. The range of shingle hashes is cut into parts,
and each part keeps the exclusive-or of the shingles that fall in it. A shingle
that only one of two sets has changes one part, so the number of parts in which two
sketches differ is at most the size of the symmetric difference, and similar
sets must agree on all their other parts. Sets of similar size (a band) use the
same number of parts; a set near the top of its band is also sketched for the
next one.

Most sets are alone and go first: a set stays only if enough of its parts occur in
other sets. The parts of those left are joined, rarest first, and candidate
pairs are verified on the whole shingle sets. In a large group of near copies
each is first compared with one hub; afterwards only pairs that are still in
different components are compared, so a group costs about as many comparisons
as it has members, and no link between two components is missed. Before a pair
is verified, two short sketches with one parity bit for many shingles are compared: their
Hamming distance, too, is at most the symmetric difference.

Documents with equal sets are one node throughout.

Defined results: a text with fewer than five words has one shingle, all its words; one
without words, or null, has none and is linked with nothing; rows with equal
ids count as one document for ``component_id``; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.text import documents, stored
from orderlens.llm.words import hash_words, mix, runs, slices

WIDTH = 5
#: Similarity of at least NEAR / WHOLE links two documents.
NEAR, WHOLE = 80, 100
#: Sets up to this size keep every shingle in a part of its own.
SMALL = 32
#: Parts of a band's sketch for each shingle of its smallest set.
PARTS = 0.65
#: Bits of the short sketch.
BITS = 512
#: Part keys that one task compares, on average.
KEYS_TOGETHER = 1_000_000


def shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    """The ids of a batch with the sorted distinct shingle hashes of their texts."""
    for few in slices(batch, "text"):
        words = hash_words(few.column("text"), lower=True)
        for i, doc_id in enumerate(few.column("doc_id").to_pylist()):
            own = words.hashes[words.splits[i] : words.splits[i + 1]]
            yield doc_id, np.unique(runs(own, min(WIDTH, len(own)))) if len(own) else own


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def most_different(size: int) -> int:
    """The largest symmetric difference of a set of ``size`` and one that links with it."""
    return size * (WHOLE - NEAR) // NEAR


def sketches(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each band the set belongs in: the band, and a key for each part with shingles."""
    size = len(shingles)
    band = max(0, int(size // SMALL).bit_length())  # band b > 0 holds sizes from SMALL * 2 ** (b - 1)
    top = SMALL * 2**band
    for own in (band, band + 1) if size * WHOLE >= NEAR * top else (band,):
        label = np.uint64(own * 0x1000003)
        if own == 0:
            keys = mix(shingles ^ label)
        else:
            parts = np.uint64(max(1, int(PARTS * SMALL * 2 ** (own - 1))))
            at = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)  # ascending, as the shingles are
            first = np.flatnonzero(np.diff(at, prepend=np.uint64(2**63)))
            keys = mix(np.bitwise_xor.reduceat(shingles, first) ^ mix(at[first] ^ label))
        yield own, (keys & ~np.uint64(1)) | np.uint64(own & 1)


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id``, and by band parity how many parts of the set a linked one must share."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, shingles in shingle_sets(batch):
                need = [None, None]
                for band, keys in sketches(shingles) if len(shingles) else ():
                    need[band & 1] = max(1, len(keys) - most_different(len(shingles)))
                rows.append((doc_id, len(shingles), set_id(shingles) if len(shingles) else None, *need))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names)

    names = ["doc_id", "n_shingles", "set_id", "need_even", "need_odd"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, ", ".join(f"{x} long" for x in names))


def shared_parts(docs: DataFrame, buckets: int) -> DataFrame:
    """``part_key, set_id`` of the parts that occur in two different sets or more.

    Keys travel as arrays, one row for each slice of documents and bucket of keys.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text", 16 << 20):
                found = {}
                for _, shingles in shingle_sets(few):
                    if len(shingles):
                        found[set_id(shingles)] = np.concatenate([keys for _, keys in sketches(shingles)])
                if not found:
                    continue
                keys = np.concatenate(list(found.values()))
                sets = np.repeat(np.array(list(found), np.int64), [len(x) for x in found.values()])
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(2**63)))
                keys, sets = keys[order], sets[order]
                spans = list(zip(cuts, [*cuts[1:], len(keys)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[order][cuts].astype(np.int64)), pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([sets[a:b].tobytes() for a, b in spans], pa.binary())],
                    ["bucket", "part_keys", "set_ids"],
                )

    def compared(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("part_keys").to_pylist()), np.int64)
        sets = np.frombuffer(b"".join(table.column("set_ids").to_pylist()), np.int64)
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
        keys, sets = keys[new], sets[new]
        next_same = np.append(keys[1:] == keys[:-1], False)
        shared = next_same | np.insert(next_same[:-1], 0, False)
        return pa.table({"part_key": keys[shared], "set_id": sets[shared]})

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keyed, "bucket long, part_keys binary, set_ids binary")
    return rows.groupBy("bucket").applyInArrow(compared, "part_key long, set_id long")


def with_enough(parts: DataFrame, needs: DataFrame) -> DataFrame:
    """The parts of sets that share enough of them, with how many others have each and how many a link needs."""
    others = parts.groupBy("part_key").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    parts = parts.join(others, "part_key").withColumn("parity", F.pmod("part_key", F.lit(2)))
    counts = parts.groupBy("set_id", "parity").agg(F.count("*").alias("n_shared"))
    enough = counts.join(needs, ["set_id", "parity"]).filter("n_shared >= need")
    return parts.join(enough, ["set_id", "parity"])


def rarest(parts: DataFrame) -> DataFrame:
    """Of each set, so many of its parts, rarest first, that a linked set has one of them among its own."""
    place = F.row_number().over(Window.partitionBy("set_id", "parity").orderBy("n_sets", "part_key"))
    return parts.withColumn("place", place).filter(F.col("place") <= F.col("n_shared") - F.col("need") + 1)


def may_link(one: str, two: str) -> Column:
    """Whether the short sketches of two sets allow a link."""
    apart = sum(F.bit_count(F.col(f"bits_{one}")[i].bitwiseXOR(F.col(f"bits_{two}")[i])) for i in range(BITS // 64))
    return (WHOLE + NEAR) * apart <= (WHOLE - NEAR) * (F.col(f"size_{one}") + F.col(f"size_{two}"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set ids that are similar enough, from their whole shingle sets."""
    one, two = [sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab"]
    sizes = F.size("of_a") + F.size("of_b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(one, "a").join(two, "b").filter(WHOLE * common >= NEAR * (sizes - common)).select("a", "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents in a component are linked, directly or through others."""
    described = stored(describe_sets(docs), "shingle-sets")
    members = described.filter(F.col("set_id").isNotNull())
    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    needs = members.select("set_id", F.posexplode(F.array("need_even", "need_odd")).alias("parity", "need")).filter("need is not null").distinct()
    parts = stored(shared_parts(docs, total // KEYS_TOGETHER + 1), "shared-parts")
    for _ in range(2):  # sets that go take the last partner of some parts with them
        parts = stored(with_enough(parts.select("part_key", "set_id"), needs), "shared-parts")
    wanted = parts.select("set_id").distinct()
    texts = members.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("wanted_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(texts.select("wanted_id"), F.col("doc_id") == F.col("wanted_id"), "left_semi")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text"):
                found = {set_id(x): x.view(np.int64) for _, x in shingle_sets(few) if len(x)}
                bits = [np.packbits(np.bincount(x & (BITS - 1), minlength=BITS) & 1).view(np.int64) for x in found.values()]
                numbers = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), numbers), pa.array(bits, numbers)], ["set_id", "shingles", "bits"])

    sets = stored(texts.mapInArrow(listed, "set_id long, shingles array<long>, bits array<long>"), "shingles")
    keys = stored(rarest(parts).select("part_key", "set_id", (F.col("n_shared") - F.col("need")).alias("spare")), "rare-parts")
    # Of the sets with a part, the one that shares most of its own parts is the likeliest origin of the rest.
    hubs = keys.groupBy("part_key").agg(F.max(F.struct("spare", "set_id"))["set_id"].alias("hub"))
    stars = keys.join(hubs, "part_key").filter("set_id != hub").select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
    links = stored(verified(stars, sets), "links")
    found = components(links)
    placed = stored(keys.join(found, keys["set_id"] == found["node"], "left").select("part_key", "set_id", F.coalesce("component", "set_id").alias("component")), "placed-parts")
    split = placed.groupBy("part_key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo != hi").select("part_key")
    rest = placed.join(split, "part_key", "left_semi").join(sets.select("set_id", "bits", F.size("shingles").alias("size")), "set_id")
    one, two = [rest.select("part_key", *[F.col(c).alias(f"{c}_{x}") for c in ("set_id", "component", "size", "bits")]) for x in "ab"]
    across = one.join(two, (one["part_key"] == two["part_key"]) & (F.col("component_a") < F.col("component_b")) & may_link("a", "b"))
    across = across.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()
    final = components(links.union(verified(across.join(stars, ["a", "b"], "left_anti"), sets)))

    by_set = members.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    by_set = stored(by_set.join(final, by_set["set_id"] == final["node"], "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")), "set-components")
    least = by_set.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed_sets = by_set.join(least, "component").select("set_id", "component_id")
    return described.join(placed_sets, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, but of near copies only the one with the least id.

    Documents without an id can't be told apart, so all of them are kept.
    """
    first = near_copies(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi").union(docs.filter(docs["doc_id"].isNull()))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(documents(spark, tables_dir))
