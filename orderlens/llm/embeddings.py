"""Near-duplicate embeddings, found by product quantisation.

A sample of the vectors places the centres of coarse lists; every vector goes to the list of its nearest centre, and what
remains is coded in short subspaces. A vector is compared with its own list and with the lists whose border
is near. Comparing means looking up the coded vectors in a table of the query's products with all code words; as each
coded vector knows its own coding error, the look-up never passes over a vector that is similar enough.
What it lets through is measured exactly, in double precision.

Large groups of near copies lie around a centre of their own. Vectors within half the widest angle of a link
around one centre are all linked with each other, so such a core is counted instead of compared, and it is one node when links are followed.
Large lists are compared in blocks.

Defined results: a vector that is null, zero, of another length than most, or without finite components, id or label is linked with
nothing; rows with equal ids are counted one by one and share a component; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.text import stored
from orderlens.operators.joins import split_skew_join

#: Cosine from which two vectors are linked.
NEAR = 0.93
#: Vectors that centres and code words are fitted on, at most.
SAMPLE_ROWS = 50_000
#: Coarse lists, at most.
LISTS = 1024
#: Components of a vector that share a code, and code words for them.
TOGETHER, WORDS = 4, 16
#: Vectors of a list that one task compares at once, about.
BLOCK = 2048
#: Pairs measured exactly at once.
PAIRS = 1 << 17

PLACED = "row long, vec_id long, label string, list int, core boolean, visits array<int>, core_visits array<int>, code binary, least double, vector array<float>"
ENTRY = "cell string, list int, across int, down int, block int, role string, row long, node long, home int, visits array<int>, code binary, least double, vector array<float>"


def k_means(points: np.ndarray, k: int, chance: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """``k`` centres, or fewer, that start far from each other."""
    centres = points[[chance.integers(len(points))]]
    apart = ((points - centres[0]) ** 2).sum(1)
    while len(centres) < k and apart.sum() > 1e-12:
        new = points[[chance.choice(len(points), p=apart / apart.sum())]]
        centres = np.append(centres, new, 0)
        apart = np.minimum(apart, ((points - new) ** 2).sum(1))
    for _ in range(rounds):
        own = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class Index(NamedTuple):
    """What places and codes vectors: unit ``centres``, which of them may have a ``core``, and code ``words`` by subspace."""

    near: float
    margin: float
    centres: np.ndarray
    cored: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fitted(cls, sample: np.ndarray, n_lists: int, near: float, margin: float) -> Index:
        chance = np.random.default_rng(5)
        centres = k_means(sample, n_lists, chance)
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        products = sample @ centres.T
        own = products.argmax(1)
        angle = math.acos(near)
        inside = np.bincount(own[products.max(1) >= math.cos(angle / 2)], minlength=len(centres))
        cored = np.zeros(len(centres), bool)
        for i in np.argsort(-inside, kind="stable"):  # no link may lead from one core to another
            cored[i] = inside[i] > 1 and not (centres[cored] @ centres[i] >= math.cos(min(math.pi, 2 * angle + 1e-6))).any()
        rest = sample - centres[own]
        words = [k_means(rest[:, at : at + TOGETHER], WORDS, chance) for at in range(0, sample.shape[1], TOGETHER)]
        return cls(near, margin, centres, cored, words)

    def coded(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code word for each subspace, and the least product of the coded vector with one that is near enough."""
        rest, code = units - self.centres[own], np.empty((len(units), len(self.words)), np.uint8)
        back = self.centres[own].copy()
        for m, words in enumerate(self.words):
            part = slice(m * TOGETHER, (m + 1) * TOGETHER)
            code[:, m] = (rest[:, part] @ words.T - (words**2).sum(1) / 2).argmax(1)
            back[:, part] += words[code[:, m]]
        along = (units * back).sum(1)
        aside = np.sqrt(np.maximum((back**2).sum(1) - along**2, 0))
        return code, self.near * along - math.sqrt(1 - self.near**2) * aside

    def visited(self, products: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Other lists whose border is within the margin, and cores that may hold a link."""
        between = np.sqrt(np.maximum(2 - 2 * self.centres @ self.centres.T, 1e-12))
        best = products[np.arange(len(own)), own]
        lists = (best[:, None] - products) <= self.margin * between[own]
        lists[np.arange(len(own)), own] = False
        return lists, self.cored & (products >= math.cos(min(math.pi, 1.5 * math.acos(self.near) + 1e-6)))


def vectors_of(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a column as doubles of length 1, and which rows they are."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    norms = np.linalg.norm(values, axis=1)
    good = np.isfinite(values).all(1) & (norms > 0) & np.isfinite(norms)
    return values[good] / norms[good, None], rows[good]


def lists_of(chosen: np.ndarray) -> pa.Array:
    rows, items = np.nonzero(chosen)
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(len(chosen) + 1)).astype(np.int32), items.astype(np.int32))


def placed(vectors: DataFrame, index: Index) -> DataFrame:
    """Every usable vector with its list, its code and the other lists that it is compared with."""
    length = index.centres.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rows = vectors_of(batch.column("vector"), length)
            products = units @ index.centres.T
            own = products.argmax(1) if len(units) else np.empty(0, np.int64)
            core = index.cored[own] & (products[np.arange(len(own)), own] >= math.cos(math.acos(index.near) / 2 - 1e-9))
            visits, core_visits = index.visited(products, own)
            code, least = index.coded(units, own)
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [
                    *[kept.column(c) for c in ("row", "vec_id", "label")], pa.array(own.astype(np.int32)), pa.array(core),
                    lists_of(visits & ~core[:, None]), lists_of(core_visits & ~core[:, None]), pa.array([x.tobytes() for x in code], pa.binary()), pa.array(least), kept.column("vector"),
                ],
                [x.split()[0] for x in PLACED.split(", ")],
            )

    return vectors.mapInArrow(place, PLACED)


def local_components(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the first one that the links ``one, two`` reach from it."""
    first = np.arange(n)
    while True:
        new = first.copy()
        np.minimum.at(new, one, first[two])
        np.minimum.at(new, two, new[one])
        new = new[new]
        if np.array_equal(new, first):
            return first
        first = new


def compared(table: pa.Table, index: Index) -> pa.Table:
    """Links between the members and the queries of a block: for each vector how many are new here, and one link towards its group."""
    column = {c: table.column(c).to_numpy() for c in ("across", "down", "block", "role", "row", "node", "home", "least")}
    role, block = column["role"], column["block"]
    members = np.flatnonzero((role != "visitor") & (block == column["across"]))
    queries = np.flatnonzero((role != "core") & (block == column["down"]))
    units, _ = vectors_of(table.column("vector").combine_chunks(), index.centres.shape[1])
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(units), -1)[members]
    centre = index.centres[table.column("list")[0].as_py()]
    ones, twos = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        products = np.repeat((units[some] @ centre)[:, None], len(members), 1).astype(np.float32)
        for m, words in enumerate(index.words):
            products += (units[some, m * TOGETHER : (m + 1) * TOGETHER] @ words.T).astype(np.float32)[:, codes[:, m]]
        one, two = np.nonzero(products >= (column["least"][members] - 1e-4).astype(np.float32))
        for start in range(0, len(one), PAIRS):
            a, b = some[one[start : start + PAIRS]], members[two[start : start + PAIRS]]
            linked = (np.einsum("ij,ij->i", units[a], units[b]) >= index.near) & (a != b)
            ones.append(a[linked])
            twos.append(b[linked])
    one, two = np.concatenate(ones), np.concatenate(twos)
    count = np.bincount(one, minlength=len(units))
    # A member counts the link itself where it is the query: in this list if both are at home here, or in the visitor's.
    visits = table.column("visits").combine_chunks()
    returned = set(zip(np.repeat(np.arange(len(units)), visits.value_lengths().to_numpy()).tolist(), visits.flatten().to_pylist()))
    alone = [
        r == "core" or (q == "visitor" and (b, home) not in returned)
        for r, q, b, home in zip(role[two].tolist(), role[one].tolist(), two.tolist(), column["home"][one].tolist())
    ]
    count += np.bincount(two[np.array(alone, bool)], minlength=len(units))
    first = local_components(len(units), one, two)
    touched = np.unique(np.concatenate([one, two]))
    return pa.table({"row": column["row"][touched], "n": count[touched], "a": column["node"][touched], "b": column["node"][first[touched]]})


def near_duplicates(vectors: DataFrame, near: float = NEAR, margin: float | None = None, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (columns ``vec_id, embedding, label``).

    Vectors with equal labels and a cosine of at least ``near`` are linked. ``margin`` is how far from a vector the border of another
    list may be for the list to be searched; half the distance of the least similar linked vectors finds every link, and a quarter,
    the default, finds nearly all with far fewer comparisons.
    """
    spark = vectors.sparkSession
    rows = stored(
        vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<float>").alias("vector")),
        "vectors",
    )
    usable = rows.filter("vec_id is not null and label is not null and size(vector) > 0")
    total = usable.count()
    sample = usable.select("vector").sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=3).limit(SAMPLE_ROWS).toArrow().column(0).combine_chunks()
    lengths = sample.value_lengths().to_pylist()
    length = max(set(lengths), key=lambda n: (lengths.count(n), n)) if lengths else 1
    units, _ = vectors_of(sample, length)
    if not len(units):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    index = Index.fitted(units, min(LISTS, max(8, math.isqrt(total) // 2)), near, math.sqrt(2 - 2 * near) / 4 if margin is None else margin)

    found = stored(placed(usable, index), "placed-vectors")
    cell = lambda number, core: F.concat_ws("/", number.cast("string"), F.lit(core), "label")
    cores = found.filter("core").withColumn("cell", cell(F.col("list"), "core"))
    sizes = cores.groupBy("cell").agg(F.min("vec_id").alias("node"), (F.count("*") - 1).alias("n_inside"))
    cores = split_skew_join(cores, sizes, "cell")
    others = found.filter("not core").withColumn("cell", cell(F.col("list"), "list")).withColumn("node", F.col("vec_id")).withColumn("n_inside", F.lit(0).cast("long"))
    nodes = stored(cores.unionByName(others), "vector-nodes")

    carried = ["row", "node", F.col("list").alias("home"), "visits", "code", "least", "vector"]
    entries = nodes.select("cell", "list", F.when(F.col("core"), "core").otherwise("home").alias("role"), *carried)
    for visits, kind in (("visits", "list"), ("core_visits", "core")):
        visitors = nodes.select("*", F.explode(visits).alias("visited")).select(cell(F.col("visited"), kind).alias("cell"), F.col("visited").alias("list"), F.lit("visitor").alias("role"), *carried)
        entries = entries.union(visitors)
    large = entries.groupBy("cell").agg(F.count("*").alias("n"), F.count_if(F.col("role") != "core").alias("queries")).filter("queries > 0")
    blocks = split_skew_join(entries, large.select("cell", F.ceil(F.col("n") / block).cast("int").alias("n_blocks")), "cell")
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("row"), F.col("n_blocks")).cast("int"))
    each = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    as_member = F.transform(each, lambda i: F.struct(F.col("block").alias("across"), i.alias("down")))
    as_query = F.transform(each, lambda i: F.struct(i.alias("across"), F.col("block").alias("down")))
    places = F.when(F.col("role") == "core", as_member).when(F.col("role") == "visitor", as_query).otherwise(F.array_union(as_member, as_query))
    blocks = blocks.select("*", F.explode(places).alias("place")).select(*[F.col(f"place.{c}") if c in ("across", "down") else c for c in (x.split()[0] for x in ENTRY.split(", "))])
    links = stored(blocks.groupBy("cell", "across", "down").applyInArrow(lambda table: compared(table, index), "row long, n long, a long, b long"), "vector-links")

    counts = links.groupBy("row").agg(F.sum("n").alias("n"))
    reached = components(links.select("a", "b"))
    inside = nodes.select("row", "node", "n_inside").join(counts, "row", "left").select("row", "node", (F.col("n_inside") + F.coalesce("n", F.lit(0))).alias("n_links"))
    inside = split_skew_join(inside.withColumnRenamed("node", "at"), reached.withColumnRenamed("node", "at"), "at", "left")
    component = F.coalesce("component", "at", "vec_id")
    return rows.select("row", "vec_id").join(inside, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings with equal labels."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
