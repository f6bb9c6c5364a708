"""Shared beginnings of conversations: a tree with a node for each distinct sequence of first turns.

A model that keeps what it computed for a beginning saves the tokens of every
conversation that shares it; the tree tells where and how much.

Conversations are reduced to paths of turn digests, sorted, and cut into runs. Each run
builds its own tree, written as balanced parentheses: a node opens, holds its
subtree and closes. Least and greatest excess over blocks of parentheses find where a node
closes, the rank of leaf pairs counts its leaves, and cumulative arrays add up its
savings. Only nodes on the first and the last path of a run can continue in another one. These
spines, two paths for each run, are merged in the same way, until one run holds all of them.

Defined results: a conversation without turns belongs to the root; a null role or text is an
empty one; turns without a number come first, and turns with equal numbers are in the order of their
digests; rows without a conversation id are left out; without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import stored
from orderlens.operators.joins import split_skew_join

#: Characters that stand for a turn in a path: a digest, then the length of its text.
DIGEST, LENGTH = 32, 8
TURN = DIGEST + LENGTH
#: Turns in a run, about.
TURNS_TOGETHER = 50_000
#: Conversation ids that are joined in one row, at most: a power of two.
IDS_TOGETHER = 4096
#: Parentheses in a block.
BLOCK = 32

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
OWN = "depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, conv_id long, ends_sha256 string, node_key string"
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    f"node_key string, parent_key string, path string, own array<struct<{OWN.replace(' ', ':').replace(',:', ', ')}>>"
)
NO_IDS = hashlib.sha256(b"").hexdigest()


class Parentheses:
    """Balanced parentheses, true where one opens."""

    def __init__(self, opening: np.ndarray):
        self.excess = np.cumsum(2 * opening.astype(np.int64) - 1)
        self.opens = np.flatnonzero(opening)
        padded = np.append(self.excess, np.full(-len(opening) % BLOCK, len(opening)))
        self.blocks = padded.reshape(-1, BLOCK)
        self.least = [self.blocks.min(1)]  # of each block, then of every two neighbours, and so on
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            self.least.append(np.append(below, [len(opening)] * (len(below) % 2)).reshape(-1, 2).min(1))

    def closes(self) -> np.ndarray:
        """Where each parenthesis that opens is closed."""
        wanted = self.excess[self.opens] - 1
        block, place = np.divmod(self.opens, BLOCK)
        below = (self.blocks[block] <= wanted[:, None]) & (np.arange(BLOCK) > place[:, None])
        found = np.where(below.any(1), block * BLOCK + below.argmax(1), -1)
        left = np.flatnonzero(found < 0)
        # Up to the first neighbour on the right that reaches low enough, then down into it.
        at, level, going_up = block[left], np.zeros(len(left), np.int64), np.ones(len(left), bool)
        for height, least in enumerate(self.least[:-1]):
            beside = np.minimum(at + 1, len(least) - 1)
            stop = going_up & (at % 2 == 0) & (beside > at) & (least[beside] <= wanted[left])
            level[stop] = height
            going_up &= ~stop
            at = np.where(stop, at + 1, np.where(going_up, at // 2, at))
        for height in range(len(self.least) - 2, -1, -1):
            down = level > height
            at = np.where(down, 2 * at, at)
            at = np.where(down & (self.least[height][np.minimum(at, len(self.least[height]) - 1)] > wanted[left]), at + 1, at)
        found[left] = at * BLOCK + (self.blocks[at] <= wanted[left][:, None]).argmax(1)
        return found


def least_of_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for each range, from the least of all stretches of 1, 2, 4, ... values."""
    stretches = [values]
    while 2 ** len(stretches) <= len(values):
        half = 2 ** (len(stretches) - 1)
        stretches.append(np.minimum(stretches[-1][:-half], stretches[-1][half:]))
    power = np.log2(ends - starts).astype(np.int64)
    result = np.empty(len(starts), values.dtype)
    for p, known in enumerate(stretches):
        own = power == p
        result[own] = np.minimum(known[starts[own]], known[ends[own] - 2**p])
    return result


def shared_turns(one: str, two: str) -> int:
    low, high = 0, min(len(one), len(two)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * TURN : middle * TURN] == two[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_keys(path: str) -> list[str]:
    """A digest for each beginning of a path, the empty one first."""
    digest = hashlib.sha256()
    keys = [digest.hexdigest()[:32]]
    for at in range(0, len(path), TURN):
        digest.update(path[at : at + TURN].encode())
        keys.append(digest.hexdigest()[:32])
    return keys


def grow(rows: list[tuple[str, list[dict]]], whole: bool, keyed: bool) -> Iterator[pa.RecordBatch]:
    """The tree of a run: ``rows`` are sorted paths, each with what is known of some nodes on it.

    Nodes that end in this run are returned with their counts. Unless the run is the ``whole`` tree,
    its two spines follow, with what belongs to their nodes and not to a returned subtree. ``keyed`` runs consist of spines.
    """
    stack: list[int] = []
    parents, lengths, opened, closed = [], [], [], []
    at, own, keys, ends = [], [], {}, {}
    before = ""
    for path, known in rows:
        kept = shared_turns(before, path) + 1 if stack else 0
        closed.append(len(stack) - kept)
        del stack[kept:]
        for depth in range(kept, len(path) // TURN + 1):
            parents.append(stack[-1] if stack else -1)
            lengths.append(int(path[depth * TURN - LENGTH : depth * TURN], 16) if depth else 0)
            stack.append(len(parents) - 1)
        opened.append(len(stack) - kept)
        for x in known:
            node = stack[x["depth"]]
            at.append(node)
            own.append([x["conv_id"], *[x[c] for c in COUNTS]])
            keys[node] = x["node_key"]
            if x["ends_sha256"]:
                ends[node] = x["ends_sha256"]
        before = path
    opening = np.repeat(np.tile([False, True], len(rows) + 1), [*np.ravel(np.column_stack([closed, opened])), len(stack), 0])
    tree = Parentheses(opening)
    n = len(parents)
    size = (tree.closes() - tree.opens + 1) // 2
    first, last = np.arange(len(rows[0][0]) // TURN + 1), np.array(stack)
    spine = np.zeros(n, bool)
    if not whole:
        spine[first] = spine[last] = True
        for path, nodes in ((rows[0][0], first), (before, last)):
            keys.update(zip(nodes.tolist(), prefix_keys(path)))

    parents, lengths = np.array(parents), np.array(lengths, np.int64)
    counts, least = np.zeros((n, 4), np.int64), np.full(n, np.iinfo(np.int64).max)
    own = np.array(own, np.int64).reshape(-1, 5)
    np.add.at(counts, at, own[:, 1:])
    np.minimum.at(least, at, own[:, 0])
    has_parent = (parents >= 0) & ~spine
    counts[:, 1] += np.bincount(parents[has_parent], minlength=n)

    def subtrees(values: np.ndarray) -> np.ndarray:
        total = np.cumsum(np.append(0, values))
        return total[np.arange(n) + size] - total[:-1]

    n_convs = subtrees(counts[:, 0])
    leaf_pairs = ~opening[tree.opens + 1] & (counts[:, 1] == 0) & ~spine
    n_leaves = subtrees(counts[:, 2] + leaf_pairs)
    saved = subtrees(counts[:, 3] + np.where(spine, 0, (n_convs - 1) * lengths))
    least = least_of_ranges(least, np.arange(n), np.arange(n) + size)

    done = np.flatnonzero(~spine)
    above = parents[done]
    on_spine = (above >= 0) & spine[above]
    key_of = lambda nodes: pa.array([keys[i] for i in nodes.tolist()], pa.string())
    schema = arrow_schema()
    if len(done):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(least[done]), pa.array(tree.excess[tree.opens[done]] - 1), pa.array(least[above], mask=on_spine | (above < 0)),
                pa.array(n_convs[done]), pa.array(counts[done, 1]), pa.array(n_leaves[done]), pa.array(saved[done]),
                pa.array([ends.get(i, NO_IDS) for i in done.tolist()], pa.string()),
                key_of(done) if keyed else pa.nulls(len(done), pa.string()),
                pa.array([keys[i] if s else None for i, s in zip(above.tolist(), on_spine.tolist())], pa.string()),
                pa.nulls(len(done), pa.string()), pa.nulls(len(done), schema.field("own").type),
            ],
            schema=schema,
        )
    if whole:
        return
    totals = np.column_stack([n_convs, counts[:, 1], n_leaves, saved])
    apart = totals.copy()
    inner = np.flatnonzero(spine & (parents >= 0))
    for column in (0, 2, 3):
        np.subtract.at(apart[:, column], parents[inner], totals[inner, column])
    for path, nodes in ((rows[0][0], first), (before, last[~np.isin(last, first)])):
        if len(nodes):
            known = [
                {"depth": int(tree.excess[tree.opens[i]]) - 1, **dict(zip(COUNTS, apart[i].tolist())), "conv_id": int(least[i]), "ends_sha256": ends.get(i), "node_key": keys[i]}
                for i in nodes.tolist()
            ]
            yield pa.RecordBatch.from_pylist([{"path": path, "own": known}], schema=schema)


def arrow_schema() -> pa.Schema:
    number, text = pa.int64(), pa.string()
    own = pa.struct([(name, text if kind == "string" else number) for name, kind in map(str.split, OWN.split(", "))])
    names = ["conv_id", "depth", "parent_conv_id", *COUNTS]
    return pa.schema([*[(c, number) for c in names], *[(c, text) for c in ("ends_sha256", "node_key", "parent_key", "path")], ("own", pa.list_(own))])


def conversation_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[dict]]]:
    """Each distinct path with the conversations that end there; the rows of a path follow each other."""
    path, known, ids = None, {}, hashlib.sha256()
    for batch in batches:
        for own_path, n, least, joined in zip(*[batch.column(c).to_pylist() for c in ("path", "n_convs", "conv_id", "ids")]):
            if own_path == path:
                ids.update(b"," + joined.encode())
                known.update(n_convs=known["n_convs"] + n, conv_id=min(known["conv_id"], least))
                continue
            if path is not None:
                yield path, [{**known, "ends_sha256": ids.hexdigest()}]
            path, ids = own_path, hashlib.sha256(joined.encode())
            known = {"depth": len(path) // TURN, "n_convs": n, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "conv_id": least, "node_key": None}
    if path is not None:
        yield path, [{**known, "ends_sha256": ids.hexdigest()}]


def spine_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[dict]]]:
    for batch in batches:
        yield from zip(batch.column("path").to_pylist(), batch.column("own").to_pylist())


def paths_of(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``path, part, n_convs, conv_id, ids``: conversations with equal turns, at most ``IDS_TOGETHER`` in a row."""
    role, text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, DIGEST)
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.length(text)), LENGTH, "0")).alias("key"))
    paths = (
        turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("x"))
        .groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["key"]), "").alias("path"))
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
        paths = ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit("")).alias("path"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    return paths.groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), joined.alias("ids")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, together: int = TURNS_TOGETHER) -> DataFrame:
    """The nodes of the tree over ``turns`` (columns ``conv_id, turn, role, text``).

    ``conversations`` may name more ids (column ``conv_id``), of conversations without turns. A node is named by the smallest id among
    its conversations and its ``depth``; ``n_convs`` conversations begin with it, ``n_children`` nodes continue it by a turn, ``n_leaves`` nodes below or at it
    have no continuation, and ``saved_tokens`` adds up, over it and all nodes below, the length of the
    last text for every conversation but one. ``ends_sha256`` is a digest of the ids of the conversations that end there.
    """
    level, keyed, found = stored(paths_of(turns, conversations), "conversation-paths"), False, []
    while True:
        n_rows, n_turns = level.agg(F.count("*"), F.coalesce(F.sum(F.length("path") / TURN + 1), F.lit(0))).first()
        parts = min(int(n_turns) // together, n_rows // 16) + 1
        whole = parts == 1

        def grown(batches: Iterator[pa.RecordBatch], whole: bool = whole, keyed: bool = keyed) -> Iterator[pa.RecordBatch]:
            run, size = [], 0
            for row in (spine_rows if keyed else conversation_rows)(batches):
                run.append(row)
                size += len(row[0]) // TURN + 1
                if not whole and size >= together and len(run) > 3:
                    yield from grow(run, whole, keyed)
                    run, size = [], 0
            if run:
                yield from grow(run, whole, keyed)

        dealt = level.coalesce(1) if whole else level.repartitionByRange(parts, "path")
        nodes = stored(dealt.sortWithinPartitions("path", *([] if keyed else ["part"])).mapInArrow(grown, NODES), "prefix-tree")
        found.append(nodes.filter("path is null").drop("path", "own"))
        if whole:
            break
        level, keyed = nodes.filter("path is not null").select("path", "own"), True
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.union(more)
    if len(found) > 1:  # parents on a spine got their conversation only when all runs were merged
        named = nodes.filter("node_key is not null").select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("merged_id"))
        waiting = split_skew_join(nodes.filter("parent_key is not null"), named, "parent_key")
        nodes = nodes.filter("parent_key is null").union(waiting.withColumn("parent_conv_id", F.col("merged_id")).drop("merged_id"))
    return nodes.drop("node_key", "parent_key")
