"""Alignment of two tokenizers: which tokens of one stand where the other has which.

Both tokenizers cut the same bytes. A token of a byte-level BPE (side A) and a
piece of a sentencepiece model (side B) are linked when their byte ranges overlap,
and the linked tokens of a text fall into groups that end where both have an end.
Groups are found by pointer jumping over all texts of a slice at once: every token
points to the overlapping token that reaches farthest right, and pointers are
followed twice as far in each step until all rest on the last token of their group.

How many documents hold a pair of ids linked tells which id of B usually stands
for one of A. The counts of the most frequent pairs, ``heavy`` of them at most, go to every
task; those of all other pairs are joined.

Defined results: a null or empty text has no tokens, and neither has one that a
tokenizer does not give back byte by byte; names of special tokens in a text are
ordinary text; every row counts as a document of its own, also with a repeated or null id; an
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents, stored
from orderlens.llm.token_files import REMEMBERED, UNPRINTABLE, encoder
from orderlens.llm.words import slices

#: Pairs of ids whose counts are sent to every task.
HEAVY = 1 << 20
#: Distinct pairs that a task counts before it passes them on.
COUNTED_TOGETHER = 1 << 22

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class TwoTokenizers:
    """The ids of both tokenizers for texts that follow a space.

    Neither joins what stands before a single space between two other characters with
    what follows, so the ids of the pieces in between are remembered.
    """

    #: How the byte-level BPE parts a text before it joins bytes.
    words = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    blank = re.compile(r"^\s|\s\s|\s$")

    def __init__(self, byte_file: str, piece_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.one = encoder(byte_file, "<i4")
        printed = {chr(code): byte for byte, code in UNPRINTABLE.items()}
        names = self.one.tokenizer.get_vocab(with_added_tokens=False)
        special = self.one.tokenizer.get_added_tokens_decoder()
        ranks = {bytes(printed.get(c, ord(c) & 255) for c in name): i for name, i in names.items() if i not in special}
        self.fast = tiktoken.Encoding("ranks", pat_str=self.words, mergeable_ranks=ranks, special_tokens={})  # ids are in the order of merges
        self.two = SentencePieceProcessor(model_file=piece_file)
        by_id = {i: token for token, i in ranks.items()}
        self.bytes_a = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.two.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(self.two.id_to_piece(list(range(self.two.get_piece_size()))))
        ]
        self.lengths = [np.array([len(x) for x in side], np.int64) for side in (self.bytes_a, self.bytes_b)]
        #: How ids are written in a list of groups: with a comma after them, or with what ends their side of a group.
        self.written = [f"{i}{mark}" for side, last in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(side)) for mark in (",", last)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def ids_a(self, pieces: list[str]) -> list[bytes]:
        """The ids of side A for pieces that each follow a space."""
        usual = [x for x in pieces if not self.blank.search(x)]
        others = iter(self.one.plain([" " + x for x in pieces if self.blank.search(x)]))  # runs of white space overflow the faster encoder
        ids = np.array(self.fast.encode_ordinary("".join([" " + x for x in usual])), "<i4")
        ends = np.cumsum([1 + len(x.encode()) for x in usual])
        cuts = np.searchsorted(np.cumsum(self.lengths[0][ids]), ends) + 1
        found = iter([ids[at:to].tobytes() for at, to in zip([0, *cuts], cuts)])
        return [next(others if self.blank.search(x) else found) for x in pieces]

    def both(self, pieces: list[str]) -> list[tuple[bytes, bytes] | None]:
        """The ids of pieces that each follow a space; None where side B doesn't give back their bytes."""
        found = []
        for piece, a, b in zip(pieces, self.ids_a(pieces), self.two.encode(pieces, num_threads=1)):
            same = b"".join([self.bytes_b[i] for i in b]) == (" " + piece).encode()
            found.append((a, np.array(b, "<i4").tobytes()) if same else None)
        return found

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [(t or "").split(" ") for t in texts]
        new = [x for x in set().union(*split) - self.known.keys() if x and not x[0].isspace() and not x[-1].isspace()]
        self.known.update(zip(new, self.both(new)))
        return [self.joined(x) for x in split]

    def joined(self, pieces: list[str]) -> tuple[bytes, bytes]:
        known = self.known
        try:
            found = [known[x] for x in pieces]
        except KeyError:  # white space beside a space: only spaces that stand alone part the text
            text = " ".join(pieces)
            found = self.both(self.one.spaces.split(text)) if text else []
        if None in found:
            return b"", b""
        return b"".join([a for a, _ in found]), b"".join([b for _, b in found])


_pairs_of_tokenizers: dict[tuple[str, str], TwoTokenizers] = {}


def two_tokenizers(byte_file: str, piece_file: str) -> TwoTokenizers:
    """The tokenizers of this Python process, so that tasks that follow each other share what they remember."""
    key = (byte_file, piece_file)
    if key not in _pairs_of_tokenizers:
        _pairs_of_tokenizers[key] = TwoTokenizers(*key)
    return _pairs_of_tokenizers[key]


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For all tokens of A, then all of B: the number of the last token of B in their group.

    ``ends`` are the ascending places where tokens end in the same bytes.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)  # the token of B under the last byte of each of A
    over_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(n + len(ends_b))
    reach = np.concatenate([n + over_a, np.where(ends_a[over_b] > ends_b, over_b, own[n:])])
    while True:
        farther = reach[reach]
        if np.array_equal(farther, reach):
            return reach - n
        reach = farther


def align_slice(ids: list[tuple[bytes, bytes]], names: TwoTokenizers) -> dict[str, list | np.ndarray | pa.Array]:
    """The groups and links of some texts, given the ids of both sides for each."""
    a, b = [np.frombuffer(b"".join(side), "<i4").astype(np.int64) for side in zip(*ids)]
    cuts_a, cuts_b = [np.cumsum([0, *[len(x) // 4 for x in side]]) for side in zip(*ids)]
    ends_a, ends_b = np.cumsum(names.lengths[0][a]), np.cumsum(names.lengths[1][b])
    last = last_of_group(ends_a, ends_b)
    closes = np.zeros(len(b) + 1, np.int64)
    closes[1:][last[len(a) :] == np.arange(len(b))] = 1
    before = np.cumsum(closes)  # groups that end before each token of B
    group_a, group_b = before[last[: len(a)]], before[last[len(a) :]]

    # Tokens in the order in which groups list them: those of A, then those of B.
    size_a, size_b = np.bincount(group_a, minlength=before[-1]), np.bincount(group_b, minlength=before[-1])
    listed = np.empty(len(a) + len(b), np.int64)
    listed[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = 2 * a + np.diff(group_a, append=-1).astype(bool)
    listed[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = 2 * (len(names.bytes_a) + b) + np.diff(group_b, append=-1).astype(bool)
    listed, written = listed.tolist(), names.written.__getitem__
    cuts = (cuts_a + cuts_b).tolist()
    groups = ["".join(map(written, listed[at:to]))[:-1] for at, to in zip(cuts, cuts[1:])]

    first = np.searchsorted(ends_b, ends_a - names.lengths[0][a], side="right")
    n_links = np.searchsorted(ends_b, ends_a) - first + 1
    link_a = np.repeat(np.arange(len(a)), n_links)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(n_links) - n_links - first, n_links)
    texts = np.repeat(np.arange(len(ids)), np.diff(cuts_a))
    kinds = len(names.bytes_a) * len(names.bytes_b)
    links = np.sort(texts[link_a] * kinds + a[link_a] * len(names.bytes_b) + b[link_b])
    new = np.flatnonzero(np.diff(links, prepend=-1))
    of_text = np.searchsorted(links[new], np.arange(len(ids) + 1) * kinds)
    return {
        "n_a": np.diff(cuts_a), "n_b": np.diff(cuts_b), "n_groups": before[cuts_b[1:]] - before[cuts_b[:-1]],
        "n_links": np.bincount(texts[link_a], minlength=len(ids)), "groups": groups,
        "pairs": pa.ListArray.from_arrays(of_text.astype(np.int32), links[new] % kinds),
        "times": pa.ListArray.from_arrays(of_text.astype(np.int32), np.diff(new, append=len(links)).astype(np.int32)),
    }


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Groups and links of every text under two tokenizers.

    ``groups`` lists them in order, as ``a1,a2|b1;a3|b2,b3`` with the ids of A before those of B. ``pairs`` are
    the distinct linked pairs, each as id of A times the number of B's ids plus id of B, and ``times`` how often each is linked.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = two_tokenizers(byte_file, piece_file)
        for batch in batches:
            for few in slices(batch, "text"):
                found = align_slice(names.encode(few.column("text").to_pylist()), names)
                yield pa.RecordBatch.from_arrays([few.column("doc_id"), *[x if isinstance(x, pa.Array) else pa.array(x) for x in found.values()]], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how many documents hold each pair."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            own, times = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            both, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
            pairs, counts = both, np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
            if len(pairs) > COUNTED_TOGETHER:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, n_ids_b: int, heavy: int = HEAVY) -> DataFrame:
    """The rows of a stored ``align`` without ``pairs`` and ``times``, with what the counts of all documents say of their links.

    ``count_sum`` adds the count of its pair for every link; ``n_best`` is the number of links whose
    pair is the most frequent one, or among them, of its id of A.
    """
    counts = stored(count_pairs(aligned), "pair-counts")
    id_a = F.floor(F.col("pair") / n_ids_b)
    best = counts.groupBy(id_a.alias("id_a")).agg(F.max("n").alias("most"))  # one row for each id of a vocabulary
    counts = stored(counts.join(F.broadcast(best), id_a == best["id_a"]).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "best-pairs")
    # Pairs in at least 2 ** k documents, for the least k that leaves few enough.
    length = F.length(F.bin("n")) - 1
    least, total = 0, 0
    for power, n in sorted(counts.groupBy(length.alias("power")).count().collect(), reverse=True):
        total += n
        if total > heavy:
            least = power + 1
            break
    common = counts.filter(F.col("n") >= 2**least).sort("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        pairs = np.append(pairs, -1)
        for batch in batches:
            lists = batch.column("pairs")
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            at = np.searchsorted(pairs[:-1], own)
            known = pairs[at] == own
            found = at[known]

            def sums(values: np.ndarray) -> np.ndarray:
                total = np.zeros(len(lists), np.int64)
                np.add.at(total, text[known], values)
                return total

            cuts = np.searchsorted(text[~known], np.arange(len(lists) + 1)).astype(np.int32)
            rest = [pa.ListArray.from_arrays(cuts, x[~known]) for x in (own, times)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sums(best[found] * times[known])), pa.array(sums(counts[found] * times[known])), *rest],
                [*kept, "n_best", "count_sum", "rest", "rest_times"],
            )

    columns = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    summed = stored(
        aligned.mapInArrow(weighed, f"{columns}, n_best long, count_sum long, rest array<long>, rest_times array<int>")
        .withColumn("row", F.monotonically_increasing_id()),
        "weighed-links",
    )
    rare = summed.select("row", F.explode(F.arrays_zip("rest", "rest_times")).alias("x")).select("row", F.col("x.rest").alias("pair"), F.col("x.rest_times").alias("times"))
    rare = rare.join(counts.filter(F.col("n") < 2**least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more")
    )
    total = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", F.col("more_best")), ("count_sum", F.col("more")))]
    return summed.join(rare, "row", "left").select(*kept, *total)


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of all documents aligned with sentencepiece ids; of the groups of a document, their digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_file, piece_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align(documents(spark, tables_dir), byte_file, piece_file).withColumn("groups_sha256", digest).drop("groups")
    n_ids_b = len(two_tokenizers(byte_file, piece_file).bytes_b)
    return with_link_counts(stored(aligned, "aligned-tokens"), n_ids_b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
