"""Find benchmark items in documents, also reworded ones.

Latent semantic retrieval: a randomised singular value decomposition of the
benchmark's TF-IDF passages gives every passage a short vector. Each group of at
most ``RANK`` items has a latent space of its own, with as many dimensions as items,
so that no part of an item's weight is lost however large the benchmark is. Items longer than
``PIECE`` words lie there in pieces, since a short passage can't be close to a long item. Documents are
cut into overlapping passages, and a passage whose vector is close to an item's
is a candidate. Candidates are checked word by word: the longest common
subsequence with the item must cover most of the item, and most of its answer,
which is its last part unless the benchmark has a column ``answer``.

Document frequencies are counted over the whole corpus. Passages with hardly
any weight on words of the benchmark can't be close to an item and aren't
projected. Items are searched in blocks of at most ``ITEMS``, all groups of a block in one
pass over the documents, so that what tasks receive has a bounded size.

Defined results: null and blank texts, of items too, match nothing; repeated rows are
reported alike; an empty table or benchmark gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.llm.words import Words, hash_words, slices

#: Words of a passage and from one passage to the next.
PASSAGE, STEP = 32, 16
#: Most words of an item that are compared with a passage as one.
PIECE = 64
#: Items or pieces that share a latent space, and its dimensions, at most; items searched at once, and characters of them after which a block ends.
RANK, ITEMS, ITEM_CHARS = 256, 5000, 2_000_000
#: Least cosine of a candidate; least share of an item and of its answer found in order.
CLOSE, COVERED, ANSWERED = 0.3, 0.6, 0.5
#: Share of an item's words that its answer has, where the benchmark has no answers.
ANSWER_PART = 4


class Group(NamedTuple):
    """``vectors`` projects TF-IDF weights of the group's ``words``, places among those of the index, to the latent
    space that ``items`` lie in; ``first`` is the number of the first item."""

    words: np.ndarray
    vectors: np.ndarray
    items: np.ndarray
    first: int


class Index(NamedTuple):
    """A block of items: its ``words`` (sorted hashes) with their weights, and pieces of items in groups.
    ``pieces`` has the item of each piece and the piece's first word in it."""

    words: np.ndarray
    idf: np.ndarray
    unknown_idf: float
    groups: list[Group]
    pieces: list[tuple[int, int]]
    ids: list[int]
    texts: list[np.ndarray]
    answers: list[np.ndarray]


def lower_words(texts: pa.Array) -> Words:
    """Words without regard to case, in any alphabet."""
    return hash_words(pc.utf8_lower(texts))


def document_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each of ``words`` (sorted hashes) occurs, and the number of documents."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(len(words) + 1, np.int64), 0
        for batch in batches:
            for few in slices(batch, "text"):
                own = lower_words(few.column("text"))
                at = np.minimum(np.searchsorted(words, own.hashes), len(words) - 1)
                known = words[at] == own.hashes
                owner = np.repeat(np.arange(few.num_rows), np.diff(own.splits))
                pairs = np.unique(owner[known] * len(words) + at[known])
                seen[:-1] += np.bincount(pairs % len(words), minlength=len(words))
                n += few.num_rows
        seen[-1] = n
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["word", "n"])

    total = np.zeros(len(words) + 1, np.int64)
    for word, n in docs.select("text").mapInArrow(local, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        total[word] = n
    return total[:-1], int(total[-1])


def randomised_svd(matrix: np.ndarray, rounds: int = 3) -> np.ndarray:
    """The leading right singular vectors of a matrix, as many as it has rows or columns."""
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((matrix.shape[1], min(matrix.shape))))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return basis


def latent_spaces(spark: SparkSession, items: list[tuple[np.ndarray, np.ndarray]]) -> list[Group]:
    """Groups of items that are given by their words and weights; a task decomposes one group at a time."""
    groups = [items[i : i + RANK] for i in range(0, len(items), RANK)]
    rows = [(i, [len(x) for x, _ in g], np.concatenate([x for x, _ in g]).tolist(), np.concatenate([x for _, x in g]).tolist()) for i, g in enumerate(groups)]

    def decomposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nth, lengths, places, weights in zip(*[x.to_pylist() for x in batch.columns]):
                words, column = np.unique(places, return_inverse=True)
                matrix = np.zeros((len(lengths), len(words)))
                matrix[np.repeat(np.arange(len(lengths)), lengths), column] = weights
                vectors = randomised_svd(matrix)
                placed = matrix @ vectors
                placed /= np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
                found = [x.tobytes() for x in (words, vectors.astype(np.float32), placed.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([pa.array([nth]), *[pa.array([x], pa.binary()) for x in found]], ["nth", "words", "vectors", "items"])

    given = spark.createDataFrame(rows, "nth long, lengths array<long>, words array<long>, weights array<double>").repartition(len(rows))
    found = []
    for nth, words, vectors, placed in given.mapInArrow(decomposed, "nth long, words binary, vectors binary, items binary").toLocalIterator():
        words = np.frombuffer(words, np.int64)
        vectors = np.frombuffer(vectors, np.float32).reshape(len(words), -1)
        found.append(Group(words, vectors, np.frombuffer(placed, np.float32).reshape(-1, vectors.shape[1]), nth * RANK))
    return sorted(found, key=lambda group: group.first)


def build_index(docs: DataFrame, items: list[tuple[int, str, str | None]]) -> Index | None:
    """The index of a block of benchmark items ``(id, text, answer)``; none if they have no words."""
    words = lower_words(pa.array([x[1] for x in items], pa.string()))
    texts = [words.hashes[a:b] for a, b in zip(words.splits, words.splits[1:])]
    given = lower_words(pa.array([x[2] for x in items], pa.string()))
    answers = [given.hashes[a:b] if b > a else t[-max(1, len(t) // ANSWER_PART):] for a, b, t in zip(given.splits, given.splits[1:], texts)]
    filled = [i for i, text in enumerate(texts) if len(text)]
    if not filled:
        return None
    texts, answers, ids = [texts[i] for i in filled], [answers[i] for i in filled], [items[i][0] for i in filled]
    known = np.unique(np.concatenate(texts))
    seen, n_docs = document_frequencies(docs, known)
    idf = np.log((n_docs + 2) / (seen + 1))
    rows, pieces = [], []
    for i, text in enumerate(texts):
        cuts = np.linspace(0, len(text), -(-len(text) // PIECE) + 1).astype(int).tolist()
        pieces += [(i, first) for first in cuts[:-1]]
    for (i, first), (following, end) in zip(pieces, [*pieces[1:], (-1, 0)]):
        own, counts = np.unique(np.searchsorted(known, texts[i][first : end if following == i else None]), return_counts=True)
        weights = counts * idf[own]
        rows.append((own, weights / max(np.linalg.norm(weights), 1e-9)))
    return Index(known, idf, float(np.log(n_docs + 2)), latent_spaces(docs.sparkSession, rows), pieces, ids, texts, answers)


def common_subsequence(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence, with the places of ``one`` as the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    free = whole = (1 << len(one)) - 1
    for word in two.tolist():
        at = free & places.get(word, 0)
        free = ((free + at) | (free - at)) & whole
    return len(one) - free.bit_count()


def candidates(words: Words, index: Index) -> Iterator[tuple[int, int, int, float]]:
    """``text, start, piece, cosine`` of the passages that are close to a piece of an item, in the order of the texts for each piece.

    The cosine of a passage with any item of a group is at most the square root of the share
    that words of the group have in its squared weights, so others are passed over.
    """
    at = np.minimum(np.searchsorted(index.words, words.hashes), len(index.words) - 1)
    known = index.words[at] == words.hashes
    weights = np.where(known, index.idf[at], index.unknown_idf)
    upto = np.concatenate([[0.0], np.cumsum(weights**2)])
    lengths = np.diff(words.splits)
    count = np.where(lengths > 0, np.maximum(-(-(lengths - PASSAGE) // STEP), 0) + 1, 0)
    text = np.repeat(np.arange(len(lengths)), count)
    starts = words.splits[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    ends = np.minimum(starts + PASSAGE, words.splits[text + 1])
    whole = upto[ends] - upto[starts]
    for group in index.groups:
        row = np.full(len(index.words), -1)
        row[group.words] = np.arange(len(group.words))
        row = np.where(known, row[at], -1)
        of_items = np.concatenate([[0.0], np.cumsum(np.where(row >= 0, weights**2, 0))])
        likely = np.flatnonzero((of_items[ends] - of_items[starts] >= CLOSE**2 * whole) & (of_items[ends] > of_items[starts]))
        for some in np.array_split(likely, len(likely) // 1000 + 1):
            if not len(some):
                continue
            lengths = ends[some] - starts[some]
            nth = np.repeat(np.arange(len(some)), lengths)
            places = np.arange(len(nth)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[some], lengths)
            nth, places = nth[row[places] >= 0], places[row[places] >= 0]
            parts = group.vectors[row[places]] * weights[places].astype(np.float32)[:, None]
            vectors = np.add.reduceat(parts, np.flatnonzero(np.diff(nth, prepend=-1)))
            cosines = vectors @ group.items.T / np.sqrt(whole[some])[:, None]
            for i, item in np.argwhere(cosines >= CLOSE).tolist():
                yield int(text[some[i]]), int(starts[some[i]]), group.first + item, float(cosines[i, item])


def surroundings(start: int, first: int, length: int) -> tuple[int, int, int]:
    """Where an item of so many words may stand if the passage at ``start`` is close to its piece from word ``first`` on:
    first and last place, and how far apart two passages must be for it to stand elsewhere."""
    if length <= PIECE:
        return start - length, start + PASSAGE + length, 1
    apart = max(PIECE, length // 4)  # words may have been put in or left out before the piece
    return start - first - 2 * apart, start - first + length + 2 * apart, apart


def search(docs: DataFrame, index: Index) -> DataFrame:
    """``doc_id, item_id, covered, answered, cosine``: the best match of each item in each document."""
    names = ["doc_id", "item_id", "covered", "answered", "cosine"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text"):
                words = lower_words(few.column("text"))
                best: dict[tuple[int, int], tuple] = {}
                seen: set[tuple[int, int, int]] = set()
                for doc, start, piece, cosine in candidates(words, index):
                    item, first = index.pieces[piece]
                    text, answer = index.texts[item], index.answers[item]
                    begin, end, apart = surroundings(start, first, len(text))
                    if (doc, item, begin // apart) in seen:
                        continue
                    seen.add((doc, item, begin // apart))
                    near = words.hashes[max(words.splits[doc], begin) : max(words.splits[doc], min(words.splits[doc + 1], end))]
                    covered = common_subsequence(text, near) / len(text)
                    if covered >= COVERED and covered > best.get((doc, item), (0,))[0]:
                        best[doc, item] = (covered, common_subsequence(answer, near) / len(answer), cosine)
                ids = few.column("doc_id").to_pylist() if best else []
                rows = [(ids[doc], index.ids[item], *x) for (doc, item), x in best.items() if x[1] >= ANSWERED]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, "doc_id long, item_id long, covered double, answered double, cosine double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All matches of benchmark items (``item_id, text`` and perhaps ``answer``) in the documents."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col("item_id").cast("long"), "text", answer).toLocalIterator()
    matches = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double, answered double, cosine double")
    block: list[tuple] = []
    chars = 0
    for row in rows:
        block.append(tuple(row))
        chars += len(row[1] or "")
        if len(block) == ITEMS or chars >= ITEM_CHARS:
            matches, block, chars = _with_block(matches, docs, block), [], 0
    return _with_block(matches, docs, block) if block else matches


def _with_block(matches: DataFrame, docs: DataFrame, block: list[tuple]) -> DataFrame:
    index = build_index(docs, block)
    return matches.union(search(docs, index)) if index else matches


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaking, docs["doc_id"] == leaking["leaking_id"], "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
