"""Remove passages that an earlier document already has.

A word goes if a window of 13 consecutive words around it also occurs in a
document with a smaller id. Windows are judged on the input alone.

Passages that many documents share are reference text: they are found in a
sample of documents, and a suffix automaton of them, whose size is bounded, is
sent to every task. Each document is streamed through it, and where the length
of the current match reaches a whole window, the automaton's state names the
window. One small table then holds the first document of each such window. So
the most frequent windows, which would all meet in a few tasks, are never shuffled.

The other windows are too many for any automaton that could be sent around: the
reference for them is the whole corpus. Their hashes go to buckets, chosen by the
least of the short word sequences in a window, so that neighbouring windows mostly travel together. A bucket
finds the first document of each window and answers with one row for each stretch of
windows that an earlier document has, however many buckets there are.

Defined results: a null or blank text has no words, and the digest of its kept words is that of
an empty text; rows with equal ids count as one document, whose own repeats stay, also if their texts differ;
rows with a null id come before all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.llm.words import Words, hash_words, mix, runs, slices

WINDOW = 13
#: Reference text is looked for in so many documents, of at most so many bytes each,
SAMPLE_ROWS, SAMPLE_BYTES = 8000, 100_000
#: as windows that this share of them has, and at least so many.
COMMON_SHARE, COMMON_LEAST = 0.002, 8
#: Words of reference text at most; the most frequent windows come first.
REFERENCE_WORDS = 50_000
#: Words of the sequences that choose a window's bucket.
SHORT = 3
#: Windows that one bucket compares, on average.
WINDOWS_TOGETHER = 1_000_000
NO_ID = -(2**63)


class SuffixAutomaton:
    """Of several word sequences; matches never run over the end of one."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)

    def _state(self, after: dict[int, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to from ``state``, holding nothing longer than that way."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(dict(self.next[to]), self.link[to], self.length[state] + 1)
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def windows(self, words: list[int], width: int) -> Iterator[tuple[int, int]]:
        """``start, state`` of each window of ``words`` in the reference; equal windows have equal states."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= width:  # the state of the last ``width`` words alone
                state = self.link[state]
                matched = self.length[state]
            if matched >= width:
                yield i + 1 - width, state


def common_passages(docs: DataFrame) -> list[list[int]]:
    """Word hashes of passages that many documents of a sample share."""
    rows = docs.count()
    picked = docs.filter(F.octet_length("text") <= SAMPLE_BYTES).select("text").sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=5)
    texts = pa.array([r[0] for r in picked.collect()], pa.string())
    batch, windows, passages = pa.RecordBatch.from_arrays([texts], ["text"]), [], []
    for few in slices(batch, "text"):
        words = hash_words(few.column(0))
        windows += [np.unique(runs(words.hashes[a:b], WINDOW)) for a, b in zip(words.splits, words.splits[1:])]
    if not windows:
        return []
    found, counts = np.unique(np.concatenate(windows), return_counts=True)
    often = counts >= max(COMMON_LEAST, COMMON_SHARE * len(texts))
    common = set(found[often][np.argsort(-counts[often], kind="stable")][:REFERENCE_WORDS].tolist())
    for few in slices(batch, "text"):
        words = hash_words(few.column(0))
        for a, b in zip(words.splits, words.splits[1:]):
            own = runs(words.hashes[a:b], WINDOW)
            new = [i for i in np.flatnonzero(np.isin(own, list(common))) if own[i] in common] if common else []
            for first, last in _spans(np.array(new, np.int64)):
                passages.append(words.hashes[a + first : a + last + WINDOW].tolist())
                common.difference_update(own[first : last + 1].tolist())
    held, kept = 0, []
    for passage in passages:
        if held + len(passage) > REFERENCE_WORDS:
            break
        held += len(passage)
        kept.append(passage)
    return kept


def _spans(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    if len(places):
        cuts = np.flatnonzero(np.diff(places) > 1)
        yield from zip(places[np.insert(cuts + 1, 0, 0)].tolist(), places[np.append(cuts, len(places) - 1)].tolist())


class Reference:
    """The automaton, and the quick test that sends only likely stretches of a document through it."""

    def __init__(self, passages: list[list[int]]):
        self.automaton = SuffixAutomaton(passages)
        self.known = np.unique(np.array([x for p in passages for x in p], np.uint64))

    def windows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``starts, states`` of the windows of a document that are in the reference."""
        found = []
        if len(self.known) and len(hashes) >= WINDOW:
            near = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            for first, last in _spans(np.flatnonzero(self.known[near] == hashes)):
                if last - first >= WINDOW - 1:
                    found += [(first + at, state) for at, state in self.automaton.windows(hashes[first : last + 1].tolist(), WINDOW)]
        starts, states = zip(*found) if found else ((), ())
        return np.array(starts, np.int64), np.array(states, np.int64)


def bucket_of_windows(hashes: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """The bucket of each of the ``n`` windows of a document."""
    short = runs(hashes, SHORT)
    least = short[:n].copy()
    for i in range(1, WINDOW - SHORT + 1):
        np.minimum(least, short[i : i + n], out=least)
    return (((mix(least) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def by_byte(numbers: np.ndarray) -> bytes:
    """First bytes first, then second bytes, and so on: numbers of similar size compress well in this order."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def each_text(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray, Words, int]]:
    """``doc_id``, word hashes, and where to find the words themselves."""
    for few in slices(batch, "text"):
        words = hash_words(few.column("text"))
        for i, doc_id in enumerate(few.column("doc_id").to_pylist()):
            yield NO_ID if doc_id is None else doc_id, words.hashes[words.splits[i] : words.splits[i + 1]], words, int(words.splits[i])


def first_holders(docs: DataFrame, reference: Reference) -> dict[int, int]:
    """The least document id of each reference window; at most one entry for each state."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[int, int] = {}
        for batch in batches:
            for doc_id, hashes, _, _ in each_text(batch):
                for state in reference.windows(hashes)[1].tolist():
                    if first.get(state, doc_id) >= doc_id:
                        first[state] = doc_id
        yield pa.RecordBatch.from_arrays([pa.array(list(first), pa.int64()), pa.array(list(first.values()), pa.int64())], ["state", "doc_id"])

    if not len(reference.known):
        return {}
    return dict(map(tuple, docs.mapInArrow(local, "state long, doc_id long").groupBy("state").agg(F.min("doc_id")).collect()))


def later_windows(docs: DataFrame, reference: Reference, buckets: int) -> DataFrame:
    """``doc_id, start, n, total``: stretches of ``n`` windows that an earlier document has too, and the sum of their keys.

    Windows of the reference are left out. Documents travel in slices, one row for each slice and bucket.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text", 8 << 20):
                found = []
                for doc_id, hashes, _, _ in each_text(few):
                    keys = runs(hashes, WINDOW)
                    other = np.ones(len(keys), bool)
                    other[reference.windows(hashes)[0]] = False
                    if other.any():
                        at = np.flatnonzero(other)
                        bucket = bucket_of_windows(hashes, len(keys), buckets)[at]
                        new = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
                        found.append((keys[at], bucket.astype(np.int32), np.full(len(new), doc_id), at[new].astype(np.int32), np.diff(new, append=len(at)).astype(np.int32), bucket[new]))
                if not found:
                    continue
                keys, bucket, ids, starts, counts, of_stretch = (np.concatenate(x) for x in zip(*found))
                del found
                order, stretches = np.argsort(bucket, kind="stable"), np.argsort(of_stretch, kind="stable")
                keys, bucket, ids, starts, counts = keys[order], bucket[order], ids[stretches], starts[stretches], counts[stretches]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                ends = np.searchsorted(np.cumsum(counts), np.append(cuts, len(keys)))  # stretches before each bucket
                ends[1:] += 1
                rows = [
                    (int(bucket[a]), keys[a:b].tobytes(), by_byte(ids[i:j]), by_byte(starts[i:j]), by_byte(counts[i:j]))
                    for a, b, i, j in zip(cuts, [*cuts[1:], len(keys)], ends, ends[1:])
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 4))], ["bucket", "window_keys", "ids", "starts", "counts"])

    def answered(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("window_keys").to_pylist()), np.uint64)
        ids, starts, counts = (
            np.concatenate([from_bytes(x, kind) for x in table.column(name).to_pylist()]) for name, kind in (("ids", np.int64), ("starts", np.int32), ("counts", np.int32))
        )
        owner = np.repeat(ids, counts)
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1]))
        first = np.repeat(np.minimum.reduceat(owner[order], cuts), np.diff(cuts, append=len(keys)))
        later = np.empty(len(keys), bool)
        later[order] = first < owner[order]
        stretch = np.repeat(np.arange(len(ids)), counts)
        begins = later & ((np.diff(stretch, prepend=-1) != 0) | ~np.insert(later[:-1], 0, False))
        ends = later & ((np.diff(stretch, append=len(ids)) != 0) | ~np.append(later[1:], False))
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.cumsum(np.append(np.uint64(0), keys))
        of = stretch[begins]
        place = starts[of] + begins - (np.cumsum(counts) - counts)[of]
        return pa.table({"doc_id": ids[of], "start": place.astype(np.int64), "n": ends - begins, "total": (sums[ends] - sums[begins]).view(np.int64)})

    rows = docs.mapInArrow(sent, "bucket long, window_keys binary, ids binary, starts binary, counts binary")
    return rows.groupBy("bucket").applyInArrow(answered, "doc_id long, start long, n long, total long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: the words that no earlier document has in a common window."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    reference = Reference(common_passages(docs))
    holders = first_holders(docs, reference)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = size // (6 * WINDOWS_TOGETHER) + 1
    answers = later_windows(docs, reference, buckets).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "n", "total")).alias("answers"))
    asked = docs.join(answers, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("of"), "left").select("doc_id", "text", "answers")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text"):
                rows = []
                for (doc_id, hashes, words, base), answers in zip(each_text(few), few.column("answers").to_pylist()):
                    starts, states = reference.windows(hashes)
                    gone = [s for s, state in zip(starts.tolist(), states.tolist()) if holders[state] < doc_id]
                    sums = np.cumsum(np.append(np.uint64(0), runs(hashes, WINDOW))) if answers else None
                    for answer in answers or ():
                        start, end = answer["start"], answer["start"] + answer["n"]
                        if end < len(sums) and int((sums[end] - sums[start]).view(np.int64)) == answer["total"]:  # else it is for another text with this id
                            gone += range(start, end)
                    cover = np.zeros(len(hashes) + 1, np.int64)
                    if gone:
                        np.add.at(cover, gone, 1)
                        np.add.at(cover, np.array(gone) + WINDOW, -1)
                    kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0) + base
                    text = b" ".join([words.data[a:b].tobytes() for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())])
                    rows.append((None if doc_id == NO_ID else doc_id, len(hashes), len(hashes) - len(kept), text.decode()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept_text"])

    return asked.mapInArrow(cleaned, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return remove_repeats(documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
