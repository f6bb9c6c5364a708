"""Score texts with language models trained on the corpus.

Two scores are given for each document, both learned from the training
documents only: the probability of its words by how often each occurs, and the
probability of its subword ids under a causal self-attention model (see
``attention``), which reads the text in overlapping windows.

Word counts are too many to send around. Tasks keep the ``COMMON`` most frequent words
to themselves; all others go to buckets by hash, and each bucket counts its words
and answers with one sum for each document that has some. So no bucket receives a word that most
documents hold. Questions and answers travel in rows of many documents.

The attention model learns from all training documents, long ones too. In each of ``PASSES``
passes every task trains a copy of the model on its own documents, and the copies are averaged.
Texts are encoded once; the passes and the scoring read their stored ids.

Defined results: a null text counts as an empty one, which is the end token alone; repeated rows are
scored alike and each counts in training; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import attention
from orderlens.llm.subwords import subwords
from orderlens.llm.text import documents, stored
from orderlens.llm.words import hash_words, slices

#: Words counted in every task, and training documents that they are chosen on.
COMMON, SAMPLE_ROWS = 4096, 600
#: Bytes of a sampled document at most.
SAMPLE_BYTES = 50_000
#: Times that the attention model sees each training document, and pieces in which its copies are averaged.
PASSES, PIECES = 2, 32
#: Word occurrences that one bucket counts, on average.
WORDS_TOGETHER = 4_000_000
#: Ids are below this; the last one, which no text contains, begins and ends each text.
IDS = 50257
EDGE = IDS - 1


class Counts(NamedTuple):
    """Over the training documents."""

    common: np.ndarray
    of_common: np.ndarray
    of_ids: np.ndarray
    words: int
    documents: int


def numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 16-bit numbers of a binary column one after the other, and how many each row has."""
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 2
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").astype(np.int64), lengths


def look_up(sorted_words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hashes`` are known, and where those that are."""
    if not len(sorted_words):
        return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(sorted_words, hashes), len(sorted_words) - 1)
    known = sorted_words[at] == hashes
    return known, at[known]


def encoded(docs: DataFrame, common: np.ndarray, tokenizer_file: str) -> DataFrame:
    """Each document with its size in bytes, its number of words and the end, the places of its words in ``common``, and its subword ids between two edges."""
    edge = np.array([EDGE], "<u2").tobytes()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text"):
                words = hash_words(few.column("text"), lower=True)
                known, at = look_up(common, words.hashes)
                cuts = np.concatenate([[0], np.cumsum(known)])[words.splits] * 2
                places = at.astype("<u2").tobytes()
                ids = subwords(tokenizer_file).encode(few.column("text"), words)
                columns = [
                    *[few.column(x) for x in ("doc_id", "row_key", "held_out")], pc.binary_length(few.column("text")).cast("int64"), pa.array(np.diff(words.splits) + 1),
                    pa.array([places[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()), pa.array([edge + x + edge for x in ids], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "held_out", "size", "n_tokens", "common", "ids"])

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, held_out boolean, size long, n_tokens long, common binary, ids binary"
    return stored(docs.select("doc_id", "row_key", "held_out", "text").mapInArrow(local, columns), "subword-ids")


def count_corpus(texts: DataFrame, common: np.ndarray) -> Counts:
    """Counts of common words and of subword ids in encoded documents; a task returns one row for each."""
    size = len(common)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + IDS + 2, np.int64)
        for batch in batches:
            for few in slices(batch, "size"):
                total[:size] += np.bincount(numbers(few.column("common"))[0], minlength=size)
                total[size : size + IDS] += np.bincount(numbers(few.column("ids"))[0], minlength=IDS)
                total[-2:] += pc.sum(few.column("n_tokens")).as_py() - few.num_rows, few.num_rows
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    total = np.zeros(size + IDS + 2, np.int64)
    learned = texts.filter("not held_out").select("size", "n_tokens", "common", "ids")
    for place, n in learned.mapInArrow(local, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    of_ids = total[size : size + IDS]
    of_ids[EDGE] -= total[-1]  # each text begins with one that isn't predicted
    return Counts(common, total[:size], of_ids, int(total[-2]), int(total[-1]))


def fit_attention(texts: DataFrame, of_ids: np.ndarray) -> attention.Model:
    """The attention model, trained where the encoded training documents are.

    A number of the model moves by the mean of its moves in all tasks, weighted by the squared
    slopes that it met there, so an id that few tasks have seen learns as much from them.
    """
    model = attention.untrained(of_ids)
    texts = texts.filter("not held_out").select("size", "ids").coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    flat = lambda parts: np.concatenate([x.ravel() for x in parts])

    def averaged(table: pa.Table) -> pa.Table:
        moved, weight = (sum(np.frombuffer(x, np.float32).astype(np.float64) for x in table.column(c).to_pylist()) for c in ("moved", "weight"))
        return pa.table({"piece": table.column("piece")[:1], "moved": pa.array([(moved / np.maximum(weight, 1e-30)).astype(np.float32).tobytes()], pa.binary())})

    for _ in range(PASSES):

        def learned(batches: Iterator[pa.RecordBatch], model: attention.Model = model) -> Iterator[pa.RecordBatch]:
            learner = attention.Learner(model)
            for batch in batches:
                for few in slices(batch, "size", 1 << 20):
                    learner.learn(*numbers(few.column("ids")))
            weight = flat(learner.squares)
            moved = (flat(learner.model[:3]) - flat(model[:3])) * weight
            for i, (a, b) in enumerate(zip(np.array_split(moved, PIECES), np.array_split(weight, PIECES))):
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([a.tobytes()], pa.binary()), pa.array([b.tobytes()], pa.binary())], ["piece", "moved", "weight"])

        rows = texts.mapInArrow(learned, "piece long, moved binary, weight binary").groupBy("piece").applyInArrow(averaged, "piece long, moved binary").collect()
        if rows:
            moved = np.concatenate([np.frombuffer(r.moved, np.float32) for r in sorted(rows, key=lambda r: r.piece)])
            cuts = np.cumsum([x.size for x in model[:3]])[:-1]
            model = attention.Model(*[x + y.reshape(x.shape) for x, y in zip(model[:3], np.split(moved, cuts))], model.tree)
    return model


def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def rare_answers(docs: DataFrame, counts: Counts) -> DataFrame:
    """The sums over documents' rare words in each bucket, one row for each bucket and part of the documents.

    ``n_distinct`` adds up to the number of different rare words in training documents.
    """
    buckets = counts.words // WORDS_TOGETHER + 1

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for few in slices(batch, "text", 8 << 20):
                words = hash_words(few.column("text"), lower=True)
                rare = ~look_up(counts.common, words.hashes)[0]
                owner = np.repeat(np.arange(few.num_rows), np.diff(words.splits))[rare]
                keys = words.hashes[rare]
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                keys, owner, bucket = keys[order], owner[order], bucket[order].astype(np.int64)
                row_keys, held = (few.column(x).to_numpy(zero_copy_only=False) for x in ("row_key", "held_out"))
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                rows = []
                for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                    of = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                    own = owner[a:b][of]
                    rows.append((int(bucket[a]), part, keys[a:b].tobytes(), row_keys[own].tobytes(), np.diff(of, append=b - a).astype(np.int32).tobytes(), held[own].astype(np.uint8).tobytes()))
                part += 1
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), *[pa.binary()] * 4))], ["bucket", "part", "words", "row_keys", "counts", "held"])

    def answered(table: pa.Table) -> pa.Table:
        words, lengths, held = joined(table, "words", np.uint64), joined(table, "counts", np.int32), joined(table, "held", np.uint8)
        order = np.argsort(words, kind="stable")
        cuts = np.flatnonzero(np.diff(words[order], prepend=~words[order][:1]))
        seen = np.add.reduceat((np.repeat(held, lengths)[order] == 0).astype(np.int64), cuts)
        each = np.empty(len(words), np.int64)
        each[order] = np.repeat(seen, np.diff(cuts, append=len(words)))
        starts = np.cumsum(lengths) - lengths
        logs, known = np.add.reduceat(np.log10(each + 1.0), starts), np.add.reduceat(each > 0, starts, dtype=np.int32)
        ends = np.cumsum(pc.binary_length(table.column("held")).to_numpy())
        by_part = lambda sums: pa.array([sums[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())
        distinct = np.zeros(len(ends), np.int64)
        distinct[0] = np.count_nonzero(seen)
        return pa.table({"part": table.column("part"), "row_keys": table.column("row_keys"), "logs": by_part(logs), "n_known": by_part(known), "n_distinct": distinct})

    asked = docs.select("row_key", "held_out", "text").mapInArrow(sent, "bucket long, part long, words binary, row_keys binary, counts binary, held binary")
    return asked.groupBy("bucket").applyInArrow(answered, "part long, row_keys binary, logs binary, n_known binary, n_distinct long")


def rare_words(docs: DataFrame, counts: Counts) -> DataFrame:
    """``row_key, logs, n_known, n_distinct``: the answers of all buckets added up for each document."""

    def added(table: pa.Table) -> pa.Table:
        row_keys, at = np.unique(joined(table, "row_keys", np.int64), return_inverse=True)
        distinct = np.zeros(len(row_keys), np.int64)
        distinct[0] = pc.sum(table.column("n_distinct")).as_py()
        known = np.bincount(at, joined(table, "n_known", np.int32)).astype(np.int64)
        return pa.table({"row_key": row_keys, "logs": np.bincount(at, joined(table, "logs", np.float64)), "n_known": known, "n_distinct": distinct})

    sums = rare_answers(docs, counts).groupBy("part").applyInArrow(added, "row_key long, logs double, n_known long, n_distinct long")
    return sums.groupBy("row_key").agg(*[F.sum(x).alias(x) for x in ("logs", "n_known", "n_distinct")])  # repeated rows may be in several parts


def score_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores for ``doc_id, text, held_out``; rows that are held out are scored but not learned from."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select("doc_id", "text", "held_out", F.xxhash64("doc_id", "text").alias("row_key"))
    learned = docs.filter("not held_out").filter(F.octet_length("text") <= SAMPLE_BYTES)
    picked = learned.select("text").sample(min(1.0, 1.2 * SAMPLE_ROWS / max(docs.count(), 1)), seed=13).limit(SAMPLE_ROWS).collect()
    sample = pa.array([r[0] for r in picked], pa.string())
    found, often = np.unique(hash_words(sample, lower=True).hashes, return_counts=True)
    common = np.sort(found[np.argsort(-often, kind="stable")][:COMMON])
    texts = encoded(docs, common, tokenizer_file)
    counts = count_corpus(texts, common)
    model = fit_attention(texts, counts.of_ids)

    rare = stored(rare_words(docs, counts), "rare-words")
    distinct = rare.agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0] + np.count_nonzero(counts.of_common) + (counts.documents > 0)
    tokens = counts.words + counts.documents
    each = float(np.log10(tokens + distinct + 1))
    logs_of_common = np.log10(counts.of_common + 1.0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "size", 1 << 20):
                at, n_common = numbers(few.column("common"))
                owner = np.repeat(np.arange(few.num_rows), n_common)
                logs = np.bincount(owner, logs_of_common[at], few.num_rows) + np.log10(counts.documents + 1.0)
                n_known = np.bincount(owner, counts.of_common[at] > 0, few.num_rows).astype(np.int64) + (counts.documents > 0)
                columns = [*[few.column(x) for x in ("doc_id", "row_key", "held_out", "n_tokens")], *map(pa.array, (n_known, logs, attention.score(model, *numbers(few.column("ids")))))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "held_out", "n_tokens", "own_known", "own_logs", "score"])

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, held_out boolean, n_tokens long, own_known long, own_logs double, score double"
    scores = texts.mapInArrow(scored, columns)
    copies = F.count("*").over(Window.partitionBy("row_key"))  # repeated rows have been added up
    joined = scores.withColumn("copies", copies).join(rare.drop("n_distinct"), "row_key", "left")
    share = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0))
    return joined.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("own_known") + share("n_known")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("own_logs") + share("logs") - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored; about one in seven, chosen by a checksum of its id, is held out of the training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_texts(documents(spark, tables_dir).withColumn("held_out", held_out))
