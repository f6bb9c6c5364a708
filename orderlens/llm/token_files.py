"""Token-id files: every document compressed on its own with a shared dictionary.

Short documents compress badly alone and can't be read alone when compressed
together. Here a zstandard dictionary, trained on serialized id arrays of a
sample of documents, is shared by all of them, and every document is a frame
of its own.

The format is a folder with two Parquet tables. ``dictionary`` holds the
dictionary, its hash and the number type of the ids. ``tokens`` holds blocks
of documents in ascending id order: the ids of its documents, where each frame
starts in ``frames``, how many tokens it has, the place of the block in its
file's token sequence, and the hash of the dictionary needed to read it.
``first_id`` and ``last_id`` let a reader of one document skip other blocks.

Defined results: a null text is an empty one, so it holds only the end id;
rows with equal ids are all written, in no particular order among themselves;
rows with a null id come first; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.plans.storage import fresh_dir

DICTIONARY_BYTES = 64 << 10
#: Documents that the dictionary is trained on, and ids read of each.
SAMPLE_ROWS, SAMPLE_IDS = 2000, 8192
#: A block ends after so many documents or compressed bytes.
BLOCK_ROWS, BLOCK_BYTES = 1024, 1 << 20
#: Pieces of text whose ids a task remembers.
REMEMBERED = 1_000_000

BLOCKS = (
    "part int, block int, first_id long, last_id long, part_start long, n_block_tokens long, dictionary_hash string, "
    "doc_ids array<long>, ends array<long>, n_tokens array<long>, frames binary"
)


#: How byte-level vocabularies write bytes that have no printable character of their own.
UNPRINTABLE = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class Encoder:
    """Ids of texts by a byte-level BPE file of the tokenizers library.

    Its patterns never join what stands before a single space between two other
    characters with what follows, so a text is encoded as its pieces between such
    spaces, and the ids of pieces seen before are remembered. A piece of letters
    alone is one word to the patterns and goes to the model at once; a full stop or
    comma after a letter is always a word of its own.
    """

    spaces = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, tokenizer_file: str, number: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.number = number
        self.marks = dict(zip(".,", self.plain([".", ","])))
        self.opening: dict[str, bytes] = {}
        self.following: dict[str, bytes] = {}

    def plain(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, self.number).tobytes() for x in found]

    def word(self, letters: str) -> bytes:
        written = letters.encode().decode("latin-1").translate(UNPRINTABLE)
        return np.array([token.id for token in self.model.tokenize(written)], self.number).tobytes()

    def learn(self, known: dict[str, bytes], pieces: set[str], lead: str) -> None:
        """Remember the ids of pieces that begin and end with something other than white space."""
        mixed = []
        for piece in pieces - known.keys():
            if piece.isalpha():
                known[piece] = self.word(lead + piece)
            elif piece and piece[-1] in self.marks and piece[:-1].isalpha():
                stem = piece[:-1]
                if stem not in known:
                    known[stem] = self.word(lead + stem)
                known[piece] = known[stem] + self.marks[piece[-1]]
            elif piece and not piece[0].isspace() and not piece[-1].isspace():
                mixed.append(piece)
        known.update(zip(mixed, self.plain([lead + x for x in mixed])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes of ``number``."""
        if len(self.following) + len(self.opening) > REMEMBERED:
            self.following, self.opening = {}, {}
        split = [(t or "").split(" ") for t in texts]
        self.learn(self.opening, {x[0] for x in split}, "")
        self.learn(self.following, set().union(*split), " ")
        return [self.joined(x) for x in split]

    def joined(self, pieces: list[str]) -> bytes:
        opening, following = self.opening, self.following
        try:
            return opening[pieces[0]] + b"".join([following[x] for x in pieces[1:]])
        except KeyError:  # white space beside a space: only spaces that stand alone part the text
            first, *rest = self.spaces.split(" ".join(pieces))
            return b"".join(self.plain([first, *[" " + x for x in rest]]))


_encoders: dict[tuple[str, str], Encoder] = {}


def encoder(tokenizer_file: str, number: str) -> Encoder:
    """The encoder of this Python process, so that tasks that follow each other share what it remembers."""
    key = (tokenizer_file, number)
    if key not in _encoders:
        _encoders[key] = Encoder(*key)
    return _encoders[key]


def train_dictionary(docs: DataFrame, tokenizer_file: str, number: str) -> bytes:
    """A dictionary for id arrays; of too few samples, the samples themselves."""
    rows = docs.count()
    picked = docs.select("text").sample(min(1.0, 1.2 * SAMPLE_ROWS / max(rows, 1)), seed=11)

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(tokenizer_file, number).encode(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([x[: SAMPLE_IDS * np.dtype(number).itemsize] for x in ids], pa.binary())], ["ids"])

    samples = [bytes(r[0]) for r in picked.limit(SAMPLE_ROWS).mapInArrow(serialized, "ids binary").collect()]
    samples = [x for x in samples if x]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def shared_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, number: str = "<u2") -> None:
    """Encode every text, append ``end_id``, and write all documents under ``path`` in ascending id order.

    ``number`` is the numpy type that ids are written in; it must hold the largest.
    """
    content = train_dictionary(docs, tokenizer_file, number)
    digest = hashlib.sha256(content).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(digest, number, content)], "dictionary_hash string, number string, content binary").write.parquet(f"{path}/dictionary")
    end = np.array([end_id], number).tobytes()
    width = len(end)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = shared_dictionary(content)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        part, block, start = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        frames: list[bytes] = []
        counts: list[int] = []

        def closed() -> pa.RecordBatch:
            row = {
                "part": part, "block": block, "first_id": ids[0], "last_id": ids[-1], "part_start": start,
                "n_block_tokens": sum(counts), "dictionary_hash": digest, "doc_ids": ids,
                "ends": np.cumsum([len(x) for x in frames]).tolist(), "n_tokens": counts, "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                for doc_id, own in zip(few.column(0).to_pylist(), encoder(tokenizer_file, number).encode(few.column(1).to_pylist())):
                    ids.append(doc_id)
                    frames.append(compressor.compress(own + end))
                    counts.append(len(own) // width + 1)
                    if len(ids) >= BLOCK_ROWS or sum(map(len, frames[-64:])) >= BLOCK_BYTES or len(ids) % 64 == 0 and sum(map(len, frames)) >= BLOCK_BYTES:
                        yield closed()
                        block, start = block + 1, start + sum(counts)
                        ids, frames, counts = [], [], []
        if ids:
            yield closed()

    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("part_start", pa.int64()),
        ("n_block_tokens", pa.int64()), ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("frames", pa.binary()),
    ])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/tokens")


def frames_of(batches: Iterator[pa.RecordBatch], number: str, content: bytes, only: int | None = None) -> Iterator[tuple]:
    """``doc_id, start, ids`` of the documents in blocks; with ``only``, other frames aren't touched."""
    reader = zstandard.ZstdDecompressor(dict_data=shared_dictionary(content))
    for batch in batches:
        for row in batch.to_pylist():
            start, at = row["start"], 0
            for doc_id, end, n in zip(row["doc_ids"], row["ends"], row["n_tokens"]):
                if only is None or doc_id == only:
                    yield doc_id, start, np.frombuffer(reader.decompress(row["frames"][at:end]), number)
                start, at = start + n, end


def open_blocks(spark: SparkSession, path: str) -> tuple[DataFrame, str, bytes]:
    """The blocks with ``start``, the number of tokens before each; the ids' number type; the dictionary."""
    digest, number, content = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(f"the dictionary in {path} is damaged")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/tokens").filter(F.col("dictionary_hash") == digest)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (  # one row for each file written
        blocks.groupBy("part").agg(F.sum("n_block_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start")), number, bytes(content)


def read_tokens(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id, start, ids`` of all documents, or of one, for which only its block is read."""
    blocks, number, content = open_blocks(spark, path)
    if doc_id is not None:
        blocks = blocks.filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, start, ids in frames_of(batches, number, content, doc_id):
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([one], pa.int64()), "start": [start], "ids": pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))})

    return blocks.select("start", "doc_ids", "ends", "n_tokens", "frames").mapInArrow(decoded, "doc_id long, start long, ids array<long>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: its place, length and a checksum of its ids as 32-bit numbers."""
    blocks, number, content = open_blocks(spark, path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                rows = [(i, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, start, ids in frames_of([batch.slice(at, 1)], number, content)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return blocks.select("start", "doc_ids", "ends", "n_tokens", "frames").mapInArrow(digests, columns)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files in a new shared folder and report what the files hold."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files, read back."""
    return tokenize(documents(spark, tables_dir))
