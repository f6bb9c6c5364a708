"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Tasks see their rows as Arrow batches. The functions here hash the words of a
slice of a batch in a few array operations, without a Python string for each
word. A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

IN_WORD = np.ones(256, np.uint8)
IN_WORD[[9, 10, 11, 12, 13, 32]] = 0
#: Words without punctuation: letters, digits, and the bytes of all other alphabets.
BARE = np.array([chr(i).isalnum() if i < 128 else True for i in range(256)], np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
PLACE_CODE = mix(np.arange(1001, 1257, dtype=np.uint64) * ODD) | np.uint64(1)


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` holds those from ``splits[i]`` to ``splits[i + 1]``,
    and word ``j`` is ``data[starts[j]:ends[j]]``. The text itself begins at ``data[texts[i]]``."""

    hashes: np.ndarray
    splits: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def hash_spans(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each of the spans of one byte or more that stand one after the other in ``letters``."""
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    codes = PLACE_CODE[place & 255]
    if lengths.max() > 256:
        codes = codes * ((place >> 8).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    sums = np.add.reduceat(BYTE_CODE[letters] * codes, first)
    return mix(sums + lengths.astype(np.uint64) * ODD)


def hash_words(texts: pa.Array, lower: bool = False, in_word: np.ndarray = IN_WORD) -> Words:
    """The words of all texts; ``in_word`` tells for each byte whether words hold it (a space must not be one)."""
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), " ", "")  # no word runs on into the next text
    wide = pa.types.is_large_string(closed.type)
    _, offsets, data = closed.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[closed.offset : closed.offset + len(closed) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(closed) else np.empty(0, np.uint8)
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=np.uint8(0), append=np.uint8(0)))
    starts, ends = edges[::2], edges[1::2]
    splits = np.searchsorted(starts, offsets - offsets[0])
    if not len(starts):
        return Words(np.empty(0, np.uint64), splits, data, starts, ends, offsets[:-1] - offsets[0])
    letters = data[inside.view(bool)]
    if lower:
        letters = LOWER[letters]
    return Words(hash_spans(letters, ends - starts), splits, data, starts, ends, offsets[:-1] - offsets[0])


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of ``width`` consecutive words for each place where so many follow."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = (total + hashes[i : i + n]) * ODD
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with about ``most`` bytes of text each; ``column`` holds the texts or their sizes."""
    sizes = batch.column(column)
    sizes = pc.fill_null(sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to
