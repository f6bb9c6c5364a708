"""Subword ids of many texts at once, each different word encoded once.

The patterns of byte-level BPE never join a word with the white space after it. So a
text's ids are those of its words, each with the white space before it, and what is
left at the end. Words are told apart by hash, and only new ones go to the tokenizer.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.token_files import REMEMBERED, UNPRINTABLE, encoder
from orderlens.llm.words import IN_WORD, LOWER, Words, hash_spans, hash_words

#: Longer words, or white space as long, go to the tokenizers library with their whole text: they overflow the faster encoder.
LONGEST = 1000
#: White space beyond ASCII counts as part of a word here, but to the patterns it belongs to white space beside it. Such texts go there too.
OTHER_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
ODD_EDGE = rf"^{OTHER_SPACE}|{OTHER_SPACE}(?:[\x09-\x0D ]|$)"


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of spans, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Subwords:
    """Ids, as 16-bit numbers, of texts in lower case (A-Z only) by a byte-level BPE file of the tokenizers library."""

    words = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        self.whole = encoder(tokenizer_file, "<u2")
        printed = {chr(code): byte for byte, code in UNPRINTABLE.items()}
        special = self.whole.tokenizer.get_added_tokens_decoder()
        names = self.whole.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(printed.get(c, ord(c) & 255) for c in name): i for name, i in names.items() if i not in special}
        self.fast = tiktoken.Encoding("ranks", pat_str=self.words, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(x) for x in ranks]
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.counts, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u2")

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember the ids of words with the white space before them; ``keys`` are new and ascending."""
        bare = IN_WORD[data[starts]].view(bool)  # nothing before it, so a line feed keeps it apart from the word before
        lengths = ends - starts + bare
        letters = LOWER[data[np.maximum(spread(starts - bare, lengths), 0)]]
        ends = np.cumsum(lengths)
        letters[(ends - lengths)[bare]] = 10
        ids = self.fast.encode_to_numpy(letters.tobytes().decode(), disallowed_special=())
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        first = np.concatenate([[0], cuts[:-1]]) + bare
        at = np.searchsorted(self.keys, keys)
        self.first, self.counts = np.insert(self.first, at, first + len(self.ids)), np.insert(self.counts, at, cuts - first)
        self.keys, self.ids = np.insert(self.keys, at, keys), np.concatenate([self.ids, ids.astype("<u2")])

    def encode(self, texts: pa.Array, words: Words) -> list[bytes]:
        """The ids of each text; ``words`` are those of ``hash_words`` in lower case."""
        rows = np.repeat(np.arange(len(texts)), np.diff(words.splits))
        begins = np.concatenate([[0], words.ends[:-1]])[: len(rows)]
        begins = np.maximum(begins, words.texts[rows])
        odd = pc.fill_null(pc.match_substring_regex(texts, ODD_EDGE), False).to_numpy(zero_copy_only=False).copy()
        odd[rows[words.ends - begins > LONGEST]] = True
        text_ends = np.append(words.texts[1:], len(words.data)) - 1
        tails = np.where(np.diff(words.splits) > 0, np.append(words.ends, 0)[words.splits[1:] - 1], words.texts)
        odd |= text_ends - tails > LONGEST
        if odd.any():
            whole = iter(self.whole.encode(pc.ascii_lower(texts.filter(pa.array(odd))).to_pylist()))
            others = pc.if_else(pa.array(odd), "", texts)
            return [next(whole) if x else ids for x, ids in zip(odd, self.encode(others, hash_words(others, lower=True)))]

        keys = words.hashes.copy()
        unusual = np.flatnonzero((words.starts - begins != 1) | (words.data[begins] != 32))
        if len(unusual):
            lengths = (words.ends - begins)[unusual]
            keys[unusual] = ~hash_spans(LOWER[words.data[spread(begins[unusual], lengths)]], lengths)
        if len(self.keys) > REMEMBERED:
            self.forget()
        found, one, each = np.unique(keys, return_index=True, return_inverse=True)
        new = one[~np.isin(found, self.keys, assume_unique=True)] if len(self.keys) else one
        if len(new):
            self.learn(keys[new], words.data, begins[new], words.ends[new])
        at = np.searchsorted(self.keys, found)[each]
        counts = self.counts[at]
        ids = self.ids[spread(self.first[at], counts)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(counts)])[words.splits] * 2
        left = [words.data[a:b].tobytes().decode() for a, b in zip(tails, text_ends)]
        blank = {"": b""} | dict(zip(some := sorted(set(left) - {""}), self.whole.plain(some)))
        return [ids[a:b] + blank[x] for a, b, x in zip(cuts, cuts[1:], left)]


@functools.cache
def subwords(tokenizer_file: str) -> Subwords:
    """The encoder of this Python process, so that tasks that follow each other share what it remembers."""
    return Subwords(tokenizer_file)
