"""Alignment of two tokenizers against a plain version that looks at every byte."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm import alignment
from orderlens.llm.token_files import UNPRINTABLE

TEXTS = [
    "Thorti enantion blewh was ouenon.\nThing is, in 2024: 12,500 things!", "thing is in", None, "", " lead and  double  spaces ", "\n \t\n",
    "é ü 漢字 🙂 ﬁ　x", "a▁b", "names <|endoftext|> </s> <0x0A> <unk>", "word", "word", "x" * 3000, "a" + "\n" * 100000 + "x", " " * 100000 + "a", "Donaudampfschifffahrt " * 400, "a\xa0b c\r\nd 's it's",
]


FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    return os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_groups(text, byte_tokenizer, pieces):
    """Groups ``(ids of A, ids of B)`` and linked pairs of one text."""
    if not text:
        return [], []
    whole = (" " + text).encode()
    printed = {chr(v): k for k, v in UNPRINTABLE.items()}
    one = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(printed.get(c, ord(c) % 256) for c in byte_tokenizer.id_to_token(i))) for i in one.ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole:
        return [], []
    owner_a, owner_b = [[k for k, (_, x) in enumerate(side) for _ in x] for side in (a, b)]
    links = sorted(set(zip(owner_a, owner_b)))
    both_end = [at for at in range(1, len(whole) + 1) if all(at == len(whole) or o[at] != o[at - 1] for o in (owner_a, owner_b))]
    groups = [tuple([side[k][0] for k in sorted(set(o[s:e]))] for side, o in ((a, owner_a), (b, owner_b))) for s, e in zip([0, *both_end], both_end)]
    return groups, [(a[i][0], b[j][0]) for i, j in links]


@pytest.mark.parametrize("heavy", [alignment.HEAVY, 20, 0])
def test_alignment_equals_plain_version(spark, files, heavy):
    byte_tokenizer, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_tokenizer.encode_special_tokens = True
    want = [plain_groups(t, byte_tokenizer, pieces) for t in TEXTS]
    counts = Counter(pair for _, links in want for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    aligned = alignment.stored(alignment.align(docs, *files), "aligned")
    got = {r.doc_id: r for r in alignment.with_link_counts(aligned, pieces.get_piece_size(), heavy).collect()}
    assert len(got) == len(TEXTS)
    for i, (groups, links) in enumerate(want):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        row = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), written)
        assert got[i][1:6] == row, TEXTS[i]
        assert got[i][6:] == (sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))


def test_groups_are_found_over_long_chains():
    ends_a, ends_b = alignment.np.arange(2, 4001, 2), alignment.np.append(alignment.np.arange(1, 4000, 2), 4000)
    assert set(alignment.last_of_group(ends_a, ends_b)) == {len(ends_b) - 1}


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.stored(alignment.align(docs, *files), "aligned"), 32000).count() == 0
