"""Find licence notices and the family they belong to.

A passage is classified by logistic regression on hashed word and word-pair
counts. The classes are the licence families and ordinary text. The probability
of a licence that a passage must reach is calibrated on ordinary paragraphs kept out of the
training, and it counts only if the passage also holds most of the
word pairs of a notice. Its family is the one whose notice it is nearest to among those with the same
telling words, such as Lesser, ShareAlike or the version; with other telling words it is ``unknown``.

Passages may run over the ends of lines, since notices are often wrapped, but not
over a blank line. Only those that hold enough word pairs of a notice can count, so
others aren't classified. Of passages that overlap, the one nearest to a notice counts.

The classifier is trained from labelled samples: variations of the notices
below, and up to ``ORDINARY`` paragraphs of the corpus. Every paragraph of every
document is then searched.

Defined results: null and empty texts have no paragraphs; repeated rows are
reported alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents
from orderlens.llm.words import BARE, hash_words, runs, slices

#: Short notices in common use, by family.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "isc": ("Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "mpl-2.0": ("Licensed under the Mozilla Public License, version 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}
#: Licences whose notices differ only in a name and a version.
GNU = {
    "gpl-2.0": ("General", "2"), "gpl-3.0": ("General", "3"), "agpl-3.0": ("Affero General", "3"),
    "lgpl-2.0": ("Library General", "2"), "lgpl-2.1": ("Lesser General", "2.1"), "lgpl-3.0": ("Lesser General", "3"),
}
CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES |= {
    family: (
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
        f"as published by the Free Software Foundation, either version {version} of the License",
    )
    for family, (name, version) in GNU.items()
}
NOTICES |= {
    f"cc-{short}-4.0": (f"Licensed under CC {short.upper()} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
    for short, name in CREATIVE_COMMONS.items()
}
UNKNOWN = "unknown"
#: Words that tell families with similar notices apart.
TELLING = "affero lesser library sharealike sa noderivatives nd noncommercial nc 1 2 3 4"
FEATURES = 4096
#: Ordinary paragraphs of the corpus, and variations of each notice, that the classifier is fitted on.
ORDINARY, VARIATIONS = 2500, 80
#: Share of a notice's word pairs that a passage must hold.
CONFIRMED = 0.7


def features(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([hashes, runs(hashes, 2)]) & np.uint64(FEATURES - 1)


class Classifier(NamedTuple):
    """``weights`` has a row for each feature and a column for each family, ordinary text last.

    ``shares`` has a row for each notice and a column for each of the sorted word ``pairs``: the part of the notice
    that the pair is. ``marks`` tells which of the ``telling`` words each notice holds.
    """

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float
    notices: list[tuple[int, np.ndarray]]
    pairs: np.ndarray
    shares: np.ndarray
    telling: np.ndarray
    marks: np.ndarray

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scores = sums / np.sqrt(np.maximum(counts, 1))[:, None] + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def nearest(self, hashes: np.ndarray) -> tuple[int, float]:
        """The family of the notice that the passage holds most of, and how much; -1 if the telling words fit no such notice."""
        share = self.shares[:, np.isin(self.pairs, runs(hashes, 2))].sum(1)
        fitting = np.where((self.marks == np.isin(self.telling, hashes)).all(1), share, 0)
        best = int(fitting.argmax())
        return (self.notices[best][0], float(fitting[best])) if fitting[best] >= CONFIRMED else (-1, float(share.max()))

    def passages(self, hashes: np.ndarray, paragraph: np.ndarray) -> list[tuple[int, int]]:
        """``start, end`` of passages that may hold enough of a notice; ``paragraph`` numbers the one of each word."""
        pairs = runs(hashes, 2)
        at = np.flatnonzero(np.isin(pairs, np.concatenate([x for _, x in self.notices])) & (np.diff(paragraph) == 0))
        place = at + paragraph[at] * 4 * max(len(x) for _, x in self.notices)  # paragraphs are out of reach of each other
        found = set()
        for _, notice in self.notices:
            own = np.isin(pairs[at], notice)
            starts, places = at[own], place[own]
            for reach in (len(notice), 2 * len(notice)):  # as it stands, or with words put in
                upto = np.searchsorted(places, places + reach)
                enough = upto - np.arange(len(upto)) >= CONFIRMED * len(np.unique(notice))
                found.update(zip(starts[enough].tolist(), (starts[upto[enough] - 1] + 2).tolist()))
        return sorted(found)

    def judged(self, hashes: np.ndarray, paragraph: np.ndarray) -> list[tuple[int, int, float, float]]:
        """``start, family, probability, notice_share`` of each notice; of an unknown family (-1) the probability that it is a licence."""
        passages = self.passages(hashes, paragraph)
        if not passages:
            return []
        own = [features(hashes[a:b]) for a, b in passages]
        chances = self.probabilities(np.array([self.weights[x].sum(0) for x in own]), np.array([len(x) for x in own]))
        likely = [(a, b, p, *self.nearest(hashes[a:b])) for (a, b), p in zip(passages, chances) if 1 - p[-1] >= self.least]
        taken, kept = np.zeros(len(hashes), bool), []
        for a, b, p, k, share in sorted(likely, key=lambda x: (x[3] < 0, -x[4], x[1] - x[0], x[0])):
            if share >= CONFIRMED and not taken[a:b].any():
                taken[a:b] = True
                kept.append((a, k, float(p[k] if k >= 0 else 1 - p[-1]), share))
        return sorted(kept)


def paragraphs(texts: pa.Array) -> Iterator[np.ndarray]:
    words = hash_words(texts, lower=True, in_word=BARE)
    for a, b in zip(words.splits, words.splits[1:]):
        if b > a:
            yield words.hashes[a:b]


def train(ordinary: Sequence[str], notices: Mapping[str, Sequence[str]] = NOTICES) -> Classifier:
    chance = np.random.default_rng(3)
    families = list(notices)
    exact = [(k, next(paragraphs(pa.array([x])))) for k, family in enumerate(families) for x in notices[family]]
    pairs = [(k, runs(words, 2)) for k, words in exact]
    plain = [x for x in paragraphs(pa.array(ordinary, pa.string())) if all(np.isin(p, runs(x, 2)).mean() < CONFIRMED / 2 for _, p in pairs)]
    held_out, plain = plain[::5], [x for i, x in enumerate(plain) if i % 5]
    samples, labels = list(plain), [len(families)] * len(plain)
    around = np.concatenate(plain) if plain else np.arange(1, 50, dtype=np.uint64)
    for k, words in exact:
        for i in range(VARIATIONS):
            kept = words[chance.random(len(words)) > 0.1 * (i % 3)]
            samples.append(np.concatenate([chance.choice(around, i % 5), kept, chance.choice(around, i % 4)]))
            labels.append(k)

    def table(rows: list[np.ndarray]) -> np.ndarray:
        counts = np.zeros((len(rows), FEATURES), np.float32)
        for row, words in zip(counts, rows):
            own = features(words)
            np.add.at(row, own, 1 / np.sqrt(max(len(own), 1)))
        return counts

    x, wanted = table(samples), np.eye(len(families) + 1, dtype=np.float32)[labels]
    wanted_share = wanted / np.maximum(wanted.sum(0), 1)  # every class weighs the same
    weights, bias = np.zeros((FEATURES, len(families) + 1), np.float32), np.zeros(len(families) + 1, np.float32)
    share = wanted_share.sum(1, keepdims=True)
    for _ in range(150):
        scores = x @ weights + bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        slope = share * scores / scores.sum(1, keepdims=True) - wanted_share
        weights -= 4.0 * (x.T @ slope + 1e-5 * weights)
        bias -= 1.0 * slope.sum(0)
    every = np.unique(np.concatenate([p for _, p in pairs]))
    shares = np.array([np.isin(every, p) / len(np.unique(p)) for _, p in pairs])
    telling = next(paragraphs(pa.array([TELLING])))
    marks = np.array([np.isin(telling, words) for _, words in exact])
    model = Classifier([*families, UNKNOWN], weights, bias, 0.5, pairs, every, shares, telling, marks)
    if held_out:
        unknown = model.probabilities(table(held_out) @ weights, np.ones(len(held_out)))[:, :-1].sum(1).max()
        model = model._replace(least=float(min(max(0.5, unknown), 0.9)))
    return model


def find_notices(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, line, family, probability, notice_share`` of each notice; ``line`` is the one it begins on, from 0."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text"):
                words = hash_words(few.column("text"), lower=True, in_word=BARE)
                if not len(words.hashes):
                    continue
                ends = np.flatnonzero(words.data == 10)
                line = np.searchsorted(ends, words.starts)
                owner = np.repeat(np.arange(few.num_rows), np.diff(words.splits))
                apart = (np.diff(line, prepend=0) > 1) | (np.diff(owner, prepend=0) != 0)  # after a blank line or another text
                rows = []
                for start, family, chance, share in model.judged(words.hashes, np.cumsum(apart)):
                    doc = int(owner[start])
                    before = int(np.searchsorted(ends, words.texts[doc]))
                    rows.append((few.column("doc_id")[doc].as_py(), int(line[start]) - before, model.families[family], chance, share))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()))], ["doc_id", "line", "family", "probability", "notice_share"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, "doc_id long, line long, family string, probability double, notice_share double")


def ordinary_paragraphs(docs: DataFrame) -> list[str]:
    """Paragraphs from documents all over the corpus, one of each, at most ``ORDINARY``."""
    rows = docs.count()
    line = F.element_at(F.split("text", "\n"), -1)
    picked = docs.filter("text is not null").select(F.substring(line, 1, 2000).alias("line")).sample(min(1.0, 1.2 * ORDINARY / max(rows, 1)), seed=9)
    return [r[0] for r in picked.limit(ORDINARY).collect() if r[0]]


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = documents(spark, tables_dir)
    return find_notices(docs, train(ordinary_paragraphs(docs)))
