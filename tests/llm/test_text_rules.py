"""Secrets, quality verdicts, licence families and long benchmark items against plain versions.

All texts, credentials and licence lines here are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest

from orderlens.llm import leaks, licences, quality, secrets

CHANCE = random.Random(11)
VOCABULARY = ["".join(CHANCE.choice("abcdefghilmnoprstu") for _ in range(CHANCE.randint(2, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(CHANCE.choice(VOCABULARY) for _ in range(n))


def test_secret_digests_equal_plain_search(spark, tmp_path):
    parts = ["token=", "Secret : '", "api_key\"=\"", "passwd:", "AKIA" + "Z9" * 9, "AKIAB", "0f" * 13, "abc", " ", "\n", "é🙂", "=", "x" * 7, "a1b2c3", "'"]
    texts = ["".join(CHANCE.choice(parts) for _ in range(CHANCE.randint(0, 30))) for _ in range(300)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    patterns = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24),
    ]
    for r in secrets.document_secrets(spark, str(tmp_path)).collect():
        spans = {kind: [m.span() for m in re.finditer(pattern, texts[r.doc_id] or "") if len(m[group]) >= least] for kind, pattern, group, least in patterns}
        order = sorted((start, rank, end, kind) for rank, kind in enumerate(spans) for start, end in spans[kind])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in order)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, spans.values()))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x and not x.startswith("random")] == [x for x in listed.split(",") if x]


def test_a_very_long_string_is_scanned_in_one_pass(spark):
    random_text = "".join(CHANCE.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789") for _ in range(1_000_000))
    docs = spark.createDataFrame([(1, random_text)], "doc_id long, text string")
    names = spark.createDataFrame([("_".join(CHANCE.sample(VOCABULARY, 3)), False) for _ in range(400)], "string string, is_random boolean")
    ratios = secrets.fit_ratio(secrets.corpus_samples(docs.limit(0)).union(names).union(spark.createDataFrame([(random_text[:5000], True)], names.schema)))
    start = time.perf_counter()
    assert [(s.start, s.end) for s in secrets.scan(docs, ratios).first()["random"]] == [(0, 1_000_000)]
    assert time.perf_counter() - start < 30


def test_quality_verdict_equals_plain_rules(spark):
    texts = [prose(CHANCE.randint(1, 60)) for _ in range(30)] + ["# $ % " * 9, prose(30).upper(), f"{prose(6)}\n" * 3, "one line\n" * 9 + prose(40), None, "", prose(12) + " <|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for ordered in (quality.RULES, quality.RULES[::-1]):
        for r in quality.measured_quality(docs, ordered).collect():
            text = texts[r.doc_id] or ""
            own, lines = text.split(), [x for x in text.split("\n") if x.split()]
            assert (r.n_words, r.n_symbols) == (len(own), len(re.findall(r"[#*$%&|<>]", text)))
            assert r.base_failed == (len(own) < 10 or 100 * r.n_repeat_words > 20 * len(own))
            others = 10 * r.n_symbols > len(own) or 10 * sum(c.isupper() for c in text) > 4 * r.word_chars or 10 * r.n_dup_lines > 4 * len(lines)
            assert r.kept == (not r.base_failed and not others)


def test_each_licence_is_reported_as_itself(spark):
    notices = [(family, text) for family, own in licences.NOTICES.items() for text in own]
    notices += [
        ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
        ("lgpl-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
        ("agpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
        ("unknown", "This work is licensed under a Creative Commons Attribution 3.0 International License."),
    ]
    texts = [(i, f"{prose(40)}\n\n{text}\n\n{prose(20)}") for i, (_, text) in enumerate(notices)] + [(1000, prose(500))]
    model = licences.train([prose(20) for _ in range(300)])
    found = licences.find_notices(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(i, 2, family) for i, (family, _) in enumerate(notices)]


@pytest.mark.parametrize("changed", [0, 0.1])
def test_benchmark_items_of_any_length_are_found(spark, changed):
    items = [(i, prose(n)) for i, n in enumerate([30, 64, 65, 130, 300, 400, 500, 1000, 2000] * 2)]
    reworded = [" ".join(CHANCE.choice(VOCABULARY) if CHANCE.random() < changed else w for w in text.split()) for _, text in items]
    texts = [(i, f"{prose(CHANCE.randint(0, 900))} {text} {prose(300)}") for i, text in enumerate(reworded)] + [(100 + i, prose(3000)) for i in range(5)]
    found = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in items]
