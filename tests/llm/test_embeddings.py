"""Near-duplicate vectors against all pairs, with clusters of close copies and odd vectors."""

import numpy as np
import pytest

from orderlens.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, list string"


def plain(rows):
    """Links, number of links and least reachable id by all pairs."""
    good = [(i, np.array(v, np.float32).astype(float), label) for i, v, label, _ in rows if v and label is not None and None not in v and len(v) == 24 and np.isfinite(v).all() and any(v)]
    units = np.array([v / np.linalg.norm(v) for _, v, _ in good])
    near = np.triu((units @ units.T >= embeddings.NEAR) & np.equal.outer(*[[x[2] for x in good]] * 2), 1)
    links = [(good[a][0], good[b][0]) for a, b in zip(*np.nonzero(near))]
    least = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    counts = {r[0]: 0 for r in rows}
    for a, b in links:
        counts[a] += 1
        counts[b] += 1
    return counts, least


@pytest.fixture(scope="module")
def rows():
    chance = np.random.default_rng(8)
    vectors = list(chance.normal(size=(500, 24)))
    for size, spread in ((150, 0.08), (60, 0.25), (40, 0.33)):  # tight copies, loose ones, and chains near the limit
        origin = chance.normal(size=24)
        vectors += [origin + spread * chance.normal(size=24) for _ in range(size)]
    for i in range(0, 100, 2):
        vectors.append(vectors[i] + 0.3 * chance.normal(size=24))
    vectors += [vectors[0]] * 5
    found = [(i, v.tolist(), int(i % 10 == 3), "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0] * 7]
    return found + [(2000 + i, v, 0, None) for i, v in enumerate(odd)] + [(3000, vectors[0].tolist(), None, None)]


@pytest.mark.parametrize("block", [embeddings.BLOCK, 40])
def test_every_link_is_found_with_a_wide_margin(spark, rows, block):
    counts, least = plain(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = embeddings.near_duplicates(table, margin=0.19, block=block).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: r.n_links for r in got} == counts
    assert {r.vec_id: r.component_id for r in got} == least
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_recall_with_the_usual_margin(spark, rows):
    counts, _ = plain(rows)
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] <= n for i, n in counts.items())
    assert sum(got.values()) >= 0.97 * sum(counts.values())


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(1, None, 1, None), (None, [1.0], 1, None)], SCHEMA)
    assert sorted(map(str, embeddings.near_duplicates(odd).collect())) == ["Row(vec_id=1, n_links=0, component_id=1, kept=True)", "Row(vec_id=None, n_links=0, component_id=None, kept=True)"]
