"""Vector search against a comparison with every vector."""

import numpy as np
import pytest

from faceoff.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score int"


def vectors():
    rng = np.random.default_rng(8)
    groups = rng.normal(size=(12, 6)) * 5
    points = groups[rng.integers(0, 12, 700)] + rng.normal(size=(700, 6)) * 0.3
    rows = [(i, v.astype(np.float32).tolist(), 1) for i, v in enumerate(points)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(150)]  # one vector many times
    odd = [None, [], [0.0] * 6, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0], [3.0, 1.0]]
    return rows + [(2000 + 20 * i, v, None) for i, v in enumerate(odd)] + [(5, rows[9][1], 0), (None, rows[1][1], 0)]


def plain(rows, k):
    good = [(i, np.array(v, float)) for i, v, _ in rows
            if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = []
    for q, a in good:
        if q % 20 == 0:
            found = sorted((-float(np.einsum("k,k->", a, b)), i) for i, b in good if i != q and len(b) == len(a))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found[:k])]
    return sorted(out)


@pytest.mark.parametrize("per_shard", [10_000, 150])
def test_exact_search(spark, per_shard):
    table = spark.createDataFrame(vectors(), SCHEMA).repartition(3)
    got = vector_search.nearest_vectors(table.where("vec_id % 20 = 0"), table, 20, vectors_per_shard=per_shard)
    got, expected = sorted(map(tuple, got.collect())), plain(vectors(), 20)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected])
    close = np.isclose([g[3] for g in got], [e[3] for e in expected], rtol=0, atol=0)
    assert all(g[2] == e[2] for g, e, same in zip(got, expected, close) if same)


def test_slack_skips_more_and_keeps_recall():
    rows = [r for r in vectors() if r[0] is not None and r[0] < 700]
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    tree, found, compared = vector_search.VantageTree(ids, points), [], []
    for slack in (1.0, 1.3):
        best = vector_search.Nearest(ids[:100], points[:100], 10)
        compared.append(tree.search(best, slack))
        table = best.rows().to_pydict()
        found.append(set(zip(table["query_id"], table["vec_id"])))
    assert compared[1] < compared[0] < 100 * len(ids)
    assert len(found[0] & found[1]) >= 0.9 * len(found[0])


def test_empty_tables(spark):
    empty, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(20, [1.0], 1)], SCHEMA)
    assert vector_search.nearest_vectors(empty, empty).count() == 0
    assert vector_search.nearest_vectors(some, some).count() == 0
