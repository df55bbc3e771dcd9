"""Whitening against numpy's own eigenvectors, and the eigen solver on awkward matrices."""

import numpy as np
import pytest

from faceoff.llm.eigen import leading_eigenpairs
from faceoff.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, n int"

rng = np.random.default_rng(4)
WIDE = rng.normal(size=(90, 30))
MATRICES = {
    "one": np.array([[2.0]]),
    "random": WIDE.T @ WIDE,
    "equal values": np.eye(12) * 3,
    "rank one": np.ones((9, 9)),
    "blocks": np.kron(np.eye(4), WIDE[:5, :5] @ WIDE[:5, :5].T),
    "close values": np.eye(25) + 1e-9 * WIDE[:25, :25] @ WIDE[:25, :25].T,
    "twins": np.diag(np.abs(np.arange(21) - 10.0)) + np.eye(21, k=1) + np.eye(21, k=-1),
    "zero": np.zeros((4, 4)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs(name):
    matrix = MATRICES[name]
    values, vectors = leading_eigenpairs(matrix, 16)
    scale = np.abs(matrix).max() or 1.0
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=0, atol=1e-13 * scale * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, rtol=0, atol=1e-13 * scale * len(matrix))


def rows():
    points = np.random.default_rng(2).normal(size=(400, 24)) * np.linspace(0.2, 3, 24)
    out = [(i, p.astype(np.float32).tolist(), 1) for i, p in enumerate(points)]
    out += [(1000 + i, out[7][1], 2) for i in range(300)]  # one vector many times
    broken = [None, [], [1.0] * 3, [None] + [1.0] * 23, [float("nan")] * 24, [float("-inf")] + [0.0] * 23]
    return out + [(2000 + i, v, None) for i, v in enumerate(broken)] + [(7, out[7][1], 1), (None, out[1][1], 1)]


def test_whitened_rows(spark):
    got = whitened_components(spark.createDataFrame(rows(), SCHEMA).repartition(5)).collect()
    good = [(i, np.floor(64 * np.array(v, float)).astype(int) + 1_000_000) for i, v, _ in rows()
            if v and None not in v and len(v) == 24 and np.isfinite(v).all()]
    distinct = np.array(sorted({tuple(x) for _, x in good}))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh((distinct - sums / n).T @ (distinct - sums / n) / n)
    order = np.argsort(-values)[:16]
    assert len(got) == 16 * len(good)
    found = {}
    for r in got:
        found.setdefault((r.vec_id, r.component), []).append(r)
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[order[r.component - 1]] / values.sum(), rel=1e-9)
    assert len(found[7, 1]) == 2 and (None, 1) in found
    for c, at in enumerate(order, 1):
        mine = np.array([found[i, c][0].whitened for i, _ in good])
        plain = np.array([(x - sums / n) @ vectors[:, at] / np.sqrt(values[at]) for _, x in good])
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-8
    for i, x in good:
        assert found[i, 1][0].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))


def test_without_variance(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 1) for i in range(3)], SCHEMA)
    assert whitened_components(same).count() == 0
    line = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(3)], SCHEMA)
    assert [r.component for r in whitened_components(line).collect()] == [1, 1, 1]
