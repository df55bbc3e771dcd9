"""The largest eigenvalues of a symmetric matrix, and their vectors."""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3  # eigenvalues closer than this, relative to the matrix, share a cluster
STEPS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, reflections) of the tridiagonal matrix that Householder reflections lead to.

    Row i of the reflections is the unit vector that clears column i below its
    second entry; `back` applies them to vectors.
    """
    a = np.array(matrix, float)
    n = len(a)
    reflections = np.zeros((max(0, n - 2), n))
    for i in range(n - 2):
        column = a[i + 1 :, i].copy()
        column[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(column)
        if length == 0:
            continue
        u = column / length
        rest = a[i + 1 :, i + 1 :]
        p = rest @ u
        p -= (u @ p) * u
        rest -= 2 * (np.outer(u, p) + np.outer(p, u))
        a[i + 1 :, i] -= 2 * (u @ a[i + 1 :, i]) * u
        reflections[i, i + 1 :] = u
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def back(vectors: np.ndarray, reflections: np.ndarray) -> np.ndarray:
    """Eigenvectors of the tridiagonal matrix, as rows, turned into those of the first matrix."""
    out = vectors.copy()
    for u in reflections[::-1]:
        out -= 2 * np.outer(out @ u, u)
    return out


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of `values`: the negative pivots of T - value."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - values
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = d - values - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The `k` largest eigenvalues, falling, each halved in on by Sturm counts."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    sought = n - 1 - np.arange(k)  # place in rising order
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        right = count_below(diagonal, off, middle) <= sought
        low, high = np.where(right, middle, low), np.where(right, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """x of (T - value) x = right, by elimination with row exchanges; a zero pivot counts as a tiny one."""
    n = len(diagonal)
    tiny = np.finfo(float).eps * ((np.abs(diagonal).max() + np.abs(off).max(initial=0)) or 1.0)
    # Row i of what is left: three entries from the diagonal on.
    rows, x = np.zeros((n, 3)), right.copy()
    here = [diagonal[0] - value, off[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [off[i], diagonal[i + 1] - value, off[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            x[i], x[i + 1] = x[i + 1], x[i]
        first = here[0] if here[0] else tiny
        rows[i] = first, here[1], here[2]
        factor = below[0] / first
        x[i + 1] -= factor * x[i]
        here = [below[1] - factor * here[1], below[2] - factor * here[2], 0.0]
    rows[n - 1, 0] = here[0] if abs(here[0]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        later = rows[i, 1] * x[i + 1] if i + 1 < n else 0.0
        later += rows[i, 2] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - later) / rows[i, 0]
        if abs(x[i]) > 1e150:  # only the direction matters
            x /= abs(x[i])
    return x


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Values come from bisection on the tridiagonal form, vectors from inverse
    iteration there. Vectors of values that lie close together would all lean to
    the same side, so each is kept at right angles to those before it in its cluster.
    """
    k = min(k, len(matrix))
    if k == 0:
        return np.empty(0), np.empty((0, len(matrix)))
    size = np.abs(matrix).max(initial=0) or 1.0
    diagonal, off, reflections = tridiagonal(matrix / size)
    values = largest_values(diagonal, off, k)
    spread = np.abs(diagonal).max() + np.abs(off).max(initial=0)
    random = np.random.default_rng(0)
    vectors = np.zeros((k, len(matrix)))
    begin = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * spread:
            begin = j
        # Equal values need slightly different shifts to find different vectors.
        shift = value - (j - begin) * 4 * np.finfo(float).eps * spread
        x = random.normal(size=len(matrix))
        for _ in range(STEPS):
            for _ in range(2):
                x -= (vectors[begin:j] @ x) @ vectors[begin:j]
            x = solve_shifted(diagonal, off, shift, x / np.linalg.norm(x))
            x /= np.abs(x).max()
        for _ in range(2):
            x -= (vectors[begin:j] @ x) @ vectors[begin:j]
            x /= np.linalg.norm(x)
        vectors[j] = x
    return values * size, back(vectors, reflections)
