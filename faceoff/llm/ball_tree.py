"""Largest inner products of sparse whole-number vectors, exactly, with a tree of balls."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

LEAF = 48
NO_ID = 2**63 - 1


@dataclass
class SparseRows:
    """Row i has the entries at[i] to at[i + 1] of `column` and `value`."""

    at: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.at) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        size = self.at[rows + 1] - self.at[rows]
        at = np.concatenate([[0], np.cumsum(size)])
        where = np.repeat(self.at[rows] - at[:-1], size) + np.arange(at[-1])
        return SparseRows(at, self.column[where], self.value[where])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of every row with a dense vector, in the vector's type."""
        ends = np.concatenate([[0], np.cumsum(vector[self.column] * self.value)])
        return ends[self.at[1:]] - ends[self.at[:-1]]


class Best:
    """The k best (score, id) found so far for one query; of equal scores the smaller id is better."""

    def __init__(self, k: int):
        self.k = k
        self.score = self.id = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A row below this score can't be among the best; rows without a score above 0 never are."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        good = score >= self.least
        if good.any():
            score, ids = np.concatenate([self.score, score[good]]), np.concatenate([self.id, ids[good]])
            by = np.lexsort((ids, -score))[: self.k]
            self.score, self.id = score[by], ids[by]


class BallTree:
    """Balls around groups of rows, each split in two until at most LEAF rows are left.

    No row of a ball has a larger inner product with a query than its centre plus
    the query's length times the radius. Columns are scaled before distances are
    taken, since that bound is tighter where all columns weigh alike in a query.
    """

    def __init__(self, ids: np.ndarray, rows: SparseRows, scale: np.ndarray):
        self.scale = np.where(scale > 0, scale, 1.0)
        points = SparseRows(rows.at, rows.column, rows.value * self.scale[rows.column])
        square = np.concatenate([[0], np.cumsum(points.value**2)])
        self.square = square[points.at[1:]] - square[points.at[:-1]]
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.leaves: dict[int, tuple[np.ndarray, SparseRows]] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        if len(rows):
            self._ball(np.arange(len(rows)), points, ids, rows)
        self.all_centres = np.array(self.centres).reshape(len(self.centres), len(scale))
        self.all_radii = np.array(self.radii)

    def _away(self, members: np.ndarray, own: SparseRows, point: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.square[members] - 2 * own.times(point) + point @ point))

    def _ball(self, members: np.ndarray, points: SparseRows, ids: np.ndarray, rows: SparseRows) -> int:
        number, own = len(self.centres), points.take(members)
        centre = np.bincount(own.column, own.value, len(self.scale)) / len(members)
        away = self._away(members, own, centre)
        # Squares of large numbers cancel in a distance; the margin covers what that can hide.
        margin = 1e-6 * np.sqrt(self.square[members].max() + centre @ centre)
        self.centres.append(centre)
        self.radii.append(float(away.max()) + margin)
        if len(members) <= LEAF or away.max() <= margin:
            self.leaves[number] = ids[members], rows.take(members)
            return number
        ends = []
        for _ in range(2):  # two rows far from each other
            far = own.take(np.array([away.argmax()]))
            ends.append(np.bincount(far.column, far.value, len(self.scale)))
            away = self._away(members, own, ends[-1])
        by = np.argsort(own.times(ends[0] - ends[1]), kind="stable")
        half = len(by) // 2
        self.halves[number] = (
            self._ball(members[by[:half]], points, ids, rows), self._ball(members[by[half:]], points, ids, rows)
        )
        return number

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ball, a number that no inner product inside exceeds, rounding included."""
        scaled = queries / self.scale
        bound = scaled @ self.all_centres.T + np.sqrt((scaled**2).sum(axis=1))[:, None] * self.all_radii
        return bound * (1 + 1e-9) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, best: Best) -> int:
        """Add to `best` what this tree has for `query`, the most promising ball first; returns the rows scored."""
        scored, open_ = 0, [(-bounds[0], 0)] if len(bounds) else []
        while open_ and -open_[0][0] >= best.least:
            ball = heappop(open_)[1]
            if ball in self.leaves:
                ids, rows = self.leaves[ball]
                best.add(rows.times(query), ids)
                scored += len(ids)
            else:
                for half in self.halves[ball]:
                    if bounds[half] >= best.least:
                        heappush(open_, (-bounds[half], half))
        return scored
