"""Nearest vectors by inner product, with a vantage-point tree per shard."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.shared_files import committed_file, open_input
from faceoff.session import fresh_dir, materialize

VECTORS_PER_SHARD = 1 << 14
QUERIES_PER_TASK = 512
LEAF = 64
SLACK = 1.0
FOUND = "query_id long, rank int, vec_id long, score double"


class VantageTree:
    """A vantage-point tree over vectors, searched by many queries at once.

    Vectors get one more component that makes them all equally long; nearest by
    distance is then largest by inner product. A node sorts its vectors by
    distance from its vantage point and halves them; each half keeps the range of
    those distances. Nodes lie in an implicit binary tree: node i has the halves
    2i + 1 and 2i + 2, and covers one slice of `order`.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.length = float(np.sqrt((vectors**2).sum(axis=1).max(initial=0)))
        missing = np.sqrt(np.maximum(0, self.length**2 - (vectors**2).sum(axis=1)))
        points = np.column_stack([vectors, missing])
        depth = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF)))
        nodes = (1 << depth) - 1
        self.start = np.zeros(2 * nodes + 1, np.int64)
        self.end = np.zeros(2 * nodes + 1, np.int64)
        self.end[0] = len(ids)
        self.vantage = np.zeros((nodes, points.shape[1]))
        self.near = np.zeros((nodes, 2))
        self.far = np.zeros((nodes, 2))
        order = np.arange(len(ids))
        for node in range(nodes):
            a, b = self.start[node], self.end[node]
            own = points[order[a:b]]
            # The point farthest from the middle tells the others apart best.
            middle = ((own - own.mean(axis=0)) ** 2).sum(axis=1)
            self.vantage[node] = own[middle.argmax()]
            away = np.sqrt(((own - self.vantage[node]) ** 2).sum(axis=1))
            by = np.argsort(away, kind="stable")
            order[a:b], away, half = order[a:b][by], away[by], (b - a) // 2
            self.near[node], self.far[node] = away[[0, half - 1]], away[[half, -1]]
            self.start[2 * node + 1], self.end[2 * node + 1] = a, a + half
            self.start[2 * node + 2], self.end[2 * node + 2] = a + half, b
        self.ids, self.vectors = ids[order], vectors[order]

    def save(self, out) -> None:
        data = io.BytesIO()
        np.savez(data, **self.__dict__)
        out.write(data.getvalue())

    @classmethod
    def load(cls, data: bytes) -> VantageTree:
        tree = cls.__new__(cls)
        tree.__dict__ |= dict(np.load(io.BytesIO(data)))
        return tree

    def search(self, best: Nearest, slack: float) -> int:
        """Add to `best` what this tree has for its queries; returns the vectors compared.

        Every query first looks into the leaf that it belongs to, which gives it a
        radius. A half of a node is then skipped by the queries for which `slack`
        times the least possible distance exceeds that radius: with a slack of 1
        nothing nearer can lie there, a larger one skips more and may miss some.
        """
        size = (best.queries**2).sum(axis=1)
        leaves, nodes, compared = len(self.vantage), len(self.vantage), 0
        away = np.empty((nodes, len(size)))
        for node in range(nodes):
            dot = best.queries @ self.vantage[node, :-1]
            away[node] = np.sqrt(np.maximum(0, size + self.length**2 - 2 * dot))
        home = np.zeros(len(size), np.int64)
        while nodes and home[0] < leaves:
            edge = (self.near[home, 1] + self.far[home, 0]) / 2
            home = 2 * home + 1 + (away[home, np.arange(len(size))] > edge)
        for leaf in np.unique(home):
            compared += self._compare(best, leaf, np.flatnonzero(home == leaf))
        stack = [(0, np.arange(len(size)))]
        while stack:
            node, active = stack.pop()
            if node >= leaves:
                compared += self._compare(best, node, active[home[active] != node])
                continue
            radius = np.sqrt(np.maximum(0, size[active] + self.length**2 - 2 * best.least[active]))
            for child, (low, high) in ((2, self.far[node]), (1, self.near[node])):
                gap = np.maximum(low - away[node, active], away[node, active] - high)
                # Rounding must not hide an equally near vector.
                open_ = active[~(slack * gap > radius + 1e-6 * (1 + self.length + np.sqrt(size[active])))]
                if len(open_):
                    stack.append((2 * node + child, open_))
        return compared

    def _compare(self, best: Nearest, node: int, active: np.ndarray) -> int:
        a, b = self.start[node], self.end[node]
        if len(active) and b > a:
            best.add(active, self.ids[a:b], self.vectors[a:b])
        return len(active) * int(b - a)


class Nearest:
    """The k largest inner products found so far for each of many queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries, self.k = ids, queries, k
        self.least = np.full(len(ids), -np.inf)
        self.query = self.id = np.empty(0, np.int64)
        self.score = np.empty(0)

    def add(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        # einsum adds in a fixed order, so equal vectors score exactly alike.
        scores = np.einsum("ik,jk->ij", self.queries[active], vectors)
        i, j = np.nonzero((scores >= self.least[active, None]) & (self.own[active, None] != ids))
        if not len(i):
            return
        here = np.isin(self.query, active[np.unique(i)])
        query = np.concatenate([self.query[here], active[i]])
        vec, score = np.concatenate([self.id[here], ids[j]]), np.concatenate([self.score[here], scores[i, j]])
        by = np.lexsort((vec, -score, query))
        query, vec, score = query[by], vec[by], score[by]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        keep = rank < self.k
        self.query = np.concatenate([self.query[~here], query[keep]])
        self.id = np.concatenate([self.id[~here], vec[keep]])
        self.score = np.concatenate([self.score[~here], score[keep]])

    def rows(self) -> pa.RecordBatch:
        by = np.lexsort((self.id, -self.score, self.query))
        query = self.query[by]
        rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        return pa.RecordBatch.from_pydict(
            {"query_id": self.own[query], "rank": rank.astype(np.int32), "vec_id": self.id[by], "score": self.score[by]}
        )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows whose vector is complete, finite and not zero."""
    whole = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).where(f"vec_id is not null and {whole} and exists(embedding, x -> x <> 0)")


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors of a task, apart for each number of components."""
    parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        column, ids = batch.column("embedding"), batch.column("vec_id").to_numpy()
        flat = column.flatten().to_numpy()
        sizes = np.diff(column.offsets.to_numpy())
        ends = np.cumsum(sizes)
        for n in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == n)
            where = (ends[rows] - n)[:, None] + np.arange(n)
            parts.setdefault(n, []).append((ids[rows], flat[where]))
    for n, found in sorted(parts.items()):
        yield n, np.concatenate([i for i, _ in found]), np.concatenate([v for _, v in found])


def build_index(vectors: DataFrame, vectors_per_shard: int = VECTORS_PER_SHARD) -> DataFrame:
    """Write a tree for each shard of `vectors`; returns (path, dimensions, n) of each file."""
    usable = usable_vectors(vectors)
    folder = fresh_dir(vectors.sparkSession, "vector-index")
    shards = max(1, -(-usable.count() // vectors_per_shard))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, ids, points in _by_length(batches):
            by = np.argsort(ids, kind="stable")
            path = f"{folder}/tree-{n}-{ids.min()}-{len(ids)}.npz"
            with committed_file(path) as out:
                VantageTree(ids[by], points[by]).save(out)
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "dimensions": pa.array([n], pa.int32()), "n": pa.array([len(ids)], pa.int64())}
            )

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    return materialize(
        usable.repartitionById(shards, shard).mapInArrow(build, "path string, dimensions int, n long"),
        "vector-index-files",
    )


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 20, slack: float = SLACK,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product, for each row of `queries`.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score, in double precision; ties go to the smaller vec_id, and rows with the
    query's own vec_id are left out. Vectors that are null, empty, zero, or hold
    nulls, NaN or infinities take no part; vectors of other dimensions than the
    query's are no candidates. Repeated rows are candidates of their own.

    Tasks hold a block of queries and read the trees one after the other, so
    memory is bounded by one shard, and no candidates are shuffled.
    """
    files = [(r.path, r.dimensions) for r in build_index(vectors, vectors_per_shard).orderBy("path").collect()]
    asked = usable_vectors(queries)
    blocks = max(1, -(-asked.count() // QUERIES_PER_TASK))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, ids, points in _by_length(batches):
            for i in range(0, len(ids), 2 * QUERIES_PER_TASK):
                best = Nearest(ids[i : i + 2 * QUERIES_PER_TASK], points[i : i + 2 * QUERIES_PER_TASK], k)
                for path, dimensions in files:
                    if dimensions == n:
                        with open_input(path) as source:
                            VantageTree.load(source.read()).search(best, slack)
                yield best.rows()

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return asked.repartitionById(blocks, block).mapInArrow(search, FOUND)
