"""Whitening of embeddings: leading principal components, each scaled to variance 1.

Entries are first put on a grid, so that equal vectors are found exactly and sums
have no rounding. Tasks add up their part of the covariance; only sums of one
row and one matrix per task are shuffled. The small eigenproblem is solved once,
and its components are broadcast to project every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.eigen import leading_eigenpairs
from faceoff.session import materialize

COMPONENTS = 16
GRID = 64  # steps to a unit
OFFSET = 1_000_000
LARGEST = 2.0**40  # entries beyond this have no place on the grid
LEAST_SHARE = 1e-12  # of the total variance; below it a component is rounding
PROJECTED = "vec_id long, deviation long, whitened array<double>"
ROWS = 1 << 13


@dataclass
class Whitening:
    """What `fit_whitening` learned: n distinct vectors, their sums, and the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of complete, finite vectors, with entries as whole grid steps.

    All take part that have the most frequent number of entries (of equally
    frequent ones the largest); a whitening is only defined among these.
    """
    complete = f"size(embedding) > 0 and forall(embedding, c -> c is not null and abs(c) < {LARGEST:.0f}D)"
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(complete)
    lengths = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    usual = lengths.first()
    step = lambda c: F.floor(F.lit(GRID) * c).cast("long") + F.lit(OFFSET)
    return whole.where(F.size("embedding") == (usual["size"] if usual else 0)).select(
        F.col("vec_id").cast("long"), F.transform("embedding", step).alias("x")
    )


def _matrix(batch: pa.RecordBatch, columns: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, columns)


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """The covariance of `fit` about its mean, or that of its rows times `turn`."""
    mean, size = sums / n, len(sums) if turn is None else turn.shape[1]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = _matrix(batch.slice(i, ROWS), len(mean)) - mean
                part = part if turn is None else part @ turn
                total += part.T @ part
        yield pa.RecordBatch.from_pydict(
            {"row": np.arange(size, dtype=np.int32), "part": pa.array(list(total), pa.list_(pa.float64()))}
        )

    parts = fit.mapInArrow(add, "row int, part array<double>").select("row", F.posexplode("part"))
    cells = parts.groupBy("row", "pos").agg(F.sum("col").alias("sum")).collect()  # one per pair of entries
    out = np.zeros((size, size))
    for cell in cells:
        out[cell.row, cell.pos] = cell["sum"]
    return (out + out.T) / (2 * n)


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the leading components of the distinct vectors of `grid` (x); None without any vector.

    Components without variance are left out, so there may be fewer.
    """
    fit = materialize(grid.select("x").distinct(), "distinct-vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    rows = sorted(sums.collect())  # one per entry
    if not rows:
        return None
    n, total = rows[0].n, np.array([r["sum"] for r in rows], np.int64)
    covariance = _covariance(fit, n, total)
    values, vectors = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    real = values > LEAST_SHARE * trace
    values, vectors = values[real], vectors[real]
    turn = vectors.T / np.sqrt(values)
    error = np.abs(_covariance(fit, n, total, turn) - np.eye(len(values))).max(initial=0)
    return Whitening(n, total, values, vectors, trace, float(error))


def project(grid: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of `grid`.

    `deviation` is the exact squared distance from the mean, times n squared; it
    is null where a long can't hold it.
    """
    shared = grid.sparkSession.sparkContext.broadcast((model.n, model.sums, model.vectors.T / np.sqrt(model.values)))

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, components = shared.value
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                x = _matrix(batch, len(sums))
                away = n * x - sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                out = (x - sums / n) @ components
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id"),
                        pa.array((away * away).sum(axis=1), mask=~fits),
                        pa.array(list(out), pa.list_(pa.float64())),
                    ],
                    names=["vec_id", "deviation", "whitened"],
                )

    return grid.mapInArrow(turn, PROJECTED)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each complete row of `vectors` (vec_id, embedding) and each component.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors
    learned from), deviation, whitened, explained (the component's share of all
    variance) and identity_error (how far the covariance of the whitened vectors is
    from the identity). Vectors that are null, empty, of another than the usual
    length, or hold nulls, NaN or infinities give no rows; repeated rows are kept.
    Without any variance there are no components and no rows.
    """
    grid = on_grid(vectors)
    model = fit_whitening(grid, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.values])
    return project(grid, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
