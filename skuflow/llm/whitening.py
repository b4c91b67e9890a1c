"""Whitening of embeddings: uncorrelated components of variance one.

The distinct vectors are reduced to one triangular matrix by blockwise QR: each
task factors its centred rows block by block, and the tasks' triangles are
factored together, some at a time, until one is left. Its singular vectors are
the principal directions. The rows are never multiplied with one another, so
small variances keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.bidiagonal import principal_directions
from skuflow.session import cut_lineage

#: Steps per unit that vectors are rounded down to.
STEPS = 256
#: Entries of a block of rows that is factored at once, and triangles factored together by a task.
BLOCK_ENTRIES, TRIANGLES = 1 << 20, 32


@dataclass
class Whitening:
    """A fitted whitening: what ``whiten`` needs, and how well the directions whiten the vectors they were learnt from."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def components(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of integer vectors."""
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per row, the sum over dimensions of (n x - sum)^2, exactly."""
        largest = int(np.abs(x).max(initial=0)) * max(1, int(np.abs(self.sums).max(initial=0)), int(np.abs(x).max(initial=0)))
        own, sums = (x, self.sums) if largest * max(1, x.shape[1]) < 1 << 62 else (x.astype(object), self.sums.astype(object))
        rest = sum(int(s) ** 2 for s in self.sums)
        return [self.n ** 2 * int(a) - 2 * self.n * int(b) + rest for a, b in zip((own * own).sum(axis=1), own @ sums)]


def _steps(vector: Column) -> Column:
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * STEPS))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector.cast("array<double>"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a short vector that ``measure`` gives for blocks of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(_rows(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("place").column("value").to_numpy()


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of the rows, as a square matrix."""
    factor = np.linalg.qr(rows, "r")
    return np.vstack((factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))))


def _factored(parts: DataFrame, centre: np.ndarray | None) -> DataFrame:
    """One triangle per task from its rows: vectors to be centred, or other triangles."""
    width = None if centre is None else len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _rows(batch.column(0))
            if width is None:
                rows = rows.reshape(-1, int(round(rows.shape[1] ** 0.5)))
            size = max(rows.shape[1], BLOCK_ENTRIES // rows.shape[1])
            for first in range(0, len(rows), size):
                block = rows[first:first + size] - (0 if centre is None else centre)
                held = _triangle(block if held is None else np.vstack((held, block)))
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, held.size], pa.array(held.ravel()))], ["triangle"])

    return parts.mapInArrow(run, "triangle array<double>")


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Learn the ``components`` directions of greatest variance from the distinct vectors of ``embedding``.

    Vectors are rounded down to 1/256 first, and count in these steps. Null and
    empty vectors and those with null or non-finite entries take no part. All
    others must have one length. Directions without variance are left out, so
    there are none if fewer than two distinct vectors are left.
    """
    used = vectors.filter(_usable(F.col("embedding"))).select(_steps(F.col("embedding")).alias("x"))
    lengths = used.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"the vectors have from {lengths[0]} to {lengths[1]} entries")
    fit = cut_lineage(used.distinct())
    totals = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long") if lengths[0] else np.zeros(1, np.int64)
    sums, n = totals[:-1], int(totals[-1])
    none = Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if n < 2:
        return none
    triangles = cut_lineage(_factored(fit, sums / n))
    while (left := triangles.count()) > 1:
        triangles = cut_lineage(_factored(triangles.repartition(-(-left // TRIANGLES)), None))
    triangle = np.array(triangles.first()[0]).reshape(len(sums), -1) / np.sqrt(n)
    variances, directions = principal_directions(triangle, components)
    if not len(variances):
        return none
    model = Whitening(n, sums, variances, directions, variances / (triangle ** 2).sum(), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.components(x)
        return (white.T @ white).ravel()

    covariance = _summed(fit, products, "double").reshape(len(variances), -1) / n
    model.identity_error = float(np.abs(covariance - np.eye(len(variances))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each vector's whitened components, numbered from 1 by falling variance.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns
    vec_id, deviation (squared distance from the mean, times n squared, exact)
    and whitened (array<double>). Rows that take no part in the fit are left out;
    repeated rows each give one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(1))
                white = model.components(x)
                ends = np.arange(len(x) + 1) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.deviations(x), pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])

    return vectors.filter(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), _steps(F.col("embedding")).alias("x")).mapInArrow(
        run, "vec_id long, deviation decimal(38,0), whitened array<double>")
