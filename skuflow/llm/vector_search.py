"""Nearest vectors by cosine, through tiles of int8 products with error bounds.

Queries and candidates are packed into blocks, and each pair of blocks is one
tile. A tile multiplies the vectors' int8 forms, which gives every cosine with a
bound on its error. Pairs that could still be among the best are computed again
from the original vectors in double precision, and heaps merge the tiles'
results. The bounds are strict, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block. A tile then needs some tens of megabytes.
BLOCK = 2048


def _usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(rows: DataFrame, n: int, side: str) -> DataFrame:
    """Pack (id, vector) rows into ``n`` blocks per vector length, by a hash of the id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}

        def packed(dim: int) -> pa.RecordBatch:
            ids, vectors = held.pop(dim)
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([np.concatenate(ids).tobytes()], pa.binary()),
                 pa.array([np.concatenate(vectors).tobytes()], pa.binary())], ["dim", "ids", "vectors"])

        for batch in batches:
            column = batch.column("vector")
            dims = column.value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(dims).tolist():
                own = batch.filter(pa.array(dims == dim))
                ids, vectors = held.setdefault(dim, ([], []))
                ids.append(own.column("id").to_numpy().astype("<i8"))
                vectors.append(own.column("vector").flatten().to_numpy().astype("<f8"))
                if sum(map(len, ids)) >= BLOCK:
                    yield packed(dim)
        for dim in list(held):
            yield packed(dim)

    return rows.repartition(n, "id").mapInArrow(run, "dim int, ids binary, vectors binary").select(
        "dim", F.col("ids").alias(f"{side}_ids"), F.col("vectors").alias(f"{side}_vectors"))


def _read(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<f8").reshape(-1, dim)


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the unit vectors (as floats, whose products are exact), their steps, and the norm of what rounding lost."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / step)
    return codes.astype(np.float32), step[:, 0], np.sqrt(((unit - codes * step) ** 2).sum(axis=1))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of row pairs in double precision; equal vectors get equal values wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _first_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Only the ``k`` smallest ids of each distinct vector can be among the ``k`` nearest of anything."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, which = np.unique(vectors, axis=0, return_inverse=True)
    by = np.argsort(which.ravel(), kind="stable")
    same = which.ravel()[by]
    rank = np.arange(len(by)) - np.searchsorted(same, same)
    kept = np.sort(by[rank < k])
    return ids[kept], vectors[kept]


def _tile(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, int, float]]:
    """The tile's ``k`` nearest candidates of each query."""
    ids, vectors = _first_copies(ids, vectors, k + 1)
    q_codes, q_step, q_lost = _quantised(queries)
    codes, step, lost = _quantised(vectors)
    for a in range(0, len(query_ids), 256):
        b = slice(a, a + 256)
        near = (q_codes[b] @ codes.T).astype(np.float64) * q_step[b, None] * step
        # |q.v - q'.v'| <= |q - q'| |v| + |q'| |v - v'|, and |q'| <= 1 + |q - q'|
        error = q_lost[b, None] + (1 + q_lost[b, None]) * lost + 1e-9
        own = query_ids[b, None] == ids
        low = np.where(own, -np.inf, near - error)
        least = np.partition(low, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(low), 1), -np.inf)
        rows, columns = np.nonzero((near + error >= least) & ~own)
        for first in range(0, len(rows), 1 << 17):
            r, c = rows[first:first + (1 << 17)], columns[first:first + (1 << 17)]
            scores = cosine(queries[a + r], vectors[c])
            yield from zip(query_ids[a + r].tolist(), ids[c].tolist(), scores.tolist())


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest candidates of each query by cosine, nearest first, ties to the smaller id.

    Both tables have vec_id and embedding; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score. A query's own row (same vec_id) is
    no candidate. Vectors that are null, zero or hold null or non-finite
    components take no part. Vectors are compared with those of their own
    length. A query with fewer candidates gets them all, and one without any no
    row. Repeated rows with the same id count once.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return rows.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).filter(
            F.col("id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["id"])

    asked, held = prepared(queries), prepared(candidates)
    n_queries, n_held = asked.count(), held.count()
    query_blocks = _blocks(asked, -(-n_queries // BLOCK) or 1, "query")
    blocks = _blocks(held, -(-n_held // BLOCK) or 1, "held")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                best: dict[int, list[tuple[float, int]]] = {}
                for query, vector, score in _tile(*_read(row["query_ids"], row["query_vectors"], row["dim"]),
                                                  *_read(row["held_ids"], row["held_vectors"], row["dim"]), k):
                    heap = best.setdefault(query, [])
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vector))
                found = [(q, -v, s) for q, heap in best.items() for s, v in heap]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
                     pa.array([x[2] for x in found], pa.float64())], ["query_id", "vec_id", "score"])

    tiles = blocks.join(query_blocks, "dim").repartition(F.xxhash64("query_ids", "held_ids"))
    near = tiles.mapInArrow(run, "query_id long, vec_id long, score double")
    # At most k rows per tile and query reach this merge.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    return near.groupBy("query_id").agg(best.alias("best")).select(
        "query_id", F.posexplode("best").alias("k", "b")).select(
        "query_id", (F.col("k") + 1).alias("rank"), "b.vec_id", "b.score")
