"""Regression forests on tables whose rows stay spread over the cluster.

All trees grow together, one level per job. Each task sums the labels of its own
rows per tree, node and feature bin. The sums of all tasks meet per tree, where every
node takes its best split. Only the chosen splits pass through the driver, and their
number depends on the forest's size alone.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .shared_training import BLOCK, JointBins, best_splits, bin_edges, binned
from .trees import Trees, forest_prediction

# Travels with each task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows per partition at most.
PARTITION_ROWS = 4_000_000

SUMS = "tree int, counts binary, sums binary"
SPLITS = ("tree int, node int, feature int, cut int, n double, total double, "
          "left_n double, left_total double")

#: How often a bootstrap draws a row, by 16 random bits: Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


class GrownForest(Model):
    """A forest fitted by ``train_forest``, with the parameters of its estimator."""

    def __init__(self, estimator: RandomForestRegressor, nodes: Trees, width: int):
        super().__init__()
        self.estimator, self.nodes, self.numFeatures = estimator, nodes, width

    def getMaxDepth(self) -> int:
        return self.estimator.getMaxDepth()

    def extractParamMap(self, extra=None):
        return self.estimator.extractParamMap(extra)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = forest_prediction(dataset.sparkSession, self, self.estimator.getFeaturesCol(), 0)
        return dataset.withColumn(self.estimator.getPredictionCol(), prediction)


def _bootstrap(draw: np.ndarray, salt: np.uint32) -> np.ndarray:
    """How often one tree draws each row; the same in every pass."""
    bits = (draw ^ salt) * np.uint32(0x7FEB352D)
    bits = (bits ^ (bits >> np.uint32(15))) * np.uint32(0x846CA68B)
    return DRAWS[bits >> np.uint32(16)]


def _level_sums(bins: np.ndarray, y: np.ndarray, draw: np.ndarray, widths: list[int], salts: np.ndarray, feature: np.ndarray,
                cut: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per tree, the row counts and label sums of each node of a level by feature bin (nodes x bins)."""
    nodes, flat, width = 2 ** level, bins.reshape(-1), bins.shape[1]
    joint = JointBins(bins.T, widths, max(nodes, 32))
    # Counting nodes from 1, the children of node i are 2i and 2i + 1.
    feature, cut = (np.insert(part, 0, 0, axis=1) for part in (feature.astype(np.int64), cut))
    for tree, salt in enumerate(salts):
        found = joint.empty(nodes)
        for first in range(0, len(y), BLOCK):
            drawn = _bootstrap(draw[first:first + BLOCK], salt)
            rows = np.flatnonzero(drawn.astype(bool))
            amounts = np.empty(len(rows), complex)
            amounts.real = drawn.take(rows)
            rows += first
            amounts.imag = amounts.real * y.take(rows)
            node, start = np.ones(len(rows), np.int64), rows * width
            for _ in range(level):  # rows of a leaf go on to its first descendant, which nobody reads
                right = flat.take(feature[tree].take(node) + start) > cut[tree].take(node)
                node += node
                node += right
            node -= nodes
            joint.add(found, rows, node, amounts)
        yield joint.by_bin(found)


def train_forest(vectors: DataFrame, estimator: RandomForestRegressor, n_rows: int) -> GrownForest:
    """Fit the forest that ``estimator`` describes on ``vectors`` (its features and label columns).

    Each tree draws every row as often as a bootstrap would, and considers all
    features at each split, at ``bin_edges`` of their values.
    """
    spark, depth, min_rows = vectors.sparkSession, estimator.getMaxDepth(), estimator.getMinInstancesPerNode()
    values = vectors.select(vector_to_array(estimator.getFeaturesCol()).alias("x"), F.col(estimator.getLabelCol()).cast("double").alias("y"))
    edges = bin_edges(values)
    widths = [len(e) + 1 for e in edges]

    def put_in_bins(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(x=[row.tobytes() for row in binned(np.vstack(frame["x"].to_numpy()), edges).T])

    partitions = max(spark.sparkContext.defaultParallelism, -(-n_rows // PARTITION_ROWS))
    rows = cut_lineage(values.repartition(partitions).mapInPandas(put_in_bins, "x binary, y double")
                       .withColumn("draw", F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(0x7FFFFFFF).cast("int")))
    trees, size = estimator.getNumTrees(), 2 ** (depth + 1) - 1
    salts = np.random.default_rng(estimator.getSeed()).integers(1 << 32, size=trees, dtype=np.uint32)
    feature, cut = np.full((trees, size), -1), np.full((trees, size), 255)
    value, count = np.zeros((trees, size)), np.zeros((trees, size))
    for level in range(depth):
        sent = spark.sparkContext.broadcast((np.maximum(feature, 0).astype(np.int16), cut.astype(np.uint8)))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [(np.frombuffer(b"".join(b.column("x").to_pylist()), np.uint8), b.column("y").to_numpy(), b.column("draw").to_numpy())
                   for b in batches if b.num_rows]
            if own:
                bins, y, draw = map(np.concatenate, zip(*own))
                del own
                found = _level_sums(bins.reshape(-1, len(widths)), y, draw.view(np.uint32), widths, salts, *sent.value, level)
                for tree, (counts, sums) in enumerate(found):
                    yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([counts.astype(np.int32).tobytes()]),
                                                      pa.array([sums.tobytes()])], ["tree", "counts", "sums"])

        def choose(frame: pd.DataFrame) -> pd.DataFrame:
            counts = sum(np.frombuffer(part, np.int32).astype(float) for part in frame["counts"]).reshape(2 ** level, -1)
            sums = sum(np.frombuffer(part) for part in frame["sums"]).reshape(2 ** level, -1)
            best = pd.DataFrame(best_splits(counts, sums, np.array(widths), min_rows))
            return best.assign(tree=frame["tree"].iloc[0], node=np.arange(2 ** level) + 2 ** level - 1)

        best = rows.mapInArrow(add_up, SUMS).groupBy("tree").applyInPandas(choose, SPLITS).toPandas()
        sent.destroy()
        tree, node = best["tree"].to_numpy(), best["node"].to_numpy()
        if level == 0:
            value[tree, 0], count[tree, 0] = best["total"] / np.maximum(best["n"], 1), best["n"]
        reached = (feature[tree, (node - 1) // 2] >= 0) if level else np.ones(len(best), bool)
        best = best[reached & (best["feature"] >= 0).to_numpy()]
        if best.empty:
            break
        tree, node = best["tree"].to_numpy(), best["node"].to_numpy()
        feature[tree, node], cut[tree, node] = best["feature"], best["cut"]
        for child, n, total in ((2 * node + 1, best["left_n"], best["left_total"]),
                                (2 * node + 2, best["n"] - best["left_n"], best["total"] - best["left_total"])):
            value[tree, child], count[tree, child] = total / n, n
    return GrownForest(estimator, _as_trees(feature, cut, value, count, edges), len(widths))


def _as_trees(feature: np.ndarray, cut: np.ndarray, value: np.ndarray, count: np.ndarray, edges: list[np.ndarray]) -> Trees:
    """Node arrays of trees in heap order: the children of node i are 2i + 1 and 2i + 2."""
    trees, size = feature.shape
    roots, inner = np.arange(trees) * size, feature >= 0
    threshold = np.zeros(feature.shape)
    threshold[inner] = [edges[f][c] for f, c in zip(feature[inner], cut[inner])]
    left = np.where(inner, roots[:, None] + 2 * np.arange(size) + 1, -1).reshape(-1)
    return Trees(roots=roots, feature=np.maximum(feature, 0).reshape(-1), threshold=threshold.reshape(-1), left=left,
                 right=np.where(left < 0, -1, left + 1), categorical=np.zeros(trees * size, bool), prediction=value.reshape(-1),
                 count=count.reshape(-1), weights=np.ones(trees))
