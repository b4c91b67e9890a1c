"""Fitted tree ensembles as node arrays, for what MLlib's own scoring can't do.

The arrays hold at most trees x (2^(depth+1) - 1) nodes, whatever the size of the
data, so they are broadcast, and rows are scored per Arrow batch with NumPy.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..session import run_path

# Travels with each task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Largest ensemble that is broadcast: 400 trees of depth 10.
MAX_NODES = 400 * (2 ** 11 - 1)


def check_size(trees: int, depth: int) -> None:
    """Refuse settings whose ensemble could be too large to broadcast, before it is fitted."""
    if trees * (2 ** (depth + 1) - 1) > MAX_NODES:
        raise ValueError(f"{trees} trees of depth {depth} can have more than {MAX_NODES} nodes")


@dataclass
class Trees:
    """A fitted ensemble as flat node arrays; node ``roots[t]`` starts tree t."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    categorical: np.ndarray
    prediction: np.ndarray
    count: np.ndarray
    weights: np.ndarray


def read_trees(spark: SparkSession, model, weights=None) -> Trees:
    """Save a tree-ensemble model with MLlib's writer and read its nodes back as arrays.

    Node ids are per tree, the root is 0 and a leaf's children are -1. A
    continuous split sends values <= its threshold left; MLlib treats the 0/1
    warehouse slots as two-category features, whose split sends one category left.
    Models that hold their nodes as arrays (``GrownForest``) give these.
    """
    if isinstance(getattr(model, "nodes", None), Trees):
        return model.nodes
    path = run_path(spark, "trees")
    model.write().save(path)
    nodes = spark.read.parquet(path + "/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.rawCount").alias("count"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.size("nodeData.split.leftCategoriesOrThreshold").alias("n_values"),
        F.col("nodeData.split.numCategories").alias("categories"))
    pdf = nodes.toPandas().sort_values(["treeID", "id"]).reset_index(drop=True)
    tree_ids = pdf["treeID"].to_numpy()
    n_trees = int(tree_ids.max()) + 1
    offsets = np.zeros(n_trees, dtype=np.int64)
    sizes = np.bincount(tree_ids, minlength=n_trees)
    offsets[1:] = np.cumsum(sizes)[:-1]
    glob = offsets[tree_ids] + pdf["id"].to_numpy()
    order = np.argsort(glob)
    pdf = pdf.iloc[order]

    def child(col):
        local = pdf[col].to_numpy()
        return np.where(local < 0, -1, offsets[pdf["treeID"].to_numpy()] + local)

    leaf = pdf["left"].to_numpy() < 0
    categorical = (~leaf) & (pdf["categories"].fillna(-1).to_numpy() > 0)
    if np.any(categorical & (pdf["n_values"].to_numpy() != 1)):
        raise ValueError("only binary categorical splits (one category to the left) are supported")
    return Trees(
        roots=offsets,
        feature=np.where(leaf, 0, pdf["feature"].fillna(0).to_numpy()).astype(np.int64),
        threshold=pdf["threshold"].fillna(0.0).to_numpy(dtype=np.float64),
        left=child("left"), right=child("right"), categorical=categorical,
        prediction=pdf["prediction"].to_numpy(dtype=np.float64),
        count=pdf["count"].to_numpy(dtype=np.float64),
        weights=np.asarray(weights if weights is not None else np.ones(n_trees), dtype=np.float64),
    )


def descend(trees: Trees, x: np.ndarray, levels: int, min_rows: int = 0) -> np.ndarray:
    """Node reached by each row in each tree after 0..levels steps: shape (levels + 1, rows, trees).

    Nodes that held fewer than ``min_rows`` training rows count as leaves.
    """
    cur = np.broadcast_to(trees.roots, (x.shape[0], trees.roots.shape[0])).copy()
    rows = np.arange(x.shape[0])[:, None]
    out = [cur]
    for _ in range(levels):
        is_leaf = (trees.left[cur] < 0) | (trees.count[cur] < min_rows)
        value = x[rows, trees.feature[cur]]
        threshold = trees.threshold[cur]
        go_left = np.where(trees.categorical[cur], value == threshold, value <= threshold)
        nxt = np.where(go_left, trees.left[cur], trees.right[cur])
        cur = np.where(is_leaf, cur, nxt)
        out.append(cur)
    return np.stack(out)


def forest_prediction(spark: SparkSession, model, features: str, min_rows: int) -> Column:
    """The forest's prediction if no node of fewer than ``min_rows`` training rows had been split."""
    depth = model.getMaxDepth()
    # A plain dict of arrays: broadcasts use pickle, which would look the class up by module.
    shared = spark.sparkContext.broadcast(dict(vars(read_trees(spark, model))))

    def predict(vectors: pd.Series) -> pd.Series:
        trees = Trees(**shared.value)
        means = [trees.prediction[descend(trees, np.vstack(vectors[i:i + 500].to_numpy()), depth, min_rows)[-1]].mean(axis=1)
                 for i in range(0, len(vectors), 500)]
        return pd.Series(np.concatenate(means) if means else [], dtype="float64")

    return F.pandas_udf(predict, "double")(vector_to_array(features))
