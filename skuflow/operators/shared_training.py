"""Training many tree models at once on one binned table.

A search fits hundreds of models on the same rows. Spark puts every feature
into at most ``MAX_BINS`` quantile bins, one byte each, and hands the binned rows to
all tasks; each task then trains whole models from them, so a search is one
Spark job instead of one job per tree level, fold and setting.

Callers check the number of rows against ``MAX_SHARED_ROWS`` first. Larger tables
need MLlib's distributed fits.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Travels with each task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most rows that tasks share. At 20 features they take some 60 MB.
MAX_SHARED_ROWS = 2_000_000
MAX_BINS = 64
#: A split must lower the squared error by more than this share of the labels' squares, beyond rounding.
LEAST_GAIN = 1e-12
#: Rows that are added up at a time, and sums that stay in a core's cache meanwhile.
BLOCK, CACHED_SUMS = 1 << 15, 1 << 16


class JointBins:
    """Features in a few groups, each with one code per row for the bins of all its features.

    Adding rows up by code takes one pass per group instead of one per feature;
    the sums by bin follow from the sums by code. Codes are limited so that the sums of ``nodes`` nodes stay cached.
    """

    def __init__(self, bins: np.ndarray, widths: list[int], nodes: int):
        groups: list[list[int]] = []
        for feature in sorted(range(len(widths)), key=lambda f: -widths[f]):
            fits = (g for g in groups if math.prod(widths[f] for f in g) * widths[feature] * nodes <= CACHED_SUMS)
            group = next(fits, None)
            if group is None:
                groups.append(group := [])
            group.append(feature)
        shapes = [[widths[f] for f in group] for group in groups]
        self.sizes = [math.prod(shape) for shape in shapes]
        self.codes = [np.ravel_multi_index([bins[f] for f in group], shape).astype(np.int64) for group, shape in zip(groups, shapes)]
        starts = np.cumsum([0, *widths])
        self.columns = [np.concatenate([np.arange(starts[f], starts[f + 1]) for f in group]) for group in groups]
        self.marks = [np.concatenate([np.arange(width)[None] == bin_of[:, None] for bin_of, width in zip(np.unravel_index(np.arange(size), shape), shape)],
                                     axis=1).astype(float) for size, shape in zip(self.sizes, shapes)]

    def empty(self, nodes: int) -> list[np.ndarray]:
        """Zero sums per group, by node and code: row counts as the real part, label sums as the imaginary one."""
        return [np.zeros(nodes * size, complex) for size in self.sizes]

    def add(self, found: list[np.ndarray], rows: np.ndarray, node: np.ndarray, amounts: np.ndarray) -> None:
        """Add the ``amounts`` of ``rows``, which are in the nodes ``node``, to the sums ``found``."""
        for code, size, sums in zip(self.codes, self.sizes, found):
            place = node * size
            place += code.take(rows)
            np.add.at(sums, place, amounts)

    def by_bin(self, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row counts and label sums by node (rows) and feature bin (columns, feature after feature)."""
        nodes, width = len(found[0]) // self.sizes[0], sum(map(len, self.columns))
        out = np.empty((2, nodes, width))
        for sums, size, columns, marks in zip(found, self.sizes, self.columns, self.marks):
            out[0][:, columns], out[1][:, columns] = sums.real.reshape(nodes, size) @ marks, sums.imag.reshape(nodes, size) @ marks
        return out[0], out[1]


class BinnedRows:
    """Feature bins (one row per feature), labels and fold numbers of a table."""

    def __init__(self, bins: np.ndarray, y: np.ndarray, fold: np.ndarray):
        self.bins, self.y, self.fold = np.asfortranarray(bins), y, fold  # a row's bins side by side, to follow it through a tree
        self.widths = bins.max(axis=1, initial=0).astype(np.int64) + 1
        self._joint: dict[int, JointBins] = {}

    def joint(self, level: int) -> JointBins:
        """The feature groups for the nodes of a tree level; upper levels share theirs, and so do lower ones."""
        nodes = 32 if level <= 5 else 256
        if nodes not in self._joint:
            self._joint[nodes] = JointBins(self.bins, self.widths.tolist(), nodes)
        return self._joint[nodes]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value: how many of its feature's edges lie below it."""
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)


def bin_edges(values: DataFrame) -> list[np.ndarray]:
    """The quantiles between the bins of each feature in the array column ``x``."""
    width = values.select(F.size("x")).first()[0]
    columns = values.select([F.col("x")[i].alias(f"x{i}") for i in range(width)])
    return [np.unique(e)[:-1] for e in columns.approxQuantile(columns.columns, [k / MAX_BINS for k in range(1, MAX_BINS + 1)], 0.001)]


def share_binned(vectors: DataFrame, features: str, label: str) -> tuple[Broadcast, list[np.ndarray]]:
    """Bin the rows of ``vectors`` (features, label, fold) at their quantiles and pass them to all tasks.

    Also returns the edges between each feature's bins.
    """
    values = vectors.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"), F.col("fold").cast("int"))
    edges = bin_edges(values)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(x=[row.tobytes() for row in binned(np.vstack(frame["x"].to_numpy()), edges).T])

    table = values.mapInPandas(run, "x binary, y double, fold int").toArrow()
    bins = np.frombuffer(b"".join(table.column("x").to_pylist()), np.uint8).reshape(-1, len(edges))
    # Plain arrays: broadcasts use pickle, which would look a class up by module.
    return vectors.sparkSession.sparkContext.broadcast(
        (np.ascontiguousarray(bins.T), table.column("y").to_numpy(), table.column("fold").to_numpy())), edges


class Tree:
    """One regression tree in heap order: the children of node i are 2i + 1 and 2i + 2; leaves have feature -1."""

    def __init__(self, depth: int):
        size = 2 ** (depth + 1) - 1
        self.depth = depth
        self.feature, self.cut = np.full(size, -1), np.zeros(size, np.uint8)
        self.value, self.count = np.zeros(size), np.zeros(size)

    def paths(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """The node of each row after 0, 1, ... splits; rows stay in their leaf."""
        flat, start = bins.T.reshape(-1), np.arange(bins.shape[1]) * len(bins)
        own, inner = np.arange(len(self.feature)), self.feature >= 0
        feature, cut, child = np.maximum(self.feature, 0), np.where(inner, self.cut, 255).astype(np.uint8), np.where(inner, 2 * own + 1, own)
        node = np.zeros(bins.shape[1], np.int64)
        yield node
        for _ in range(self.depth):
            right = flat.take(feature.take(node) + start) > cut.take(node)
            node = child.take(node)
            node += right
            yield node

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """The value of each row's leaf."""
        out = np.empty(bins.shape[1])
        for first in range(0, len(out), BLOCK):
            *_, leaf = self.paths(bins[:, first:first + BLOCK])
            out[first:first + BLOCK] = self.value.take(leaf)
        return out


def best_splits(counts: np.ndarray, sums: np.ndarray, widths: np.ndarray, min_rows: int, min_gain: float | None = None,
                features: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Each node's best split from its counts and label sums by feature bin; feature -1 where none helps.

    A split must lower the squared error by more than ``min_gain``, by default by more than rounding.
    """
    ends, every = np.cumsum(widths), np.arange(len(counts))
    n, total = counts[:, :ends[0]].sum(axis=1), sums[:, :ends[0]].sum(axis=1)
    left_n, left = (np.concatenate([np.cumsum(part, axis=1) for part in np.split(whole, ends[:-1], axis=1)], axis=1) for whole in (counts, sums))
    right_n, right = n[:, None] - left_n, total[:, None] - left
    allowed = (left_n >= max(min_rows, 1)) & (right_n >= max(min_rows, 1))
    if features is not None:
        allowed &= np.repeat(np.isin(np.arange(len(widths)), features), widths)
    gain = np.where(allowed, left ** 2 / np.maximum(left_n, 1) + right ** 2 / np.maximum(right_n, 1), -np.inf)
    best = gain.argmax(axis=1)
    highest = gain[every, best]
    splits = highest - total ** 2 / np.maximum(n, 1) > (LEAST_GAIN * np.abs(highest) if min_gain is None else min_gain)
    chosen = np.searchsorted(ends, best, side="right")
    return {"feature": np.where(splits, chosen, -1), "cut": best - (ends - widths)[chosen], "n": n, "total": total,
            "left_n": left_n[every, best], "left_total": left[every, best]}


def grow(rows: BinnedRows, target: np.ndarray, weight: np.ndarray, depth: int, min_rows: int = 1, min_gain: float = 0.0,
         features: np.ndarray | None = None) -> Tree:
    """A tree that fits ``target`` by least squares, each row counting ``weight`` times.

    A node splits where the squared error falls most, if it falls by more than
    ``min_gain`` over all its rows and both sides hold ``min_rows`` or more.
    """
    tree, active = Tree(depth), np.flatnonzero(weight)
    if not len(active):
        return tree
    amounts = np.empty(len(active), complex)
    amounts.real = weight.take(active)
    amounts.imag = amounts.real * target.take(active)
    least = max(min_gain, LEAST_GAIN * float(amounts.imag @ target.take(active)))
    tree.value[0], tree.count[0] = amounts.imag.sum() / amounts.real.sum(), amounts.real.sum()
    flat, width, ids = rows.bins.T.reshape(-1), len(rows.bins), np.zeros(1, np.int64)
    # Each active row's place in ids, the nodes of the level; one more place takes the rows of leaves.
    own, counted = np.zeros(len(active), np.int64), np.array([True, False])
    for level in range(depth):
        joint = rows.joint(level)
        found = joint.empty(max(len(ids) // 2, 1))
        for first in range(0, len(active), BLOCK):
            part = slice(first, first + BLOCK)
            row, node, amount = active[part], own[part], amounts[part]
            if level:
                right = flat.take(feature.take(node) + row * width) > cut.take(node)
                node = child.take(node)
                node += right
                own[part] = node
                chosen = np.flatnonzero(counted.take(node))
                row, node, amount = row.take(chosen), node.take(chosen) >> 1, amount.take(chosen)
            joint.add(found, row, node, amount)
        sums = np.stack(joint.by_bin(found))
        if level:  # only the smaller child of each node was added up; the other one has the rest
            rest = above - sums
            rest[1][rest[0] == 0] = 0  # no rounding errors in empty bins: the first of equally good cuts is taken
            both = np.stack([sums, rest], axis=2)
            both[:, ~counted[:-1:2]] = both[:, ~counted[:-1:2], ::-1]
            sums = both.reshape(2, len(ids), -1)
        best = best_splits(*sums, rows.widths, min_rows, least, features)
        inner = np.flatnonzero(best["feature"] >= 0)
        if not len(inner):
            break
        split, above, best = ids[inner], sums[:, inner], {name: values[inner] for name, values in best.items()}
        tree.feature[split], tree.cut[split] = best["feature"], best["cut"]
        right_n = best["n"] - best["left_n"]
        for side, n, total in ((1, best["left_n"], best["left_total"]), (2, right_n, best["total"] - best["left_total"])):
            tree.value[2 * split + side], tree.count[2 * split + side] = total / n, n
        feature, cut = np.zeros(len(ids) + 1, np.int64), np.full(len(ids) + 1, 255, np.uint8)
        child = np.full(len(ids) + 1, 2 * len(split))
        feature[inner], cut[inner], child[inner] = best["feature"], best["cut"], 2 * np.arange(len(split))
        smaller = best["left_n"] <= right_n
        counted = np.append(np.stack([smaller, ~smaller], axis=1).reshape(-1), False)
        ids = np.stack([2 * split + 1, 2 * split + 2], axis=1).reshape(-1)
    return tree


def boost(rows: BinnedRows, train: np.ndarray, max_depth: int, learning_rate: float, subsample: float, colsample: float,
          min_split_gain: float, seed: int) -> Iterator[tuple[Tree, np.ndarray]]:
    """Boosted trees on the rows marked in ``train``, without end: each tree and the predictions of all rows so far.

    Predictions start at the mean label. Rows and features are drawn anew for each tree.
    """
    random, width = np.random.default_rng(seed), len(rows.bins)
    prediction = np.full(len(rows.y), rows.y[train].mean())
    while True:
        drawn = train & (random.random(len(train)) < subsample) if subsample < 1 else train
        features = np.sort(random.permutation(width)[:max(1, round(colsample * width))])
        tree = grow(rows, rows.y - prediction, drawn, max_depth, min_gain=min_split_gain, features=features)
        tree.value *= learning_rate
        prediction += tree.predict(rows.bins)
        yield tree, prediction


def boosting_errors(rows: BinnedRows, fold: int, rounds: list[int], *settings: float) -> list[tuple[int, float]]:
    """(rounds, squared error on ``fold``) of one boosted model trained on the other folds, after each of ``rounds``."""
    held = rows.fold == fold
    return [(done, float(np.sum((rows.y - prediction)[held] ** 2)))
            for done, (_, prediction) in zip(range(1, max(rounds) + 1), boost(rows, ~held, *settings)) if done in rounds]


def boosted_prediction(vectors: DataFrame, features: str, label: str, rounds: int, *settings: float) -> Column:
    """The prediction from column ``features`` by boosted trees trained on ``vectors`` in one task."""
    shared, edges = share_binned(vectors.withColumn("fold", F.lit(0)), features, label)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = BinnedRows(*shared.value)
        for _ in frames:
            trees = [t for _, (t, _) in zip(range(rounds), boost(rows, rows.fold == 0, *settings))]
            yield pd.DataFrame({"mean": rows.y.mean(), "feature": [t.feature for t in trees], "cut": [t.cut.astype(int) for t in trees],
                                "value": [t.value for t in trees]})

    schema = "mean double, feature array<long>, cut array<long>, value array<double>"
    fitted = vectors.sparkSession.range(1, numPartitions=1).mapInPandas(run, schema).toPandas()
    shared.destroy()
    depth = int(settings[0])
    nodes = [np.vstack(fitted[name]) for name in ("feature", "cut", "value")]

    def predict(x: pd.Series) -> pd.Series:
        bins = np.asfortranarray(binned(np.vstack(x.to_numpy()), edges)) if len(x) else np.zeros((len(edges), 0), np.uint8)
        out = np.full(len(x), fitted["mean"][0])
        for feature, cut, value in zip(*nodes):
            tree = Tree(depth)
            tree.feature, tree.cut, tree.value = feature, cut, value
            out += tree.predict(bins)
        return pd.Series(out)

    return F.pandas_udf(predict, "double")(vector_to_array(features))


def forest_errors(rows: BinnedRows, fold: int, tree_counts: list[int], depths: list[int], splits: list[int], min_rows: int,
                  seed: int) -> list[tuple[tuple[int, int, int], float]]:
    """((trees, depth, rows to split), squared error on ``fold``) of all settings that one forest on the other folds holds.

    The first k trees are the forest of k trees, and a tree's top levels are the
    shallower tree. Rows stop in the first node that is too small to split.
    """
    random, train = np.random.default_rng(seed), np.flatnonzero(rows.fold != fold)
    held = rows.fold == fold
    bins, y = np.asfortranarray(rows.bins[:, held]), rows.y[held]
    sums, out = np.zeros((len(depths), len(splits), len(y))), []
    for done in range(1, max(tree_counts) + 1):
        weight = np.bincount(random.choice(train, len(train)), minlength=len(held))
        tree = grow(rows, rows.y, weight, max(depths), min_rows)
        stopped = [np.zeros(len(y), np.int64) for _ in splits]
        for level, node in enumerate(tree.paths(bins)):
            for s, smallest in enumerate(splits):
                # A row moves on only if it is still where the full tree had it one level up.
                above = (node - 1) // 2
                moves = (stopped[s] == above) & (tree.count[above] >= smallest) if level else np.zeros(len(y), bool)
                stopped[s] = np.where(moves, node, stopped[s])
                if level in depths:
                    sums[depths.index(level), s] += tree.value[stopped[s]]
        if done in tree_counts:
            errors = ((y - sums / done) ** 2).sum(axis=2)
            out += [((done, d, s), float(errors[i, j])) for i, d in enumerate(depths) for j, s in enumerate(splits)]
    return out


def train_all(shared: Broadcast, spark: SparkSession, models: int, train: Callable[[BinnedRows, int], list[tuple[int, float]]]) -> dict[int, dict[int, float]]:
    """Run ``train(rows, model)`` for each model number, one task each; its (setting, error) pairs by model."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = BinnedRows(*shared.value)
        for frame in frames:
            for model in frame["id"]:
                settings, errors = zip(*train(rows, int(model)))
                yield pd.DataFrame({"model": model, "setting": settings, "error": errors})

    found: dict[int, dict[int, float]] = {}
    for row in spark.range(models, numPartitions=models).mapInPandas(run, "model long, setting long, error double").collect():
        found.setdefault(row["model"], {})[row["setting"]] = row["error"]
    return found
