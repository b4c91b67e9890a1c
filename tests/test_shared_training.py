"""Models trained from shared rows: trees equal an exhaustive search, errors equal those of separate predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from skuflow import schemas
from skuflow.operators import models as M
from skuflow.operators import shared_training as T
from skuflow.plans import forecasting


def _rows(n=60, seed=1):
    random = np.random.default_rng(seed)
    bins = np.stack([random.integers(0, 5, n), random.integers(0, 2, n), np.zeros(n, int)]).astype(np.uint8)
    return T.BinnedRows(bins, np.round(3.0 * bins[0] * bins[1] + random.normal(size=n), 2), np.arange(n) % 3)


def _exhaustive(bins, y, depth, min_rows, min_gain):
    """Predictions of the least-squares tree found by trying every split of every node."""
    def error(rows):
        return ((y[rows] - y[rows].mean()) ** 2).sum()

    def split(rows, levels):
        options = [(error(rows) - error(rows[left]) - error(rows[~left]), f, cut, left) for f in range(len(bins)) for cut in range(5)
                   if min((left := bins[f][rows] <= cut).sum(), (~left).sum()) >= min_rows] if levels else []
        best = max(options, key=lambda o: o[0], default=(0,))
        if best[0] <= max(min_gain, 1e-9):
            return {int(r): y[rows].mean() for r in rows}
        return split(rows[best[3]], levels - 1) | split(rows[~best[3]], levels - 1)

    found = split(np.arange(len(y)), depth)
    return np.array([found[r] for r in range(len(y))])


@pytest.mark.parametrize("depth, min_rows, min_gain", [(0, 1, 0), (1, 1, 0), (3, 1, 0), (3, 6, 0), (4, 2, 5.0), (3, 40, 0)])
def test_tree_equals_exhaustive_search(depth, min_rows, min_gain):
    rows = _rows()
    tree = T.grow(rows, rows.y, np.ones(60), depth, min_rows, min_gain)
    *_, leaf = tree.paths(rows.bins)
    assert np.allclose(tree.value[leaf], _exhaustive(rows.bins, rows.y, depth, min_rows, min_gain))


@pytest.mark.parametrize("nodes", [2, 4096])
def test_joint_codes_give_the_sums_of_each_bin(nodes):
    """Five features are added up in fewer passes, and every bin of every node keeps its own count and label sum."""
    random, widths = np.random.default_rng(4), [7, 2, 30, 2, 5]
    bins = np.stack([random.integers(0, w, 500) for w in widths]).astype(np.uint8)
    node, y, weight = random.integers(0, 2, 500), random.random(500), random.integers(0, 4, 500)
    joint = T.JointBins(bins, widths, nodes)
    assert len(joint.codes) < len(widths)
    found = joint.empty(2)
    joint.add(found, np.arange(500), node, weight + 1j * weight * y)
    for sums, amounts in zip(joint.by_bin(found), (weight, weight * y)):
        assert np.allclose(sums, np.concatenate([[[amounts[(node == n) & (b == k)].sum() for k in range(w)] for n in (0, 1)]
                                                 for b, w in zip(bins, widths)], axis=1))


def test_below_the_root_only_smaller_children_are_added_up(monkeypatch):
    added, add = [], T.JointBins.add
    monkeypatch.setattr(T.JointBins, "add", lambda self, found, rows, *rest: (added.append(len(rows)), add(self, found, rows, *rest)))
    rows = _rows(900)
    T.grow(rows, rows.y, np.ones(900), 3)
    assert added[0] == 900 and 0 < max(added[1:]) <= 450


def test_repeated_rows_count_by_their_weight():
    rows, twice = _rows(), np.repeat(np.arange(60), 2)
    repeated = T.BinnedRows(rows.bins[:, twice], rows.y[twice], rows.fold[twice])
    once, all_rows = T.grow(rows, rows.y, np.full(60, 2), 3, 4), T.grow(repeated, repeated.y, np.ones(120), 3, 4)
    assert np.array_equal(once.feature, all_rows.feature) and np.allclose(once.value, all_rows.value)


def test_equal_labels_give_no_split():
    rows = _rows()
    assert (T.grow(rows, np.full(60, 0.1), np.ones(60), 3).feature == -1).all()


def test_forest_errors_of_smaller_settings():
    """A setting inside a larger forest has the error of that setting's own forest."""
    rows = _rows()
    found = dict(T.forest_errors(rows, 0, [2, 4], [1, 3], [2, 20], 2, seed=5))
    assert len(found) == 8
    for (trees, depth, splits), error in found.items():
        assert T.forest_errors(rows, 0, [trees], [depth], [splits], 2, seed=5) == [((trees, depth, splits), pytest.approx(error))]


def test_boosting_lowers_the_training_error_and_scores_each_round_count():
    rows = _rows(300)
    settings = (3, 0.3, 1.0, 1.0, 0.0, 42)
    errors = dict(T.boosting_errors(rows, 0, [1, 5, 20], *settings))
    assert list(errors) == [1, 5, 20] and errors[20] < errors[1]
    assert dict(T.boosting_errors(rows, 0, [5], *settings))[5] == errors[5]


def test_boosted_prediction_on_other_rows(spark):
    values = [(Vectors.dense([float(i % 7), float(i % 2)]), float(i % 7 + 10 * (i % 2))) for i in range(400)]
    rows = spark.createDataFrame(values, ["features", "y"])
    prediction = T.boosted_prediction(rows, "features", "y", 60, 3, 0.3, 1.0, 1.0, 0.0, 42)
    assert all(abs(r.p - r.y) < 0.1 for r in rows.limit(50).select("y", prediction.alias("p")).collect())


def test_forecast_takes_searched_settings(spark, sf001):
    best = spark.createDataFrame([("weekly", "random_forest", 3, None, 2, 8, 4, None, None, None, None, 1.0),
                                  ("weekly", "boosted_trees", None, 5, 2, None, None, 0.1, 0.8, 1.0, 0.0, 2.0)], schemas.BEST_SETTINGS)
    forest = forecasting.searched_settings(best, "weekly")
    assert forest == M.ForestSettings(num_trees=3, max_depth=2, min_rows_to_split=8, min_rows_per_leaf=4)
    boosted = forecasting.searched_settings(best, "weekly", "boosted_trees")
    assert boosted == M.BoostingSettings(5, 2, 0.1, 0.8, 1.0, 0.0)
    results = [forecasting.forecast_weekly(spark, sf001, settings=s).collect() for s in (forest, boosted)]
    assert len(results[0]) == len(results[1]) > 0 and results[0] != results[1]
    with pytest.raises(ValueError):
        forecasting.searched_settings(best, "monthly")


def test_backtest_of_small_grids(spark, sf001, scratch, monkeypatch):
    forests = {"num_trees": [3, 5], "max_depth": [2, 4], "min_rows_to_split": [6], "min_rows_per_leaf": [2]}
    boosting = {"rounds": [5, 20], "max_depth": [2], "learning_rate": [0.1], "subsample": [1.0], "colsample": [1.0], "min_split_gain": [0.0]}
    monkeypatch.setitem(forecasting._PRESETS, "monthly", (M.ForestSettings(20, 5), M.BoostingSettings(100, 3, 0.1), forests, boosting))
    rows = {r.model: r for r in forecasting.backtest(spark, sf001, "monthly", scratch).collect()}
    assert rows["random_forest"].test_rows == rows["boosted_trees"].test_rows > 0
    assert all(r.r2 > 0 and r.rmse == pytest.approx(r.mse ** 0.5) for r in rows.values())
    best = {r.model: r for r in spark.read.parquet(f"{scratch}/best_settings").collect()}
    assert best["random_forest"].num_trees in (3, 5) and best["random_forest"].rounds is None
    assert best["boosted_trees"].rounds in (5, 20) and best["boosted_trees"].num_trees is None
