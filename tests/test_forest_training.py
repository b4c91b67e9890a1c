"""Forests trained level by level on spread rows, against trees grown on the whole table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from skuflow.operators import forest_training as T
from skuflow.operators import models as M
from skuflow.operators import shared_training as shared
from skuflow.operators.trees import forest_prediction


def test_spread_rows_give_the_trees_of_the_whole_table(spark, monkeypatch):
    random = np.random.default_rng(3)
    x = np.column_stack([random.integers(0, 5, 900), random.integers(0, 2, 900), random.random(900), random.random(900)]).astype(float)
    y = np.round(10 * x[:, 0] * x[:, 1] + 30 * x[:, 2] ** 2 + random.random(900), 3)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b), 0) for a, b in zip(x, y)], [M.FEATURES, M.LABEL, "fold"])
    monkeypatch.setattr(T, "DRAWS", np.ones(1 << 16, np.uint8))  # each tree sees every row once
    estimator = M.forest(M.ForestSettings(num_trees=2, max_depth=5, min_rows_per_leaf=3))
    model = T.train_forest(rows.repartition(3), estimator, 900)
    found = [r.p for r in rows.select(forest_prediction(spark, model, M.FEATURES, 0).alias("p")).collect()]

    binned, _ = shared.share_binned(rows, M.FEATURES, M.LABEL)
    table = shared.BinnedRows(*binned.value)
    tree = shared.grow(table, table.y, np.ones(900), 5, 3)
    *_, leaf = tree.paths(table.bins)
    assert found == pytest.approx(list(tree.value[leaf]))
    assert len(set(np.round(found, 6))) > 20


def test_large_training_sets_leave_the_rows_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(M, "MAX_MLLIB_FOREST_ROWS", 0)
    columns = M.feature_columns("monthly")
    rows = spark.range(400).selectExpr("concat('W', id % 3) AS warehouse_id", *[f"double(id * {k + 3} % 17) AS {c}" for k, c in enumerate(columns)],
                                       f"double(id * 3 % 17) AS {M.LABEL}")
    scored, pipeline = M.fit_and_predict(rows, rows, "monthly", M.ForestSettings(num_trees=20, max_depth=6), [M.LABEL])
    assert isinstance(pipeline.stages[-1], T.GrownForest)
    errors = [(r[M.LABEL] - r[M.PREDICTION]) ** 2 for r in scored.collect()]
    assert len(errors) == 400 and np.mean(errors) < 1
