"""Searches: the node-table scorer reproduces MLlib's predictions, and searches return every setting once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from skuflow.operators import models as M
from skuflow.operators import trees as T


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        x = rng.normal(size=3)
        w = i % 3
        onehot = [1.0 if w == j else 0.0 for j in range(3)]
        y = float(5 * x[0] - 2 * x[1] + (x[2] > 0) * 3 + 4 * w + rng.normal())
        rows.append((Vectors.dense([*x, *onehot]), y, i % 3))
    df = spark.createDataFrame(rows, ["features", "order_quantity", "fold"])
    return df.persist()


def _x(df):
    pdf = df.select(vector_to_array("features").alias("x"), "order_quantity").toPandas()
    return np.vstack(pdf.x.to_numpy()), pdf.order_quantity.to_numpy()


def test_scorer_matches_mllib_forest_and_truncation(spark, vectors):
    rf = M.forest(M.ForestSettings(num_trees=8, max_depth=5, min_rows_per_leaf=2)).fit(vectors)
    trees = T.read_trees(spark, rf)
    x, _ = _x(vectors)
    mllib = rf.transform(vectors).select("predicted_quantity").toPandas().predicted_quantity.to_numpy()
    paths = T.descend(trees, x, 5)
    assert np.allclose(trees.prediction[paths[-1]].mean(axis=1), mllib)
    shallow = M.forest(M.ForestSettings(num_trees=8, max_depth=2, min_rows_per_leaf=2)).fit(vectors)
    mllib2 = shallow.transform(vectors).select("predicted_quantity").toPandas().predicted_quantity.to_numpy()
    assert np.allclose(trees.prediction[paths[2]].mean(axis=1), mllib2)


def test_small_nodes_are_not_split_when_predicting(spark):
    """Six rows split in the middle; the three rows on each side stay together if six are needed to split."""
    rows = spark.createDataFrame([(Vectors.dense([float(i)]), y) for i, y in enumerate([1.0, 2.0, 3.0, 11.0, 12.0, 13.0])],
                                 ["features", "order_quantity"]).coalesce(1)
    forest = RandomForestRegressor(labelCol="order_quantity", numTrees=1, maxDepth=4, bootstrap=False,
                                   featureSubsetStrategy="all").fit(rows)

    def predicted(min_rows):
        return [r.p for r in rows.select(T.forest_prediction(spark, forest, "features", min_rows).alias("p")).collect()]
    assert predicted(0) == [1.0, 2.0, 3.0, 11.0, 12.0, 13.0]
    assert predicted(6) == [2.0, 2.0, 2.0, 12.0, 12.0, 12.0]
    assert predicted(7) == [7.0] * 6
