"""Forecast models on MLlib: feature assembly, preset forests and boosted trees, scoring.

One model is shared by all series. The feature vector holds the period columns,
the lag features and one 0/1 column per warehouse code (``StringIndexer`` in
alphabetical order and ``OneHotEncoder`` without dropping a level, so column i
is the i-th code in ascending order). Training runs as distributed MLlib jobs;
only the fitted trees live on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import shared_training as shared
from .features import Grain, grain_of
from .forest_training import train_forest
from .trees import check_size, forest_prediction

LABEL = "order_quantity"
PREDICTION = "predicted_quantity"
FEATURES = "features"


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings. MLlib has no ``min_rows_to_split``; fitted trees are cut back to it."""

    num_trees: int = 250
    max_depth: int = 9
    min_rows_per_leaf: int = 2
    min_rows_to_split: int = 6
    seed: int = 42
    max_bins: int = 64


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree settings on squared error."""

    rounds: int = 300
    max_depth: int = 2
    learning_rate: float = 0.03
    subsample: float = 1.0
    colsample: float = 1.0
    min_split_gain: float = 1.0
    seed: int = 42
    max_bins: int = 64


#: Preset models: the forecast job and the weekly backtest share one forest.
FOREST_WEEKLY = ForestSettings()
FOREST_MONTHLY = ForestSettings(min_rows_per_leaf=1)
BOOSTING_WEEKLY = BoostingSettings()
BOOSTING_MONTHLY = BoostingSettings(rounds=200, learning_rate=0.05, subsample=0.8)


def feature_columns(grain: Grain | str) -> list[str]:
    """Numeric feature columns of a grain, before the warehouse columns."""
    return grain_of(grain).features


def encoder_stages(category: str = "warehouse_id") -> list:
    """Index the category alphabetically and expand it to one 0/1 slot per value, none dropped.

    The encoding is always fitted over every row it will encode, so an unknown
    value is an error rather than an extra slot.
    """
    return [
        StringIndexer(inputCol=category, outputCol=f"{category}_index", stringOrderType="alphabetAsc",
                      handleInvalid="error"),
        OneHotEncoder(inputCol=f"{category}_index", outputCol=f"{category}_onehot", dropLast=False,
                      handleInvalid="error"),
    ]


def assembler(grain: Grain | str, category: str = "warehouse_id") -> VectorAssembler:
    return VectorAssembler(inputCols=[*feature_columns(grain), f"{category}_onehot"], outputCol=FEATURES)


def fit_encoder(rows: DataFrame, grain: Grain | str) -> PipelineModel:
    """Fit the warehouse encoding on ``rows`` (the forecast encodes over training and scoring rows together)."""
    return Pipeline(stages=[*encoder_stages(), assembler(grain)]).fit(rows)


def forest(settings: ForestSettings) -> RandomForestRegressor:
    """A regression forest considering every feature at each split, as the presets do."""
    return RandomForestRegressor(
        featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION, numTrees=settings.num_trees,
        maxDepth=settings.max_depth, minInstancesPerNode=settings.min_rows_per_leaf,
        featureSubsetStrategy="all", seed=settings.seed, maxBins=settings.max_bins)


def boosted_trees(settings: BoostingSettings) -> GBTRegressor:
    """Boosted regression trees on squared error.

    MLlib fits each tree to twice the residual, so its step size is half the
    usual learning rate; the feature subsample is drawn per node.
    """
    strategy = "all" if settings.colsample >= 1.0 else str(settings.colsample)
    return GBTRegressor(
        featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION, lossType="squared",
        maxIter=settings.rounds, stepSize=settings.learning_rate / 2.0, maxDepth=settings.max_depth,
        subsamplingRate=settings.subsample, featureSubsetStrategy=strategy,
        minInfoGain=settings.min_split_gain, seed=settings.seed, maxBins=settings.max_bins,
        checkpointInterval=10)


#: Training rows per partition at most. MLlib's trees merge one histogram array
#: per partition at every level, so small training sets fit fastest with one
#: partition per core, and large ones with partitions of bounded size.
MAX_ROWS_PER_PARTITION = 1_000_000


#: Most training rows of an MLlib forest, which passes over the rows many times per
#: tree level. Larger ones take one pass (``forest_training``).
MAX_MLLIB_FOREST_ROWS = 200_000


def training_partitions(rows: int, parallelism: int) -> int:
    """Partitions for a training set: one per core, more when partitions would exceed the row bound."""
    return max(parallelism, -(-rows // MAX_ROWS_PER_PARTITION))


def fit_and_predict(train: DataFrame, test: DataFrame, grain: Grain | str,
                    settings: ForestSettings | BoostingSettings,
                    keep: list[str]) -> tuple[DataFrame, PipelineModel]:
    """Encode over both sets, fit a model with ``settings`` on ``train`` and score ``test``.

    Returns the scored rows (``keep`` columns plus the prediction) and the fitted
    pipeline. Boosted trees are trained on shared rows where these are few enough,
    and the pipeline then ends with the encoding.
    """
    is_forest = isinstance(settings, ForestSettings)
    if is_forest:
        check_size(settings.num_trees, settings.max_depth)
    encoder = fit_encoder(train.unionByName(test), grain)
    vectors = encoder.transform(train).select(FEATURES, LABEL)
    n_rows = vectors.count()
    if not is_forest and n_rows <= shared.MAX_SHARED_ROWS:
        prediction = shared.boosted_prediction(
            vectors, FEATURES, LABEL, settings.rounds, settings.max_depth, settings.learning_rate, settings.subsample,
            settings.colsample, settings.min_split_gain, settings.seed)
        return encoder.transform(test).select(*keep, prediction.alias(PREDICTION)), encoder
    if is_forest and n_rows > MAX_MLLIB_FOREST_ROWS:
        model = train_forest(vectors, forest(settings), n_rows)
    else:
        parallelism = train.sparkSession.sparkContext.defaultParallelism
        train_vec = vectors.repartition(training_partitions(n_rows, parallelism)).persist()
        try:
            model = (forest(settings) if is_forest else boosted_trees(settings)).fit(train_vec)
        finally:
            train_vec.unpersist()
    encoded = encoder.transform(test)
    if is_forest:
        prediction = forest_prediction(train.sparkSession, model, FEATURES, settings.min_rows_to_split)
        scored = encoded.select(*keep, prediction.alias(PREDICTION))
    else:
        scored = model.transform(encoded).select(*keep, PREDICTION)
    return scored, PipelineModel(stages=[*encoder.stages, model])
