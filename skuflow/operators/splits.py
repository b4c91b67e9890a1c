"""Ordered train/test splits, contiguous cross-validation folds and warehouse one-hot columns.

The feature rows are put in one total order (period, then SKU, then warehouse)
with ``ordering.global_row_number``, which numbers the rows of each range of the
order after turning the ranges' counts into offsets. The first 75% of positions train;
folds are consecutive blocks of the training positions. Only row counts reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import Grain, grain_of
from .ordering import global_row_number


def ordered_positions(features: DataFrame, grain: Grain | str) -> DataFrame:
    """Adds ``position``: the 1-based rank by period, then sku_id, then warehouse_id."""
    g = grain_of(grain)
    return global_row_number(features, [*g.periods, "sku_id", "warehouse_id"], "position")


def train_size(n: int, train_fraction: float = 0.75) -> int:
    """Rows that train: ``floor(train_fraction * n)``."""
    return int(train_fraction * n)


def ordered_split(features: DataFrame, grain: Grain | str, train_fraction: float = 0.75) -> DataFrame:
    """Adds ``position`` and ``split``: the first ``floor(0.75 n)`` positions are 'train', the rest 'test'."""
    return ordered_split_with_size(features, grain, train_fraction)[0]


def ordered_split_with_size(features: DataFrame, grain: Grain | str,
                            train_fraction: float = 0.75) -> tuple[DataFrame, int]:
    """``ordered_split`` and the number of training rows."""
    positioned = ordered_positions(features, grain)  # reads rows already written, so counting them is cheap
    cut = train_size(positioned.count(), train_fraction)
    return positioned.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test")), cut


def fold_bounds(train_rows: int, folds: int = 3) -> list[int]:
    """Last position of each fold: ``floor(t / k)`` rows each, the first ``t mod k`` folds one more."""
    base, extra = divmod(train_rows, folds)
    bounds, end = [], 0
    for i in range(folds):
        end += base + (1 if i < extra else 0)
        bounds.append(end)
    return bounds


def fold_column(train_rows: int, folds: int = 3, position: str = "position") -> F.Column:
    """Fold number 0..folds-1 of a training position, consecutive blocks in position order."""
    bounds = fold_bounds(train_rows, folds)
    expr = F.lit(folds - 1)
    for i in reversed(range(folds - 1)):
        expr = F.when(F.col(position) <= bounds[i], i).otherwise(expr)
    return expr.cast("int")


def contiguous_folds(split_rows: DataFrame, folds: int = 3, train_rows: int | None = None) -> DataFrame:
    """The 'train' rows of an ordered split with their fold number (``train_rows`` if known, else counted)."""
    train = split_rows.where(F.col("split") == "train")
    return train.withColumn("fold", fold_column(train.count() if train_rows is None else train_rows, folds))


def category_values(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a low-cardinality column, ascending by code point."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def one_hot_columns(column: str, values: list[str]) -> list[F.Column]:
    """One 0/1 column per value, named ``<column>_<value>``."""
    return [F.when(F.col(column) == v, 1).otherwise(0).alias(f"{column}_{v}") for v in values]


def one_hot_encode(df: DataFrame, column: str = "warehouse_id", values: list[str] | None = None) -> DataFrame:
    """Adds one 0/1 column per distinct value of ``column``, in ascending order, none dropped."""
    values = category_values(df, column) if values is None else values
    return df.select("*", *one_hot_columns(column, values))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """test_rows, mse, rmse and r2 in one aggregation.

    r2 = 1 - SSE / SST. With all labels equal (SST = 0) it is 1 if every error
    is 0 and 0 otherwise.
    """
    err = F.col(label) - F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("mse"),
                 F.sum(err * err).alias("_sse"), (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, 1.0).otherwise(0.0))
    return agg.select("test_rows", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
