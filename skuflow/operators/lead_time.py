"""Forecasts several weeks ahead, in which each week builds on the forecasts before it."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import features as feat
from . import models as M
from .trees import Trees, descend, read_trees

# Travels with each task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The last quantities of a series, newest first, as many as the longest lag.
RECENT = "recent_quantities"

STEPS = ("sku_id string, warehouse_id string, step int, year int, month int, week int, "
         "lag_1 double, lag_2 double, lag_7 double, predicted_quantity double")

#: Series that are scored at a time.
BLOCK = 500


def rows_before(sales: DataFrame, inventory: DataFrame, year: int, month: int, week: int) -> DataFrame:
    """Weekly feature rows from the sales before a week, split for its forecast, with each row's recent quantities."""
    feat.validate_target("week", year, month, week)
    before = sales.where(F.col("order_date") < feat.first_day(year, month, week))
    lines = feat.append_target_rows(feat.with_periods(before), feat.target_rows(inventory, year, month, week))
    window = feat.series_window(feat.WEEKLY)
    recent = F.array(*[F.lag("order_quantity", n).over(window) for n in range(1, max(feat.WEEKLY.lags) + 1)])
    rows = feat.add_features(feat.imputed_period_demand(lines, feat.WEEKLY).withColumn(RECENT, recent), feat.WEEKLY)
    return feat.period_split(rows, feat.WEEKLY, year, month, week).where(F.col("split") != "unused")


def forecast_steps(score: DataFrame, pipeline: PipelineModel, min_rows: int, monday: dt.date, weeks: int) -> DataFrame:
    """The forest's forecasts of each series in ``score`` for ``weeks`` weeks from ``monday`` on.

    After the first week, the weeks already forecast count as sales. The week itself
    counts with the quantity of its placeholder, as in the first one.
    """
    spark, grain = score.sparkSession, feat.WEEKLY
    forest = pipeline.stages[-1]
    depth, shared = forest.getMaxDepth(), spark.sparkContext.broadcast(dict(vars(read_trees(spark, forest))))
    days = [monday + dt.timedelta(weeks=k) for k in range(weeks)]
    periods = [(day.year, day.month, day.isocalendar().week) for day in days]
    place = {name: k for k, name in enumerate(M.feature_columns(grain))}
    lags, rolling, window = grain.lags, place[grain.rolling], grain.window

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = Trees(**shared.value)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                yield from steps(trees, batch.iloc[at:at + BLOCK])

    def steps(trees: Trees, series: pd.DataFrame) -> Iterator[pd.DataFrame]:
        x, recent = np.vstack(series["x"].to_numpy()), np.vstack(series[RECENT].to_numpy())
        own = series["order_quantity"].to_numpy()
        for step, period in enumerate(periods, 1):
            if step > 1:
                x[:, [place["year"], place["month"], place["week"]]] = period
                for n in lags:
                    x[:, place[f"lag_{n}"]] = recent[:, n - 1]
                x[:, rolling] = (recent[:, :window - 1].sum(axis=1) + own) / window
                x[:, place["cumulative_sum"]] += recent[:, 0]
            predicted = trees.prediction[descend(trees, x, depth, min_rows)[-1]].mean(axis=1)
            yield pd.DataFrame({
                "sku_id": series["sku_id"].to_numpy(), "warehouse_id": series["warehouse_id"].to_numpy(), "step": step,
                "year": period[0], "month": period[1], "week": period[2],
                **{f"lag_{n}": x[:, place[f"lag_{n}"]] for n in lags}, "predicted_quantity": predicted})
            recent = np.column_stack([predicted, recent[:, :-1]])

    encoded = PipelineModel(stages=pipeline.stages[:-1]).transform(score)
    return encoded.select(*feat.SERIES, "order_quantity", RECENT, vector_to_array(M.FEATURES).alias("x")).mapInPandas(run, STEPS)
