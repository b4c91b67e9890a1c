"""Forecast, fit, search and backtest jobs on the weekly and monthly feature rows.

* ``forecast_weekly`` / ``forecast_monthly``: train one forest on the rows
  before the target period (in the forecast job's sense) and predict the
  target period for every stocked series with enough history; the predictions
  are written as CSV (and, weekly, appended to ``weekly_predicted_data``).
* ``fit_*``: fit a preset model on the first 75% of feature rows in period
  order and predict the rest.
* ``grid_search_*`` / ``random_search_*``: score settings by three-fold
  contiguous cross-validation on those training rows.
* ``backtest_*``: run both searches, then fit both presets and report test error.
* ``backtest_best_settings``: the best settings of all searches as a table, which a
  forecast takes instead of its preset (``searched_settings``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..operators import features as feat
from ..operators import models as M
from ..operators import lead_time, search, splits
from ..operators import segmentation as seg
from ..session import cut_lineage, run_path
from ..sources.sinks import append_load, write_csv
from .common import inventory, sales
from .features import TARGET, features_for

log = logging.getLogger(__name__)


def _labelled(sold: DataFrame, stock: DataFrame, grain: feat.Grain, year: int, month: int, week: int | None,
              history: str = "same_weeks") -> DataFrame:
    """Feature rows labelled 'train' or 'score' for a target period, written once."""
    rows = feat.forecast_rows(sold, stock, grain, year, month, week)
    return cut_lineage(feat.period_split(rows, grain, year, month, week, history).where(F.col("split") != "unused"))


def _predicted(labelled: DataFrame, grain: feat.Grain, settings: M.ForestSettings | M.BoostingSettings = M.FOREST_WEEKLY) -> DataFrame:
    """The 'score' rows' keys and predictions by a model trained on the 'train' rows, written once."""
    train, score = (labelled.where(F.col("split") == part) for part in ("train", "score"))
    if train.limit(1).count() == 0:
        raise ValueError("no training rows before the target period")
    return cut_lineage(M.fit_and_predict(train, score, grain, settings, [*feat.SERIES, *grain.periods])[0])


def week_forecast(sold: DataFrame, stock: DataFrame, year: int = TARGET[0], month: int = TARGET[1], week: int = TARGET[2]) -> DataFrame:
    """The target week's forecast from cleaned sales and inventory rows, without storing it."""
    return _predicted(_labelled(sold, stock, feat.WEEKLY, year, month, week), feat.WEEKLY)


def _forecast(spark: SparkSession, data_dir: str, grain: feat.Grain, year: int, month: int, week: int | None,
              settings: M.ForestSettings | M.BoostingSettings, output: str | None, history: str = "same_weeks") -> DataFrame:
    labelled = _labelled(sales(spark, data_dir), inventory(spark, data_dir), grain, year, month, week, history)
    predictions = _predicted(labelled, grain, settings)
    out = output or run_path(spark, f"forecast_{grain.name}")
    write_csv(predictions, f"{out}/predictions_csv")
    if grain is feat.WEEKLY:
        append_load(predictions.select("sku_id", "predicted_quantity"), f"{out}/weekly_predicted_data",
                    schemas.WEEKLY_PREDICTED_DATA)
    return predictions


def forecast_weekly(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1],
                    week: int = TARGET[2], output: str | None = None, history: str = "same_weeks",
                    settings: M.ForestSettings | M.BoostingSettings = M.FOREST_WEEKLY) -> DataFrame:
    """Predicted quantity of the target week per stocked series with enough history.

    ``history='all'`` trains on every earlier week instead of the same weeks of every year.
    """
    feat.validate_target("week", year, month, week)
    return _forecast(spark, data_dir, feat.WEEKLY, year, month, week, settings, output, history)


def forecast_monthly(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1],
                     output: str | None = None, history: str = "same_weeks",
                     settings: M.ForestSettings | M.BoostingSettings = M.FOREST_WEEKLY) -> DataFrame:
    """Predicted quantity of the target month per stocked series with enough history."""
    feat.validate_target("month", year, month, None)
    return _forecast(spark, data_dir, feat.MONTHLY, year, month, None, settings, output, history)


def forecast(spark: SparkSession, data_dir: str, period: str, year: int, month: int, week: int | None = None,
             output: str | None = None, history: str = "same_weeks") -> DataFrame:
    """Forecast one week or one month; ``period`` is 'week' or 'month'."""
    feat.validate_target(period, year, month, week)
    if period == "week":
        return forecast_weekly(spark, data_dir, year, month, week, output, history)
    return forecast_monthly(spark, data_dir, year, month, output, history)


def forecast_vs_actual(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 11, week: int = 46) -> DataFrame:
    """A past week's forecast from the sales before it, beside the week before and what was then sold.

    Sales from the week's Monday on reach neither the features nor the training. A
    series without lines in the week sold 0. Nothing is added to the stored predictions.
    """
    lines, monday = sales(spark, data_dir), feat.first_day(year, month, week)
    labelled = _labelled(lines.where(F.col("order_date") < monday), inventory(spark, data_dir), feat.WEEKLY, year, month, week)
    keys = [*feat.SERIES, *feat.WEEKLY.periods]
    last = labelled.where(F.col("split") == "score").select(*keys, F.col("lag_1").alias("last_quantity"))
    in_week = lines.where(F.col("order_date").between(monday, monday + dt.timedelta(days=6)))
    sold = in_week.groupBy(*feat.SERIES).agg(F.sum("order_quantity").alias("sold"))
    return _predicted(labelled, feat.WEEKLY).join(last, keys).join(sold, list(feat.SERIES), "left").select(
        *keys, M.PREDICTION, "last_quantity", F.coalesce("sold", F.lit(0.0)).alias("actual_quantity"))


def forecast_lead_time(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1], week: int = TARGET[2],
                       weeks: int = 28) -> DataFrame:
    """Forecasts of every stocked series for each week until the latest delivery, from the given week on.

    One forest, trained on the sales before the first week's Monday, forecasts all
    weeks. Each week builds on the forecasts before it.
    """
    rows = cut_lineage(lead_time.rows_before(sales(spark, data_dir), inventory(spark, data_dir), year, month, week))
    train, score = (rows.where(F.col("split") == part) for part in ("train", "score"))
    if train.isEmpty():
        raise ValueError("no training rows before the first week")
    settings = M.FOREST_WEEKLY
    pipeline = M.fit_and_predict(train, score, feat.WEEKLY, settings, list(feat.SERIES))[1]
    monday = feat.first_day(year, month, week)
    return cut_lineage(lead_time.forecast_steps(score, pipeline, settings.min_rows_to_split, monday, weeks))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much to order for every SKU stocked at a warehouse.

    The reorder point is the forecast demand until the latest delivery, and the
    proposal is what the stock on hand lacks of it. Both are null where the forecast
    or the lead time is unknown. Repeated inventory rows count once.
    """
    rows = inventory(spark, data_dir)
    stock = rows.dropna(subset=list(feat.SERIES)).distinct().groupBy(*feat.SERIES).agg(
        F.sum(F.coalesce("current_inventory_quantity", F.lit(0.0))).alias("stock_on_hand"),
        F.max("maximum_lead_time").alias("maximum_lead_time"))
    forecasts = week_forecast(sales(spark, data_dir), rows).select(*feat.SERIES, M.PREDICTION)
    planned = stock.join(forecasts, list(feat.SERIES), "left").withColumn(
        "reorder_point", F.col(M.PREDICTION) * F.col("maximum_lead_time") / 7)
    lacking = F.col("reorder_point") - F.col("stock_on_hand")
    return planned.withColumn("order_proposal", F.when(lacking < 0, 0.0).otherwise(lacking))


def ordered_rows(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """Feature rows of a grain with their ordered position and train/test split, written once."""
    return cut_lineage(splits.ordered_split(features_for(spark, data_dir, grain), grain))


def _fit(spark: SparkSession, data_dir: str, grain: str, settings) -> DataFrame:
    return _fit_rows(ordered_rows(spark, data_dir, grain), feat.grain_of(grain), settings)


def _fit_rows(rows: DataFrame, grain: feat.Grain, settings) -> DataFrame:
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    return M.fit_and_predict(train, test, grain, settings, [*feat.SERIES, *grain.periods, M.LABEL])[0]


def fit_random_forest_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir, "weekly", M.FOREST_WEEKLY)


def fit_random_forest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir, "monthly", M.FOREST_MONTHLY)


def fit_boosted_trees_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir, "weekly", M.BOOSTING_WEEKLY)


def fit_boosted_trees_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir, "monthly", M.BOOSTING_MONTHLY)


def fold_vectors(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """Training rows of the ordered split as (features, label, fold), written once.

    The warehouse encoding is fitted over all feature rows, as the backtests do.
    """
    g = feat.grain_of(grain)
    split, train_rows = splits.ordered_split_with_size(features_for(spark, data_dir, grain), g)
    rows = cut_lineage(split)
    folded = splits.contiguous_folds(rows, train_rows=train_rows)
    return cut_lineage(M.fit_encoder(rows, g).transform(folded).select(M.FEATURES, M.LABEL, "fold"))


_PRESETS = {
    "weekly": (M.FOREST_WEEKLY, M.BOOSTING_WEEKLY, search.FOREST_GRID_WEEKLY, search.BOOSTING_GRID_WEEKLY),
    "monthly": (M.FOREST_MONTHLY, M.BOOSTING_MONTHLY, search.FOREST_GRID_MONTHLY, search.BOOSTING_GRID_MONTHLY),
}


def forest_search(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    grid = _PRESETS[grain][2]
    return search.forest_grid_search(spark, fold_vectors(spark, data_dir, grain), grid)


def boosting_search(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    grid = _PRESETS[grain][3]
    return search.boosting_random_search(spark, fold_vectors(spark, data_dir, grain), grid)


def grid_search_forest_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_search(spark, data_dir, "weekly")


def grid_search_forest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_search(spark, data_dir, "monthly")


def random_search_boosting_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosting_search(spark, data_dir, "weekly")


def random_search_boosting_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosting_search(spark, data_dir, "monthly")


def best_setting(results: DataFrame) -> dict:
    """The row marked best in a search result, as a dict."""
    return results.where(F.col("is_best")).limit(1).collect()[0].asDict()


def search_both(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """The best forest and boosting setting of a grain, one row each; both searches use the same folds."""
    vectors, grids = fold_vectors(spark, data_dir, grain), _PRESETS[grain][2:]
    best = [{"grain": grain, "model": model, **best_setting(run(spark, vectors, grid))} for model, run, grid in (
        ("random_forest", search.forest_grid_search, grids[0]), ("boosted_trees", search.boosting_random_search, grids[1]))]
    log.info("best %s settings: %s", grain, best)
    return spark.createDataFrame([[row.get(name) for name in schemas.BEST_SETTINGS.names] for row in best], schemas.BEST_SETTINGS)


def backtest(spark: SparkSession, data_dir: str, grain: str, report: str | None = None) -> DataFrame:
    """Search both model families, then fit both presets and score them on the test rows.

    The best searched settings are logged and written next to the run (``report``
    folder); the final fits use the presets, so the reported errors are those of the presets.
    """
    out = report or run_path(spark, f"backtest_{grain}")
    search_both(spark, data_dir, grain).write.mode("append").parquet(f"{out}/best_settings")
    g, rows = feat.grain_of(grain), ordered_rows(spark, data_dir, grain)
    parts = []
    for name, settings in zip(("random_forest", "boosted_trees"), _PRESETS[grain][:2]):
        scored = _fit_rows(rows, g, settings)
        parts.append(splits.regression_metrics(scored, M.LABEL, M.PREDICTION).select(F.lit(name).alias("model"), "*"))
    return parts[0].unionByName(parts[1])


def backtest_best_settings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The best forest and boosting settings per grain, written to ``output`` and read back.

    Settings that a model doesn't have are null. ``searched_settings`` turns a row into settings for a forecast.
    """
    out = output or run_path(spark, "best_settings")
    search_both(spark, data_dir, "weekly").unionByName(search_both(spark, data_dir, "monthly")).write.parquet(out)
    return spark.read.schema(schemas.BEST_SETTINGS).parquet(out)


def searched_settings(settings: DataFrame, grain: str, model: str = "random_forest") -> M.ForestSettings | M.BoostingSettings:
    """A grain's best settings from a table of ``backtest_best_settings``, for the ``settings`` of a forecast."""
    row = settings.where((F.col("grain") == grain) & (F.col("model") == model)).first()
    if row is None:
        raise ValueError(f"no searched settings for {grain} {model}")
    kind, keys = (M.ForestSettings, search.FOREST_KEYS) if model == "random_forest" else (M.BoostingSettings, search.BOOSTING_KEYS)
    return kind(**{key: row[key] for key in keys})


def backtest_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(spark, data_dir, "weekly")


def backtest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(spark, data_dir, "monthly")


def forecast_accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the preset forests per grain and ABC-XYZ class pair, to show which segments they serve worst.

    Each test row counts once under its SKU's classes; SKUs without classes are 'unclassified'.
    """
    classes = cut_lineage(seg.abc_xyz(sales(spark, data_dir), inventory(spark, data_dir)).dropDuplicates(["sku_id"]))
    tests = [fit(spark, data_dir).select(F.lit(grain).alias("grain"), "sku_id", F.col("order_quantity").alias("y"),
                                         (F.col("predicted_quantity") - F.col("order_quantity")).alias("error"))
             for grain, fit in (("weekly", fit_random_forest_weekly), ("monthly", fit_random_forest_monthly))]
    kinds = [F.coalesce(c, F.lit("unclassified")).alias(c) for c in ("abc_category", "xyz_category")]
    errors = (tests[0].unionByName(tests[1]).join(classes, "sku_id", "left").groupBy("grain", *kinds)
              .agg(F.count(F.lit(1)).alias("test_rows"), F.avg("y").alias("mean_quantity"),
                   F.avg(F.col("error") * F.col("error")).alias("mse"), F.var_pop("y").alias("_variance")))
    # Equal labels leave no variance to explain: 1 if they are all met, else 0.
    r2 = F.when(F.col("_variance") > 0, 1 - F.col("mse") / F.col("_variance")).otherwise((F.col("mse") == 0).cast("double"))
    return errors.select("grain", "abc_category", "xyz_category", "test_rows", "mean_quantity", "mse",
                         F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def model_summary(spark: SparkSession, data_dir: str, grain: str = "weekly") -> DataFrame:
    """The preset forest's parameters, its feature names in order and the best searched forest setting.

    Rows are (section, name, value): section 'parameter', 'feature' (name is the
    position) or 'best_setting'.
    """
    g = feat.grain_of(grain)
    rows = ordered_rows(spark, data_dir, grain)
    train = rows.where(F.col("split") == "train")
    preset = _PRESETS[grain][0]
    _, pipeline = M.fit_and_predict(train, rows.where(F.col("split") == "test"), g, preset, list(feat.SERIES))
    model = pipeline.stages[-1]
    encoder = pipeline.stages[0]
    names = [*M.feature_columns(g), *[f"warehouse_id_{v}" for v in encoder.labels]]
    out = [("parameter", p.name, str(v)) for p, v in sorted(model.extractParamMap().items(), key=lambda kv: kv[0].name)]
    out += [("parameter", "min_rows_to_split", str(preset.min_rows_to_split)),
            ("parameter", "num_features", str(model.numFeatures))]
    out += [("feature", str(i), n) for i, n in enumerate(names)]
    best = best_setting(forest_search(spark, data_dir, grain))
    out += [("best_setting", k, str(v)) for k, v in best.items() if k != "is_best"]
    schema = StructType([StructField("section", StringType()), StructField("name", StringType()),
                         StructField("value", StringType())])
    return spark.createDataFrame(out, schema)
