"""Feature jobs: demand per period, lag features, target placeholders, splits and folds.

The forecast target defaults to week 10 of March 2025 (the first period after
the exports, as a forecast would run it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import features as feat
from ..operators import simple_forecasts, splits
from ..session import cut_lineage, run_path
from ..sources.sinks import append_table
from .common import INVENTORY_CTE, SALES_CTE, inventory, sales, with_ctes

#: Default forecast target: year, month and ISO week.
TARGET = (2025, 3, 10)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.weekly_demand(sales(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.monthly_demand(sales(spark, data_dir))


def _weekly_with(spark, data_dir, make) -> DataFrame:
    demand = feat.weekly_demand(sales(spark, data_dir))
    return demand.withColumns(make())


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weekly_with(spark, data_dir, lambda: feat.lag_columns(feat.WEEKLY))


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weekly_with(spark, data_dir, lambda: {"rolling_avg_3_weeks": feat.rolling_column(feat.WEEKLY)})


def cumulative_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weekly_with(spark, data_dir, lambda: {"cumulative_sum": feat.cumulative_column(feat.WEEKLY)})


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_features(feat.weekly_demand(sales(spark, data_dir)), feat.WEEKLY)


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_features(feat.monthly_demand(sales(spark, data_dir)), feat.MONTHLY)


def features_for(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """Weekly or monthly feature rows of the sales export."""
    g = feat.grain_of(grain)
    return feat.add_features(feat.period_demand(feat.with_periods(sales(spark, data_dir)), g), g)


def target_rows(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1],
                week: int = TARGET[2]) -> DataFrame:
    feat.validate_target("week", year, month, week)
    return feat.target_rows(inventory(spark, data_dir), year, month, week)


def append_target_rows(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1],
                       week: int = TARGET[2]) -> DataFrame:
    targets = target_rows(spark, data_dir, year, month, week)
    return feat.append_target_rows(feat.with_periods(sales(spark, data_dir)), targets)


def impute_zero_demand(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1],
                       week: int = TARGET[2]) -> DataFrame:
    return feat.impute_zero_demand(append_target_rows(spark, data_dir, year, month, week))


def weekly_prediction_inputs(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1],
                             week: int = TARGET[2]) -> DataFrame:
    return feat.prediction_inputs(sales(spark, data_dir), inventory(spark, data_dir), feat.WEEKLY, year, month, week)


def monthly_prediction_inputs(spark: SparkSession, data_dir: str, year: int = TARGET[0],
                              month: int = TARGET[1]) -> DataFrame:
    return feat.prediction_inputs(sales(spark, data_dir), inventory(spark, data_dir), feat.MONTHLY, year, month)


def load_weekly_prediction_data(spark: SparkSession, data_dir: str, table: str | None = None,
                                year: int = TARGET[0], month: int = TARGET[1], week: int = TARGET[2]) -> DataFrame:
    """Append the target week's feature rows to ``weekly_prediction_data`` in one load; return the table."""
    rows = weekly_prediction_inputs(spark, data_dir, year, month, week)
    target = table or run_path(spark, "weekly_prediction_data")
    return append_table(rows, target, schemas.WEEKLY_PREDICTION_DATA)


def period_split(spark: SparkSession, data_dir: str, year: int = TARGET[0], month: int = TARGET[1],
                 week: int = TARGET[2]) -> DataFrame:
    """Forecast rows labelled 'train', 'score' or 'unused'; an empty training set fails."""
    rows = feat.forecast_rows(sales(spark, data_dir), inventory(spark, data_dir), feat.WEEKLY, year, month, week)
    labelled = feat.period_split(rows, feat.WEEKLY, year, month, week)
    if labelled.where(F.col("split") == "train").limit(1).count() == 0:
        raise ValueError("no training rows before the target period")
    return labelled.select(*feat.SERIES, "year", "month", "week", "order_quantity", "lag_1", "lag_2", "lag_7",
                           "rolling_avg_3_weeks", "cumulative_sum", "split")


_SPLIT_COLUMNS = ["grain", "sku_id", "warehouse_id", "year", "month", "week"]


def _both_grains(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Weekly and monthly feature rows from one pass over the sales lines.

    Weekly demand rows never cross a calendar month (the key holds the month), so
    monthly demand is the sum of the weekly rows; the weekly table is written once.
    """
    weekly = cut_lineage(feat.weekly_demand(sales(spark, data_dir)))
    monthly = weekly.groupBy(*feat.SERIES, "year", "month").agg(F.sum("order_quantity").alias("order_quantity"))
    return {"weekly": feat.add_features(weekly, feat.WEEKLY), "monthly": feat.add_features(monthly, feat.MONTHLY)}


def _grain_split(rows: DataFrame, grain: str) -> DataFrame:
    return _grain_split_with_size(rows, grain)[0]


def _grain_split_with_size(rows: DataFrame, grain: str) -> tuple[DataFrame, int]:
    g = feat.grain_of(grain)
    split, train_rows = splits.ordered_split_with_size(rows, g)
    out = split.withColumn("grain", F.lit(g.name))
    if "week" not in out.columns:
        out = out.withColumn("week", F.lit(None).cast("int"))
    return out, train_rows


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both grains' feature rows with their position and 75/25 ordered split."""
    parts = [_grain_split(rows, g).select(*_SPLIT_COLUMNS, "position", "split")
             for g, rows in _both_grains(spark, data_dir).items()]
    return parts[0].unionByName(parts[1])


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both grains' training rows with their fold (three consecutive blocks)."""
    parts = []
    for g, rows in _both_grains(spark, data_dir).items():
        split, train_rows = _grain_split_with_size(rows, g)
        parts.append(splits.contiguous_folds(split, train_rows=train_rows).select(*_SPLIT_COLUMNS, "fold"))
    return parts[0].unionByName(parts[1])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly feature rows with one 0/1 column per warehouse code."""
    rows = weekly_features(spark, data_dir).select(*feat.SERIES, "year", "month", "week")
    return splits.one_hot_encode(rows)


def choose_forecast_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best simple forecasting method of each series and its forecast of the next week, as a yardstick for the models."""
    return simple_forecasts.choose_forecast_method(sales(spark, data_dir))


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each test row's quantity by its previous row's (lag_1), per grain."""
    parts = []
    for g, rows in _both_grains(spark, data_dir).items():
        test = _grain_split(rows, g).where(F.col("split") == "test")
        parts.append(splits.regression_metrics(test, "order_quantity", "lag_1")
                     .select(F.lit(g).alias("grain"), "*"))
    return parts[0].unionByName(parts[1])


def _lines_cte() -> str:
    return """
lines AS (
    SELECT order_number, order_date, sku_id, warehouse_id, order_quantity,
           CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           CAST(week(order_date) AS INTEGER) AS week
    FROM sales
)"""


def _demand_cte(name: str, source: str, periods: str) -> str:
    return f"""
{name} AS (
    SELECT sku_id, warehouse_id, {periods}, COALESCE(SUM(order_quantity), 0) AS order_quantity
    FROM {source} WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL
    GROUP BY sku_id, warehouse_id, {periods}
)"""


def _features_cte(name: str, source: str, periods: str, lags: tuple[int, ...], rolling: str) -> str:
    w = f"PARTITION BY sku_id, warehouse_id ORDER BY {periods}"
    lag_cols = ", ".join(f"lag(order_quantity, {n}) OVER ({w}) AS lag_{n}" for n in lags)
    return f"""
{name} AS (
    SELECT *, {lag_cols},
           CASE WHEN count(*) OVER ({w} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                THEN avg(order_quantity) OVER ({w} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS {rolling},
           sum(order_quantity) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sum
    FROM {source}
)"""


_WP = "year, month, week"
_MP = "year, month"
_WEEKLY = _demand_cte("weekly", "lines", _WP)
_MONTHLY = _demand_cte("monthly", "lines", _MP)
_WEEKLY_ALL = _features_cte("weekly_all", "weekly", _WP, (1, 2, 7), "rolling_avg_3_weeks")
_MONTHLY_ALL = _features_cte("monthly_all", "monthly", _MP, (1, 2), "rolling_avg_3_months")
_WEEKLY_FEATURES = """
weekly_features AS (
    SELECT * FROM weekly_all
    WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_7 IS NOT NULL
      AND rolling_avg_3_weeks IS NOT NULL AND cumulative_sum IS NOT NULL
)"""
_MONTHLY_FEATURES = """
monthly_features AS (
    SELECT * FROM monthly_all
    WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND rolling_avg_3_months IS NOT NULL
      AND cumulative_sum IS NOT NULL
)"""


def _targets_cte(week: str) -> str:
    return f"""
targets AS (
    SELECT CAST(NULL AS VARCHAR) AS order_number, CAST(NULL AS DATE) AS order_date, sku_id, warehouse_id,
           2025 AS year, 3 AS month, {week} AS week, CAST(0 AS DOUBLE) AS order_quantity
    FROM inventory
),
appended AS (
    SELECT order_number, order_date, sku_id, warehouse_id, year, month, week, order_quantity FROM lines
    UNION ALL SELECT * FROM targets
),
imputed AS (
    SELECT order_number, order_date, sku_id, warehouse_id, year, month, week,
           CASE WHEN order_quantity = 0 THEN avg(order_quantity) OVER (PARTITION BY sku_id, warehouse_id)
                ELSE order_quantity END AS order_quantity
    FROM appended WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL
)"""


_BASE = (SALES_CTE, _lines_cte())

#: Quantity per series and ISO week (within calendar year and month).
WEEKLY_DEMAND_SQL = with_ctes(*_BASE, _WEEKLY, body="SELECT * FROM weekly")

#: Quantity per series and calendar month.
MONTHLY_DEMAND_SQL = with_ctes(*_BASE, _MONTHLY, body="SELECT * FROM monthly")

#: Weekly quantity 1, 2 and 7 rows back.
DEMAND_LAGS_SQL = with_ctes(*_BASE, _WEEKLY, _WEEKLY_ALL,
                            body="SELECT sku_id, warehouse_id, year, month, week, order_quantity, lag_1, lag_2, lag_7 FROM weekly_all")

#: Mean of the current and two previous weekly rows.
ROLLING_AVERAGE_SQL = with_ctes(*_BASE, _WEEKLY, _WEEKLY_ALL,
                                body="SELECT sku_id, warehouse_id, year, month, week, order_quantity, rolling_avg_3_weeks FROM weekly_all")

#: Running weekly total per series.
CUMULATIVE_DEMAND_SQL = with_ctes(*_BASE, _WEEKLY, _WEEKLY_ALL,
                                  body="SELECT sku_id, warehouse_id, year, month, week, order_quantity, cumulative_sum FROM weekly_all")

#: Weekly feature rows without warm-up rows.
WEEKLY_FEATURES_SQL = with_ctes(*_BASE, _WEEKLY, _WEEKLY_ALL, _WEEKLY_FEATURES, body="SELECT * FROM weekly_features")

#: Monthly feature rows without warm-up rows.
MONTHLY_FEATURES_SQL = with_ctes(*_BASE, _MONTHLY, _MONTHLY_ALL, _MONTHLY_FEATURES, body="SELECT * FROM monthly_features")

#: Placeholders for the default target week.
TARGET_ROWS_SQL = with_ctes(INVENTORY_CTE, body="""SELECT sku_id, warehouse_id, 2025 AS year, 3 AS month, 10 AS week,
       CAST(0 AS DOUBLE) AS order_quantity FROM inventory""")

#: Sales lines and placeholders stacked.
APPEND_TARGET_ROWS_SQL = with_ctes(*_BASE, INVENTORY_CTE, _targets_cte("10"), body="SELECT * FROM appended")

#: Zero quantities replaced by their series mean.
IMPUTE_ZERO_DEMAND_SQL = with_ctes(*_BASE, INVENTORY_CTE, _targets_cte("10"), body="SELECT * FROM imputed")

_W_IMPUTED = _demand_cte("weekly", "imputed", _WP)
_M_IMPUTED = _demand_cte("monthly", "imputed", _MP)

#: Feature rows of the target week.
WEEKLY_PREDICTION_INPUTS_SQL = with_ctes(
    *_BASE, INVENTORY_CTE, _targets_cte("10"), _W_IMPUTED, _WEEKLY_ALL, _WEEKLY_FEATURES,
    body="""SELECT sku_id, warehouse_id, year, month, week, lag_1, lag_2, lag_7, rolling_avg_3_weeks, cumulative_sum
FROM weekly_features WHERE year = 2025 AND week = 10""")

#: Feature rows of the target month.
MONTHLY_PREDICTION_INPUTS_SQL = with_ctes(
    *_BASE, INVENTORY_CTE, _targets_cte("CAST(NULL AS INTEGER)"), _M_IMPUTED, _MONTHLY_ALL, _MONTHLY_FEATURES,
    body="""SELECT sku_id, warehouse_id, year, month, lag_1, lag_2, rolling_avg_3_months, cumulative_sum
FROM monthly_features WHERE year = 2025 AND month = 3""")

#: The weekly_prediction_data table after one load.
LOAD_WEEKLY_PREDICTION_DATA_SQL = WEEKLY_PREDICTION_INPUTS_SQL

#: Forecast rows labelled by the target period.
PERIOD_SPLIT_SQL = with_ctes(
    *_BASE, INVENTORY_CTE, _targets_cte("10"), _W_IMPUTED, _WEEKLY_ALL, _WEEKLY_FEATURES,
    body="""SELECT *, CASE WHEN year = 2025 AND week = 10 THEN 'score'
                  WHEN year <= 2025 AND week < 10 THEN 'train' ELSE 'unused' END AS split
FROM weekly_features""")

_ORDERED = """
ordered AS (
    SELECT 'weekly' AS grain, sku_id, warehouse_id, year, month, week, order_quantity, lag_1,
           row_number() OVER (ORDER BY year, month, week, sku_id, warehouse_id) AS position,
           COUNT(*) OVER () AS n
    FROM weekly_features
    UNION ALL
    SELECT 'monthly', sku_id, warehouse_id, year, month, CAST(NULL AS INTEGER), order_quantity, lag_1,
           row_number() OVER (ORDER BY year, month, sku_id, warehouse_id), COUNT(*) OVER ()
    FROM monthly_features
),
split_rows AS (
    SELECT *, CASE WHEN position <= floor(0.75 * n) THEN 'train' ELSE 'test' END AS split,
           CAST(floor(0.75 * n) AS BIGINT) AS t
    FROM ordered
)"""

_FEATURES_BOTH = (*_BASE, _WEEKLY, _WEEKLY_ALL, _WEEKLY_FEATURES, _MONTHLY, _MONTHLY_ALL, _MONTHLY_FEATURES, _ORDERED)

#: Positions and the 75/25 ordered split per grain.
ORDERED_SPLIT_SQL = with_ctes(*_FEATURES_BOTH, body="""SELECT grain, sku_id, warehouse_id, year, month, week, position, split
FROM split_rows""")

#: Three consecutive folds of the training rows per grain.
CONTIGUOUS_FOLDS_SQL = with_ctes(*_FEATURES_BOTH, body="""SELECT grain, sku_id, warehouse_id, year, month, week,
       CASE WHEN position <= t // 3 + CASE WHEN t % 3 > 0 THEN 1 ELSE 0 END THEN 0
            WHEN position <= 2 * (t // 3) + CASE WHEN t % 3 > 0 THEN 1 ELSE 0 END
                                          + CASE WHEN t % 3 > 1 THEN 1 ELSE 0 END THEN 1
            ELSE 2 END AS fold
FROM split_rows WHERE split = 'train'""")

#: Error of the previous-row forecast on the test rows per grain.
NAIVE_FORECAST_METRICS_SQL = with_ctes(*_FEATURES_BOTH, body="""SELECT grain, COUNT(*) AS test_rows,
       AVG((order_quantity - lag_1) ^ 2) AS mse, sqrt(AVG((order_quantity - lag_1) ^ 2)) AS rmse,
       CASE WHEN var_pop(order_quantity) > 0
            THEN 1 - SUM((order_quantity - lag_1) ^ 2) / (var_pop(order_quantity) * COUNT(*))
            WHEN SUM((order_quantity - lag_1) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM split_rows WHERE split = 'test' GROUP BY grain""")

#: The warehouse codes of the sites table, ascending.
_WAREHOUSE_CODES = ("DRL093", "HQA219", "KRV104", "MZC460", "OXE745", "PLD562", "TSM338", "WBN871")

#: Weekly feature keys with one 0/1 column per warehouse code.
ONE_HOT_ENCODE_SQL = with_ctes(*_BASE, _WEEKLY, _WEEKLY_ALL, _WEEKLY_FEATURES, body="SELECT sku_id, warehouse_id, year, month, week, "
                               + ", ".join(f"CAST(warehouse_id = '{c}' AS INTEGER) AS warehouse_id_{c}" for c in _WAREHOUSE_CODES)
                               + " FROM weekly_features")
