"""Exploratory demand-profile jobs: calendar columns, trends, seasonality and group totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile as prof
from ..sources import tables
from .common import SALES_CTE, sales, with_ctes


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.calendar_features(sales(spark, data_dir))


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.period_features(sales(spark, data_dir))


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.week_start(sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.monthly_trend(sales(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.monthly_seasonality(prof.monthly_trend(sales(spark, data_dir)))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.weekday_profile(sales(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.year_over_year(prof.monthly_trend(sales(spark, data_dir)))


def customer_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.customer_type_totals(tables.order_lines(spark, data_dir))


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.warehouse_totals(tables.order_lines(spark, data_dir))


def peak_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.order_lines(spark, data_dir)
    return prof.peak_totals(prof.customer_type_totals(lines), prof.warehouse_totals(lines))


def date_split(spark: SparkSession, data_dir: str, cutoff: str = prof.DEFAULT_CUTOFF) -> DataFrame:
    return prof.date_split(sales(spark, data_dir), cutoff)


def daily_split_totals(spark: SparkSession, data_dir: str, cutoff: str = prof.DEFAULT_CUTOFF) -> DataFrame:
    return prof.daily_split_totals(prof.date_split(sales(spark, data_dir), cutoff))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.preview(sales(spark, data_dir, keep=("exported_at",)))


def province_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.province_demand(prof.warehouse_totals(tables.order_lines(spark, data_dir)),
                                tables.warehouse_sites(spark, data_dir))


def demand_profile(spark: SparkSession, data_dir: str, cutoff: str = prof.DEFAULT_CUTOFF) -> DataFrame:
    return prof.demand_profile(sales(spark, data_dir), cutoff)


_TREND_CTE = """
trend AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, strftime(order_date, '%m %b') AS date_and_month,
           strftime(order_date, '%b') AS month,
           CAST(year(order_date) AS VARCHAR) || ' - ' || strftime(order_date, '%b') AS year_month,
           COALESCE(SUM(order_quantity), 0) AS order_quantity
    FROM sales GROUP BY 1, 2, 3, 4
)"""

_TOTALS_CTE = """
customer_totals AS (
    SELECT customer_type, COALESCE(SUM(order_quantity), 0) AS order_quantity, COALESCE(SUM(revenue), 0) AS revenue
    FROM order_lines WHERE customer_type IS NOT NULL GROUP BY 1
),
warehouse_totals AS (
    SELECT warehouse_id, COALESCE(SUM(order_quantity), 0) AS order_quantity, COALESCE(SUM(revenue), 0) AS revenue
    FROM order_lines WHERE warehouse_id IS NOT NULL GROUP BY 1
)"""

_SPLIT_CTE = """
split_lines AS (
    SELECT order_number, sku_id, warehouse_id, order_date, order_quantity,
           CASE WHEN order_date < DATE '2023-02-28' THEN 'train' ELSE 'test' END AS split
    FROM sales
)"""

#: Calendar columns per line.
CALENDAR_FEATURES_SQL = with_ctes(SALES_CTE, body="""SELECT order_number, sku_id, order_date,
       quarter(order_date) AS quarter, isodow(order_date) - 1 AS day_of_week,
       strftime(order_date, '%m %b') AS date_and_month, month(order_date) AS month, year(order_date) AS year,
       dayofmonth(order_date) AS day_of_month, week(order_date) AS week_of_year
FROM sales""")

#: Forecasting period key per line.
PERIOD_FEATURES_SQL = with_ctes(SALES_CTE, body="""SELECT sku_id, warehouse_id, order_date,
       year(order_date) AS year, month(order_date) AS month, week(order_date) AS week
FROM sales""")

#: Monday of each order date's week.
WEEK_START_SQL = with_ctes(SALES_CTE, body="""SELECT order_date, CAST(date_trunc('week', order_date) AS DATE) AS week_start
FROM (SELECT DISTINCT order_date FROM sales)""")

#: Quantity per year and month.
MONTHLY_TREND_SQL = with_ctes(SALES_CTE, _TREND_CTE, body="SELECT * FROM trend")

#: Mean yearly total per calendar month.
MONTHLY_SEASONALITY_SQL = with_ctes(SALES_CTE, _TREND_CTE, body="""SELECT date_and_month, month, AVG(order_quantity) AS order_quantity
FROM trend GROUP BY 1, 2""")

#: Mean line quantity per weekday.
WEEKDAY_PROFILE_SQL = with_ctes(SALES_CTE, body="""SELECT isodow(order_date) - 1 AS day_of_week, AVG(order_quantity) AS order_quantity
FROM sales GROUP BY 1""")

#: Monthly totals, one column per year.
YEAR_OVER_YEAR_SQL = with_ctes(SALES_CTE, _TREND_CTE, body="""SELECT date_and_month, month,
       SUM(order_quantity) FILTER (WHERE year = 2019) AS "2019",
       SUM(order_quantity) FILTER (WHERE year = 2020) AS "2020",
       SUM(order_quantity) FILTER (WHERE year = 2021) AS "2021",
       SUM(order_quantity) FILTER (WHERE year = 2022) AS "2022",
       SUM(order_quantity) FILTER (WHERE year = 2023) AS "2023",
       SUM(order_quantity) FILTER (WHERE year = 2024) AS "2024"
FROM trend GROUP BY 1, 2""")

#: Quantity and revenue per customer type.
CUSTOMER_TYPE_TOTALS_SQL = with_ctes(_TOTALS_CTE, body="SELECT * FROM customer_totals")

#: Quantity and revenue per warehouse.
WAREHOUSE_TOTALS_SQL = with_ctes(_TOTALS_CTE, body="SELECT * FROM warehouse_totals")

#: Largest group totals per dimension.
PEAK_TOTALS_SQL = with_ctes(_TOTALS_CTE, body="""SELECT 'customer_type' AS dimension, MAX(order_quantity) AS max_order_quantity, MAX(revenue) AS max_revenue FROM customer_totals
UNION ALL
SELECT 'warehouse_id', MAX(order_quantity), MAX(revenue) FROM warehouse_totals""")

#: Lines labelled by the cut-off date.
DATE_SPLIT_SQL = with_ctes(SALES_CTE, _SPLIT_CTE, body="SELECT * FROM split_lines")

#: Daily quantity per side of the cut-off.
DAILY_SPLIT_TOTALS_SQL = with_ctes(SALES_CTE, _SPLIT_CTE, body="""SELECT split, order_date, COALESCE(SUM(order_quantity), 0) AS order_quantity
FROM split_lines GROUP BY 1, 2""")

#: The first five lines in export order.
PREVIEW_SQL = with_ctes(SALES_CTE.replace("FROM order_lines", "FROM order_lines").replace(
    "SELECT order_number,", "SELECT exported_at, order_number,"), body="""SELECT CAST(row_number() OVER (ORDER BY exported_at NULLS FIRST, order_number NULLS FIRST, sku_id NULLS FIRST,
                                      warehouse_id NULLS FIRST, order_quantity NULLS FIRST, revenue NULLS FIRST) AS INTEGER) AS row_number,
       exported_at, order_number, order_date, sku_id, warehouse_id, customer_type, order_quantity, unit_sale_price, revenue
FROM sales
ORDER BY row_number LIMIT 5""")

#: Quantity and revenue per province.
PROVINCE_DEMAND_SQL = with_ctes(_TOTALS_CTE, body="""SELECT s.province, COUNT(*) AS warehouses, SUM(w.order_quantity) AS order_quantity, SUM(w.revenue) AS revenue
FROM warehouse_totals w JOIN warehouse_sites s ON w.warehouse_id = s.warehouse_code
GROUP BY 1""")
