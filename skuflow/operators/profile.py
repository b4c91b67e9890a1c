"""Demand profiles: the aggregates behind the exploratory charts.

Grouped totals follow the rules of a data-frame group-by: null group keys are
left out and a group whose values are all null sums to 0. Every aggregate is a
built-in ``groupBy().agg()``, so Spark combines partial sums before shuffling
and a hot key (one SKU or warehouse with a large share of lines) costs one
partial row per input partition, not one task's worth of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_columns, month_label, period_columns, week_start as week_start_expr
from ..session import cut_lineage

#: The default train/test cut-off of the exploratory split.
DEFAULT_CUTOFF = "2023-02-28"


def _sum0(col: str):
    """Sum with nulls counted as 0 (an all-null group gives 0)."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def calendar_features(sales: DataFrame) -> DataFrame:
    """Each line's key with quarter, weekday, month label, month, year, day of month and ISO week."""
    return sales.select("order_number", "sku_id", "order_date", *calendar_columns("order_date"))


def period_features(sales: DataFrame, keep: tuple[str, ...] = ("sku_id", "warehouse_id", "order_date")) -> DataFrame:
    """Each line with its forecasting period key: calendar year, calendar month and ISO week."""
    return sales.select(*keep, *period_columns("order_date"))


def week_start(sales: DataFrame) -> DataFrame:
    """Each distinct order date and the Monday on or before it."""
    return sales.select("order_date").distinct().select("order_date", week_start_expr("order_date").alias("week_start"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Total quantity per calendar year and month, with month labels for charting."""
    totals = (sales.groupBy(F.year("order_date").alias("year"), month_label("order_date").alias("date_and_month"))
              .agg(_sum0("order_quantity").alias("order_quantity")))
    month = F.split("date_and_month", " ").getItem(1)
    return totals.select(
        "year", "date_and_month", month.alias("month"),
        F.concat_ws(" - ", F.col("year").cast("string"), month).alias("year_month"),
        "order_quantity")


def monthly_seasonality(trend: DataFrame) -> DataFrame:
    """Mean of each calendar month's yearly totals, over the years in which it has sales."""
    return trend.groupBy("date_and_month", "month").agg(F.avg("order_quantity").alias("order_quantity"))


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Mean quantity per order line for each weekday, Monday 0 to Sunday 6."""
    return sales.groupBy(F.weekday("order_date").alias("day_of_week")).agg(F.avg("order_quantity").alias("order_quantity"))


def year_over_year(trend: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Monthly totals with one row per calendar month and one column per year.

    ``years`` fixes the columns; by default they are the years present, which
    Spark finds with a small distinct query (the calendar bounds their number).
    """
    if years is None:
        years = sorted(r[0] for r in trend.select("year").distinct().collect())
    pivoted = (trend.groupBy("date_and_month", "month")
               .pivot("year", years).agg(F.sum("order_quantity")))
    return pivoted.select("date_and_month", "month", *[F.col(str(y)).cast("double").alias(str(y)) for y in years])


def group_totals(sales: DataFrame, key: str) -> DataFrame:
    """Quantity and revenue per non-null value of ``key``, compared exactly."""
    return (sales.where(F.col(key).isNotNull()).groupBy(key)
            .agg(_sum0("order_quantity").alias("order_quantity"), _sum0("revenue").alias("revenue")))


def customer_type_totals(sales: DataFrame) -> DataFrame:
    return group_totals(sales, "customer_type")


def warehouse_totals(sales: DataFrame) -> DataFrame:
    return group_totals(sales, "warehouse_id")


def peak_totals(customer_totals: DataFrame, warehouse_totals_df: DataFrame) -> DataFrame:
    """Largest group quantity and revenue among customer types and among warehouses."""
    def peaks(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.max("order_quantity").alias("max_order_quantity"),
                      F.max("revenue").alias("max_revenue")).select(
            F.lit(name).alias("dimension"), "max_order_quantity", "max_revenue")
    return peaks(customer_totals, "customer_type").unionByName(peaks(warehouse_totals_df, "warehouse_id"))


def split_label(cutoff: str | dt.date = DEFAULT_CUTOFF, date_col: str = "order_date"):
    """'train' before the cut-off date, 'test' on or after it."""
    return F.when(F.col(date_col) < F.lit(cutoff).cast("date"), "train").otherwise("test")


def date_split(sales: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Each line labelled train or test by the cut-off date."""
    return sales.select("order_number", "sku_id", "warehouse_id", "order_date", "order_quantity",
                        split_label(cutoff).alias("split"))


def daily_split_totals(split_lines: DataFrame) -> DataFrame:
    """Daily total quantity on each side of the cut-off."""
    return split_lines.groupBy("split", "order_date").agg(_sum0("order_quantity").alias("order_quantity"))


#: Columns of the preview, in order.
PREVIEW_COLUMNS = ("exported_at", "order_number", "order_date", "sku_id", "warehouse_id", "customer_type",
                   "order_quantity", "unit_sale_price", "revenue")
#: The preview's export order; later columns break ties.
PREVIEW_ORDER = ("exported_at", "order_number", "sku_id", "warehouse_id", "order_quantity", "revenue")


def preview(sales_with_export_time: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in export order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of ``n``
    rows per partition, so no task sorts the whole table.
    """
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = sales_with_export_time.select(*PREVIEW_COLUMNS).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("row_number"), *PREVIEW_COLUMNS)


def province_demand(warehouse_totals_df: DataFrame, sites: DataFrame) -> DataFrame:
    """Quantity and revenue per province of the warehouses that match a site."""
    joined = warehouse_totals_df.join(sites, warehouse_totals_df["warehouse_id"] == sites["warehouse_code"], "inner")
    return joined.groupBy("province").agg(F.count(F.lit(1)).alias("warehouses"),
                                          F.sum("order_quantity").alias("order_quantity"),
                                          F.sum("revenue").alias("revenue"))


def demand_profile_tables(sales: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """The tables behind the exploratory charts, by name."""
    trend = monthly_trend(sales)
    customers = customer_type_totals(sales)
    warehouses = warehouse_totals(sales)
    return {
        "monthly_trend": trend,
        "monthly_seasonality": monthly_seasonality(trend),
        "weekday_profile": weekday_profile(sales),
        "year_over_year": year_over_year(trend),
        "customer_type_totals": customers,
        "warehouse_totals": warehouses,
        "peak_totals": peak_totals(customers, warehouses),
        "daily_split_totals": daily_split_totals(date_split(sales, cutoff)),
    }


def daily_cube(sales: DataFrame) -> DataFrame:
    """Quantity and revenue sums, and the count of non-null quantities, per day, customer type and warehouse.

    Its size is bounded by the calendar and the two small dimensions, not by the
    number of lines, so every chart below is derived from one scan of the sales.
    """
    return (sales.groupBy("order_date", "customer_type", "warehouse_id")
            .agg(F.sum("order_quantity").alias("q_sum"), F.count("order_quantity").alias("q_n"),
                 F.sum("revenue").alias("r_sum")))


def demand_profile(sales: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """All chart tables in one long table: chart, category, series, value.

    ``category`` is the chart's x value (a month, weekday, customer type, ...),
    ``series`` the line or bar it belongs to (a year, a measure, a split).
    All charts come from ``daily_cube``, written once, so the sales are scanned once.
    """
    s = F.col
    cube = cut_lineage(daily_cube(sales))
    trend = monthly_trend(cube.select("order_date", s("q_sum").alias("order_quantity")))
    weekday = (cube.groupBy(F.weekday("order_date").alias("day_of_week"))
               .agg(F.try_divide(F.sum("q_sum"), F.sum("q_n")).alias("order_quantity")))
    renamed = cube.select("order_date", "customer_type", "warehouse_id", s("q_sum").alias("order_quantity"),
                          s("r_sum").alias("revenue"))
    customers = customer_type_totals(renamed)
    warehouses = warehouse_totals(renamed)
    parts = [
        trend.select(F.lit("monthly_trend").alias("chart"), s("year_month").alias("category"),
                     F.lit("order_quantity").alias("series"), s("order_quantity").alias("value")),
        monthly_seasonality(trend).select(F.lit("monthly_seasonality"), s("date_and_month"),
                                          F.lit("order_quantity"), s("order_quantity")),
        weekday.select(F.lit("weekday_profile"), s("day_of_week").cast("string"),
                       F.lit("order_quantity"), s("order_quantity")),
        trend.select(F.lit("year_over_year"), s("date_and_month"), s("year").cast("string"), s("order_quantity")),
    ]
    for name, df, key in (("customer_type_totals", customers, "customer_type"),
                          ("warehouse_totals", warehouses, "warehouse_id")):
        for measure in ("order_quantity", "revenue"):
            parts.append(df.select(F.lit(name), s(key), F.lit(measure), s(measure)))
    peaks = peak_totals(customers, warehouses)
    for measure in ("max_order_quantity", "max_revenue"):
        parts.append(peaks.select(F.lit("peak_totals"), s("dimension"), F.lit(measure), s(measure)))
    daily = daily_split_totals(date_split(renamed.select("order_date", "order_quantity",
                                                         *[F.lit(None).cast("string").alias(c) for c in
                                                           ("order_number", "sku_id", "warehouse_id")]), cutoff))
    parts.append(daily.select(F.lit("daily_split_totals"), s("order_date").cast("string"), s("split"),
                              s("order_quantity")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
