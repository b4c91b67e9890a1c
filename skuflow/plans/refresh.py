"""Filling the whole sales database from the raw exports in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import segmentation as seg
from ..session import run_path
from ..sources.sinks import load_table
from ..sources.tables import DECLARED_TABLES, create_tables
from ..sources.versions import TableLoad
from .common import inventory, sales
from .features import TARGET
from .forecasting import week_forecast


def refresh_tables(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replace the five declared tables by new ones computed from the exports and report their columns.

    Classes and forecasts are computed from the sales and inventory tables as this
    run stored them. All five tables switch together at the end; if anything fails
    before, the run fails and all keep their rows.
    """
    root = store or run_path(spark, "database")
    if store is None:
        create_tables(spark, root)
    load = TableLoad(spark, root)

    def fill(name: str, rows: DataFrame) -> DataFrame:
        return load_table(load, name, rows, DECLARED_TABLES[name])

    sold, stock = fill("sales", sales(spark, data_dir)), fill("inventory", inventory(spark, data_dir))
    fill("weekly_prediction_data", feat.prediction_inputs(sold, stock, feat.WEEKLY, *TARGET))
    fill("weekly_predicted_data", week_forecast(sold, stock).select("sku_id", "predicted_quantity"))
    fill("abc_xyz_table", seg.abc_xyz(sold, stock))
    load.commit()
    return reduce(DataFrame.unionByName, [column_report(name, load.read(name, schema)) for name, schema in DECLARED_TABLES.items()])


def column_report(name: str, table: DataFrame) -> DataFrame:
    """One row per column of a table, with its type and the numbers of rows and nulls."""
    counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    columns = F.array([F.struct(F.lit(place).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
                                F.col(c).alias("null_count")) for place, (c, kind) in enumerate(table.dtypes, 1)])
    return counts.select("row_count", F.inline(columns)).select(
        F.lit(name).alias("table_name"), "position", "column_name", "data_type", "row_count", "null_count")
