"""Readers for the export tables kept as Parquet in one folder.

Each reader declares its schema, so Spark never samples files to infer one and
the scan's ``ReadSchema`` holds only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import table_path
from .versions import TableLoad, stored_table


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales export (one row per order line)."""
    return read_table(spark, data_dir, "order_lines", schemas.ORDER_LINES)


def stock_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw stock export, every column as text."""
    return read_table(spark, data_dir, "stock_export", schemas.STOCK_EXPORT)


def sku_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_names", schemas.SKU_NAMES)


def warehouse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_sites", schemas.WAREHOUSE_SITES)


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """A whole database table over JDBC; with a numeric partition column and bounds, read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_export_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A CSV export with a header, quoted commas and CRLF line ends; malformed files fail the read.

    Without a schema every column is text, as in the raw exports. Blank headers
    come out as ``_cN`` columns, which the cleaning drops.
    """
    reader = (spark.read.option("header", "true").option("mode", "FAILFAST").option("multiLine", "true")
              .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


#: The tables of a sales database and their columns.
DECLARED_TABLES = {
    "sales": schemas.SALES,
    "inventory": schemas.INVENTORY,
    "weekly_prediction_data": schemas.WEEKLY_PREDICTION_DATA,
    "weekly_predicted_data": schemas.WEEKLY_PREDICTED_DATA,
    "abc_xyz_table": schemas.ABC_XYZ_TABLE,
}


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the declared tables, all empty, in the store ``root``; tables already there are emptied."""
    load = TableLoad(spark, root)
    for name, schema in DECLARED_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(load.new_folder(name))
    load.commit()


def declared_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A whole declared table of the store ``root`` by name."""
    return stored_table(spark, root, name, DECLARED_TABLES[name])
