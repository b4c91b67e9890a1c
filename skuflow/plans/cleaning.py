"""Cleaning jobs: the raw exports to typed tables, and each cleaning step on its own.

Cleaning is a chain of narrow projections and filters over the export files, so
each job is one scan stage with no shuffle (``parse_order_date`` aside, which
de-duplicates the date texts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from .. import schemas
from ..functions.dates import parse_order_date as parse_order_date_expr
from ..functions.parsing import parse_money, parse_number, rescale_quantity as rescale_expr, stock_value as value_expr
from ..operators import cleaning
from ..session import run_path
from ..sources import tables
from ..sources.sinks import append_table, load_table, read_csv, replace_table, write_csv
from ..sources.versions import TableLoad
from .common import INVENTORY_CTE, SALES_CTE, inventory, sales, with_ctes


def clean_sales(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the typed sales table (every export line, blank-header columns dropped, dates parsed); return it."""
    return replace_table(sales(spark, data_dir), table or run_path(spark, "sales"), schemas.SALES)


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line once, with how many export rows it had and when it was first exported.

    Exact copies and lines sent again in a later export agree in every cleaned column.
    """
    lines = sales(spark, data_dir, keep=("exported_at",))
    columns = [c for c in lines.columns if c != "exported_at"]
    return lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"), F.min("exported_at").alias("first_exported_at"))


def quarantine_sales(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the faultless export lines into the sales table and the others, with reasons, into a quarantine table; return that.

    Both tables of the store switch together, so each line is in exactly one of them.
    """
    load = TableLoad(spark, store or run_path(spark, "checked_sales"))
    lines = cleaning.with_faults(tables.order_lines(spark, data_dir), tables.warehouse_sites(spark, data_dir))
    load_table(load, "sales", cleaning.clean_sales(lines.where("reasons = ''").drop("reasons")), schemas.SALES)
    faulty = load_table(load, "quarantine", lines.where("reasons <> ''"), schemas.QUARANTINED_LINES)
    load.commit()
    return faulty


def clean_inventory(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the typed inventory table cleaned from the raw stock export; return it."""
    return replace_table(inventory(spark, data_dir), table or run_path(spark, "inventory"), schemas.INVENTORY)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock export rows that have at least one non-null field, unchanged."""
    return cleaning.drop_empty_rows(tables.stock_export(spark, data_dir))


def normalize_column_names(spark: SparkSession, data_dir: str,
                           table_names=("stock_export", "warehouse_sites", "sku_names")) -> DataFrame:
    """The header mapping of each table: table_name, position, raw_name, clean_name.

    Two names of one table that normalise to the same name fail the job.
    """
    rows = []
    for name in table_names:
        columns = tables.read_table(spark, data_dir, name).columns
        rows += [(name, pos, raw, clean) for pos, raw, clean in cleaning.column_name_mapping(columns)]
    schema = StructType([StructField("table_name", StringType()), StructField("position", IntegerType()),
                         StructField("raw_name", StringType()), StructField("clean_name", StringType())])
    return spark.createDataFrame(rows, schema)


def drop_unnamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales export without its blank-header columns."""
    return cleaning.drop_unnamed_columns(tables.order_lines(spark, data_dir))


def _stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_empty_rows(tables.stock_export(spark, data_dir))


def parse_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """sku_id and the three money columns of the stock export as numbers."""
    df = _stock_rows(spark, data_dir)
    return df.select("sku_id", *[parse_money(c, c).alias(c) for c in cleaning.MONEY_COLUMNS])


def rescale_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported stock quantity and its rescaled, rounded value."""
    raw = parse_number("current_inventory_quantity", "current_inventory_quantity")
    df = _stock_rows(spark, data_dir).select("sku_id", raw.alias("raw_quantity"))
    return df.withColumn("current_inventory_quantity", rescale_expr("raw_quantity"))


def stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value recomputed from rescaled quantity and parsed cost."""
    df = _stock_rows(spark, data_dir).select(
        "sku_id", "warehouse_id",
        rescale_expr(parse_number("current_inventory_quantity", "current_inventory_quantity"))
        .alias("current_inventory_quantity"),
        parse_money("cost_per_sku", "cost_per_sku").alias("cost_per_sku"))
    return df.withColumn("total_value", value_expr("current_inventory_quantity", "cost_per_sku"))


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct export date text and the date it names."""
    texts = tables.order_lines(spark, data_dir).select(F.col("order_date").alias("order_date_text")).distinct()
    return texts.select("order_date_text", parse_order_date_expr("order_date_text").alias("order_date"))


def export_inventory_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned inventory as CSV (overwriting) and return it read back as typed rows."""
    target = path or run_path(spark, "inventory_csv")
    write_csv(inventory(spark, data_dir), target)
    return read_csv(spark, target, schemas.INVENTORY, text=True)


def export_sales_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned sales as CSV with ISO dates (replacing the last export) and return them read back typed."""
    target = path or run_path(spark, "sales_csv")
    write_csv(sales(spark, data_dir), target)
    return read_csv(spark, target, schemas.SALES, text=True)


def append_sales_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the cleaned sales rows to the sales table in one validated load; return the table.

    By default the table is a new, empty one under the session's shared folder.
    """
    target = table or run_path(spark, "sales_table")
    return append_table(sales(spark, data_dir), target, schemas.SALES)


_STOCK_ROWS = """
stock_rows AS (
    SELECT * FROM stock_export
    WHERE NOT (sku_id IS NULL AND vendor_name IS NULL AND warehouse_id IS NULL
               AND current_inventory_quantity IS NULL AND cost_per_sku IS NULL AND total_value IS NULL
               AND units IS NULL AND average_lead_time IS NULL AND maximum_lead_time IS NULL
               AND unit_price IS NULL)
)"""

#: The typed sales table.
CLEAN_SALES_SQL = with_ctes(SALES_CTE, body="SELECT * FROM sales")

#: Export lines with faulty columns.
QUARANTINE_SALES_SQL = """
WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN order_date IS NOT NULL AND try_strptime(order_date, '%d-%b-%y') IS NULL THEN 'order_date' END,
        CASE WHEN warehouse_id IS NULL OR warehouse_id NOT IN (SELECT warehouse_code FROM warehouse_sites) THEN 'warehouse_id' END,
        CASE WHEN order_quantity IS NULL OR NOT isfinite(order_quantity) THEN 'order_quantity' END,
        CASE WHEN revenue IS NULL OR NOT isfinite(revenue)
                  OR (isfinite(order_quantity) AND isfinite(unit_sale_price)
                      AND round(abs(revenue - order_quantity * unit_sale_price), 4) > 0.01) THEN 'revenue' END) AS reasons
    FROM order_lines)
SELECT * FROM checked WHERE reasons <> ''"""

#: The typed inventory table.
CLEAN_INVENTORY_SQL = with_ctes(INVENTORY_CTE, body="SELECT * FROM inventory")

#: Stock rows with at least one field.
DROP_EMPTY_ROWS_SQL = with_ctes(_STOCK_ROWS, body="SELECT * FROM stock_rows")

#: The sales export without blank-header columns.
DROP_UNNAMED_COLUMNS_SQL = "SELECT * EXCLUDE (_c8, _c9) FROM order_lines"

#: Money text parsed to numbers.
PARSE_MONEY_COLUMNS_SQL = with_ctes(_STOCK_ROWS, body="""SELECT sku_id,
       CAST(NULLIF(regexp_replace(cost_per_sku, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS cost_per_sku,
       CAST(NULLIF(regexp_replace(total_value, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS total_value,
       CAST(NULLIF(regexp_replace(unit_price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS unit_price
FROM stock_rows""")

#: Raw and rescaled stock quantity.
RESCALE_QUANTITY_SQL = with_ctes(INVENTORY_CTE, body="SELECT sku_id, raw_quantity, current_inventory_quantity FROM stock_rescaled")

#: Recomputed stock value.
STOCK_VALUE_SQL = with_ctes(INVENTORY_CTE, body="SELECT sku_id, warehouse_id, current_inventory_quantity, cost_per_sku, total_value FROM inventory")

#: Each distinct date text and its date.
PARSE_ORDER_DATE_SQL = """SELECT order_date AS order_date_text, CAST(strptime(order_date, '%d-%b-%y') AS DATE) AS order_date
FROM (SELECT DISTINCT order_date FROM order_lines)"""

#: Sales and inventory as they come back from CSV.
EXPORT_SALES_CSV_SQL = CLEAN_SALES_SQL
EXPORT_INVENTORY_CSV_SQL = CLEAN_INVENTORY_SQL

#: The sales table after one load.
APPEND_SALES_TABLE_SQL = CLEAN_SALES_SQL
