"""Declared schemas of the raw exports and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: Raw sales export: one row per order line, as the export batches deliver it.
ORDER_LINES = _struct(
    ("order_number", StringType()),
    ("order_date", StringType()),
    ("sku_id", StringType()),
    ("warehouse_id", StringType()),
    ("customer_type", StringType()),
    ("order_quantity", DoubleType()),
    ("unit_sale_price", DoubleType()),
    ("revenue", DoubleType()),
    ("_c8", StringType()),
    ("_c9", StringType()),
    ("source_file", StringType()),
    ("exported_at", TimestampType()),
)

#: Sales export lines that can't be loaded, and the names of their faulty columns.
QUARANTINED_LINES = StructType([*ORDER_LINES.fields, StructField("reasons", StringType(), True)])

#: Raw stock export: every cell is spreadsheet text.
STOCK_EXPORT = _struct(
    ("sku_id", StringType()),
    ("vendor_name", StringType()),
    ("warehouse_id", StringType()),
    ("current_inventory_quantity", StringType()),
    ("cost_per_sku", StringType()),
    ("total_value", StringType()),
    ("units", StringType()),
    ("average_lead_time", StringType()),
    ("maximum_lead_time", StringType()),
    ("unit_price", StringType()),
)

SKU_NAMES = _struct(("sku_id", StringType()), ("sku_name", StringType()))

WAREHOUSE_SITES = _struct(
    ("warehouse_code", StringType()),
    ("city", StringType()),
    ("province", StringType()),
    ("country", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

#: The typed sales table.
SALES = _struct(
    ("order_number", StringType()),
    ("order_date", DateType()),
    ("sku_id", StringType()),
    ("warehouse_id", StringType()),
    ("customer_type", StringType()),
    ("order_quantity", DoubleType()),
    ("unit_sale_price", DoubleType()),
    ("revenue", DoubleType()),
)

#: The typed inventory table.
INVENTORY = _struct(
    ("sku_id", StringType()),
    ("vendor_name", StringType()),
    ("warehouse_id", StringType()),
    ("current_inventory_quantity", DoubleType()),
    ("cost_per_sku", DoubleType()),
    ("total_value", DoubleType()),
    ("units", StringType()),
    ("average_lead_time", DoubleType()),
    ("maximum_lead_time", DoubleType()),
    ("unit_price", DoubleType()),
)

#: Weekly feature rows waiting to be scored.
WEEKLY_PREDICTION_DATA = _struct(
    ("sku_id", StringType()),
    ("warehouse_id", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("week", IntegerType()),
    ("lag_1", DoubleType()),
    ("lag_2", DoubleType()),
    ("lag_7", DoubleType()),
    ("rolling_avg_3_weeks", DoubleType()),
    ("cumulative_sum", DoubleType()),
)

#: Weekly predictions as stored: the SKU and its predicted quantity.
WEEKLY_PREDICTED_DATA = _struct(("sku_id", StringType()), ("predicted_quantity", DoubleType()))

#: ABC/XYZ classes per SKU.
ABC_XYZ_TABLE = _struct(
    ("sku_id", StringType()),
    ("abc_category", StringType()),
    ("xyz_category", StringType()),
)

#: The best searched settings per forecast grain and model; settings that a model doesn't have are null.
BEST_SETTINGS = _struct(
    ("grain", StringType()),
    ("model", StringType()),
    ("num_trees", IntegerType()),
    ("rounds", IntegerType()),
    ("max_depth", IntegerType()),
    ("min_rows_to_split", IntegerType()),
    ("min_rows_per_leaf", IntegerType()),
    ("learning_rate", DoubleType()),
    ("subsample", DoubleType()),
    ("colsample", DoubleType()),
    ("min_split_gain", DoubleType()),
    ("mean_mse", DoubleType()),
)

#: Sales rows loaded batch by batch keep the batch they came from.
BATCH_SALES = StructType([StructField("source_file", StringType(), True)] + list(SALES.fields))

#: Sales rows ingested as a stream keep their batch and export time.
STREAM_SALES = StructType(
    [StructField("source_file", StringType(), True), StructField("exported_at", TimestampType(), True)]
    + list(SALES.fields)
)
