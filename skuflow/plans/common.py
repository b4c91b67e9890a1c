"""Inputs shared by the jobs, and the matching SQL fragments used to cross-check them.

Each job reads the raw exports from a data folder and cleans them on the way,
so its work grows with the export tables. The SQL fragments state the same
cleaning in DuckDB's dialect over views named after the export tables; tests
run them to check the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_inventory, clean_sales
from ..sources import tables


def sales(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every export line with a parsed order date (the typed sales table)."""
    return clean_sales(tables.order_lines(spark, data_dir), keep=keep)


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned stock export (the typed inventory table)."""
    return clean_inventory(tables.stock_export(spark, data_dir))


#: The typed sales table in DuckDB: the export with parsed order dates.
SALES_CTE = """
sales AS (
    SELECT order_number,
           CAST(strptime(order_date, '%d-%b-%y') AS DATE) AS order_date,
           sku_id, warehouse_id, customer_type,
           order_quantity, unit_sale_price, revenue
    FROM order_lines
)"""

#: The typed inventory table in DuckDB: blank rows dropped, money parsed, quantity rescaled.
INVENTORY_CTE = """
stock_parsed AS (
    SELECT sku_id, vendor_name, warehouse_id, units,
           CAST(trim(current_inventory_quantity) AS DOUBLE) AS raw_quantity,
           CAST(NULLIF(regexp_replace(cost_per_sku, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS cost_per_sku,
           CAST(NULLIF(regexp_replace(unit_price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS unit_price,
           CAST(trim(average_lead_time) AS DOUBLE) AS average_lead_time,
           CAST(trim(maximum_lead_time) AS DOUBLE) AS maximum_lead_time
    FROM stock_export
    WHERE NOT (sku_id IS NULL AND vendor_name IS NULL AND warehouse_id IS NULL
               AND current_inventory_quantity IS NULL AND cost_per_sku IS NULL AND total_value IS NULL
               AND units IS NULL AND average_lead_time IS NULL AND maximum_lead_time IS NULL
               AND unit_price IS NULL)
),
stock_rescaled AS (
    SELECT *, round_even(CASE WHEN raw_quantity >= 100 THEN raw_quantity / 10 ELSE raw_quantity END, 0)
              AS current_inventory_quantity
    FROM stock_parsed
),
inventory AS (
    SELECT sku_id, vendor_name, warehouse_id, current_inventory_quantity, cost_per_sku,
           round_even(coalesce(current_inventory_quantity, 0) * coalesce(cost_per_sku, 0), 0) AS total_value,
           units, average_lead_time, maximum_lead_time, unit_price
    FROM stock_rescaled
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join CTE fragments and a final SELECT into one statement."""
    return "WITH " + ",".join(ctes) + "\n" + body
