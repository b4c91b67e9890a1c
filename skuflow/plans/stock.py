"""Jobs for buyers: slow-moving stock, and SKUs that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import stock
from ..sources import tables
from .common import INVENTORY_CTE, SALES_CTE, inventory, sales, with_ctes


def slow_moving_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last sale and days of cover of every SKU stocked at a warehouse, to find capital tied up in slow movers."""
    return stock.slow_moving_stock(sales(spark, data_dir), inventory(spark, data_dir))


def ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU pairs that share orders and how much more often than chance, to stock them at one warehouse."""
    return stock.ordered_together(tables.order_lines(spark, data_dir))


#: Stock, last sale, sales of the last 365 days and days of cover per series.
SLOW_MOVING_STOCK_SQL = with_ctes(SALES_CTE, INVENTORY_CTE, """
stocked AS (
    SELECT sku_id, warehouse_id, sum(coalesce(current_inventory_quantity, 0)) AS stock_on_hand,
           sum(coalesce(total_value, 0)) AS stock_value
    FROM (SELECT DISTINCT * FROM inventory WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL)
    GROUP BY ALL
)""", """
sold AS (
    SELECT sku_id, warehouse_id, max(order_date) FILTER (order_quantity > 0) AS last_sold,
           round(sum(order_quantity) FILTER (order_date > (SELECT max(order_date) FROM sales) - 365), 6) AS quantity
    FROM sales GROUP BY ALL
)""", body="""SELECT sku_id, warehouse_id, stock_on_hand, stock_value, last_sold, coalesce(quantity, 0) AS sold_last_year,
       CASE WHEN quantity > 0 THEN 365 * stock_on_hand / quantity END AS days_of_cover
FROM stocked LEFT JOIN sold USING (sku_id, warehouse_id)""")

#: Orders shared by two SKUs, and the lift over chance.
ORDERED_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_number, sku_id FROM order_lines WHERE order_number IS NOT NULL),
orders AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_number) FROM baskets)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.sku_id < b.sku_id
JOIN orders x ON x.sku_id = a.sku_id JOIN orders y ON y.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id"""
