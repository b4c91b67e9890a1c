"""Segmentation jobs: revenue per SKU, ABC and XYZ classes, and the class summaries.

Each job takes a session and the folder holding the export tables and returns
a lazy DataFrame. ``abc_xyz`` also appends its rows to a class table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import segmentation as seg
from ..sources import tables
from ..sources.sinks import append_rows
from ..session import run_path
from .common import INVENTORY_CTE, SALES_CTE, inventory, sales, with_ctes


def revenue_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per SKU over every export line (no date needed)."""
    return seg.revenue_by_sku(tables.order_lines(spark, data_dir))


def revenue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sold SKUs by falling revenue, with rank and product name."""
    return seg.revenue_order(tables.order_lines(spark, data_dir), tables.sku_names(spark, data_dir))


def revenue_with_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU revenue attached to every inventory row (full outer join)."""
    return seg.revenue_with_inventory(tables.order_lines(spark, data_dir), inventory(spark, data_dir))


def cumulative_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue share, largest first, over the revenue-inventory rows."""
    return seg.cumulative_revenue_share(tables.order_lines(spark, data_dir), inventory(spark, data_dir))


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class per row of the revenue-inventory join."""
    return seg.abc_classification(tables.order_lines(spark, data_dir), inventory(spark, data_dir))


def weekly_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per SKU and Monday-start week."""
    return seg.weekly_sku_sales(sales(spark, data_dir))


def sales_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of weekly quantities per SKU."""
    return seg.sales_variability(seg.weekly_sku_sales(sales(spark, data_dir)))


def xyz_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """XYZ class per sold SKU."""
    return seg.xyz_classification(sales(spark, data_dir))


def abc_xyz_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ABC/XYZ rows for the export tables in ``data_dir``, without writing them."""
    return seg.abc_xyz(sales(spark, data_dir), inventory(spark, data_dir))


def abc_xyz(spark: SparkSession, data_dir: str, class_table: str | None = None) -> DataFrame:
    """Classify stocked and sold SKUs and append the rows to the class table.

    ``class_table`` is the table's folder; by default a fresh table under the
    session's shared folder. A rerun appends the same rows again. Returns the
    rows this run appended, read back from the table's new files.
    """
    rows = abc_xyz_rows(spark, data_dir)
    target = class_table or run_path(spark, "abc_xyz_table")
    return append_rows(rows, target)


def abc_xyz_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, SKUs and revenue per ABC-XYZ class pair."""
    return seg.abc_xyz_matrix(sales(spark, data_dir), inventory(spark, data_dir))


def segment_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock quantity and value per ABC-XYZ class pair."""
    return seg.segment_stock_value(sales(spark, data_dir), inventory(spark, data_dir))


_REVENUE_CTE = """
revenue AS (
    SELECT sku_id, SUM(CAST(revenue AS DECIMAL(18,2))) AS revenue_cents
    FROM order_lines GROUP BY sku_id
)"""

_JOINED_CTE = """
joined AS (
    SELECT i.sku_id AS sku_id, r.sku_id AS sold_sku_id, COALESCE(r.revenue_cents, 0) AS revenue_cents
    FROM (SELECT sku_id FROM inventory) i FULL OUTER JOIN revenue r ON i.sku_id = r.sku_id
)"""

_SHARES_CTE = """
shares AS (
    SELECT sku_id, sold_sku_id, revenue_cents,
           SUM(revenue_cents) OVER (ORDER BY revenue_cents DESC) AS running,
           SUM(revenue_cents) OVER () AS total
    FROM joined
),
abc AS (
    SELECT sku_id, CAST(revenue_cents AS DOUBLE) AS revenue_per_id,
           CAST(running AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cumulative_percentage,
           CASE WHEN total <> 0 AND running * SIGN(total) * 5 <= ABS(total) * 4 THEN 'A'
                WHEN total <> 0 AND running * SIGN(total) * 20 <= ABS(total) * 19 THEN 'B'
                ELSE 'C' END AS abc_category
    FROM shares
)"""

_XYZ_CTE = """
weekly AS (
    SELECT sku_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
           SUM(order_quantity) AS weekly_sales_per_id
    FROM sales GROUP BY 1, 2
),
variability AS (
    SELECT sku_id, stddev_samp(weekly_sales_per_id) AS sales_variability, COUNT(*) AS weeks_with_sales
    FROM weekly GROUP BY sku_id
),
xyz AS (
    SELECT sku_id, sales_variability,
           CASE WHEN sales_variability < 10 THEN 'X[SD]'
                WHEN sales_variability BETWEEN 10 AND 20 THEN 'Y[VD]'
                ELSE 'Z[UD]' END AS xyz_category
    FROM variability
)"""

_CLASSES_CTE = """
classes AS (
    SELECT a.sku_id, a.abc_category, x.xyz_category
    FROM abc a JOIN xyz x ON a.sku_id = x.sku_id
    WHERE a.sku_id IS NOT NULL
)"""

#: Total revenue per SKU.
REVENUE_BY_SKU_SQL = with_ctes(_REVENUE_CTE, body="SELECT sku_id, CAST(revenue_cents AS DOUBLE) AS revenue_per_id FROM revenue")

#: Per-SKU revenue on every inventory row, outer-joined.
REVENUE_WITH_INVENTORY_SQL = with_ctes(
    INVENTORY_CTE, _REVENUE_CTE, _JOINED_CTE,
    body="SELECT sku_id, sold_sku_id, CAST(revenue_cents AS DOUBLE) AS revenue_per_id FROM joined")

#: Running revenue share, largest first, ties together.
CUMULATIVE_REVENUE_SHARE_SQL = with_ctes(
    INVENTORY_CTE, _REVENUE_CTE, _JOINED_CTE, _SHARES_CTE,
    body="SELECT sku_id, revenue_per_id, cumulative_percentage FROM abc")

#: ABC class per revenue-inventory row.
ABC_CLASSIFICATION_SQL = with_ctes(INVENTORY_CTE, _REVENUE_CTE, _JOINED_CTE, _SHARES_CTE, body="SELECT * FROM abc")

#: Quantity per SKU and Monday-start week.
WEEKLY_SKU_SALES_SQL = with_ctes(SALES_CTE, _XYZ_CTE, body="SELECT * FROM weekly")

#: Standard deviation of weekly quantities per SKU.
SALES_VARIABILITY_SQL = with_ctes(SALES_CTE, _XYZ_CTE, body="SELECT * FROM variability")

#: XYZ class per sold SKU.
XYZ_CLASSIFICATION_SQL = with_ctes(SALES_CTE, _XYZ_CTE, body="SELECT * FROM xyz")

#: ABC and XYZ class per classified inventory row.
ABC_XYZ_SQL = with_ctes(SALES_CTE, INVENTORY_CTE, _REVENUE_CTE, _JOINED_CTE, _SHARES_CTE, _XYZ_CTE, _CLASSES_CTE,
                        body="SELECT * FROM classes")

#: Count, distinct SKUs and revenue per class pair.
ABC_XYZ_MATRIX_SQL = with_ctes(
    SALES_CTE, INVENTORY_CTE, _REVENUE_CTE, _JOINED_CTE, _SHARES_CTE, _XYZ_CTE, _CLASSES_CTE,
    body="""SELECT c.abc_category, c.xyz_category, COUNT(*) AS sku_rows, COUNT(DISTINCT c.sku_id) AS skus,
       CAST(COALESCE(SUM(r.revenue_cents), 0) AS DOUBLE) AS revenue
FROM classes c LEFT JOIN revenue r ON c.sku_id = r.sku_id
GROUP BY 1, 2""")

#: Stock quantity and value per class pair.
SEGMENT_STOCK_VALUE_SQL = with_ctes(
    SALES_CTE, INVENTORY_CTE, _REVENUE_CTE, _JOINED_CTE, _SHARES_CTE, _XYZ_CTE, _CLASSES_CTE,
    body="""SELECT COALESCE(c.abc_category, 'unclassified') AS abc_category,
       COALESCE(c.xyz_category, 'unclassified') AS xyz_category,
       COUNT(*) AS inventory_rows,
       COALESCE(SUM(i.current_inventory_quantity), 0) AS stock_quantity,
       COALESCE(SUM(i.total_value), 0) AS stock_value
FROM inventory i LEFT JOIN (SELECT DISTINCT sku_id, abc_category, xyz_category FROM classes) c
     ON i.sku_id = c.sku_id
GROUP BY 1, 2""")

#: Sold SKUs by revenue; ties share a rank.
REVENUE_ORDER_SQL = """
WITH revenue AS (
    SELECT sku_id, COALESCE(SUM(CAST(revenue AS DECIMAL(18,2))), 0) AS total FROM order_lines GROUP BY sku_id
)
SELECT RANK() OVER (ORDER BY total DESC) AS revenue_rank, sku_id, sku_name, CAST(total AS DOUBLE) AS revenue_per_id
FROM revenue LEFT JOIN sku_names USING (sku_id)"""
