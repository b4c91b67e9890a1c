"""ABC/XYZ segmentation of SKUs.

ABC ranks inventory rows by the revenue of their SKU: the running share of
total revenue, largest first, puts a row in class A up to 80%, B up to 95% and
C beyond. XYZ classes a SKU by the sample standard deviation of its weekly
quantities (weeks start on Monday; weeks without sales do not count).

Revenue is summed exactly in cents (``DECIMAL``), so classes and ties do not
depend on the order in which partial sums are combined. The running share uses
``ordering.descending_running_total`` instead of an unpartitioned window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import week_start
from ..session import cut_lineage
from .ordering import descending_rank, descending_running_total

#: Exact money amounts (sums of whole cents).
CENT_SUMS = "decimal(38,2)"

#: Class labels, as stored in the class table.
ABC_LABELS = ("A", "B", "C")
XYZ_LABELS = ("X[SD]", "Y[VD]", "Z[UD]")


def line_cents(col: str = "revenue") -> F.Column:
    """A line's amount in whole cents, as a long: sums of these are exact and stay on Spark's fast integer path."""
    return F.round(F.col(col) * 100).cast("long")


def cents_total(col: str) -> F.Column:
    """Sum of whole cents (long) as an exact decimal amount; null when every value is null."""
    return (F.sum(col).cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(CENT_SUMS)


def revenue_cents(sales: DataFrame) -> DataFrame:
    """(sku_id, revenue_cents): exact revenue per SKU, null when every line's revenue is null."""
    return (sales.select("sku_id", line_cents().alias("_cents")).groupBy("sku_id")
            .agg(cents_total("_cents").alias("revenue_cents")))


def revenue_by_sku(sales: DataFrame) -> DataFrame:
    """Total revenue per SKU (nulls ignored; null if all are null)."""
    return revenue_cents(sales).select("sku_id", F.col("revenue_cents").cast("double").alias("revenue_per_id"))


def revenue_order(sales: DataFrame, names: DataFrame) -> DataFrame:
    """Every sold SKU with its name and revenue, ranked by falling revenue; equal revenues share a rank.

    Revenue is summed in cents and is 0 where every line's is null. ``names`` holds one
    sku_name per sku_id; a SKU without one gets a null name.
    """
    revenue = revenue_cents(sales).select("sku_id", F.coalesce("revenue_cents", F.lit(0).cast(CENT_SUMS)).alias("revenue_cents"))
    ranked = descending_rank(cut_lineage(revenue), "revenue_cents", "revenue_rank").join(names.select("sku_id", "sku_name"), "sku_id", "left")
    return ranked.select("revenue_rank", "sku_id", "sku_name", F.col("revenue_cents").cast("double").alias("revenue_per_id")).orderBy(
        "revenue_rank", "sku_id")


def revenue_with_inventory_cents(sales: DataFrame, inventory: DataFrame, distinct_skus: bool = False) -> DataFrame:
    """Full outer join of per-SKU revenue with inventory rows, revenue kept in cents.

    Columns: sku_id (the inventory's, null for SKUs sold but not stocked),
    sold_sku_id (the sales side's, null for unsold stock) and revenue_cents
    (0 when unsold). Each inventory row appears once, so a SKU stocked k times
    appears k times. With ``distinct_skus`` each stocked SKU counts once.
    """
    return join_revenue(revenue_cents(sales), inventory, distinct_skus)


def join_revenue(revenue: DataFrame, inventory: DataFrame, distinct_skus: bool = False) -> DataFrame:
    """``revenue_with_inventory_cents`` from per-SKU totals (sku_id, revenue_cents)."""
    rev = revenue.select(F.col("sku_id").alias("sold_sku_id"), "revenue_cents")
    inv = inventory.select("sku_id")
    if distinct_skus:
        inv = inv.where(F.col("sku_id").isNotNull()).distinct()
    joined = inv.join(rev, inv["sku_id"] == rev["sold_sku_id"], "full_outer")
    return joined.select(
        inv["sku_id"].alias("sku_id"),
        rev["sold_sku_id"].alias("sold_sku_id"),
        F.coalesce(rev["revenue_cents"], F.lit(0).cast(CENT_SUMS)).alias("revenue_cents"),
    )


def revenue_with_inventory(sales: DataFrame, inventory: DataFrame, distinct_skus: bool = False) -> DataFrame:
    """Each SKU's total revenue attached to every inventory row; see ``revenue_with_inventory_cents``."""
    return revenue_with_inventory_cents(sales, inventory, distinct_skus).select(
        "sku_id", "sold_sku_id", F.col("revenue_cents").cast("double").alias("revenue_per_id"))


def _shares(joined_cents: DataFrame) -> DataFrame:
    # One row per inventory row or sold SKU; the ranking reads it three times.
    ranked = descending_running_total(cut_lineage(joined_cents), "revenue_cents", "_running", "_total")
    return ranked.withColumn(
        "cumulative_percentage",
        F.try_divide(F.col("_running").cast("double"), F.col("_total").cast("double")))


def cumulative_revenue_share(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Running share of total revenue over the revenue-inventory rows, largest revenue first.

    A row's share is the revenue of all rows with revenue >= its own over the
    total, so ties share one value; a zero total gives null shares.
    """
    shares = _shares(revenue_with_inventory_cents(sales, inventory))
    return shares.select("sku_id", F.col("revenue_cents").cast("double").alias("revenue_per_id"),
                         "cumulative_percentage")


def abc_label(running: str = "_running", total: str = "_total", a: float = 0.8, b: float = 0.95):
    """A up to share ``a``, B up to ``b``, C beyond; compared exactly in decimals.

    A zero total (no share) is C. With a negative total the share is that of the
    negated amounts.
    """
    run = F.when(F.col(total) < 0, -F.col(running)).otherwise(F.col(running))
    tot = F.abs(F.col(total))
    defined = tot != 0
    return (F.when(defined & (run <= tot * F.lit(Decimal(str(a)))), ABC_LABELS[0])
            .when(defined & (run <= tot * F.lit(Decimal(str(b)))), ABC_LABELS[1])
            .otherwise(ABC_LABELS[2]))


def abc_classification(sales: DataFrame, inventory: DataFrame, a: float = 0.8, b: float = 0.95,
                       distinct_skus: bool = False) -> DataFrame:
    """Revenue class per row of the revenue-inventory join.

    Columns: sku_id, revenue_per_id, cumulative_percentage, abc_category.
    """
    return abc_from_revenue(revenue_cents(sales), inventory, a, b, distinct_skus)


def abc_from_revenue(revenue: DataFrame, inventory: DataFrame, a: float = 0.8, b: float = 0.95,
                     distinct_skus: bool = False) -> DataFrame:
    """``abc_classification`` from per-SKU totals (sku_id, revenue_cents)."""
    shares = _shares(join_revenue(revenue, inventory, distinct_skus))
    return shares.select(
        "sku_id",
        F.col("revenue_cents").cast("double").alias("revenue_per_id"),
        "cumulative_percentage",
        abc_label(a=a, b=b).alias("abc_category"),
    )


def weekly_sku_sales(sales: DataFrame) -> DataFrame:
    """Quantity per SKU and Monday-start week over all warehouses; weeks without lines have no row."""
    return (sales.groupBy("sku_id", week_start("order_date").alias("week_start"))
            .agg(F.sum("order_quantity").alias("weekly_sales_per_id")))


def sales_variability(weekly: DataFrame) -> DataFrame:
    """Sample standard deviation of each SKU's weekly quantities, and its number of weeks."""
    return (weekly.groupBy("sku_id")
            .agg(F.stddev_samp("weekly_sales_per_id").alias("sales_variability"),
                 F.count(F.lit(1)).alias("weeks_with_sales")))


def xyz_label(sd: str = "sales_variability", low: float = 10.0, high: float = 20.0):
    """X below ``low``, Y from ``low`` to ``high`` inclusive, Z otherwise (null included)."""
    c = F.col(sd)
    return (F.when(c < low, XYZ_LABELS[0])
            .when(c.between(low, high), XYZ_LABELS[1])
            .otherwise(XYZ_LABELS[2]))


def xyz_classification(sales: DataFrame, low: float = 10.0, high: float = 20.0) -> DataFrame:
    """Variability class per sold SKU: sku_id, sales_variability, xyz_category."""
    return xyz_from_weekly(weekly_sku_sales(sales), low, high)


def xyz_from_weekly(weekly: DataFrame, low: float = 10.0, high: float = 20.0) -> DataFrame:
    """``xyz_classification`` from weekly totals (sku_id, week_start, weekly_sales_per_id)."""
    return (sales_variability(weekly)
            .select("sku_id", "sales_variability", xyz_label(low=low, high=high).alias("xyz_category")))


def sku_week_totals(sales: DataFrame) -> DataFrame:
    """Quantity and revenue (in cents) per SKU and Monday-start week, from one pass over the lines.

    Bounded by SKUs x weeks, however many lines there are; both ABC (revenue per
    SKU) and XYZ (weekly quantities) are derived from it.
    """
    return (sales.select("sku_id", week_start("order_date").alias("week_start"), "order_quantity",
                         line_cents().alias("_cents"))
            .groupBy("sku_id", "week_start")
            .agg(F.sum("order_quantity").alias("weekly_sales_per_id"), cents_total("_cents").alias("revenue_cents")))


def abc_xyz(sales: DataFrame, inventory: DataFrame, distinct_skus: bool = False) -> DataFrame:
    """Both classes per classified inventory row: sku_id, abc_category, xyz_category.

    Rows for SKUs not stocked or never sold drop out; a SKU stocked k times
    appears k times. The sales lines are read once, into ``sku_week_totals``.
    """
    revenue, weekly = _totals(sales)
    return abc_xyz_from_totals(revenue, weekly, inventory, distinct_skus)


def _totals(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-SKU revenue and per-SKU weekly quantities, from one written pass over the lines."""
    totals = cut_lineage(sku_week_totals(sales))
    revenue = totals.groupBy("sku_id").agg(F.sum("revenue_cents").cast(CENT_SUMS).alias("revenue_cents"))
    return revenue, totals.select("sku_id", "week_start", "weekly_sales_per_id")


def abc_xyz_from_totals(revenue: DataFrame, weekly: DataFrame, inventory: DataFrame,
                        distinct_skus: bool = False) -> DataFrame:
    """``abc_xyz`` from per-SKU revenue totals and per-SKU weekly quantities."""
    abc = abc_from_revenue(revenue, inventory, distinct_skus=distinct_skus).where(F.col("sku_id").isNotNull())
    xyz = xyz_from_weekly(weekly).select("sku_id", "xyz_category")
    return abc.join(xyz, "sku_id", "inner").select("sku_id", "abc_category", "xyz_category")


def abc_xyz_matrix(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows, distinct SKUs and revenue in each ABC-XYZ class pair that occurs."""
    revenue, weekly = _totals(sales)
    classes = abc_xyz_from_totals(revenue, weekly, inventory)
    return (classes.join(revenue, "sku_id", "left")
            .groupBy("abc_category", "xyz_category")
            .agg(F.count(F.lit(1)).alias("sku_rows"),
                 F.countDistinct("sku_id").alias("skus"),
                 F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("double").alias("revenue")))


def segment_stock_value(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock on hand and its value per class pair; unclassified stock forms its own pair."""
    classes = abc_xyz(sales, inventory).dropDuplicates(["sku_id"])
    joined = inventory.join(classes, "sku_id", "left")
    return (joined
            .select(F.coalesce("abc_category", F.lit("unclassified")).alias("abc_category"),
                    F.coalesce("xyz_category", F.lit("unclassified")).alias("xyz_category"),
                    "current_inventory_quantity", "total_value")
            .groupBy("abc_category", "xyz_category")
            .agg(F.count(F.lit(1)).alias("inventory_rows"),
                 F.coalesce(F.sum("current_inventory_quantity"), F.lit(0.0)).alias("stock_quantity"),
                 F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("stock_value")))
