"""Global orders computed without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. Here the rows are
dealt into ranges of the order and written once, each with the number of its
range. One row per range turns into offsets, and a window partitioned by range
does the rest. The number of ranges follows the session's shuffle partitions,
so it grows with the cluster, and no values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_RANGE = "_range"


def _in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows, written in ranges of ``order`` that are numbered in that order."""
    return cut_lineage(df.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id()))


def _before(total: str) -> Column:
    """Sum of ``total`` over the ranges before each one; one row per range, so one task does it."""
    return F.sum(total).over(Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1))


def descending_running_total(df: DataFrame, value_col: str, out_col: str = "running_total",
                             total_col: str = "grand_total") -> DataFrame:
    """Adds, per row, the sum of ``value_col`` over all rows whose value is >= its own, and the grand total.

    This is ``sum(v) over (order by v desc)`` with the default RANGE frame, so
    tied values get one result. Rows with a null value get nulls. Exact for
    decimal columns: no result depends on the order of additions.
    """
    v = F.col(value_col)
    levels = _in_ranges(df.where(v.isNotNull()).groupBy(value_col).agg((v * F.count(F.lit(1))).alias("_level_sum")),
                        [v.desc()])
    per_range = levels.groupBy(_RANGE).agg(F.sum("_level_sum").alias("_range_sum"))
    zero = F.lit(0).cast(per_range.schema["_range_sum"].dataType)
    everything = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_range.select(_RANGE, F.coalesce(_before("_range_sum"), zero).alias("_offset"),
                               F.sum("_range_sum").over(everything).alias(total_col))
    within = Window.partitionBy(_RANGE).orderBy(v.desc())
    running = (levels.join(F.broadcast(offsets), _RANGE)
               .select(v, (F.col("_offset") + F.sum("_level_sum").over(within)).alias(out_col), total_col))
    return df.join(running, value_col, "left")


def descending_rank(df: DataFrame, value_col: str, out_col: str = "rank") -> DataFrame:
    """Adds 1 plus the number of rows with a higher value: ties share a rank and the next ranks are skipped.

    Rows with a null value get a null rank.
    """
    v = F.col(value_col)
    levels = _in_ranges(df.where(v.isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_rows")), [v.desc()])
    offsets = levels.groupBy(_RANGE).agg(F.sum("_rows").alias("_rows")).select(
        _RANGE, F.coalesce(_before("_rows"), F.lit(0)).alias("_offset"))
    higher = Window.partitionBy(_RANGE).orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, -1)
    rank = 1 + F.col("_offset") + F.coalesce(F.sum("_rows").over(higher), F.lit(0))
    return df.join(levels.join(F.broadcast(offsets), _RANGE).select(v, rank.alias(out_col)), value_col, "left").select(*df.columns, out_col)


def global_row_number(df: DataFrame, order: list[str], out_col: str = "position") -> DataFrame:
    """Adds the 1-based row number in the order of the columns ``order``, nulls first.

    Strings compare by code point. Rows equal on every ordering column get
    distinct numbers in an arbitrary order among themselves.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows = _in_ranges(df, keys)
    offsets = (rows.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_rows"))
               .select(_RANGE, F.coalesce(_before("_rows"), F.lit(0)).alias("_offset")))
    number = F.col("_offset") + F.row_number().over(Window.partitionBy(_RANGE).orderBy(*keys))
    return rows.join(F.broadcast(offsets), _RANGE).withColumn(out_col, number).select(*df.columns, out_col)
