"""Cleaning of the raw exports into the typed ``sales`` and ``inventory`` tables.

Every step is a narrow projection or filter, so cleaning runs in one stage with
no shuffle and scales with the number of input files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import order_date_is_valid, parse_order_date
from ..functions.parsing import normalize_column_name, parse_money, parse_number, rescale_quantity, stock_value

#: Blank export headers: pandas names them ``Unnamed: N``, Spark's CSV reader ``_cN``.
BLANK_HEADER = re.compile(r"^(Unnamed.*|_c\d+)$")

#: The money columns of the stock export.
MONEY_COLUMNS = ("cost_per_sku", "total_value", "unit_price")

#: Stock export columns read as plain numbers.
NUMBER_COLUMNS = ("current_inventory_quantity", "average_lead_time", "maximum_lead_time")


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every field is null; empty or blank text is not null."""
    return df.dropna(how="all")


def column_name_mapping(columns: list[str]) -> list[tuple[int, str, str]]:
    """(1-based position, raw name, clean name) per column; two names that collide fail."""
    mapping = [(i + 1, raw, normalize_column_name(raw)) for i, raw in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, raw, clean in mapping:
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both normalise to {clean!r}")
        seen[clean] = raw
    return mapping


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form; colliding names fail."""
    return df.toDF(*[clean for _, _, clean in column_name_mapping(df.columns)])


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that came from blank headers, whatever they hold."""
    return df.drop(*[c for c in df.columns if BLANK_HEADER.match(c)])


def parse_money_columns(df: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Parse padded, digit-grouped money text into doubles (signs are dropped)."""
    return df.withColumns({c: parse_money(c, c) for c in columns})


def clean_inventory(stock: DataFrame, threshold: float = 100.0, divisor: float = 10.0) -> DataFrame:
    """Raw stock export to the typed inventory table.

    Drops all-null rows, normalises headers, parses money, rescales quantities
    and recomputes the stock value from quantity and cost. Repeated rows stay.
    """
    df = normalize_column_names(drop_empty_rows(stock))
    missing = [f.name for f in schemas.INVENTORY.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"stock export lacks columns {missing}")
    df = parse_money_columns(df)
    df = df.withColumns({c: parse_number(c, c) for c in NUMBER_COLUMNS})
    df = df.withColumn("current_inventory_quantity",
                       rescale_quantity("current_inventory_quantity", threshold, divisor))
    df = df.withColumn("total_value", stock_value("current_inventory_quantity", "cost_per_sku"))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.INVENTORY.fields])


def typed_order_dates(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Replace the export date text with dates; text that is not a date fails the job."""
    return df.withColumn(column, parse_order_date(column, df.schema[column].dataType))


def clean_sales(order_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw sales export to the typed sales table, one row per input row.

    Blank-header columns are dropped and order dates parsed; other values pass
    unchanged. ``keep`` names extra export columns to carry along (for example
    ``source_file`` or ``exported_at``), placed first.
    """
    df = typed_order_dates(drop_unnamed_columns(order_lines))
    missing = [f.name for f in schemas.SALES.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"sales export lacks columns {missing}")
    cols = [F.col(c) for c in keep] + [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SALES.fields]
    return df.select(cols)


#: Largest difference between a line's revenue and its quantity times price.
REVENUE_TOLERANCE = 0.01


def with_faults(order_lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Sales export lines with ``reasons``: the names of their faulty columns, comma-joined, or empty text.

    Faulty are an order date that is no date, a warehouse that ``warehouses`` doesn't
    list, a quantity or revenue that is null or not finite, and a revenue that differs
    from quantity times price. Null dates and prices, returns and repeated lines pass.
    """
    def finite(name: str) -> F.Column:
        c = F.col(name)
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    known = warehouses.select(F.col("warehouse_code").alias("warehouse_id"), F.lit(True).alias("_known")).distinct()
    difference = F.round(F.abs(F.col("revenue") - F.col("order_quantity") * F.col("unit_sale_price")), 4)
    comparable = finite("order_quantity") & finite("unit_sale_price")
    faults = {
        "order_date": ~order_date_is_valid("order_date"),
        "warehouse_id": F.col("_known").isNull(),
        "order_quantity": ~finite("order_quantity"),
        "revenue": ~finite("revenue") | (comparable & (difference > REVENUE_TOLERANCE)),
    }
    reasons = F.concat_ws(",", *[F.when(fault, F.lit(name)) for name, fault in faults.items()])
    return order_lines.join(known, "warehouse_id", "left").select(*order_lines.columns, reasons.alias("reasons"))
