"""Parsing of spreadsheet text: header names, money and plain numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_column_name(name: str) -> str:
    """Snake-case an export header.

    In order: lower case, trim, every space to ``_``, delete each shortest
    ``(...)`` group, delete one trailing ``_``, trim. ``'Units (Nos/Kg)'`` gives
    ``units`` and ``' Cost per SKU '`` gives ``cost_per_sku``.
    """
    out = name.lower().strip().replace(" ", "_")
    out = re.sub(r"\(.*?\)", "", out)
    if out.endswith("_"):
        out = out[:-1]
    return out.strip()


def _as(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_double(text: Column, what: str) -> Column:
    """Read text as a double; null stays null and text that is not a number fails the job."""
    value = text.try_cast("double")
    failure = F.raise_error(F.concat(F.lit(f"not a number in {what}: '"), text, F.lit("'")))
    return F.when(text.isNotNull() & value.isNull(), failure).otherwise(value)


def parse_money(col: Column | str, what: str = "money column") -> Column:
    """Money text to a number: keep only digits and ``.``; empty text is null.

    Signs and digit grouping are dropped, so ``' 1,45,168.17 '`` is 145168.17,
    ``'-12.5'`` is 12.5 and ``' -   '`` is null. Two dots fail the job.
    """
    kept = F.regexp_replace(_as(col), r"[^0-9.]", "")
    return strict_double(F.nullif(kept, F.lit("")), what)


def parse_number(col: Column | str, what: str = "number column") -> Column:
    """Numeric text (surrounding spaces allowed) to a double."""
    return strict_double(F.trim(_as(col)), what)


def rescale_quantity(col: Column | str, threshold: float = 100.0, divisor: float = 10.0) -> Column:
    """Quantities at or above ``threshold`` are divided by ``divisor``; then all round half to even.

    Not monotonic: 99 stays 99 while 100 becomes 10. Null stays null.
    """
    q = _as(col)
    return F.bround(F.when(q >= threshold, q / divisor).otherwise(q), 0)


def stock_value(quantity: Column | str, cost: Column | str) -> Column:
    """Quantity times unit cost in double precision, nulls as 0, rounded half to even."""
    return F.bround(F.coalesce(_as(quantity), F.lit(0.0)) * F.coalesce(_as(cost), F.lit(0.0)), 0)
