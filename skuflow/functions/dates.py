"""Calendar expressions: export-date parsing, week starts, period keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

#: Export dates look like ``05-Jan-21``: day of one or two digits, English month
#: abbreviation in any letter case, two-digit year. Spark's parser is case-insensitive.
ORDER_DATE_PATTERN = "d-MMM-yy"

#: Two-digit years 00-68 mean 20yy and 69-99 mean 19yy. Spark reads every
#: two-digit year as 20yy, so years from this one on move back a century.
FIRST_YEAR_OF_LAST_CENTURY = 2069


#: Longest text of a date in the export format. The date pattern alone would take a day of three digits.
LONGEST_ORDER_DATE = 9


def _parsed(c: Column) -> Column:
    # Parsed outside any condition, so that Spark evaluates the repeated expression once per row.
    parsed = F.try_to_date(c, ORDER_DATE_PATTERN)
    return F.when(F.year(parsed) >= FIRST_YEAR_OF_LAST_CENTURY, F.add_months(parsed, -1200)).otherwise(parsed)


def _fails(c: Column, parsed: Column) -> Column:
    return c.isNotNull() & (parsed.isNull() | (F.length(c) > LONGEST_ORDER_DATE))


def order_date_is_valid(col: Column | str) -> Column:
    """True when the text is null or names a real date in the export format."""
    c = F.col(col) if isinstance(col, str) else col
    return ~_fails(c, _parsed(c))


def parse_order_date(col: Column | str, input_type=None) -> Column:
    """Parse export date text into a date; any text that is not a real date fails the job.

    A null stays null. If the column already holds dates, pass ``DateType()`` as
    ``input_type`` and the values pass through.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(input_type, DateType):
        return c
    parsed = _parsed(c)
    failure = F.raise_error(F.concat(F.lit("unparseable order_date: '"), c, F.lit("'")))
    return F.when(_fails(c, parsed), failure).otherwise(parsed)


def parse_iso_date(col: Column | str) -> Column:
    """The date that yyyy-mm-dd text names; null if it has another form or no such day exists."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = c.try_cast("date")
    return F.when(parsed.cast("string") == c, parsed)


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "week")


def period_columns(date_col: str = "order_date") -> list[Column]:
    """Forecasting period key: calendar year, calendar month and ISO week number.

    The three are not one calendar: 2021-01-01 is (2021, 1, 53).
    """
    d = F.col(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.weekofyear(d).alias("week")]


def month_label(date_col: str = "order_date") -> Column:
    """Two-digit month, a space and the English abbreviation, e.g. ``01 Jan``."""
    return F.date_format(F.col(date_col), "MM MMM")


def calendar_columns(date_col: str = "order_date") -> list[Column]:
    """Exploratory calendar columns; weekdays run from Monday 0 to Sunday 6."""
    d = F.col(date_col)
    return [
        F.quarter(d).alias("quarter"),
        F.weekday(d).alias("day_of_week"),
        month_label(date_col).alias("date_and_month"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
    ]
