"""Demand series and their lag features, at weekly or monthly grain.

A series is one (sku_id, warehouse_id). Lines are first summed per series and
period, so the windows that add lags, rolling means and running totals see at
most one row per period: a series holds a few hundred rows however many lines
feed it, and a hot SKU cannot overload one window task.

Lags count rows, not calendar periods: periods without sales have no row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import period_columns
from ..session import cut_lineage

SERIES = ("sku_id", "warehouse_id")


@dataclass(frozen=True)
class Grain:
    """What distinguishes the weekly and monthly feature sets."""

    name: str
    periods: tuple[str, ...]
    lags: tuple[int, ...]
    rolling: str
    window: int = 3

    @property
    def features(self) -> list[str]:
        return [*self.periods, *[f"lag_{n}" for n in self.lags], self.rolling, "cumulative_sum"]


#: Weekly features: calendar year and month with the ISO week; lags 1, 2 and 7.
WEEKLY = Grain("weekly", ("year", "month", "week"), (1, 2, 7), "rolling_avg_3_weeks")
#: Monthly features: calendar year and month; lags 1 and 2.
MONTHLY = Grain("monthly", ("year", "month"), (1, 2), "rolling_avg_3_months")

GRAINS = {"weekly": WEEKLY, "monthly": MONTHLY, "week": WEEKLY, "month": MONTHLY}


def grain_of(grain: Grain | str) -> Grain:
    return grain if isinstance(grain, Grain) else GRAINS[grain]


def with_periods(sales: DataFrame, keep=("order_number", "order_date", "sku_id", "warehouse_id",
                                         "order_quantity")) -> DataFrame:
    """Sales lines with their period key (year, month, ISO week)."""
    return sales.select(*keep, *period_columns("order_date"))


def period_demand(lines: DataFrame, grain: Grain | str) -> DataFrame:
    """Quantity per series and period, nulls counted as 0; lines lacking a series key are left out.

    ``lines`` must carry the grain's period columns.
    """
    g = grain_of(grain)
    keyed = lines.where(F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull())
    return (keyed.groupBy(*SERIES, *g.periods)
            .agg(F.coalesce(F.sum("order_quantity"), F.lit(0.0)).alias("order_quantity")))


def weekly_demand(sales: DataFrame) -> DataFrame:
    return period_demand(with_periods(sales), WEEKLY)


def monthly_demand(sales: DataFrame) -> DataFrame:
    return period_demand(with_periods(sales), MONTHLY)


def series_window(grain: Grain | str) -> Window:
    g = grain_of(grain)
    return Window.partitionBy(*SERIES).orderBy(*g.periods)


def lag_columns(grain: Grain | str, quantity: str = "order_quantity") -> dict[str, F.Column]:
    g = grain_of(grain)
    w = series_window(g)
    return {f"lag_{n}": F.lag(quantity, n).over(w) for n in g.lags}


def rolling_column(grain: Grain | str, quantity: str = "order_quantity", include_current: bool = True) -> F.Column:
    """Mean of the last ``window`` rows, null unless all exist.

    With ``include_current`` the frame ends at the current row, so together with
    the lags it determines the current quantity; otherwise it ends one row earlier.
    """
    g = grain_of(grain)
    end = 0 if include_current else -1
    frame = series_window(g).rowsBetween(end - (g.window - 1), end)
    return F.when(F.count(F.lit(1)).over(frame) == g.window, F.avg(quantity).over(frame))


def cumulative_column(grain: Grain | str, quantity: str = "order_quantity", include_current: bool = True) -> F.Column:
    """Running total of the series, never reset; with ``include_current`` it includes the current row."""
    end = 0 if include_current else -1
    return F.sum(quantity).over(series_window(grain).rowsBetween(Window.unboundedPreceding, end))


def add_features(demand: DataFrame, grain: Grain | str, include_current: bool = True,
                 drop_warmup: bool = True) -> DataFrame:
    """Adds the lags, rolling mean and running total; drops rows lacking any feature.

    All columns are computed over one window specification, so Spark plans a
    single Window operator after one exchange on the series key.
    """
    g = grain_of(grain)
    cols = dict(lag_columns(g))
    cols[g.rolling] = rolling_column(g, include_current=include_current)
    cols["cumulative_sum"] = cumulative_column(g, include_current=include_current)
    out = demand.withColumns(cols)
    if drop_warmup:
        out = out.dropna(subset=[*cols])
    return out


def target_rows(inventory: DataFrame, year: int, month: int, week: int | None) -> DataFrame:
    """One zero-quantity placeholder per inventory row for the target period (no de-duplication)."""
    return inventory.select(
        "sku_id", "warehouse_id",
        F.lit(year).cast("int").alias("year"), F.lit(month).cast("int").alias("month"),
        F.lit(week).cast("int").alias("week"), F.lit(0.0).alias("order_quantity"))


def append_target_rows(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Sales lines and placeholders stacked by column name; missing columns are null."""
    cols = ["order_number", "order_date", "sku_id", "warehouse_id", "year", "month", "week", "order_quantity"]
    return lines.select(*cols).unionByName(targets, allowMissingColumns=True).select(*cols)


def series_means(rows: DataFrame) -> DataFrame:
    """Mean quantity per series over all its rows, zeros counted and nulls left out."""
    return rows.groupBy(*SERIES).agg(F.avg("order_quantity").alias("_series_mean"))


def impute_zero_demand(rows: DataFrame) -> DataFrame:
    """Replace each quantity of exactly 0 with its series' mean quantity.

    Rows lacking a series key are left out. The means are written first: adaptive
    execution splits a hot series across tasks only if nothing but the join
    needs its rows together.
    """
    keyed = rows.where(F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull())
    joined = keyed.join(cut_lineage(series_means(keyed)), list(SERIES), "left")
    q = F.col("order_quantity")
    return joined.withColumn("order_quantity", F.when(q == 0, F.col("_series_mean")).otherwise(q)).select(*rows.columns)


def imputed_period_demand(rows: DataFrame, grain: Grain | str) -> DataFrame:
    """Per series and period, the quantity sum after zero imputation, without joining lines back.

    Sum of imputed quantities = sum of quantities + series mean x number of zeros.
    Lines are reduced per (series, period) by partial aggregation; the series
    mean is a window over those rows (at most one per period), partitioned by
    the series key that the lag window needs next, so no extra shuffle follows.
    """
    g = grain_of(grain)
    keyed = rows.where(F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull())
    q = F.col("order_quantity")
    per_period = keyed.groupBy(*SERIES, *g.periods).agg(
        F.sum(q).alias("_sum"), F.count(q).alias("_n"), F.count(F.when(q == 0, 1)).alias("_zeros"))
    series = Window.partitionBy(*SERIES)
    mean = F.try_divide(F.sum("_sum").over(series), F.sum("_n").over(series))
    total = F.coalesce(F.col("_sum"), F.lit(0.0)) + F.when(F.col("_zeros") > 0, mean * F.col("_zeros")).otherwise(0.0)
    return per_period.select(*SERIES, *g.periods, total.alias("order_quantity"))


def validate_target(period: str, year: int, month: int, week: int | None) -> None:
    """A period is 'week' or 'month'; a weekly target needs a week from 1 to 53."""
    if period not in ("week", "month"):
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1-12, not {month!r}")
    if period == "week" and (week is None or not 1 <= int(week) <= 53):
        raise ValueError(f"a weekly target needs a week from 1 to 53, not {week!r}")


def first_day(year: int, month: int, week: int) -> dt.date:
    """The Monday of the ISO week that has days in the given month."""
    days = [dt.date(year, month, 1) + dt.timedelta(days=k) for k in range(31)]
    found = [day for day in days if day.month == month and day.isocalendar().week == week]
    if not found:
        raise ValueError(f"week {week} has no day in {year}-{month:02d}")
    return found[0] - dt.timedelta(days=found[0].weekday())


def forecast_rows(sales: DataFrame, inventory: DataFrame, grain: Grain | str, year: int, month: int,
                  week: int | None = None, include_current: bool = True) -> DataFrame:
    """Feature rows of every series, placeholders for the target period included, warm-up dropped.

    This is the table the forecast splits into training and scoring rows.
    """
    g = grain_of(grain)
    validate_target("week" if g is WEEKLY else "month", year, month, week)
    targets = target_rows(inventory, year, month, week if g is WEEKLY else None)
    rows = append_target_rows(with_periods(sales), targets)
    demand = imputed_period_demand(rows, g)
    return add_features(demand, g, include_current=include_current)


def target_filter(grain: Grain | str, year: int, month: int, week: int | None):
    """Rows of the target period: the year and week (weekly, any month) or the year and month."""
    g = grain_of(grain)
    if g is WEEKLY:
        return (F.col("year") == year) & (F.col("week") == week)
    return (F.col("year") == year) & (F.col("month") == month)


def training_filter(grain: Grain | str, year: int, month: int, week: int | None, history: str = "same_weeks"):
    """Rows that train the forecast.

    ``history='same_weeks'`` (the default): year <= the
    target year and week (or month) below the target's, so only the first weeks
    (or months) of every year train. ``history='all'``: every period before the
    target, (year, week) or (year, month) compared in order.
    """
    g = grain_of(grain)
    inner = "week" if g is WEEKLY else "month"
    bound = week if g is WEEKLY else month
    if history == "all":
        return (F.col("year") < year) | ((F.col("year") == year) & (F.col(inner) < bound))
    if history != "same_weeks":
        raise ValueError(f"history must be 'same_weeks' or 'all', not {history!r}")
    return (F.col("year") <= year) & (F.col(inner) < bound)


def prediction_inputs(sales: DataFrame, inventory: DataFrame, grain: Grain | str, year: int, month: int,
                      week: int | None = None) -> DataFrame:
    """Feature rows of the target period for every stocked series with enough history."""
    g = grain_of(grain)
    rows = forecast_rows(sales, inventory, g, year, month, week)
    return rows.where(target_filter(g, year, month, week)).select(*SERIES, *g.features)


def period_split(rows: DataFrame, grain: Grain | str, year: int, month: int, week: int | None = None,
                 history: str = "same_weeks") -> DataFrame:
    """Label forecast rows 'score' (target period), 'train' (before it) or 'unused'."""
    return rows.withColumn(
        "split",
        F.when(target_filter(grain, year, month, week), "score")
        .when(training_filter(grain, year, month, week, history), "train")
        .otherwise("unused"))
