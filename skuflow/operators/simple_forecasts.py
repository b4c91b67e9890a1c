"""Simple forecasts of each series, as a yardstick for the models.

Lines are summed per series and week first. A series is then one array of weekly
quantities, as long as its history has weeks, and each method is an expression on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import week_start
from .features import SERIES

#: Weeks that each method forecasts to be judged.
JUDGED_WEEKS = 13
#: What the newest week contributes to the smoothed level.
SMOOTHING = 0.2
#: Errors this close to the least one count as equal.
TIE = 0.000001


def weekly_history(sales: DataFrame) -> DataFrame:
    """(series, first_week, last_week, quantities): the quantity of every week from a series' first line on.

    The last week is the last one that ended by the latest order date of all
    lines. Weeks without lines hold 0.
    """
    weekly = sales.groupBy(*SERIES, week_start("order_date").alias("week")).agg(
        F.coalesce(F.sum("order_quantity"), F.lit(0.0)).alias("quantity"), F.max("order_date").alias("latest"))
    latest = sales.agg(F.max("order_date")).first()[0]
    last = F.date_sub(F.trunc(F.date_add(F.lit(latest).cast("date"), 1), "week"), 7)
    grouped = (weekly.dropna(subset=[*SERIES, "week"]).where(F.col("week") <= last).groupBy(*SERIES)
               .agg(F.sort_array(F.collect_list(F.struct("week", "quantity"))).alias("weeks")))
    following = lambda k: F.coalesce(F.get("weeks", k + 1)["week"], F.date_add(last, 7))
    filled = F.flatten(F.transform("weeks", lambda w, k: F.concat(
        F.array(w["quantity"]), F.array_repeat(F.lit(0.0), (F.datediff(following(k), w["week"]) / 7 - 1).cast("int")))))
    return grouped.select(*SERIES, F.get("weeks", F.lit(0))["week"].alias("first_week"), last.alias("last_week"), filled.alias("quantities"))


def _from_earlier(name: str, reach: int, forecast) -> Column:
    """A method whose forecast of week t is ``forecast(t)``, from the ``reach`` weeks before; null if weeks lack."""
    n = F.size("quantities")
    errors = F.transform(F.sequence(n - JUDGED_WEEKS, n - 1), lambda t: F.pow(F.get("quantities", t) - forecast(t), F.lit(2.0)))
    mse = F.aggregate(errors, F.lit(0.0), lambda total, e: total + e) / JUDGED_WEEKS
    return F.when(n >= JUDGED_WEEKS + reach, F.struct(F.lit(name).alias("method"), mse.alias("mse"), forecast(n).alias("forecast")))


def _smoothed() -> Column:
    """A level that moves towards each further week."""
    n = F.size("quantities")
    start = F.struct(F.lit(1).alias("t"), F.get("quantities", F.lit(0)).alias("level"), F.lit(0.0).alias("errors"))

    def step(state: Column, quantity: Column) -> Column:
        error = F.when(state["t"] >= n - JUDGED_WEEKS, F.pow(quantity - state["level"], F.lit(2.0))).otherwise(0.0)
        return F.struct((state["t"] + 1).alias("t"), (SMOOTHING * quantity + (1 - SMOOTHING) * state["level"]).alias("level"),
                        (state["errors"] + error).alias("errors"))

    return F.aggregate(F.slice("quantities", 2, n), start, step, lambda end: F.struct(
        F.lit("smooth").alias("method"), (end["errors"] / JUDGED_WEEKS).alias("mse"), end["level"].alias("forecast")))


def choose_forecast_method(sales: DataFrame) -> DataFrame:
    """The best of four simple methods per series, its error over the last weeks, and its forecast of the next week.

    The methods are the week before ('last'), the mean of the three before ('mean'),
    the week 52 weeks before ('season') and a smoothed level ('smooth'). Of equally
    good ones the first counts. Series of fewer than 14 weeks have no row.
    """
    def week(t: Column, back: int) -> Column:
        return F.get("quantities", t - back)

    methods = F.array(
        _from_earlier("last", 1, lambda t: week(t, 1)),
        _from_earlier("mean", 3, lambda t: (week(t, 1) + week(t, 2) + week(t, 3)) / 3),
        _from_earlier("season", 52, lambda t: week(t, 52)),
        _smoothed())
    tried = weekly_history(sales).where(F.size("quantities") > JUDGED_WEEKS).withColumn("methods", F.array_compact(methods))
    least = tried.withColumn("least", F.array_min(F.transform("methods", lambda m: m["mse"])))
    best = least.withColumn("best", F.get(F.filter("methods", lambda m: m["mse"] <= F.col("least") + TIE), F.lit(0)))
    return best.select(*SERIES, "best.method", "best.mse", F.date_add("last_week", 7).alias("week_start"),
                       F.col("best.forecast").alias("predicted_quantity"))
