"""Quarantined lines, shared orders, simple forecasts, forecasts over the lead time, and exports replayed in order."""

from __future__ import annotations

import datetime as dt

import pytest

from skuflow import schemas
from skuflow.operators.cleaning import with_faults
from skuflow.operators.simple_forecasts import choose_forecast_method
from skuflow.operators.stock import ordered_together, slow_moving_stock
from skuflow.plans import cleaning, forecasting, streams
from skuflow.sources.versions import stored_table


def _line(order="SO1", date="05-Jan-21", sku="A", warehouse="W1", quantity=2.0, price=1.5, revenue=3.0, at=None):
    return (order, date, sku, warehouse, "Retail", quantity, price, revenue, None, None, "made-up.csv", at)


def test_faults_are_named_in_column_order(spark):
    # Lines made up for the test, each with the faults it should be given.
    inf, nan = float("inf"), float("nan")
    cases = [
        (_line(), ""), (_line(date=None), ""), (_line(price=None, revenue=9.0), ""), (_line(quantity=-2.0, revenue=-3.0), ""),
        (_line(revenue=3.01), ""), (_line(revenue=3.02), "revenue"), (_line(revenue=None), "revenue"),
        (_line(date="30-Feb-21"), "order_date"), (_line(date="005-Jan-21"), "order_date"), (_line(date=""), "order_date"),
        (_line(warehouse="w1"), "warehouse_id"), (_line(warehouse="W1 "), "warehouse_id"), (_line(warehouse=None), "warehouse_id"),
        (_line(quantity=None), "order_quantity"), (_line(quantity=nan), "order_quantity"), (_line(quantity=inf, revenue=inf), "order_quantity,revenue"),
        (_line(date="x", warehouse="?", quantity=None, revenue=nan), "order_date,warehouse_id,order_quantity,revenue"),
    ]
    sites = spark.createDataFrame([("W1",), ("W1",), ("W2",)], "warehouse_code string")
    lines = spark.createDataFrame([(*line[:10], str(k), None) for k, (line, _) in enumerate(cases)], schemas.ORDER_LINES)
    found = {int(r.source_file): r.reasons for r in with_faults(lines, sites).collect()}
    assert found == {k: reasons for k, (_, reasons) in enumerate(cases)}


def test_each_line_goes_to_one_table(spark, scratch):
    good, bad = _line(), _line(date="31-Apr-21")
    spark.createDataFrame([good, good, bad, bad, bad], schemas.ORDER_LINES).write.parquet(f"{scratch}/order_lines.parquet")
    spark.createDataFrame([("W1", *[None] * 5)], schemas.WAREHOUSE_SITES).write.parquet(f"{scratch}/warehouse_sites.parquet")
    faulty = cleaning.quarantine_sales(spark, scratch, f"{scratch}/store")
    assert [r.reasons for r in faulty.collect()] == ["order_date"] * 3
    assert [r.order_date for r in stored_table(spark, f"{scratch}/store", "sales", schemas.SALES).collect()] == [dt.date(2021, 1, 5)] * 2


def test_lift_of_shared_orders(spark):
    baskets = {"1": "ABB", "2": "AB", "3": "Ac", "4": "A", "5": "D", None: "AD"}
    lines = spark.createDataFrame([_line(order, sku=sku) for order, skus in baskets.items() for sku in skus]
                                  + [_line("6", sku=None)], schemas.ORDER_LINES)
    assert sorted(map(tuple, ordered_together(lines).collect())) == [("A", "B", 2, 4, 2, 2 * 6 / 8), ("A", "c", 1, 4, 1, 6 / 4)]


def test_days_of_cover(spark):
    day = dt.date(2024, 12, 31)
    sold = [("A", day - dt.timedelta(364), 10.0), ("A", day - dt.timedelta(365), 500.0), ("A", day - dt.timedelta(3), -3.0),
            ("B", day - dt.timedelta(400), 1.0), ("C", day, None), ("C", day, -1.0)]
    sales = spark.createDataFrame([("o", date, sku, "W1", None, q, None, None) for sku, date, q in sold], schemas.SALES)
    stock = [(sku, "V", "W1", q, 1.0, value, "Kg", 1.0, 1.0, 1.0) for sku, q, value in
             [("A", 14.0, 5.0), ("A", 14.0, 5.0), ("A", None, 1.0), ("B", 2.0, None), ("C", 3.0, 1.0), ("D", 1.0, 1.0), (None, 1.0, 1.0)]]
    rows = slow_moving_stock(sales, spark.createDataFrame(stock, schemas.INVENTORY)).collect()
    assert {r.sku_id: tuple(r)[2:] for r in rows} == {
        "A": (14.0, 6.0, day - dt.timedelta(364), 7.0, 730.0), "B": (2.0, 0.0, day - dt.timedelta(400), 0.0, None),
        "C": (3.0, 1.0, None, -1.0, None), "D": (1.0, 1.0, None, 0.0, None)}


def _best_method(q):
    """The chosen method by plain loops over a series' weekly quantities."""
    level, levels = q[0], [None]
    for value in q[1:]:
        levels.append(level)
        level = 0.2 * value + 0.8 * level
    levels.append(level)
    n, found = len(q), []
    for name, reach, forecast in (("last", 1, lambda t: q[t - 1]), ("mean", 3, lambda t: sum(q[t - 3:t]) / 3),
                                  ("season", 52, lambda t: q[t - 52]), ("smooth", 1, lambda t: levels[t])):
        if n >= 13 + reach:
            found.append((name, sum((q[t] - forecast(t)) ** 2 for t in range(n - 13, n)) / 13, forecast(n)))
    least = min((mse for _, mse, _ in found), default=None)
    return next((f for f in found if f[1] <= least + 1e-6), None)


def test_simple_forecasts_match_plain_loops(spark):
    last = dt.date(2024, 6, 24)  # a Monday
    series = {
        "steady": [5.0] * 30, "growing": [float(k) for k in range(40)], "short": [1.0] * 13, "enough": [float(k % 3) for k in range(14)],
        "fifteen": [float(k * k % 7) for k in range(15)], "seasonal": [float((k % 52) ** 2 % 31) for k in range(120)],
        "almost": [float((k % 52) ** 2 % 31) for k in range(64)], "noisy": [float(k * 7919 % 13) for k in range(90)],
        "jump": [0.0] * 20 + [100.0 + 6 * (k % 2) for k in range(17)],
        "gaps": [float(k % 9 == 0) * k + (k == 0) for k in range(70)]}
    rows = []
    for name, quantities in series.items():
        for k, q in enumerate(quantities):
            if q or k == 0:  # weeks of 0 have no line
                rows.append(("o", last - dt.timedelta(weeks=len(quantities) - 1 - k) + dt.timedelta(k % 7), name, "W", None, q, None, None))
    rows += [("o", last + dt.timedelta(12), "steady", "W", None, 99.0, None, None), ("o", last, None, "W", None, 1.0, None, None)]
    got = {r.sku_id: r for r in choose_forecast_method(spark.createDataFrame(rows, schemas.SALES)).collect()}
    expected = {name: _best_method(q) for name, q in series.items() if len(q) >= 14}
    assert set(got) == set(expected)
    assert {m for m, _, _ in expected.values()} == {"last", "mean", "season", "smooth"}
    for name, (method, mse, forecast) in expected.items():
        r = got[name]
        assert (r.method, r.week_start) == (method, last + dt.timedelta(7)), name
        assert (r.mse, r.predicted_quantity) == (pytest.approx(mse, abs=1e-9), pytest.approx(forecast, abs=1e-9)), name


def test_each_week_builds_on_the_forecasts_before(spark, sf001):
    rows = forecasting.forecast_lead_time(spark, sf001, weeks=9).collect()
    series = {}
    for r in sorted(rows, key=lambda r: r.step):
        series.setdefault((r.sku_id, r.warehouse_id), []).append(r)
    assert series
    for steps in series.values():
        assert [r.step for r in steps] == list(range(1, 10))
        assert [(r.year, r.month, r.week) for r in steps[:5]] == [(2025, 3, 10), (2025, 3, 11), (2025, 3, 12), (2025, 3, 13), (2025, 3, 14)]
        for k, r in enumerate(steps):
            for back, lag in ((1, r.lag_1), (2, r.lag_2), (7, r.lag_7)):
                if k >= back:
                    assert lag == steps[k - back].predicted_quantity
        assert steps[1].lag_2 == steps[0].lag_1 and steps[5].lag_7 == steps[0].lag_2


def test_exports_land_in_order_of_time(spark):
    start = dt.datetime(2024, 1, 1)
    times = [None, *[start + dt.timedelta(hours=k * 37 % 60) for k in range(60)], *[start] * 30]
    lines = spark.createDataFrame([_line(at=at) for at in times], schemas.ORDER_LINES)
    parts = [[r.exported_at for r in part.collect()] for part in streams.export_slices(lines)]
    assert sum(map(len, parts)) == len(times) and None in parts[0]
    ranges = [(min(filter(None, p)), max(filter(None, p))) for p in parts if any(p)]
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    same = spark.createDataFrame([_line()] * 3, schemas.ORDER_LINES)
    assert [part.count() for part in streams.export_slices(same)] == [3]
