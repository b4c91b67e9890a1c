"""Column expressions: header names, money and number parsing, rescaling, dates and calendars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skuflow.functions.dates import calendar_columns, parse_order_date, period_columns, week_start
from skuflow.functions.parsing import normalize_column_name, parse_money, rescale_quantity, stock_value


@pytest.mark.parametrize("raw, clean", [
    ("Units (Nos/Kg)", "units"),
    (" Cost per SKU ", "cost_per_sku"),
    ("Average Lead Time (days)", "average_lead_time"),
    ("SKU ID", "sku_id"),
    ("sku_id", "sku_id"),
])
def test_normalize_column_name(raw, clean):
    assert normalize_column_name(raw) == clean


def test_parse_money(spark):
    df = spark.createDataFrame([(" 1,45,168.17 ",), (" -   ",), ("-12.5",), (None,), (" 20.13 ",)], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert got == [145168.17, None, 12.5, None, 20.13]


def test_parse_money_two_dots_fails(spark):
    df = spark.createDataFrame([("1.2.3",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_money("t")).collect()


def test_rescale_and_stock_value(spark):
    # Raw quantity, cost, rescaled quantity, stock value.
    cases = [(7210.0, 20.13, 721.0, 14514.0), (89.0, 1247.08, 89.0, 110990.0), (100.0, 21.0, 10.0, 210.0),
             (3.46, 401.16, 3.0, 1203.0), (265.0, 208.34, 26.0, 5417.0), (415.0, 21.0, 42.0, 882.0),
             (495.0, 14.13, 50.0, 706.0), (0.0, 68833.33, 0.0, 0.0), (99.0, 1.0, 99.0, 99.0),
             (None, 5.0, None, 0.0), (10.0, None, 10.0, 0.0)]
    df = spark.createDataFrame([c[:2] for c in cases], "q double, cost double")
    out = df.select(rescale_quantity("q").alias("q2"), "cost").select("q2", stock_value("q2", "cost")).collect()
    assert [(r[0], r[1]) for r in out] == [(c[2], c[3]) for c in cases]


def test_parse_order_date(spark):
    texts = ["1-Jan-21", "05-JAN-21", "05-Jan-68", "05-Jan-69", "29-feb-24", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_order_date("t")).collect()]
    assert got == [dt.date(2021, 1, 1), dt.date(2021, 1, 5), dt.date(2068, 1, 5), dt.date(1969, 1, 5),
                   dt.date(2024, 2, 29), None]


@pytest.mark.parametrize("bad", ["31-Feb-21", "5-Janu-21", "05-Jan-2021", "2021-01-05", ""])
def test_bad_order_date_fails(spark, bad):
    df = spark.createDataFrame([("1-Jan-21",), (bad,)], "t string")
    with pytest.raises(Exception):
        df.select(parse_order_date("t")).collect()


def test_calendar_examples(spark):
    dates = [dt.date(2021, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3), dt.date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in dates], "order_date date")
    rows = df.select(*period_columns(), week_start("order_date").alias("ws"), *calendar_columns()).collect()
    got = [(r["year"], r["month"], r["week"], r["day_of_week"], r["ws"], r["date_and_month"]) for r in rows]
    assert got == [
        (2021, 1, 53, 4, dt.date(2020, 12, 28), "01 Jan"),
        (2022, 1, 52, 6, dt.date(2021, 12, 27), "01 Jan"),
        (2022, 1, 1, 0, dt.date(2022, 1, 3), "01 Jan"),
        (2024, 12, 1, 0, dt.date(2024, 12, 30), "12 Dec"),
    ]


def test_rescale_and_value_match_python_rounding(spark):
    import random

    rnd = random.Random(11)
    # Quantities with halves, cents and values around the threshold; costs in cents.
    qs = [rnd.choice([rnd.randint(0, 5000), rnd.randint(0, 5000) + 0.5, round(rnd.uniform(0, 300), 2),
                      99.5, 100.0, 105.0, 995.0, 1005.0]) for _ in range(400)]
    qs = [float(q) for q in qs]
    costs = [round(rnd.uniform(0, 2000), 2) for _ in qs]
    df = spark.createDataFrame(list(zip(qs, costs)), "q double, cost double")
    out = df.select(rescale_quantity("q").alias("q2"), "cost").select("q2", stock_value("q2", "cost")).collect()
    for (q, cost), row in zip(zip(qs, costs), out):
        expected_q = float(round(q / 10 if q >= 100 else q))
        assert row[0] == expected_q
        assert row[1] == float(round(expected_q * cost))


def test_colliding_headers_fail():
    from skuflow.operators.cleaning import column_name_mapping
    with pytest.raises(ValueError):
        column_name_mapping(["Unit Price", " unit price (Rs) "])
    assert column_name_mapping(["A B", "C"]) == [(1, "A B", "a_b"), (2, "C", "c")]
