"""Operators on small hand-made rows: segmentation, features, splits, encoding, metrics, ordering."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skuflow import schemas
from skuflow.operators import features as feat
from skuflow.operators import segmentation as seg
from skuflow.operators import splits
from skuflow.operators.ordering import descending_rank, descending_running_total, global_row_number

# (sku, day of January 2021, quantity, revenue); total revenue is 1,000.
LINES = [
    ("sku1", 4, 10, 200), ("sku1", 11, 20, 200), ("sku1", 18, 30, 200),
    ("sku2", 4, 5, 100), ("sku2", 10, 5, 50), ("sku2", 11, 12, 50),
    ("sku3", 4, 1, 100),
    ("sku4", 4, 7, 50),
    ("sku5", 4, 10, 5), ("sku5", 11, 30, 10), ("sku5", 18, 50, 10),
    ("sku6", 4, 1, 5), ("sku6", 11, 100, 20),
]
STOCKED = ["sku1", "sku2", "sku4", "sku5", "sku6", "sku7"]


def _sales(spark, lines=LINES):
    rows = [(f"SO{i}", dt.date(2021, 1, d), sku, "W1", "Retail", float(q), None, float(r))
            for i, (sku, d, q, r) in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.SALES)


def _inventory(spark, skus=STOCKED):
    rows = [(s, "Vendor ", "W1", 10.0, 1.0, 10.0, "Kg", 5.0, 9.0, 2.0) for s in skus]
    return spark.createDataFrame(rows, schemas.INVENTORY)


def test_abc_xyz_small_case(spark):
    got = {(r.sku_id, r.abc_category, r.xyz_category) for r in seg.abc_xyz(_sales(spark), _inventory(spark)).collect()}
    assert got == {("sku1", "A", "Y[VD]"), ("sku2", "A", "X[SD]"), ("sku4", "B", "Z[UD]"),
                   ("sku5", "C", "Y[VD]"), ("sku6", "C", "Z[UD]")}


def test_abc_shares_and_unstocked_rows(spark):
    rows = seg.abc_classification(_sales(spark), _inventory(spark)).collect()
    by_sku = {r.sku_id: (r.revenue_per_id, round(r.cumulative_percentage, 6), r.abc_category) for r in rows}
    assert by_sku[None] == (100.0, 0.9, "B")
    assert by_sku["sku1"] == (600.0, 0.6, "A")
    assert by_sku["sku2"] == (200.0, 0.8, "A")
    assert by_sku["sku4"] == (50.0, 0.95, "B")
    assert by_sku["sku7"] == (0.0, 1.0, "C")
    assert len(rows) == len(STOCKED) + 1


def test_abc_fan_out(spark):
    inv = _inventory(spark, STOCKED + ["sku1"])
    rows = seg.abc_classification(_sales(spark), inv).collect()
    sku1 = [r for r in rows if r.sku_id == "sku1"]
    assert len(sku1) == 2 and all(r.cumulative_percentage == 0.75 and r.abc_category == "A" for r in sku1)
    cls = {r.sku_id: r.abc_category for r in rows}
    assert cls["sku2"] == "B" and cls["sku4"] == "C"
    distinct = {r.sku_id: r.abc_category for r in seg.abc_classification(_sales(spark), inv, distinct_skus=True).collect()}
    assert distinct["sku2"] == "A"


def test_abc_ties_share_one_value(spark):
    lines = [("a", 4, 1, 50), ("b", 4, 1, 20), ("c", 4, 1, 20), ("d", 4, 1, 10)]
    rows = seg.abc_classification(_sales(spark, lines), _inventory(spark, ["a", "b", "c", "d"])).collect()
    got = sorted((r.sku_id, r.cumulative_percentage, r.abc_category) for r in rows)
    assert got == [("a", 0.5, "A"), ("b", 0.9, "B"), ("c", 0.9, "B"), ("d", 1.0, "C")]


def test_zero_total_gives_null_share_and_c(spark):
    lines = [("a", 4, 1, 0)]
    rows = seg.abc_classification(_sales(spark, lines), _inventory(spark, ["a"])).collect()
    assert rows[0].cumulative_percentage is None and rows[0].abc_category == "C"


def test_xyz_single_week_is_z(spark):
    rows = {r.sku_id: r for r in seg.xyz_classification(_sales(spark)).collect()}
    assert rows["sku4"].sales_variability is None and rows["sku4"].xyz_category == "Z[UD]"
    assert rows["sku1"].sales_variability == pytest.approx(10.0)


def _series(spark, periods, grain):
    rows = [("s1", "W1", *p, float(10 * (i + 1))) for i, p in enumerate(periods)]
    cols = "sku_id string, warehouse_id string, " + ", ".join(f"{c} int" for c in grain.periods) + ", order_quantity double"
    return spark.createDataFrame(rows, cols)


def test_weekly_features_example(spark):
    periods = [(2021, 1, w) for w in (1, 2, 4, 5, 8, 9, 10, 12, 13)]
    out = feat.add_features(_series(spark, periods, feat.WEEKLY), feat.WEEKLY).orderBy("week").collect()
    got = [(r.order_quantity, r.lag_1, r.lag_2, r.lag_7, r.rolling_avg_3_weeks, r.cumulative_sum) for r in out]
    assert got == [(80.0, 70.0, 60.0, 10.0, 70.0, 360.0), (90.0, 80.0, 70.0, 20.0, 80.0, 450.0)]
    for r in out:
        assert r.order_quantity == pytest.approx(3 * r.rolling_avg_3_weeks - r.lag_1 - r.lag_2)


def test_monthly_features_example(spark):
    periods = [(2021, m) for m in range(1, 10)]
    out = feat.add_features(_series(spark, periods, feat.MONTHLY), feat.MONTHLY).orderBy("month").collect()
    assert len(out) == 7
    first = out[0]
    assert (first.order_quantity, first.lag_1, first.lag_2, first.rolling_avg_3_months, first.cumulative_sum) == (
        30.0, 20.0, 10.0, 20.0, 60.0)


def test_features_without_current_row(spark):
    periods = [(2021, m) for m in range(1, 10)]
    out = feat.add_features(_series(spark, periods, feat.MONTHLY), feat.MONTHLY, include_current=False)
    first = out.orderBy("month").first()
    assert (first.order_quantity, first.rolling_avg_3_months, first.cumulative_sum) == (40.0, 20.0, 60.0)


def test_impute_zero_demand_example(spark):
    rows = spark.createDataFrame(
        [("o1", "s", "W", 2025, 3, 10, 10.0), ("o2", "s", "W", 2025, 3, 10, 0.0), ("o3", "s", "W", 2025, 3, 10, 20.0),
         (None, "s", "W", 2025, 3, 10, 0.0), ("o4", None, "W", 2025, 3, 10, 0.0)],
        "order_number string, sku_id string, warehouse_id string, year int, month int, week int, order_quantity double")
    got = sorted(r.order_quantity for r in feat.impute_zero_demand(rows).collect())
    assert got == [7.5, 7.5, 10.0, 20.0]
    per_period = feat.imputed_period_demand(rows, feat.WEEKLY).collect()
    assert [r.order_quantity for r in per_period] == [45.0]


def test_period_split_rules(spark):
    rows = spark.createDataFrame([(2021, 3, 9), (2021, 10, 40), (2022, 3, 10), (2022, 2, 9)], "year int, month int, week int")
    got = {(r.year, r.week): r.split for r in feat.period_split(rows, feat.WEEKLY, 2022, 3, 10).collect()}
    assert got == {(2021, 9): "train", (2021, 40): "unused", (2022, 10): "score", (2022, 9): "train"}
    with pytest.raises(ValueError):
        feat.validate_target("week", 2022, 3, 0)
    with pytest.raises(ValueError):
        feat.validate_target("day", 2022, 3, 1)


def test_ordered_split_and_folds(spark):
    rows = spark.createDataFrame([(f"s{i % 3}", "W1", 2021, 1 + i // 3) for i in range(10)],
                                 "sku_id string, warehouse_id string, year int, month int")
    split = splits.ordered_split(rows, feat.MONTHLY)
    labels = [r.split for r in split.orderBy("position").collect()]
    assert labels == ["train"] * 7 + ["test"] * 3
    folds = [r.fold for r in splits.contiguous_folds(split).orderBy("position").collect()]
    assert folds == [0, 0, 0, 1, 1, 2, 2]
    assert splits.fold_bounds(8) == [3, 6, 8]


def test_one_hot_example(spark):
    rows = spark.createDataFrame([("a", "W1"), ("b", "W0"), ("c", "W1")], "sku_id string, warehouse_id string")
    out = splits.one_hot_encode(rows).orderBy("sku_id").collect()
    assert [(r.warehouse_id_W0, r.warehouse_id_W1) for r in out] == [(0, 1), (1, 0), (0, 1)]


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(3.0, 2.0), (5.0, 5.0), (7.0, 8.0), (9.0, 11.0)], "y double, p double")
    r = splits.regression_metrics(df, "y", "p").first()
    assert (r.test_rows, r.mse, round(r.rmse, 6), round(r.r2, 6)) == (4, 1.5, 1.224745, 0.7)
    const = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "y double, p double")
    assert splits.regression_metrics(const, "y", "p").first().r2 == 1.0
    off = spark.createDataFrame([(3.0, 2.0), (3.0, 3.0)], "y double, p double")
    assert splits.regression_metrics(off, "y", "p").first().r2 == 0.0


@pytest.fixture()
def many_ranges(spark):
    """Keep all shuffle partitions, which small data would merge into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_total_equals_plain_window(spark, many_ranges):
    rnd = random.Random(7)
    # Heavily tied values, a few negatives and a zero-heavy block.
    values = [Decimal(rnd.choice([0, 0, 0, 5, 10, 10, 25, -3, 100, 7])) + Decimal(rnd.randint(0, 3)) / 100
              for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v decimal(38,2)")
    fast = descending_running_total(df, "v", "run", "tot")
    plain = df.select("id", F.sum("v").over(Window.orderBy(F.col("v").desc())).alias("run2"),
                      F.sum("v").over(Window.partitionBy(F.lit(1))).alias("tot2"))
    joined = fast.join(plain, "id")
    assert joined.where((F.col("run") != F.col("run2")) | (F.col("tot") != F.col("tot2"))).count() == 0
    assert joined.count() == 3000


def test_global_row_number_equals_row_number(spark, many_ranges):
    rnd = random.Random(3)
    rows = {(rnd.randint(2019, 2021), rnd.randint(1, 3), f"s{rnd.randint(0, 40):02d}", f"W{rnd.randint(0, 5)}")
            for _ in range(1500)}
    df = spark.createDataFrame(list(rows), "year int, month int, sku_id string, warehouse_id string")
    fast = global_row_number(df, ["year", "month", "sku_id", "warehouse_id"])
    plain = df.withColumn("p2", F.row_number().over(Window.orderBy("year", "month", "sku_id", "warehouse_id")))
    joined = fast.join(plain, ["year", "month", "sku_id", "warehouse_id"])
    assert joined.count() == len(rows)
    assert joined.where(F.col("position") != F.col("p2")).count() == 0


def test_hot_series_is_split_across_tasks(spark):
    """One series holds a third of the lines; its zeros still become the series mean."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key) for key in settings}
    sku = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 997))
    lines = spark.range(0, 120_000, numPartitions=8).select(
        sku.alias("sku_id"), F.lit("W").alias("warehouse_id"), (F.col("id") % 2 * 4).cast("double").alias("order_quantity"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        imputed = feat.impute_zero_demand(lines)
        quantities = {r.order_quantity for r in imputed.collect() if r.sku_id == "hot"}
        assert quantities == {2.0, 4.0}
        assert "skew=true" in imputed._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_period_split_with_all_history(spark):
    rows = spark.createDataFrame([(2021, 10, 40), (2022, 3, 9), (2022, 4, 14), (2022, 3, 10)], "year int, month int, week int")
    got = {(r.year, r.week): r.split for r in feat.period_split(rows, feat.WEEKLY, 2022, 3, 10, history="all").collect()}
    assert got == {(2021, 40): "train", (2022, 9): "train", (2022, 14): "unused", (2022, 10): "score"}
    with pytest.raises(ValueError):
        feat.training_filter(feat.WEEKLY, 2022, 3, 10, history="some")


def test_series_of_only_null_quantities(spark):
    rows = spark.createDataFrame(
        [("s", "W", 2025, 3, 10, None), ("s", "W", 2025, 3, 11, None), ("t", "W", 2025, 3, 10, 0.0)],
        "sku_id string, warehouse_id string, year int, month int, week int, order_quantity double")
    got = sorted((r.sku_id, r.week, r.order_quantity) for r in feat.imputed_period_demand(rows, feat.WEEKLY).collect())
    assert got == [("s", 10, 0.0), ("s", 11, 0.0), ("t", 10, 0.0)]


def test_revenue_order_shares_ranks_of_ties(spark):
    """Ties 1, 2, 2, 4 hold across ranges of the order; a SKU without revenue counts as 0."""
    revenue = {"b": 50.0, "d": 20.0, "a": 20.0, "c": None, "e": -3.0}
    rows = [(f"SO{i}", dt.date(2021, 1, 1), sku, "W1", "Retail", 1.0, None, r) for i, (sku, r) in enumerate(revenue.items())]
    names = spark.createDataFrame([("a", "Bolt"), ("B", "other case")], "sku_id string, sku_name string")
    got = seg.revenue_order(spark.createDataFrame(rows, schemas.SALES), names).collect()
    assert [tuple(r) for r in got] == [(1, "b", None, 50.0), (2, "a", "Bolt", 20.0), (2, "d", None, 20.0), (4, "c", None, 0.0), (5, "e", None, -3.0)]


def test_global_rank_equals_a_plain_rank(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 90).alias("v"))
    plain = rows.select("v", F.rank().over(Window.orderBy(F.desc("v"))).alias("rank"))
    assert sorted(descending_rank(rows, "v").collect()) == sorted(plain.collect())