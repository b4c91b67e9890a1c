"""Model jobs on the smallest tables: forecast keys, prediction ranges and held-out error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skuflow.operators import features as feat
from skuflow.operators import models as M
from skuflow.operators import splits
from skuflow.plans import features as feature_jobs
from skuflow.plans import forecasting, refresh
from skuflow.plans.common import inventory, sales
from skuflow.sources.sinks import read_csv
from skuflow.sources.tables import DECLARED_TABLES, create_tables, declared_table


def _training_range(spark, data_dir, grain, target):
    rows = feat.forecast_rows(sales(spark, data_dir), inventory(spark, data_dir), grain, *target)
    train = feat.period_split(rows, grain, *target).where(F.col("split") == "train")
    return train.agg(F.min("order_quantity"), F.max("order_quantity")).first()


@pytest.mark.parametrize("period", ["week", "month"])
def test_forecast_covers_every_eligible_series(spark, sf001, period, scratch):
    target = (2025, 3, 10) if period == "week" else (2025, 3, None)
    preds = forecasting.forecast(spark, sf001, period, *target, output=scratch)
    if period == "week":
        inputs = feature_jobs.weekly_prediction_inputs(spark, sf001)
        keys = ["sku_id", "warehouse_id", "year", "month", "week"]
    else:
        inputs = feature_jobs.monthly_prediction_inputs(spark, sf001)
        keys = ["sku_id", "warehouse_id", "year", "month"]
    assert sorted(map(tuple, preds.select(*keys).collect())) == sorted(map(tuple, inputs.select(*keys).collect()))
    low, high = _training_range(spark, sf001, feat.grain_of(period), target)
    values = [r.predicted_quantity for r in preds.collect()]
    assert all(math.isfinite(v) and low - 1e-9 <= v <= high + 1e-9 for v in values)
    assert read_csv(spark, f"{scratch}/predictions_csv").count() == len(values)


def test_forecast_rejects_bad_targets(spark, sf001):
    with pytest.raises(ValueError):
        forecasting.forecast(spark, sf001, "day", 2025, 3, 10)
    with pytest.raises(ValueError):
        forecasting.forecast(spark, sf001, "week", 2025, 3, 0)
    with pytest.raises(ValueError):
        forecasting.forecast_weekly(spark, sf001, 2025, 1, 1)


def test_preset_forest_beats_the_mean(spark, sf001):
    scored = forecasting.fit_random_forest_weekly(spark, sf001)
    metrics = splits.regression_metrics(scored, "order_quantity", "predicted_quantity").first()
    assert metrics.r2 > 0 and math.isfinite(metrics.mse)


@pytest.fixture()
def small_forest(monkeypatch):
    """Forecasts of a few shallow trees, where only the rows around them matter."""
    monkeypatch.setattr(M, "FOREST_WEEKLY", M.ForestSettings(5, 4))
    monkeypatch.setattr(forecasting._predicted, "__defaults__", (M.ForestSettings(5, 4),))


def test_replay_knows_no_later_sales(spark, sf001, monkeypatch, small_forest):
    """Ten times the quantities from the replayed week on change what was sold, and nothing else."""
    def replay():
        return {(r.sku_id, r.warehouse_id): r for r in forecasting.forecast_vs_actual(spark, sf001).collect()}

    rows = replay()
    later = sales(spark, sf001).withColumn("order_quantity", F.when(F.col("order_date") >= "2024-11-11", F.col("order_quantity") * 10)
                                           .otherwise(F.col("order_quantity")))
    monkeypatch.setattr(forecasting, "sales", lambda *_: later)
    changed = replay()
    assert rows and rows.keys() == changed.keys()
    for key, row in rows.items():
        assert changed[key].last_quantity == row.last_quantity and changed[key].predicted_quantity == row.predicted_quantity
        assert changed[key].actual_quantity == pytest.approx(10 * row.actual_quantity)
    assert any(r.actual_quantity for r in rows.values())


def test_weeks_that_cross_months_and_years():
    days = {(2024, 11, 46): "2024-11-11", (2021, 1, 53): "2020-12-28", (2024, 12, 1): "2024-12-30", (2025, 3, 9): "2025-02-24"}
    assert {key: str(feat.first_day(*key)) for key in days} == days
    with pytest.raises(ValueError):
        feat.first_day(2024, 11, 2)


def test_replenishment_formulas(spark, sf001, small_forest):
    rows = forecasting.replenishment_plan(spark, sf001).collect()
    stocked = inventory(spark, sf001).dropna(subset=["sku_id", "warehouse_id"]).select("sku_id", "warehouse_id").distinct()
    assert len(rows) == stocked.count()
    inputs = feature_jobs.weekly_prediction_inputs(spark, sf001).select("sku_id", "warehouse_id").collect()
    assert {(r.sku_id, r.warehouse_id) for r in rows if r.predicted_quantity is not None} == set(map(tuple, inputs))
    for r in rows:
        if r.predicted_quantity is None or r.maximum_lead_time is None:
            assert r.reorder_point is None and r.order_proposal is None
        else:
            assert r.reorder_point == pytest.approx(r.predicted_quantity * r.maximum_lead_time / 7)
            assert r.order_proposal == pytest.approx(max(0, r.reorder_point - r.stock_on_hand))


def test_refresh_fills_all_tables_or_none(spark, sf001, scratch, monkeypatch, small_forest):
    create_tables(spark, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "week_forecast", lambda *_: spark.sql("select 'x' sku_id, 'many' predicted_quantity"))
        with pytest.raises(Exception, match="predicted_quantity"):
            refresh.refresh_tables(spark, sf001, scratch)
    assert not any(declared_table(spark, scratch, name).count() for name in DECLARED_TABLES)
    report = refresh.refresh_tables(spark, sf001, scratch).collect()
    assert [(r.table_name, r.column_name) for r in sorted(report, key=lambda r: (list(DECLARED_TABLES).index(r.table_name), r.position))] == [
        (name, column) for name, schema in DECLARED_TABLES.items() for column in schema.names]
    counts = {r.table_name: r.row_count for r in report}
    assert counts == {name: declared_table(spark, scratch, name).count() for name in DECLARED_TABLES}
    assert counts["weekly_predicted_data"] == counts["weekly_prediction_data"] > 0
    nulls = {(r.table_name, r.column_name): r.null_count for r in report}
    assert nulls["sales", "revenue"] == sales(spark, sf001).filter("revenue is null").count()
