"""Each job with SQL beside it returns the same rows as that SQL run in DuckDB over the same tables.

Run on sf0.01 and on the odd tables (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from skuflow.plans import cleaning, features, loading, profile, segmentation, stock, streams
from skuflow.testing import compare, duckdb_rows

JOBS = {
    cleaning: ["clean_sales", "clean_inventory", "drop_empty_rows", "drop_unnamed_columns", "parse_money_columns",
               "rescale_quantity", "stock_value", "parse_order_date", "export_inventory_csv", "export_sales_csv", "append_sales_table",
               "quarantine_sales"],
    segmentation: ["revenue_by_sku", "revenue_order", "revenue_with_inventory", "cumulative_revenue_share", "abc_classification",
                   "weekly_sku_sales", "sales_variability", "xyz_classification", "abc_xyz", "abc_xyz_matrix",
                   "segment_stock_value"],
    profile: ["calendar_features", "period_features", "week_start", "monthly_trend", "monthly_seasonality",
              "weekday_profile", "year_over_year", "customer_type_totals", "warehouse_totals", "peak_totals",
              "date_split", "daily_split_totals", "preview", "province_demand"],
    features: ["weekly_demand", "monthly_demand", "demand_lags", "rolling_average", "cumulative_demand",
               "weekly_features", "monthly_features", "target_rows", "append_target_rows", "impute_zero_demand",
               "weekly_prediction_inputs", "monthly_prediction_inputs", "load_weekly_prediction_data",
               "period_split", "ordered_split", "contiguous_folds", "one_hot_encode", "naive_forecast_metrics"],
    stock: ["slow_moving_stock", "ordered_together"],
    loading: ["incremental_sales_load"],
    streams: ["sales_stream_ingest"],
}

CASES = [(module, name) for module, names in JOBS.items() for name in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(module, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    sql_cols, sql_rows = duckdb_rows(getattr(module, name.upper() + "_SQL"), data_dir)
    problem = compare(df.columns, rows, sql_cols, sql_rows)
    assert problem is None, problem


STREAMS = [(streams.streaming_weekly_demand, features.WEEKLY_DEMAND_SQL),
           (streams.streaming_sku_revenue, segmentation.REVENUE_BY_SKU_SQL),
           (streams.streaming_abc_xyz, segmentation.ABC_XYZ_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_stream_matches_batch_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    sql_cols, sql_rows = duckdb_rows(sql, data_dir)
    problem = compare(df.columns, rows, sql_cols, sql_rows)
    assert problem is None, problem
