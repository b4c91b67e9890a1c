"""Streaming jobs: results after restarts equal the batch jobs over the same lines."""

from __future__ import annotations

import datetime as dt

from skuflow import schemas
from skuflow.operators import features as feat
from skuflow.operators import segmentation as seg
from skuflow.operators.cleaning import clean_sales
from skuflow.streaming import jobs


def _lines(spark, start, n):
    rows = []
    for i in range(start, start + n):
        sku = "0001AA" if i % 3 else f"{i % 7:04d}AB"
        q = None if i % 11 == 0 else float(i % 5)
        date_text = f"{1 + i % 27}-{['Jan', 'FEB', 'mar'][i % 3]}-2{i % 4}"
        rows.append((f"SO{i:012d}", date_text, sku, f"W{i % 2}", "Retail", q, 1.5, None if q is None else q * 1.5,
                     None, None, f"exports/b{start}.csv", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_streams_survive_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    parts = [_lines(spark, 0, 40), _lines(spark, 40, 40), _lines(spark, 80, 30)]
    _land(parts[0], landing, "order_lines_1.parquet")
    _land(parts[1], landing, "order_lines_2.parquet")
    inventory = spark.createDataFrame([("0001AA", "V", "W1", 1.0, 1.0, 1.0, "Kg", 1.0, 1.0, 1.0),
                                       ("0002AB", "V", "W0", 1.0, 1.0, 1.0, "Kg", 1.0, 1.0, 1.0)], schemas.INVENTORY)

    def run_all():
        stream = jobs.export_stream(spark, landing, pattern="*.parquet", max_files_per_trigger=1,
                                    recursive=True)
        for q in (jobs.start_sales_ingest(stream, f"{scratch}/sales", f"{scratch}/c1"),
                  jobs.start_weekly_demand(stream, f"{scratch}/weekly", f"{scratch}/c2"),
                  jobs.start_sku_revenue(stream, f"{scratch}/revenue", f"{scratch}/c3"),
                  jobs.start_abc_xyz(stream, inventory, f"{scratch}/classes", f"{scratch}/state", f"{scratch}/c4")):
            _finish(q)

    run_all()
    run_all()
    _land(parts[2], landing, "order_lines_3.parquet")
    run_all()
    run_all()

    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sales = clean_sales(everything)
    assert spark.read.parquet(f"{scratch}/sales").count() == 110

    def same(a, b):
        return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

    weekly_cols = ["sku_id", "warehouse_id", "year", "month", "week", "order_quantity"]
    assert same(jobs.read_latest(spark, f"{scratch}/weekly", f"{scratch}/c2").select(*weekly_cols),
                feat.weekly_demand(sales))
    # A version left by a batch that never committed is not read.
    feat.weekly_demand(sales).limit(1).write.parquet(f"{scratch}/weekly/batch_id=999")
    assert jobs.read_latest(spark, f"{scratch}/weekly", f"{scratch}/c2").count() == feat.weekly_demand(sales).count()
    assert jobs.last_committed_batch(spark, f"{scratch}/c2") == 2
    assert same(jobs.read_latest(spark, f"{scratch}/revenue").select("sku_id", "revenue_per_id"),
                seg.revenue_by_sku(everything))
    assert same(jobs.read_latest(spark, f"{scratch}/classes").select("sku_id", "abc_category", "xyz_category"),
                seg.abc_xyz(sales, inventory))
