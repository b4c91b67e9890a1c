"""Cases at the edges of the jobs, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skuflow import schemas
from skuflow.functions.dates import order_date_is_valid
from skuflow.operators.segmentation import abc_label
from skuflow.plans import cleaning, streams
from skuflow.sources.sinks import append_rows, read_csv, write_csv
from skuflow.sources.versions import stored_table


def sales_lines(spark, n, date="5-Jan-21", exported=1):
    return spark.createDataFrame(
        [(f"SO{k}", date, "0001AA", "W1", "Retail", 2.0, 1.5, 3.0, None, None, "b", dt.datetime(2021, 1, exported)) for k in range(n)],
        schemas.ORDER_LINES)


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_of_any_number_of_files(spark, scratch, parts):
    sales_lines(spark, 30).repartition(parts).write.parquet(f"{scratch}/order_lines.parquet")
    assert streams.sales_stream_ingest(spark, scratch, f"{scratch}/out").count() == 30


def test_stream_reads_a_table_that_is_one_file(spark, sf001):
    expected = spark.read.parquet(f"{sf001}/order_lines.parquet").count()
    assert streams.sales_stream_ingest(spark, sf001).count() == expected > 0


def test_stream_of_a_missing_table_fails(spark, scratch):
    with pytest.raises(Exception, match="(?i)path"):
        streams.sales_stream_ingest(spark, scratch)


def test_days_have_one_or_two_digits(spark):
    texts = {"5-Jan-21": True, "05-JAN-21": True, "005-Jan-21": False, "5-Jan-2021": False, "31-Feb-21": False}
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select("d", order_date_is_valid("d").alias("ok")).collect()
    assert {r.d: r.ok for r in rows} == texts


def test_revenue_classes_of_a_negative_total(spark):
    # Revenues 50, -50 and -100 run to 50, 0 and -100: shares of -0.5, 0 and 1.
    rows = spark.createDataFrame([(Decimal(50), Decimal(-100)), (Decimal(0), Decimal(-100)), (Decimal(-100), Decimal(-100)),
                                  (Decimal(-90), Decimal(-100))], "_running decimal(38,2), _total decimal(38,2)")
    assert [r[0][0] for r in rows.select(abc_label()).collect()] == ["A", "A", "C", "B"]


def test_appending_no_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "n int, t string")
    assert append_rows(rows.limit(0), f"{scratch}/t").count() == 0
    assert append_rows(rows, f"{scratch}/t").count() == 1
    assert append_rows(rows.limit(0), f"{scratch}/t").count() == 0


def test_csv_keeps_empty_text_and_null_apart(spark, scratch):
    rows = [("", 1), (None, 2), (" x,\"y\"\n", None)]
    df = spark.createDataFrame(rows, "t string, n int")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(str, read_csv(spark, f"{scratch}/csv", df.schema).collect())) == sorted(map(str, df.collect()))


def test_a_failed_run_keeps_the_old_table(spark, scratch):
    sales_lines(spark, 3).write.parquet(f"{scratch}/good/order_lines.parquet")
    sales_lines(spark, 3, "no date").write.parquet(f"{scratch}/bad/order_lines.parquet")
    assert cleaning.clean_sales(spark, f"{scratch}/good", f"{scratch}/sales").count() == 3
    with pytest.raises(Exception, match="unparseable"):
        cleaning.clean_sales(spark, f"{scratch}/bad", f"{scratch}/sales")
    assert stored_table(spark, f"{scratch}/sales", "rows", schemas.SALES).count() == 3


def test_copies_of_a_sales_line_merge(spark, scratch):
    lines = sales_lines(spark, 2, exported=3).union(sales_lines(spark, 1, "05-Jan-21", 2)).union(
        sales_lines(spark, 1).withColumn("revenue", F.lit(None).cast("double")))
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    rows = cleaning.deduplicate_sales(spark, scratch).collect()
    assert sorted((r.order_number, r.revenue is None, r.copies, r.first_exported_at.day) for r in rows) == [
        ("SO0", False, 2, 2), ("SO0", True, 1, 1), ("SO1", False, 1, 3)]
