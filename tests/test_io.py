"""Loads, exports and scans: all-or-nothing appends, batch loads with restarts, CSV and object scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skuflow import schemas
from skuflow.operators.cleaning import clean_sales
from skuflow.sources import batches, sinks
from skuflow.sources.batches import BatchLoadError, load_batches, read_batch_table
from skuflow.sources.csv_files import read_csv_records
from skuflow.sources.objects import object_manifest, object_store_scan
from skuflow.sources.sinks import append_table, read_csv, read_loads, replace_table, write_csv
from skuflow.sources.versions import TableLoad, stored_table


def _export(spark, batches):
    """Raw export rows: (source_file, exported_at day, order_date text, sku, quantity) per line."""
    rows = []
    for i, (src, day, date_text, sku, q) in enumerate(batches):
        rows.append((f"SO{i:012d}", date_text, sku, "W1", "Retail", q, 2.0, None if q is None else q * 2.0,
                     None, None, src, dt.datetime(2021, 1, day, 3, 0, 0)))
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


GOOD = [("b/1.csv", 2, "1-Jan-21", "0001AA", 1.0), ("b/1.csv", 2, "1-Jan-21", "0001AA", 1.0),
        ("b/2.csv", 3, "2-JAN-21", "0002AB", None), ("b/3.csv", 4, "03-jan-21", "0001AA", 5.0)]


def test_append_is_all_or_nothing(spark, scratch):
    table = f"{scratch}/sales"
    first = clean_sales(_export(spark, GOOD))
    assert append_table(first, table, schemas.SALES).count() == 4
    bad = first.withColumn("order_date", F.lit("not a date"))
    with pytest.raises(Exception):
        append_table(bad, table, schemas.SALES).count()
    assert spark.read.parquet(table).count() == 4
    with pytest.raises(ValueError):
        append_table(first.drop("revenue"), table, schemas.SALES)
    assert append_table(first, table, schemas.SALES).count() == 8


def test_stopped_append_is_not_read(spark, scratch):
    table = f"{scratch}/sales"
    rows = clean_sales(_export(spark, GOOD))
    append_table(rows, table, schemas.SALES)
    rows.write.parquet(f"{table}/load_id=stopped")  # all files written, but not the commit record
    assert read_loads(spark, table, schemas.SALES).count() == 4
    assert append_table(rows, table, schemas.SALES).count() == 8


def test_batches_load_once_across_restarts(spark, scratch):
    table, ledger = f"{scratch}/t", f"{scratch}/ledger"
    export = _export(spark, GOOD)
    assert load_batches(export.where(F.col("source_file") == "b/1.csv"), table, ledger) == 1
    assert load_batches(export, table, ledger) == 2
    assert load_batches(export, table, ledger) == 0
    # A run that stopped after writing its rows but before committing them to the ledger.
    clean_sales(export, keep=("source_file",)).write.parquet(f"{table}/load_id=stopped-run")
    out = read_batch_table(spark, table, ledger)
    assert out.count() == 4
    assert sorted(r.source_file for r in out.collect()) == ["b/1.csv", "b/1.csv", "b/2.csv", "b/3.csv"]
    assert out.columns == [f.name for f in schemas.BATCH_SALES.fields]


def test_stop_keeps_the_loads_before_it(spark, scratch, monkeypatch):
    table, ledger = f"{scratch}/t", f"{scratch}/ledger"
    export, calls = _export(spark, GOOD), []

    def stops_at_the_second_load(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return clean_sales(*args, **kwargs)

    monkeypatch.setattr(batches, "clean_sales", stops_at_the_second_load)
    with pytest.raises(KeyboardInterrupt):
        load_batches(export, table, ledger, lines_per_load=1)
    kept = {r.source_file for r in read_batch_table(spark, table, ledger).collect()}
    first = export.orderBy("exported_at").first().source_file
    assert first in kept and len(kept) < 3
    assert load_batches(export, table, ledger, lines_per_load=1) == 3 - len(kept)
    assert sorted(r.source_file for r in read_batch_table(spark, table, ledger).collect()) == ["b/1.csv", "b/1.csv", "b/2.csv", "b/3.csv"]


def test_batches_without_export_times_load(spark, scratch):
    table, ledger = f"{scratch}/t", f"{scratch}/ledger"
    export = _export(spark, GOOD).withColumn("exported_at", F.when(F.col("source_file") != "b/2.csv", F.col("exported_at")))
    assert load_batches(export, table, ledger, lines_per_load=1) == 3
    untimed = export.withColumn("exported_at", F.lit(None).cast("timestamp"))
    assert load_batches(untimed, f"{scratch}/u", f"{scratch}/u-ledger") == 3
    assert read_batch_table(spark, table, ledger).count() == read_batch_table(spark, f"{scratch}/u", f"{scratch}/u-ledger").count() == 4


def test_bad_batch_stops_after_earlier_batches(spark, scratch):
    table, ledger = f"{scratch}/t", f"{scratch}/ledger"
    export = _export(spark, GOOD + [("b/9.csv", 3, "31-Feb-21", "0003AC", 1.0), ("b/9.csv", 3, "5-Jan-21", "x", 1.0)])
    with pytest.raises(BatchLoadError):
        load_batches(export, table, ledger)
    loaded = {r.source_file for r in read_batch_table(spark, table, ledger).collect()}
    assert loaded == {"b/1.csv", "b/2.csv"}


def test_csv_round_trip_keeps_spaces_commas_and_nulls(spark, scratch):
    # Made-up inventory rows with awkward text.
    rows = [("0001AA", "Quillon Traders ", "W1", 10.0, 2.5, 25.0, "Kg", 5.0, 9.0, 3.0),
            ("0002AB", "Frayne, Bolt & \"Co\"", "W2", None, None, 0.0, "Nos", 1.0, 2.0, None),
            ("0002AB", "Frayne, Bolt & \"Co\"", "W2", None, None, 0.0, "Nos", 1.0, 2.0, None)]
    df = spark.createDataFrame(rows, schemas.INVENTORY)
    path = f"{scratch}/inv_csv"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, schemas.INVENTORY, text=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_object_scan_and_manifest(spark, scratch):
    prefix = f"{scratch}/objects"
    header = "order_number,order_date,sku_id,warehouse_id,customer_type,order_quantity,unit_sale_price,revenue\n"
    files = {"a/2021/x.csv": header + "SO1,1-Jan-21,0001AA,W1,Retail,1.0,2.0,2.0\n",
             "b/2021/x.csv": header + "SO2,2-Jan-21,0002AB,W2, Retail ,3.0,,6.0\nSO3,2-Jan-21,0002AB,W2,Online,1.0,1.0,1.0\n",
             "b/empty.csv": "", "b/_hidden.csv": header + "SO9,1-Jan-21,x,W,R,1,1,1\n"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{prefix}/{name}"), exist_ok=True)
        with open(f"{prefix}/{name}", "w") as fh:
            fh.write(text)
    rows = object_store_scan(spark, prefix).collect()
    assert sorted((r.source_file, r.order_number, r.customer_type) for r in rows) == [
        ("a/2021/x.csv", "SO1", "Retail"), ("b/2021/x.csv", "SO2", " Retail "), ("b/2021/x.csv", "SO3", "Online")]
    one = object_store_scan(spark, prefix, "a/2021/x.csv").collect()
    assert [r.source_file for r in one] == ["a/2021/x.csv"]
    listing = {r.path: r.size_bytes for r in object_manifest(spark, prefix).collect()}
    assert listing == {k: len(v) for k, v in files.items() if v and not k.split("/")[-1].startswith("_")}
    os.makedirs(f"{scratch}/nothing", exist_ok=True)
    assert object_manifest(spark, f"{scratch}/nothing").count() == 0


def test_export_csv_reader_and_table_creation(spark, scratch):
    from skuflow.operators.cleaning import clean_inventory
    from skuflow.sources.tables import DECLARED_TABLES, create_tables, declared_table, read_export_csv
    path = f"{scratch}/inventory.csv"
    # A made-up raw stock export: padded money, Indian digit grouping, a quoted comma, CRLF and blank rows.
    with open(path, "w", newline="") as fh:
        fh.write('SKU ID,Vendor Name,Warehouse ID,Current Inventory Quantity, Cost per SKU , Total Value ,'
                 'Units (Nos/Kg),Average Lead Time (days),Maximum Lead Time (days), Unit Price \r\n')
        fh.write('0001AA,"Frayne, Bolt & Co",W1,3300, 12.50 ," 9,99,999.99 ",Kg,7,9, 31.40 \r\n')
        fh.write('0002AB,Quillon Traders ,W2,100," 2,010.50 ", -   ,Kg,3,5," 2,345.00 "\r\n')
        fh.write(',,,,,,,,,\r\n')
    clean = clean_inventory(read_export_csv(spark, path)).collect()
    assert [(r.sku_id, r.vendor_name, r.current_inventory_quantity, r.cost_per_sku, r.total_value, r.unit_price)
            for r in clean] == [("0001AA", "Frayne, Bolt & Co", 330.0, 12.5, 4125.0, 31.4),
                                ("0002AB", "Quillon Traders ", 10.0, 2010.5, 20105.0, 2345.0)]
    create_tables(spark, f"{scratch}/db")
    for name, schema in DECLARED_TABLES.items():
        table = declared_table(spark, f"{scratch}/db", name)
        assert table.schema == schema and table.count() == 0


def test_a_bad_date_keeps_the_old_table(spark, scratch):
    export, bad = _export(spark, GOOD), _export(spark, GOOD + [("b/9.csv", 3, "31-Feb-21", "0003AC", 1.0)])
    target = f"{scratch}/sales"
    assert replace_table(clean_sales(export), target, schemas.SALES).count() == 4
    with pytest.raises(Exception):
        replace_table(clean_sales(bad), target, schemas.SALES)
    assert stored_table(spark, target, "rows", schemas.SALES).count() == 4
    assert replace_table(clean_sales(export.limit(1)), target, schemas.SALES).count() == 1
    assert stored_table(spark, target, "rows", schemas.SALES).count() == 1


@pytest.mark.parametrize("stops_at", ["a", "b", "commit", None])
def test_tables_of_a_load_switch_together(spark, scratch, stops_at):
    """A load that stops while it writes a table, or before its commit, changes no table."""
    def load(value):
        own = TableLoad(spark, scratch)
        for name in ("a", "b"):
            if value == 2 and stops_at == name:
                spark.range(3).write.parquet(own.new_folder(name) + "/_temporary/0")
                return
            spark.range(value).write.parquet(own.new_folder(name))
            assert own.read(name, "id long").count() == value
        if value == 1 or stops_at is None:
            own.commit()

    load(1)
    load(2)
    expected = 2 if stops_at is None else 1
    assert [stored_table(spark, scratch, name, "id long").count() for name in ("a", "b")] == [expected] * 2
    with pytest.raises(ValueError):
        stored_table(spark, scratch, "c", "id long")


def test_sales_csv_takes_only_iso_dates(spark, scratch):
    # Made-up sales rows with awkward text.
    sales = spark.createDataFrame([("SO1", dt.date(2021, 1, 5), ' a,"b"\r\n c ', "", None, 0.1, 1e-7, -3.0)] * 2, schemas.SALES)
    write_csv(sales, scratch)
    write_csv(sales, scratch)
    assert read_csv(spark, scratch, schemas.SALES, text=True).collect() == sales.collect()
    for text in ("05-Jan-21", "2021-02-30", "2021-1-5", "2021-01-05 ", "2021-01-05T00"):
        write_csv(sales.withColumn("order_date", F.lit(text)), scratch)
        with pytest.raises(Exception, match="does not fit order_date"):
            read_csv(spark, scratch, schemas.SALES, text=True).collect()


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 100, 37])
def test_csv_file_read_by_many_tasks(spark, scratch, bytes_per_task):
    """Records keep their line breaks wherever the file is cut; made-up values."""
    path, values = f"{scratch}/x.csv", [(f"{i:03d}", f'a "{i}",\r\n\n b', None if i % 3 else " 1,000 ") for i in range(30)]
    with open(path, "w", newline="") as file:
        file.write('SKU ID,Vendor Name, Unit Price \r\n,,""\r\n')
        for sku, vendor, price in values:
            doubled = vendor.replace('"', '""')
            file.write(f'{sku},"{doubled}",' + ("" if price is None else f'"{price}"') + "\r\n")
    settings = {"spark.sql.files.maxPartitionBytes": bytes_per_task, "spark.sql.files.openCostInBytes": 0}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = read_csv_records(spark, path)
        assert rows.columns == ["sku_id", "vendor_name", "unit_price"]
        assert sorted(map(tuple, rows.collect()), key=str) == sorted([(None, None, None), *values], key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_csv_file_that_is_missing_or_ragged_fails(spark, scratch):
    with pytest.raises(Exception):
        read_csv_records(spark, f"{scratch}/none.csv")
    with open(f"{scratch}/x.csv", "w") as file:
        file.write("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception):
        read_csv_records(spark, f"{scratch}/x.csv").collect()


@pytest.mark.parametrize("prefix, path", [
    ("s3a://bucket/exports", "/exports"), ("file:/tmp/x/", "/tmp/x"), ("/tmp/x", "/tmp/x"),
    ("abfss://c@acct.dfs.core.windows.net/a/b", "/a/b")])
def test_prefix_path_forms(prefix, path):
    from skuflow.sources.objects import _prefix_path
    assert _prefix_path(prefix) == path


def test_csv_exports_are_cut_into_files(spark, tmp_path, monkeypatch):
    """A task reads a file whole, so that no file may grow with the table."""
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    rows = spark.range(0, 95, numPartitions=1).select(F.concat(F.lit("line\n"), "id").alias("text"))
    path = str(tmp_path / "rows")
    folder = write_csv(rows, path)
    assert len([name for name in os.listdir(folder.removeprefix("file:")) if name.endswith(".csv")]) == 10
    assert sorted(read_csv(spark, path).collect()) == sorted(rows.collect())
