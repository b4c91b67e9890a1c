"""Exactly-once loading of export batches (one source file each) into a sales table.

The table folder holds one ``load_id=...`` folder per run; a ledger records,
for every loaded batch, the load that holds it. The ledger is the commit log:
readers take only the loads it lists. A run:

1. summarises the export per batch in one aggregation: its export times, its
   number of lines and whether any of its order dates fails to parse;
2. drops batches the ledger already lists (an anti-join);
3. deals the pending batches that come before the first failing one out to
   loads of bounded size, in order of earliest export time;
4. per load, writes its lines into a new load folder and then appends its
   batches to the ledger as one file, which commits the load;
5. raises if a failing batch stopped the run.

A stop loses the load being written at most: readers ignore its folder, as no
ledger row points to it, and the next run loads those batches again. So any
number of stops and restarts gives the table of one uninterrupted run, and each
load is visible whole or not at all. All steps are Spark jobs over the export;
only the loads' bounds and the failing batch's name reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from .. import schemas
from ..functions.dates import order_date_is_valid
from ..operators.cleaning import clean_sales
from ..session import cut_lineage

LEDGER_SCHEMA = "source_file string, first_exported_at timestamp, load_id string"
LOAD = "load_id"
#: Lines that a load holds, about; a stop loses the work on one load at most.
LINES_PER_LOAD = 1_000_000_000
#: Sorts before every export time.
FIRST_TIME = -(1 << 62)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The batches loaded so far, with their earliest export time and load; empty before the first load."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def batch_summary(order_lines: DataFrame) -> DataFrame:
    """Per batch: its first and last export time, its lines, and whether every order date in it parses."""
    return order_lines.groupBy("source_file").agg(
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(order_date_is_valid("order_date"), 1).otherwise(0)).alias("_all_valid"))


class BatchLoadError(RuntimeError):
    """A batch whose rows do not clean; earlier batches stay loaded."""


def _order_time() -> Column:
    """When a batch was first exported, in microseconds; batches without a time come first."""
    return F.coalesce(F.unix_micros("first_exported_at"), F.lit(FIRST_TIME))


def _load_ends(batches: DataFrame, lines_per_load: int) -> list[int]:
    """The latest order time of each load but the last, such that loads hold about as many batches each."""
    loads = -(-(batches.agg(F.sum("lines")).first()[0] or 0) // lines_per_load)
    if loads < 2:
        return []
    shares = F.array(*[F.lit(k / loads) for k in range(1, loads)])
    return sorted(set(batches.agg(F.percentile_approx(_order_time(), shares)).first()[0]))


def load_batches(order_lines: DataFrame, table: str, ledger: str, lines_per_load: int = LINES_PER_LOAD) -> int:
    """Load every batch of the export not yet in the ledger; return how many this run loaded.

    Batches are committed in export order, in loads of about ``lines_per_load``
    lines. Raises ``BatchLoadError`` naming the first batch that fails to clean,
    after loading every pending batch before it.
    """
    spark = order_lines.sparkSession
    pending = cut_lineage(batch_summary(order_lines).join(
        read_ledger(spark, ledger).select("source_file"), "source_file", "left_anti").withColumn("_order", _order_time()))
    bad = pending.where(F.col("_all_valid") == 0).orderBy("_order", "source_file").limit(1).collect()
    loadable = pending
    if bad:
        loadable = pending.where((F.col("_order") < bad[0]["_order"]) | (
            (F.col("_order") == bad[0]["_order"]) & (F.col("source_file") < bad[0]["source_file"])))

    n_loaded, ends = 0, _load_ends(loadable, lines_per_load)
    for after, until in zip([None, *ends], [*ends, None]):
        own = loadable if after is None else loadable.where(F.col("_order") > after)
        own = own if until is None else own.where(F.col("_order") <= until)
        n, first, last = own.agg(F.count(F.lit(1)), F.min(F.unix_micros("first_exported_at")),
                                 F.max(F.unix_micros("last_exported_at"))).first()
        if not n:
            continue
        # The bounds reach the scan, so that a load reads little more than its own part of the export.
        lines = order_lines.where(F.col("exported_at").isNull() | F.col("exported_at").between(
            F.timestamp_micros(F.lit(first).cast("long")), F.timestamp_micros(F.lit(last).cast("long"))))
        load_id = uuid.uuid4().hex
        rows = clean_sales(lines.join(own.select("source_file"), "source_file", "left_semi"), keep=("source_file",))
        rows.write.mode("error").parquet(f"{table}/{LOAD}={load_id}")
        own.select("source_file", "first_exported_at", F.lit(load_id).alias(LOAD)).coalesce(1).write.mode("append").parquet(ledger)
        n_loaded += n
    if bad:
        raise BatchLoadError(f"batch {bad[0]['source_file']} has an order date that does not parse; "
                             f"{n_loaded} earlier batches were loaded")
    return n_loaded


def read_batch_table(spark: SparkSession, table: str, ledger: str) -> DataFrame:
    """The committed sales rows with their batch, in ``BATCH_SALES`` column order."""
    columns = [f.name for f in schemas.BATCH_SALES.fields]
    committed = read_ledger(spark, ledger).select(LOAD).distinct()
    with_load = StructType(list(schemas.BATCH_SALES.fields) + [StructField(LOAD, StringType(), True)])
    try:
        loads = spark.read.schema(with_load).option("basePath", table).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schemas.BATCH_SALES)
    return loads.join(committed, LOAD, "left_semi").select(*columns)
