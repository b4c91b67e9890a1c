"""Structured Streaming jobs over the sales export as it arrives.

The export lands as Parquet files in a folder; ``export_stream`` reads new
files as they appear. Every job keeps its progress in a checkpoint folder, so a
stop and restart, at any point and any number of times, neither loses nor
repeats a line:

* ``start_sales_ingest`` appends cleaned lines to a Parquet table with the file
  sink, whose commit log makes each micro-batch land exactly once.
* ``start_weekly_demand`` and ``start_sku_revenue`` keep running totals in
  Spark's state store (no watermark, so a line arriving however late still
  updates its period) and write the complete result after each micro-batch.
* ``start_abc_xyz`` keeps running revenue and quantity per SKU and week and
  recomputes the classes from them after each micro-batch, since any line can
  change any share.

Results are written as versions ``<table>/batch_id=N``; replaying batch N after
a restart rewrites the same version. ``read_latest`` returns the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import segmentation as seg
from ..operators.cleaning import clean_sales
from ..operators.features import WEEKLY, period_demand, with_periods

VERSION = "batch_id"


def export_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Stream the sales export files (matching ``pattern``) that land in ``folder``.

    With ``recursive`` files in sub-folders count too (landing zones nested by date).
    """
    reader = spark.readStream.schema(schemas.ORDER_LINES).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_sales_ingest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving line, cleaned, with its batch and export time, to a Parquet table.

    A line whose date does not parse fails its micro-batch and stops the query;
    batches committed before it stay.
    """
    cleaned = clean_sales(stream, keep=("source_file", "exported_at"))
    writer = (cleaned.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` of ``table`` (a replay rewrites the same version)."""
    df.write.mode("overwrite").parquet(f"{table}/{VERSION}={batch_id}")


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The id of the newest micro-batch in a query's commit log (its files are named by batch id)."""
    try:
        commits = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*").load(f"{checkpoint}/commits")
    except Exception:
        return None
    ids = commits.select(F.regexp_extract("path", r"/([0-9]+)$", 1).cast("long").alias("id"))
    return ids.agg(F.max("id")).collect()[0][0]


def read_latest(spark: SparkSession, table: str, checkpoint: str | None = None) -> DataFrame:
    """The newest version of a table written by ``write_version``.

    With the query's ``checkpoint``, only versions of committed batches count,
    so a version a stopped batch left half-written is never read.
    """
    versions = spark.read.option("basePath", table).parquet(table)
    if checkpoint is not None:
        committed = last_committed_batch(spark, checkpoint)
        versions = versions.where(F.col(VERSION) <= (committed if committed is not None else -1))
    newest = versions.agg(F.max(VERSION)).collect()[0][0]
    return spark.read.parquet(f"{table}/{VERSION}={newest}")


def _complete(aggregate: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_version(df, table, batch_id)))
    return _run(writer, available_now)


def start_weekly_demand(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep quantity per (sku_id, warehouse_id, year, month, week) current as lines arrive."""
    demand = period_demand(with_periods(clean_sales(stream)), WEEKLY)
    return _complete(demand, table, checkpoint, available_now)


def start_sku_revenue(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep total revenue per SKU current as lines arrive."""
    return _complete(seg.revenue_by_sku(stream), table, checkpoint, available_now)


def _version_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The newest version of ``table`` older than ``batch_id``, or None."""
    try:
        versions = spark.read.option("basePath", table).parquet(table)
    except Exception:
        return None
    older = versions.where(F.col(VERSION) < batch_id).agg(F.max(VERSION)).collect()[0][0]
    if older is None:
        return None
    return spark.read.parquet(f"{table}/{VERSION}={older}")


def start_abc_xyz(stream: DataFrame, inventory: DataFrame, table: str, state: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Recompute the ABC/XYZ classes of the stocked SKUs after each micro-batch.

    ``state`` keeps the running quantity and revenue per SKU and week, one
    version per batch: each batch adds its own totals to the previous version,
    so the state read per batch is bounded by SKUs x weeks, not by the number of
    batches or lines. A replayed batch reads the same previous version and
    rewrites its own. The classes come from the new totals and the inventory.
    """
    spark = stream.sparkSession
    totals_path = f"{state}/totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = seg.sku_week_totals(clean_sales(batch))
        previous = _version_before(spark, totals_path, batch_id)
        combined = delta if previous is None else previous.select(*delta.columns).unionByName(delta)
        merged = combined.groupBy("sku_id", "week_start").agg(
            F.sum("weekly_sales_per_id").alias("weekly_sales_per_id"),
            F.sum("revenue_cents").cast(seg.CENT_SUMS).alias("revenue_cents"))
        write_version(merged, totals_path, batch_id)
        totals = spark.read.parquet(f"{totals_path}/{VERSION}={batch_id}")
        revenue = totals.groupBy("sku_id").agg(F.sum("revenue_cents").cast(seg.CENT_SUMS).alias("revenue_cents"))
        weekly = totals.select("sku_id", "week_start", "weekly_sales_per_id")
        write_version(seg.abc_xyz_from_totals(revenue, weekly, inventory), table, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _run(writer, available_now)
