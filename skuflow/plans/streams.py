"""Streaming jobs run over the sales export in the order of its export times.

The export lands slice by slice: the oldest lines first, and the next ones only after
the stream has worked through all that landed before. So later exports never
overtake earlier ones, however the export's own files are cut or dated. The
stream stops after each slice and goes on from its checkpoint; after the last one
it starts once more and must find nothing new. Each job returns its result table, which
it keeps in ``base``, a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..session import run_path
from ..sources import tables
from ..streaming import jobs
from .common import inventory

#: Slices of about as many lines each that the export is cut into.
SLICES = 3


def export_slices(lines: DataFrame, slices: int = SLICES) -> list[DataFrame]:
    """``lines`` cut by export time, oldest first. Lines without an export time come first of all."""
    time = F.col("exported_at")
    shares = [k / slices for k in range(1, slices)]
    cuts = lines.agg(F.percentile_approx(F.unix_micros(time), shares)).first()[0] if shares else None
    bounds = [F.timestamp_micros(F.lit(cut)) for cut in sorted(set(cuts or []))]
    if not bounds:
        return [lines]
    between = [lines.where((time > low) & (time <= high)) for low, high in zip(bounds, bounds[1:])]
    return [lines.where(time.isNull() | (time <= bounds[0])), *between, lines.where(time > bounds[-1])]


def replay(spark: SparkSession, data_dir: str, landing: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Land the sales export in ``landing`` by export time, and run the stream that ``start`` starts after each slice."""
    def run() -> None:
        query = start(jobs.export_stream(spark, landing, recursive=True))
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    for number, part in enumerate(export_slices(tables.order_lines(spark, data_dir))):
        part.write.parquet(f"{landing}/{number}")
        run()
    run()


def sales_stream_ingest(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The sales table the stream ingest writes: every line with its batch and export time."""
    base = base or run_path(spark, "sales_stream")
    replay(spark, data_dir, f"{base}/landing", lambda lines: jobs.start_sales_ingest(lines, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema(schemas.STREAM_SALES).parquet(f"{base}/table")


def streaming_weekly_demand(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Weekly demand per series as kept current by the stream."""
    base = base or run_path(spark, "weekly_demand_stream")
    replay(spark, data_dir, f"{base}/landing", lambda lines: jobs.start_weekly_demand(lines, f"{base}/table", f"{base}/checkpoint"))
    return jobs.read_latest(spark, f"{base}/table", f"{base}/checkpoint").select(
        "sku_id", "warehouse_id", "year", "month", "week", "order_quantity")


def streaming_sku_revenue(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Revenue per SKU as kept current by the stream."""
    base = base or run_path(spark, "sku_revenue_stream")
    replay(spark, data_dir, f"{base}/landing", lambda lines: jobs.start_sku_revenue(lines, f"{base}/table", f"{base}/checkpoint"))
    return jobs.read_latest(spark, f"{base}/table", f"{base}/checkpoint").select("sku_id", "revenue_per_id")


def streaming_abc_xyz(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The ABC/XYZ classes as recomputed by the stream after its last batch."""
    base, stock = base or run_path(spark, "abc_xyz_stream"), inventory(spark, data_dir)
    replay(spark, data_dir, f"{base}/landing", lambda lines: jobs.start_abc_xyz(
        lines, stock, f"{base}/table", f"{base}/state", f"{base}/checkpoint"))
    return jobs.read_latest(spark, f"{base}/table", f"{base}/checkpoint").select(
        "sku_id", "abc_category", "xyz_category")


#: The streamed sales table: every export line with its batch and export time.
SALES_STREAM_INGEST_SQL = """SELECT source_file, exported_at, order_number,
       CAST(strptime(order_date, '%d-%b-%y') AS DATE) AS order_date, sku_id, warehouse_id, customer_type,
       order_quantity, unit_sale_price, revenue
FROM order_lines"""
