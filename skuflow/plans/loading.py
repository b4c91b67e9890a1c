"""Batch-at-a-time loading of the sales export into a sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_path
from ..sources import tables
from ..sources.batches import load_batches, read_batch_table
from .common import SALES_CTE, with_ctes


def incremental_sales_load(spark: SparkSession, data_dir: str, table: str | None = None,
                           ledger: str | None = None) -> DataFrame:
    """Load every export batch not loaded yet, exactly once per batch, and return the table.

    ``table`` and ``ledger`` default to a fresh pair under the session's shared
    folder; pass the same pair again to resume after a stop.
    """
    base = run_path(spark, "incremental_sales") if table is None or ledger is None else None
    table = table or f"{base}/sales"
    ledger = ledger or f"{base}/loaded_batches"
    load_batches(tables.order_lines(spark, data_dir), table, ledger)
    return read_batch_table(spark, table, ledger)


#: The sales table after every batch is loaded: each export line with its batch.
INCREMENTAL_SALES_LOAD_SQL = with_ctes(
    SALES_CTE.replace("SELECT order_number,", "SELECT source_file, order_number,"), body="SELECT * FROM sales")
