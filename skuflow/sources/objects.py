"""Scans of export objects in place, on any Hadoop-compatible store (``s3a://``, ``abfss://``, ``file:``).

Instead of copying objects to a local disk, Spark lists and reads them where
they are: every executor reads its own splits, the listing covers every page,
and objects that share a base name in different folders stay distinct because
each row keeps its full path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Sales columns as they appear in an exported CSV object, all read as text.
SALES_TEXT = StructType([StructField(c, StringType(), True) for c in (
    "order_number", "order_date", "sku_id", "warehouse_id", "customer_type",
    "order_quantity", "unit_sale_price", "revenue")])


def _prefix_path(prefix: str) -> str:
    """The path part of a prefix URI, without scheme, authority or trailing slash."""
    path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "", prefix)
    path = re.sub(r"^[a-zA-Z]+:", "", path)
    return path.rstrip("/")


def relative_path(path_col: str, prefix: str) -> F.Column:
    """The part of a file path after ``prefix`` (matching the prefix's path in any URI form)."""
    return F.regexp_extract(F.col(path_col), re.escape(_prefix_path(prefix)) + "/(.*)$", 1)


def object_store_scan(spark: SparkSession, prefix: str, name: str | None = None,
                      schema: StructType = SALES_TEXT) -> DataFrame:
    """Rows of every CSV object below ``prefix`` (or of the one object ``name``), with its relative path.

    Header lines are not rows; empty objects and objects whose name starts with
    ``_`` or ``.`` give no rows. Values stay text exactly as written.
    """
    target = f"{prefix.rstrip('/')}/{name}" if name else prefix
    reader = (spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("multiLine", "true").option("escape", '"'))
    if not name:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.csv(target)
    return df.select(relative_path("_metadata.file_path", prefix).alias("source_file"), *schema.names)


def object_manifest(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per non-empty object below ``prefix``: relative path, size in bytes, modification time.

    Only metadata is read (the content column is pruned). A prefix with no
    objects gives no rows; hidden objects (``_`` or ``.``) are not listed.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    try:
        files = (spark.read.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
                 .load(prefix))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "path string, size_bytes long, modified_at timestamp")
        raise
    return (files.where(F.col("length") > 0)
            .select(relative_path("path", prefix).alias("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))
