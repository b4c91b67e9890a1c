"""Large CSV files read by many tasks, although quoted values may hold line breaks.

Spark's own reader gives a file with line breaks inside values to one task.
Here the file is read as lines, which Spark splits by byte ranges. A line starts a
record if an even number of quotes stands before it in the file: the quotes of
each range are counted first, and the lines of a range then count on from the
sum of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import column_name_mapping
from ..session import cut_lineage

#: One record's text to its values: quotes are doubled inside quoted values, and nothing is trimmed.
RECORD_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "multiLine": "true", "mode": "FAILFAST"}
_RANGE = ["file", "start"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, start, line, value, quotes): the lines with their byte range and their order in it."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value", quotes.alias("quotes"))


def _before(value: Column) -> Column:
    """``value`` over the byte ranges of the file that lie before each one; there is one row per range."""
    return value.over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file, or of a folder of files with the same header, as text columns.

    Columns get snake-case names from the header. Values stay exactly as typed;
    empty ones are null. Records of only empty values are rows, blank lines are
    not. A missing or unreadable file fails, and so does a record with more or fewer
    values than the header.
    """
    header = spark.read.options(**RECORD_OPTIONS, header="true").csv(path).columns
    names = [clean for _, _, clean in column_name_mapping(header)]

    lines = _lines(spark, path)
    quotes_before = lines.groupBy(*_RANGE).agg(F.sum("quotes").alias("quotes")).select(
        *_RANGE, F.coalesce(_before(F.sum("quotes")), F.lit(0)).alias("before"))
    earlier = Window.partitionBy(*_RANGE).orderBy("line")
    so_far = F.col("before") + F.coalesce(F.sum("quotes").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.struct("start", "line")
    marked = cut_lineage(lines.join(F.broadcast(quotes_before), _RANGE).withColumn("first", so_far % 2 == 0).withColumn(
        "record", F.last(F.when(F.col("first"), own), ignorenulls=True).over(earlier)).withColumn(
        "header", (F.col("start") == 0) & (F.row_number().over(earlier) == 1)))

    # A record that began in an earlier range goes on with the lines before this range's first record.
    last_record = marked.groupBy(*_RANGE).agg(F.max("record").alias("record")).select(
        *_RANGE, _before(F.last("record", ignorenulls=True)).alias("open"))
    placed = marked.join(F.broadcast(last_record), _RANGE).select("file", F.coalesce("record", "open").alias("record"), own.alias("own"), "value", "header")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("own", "value"))), lambda part: part["value"])
    records = placed.groupBy("file", "record").agg(
        F.regexp_replace(F.array_join(ordered, "\n"), "\r$", "").alias("text"), F.max("header").alias("header"))

    schema = ", ".join(f"`{name}` string" for name in names)
    values = records.where(~F.col("header") & (F.col("text") != "")).select(F.from_csv("text", F.lit(schema), RECORD_OPTIONS).alias("values"))
    return values.select([F.nullif(F.col(f"values.`{name}`"), F.lit("")).alias(name) for name in names])
