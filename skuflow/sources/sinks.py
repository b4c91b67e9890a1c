"""Writers: validated all-or-nothing appends to Parquet tables, replaced tables, and CSV exports.

Appends go to a table folder in which every load is its own ``load_id=...``
folder. A one-row record in the folder ``<table>_commits`` makes the load part of
the table, and readers take only the loads recorded there. The record is written
after every value was checked and every file is in place, so a load that fails or
stops at any point leaves the table exactly as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..functions.dates import parse_iso_date
from ..operators.cleaning import BLANK_HEADER
from .versions import TableLoad, current_folder

LOAD_COLUMN = "load_id"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name to ``schema`` and check every value fits its type.

    A missing column or an extra column that is not a blank-header column fails
    at once; a value that does not fit its type fails the job that writes it.
    """
    wanted = [f.name for f in schema.fields]
    missing = [c for c in wanted if c not in df.columns]
    extra = [c for c in df.columns if c not in wanted and not BLANK_HEADER.match(c)]
    if missing or extra:
        raise ValueError(f"rows do not match the table schema: missing {missing}, unexpected {extra}")
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        if src == f.dataType:
            cols.append(F.col(f.name))
            continue
        as_date = isinstance(src, StringType) and isinstance(f.dataType, DateType)
        cast = parse_iso_date(f.name) if as_date else F.col(f.name).try_cast(f.dataType)
        failure = F.raise_error(F.concat(F.lit(f"value does not fit {f.name} {f.dataType.simpleString()}: "),
                                         F.col(f.name).cast("string")))
        cols.append(F.when(F.col(f.name).isNotNull() & cast.isNull(), failure).otherwise(cast).alias(f.name))
    return df.select(cols)


def append_load(df: DataFrame, table: str, schema: StructType | None = None) -> str:
    """Append ``df`` to the table folder as one new load and return the load's id.

    The load commits as a whole or not at all. A rerun appends the rows again.
    """
    rows = conform_to_schema(df, schema) if schema is not None else df
    load_id = uuid.uuid4().hex
    rows.write.parquet(f"{table}/{LOAD_COLUMN}={load_id}")
    record = df.sparkSession.range(1, numPartitions=1).select(F.lit(load_id).alias(LOAD_COLUMN))
    record.write.mode("append").parquet(_commits(table))
    return load_id


def _commits(table: str) -> str:
    """The folder that records the table's committed loads."""
    return f"{table.rstrip('/')}_commits"


def read_loads(spark, table: str, schema: StructType, load_id: str | None = None) -> DataFrame:
    """The table's rows (optionally only one load's), in schema column order."""
    df = spark.read.schema(StructType([*schema.fields, StructField(LOAD_COLUMN, StringType())])).parquet(table)
    committed = spark.read.schema(f"{LOAD_COLUMN} string").parquet(_commits(table))
    if load_id is not None:
        df, committed = (part.where(F.col(LOAD_COLUMN) == load_id) for part in (df, committed))
    df = df.join(committed, LOAD_COLUMN, "left_semi")
    return df.select([f.name for f in schema.fields])


def append_rows(df: DataFrame, table: str, schema: StructType | None = None) -> DataFrame:
    """Append ``df`` as one load and return the rows of that load, read back from the table."""
    schema = schema or df.schema
    load_id = append_load(df, table, schema)
    return read_loads(df.sparkSession, table, schema, load_id)


def append_table(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Append ``df`` as one validated load and return the table's contents after it."""
    append_load(df, table, schema)
    return read_loads(df.sparkSession, table, schema)


def load_table(load: TableLoad, name: str, rows: DataFrame, schema: StructType) -> DataFrame:
    """Write the new version of a table within ``load``, every value checked; return it as the load reads it."""
    conform_to_schema(rows, schema).write.parquet(load.new_folder(name))
    return load.read(name, schema)


def replace_table(rows: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Replace the table kept in the folder ``table`` by ``rows`` and return it read back.

    If a value fails or the job stops, the old rows stay.
    """
    load = TableLoad(rows.sparkSession, table)
    stored = load_table(load, "rows", rows, schema)
    load.commit()
    return stored


#: CSV options that keep values exactly: no trimming, quotes where needed, empty text distinct from null.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
}

#: Rows of one CSV file. Values may hold line breaks, so that one task reads a file whole.
ROWS_PER_FILE = 500_000


#: What the reader gives for quoted empty text, to tell it from null; no export holds a NUL character.
_EMPTY = "\0empty"


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV export kept in the folder ``path`` by ``df``, one header line per file.

    Returns the folder with the new files, for readers other than ``read_csv``. If
    a value fails or the job stops, the old export stays.
    """
    load = TableLoad(df.sparkSession, path)
    folder = load.new_folder("files")
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder)
    load.commit()
    return folder


def read_csv(spark, path: str, schema: StructType | None = None, text: bool = False) -> DataFrame:
    """Read the CSV export that ``write_csv`` keeps in the folder ``path``.

    With ``text`` every column is read as a string and then converted to ``schema``; a
    value that does not fit fails the job, as does a date not written yyyy-mm-dd.
    """
    path = current_folder(spark, path, "files")
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY).option("mode", "FAILFAST").option("multiLine", "true")

    def rows(own: StructType | None) -> DataFrame:
        df = (reader if own is None else reader.schema(own)).csv(path)
        return df.select([F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) if kind == "string"
                          else F.col(f"`{c}`") for c, kind in df.dtypes])

    if schema is not None and text:
        return conform_to_schema(rows(StructType([StructField(f.name, StringType(), True) for f in schema.fields])), schema)
    return rows(schema)
