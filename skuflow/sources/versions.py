"""Tables that are replaced as a whole, one alone or several together.

A store is a folder. Every version of a table has a folder of its own in it, and
the store's ``commits`` say which version of each table is current. A load writes
all its versions first and then one commit file that names them all, so its
tables switch together. Whatever stops a load earlier leaves every table as it was,
and rows are written once. Older versions stay for jobs that still read them.

One load at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "number long, table_name string, version string"


class TableLoad:
    """New versions of tables in the store ``root``: write each to its ``new_folder``, then ``commit``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions: dict[str, str] = {}

    def new_folder(self, name: str) -> str:
        """The folder that the new version of table ``name`` goes to."""
        self.versions[name] = uuid.uuid4().hex
        return f"{self.root}/{name}/{self.versions[name]}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """This load's version of the table, or the current one."""
        folder = f"{self.root}/{name}/{self.versions[name]}" if name in self.versions else current_folder(self.spark, self.root, name)
        return self.spark.read.schema(schema).parquet(folder)

    def commit(self) -> None:
        """Make the written versions current, all at once."""
        number = (_commits(self.spark, self.root).agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, name, version) for name, version in self.versions.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def _commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def current_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder of a table's current version."""
    last = _commits(spark, root).where(F.col("table_name") == name).agg(F.max_by("version", "number")).first()[0]
    if last is None:
        raise ValueError(f"{root} has no table {name!r}")
    return f"{root.rstrip('/')}/{name}/{last}"


def stored_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The rows of a table's current version."""
    return spark.read.schema(schema).parquet(current_folder(spark, root, name))
