"""Session helpers and the shared storage folder used for tables and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC calendar arithmetic and adaptive execution,
#: which coalesces small shuffle partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Heap of a local-mode session, which hosts driver and executors in one JVM.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", app_name: str = "skuflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir`` to
    the cluster configuration; locally a scratch folder is used when it is unset.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):
        # Local mode runs every task inside the driver JVM, so it gets the memory.
        builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job tables.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    Only a local session without one gets a fresh scratch folder; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    local = tempfile.mkdtemp(prefix="skuflow-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-scoped location under the shared folder, for tables a job creates."""
    return f"{shared_dir(spark)}/skuflow/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def cut_lineage(df, **options):
    """Write ``df`` as a Parquet table in the shared folder and return a DataFrame reading it.

    Used for small intermediate tables that several branches of a plan read, so
    the input they come from is scanned once; a lost executor re-reads the
    table instead of recomputing the lineage. One write job (a reliable RDD
    checkpoint would compute its input twice). ``options`` go to the writer.
    """
    spark = df.sparkSession
    path = run_path(spark, "stage")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
