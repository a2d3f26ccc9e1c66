"""Session helpers: where materialised tables go, and how tables are read."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables this library materialises.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    one set with ``SparkContext.setCheckpointDir``), which every executor can
    read. Only when neither is set, as in a local test session, a fresh local
    folder is created and registered as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="pairloom-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the work folder for one materialised table."""
    return f"{work_dir(spark)}/pairloom/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, tables_dir: str, *names: str) -> tuple:
    """What tells whether the tables have changed: the size, number and time of each one's files.

    Two calls to the file system for each table, whatever its size. A store
    without folder times shows a change only by the size or number of files.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    found = []
    for name in names:
        path = path_of(f"{tables_dir.rstrip('/')}/{name}.parquet")
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        summary = system.getContentSummary(path)
        found.append((summary.getLength(), summary.getFileCount(), system.getFileStatus(path).getModificationTime()))
    return tuple(found)


_WRITTEN: dict[str, list[str]] = {}


def remove_tables(spark: SparkSession) -> None:
    """Delete the tables that ``materialize`` wrote in this application; DataFrames over them can no longer be read."""
    for path in _WRITTEN.pop(spark.sparkContext.applicationId, []):
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and return the table read back.

    Writing cuts the lineage, so later jobs restart from these files after a
    lost executor instead of recomputing the whole chain, and readers get
    column pruning and partition pruning on the written table.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast joins only after checking it has at most ``max_rows`` rows.

    Registry tables (one row per evaluation run, say) are small by nature but
    not bounded by any guarantee; above the limit the planner picks the join.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than that.

    A small table stored as one or two Parquet row groups would otherwise be
    processed by one or two tasks. Large inputs already have more splits than
    cores and are left as they are, so they are never shuffled for this.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Most rows and bytes in an Arrow batch sent to Python while conversations are
# decoded: with cells of up to hundreds of thousands of characters, a batch of
# the default size makes hundreds of megabytes in a Python worker.
DECODE_BATCH_ROWS = 2000
DECODE_BATCH_BYTES = 4 << 20


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a SQL conf for the actions run inside the block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def decode_batches(spark: SparkSession):
    """Context for actions that run the JSON decoder, and for starting streams that do: smaller Arrow batches."""
    arrow = "spark.sql.execution.arrow"
    rows = min(int(spark.conf.get(f"{arrow}.maxRecordsPerBatch", "10000")), DECODE_BATCH_ROWS)
    with session_conf(spark, f"{arrow}.maxRecordsPerBatch", str(rows)), \
            session_conf(spark, f"{arrow}.maxBytesPerBatch", str(DECODE_BATCH_BYTES)):
        yield
