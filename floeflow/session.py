"""Session settings and the shared folder for written tables.

Every job runs in UTC: raw times carry no zone and are read as UTC.  Written
tables and lineage checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``; a job never picks a machine-local folder on its own.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on.  Adaptive execution re-plans joins at run time from
# measured shuffle sizes (a join side is broadcast only when its measured size is
# under the threshold, otherwise it stays a sort-merge join) and splits skewed
# shuffle partitions.  Python workers get rows by size as well as by number: one row may
# hold the words of a whole slice of texts, and thousands of those would fill a worker.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16000000",
}

OUTPUT_DIR_KEY = "floeflow.output.dir"

#: Removes a query's shuffle files when it ends, not when the driver collects its garbage.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables that ``reuse`` has written.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (idempotent)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` when set; else the folder already registered with
    ``SparkContext.setCheckpointDir``; else, on a local master only, a folder under
    the SQL warehouse, registered so that ``DataFrame.checkpoint`` works.  On a
    cluster each worker would write to its own disk there, so a folder must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and exports.

    ``floeflow.output.dir`` wins when set; otherwise a ``tables`` folder beside
    the session's checkpoints.
    """
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/floeflow-tables"


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Fixed output folder of a job: re-runs overwrite the same place."""
    return (out_dir.rstrip("/") if out_dir else output_root(spark)) + "/" + name


def run_scoped_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate table (never shared between runs)."""
    return f"{checkpoint_root(spark)}/floeflow-runs/{name}-{uuid.uuid4().hex}"


def reuse(df, name: str = "intermediate"):
    """Compute ``df`` once and cut its lineage: written as a Parquet table in a
    fresh run folder under the shared checkpoint folder and read back.

    For intermediates that several branches of a job read (parsed replies,
    decoded messages), so that none of them recomputes them, and a lost
    executor costs a re-read, not a re-parse.  The folder goes with ``release``, or when
    the session's process ends; the shuffle files behind it go at once.  One columnar
    pass, unlike an RDD checkpoint, which computes its input twice unless cached.
    """
    spark = df.sparkSession
    path = run_scoped_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    hadoop_path, fs = _hadoop(spark, path)
    fs.deleteOnExit(hadoop_path)
    kept = spark.read.schema(df.schema).parquet(path)
    _written[kept] = path
    return kept


def release(*tables: DataFrame) -> None:
    """Remove tables that ``reuse`` returned, once nothing reads them any more."""
    for df in tables:
        remove_own(df.sparkSession, _written.pop(df))


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system as Hadoop objects."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


class PathState(NamedTuple):
    is_file: bool
    version: str  # changes when a file is replaced


def path_state(spark: SparkSession, path: str) -> PathState | None:
    """What stands at ``path`` (None: nothing), without listing its files."""
    hadoop_path, fs = _hadoop(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return PathState(status.isFile(), f"{status.getModificationTime()}-{status.getLen()}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has just written."""
    hadoop_path, fs = _hadoop(spark, path)
    fs.delete(hadoop_path, True)
