"""File sinks: tables and exports that later runs replace.

A job writes its output once and returns what it wrote by reading it back with
the declared schema.  Reading back cuts the lineage (nothing upstream is
recomputed by the caller) and proves the write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def clustered(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Rows range-partitioned on the output partition columns then ``order_by``,
    sorted within each task.

    Before a partitioned write this gives each task one contiguous slice of one
    or two output folders, so the file count stays near the task count (a
    hash-shuffled input writes up to one file per folder in every task), and a
    folder with a third of all rows is still written by many tasks, each with
    its own time span.  The range bounds come from a sample of the input.
    """
    keys = [*partition_by, *order_by]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> str:
    """Overwrite the Parquet table at ``path``, optionally partitioned; with
    ``order_by``, the rows are first clustered (see ``clustered``)."""
    if order_by:
        df = clustered(df, partition_by, order_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    header: bool = True,
    order_by: Sequence[str] = (),
) -> str:
    """Overwrite CSV files at ``path``; one folder per value of ``partition_by``.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` (UTC), the way the exports
    have always carried them.  With ``order_by``, each file holds one span of
    rows in that order (see ``clustered``).
    """
    if order_by:
        df = clustered(df, partition_by, order_by)
    w = (
        df.write.mode("overwrite")
        .option("header", header)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def write_csv_by_month(df: DataFrame, path: str, platform: Sequence[str], ts: str = "ts") -> str:
    """Overwrite CSV files at ``path``: for every platform one file a month, ordered by time.

    Rows are dealt by platform and month, a fixed rule, so the same rows give the same files
    in every run.  What one platform reports in a month doesn't grow with the fleet."""
    keys = [*platform, "month"]
    rows = df.withColumn("month", F.date_format(ts, "yyyy-MM"))
    order = [*keys, ts, *[c for c in df.columns if c not in (*platform, ts)]]
    return write_csv(rows.repartition(*keys).sortWithinPartitions(*order), path, partition_by=keys)


def read_parquet(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a written table back with its declared schema (partition columns included)."""
    return spark.read.schema(ddl).parquet(path)


def read_csv(spark: SparkSession, path: str, ddl: str, header: bool = True) -> DataFrame:
    return (
        spark.read.schema(ddl)
        .option("header", header)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
