"""Clustered partitioned writes: exact round trip, a hot platform written by
several tasks, and a file count near the task count."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from floeflow.sinks.files import read_parquet, write_parquet

DDL = "platform_id string, ts timestamp, value double"


def made_up_rows():
    """Made-up rows: one platform with most of them, a few quiet ones, a NULL value."""
    start = dt.datetime(2022, 8, 1)
    rows = [("hot", start + dt.timedelta(minutes=i), float(i)) for i in range(4000)]
    for p in ("a", "b", "c"):
        rows += [(p, start + dt.timedelta(hours=i), float(i)) for i in range(20)]
    rows.append(("a", start + dt.timedelta(days=5), None))
    return rows


def test_clustered_write(spark, scratch_dir):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, DDL).repartition(8, F.rand(seed=7))
    path = os.path.join(scratch_dir, "clustered")
    # These rows fit in one partition, so adaptive execution would merge all
    # range partitions into one; without merging they stand in for a table
    # many partitions large.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_parquet(df, path, partition_by=["platform_id"], order_by=["ts"])
    finally:
        spark.conf.set(key, before)

    back = read_parquet(spark, path, DDL).select("platform_id", "ts", "value").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)

    files = {p: glob.glob(os.path.join(path, f"platform_id={p}", "*.parquet")) for p in ("hot", "a", "b", "c")}
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files["hot"]) > 1
    assert sum(len(f) for f in files.values()) <= n_tasks + len(files)

    # Each file of the hot platform holds one contiguous time span.
    spans = []
    for f in files["hot"]:
        ts = [r["ts"] for r in spark.read.parquet(f).select("ts").collect()]
        spans.append((min(ts), max(ts)))
    spans.sort()
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
