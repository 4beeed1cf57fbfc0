"""Token counts of documents in flat token files.

A token file holds the ids of many documents one after the other, each closed by a
separator id, and no index.  Files are read in blocks; each block is searched for
separators with vector comparisons.  A prefix scan over the blocks' short summaries
(separators so far, place of the last one) then joins documents that cross block edges.

Defined results: an empty file has no documents; two separators in a row enclose a
document of no tokens; tokens after the last separator form a last document with
``closed`` false; bytes after the last whole id are ignored.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floeflow.session import reuse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ids in one block.
BLOCK_IDS = 4_000_000


def _search(separator: int, id_type: str):
    """Separators of each block (file, first id, number of ids)."""
    width = np.dtype(id_type).itemsize

    def run(batches):
        import pyarrow.fs as pafs

        for batch in batches:
            for file, begin, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
                system, path = pafs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    source.seek(begin * width)
                    ids = np.frombuffer(source.read(n * width), id_type)
                places = np.flatnonzero(ids == separator) + begin
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([begin]), pa.array([n]), pa.array([places], pa.list_(pa.int64()))],
                    names=["file", "begin", "n", "places"],
                )

    return run


def token_counts(spark: SparkSession, path: str | list[str], separator: int, id_type: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """file, document (from 0), start, n_tokens (without the separator) and closed of
    every document in the token files that ``path`` names."""
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_replace("path", "^file:/+", "file:///").alias("file"),
        F.floor(F.col("length") / width).cast("long").alias("ids"),
    )
    blocks = (
        files.filter("ids > 0")
        .select("file", "ids", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(block_ids).cast("long"))).alias("begin"))
        .select("file", "begin", F.least(F.lit(block_ids).cast("long"), F.col("ids") - F.col("begin")).alias("n"))
        .repartition("file", "begin")
    )
    found = reuse(blocks.mapInArrow(_search(separator, id_type), "file string, begin long, n long, places array<long>"), "separators")
    summary = found.select(
        "file", "begin", "n", F.size("places").alias("held"), F.try_element_at("places", F.lit(-1)).alias("last")
    )
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    carried = summary.select(
        "file",
        "begin",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"),
    )
    closed = found.join(carried, ["file", "begin"]).select(
        "file", "before", "open", "places", F.posexplode("places").alias("i", "end")
    )
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("places", F.col("i") - 1) + 1)
    closed = closed.select("file", (F.col("before") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("closed"))
    ends = summary.groupBy("file").agg(F.sum("held").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.max(F.col("begin") + F.col("n")).alias("end"))
    left = ends.filter("end > start").select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(left)
