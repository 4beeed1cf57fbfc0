"""Helpers shared by the text operators: table access, kept tables, and
appending computed columns to documents in Arrow batches.

The functions that run in the executors' Python workers travel with the task,
so workers need not have this package installed.
"""

from __future__ import annotations

import ctypes
import gc
import os
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from floeflow.session import checkpoint_root, configure, reuse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Texts are worked on in slices of about so many bytes, which bounds a worker's memory;
#: so does the number of rows that Spark hands over at once.
SLICE_BYTES = 4_000_000
BATCH_ROWS = 2500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    configure(spark)
    checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names, compared as Spark compares them."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def beside_text(df: DataFrame, text_col: str, replaced: list[str]) -> DataFrame:
    """The columns of ``df`` not named in ``replaced``, then its texts as ``__text``."""
    kept = without(df, replaced).columns
    return df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text"))


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into slices of about ``size`` bytes."""
    step = max(1, int(batch.num_rows * size / max(1, batch.nbytes)))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


@contextmanager
def no_cycles():
    """Garbage collection off while millions of short-lived strings come and go; what is
    left is collected at the end, since a worker serves many tasks."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()
        gc.collect()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux":
            ctypes.CDLL(None).malloc_trim(0)  # idle workers keep freed memory otherwise


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over batches that gives its memory back when it ends."""

    def tidied(batches: Iterator) -> Iterator:
        with no_cycles():
            yield from run(batches)

    return tidied


def annotate(
    df: DataFrame,
    text_col: str,
    added: str,
    setup: Callable[[], Callable[[list[str]], dict]],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with computed columns appended.

    ``added`` is the DDL of the new columns; columns of ``df`` with those names
    are replaced.  ``setup`` runs once per task and returns a function from a list
    of texts (null is the empty text) to a dict of value lists.
    """
    new = _parse_datatype_string(added)
    names = [f.name for f in new.fields]
    source = without(df, names)
    kept_names = source.columns
    if text_col not in kept_names:
        source = beside_text(df, text_col, names)
    at = source.columns.index(text_col if text_col in kept_names else "__text")
    schema = StructType(source.schema.fields[: len(kept_names)] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with no_cycles():
            compute = setup()
            for batch in batches:
                for part in slices(batch, size):
                    values = compute([t or "" for t in part.column(at).to_pylist()])
                    columns = [part.column(i) for i in range(len(kept_names))]
                    for name in names:
                        v = values[name]
                        columns.append(v if isinstance(v, pa.Array) else pa.array(v))
                    yield pa.RecordBatch.from_arrays(columns, names=kept_names + names)
            del compute

    return source.mapInArrow(run, schema)


#: Words of 64 slots in the bitmap of ``possibly_in``: one megabyte, whatever the input.
BITMAP_WORDS = 1 << 17


def _slot(column: Column) -> Column:
    return F.pmod(F.xxhash64(column.cast("long")), F.lit(BITMAP_WORDS * 64))


def _marked(df: DataFrame, key: str, ids: DataFrame, held: bool) -> DataFrame:
    """Rows whose key's slot is marked by an id of ``ids`` (``held``), or the others."""
    slots = ids.select(_slot(F.col(ids.columns[0])).alias("slot"))
    words = slots.groupBy((F.col("slot") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )
    rows = words.toPandas()  # at most BITMAP_WORDS rows
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[rows["word"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    shared = df.sparkSession.sparkContext.broadcast(bitmap)
    marked = df.withColumn("__slot", _slot(F.col(key)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(batch.num_columns - 1).to_numpy()
            found = ((shared.value[place // 64] >> (place % 64)) & 1 == 1) == held
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(found, pa.bool_()))

    return marked.mapInArrow(keep, df.schema)


def possibly_in(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key may be in the one column of ``ids``.

    A bitmap of hashed ids, of fixed size, lets all true matches pass and few others, so
    that a join after it does not shuffle the rest."""
    return _marked(df, key, ids, True)


def not_in(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key is not in the one column of ``ids``; only those that
    the bitmap cannot tell are joined."""
    unsure = possibly_in(df, key, ids).join(ids.select(F.col(ids.columns[0]).alias(key)).distinct(), key, "left_anti")
    return _marked(df, key, ids, False).unionByName(unsure.select(*[F.col(f"`{c}`") for c in df.columns]))


def numbered(df: DataFrame, group: Column, order: list[str], name: str = "numbered") -> DataFrame:
    """A written table of ``df`` with ``tree`` (the value of ``group``), ``place`` (each row's number from 0
    within its group, by ``order``, nulls first) and ``n`` (rows of the group).

    Rows are sorted by range and counted by task, so a group may span many tasks.  ``df``
    is read twice and should be a written table."""
    keys = [F.asc_nulls_first(c) for c in ["tree", *order]]
    ranged = df.withColumn("tree", group).repartitionByRange(*keys).sortWithinPartitions(*keys)
    kept = reuse(ranged.withColumn("__at", F.monotonically_increasing_id()), name)
    task = F.shiftrightunsigned("__at", 33)
    counts = kept.groupBy(F.col("tree").alias("__tree"), task.alias("__task")).agg(
        F.min("__at").alias("__first"), F.count("*").alias("__rows")
    )
    own = Window.partitionBy("__tree")
    before = F.sum("__rows").over(own.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumns({"__before": F.coalesce(before, F.lit(0)), "n": F.sum("__rows").over(own)})
    joined = kept.join(counts, F.col("tree").eqNullSafe(F.col("__tree")) & (task == F.col("__task")))
    place = F.col("__at") - F.col("__first") + F.col("__before")
    found = joined.withColumn("place", place)
    return reuse(found.drop("__at", "__tree", "__task", "__first", "__rows", "__before"), name)
