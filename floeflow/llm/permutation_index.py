"""Approximate nearest neighbours through a permutation index.

A bounded sample of the vectors serves as pivots.  Each vector is described by the order
in which it sees its nearest pivots, and posted in the inverted files of its closest few.
A query reads the files of many of its own nearest pivots, ranks what it finds there by
the footrule distance between the two orders, and measures the best fifth of each file
exactly.  Large files are cut into blocks, so that no task holds a whole one.

Defined results: vectors that are null, zero, of another length than most or that hold null
or non-finite components take no part; of vectors equally near the smaller id comes first; among fewer rows than
neighbours asked for, all are returned; an empty table gives no rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floeflow.llm.common import table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIVOTS = 256
#: Pivots whose files hold a vector; pivots whose files a query reads.  The longer order
#: is also what the footrule compares; it has at most 255 pivots, so that sums of places
#: fit 16 bits.
POSTED, READ = 4, 64
#: Share of a file block, and least number of its vectors, that a query measures exactly.
MEASURED_SHARE, MEASURED_LEAST = 0.2, 50
#: Vectors, and queries, in one block of a file.
BLOCK = 5000


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    low, high, infinity = F.array_min(vector), F.array_max(vector), F.lit(float("inf")).cast("float")
    whole = ~F.array_contains(vector, -infinity)  # null where a component is null
    return F.coalesce(whole & (high < infinity) & ((low != 0) | (high != 0)), F.lit(False))  # NaN is above infinity


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Pivots: at most ``PIVOTS`` different vectors, and at most one for every eight rows."""
    rows = (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).select("embedding").toPandas()["embedding"]
    )
    found = list(dict.fromkeys(tuple(v) for v in rows))
    return np.array(found[: max(1, min(PIVOTS, n // 8))], np.float64)


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length, none of them null, as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def with_order(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``order``: the numbers of the nearest pivots, nearest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<smallint>")
    def order(column: pa.Array) -> pa.Array:
        own = shared.value
        x = _matrix(column).astype(np.float64)
        distance = (own**2).sum(axis=1) - 2 * x @ own.T
        nearest_first = np.argsort(distance, axis=1, kind="stable")[:, :READ].astype(np.int16)
        starts = np.arange(len(x) + 1, dtype=np.int32) * nearest_first.shape[1]
        return pa.ListArray.from_arrays(starts, nearest_first.ravel())

    return vectors.withColumn("order", order("embedding"))


def _weights(orders: np.ndarray, n_pivots: int) -> np.ndarray:
    """A row per pivot and a column per order: how far before the end of the order the pivot stands, 0 outside it."""
    length = orders.shape[1]
    out = np.zeros((n_pivots, len(orders)), np.int16)
    np.put_along_axis(out, orders.T.astype(np.int64), np.arange(length, 0, -1, dtype=np.int16)[:, None], axis=0)
    return out


def _measure(k: int, n_pivots: int):
    """The ``k`` nearest vectors of one block for each of its queries.

    All orders are equally long, so the footrule distance of two of them is a constant less
    twice the sum of the smaller of their weights.  Only pivots in both orders add to that
    sum: the query's own pivots are all that has to be looked at."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_ids, found, scores = [], [], []
        if len(queries) and len(vectors):
            # Stable sorts below then leave vectors that tie in the order of their ids.
            vectors = vectors.take(np.argsort(vectors["vec_id"].to_numpy(), kind="stable"))
            ids = vectors["vec_id"].to_numpy()
            weights = _weights(_matrix(vectors["order"].combine_chunks()), n_pivots)
            points = _matrix(vectors["embedding"].combine_chunks()).astype(np.float64)
            orders = _matrix(queries["seen"].combine_chunks())
            own = np.arange(orders.shape[1], 0, -1, dtype=np.int16)[:, None]
            measured = max(MEASURED_LEAST, int(MEASURED_SHARE * len(ids)))
            asked = _matrix(queries["point"].combine_chunks()).astype(np.float64)
            for query, order, point in zip(queries["query_id"].to_numpy(), orders, asked):
                shared = np.minimum(weights[order], own).sum(axis=0, dtype=np.int16)
                shared[ids == query] = -1
                best = np.argsort(-shared, kind="stable")[:measured]
                best = np.sort(best[ids[best] != query])
                score = np.sqrt(((points[best] - point) ** 2).sum(axis=1))
                top = np.argsort(score, kind="stable")[:k]
                query_ids.append(np.full(len(top), query))
                found.append(ids[best[top]])
                scores.append(score[top])
        joined = lambda parts, kind: pa.array(np.concatenate([np.empty(0, kind), *parts]))
        return pa.table(
            {"query_id": joined(query_ids, np.int64), "vec_id": joined(found, np.int64), "score": joined(scores, np.float64)}
        )

    return run


def file_blocks(ordered: DataFrame) -> DataFrame:
    """A row per pivot whose file holds vectors and is read: how many blocks its vectors
    (``blocks``) and its queries (``asking``) fill."""
    entries = F.when(F.col("asks"), F.col("order")).otherwise(F.slice("order", 1, POSTED))
    files = ordered.select("asks", F.posexplode(entries).alias("place", "pivot")).groupBy("pivot")
    blocks = lambda held: F.ceil(F.count_if(held) / BLOCK).cast("int")
    counted = files.agg(blocks(F.col("place") < POSTED).alias("blocks"), blocks(F.col("asks")).alias("asking"))
    return counted.filter("blocks > 0 and asking > 0")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows found for every row that ``is_query`` holds for.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score, the Euclidean distance in double precision."""
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
    own = own.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = own.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    own = own.filter(F.size("embedding") == sizes["size"])
    pivots = choose_pivots(own, sizes["count"])
    ordered = with_order(own, pivots)
    posts = ordered.select("vec_id", "embedding", "order", F.explode(F.slice("order", 1, POSTED)).alias("pivot"))
    reads = ordered.filter("asks").select("vec_id", "embedding", "order", F.explode("order").alias("pivot"))
    cut = F.broadcast(file_blocks(ordered))  # a row per pivot
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    posts = posts.join(cut, "pivot").withColumns({"block": dealt("blocks"), "part": numbered("asking")})
    reads = reads.join(cut, "pivot").withColumns({"part": dealt("asking"), "block": numbered("blocks")})
    keys = ["pivot", "block", "part"]
    asked = [F.col(c).alias(f"asked_{c}") for c in keys]
    reads = reads.select(*asked, F.col("vec_id").alias("query_id"), F.col("embedding").alias("point"), F.col("order").alias("seen"))
    found = (
        reads.groupBy(*[f"asked_{c}" for c in keys])
        .cogroup(posts.select(*keys, "vec_id", "embedding", "order").groupBy(*keys))
        .applyInArrow(_measure(k, len(pivots)), "query_id long, vec_id long, score double")
        .distinct()
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
