"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has its own codebook, trained on a bounded sample; a vector's cell
is the pair of its nearest codewords.  Every vector visits the cells nearest to it by the
sum of both distances.  How many is measured: so many that vectors exactly as similar as
the limit asks are met with the target recall.  What it meets there is verified exactly.

Equal vectors are worked on once.  Crowded cells are cut into blocks that meet in different
tasks, and a task returns the number of each vector's links and a forest that connects the
linked ones, never the pairs themselves.

Defined results: vectors that are null, zero, of another length than most or that hold null
or non-finite components are linked with nothing, and are their own component; rows without
an id are left out; rows with the same id count as one vector each; an empty table gives no
rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.llm.common import table
from floeflow.llm.components import components
from floeflow.llm.permutation_index import usable
from floeflow.session import reuse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILARITY = 0.95
RECALL = 0.99
#: Different vectors to a cell, on average, until the codebooks reach their greatest size.
CELL = 8
MOST_CODEWORDS = 4096
#: Vectors in the training sample: at most so many for each codeword.
SAMPLE = 16
#: Vectors of a cell that one task compares with as many visitors.
BLOCK = 1000


def train(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """``size`` codewords for ``points`` by Lloyd's algorithm."""
    words = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([_distances(part, words).argmin(axis=1) for part in np.array_split(points, len(points) // 4096 + 1)])
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(words)
        np.add.at(total, nearest, points)
        words = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], words)
    return words


def units(vectors: pd.Series) -> np.ndarray:
    """The vectors at length 1, in double precision.  They are first divided by their greatest
    component, so that squares neither vanish nor overflow."""
    points = np.stack(vectors.to_numpy()).astype(np.float64)
    points /= np.abs(points).max(axis=1)[:, None]
    return points / np.linalg.norm(points, axis=1)[:, None]


def _distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances, up to rounding."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ words.T + (words**2).sum(axis=1)


class MultiIndex:
    """Two codebooks, and the number of cells that a vector visits."""

    def __init__(self, sample: np.ndarray, size: int):
        half = sample.shape[1] // 2
        self.books = [train(sample[:, :half], size), train(sample[:, half:], size)]
        self.half, self.size, self.visits = half, size, size * size
        self.visits = self._needed(sample[:2000])

    def cells(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest cells of every point, nearest first.

        In the order of a multi-sequence traversal, the cell of the a-th and the b-th
        nearest codeword comes after the a * b cells of nearer ones, so only those with
        a * b up to ``n`` can be among the first ``n``."""
        near, far = [], []
        for points_half, book in zip((points[:, : self.half], points[:, self.half :]), self.books):
            distance = _distances(points_half, book)
            order = np.argsort(distance, axis=1, kind="stable")[:, :n]
            near.append(order)
            far.append(np.take_along_axis(distance, order, axis=1))
        steps = [(a, b) for a in range(near[0].shape[1]) for b in range(min(near[1].shape[1], n // (a + 1)))]
        a, b = np.array(steps).T
        first = np.argsort(far[0][:, a] + far[1][:, b], axis=1, kind="stable")[:, :n]
        return np.take_along_axis(near[0][:, a] * self.size + near[1][:, b], first, axis=1)

    def _needed(self, sample: np.ndarray) -> int:
        """Visits that find vectors at the limit of similarity with the target recall."""
        draw = np.random.default_rng(1).normal(size=sample.shape)
        draw -= (draw * sample).sum(axis=1)[:, None] * sample
        draw /= np.maximum(np.linalg.norm(draw, axis=1), 1e-300)[:, None]
        other = SIMILARITY * sample + np.sqrt(1 - SIMILARITY**2) * draw
        own, most = self.cells(other, 1), min(self.size**2, 64)
        while True:
            found = self.cells(sample, most) == own
            place = np.where(found.any(axis=1), found.argmax(axis=1), most)
            needed = int(np.sort(place)[int(np.ceil(RECALL * len(place))) - 1]) + 1
            if needed <= most:
                return needed
            most = min(self.size**2, 4 * most)


def _forest(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that each of ``a`` and ``b`` is connected with through ``linked``."""
    none = np.iinfo(np.int64).max
    low_a, low_b = a, b
    while True:
        new_b = np.minimum(low_b, np.where(linked, low_a[:, None], none).min(axis=0))
        new_a = np.minimum(low_a, np.where(linked, new_b[None], none).min(axis=1))
        if (new_a == low_a).all() and (new_b == low_b).all():
            return low_a, low_b
        low_a, low_b = new_a, new_b


def _compare(key, visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links between the visitors and the members of a block of a cell.

    A pair can meet in two cells, or twice in one: it counts where the vector with the
    smaller id visits the other, and elsewhere only if that one does not visit it."""
    out = []
    if len(visitors) and len(members):
        a, b = visitors["id"].to_numpy(), members["id"].to_numpy()
        linked = units(visitors["vector"]) @ units(members["vector"]).T >= SIMILARITY
        home, visited = visitors["home"].to_numpy(), np.stack(members["cells"].to_numpy())
        same = home == members["home"].to_numpy()[0]
        linked &= (a[:, None] < b[None]) | ~same[:, None]
        for i in np.flatnonzero(~same & linked.any(axis=1)):
            both = (visited == home[i]).any(axis=1)
            linked[i] &= (a[i] < b) | ~both
        if linked.any():
            low_a, low_b = _forest(linked, a, b)
            for ids, low, n in (
                (a, low_a, linked @ members["copies"].to_numpy()),
                (b, low_b, visitors["copies"].to_numpy() @ linked),
            ):
                has = n > 0
                out.append(pd.DataFrame({"id": ids[has], "low": low[has], "n": n[has]}))
    return pd.concat(out) if out else pd.DataFrame({"id": [], "low": [], "n": []}).astype("int64")


def _links(own: DataFrame, index: MultiIndex) -> DataFrame:
    """``id``, ``low`` (an id connected with it) and ``n`` (links found) for blocks of cells."""
    shared = own.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<int>")
    def visited(column: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.cells(units(column), shared.value.visits).astype(np.int32)))

    placed = own.withColumn("cells", visited("vector")).withColumn("home", F.col("cells")[0])
    placed = reuse(placed.select("id", "copies", "vector", "cells", "home"), "vectors")
    visits = placed.select("id", "copies", "vector", "home", F.explode("cells").alias("cell"))
    blocks = lambda df, by, name: df.groupBy(F.col(by).alias("cell")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cut = reuse(blocks(placed, "home", "blocks").join(blocks(visits, "cell", "parts"), "cell"), "cells")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    members = placed.withColumn("cell", F.col("home")).join(cut, "cell")
    members = members.withColumns({"block": dealt("blocks"), "part": numbers("parts")}).drop("blocks", "parts")
    visitors = visits.join(cut, "cell").withColumns({"part": dealt("parts"), "block": numbers("blocks")})
    keys = ["cell", "block", "part"]
    columns = ["id", "copies", "vector", "home"]
    visitors = visitors.select(*[F.col(k).alias(f"to_{k}") for k in keys], *[F.col(c).alias(c) for c in columns])
    met = visitors.groupBy(*[f"to_{k}" for k in keys]).cogroup(members.groupBy(*keys))
    return met.applyInPandas(_compare, "id long, low long, n long")


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Links and group of every row of ``vectors`` (vec_id, embedding).

    Returns vec_id, n_links (other vectors found with a cosine of at least ``SIMILARITY``),
    component_id (the least vec_id reachable by links) and kept (whether it is that one)."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter("vec_id is not null")
    rows = rows.withColumn("size", F.when(usable(F.col("embedding")), F.size("embedding")))
    size = rows.filter("size > 1").groupBy("size").count().orderBy(F.desc("count"), "size").first()
    vector = F.when(F.col("size") == (size["size"] if size else 0), F.col("embedding")).alias("vector")
    rows = rows.select("vec_id", vector)
    different = rows.filter("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    different = reuse(different, "different-vectors")
    n = different.count()
    codewords = min(MOST_CODEWORDS, max(1, int(np.sqrt(n / CELL))))
    sample = different.orderBy(F.xxhash64("id")).limit(SAMPLE * codewords + 1000).toPandas()["vector"]
    alone = F.struct(F.lit(0).cast("long").alias("n"), F.col("vec_id").alias("component"))
    if not n:
        found = rows.withColumn("found", alone)
    else:
        met = reuse(_links(different, MultiIndex(units(sample), codewords)), "vector-links")
        groups = components(met.select(F.col("id").alias("a"), F.col("low").alias("b")))
        linked = met.groupBy("id").agg(F.sum("n").alias("n")).join(groups.withColumnRenamed("node", "id"), "id")
        copied = different.join(linked, "id", "left").filter("copies > 1 or n is not null")
        links = (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")
        copied = copied.select("vector", F.struct(links, F.coalesce("component", "id").alias("component")).alias("found"))
        found = rows.join(copied, "vector", "left").withColumn("found", F.coalesce("found", alone))
    return found.select(
        "vec_id",
        F.col("found.n").alias("n_links"),
        F.col("found.component").alias("component_id"),
        (F.col("vec_id") == F.col("found.component")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicates(table(spark, folder, "embeddings"))
