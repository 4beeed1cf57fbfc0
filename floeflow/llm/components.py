"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floeflow.session import reuse


def _starred(links: DataFrame, large: bool) -> DataFrame:
    """Links of every node's neighbours to the least node around it; ``large`` moves the
    greater neighbours, otherwise the node itself and its smaller ones move."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    own = both if large else both.filter("b < a")
    least = own.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = own.join(least, "a")
    moved = joined.filter("b > a") if large else joined
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("low").alias("b")))
    return out.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (least node reachable) of every node with a link.

    ``links`` has integer columns a and b.  Links are turned into stars around their
    least node by alternating steps until nothing changes; the number of steps grows
    with the logarithm of the longest chain.  No node's neighbours are gathered."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    stars, seen = reuse(pairs, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        stars = reuse(_starred(_starred(stars, large=True), large=False), "links")
