"""Merkle manifest of a data set: one root for all rows, and a short proof for each.

Every row is hashed.  The hashes of a group (a source, say) are the leaves of a tree, in
which every node hashes up to three consecutive nodes below it; the groups' roots are the
leaves of a last tree, whose root stands for the whole data set.

Trees are worked on by time-forward processing: nodes are visited in the order of their
labels (level, then place), and a node finds the hashes of its children in a priority
queue ordered by label.  The reversed sweep hands every node the part of the proof that
lies above it.  Beyond one block of leaves, Spark's sorted shuffles are that queue: a task
holds one block of a tree at a time, whatever the size of the tree.

Defined results: a null field counts as ``-``, apart from an empty one; null groups form
one group, before the others; rows with equal keys are ordered by hash, so that the same
rows always give the same root; a lone leaf is its group's root; an empty table gives no
rows.  Columns besides those asked for don't matter, whatever their names.
"""

from __future__ import annotations

import hashlib
import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from floeflow.llm.common import numbered, table
from floeflow.session import reuse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN = 3
#: Levels of a tree, and leaves below them, that one task folds at once.
DEPTH = 6
BLOCK = FAN**DEPTH

PROOF = "array<struct<before: string, after: string>>"


def row_hash(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes so that none runs into the next."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))


def _levels(n: int) -> int:
    """Levels to fold in a block of a tree with ``n`` nodes."""
    levels = 0
    while levels < DEPTH and FAN**levels < n:
        levels += 1
    return levels


def _climb(hashes: list[str], levels: int) -> tuple[str, list]:
    """The hash over a block, and the runs of children in the order of their parents' labels."""
    queue = [(1, i // FAN, i, h) for i, h in enumerate(hashes)] if levels else []
    runs, top = [], hashes[0]
    while queue:
        level, node = queue[0][:2]
        run = []
        while queue and queue[0][0] == level and queue[0][1] == node:
            run.append(heapq.heappop(queue)[3])
        runs.append((level, node, run))
        top = hashlib.sha256("".join(run).encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, (level + 1, node // FAN, node, top))
    return top, runs


def _descend(hashes: list[str], levels: int, above: list) -> list[list]:
    """The proof of every node of a block, whose own top has the proof ``above``."""
    due = {(levels, 0): above}
    for level, node, run in reversed(_climb(hashes, levels)[1]):
        rest = due.pop((level, node))
        for i in range(len(run)):
            due[level - 1, node * FAN + i] = [("".join(run[:i]), "".join(run[i + 1 :])), *rest]
    return [due[0, i] for i in range(len(hashes))]


def _whole_blocks(batches: Iterator[pa.RecordBatch], starts) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows in runs of whole blocks, with the rows at which the blocks start."""
    held = None
    for batch in batches:
        if batch.num_rows:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            at = np.flatnonzero(starts(held))
            if len(at) > 1:
                yield held.slice(0, at[-1]).combine_chunks(), at[:-1]
                held = held.slice(at[-1]).combine_chunks()
    if held is not None:
        yield held.combine_chunks(), np.flatnonzero(starts(held))


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for every block of ``nodes`` (tree, place, n, hash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, at in _whole_blocks(batches, lambda t: t["place"].to_numpy() % BLOCK == 0):
            hashes, n = rows["hash"].to_pylist(), rows["n"].to_numpy()
            ends = [*at[1:], len(hashes)]
            tops = [_climb(hashes[a:b], _levels(n[a]))[0] for a, b in zip(at, ends)]
            first = rows.take(pa.array(at))
            place, total = first["place"].to_numpy() // BLOCK, -(-first["n"].to_numpy() // BLOCK)
            columns = [first["tree"].combine_chunks(), pa.array(place), pa.array(total), pa.array(tops)]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "place", "n", "hash"])

    block = F.floor(F.col("place") / BLOCK)
    dealt = nodes.select("tree", "place", "n", "hash").repartition("tree", block).sortWithinPartitions("tree", "place")
    return dealt.mapInArrow(run, "tree string, place long, n long, hash string")


def _proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``proof`` and ``top``, which ``above`` (tree, place, proof, top) has for every block."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    own = nodes.select("*", block, F.lit(False).alias("leads"))
    parents = above.select("tree", F.col("place").alias("block"), "proof", "top", F.lit(True).alias("leads"))
    both = own.unionByName(parents, allowMissingColumns=True)
    names = [*nodes.columns, "proof", "top"]
    schema = both.select(*names).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, at in _whole_blocks(batches, lambda t: t["leads"].to_numpy(zero_copy_only=False)):
            hashes, n = rows["hash"].to_pylist(), rows["n"].to_pylist()
            before, after, lengths, tops = [], [], [0], []
            for a, b in zip(at, [*at[1:], len(hashes)]):
                steps = [(s["before"], s["after"]) for s in rows["proof"][int(a)].as_py()]
                for proof in _descend(hashes[a + 1 : b], _levels(n[a + 1]), steps):
                    before += [s[0] for s in proof]
                    after += [s[1] for s in proof]
                    lengths.append(len(before))
                tops += [rows["top"][int(a)].as_py()] * int(b - a - 1)
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            kept = rows.filter(pa.array(~rows["leads"].to_numpy(zero_copy_only=False)))
            columns = [kept[c].combine_chunks() for c in names[:-2]]
            proofs = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), steps)
            yield pa.RecordBatch.from_arrays([*columns, proofs, pa.array(tops, pa.string())], names=names)

    order = ["tree", "block", F.desc("leads"), "place"]
    return both.repartition("tree", "block").sortWithinPartitions(*order).mapInArrow(run, schema)


def _forest(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on to one node a tree."""
    levels, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(levels) == 1 or most > 1:
        levels.append(reuse(_tops(levels[-1]), "manifest-tops"))
        most = -(-most // BLOCK)
    return levels


def _down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with proofs, from those of the trees' roots."""
    for nodes in reversed(levels[:-1]):
        above = _proofs(nodes, above)
    return above


def manifest(docs: DataFrame, fields: list[str], group: str, key: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Hash, group root, root and proof of every row.

    ``fields`` are hashed in this order; leaves stand by ``key`` in the tree of their
    ``group``.  Returns ``key``, the columns ``also``, leaf, subroot, root and proof: from
    the leaf up, the hashes before and after one's own in each run."""
    column = lambda name: F.col(f"`{name}`")
    rows = docs.select(
        column(key).alias("key"),
        column(group).cast("string").alias("source"),
        row_hash([column(c) for c in fields]).alias("hash"),
        F.struct(*[column(c) for c in (key, *also)]).alias("row"),
    )
    trees = _forest(numbered(reuse(rows, "leaves"), F.col("source"), ["key", "hash"], "leaves").drop("key", "source"))
    groups = trees[-1].select(F.col("tree").alias("source"), F.col("hash").alias("subroot"), "hash")
    last = _forest(numbered(groups, F.lit("").cast("string"), ["source"], "subroots"))
    root = last[-1].first()
    top = F.lit(None).cast("string").alias("top")
    above = _down(last, last[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), top))
    above = above.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("subroot").alias("top"))
    found = _down(trees, above).withColumn("root", F.lit(root and root["hash"]).cast("string"))
    return found.select("row.*", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", "proof")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, and whether each is as it was when half of them have lost
    their line breaks on the way."""
    docs = table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    flat = [F.replace(F.col(c), F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in fields]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, row_hash(flat))
    found = manifest(docs.withColumn("received", altered), fields, "source", "doc_id", ("received",))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("received", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
