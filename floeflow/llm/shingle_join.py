"""Near-duplicate documents by the Jaccard measure of their word shingles.

Documents link when their sets of five-word shingles have a Jaccard measure of at
least 0.75.  The result is exact: no link between different texts is missed.

1. Every document becomes a point: its shingles are hashed into groups and their parts,
   and the counts of these are the point's coordinates.  Two documents cannot share more
   shingles than the sum of the smaller of their counts in each part.
2. Documents with equal sets are one point.  Points meet in cells: linked documents
   must share a shingle among the first quarter of each set, in an order that puts
   frequent shingles last, so common passages rarely open a cell.
3. Within large groups of copies it is enough to link each document to a centre: the
   least document of most of its cells.  These few pairs are checked first and give
   provisional components.
4. Only points of different components still have to be compared.  In every cell a
   packed tree over the points, with the greatest counts of each node, leaves out nodes
   and pairs whose bound is too low; what survives is checked.  Large cells are cut into
   blocks, and each pair of blocks is compared on its own.  A pair that also meets in an
   earlier cell is left to that one.

Checks compare samples of the two sets first; pairs within six standard deviations of
the limit are decided on the whole sets.

Defined results: null, empty and blank texts have no shingles and link with nothing;
a text of fewer words than a shingle has one; rows with a null id keep their copies'
component; repeated rows each appear with the same component.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floeflow.llm.common import not_in, possibly_in, slices, table, tidy
from floeflow.llm.components import components
from floeflow.session import reuse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5
#: Least Jaccard measure of a link, as a fraction.
NUMERATOR, DENOMINATOR = 3, 4
#: Groups of shingles and their parts; each part's count is a byte.
GROUPS, PARTS = 64, 4
#: Greatest count of a part, and the most shingles that counts can show as shared.
MOST = 255
MOST_SHARED = MOST * GROUPS * PARTS
#: Slots in which shingles are counted, by hash, to put frequent ones last, and how many of
#: them are added up at a time; any order keeps the result exact.
SLOTS, SLOTS_AT_ONCE = 1 << 22, 1 << 17
LEAF = 32
#: Points of a cell that make a block, about.
BLOCK = 4096
#: So many of a point's first cells go with it, for pairs that meet in many cells.
FIRST_CELLS = 8
#: Leaves compared with one leaf at a time, and surviving pairs handed on at a time.
LEAVES_AT_ONCE, PAIRS_AT_ONCE = 64, 200_000
#: Shingles in a sample of a set, and the standard deviations that leave no doubt.
SAMPLE, DOUBT = 256, 6.0
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    n = max(1, len(codes) - WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(codes))):
        mixed += codes[k : k + n] * FACTORS[k]
    mixed ^= mixed >> np.uint64(29)
    mixed *= FACTORS[1]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _texts(batches):
    """Ids and texts of the batches, in slices."""
    for batch in batches:
        for part in slices(batch):
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


def _slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(20) & np.uint64(SLOTS - 1)).astype(np.int64)


def _count_slots(batches):
    """How many of this task's documents hold shingles of each slot, in parts."""
    counts = np.zeros(SLOTS, np.uint32)
    for _, texts in _texts(batches):
        held = [shingles(text) for text in texts]
        counts += np.bincount(_slots(np.concatenate(held)), minlength=SLOTS).astype(np.uint32)
    parts = np.minimum(counts, 0xFFFF).astype("<u2").reshape(-1, SLOTS_AT_ONCE)
    for part, own in enumerate(parts):
        if own.any():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()])], names=["part", "counts"])


def _added(parts: pa.Table) -> pa.Table:
    total = np.zeros(SLOTS_AT_ONCE, np.uint64)
    for own in parts.column("counts"):
        total += np.frombuffer(own.as_buffer(), "<u2")
    return pa.table({"part": parts.column("part").slice(0, 1), "counts": [np.minimum(total, 0xFFFF).astype("<u2").tobytes()]})


def frequencies(docs: DataFrame) -> np.ndarray:
    """For each slot, how many documents hold shingles of it; of fixed size, whatever the input."""
    schema = "part int, counts binary"
    counts = docs.mapInArrow(tidy(_count_slots), schema).groupBy("part").applyInArrow(_added, schema)
    total = np.zeros((SLOTS // SLOTS_AT_ONCE, SLOTS_AT_ONCE), np.uint16)
    for row in counts.toLocalIterator():
        total[row["part"]] = np.frombuffer(row["counts"], "<u2")
    return total.ravel()


def _points(batches, frequent):
    for part in (part for batch in batches for part in slices(batch)):
        texts = [t or "" for t in part.column(1).to_pylist()]
        rows = []
        for text in texts:
            found = shingles(text)
            n = len(found)
            ordered = found[np.argsort(frequent.value[_slots(found)], kind="stable")]
            first = n - -(-n * NUMERATOR // DENOMINATOR) + 1 if n else 0
            counts = np.bincount((found & np.uint64(GROUPS * PARTS - 1)).astype(np.int64), minlength=GROUPS * PARTS)
            if counts.max() > MOST:  # such a set may share all shingles of any other
                counts[:] = MOST
            whole = found.tobytes()
            rows.append((n, (zlib.crc32(whole) << 32 | zlib.adler32(whole[::-1])) - 2**63 if n else None, int((found * FACTORS[2]).sum().view(np.int64)) if n else None, ordered[:first].view(np.int64), counts.astype(np.uint8).tobytes()))
        n, one, two, prefix, counts = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(2), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(prefix, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
            names=["doc_id", "row_key", "n", "key1", "key2", "prefix", "counts"],
        )


def _counts(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The counts of points, a row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS * PARTS)


def _may_link(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b with counts x and y can reach the measure."""
    shared = np.minimum(x, y).sum(axis=1, dtype=np.int64)
    return _enough(np.minimum(a, MOST_SHARED), np.minimum(b, MOST_SHARED), shared)


def _enough(a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b that share so many shingles reach the measure."""
    return DENOMINATOR * shared >= NUMERATOR * (a + b - shared)


def _leaf_pairs(sizes: np.ndarray, counts: np.ndarray, component: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points of one cell whose bound reaches the measure, through a packed
    tree: leaves of points alike in size and leading counts, above them their greatest
    counts and least sizes.  Large components and blocks have leaves of their own, which
    are not compared with each other."""
    _, group, members = np.unique(component, return_inverse=True, return_counts=True)
    group = np.where(members[group] >= LEAF, group, -1)
    order = np.lexsort((counts[:, 1], counts[:, 0], sizes // 16, group, block))
    firsts = np.arange(0, len(order), LEAF)
    top = np.maximum.reduceat(counts[order], firsts, axis=0)
    least = np.minimum.reduceat(sizes[order], firsts)
    pure = []
    for kind in (group, block):
        low, high = np.minimum.reduceat(kind[order], firsts), np.maximum.reduceat(kind[order], firsts)
        pure.append(np.where(low == high, low, -1))
    for i, first in enumerate(firsts):
        own = order[first : first + LEAF]
        open_ = _may_link(least[i], least[i:], top[i], top[i:])
        for kind in pure:
            open_ &= (kind[i:] != kind[i]) | (kind[i] < 0)
        found = np.flatnonzero(open_) + i
        for at in range(0, len(found), LEAVES_AT_ONCE):
            places = (found[at : at + LEAVES_AT_ONCE, None] * LEAF + np.arange(LEAF)).ravel()
            places = places[places < len(order)]
            a, b = np.repeat(np.arange(first, first + len(own)), len(places)), np.tile(places, len(own))
            yield order[a[a < b]], order[b[a < b]]


def _met_before(shingle: np.ndarray, first: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether pairs that meet in a cell share an earlier one among the first cells of both."""
    return ((first[:, :, None] == other[:, None, :]) & (first < shingle[:, None])[:, :, None]).any(axis=(1, 2))


def _cell_pairs(batches):
    """Candidate pairs of different components within cells; rows come sorted by cell.
    Rows with a block are compared with those of another block only; those with their
    points' first cells leave a pair to the earliest cell that both name."""

    def pairs(rows: pa.Table):
        cell, doc, component, size, block = (rows.column(c).to_numpy() for c in ("cell", "doc", "component", "n", "block"))
        counts = _counts(rows.column("counts"))
        named = "first" in rows.column_names
        if named:
            shingle = rows.column("shingle").to_numpy()
            first = pa.chunked_array([c.flatten() for c in rows.column("first").chunks]).to_numpy().reshape(-1, FIRST_CELLS)
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        lengths = np.diff(np.append(starts, len(cell)))
        small = np.repeat(lengths <= LEAF, lengths)

        def proposed():
            for k in range(1, min(LEAF, len(cell))):
                at = np.flatnonzero(small[:-k] & (cell[:-k] == cell[k:]))
                yield at, at + k
            for start, length in zip(starts[lengths > LEAF], lengths[lengths > LEAF]):
                own = slice(start, start + length)
                for a, b in _leaf_pairs(size[own], counts[own], component[own], block[own]):
                    yield a + start, b + start

        def handed_on():
            both = np.unique(np.sort(np.concatenate(out, axis=1), axis=0), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

        out, held = [], 0
        for a, b in proposed():
            apart = (component[a] != component[b]) & ((block[a] != block[b]) | (block[a] < 0))
            a, b = a[apart], b[apart]
            for at in range(0, len(a), 50_000):
                x, y = a[at : at + 50_000], b[at : at + 50_000]
                fits = np.flatnonzero(_may_link(size[x], size[y], counts[x], counts[y]))
                if named:
                    fits = fits[~_met_before(shingle[x[fits]], first[x[fits]], first[y[fits]])]
                out.append(np.stack([doc[x[fits]], doc[y[fits]]]))
                held += out[-1].shape[1]
                if held > PAIRS_AT_ONCE:
                    yield handed_on()
                    out, held = [], 0
        if held:
            yield handed_on()

    held = None
    for batch in batches:
        now = pa.Table.from_batches([batch])
        held = now if held is None else pa.concat_tables([held, now])
        cells = held.column("cell").to_numpy()
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on
        if whole:
            yield from pairs(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and held.num_rows:
        yield from pairs(held)


def _dealt(cells: DataFrame) -> DataFrame:
    """Cells (shingle, members and their points) with those of more than ``BLOCK`` members
    cut into blocks: a cell of its own for each pair of blocks, and for each block."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    cut = cells.withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("doc"), blocks).cast("int")})
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    alone = F.col("own") == F.col("other")
    return met.select(
        F.when(F.col("blocks") == 1, F.col("shingle")).otherwise(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other"))).alias("cell"),
        F.when(alone, -1).otherwise(F.col("own")).alias("block"),
        "shingle",
        "doc",
        "component",
    )


def _bounded(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs whose group counts allow the measure."""
    side = lambda k: points.select(F.col("doc").alias(k), F.col("n").alias(f"n_{k}"), F.col("counts").alias(f"counts_{k}"))

    def test(batches):
        for batch in batches:
            if batch.num_rows:
                own = {c: batch.column(batch.schema.get_field_index(c)) for c in batch.schema.names}
                fits = _may_link(own["n_a"].to_numpy(), own["n_b"].to_numpy(), _counts(own["counts_a"]), _counts(own["counts_b"]))
                yield pa.RecordBatch.from_arrays([own["a"], own["b"]], names=["a", "b"]).filter(pa.array(fits))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(test, "a long, b long")


def _sample(found: np.ndarray) -> tuple[int, np.ndarray]:
    """About ``SAMPLE`` of a set's shingles: those whose last 32 bits are below a power of
    two, so that the samples of two sets nest.  Also the power's distance from 32."""
    low = np.sort(found.astype(np.uint32))
    cut = max(0, int(np.ceil(np.log2(max(1, len(low)) / SAMPLE))))
    return cut, low[: np.searchsorted(low, np.uint64(1 << (32 - cut)))]


def _verdict(a: bytes, cut_a: int, b: bytes, cut_b: int) -> int:
    """1 or 0 where samples leave no doubt that two sets link or do not, else -1."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    top = np.uint64(1 << (32 - max(cut_a, cut_b)))
    x, y = x[: np.searchsorted(x, top)], y[: np.searchsorted(y, top)]
    both = len(np.intersect1d(x, y))
    either = len(x) + len(y) - both
    limit = NUMERATOR / DENOMINATOR
    if abs(both - limit * either) > DOUBT * np.sqrt(limit * (1 - limit) * max(1, either)):
        return int(both > limit * either)
    return -1


def _with_sets(pairs: DataFrame, docs: DataFrame, sampled: bool) -> DataFrame:
    """Pairs with the shingles, all or sampled, of both documents."""
    ids = pairs.select(F.col("a").alias("doc")).union(pairs.select("b"))

    def sets(batches):
        for keys, texts in _texts(batches):
            found = [_sample(shingles(t)) if sampled else (0, shingles(t)) for t in texts]
            cuts, own = [c for c, _ in found], [f.tobytes() for _, f in found]
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(cuts, pa.int32()), pa.array(own, pa.binary())], names=["doc", "cut", "found"]
            )

    found = possibly_in(docs.select("doc_id", "text"), "doc_id", ids).mapInArrow(tidy(sets), "doc long, cut int, found binary")
    side = lambda k: found.select(F.col("doc").alias(k), F.col("cut").alias(f"cut_{k}"), F.col("found").alias(f"found_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "found_a", "cut_a", "found_b", "cut_b")


def _checked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs that link: by samples of their sets where these decide, else by whole sets."""

    def judge(verdict):
        def run(batches):
            for batch in batches:
                for part in slices(batch):
                    values = [verdict(*row) for row in zip(*(part.column(i).to_pylist() for i in range(2, 6)))]
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(values, pa.int32())], names=["a", "b", "links"])

        return run

    def exact(a: bytes, _a: int, b: bytes, _b: int) -> int:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        return int(_enough(len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))))

    schema = "a long, b long, links int"
    first = reuse(_with_sets(pairs, docs, True).mapInArrow(judge(_verdict), schema), "judged")
    doubtful = first.filter("links < 0").select("a", "b")
    second = _with_sets(doubtful, docs, False).mapInArrow(judge(exact), schema)
    return first.filter("links = 1").unionByName(second.filter("links = 1")).select("a", "b")


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (least id reachable over links) of every row
    of ``docs``, which has columns doc_id and text."""
    return _grouped(docs).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, row_key (of id and text), n, key1 and key2 (which stand for the set of
    shingles) and component_id of every row."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(frequencies(docs))
    schema = "doc_id long, row_key long, n long, key1 long, key2 long, prefix array<long>, counts binary"
    points = reuse(docs.withColumn("row_key", _row_key()).mapInArrow(tidy(partial(_points, frequent=shared)), schema), "points")
    same = ["n", "key1", "key2"]
    real = points.filter("n > 0 and doc_id is not null")
    firsts = reuse(real.groupBy(*same).agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies")), "sets")
    copies = real.select("doc_id", *same).join(firsts.filter("copies > 1"), same).filter("doc_id > doc").select("doc_id")
    cell = Window.partitionBy("shingle")
    cells = (
        not_in(real.select("doc_id", "prefix"), "doc_id", reuse(copies, "copies"))
        .select(F.col("doc_id").alias("doc"), F.explode("prefix").alias("shingle"))
        .withColumns({"low": F.min("doc").over(cell), "high": F.max("doc").over(cell)})
        .withColumn("members", F.bit_xor(F.xxhash64("doc")).over(cell))
        .filter("low < high")
        # near copies share many shingles: those of the same members make one cell, and if the
        # members of two cells only seem the same, they meet in one that holds both
        .groupBy("doc", "low", F.xxhash64("low", "high", "members").alias("shingle"))
        .agg(F.count("*").alias("shared"))
    )
    cells = reuse(cells, "cells")
    # a document's centre is the least document of most of its cells
    centres = cells.filter("low < doc").groupBy("doc", "low").agg(F.sum("shared").alias("count")).groupBy("doc").agg(
        F.max(F.struct("count", (-F.col("low")).alias("minus"))).alias("most")
    )
    centred = centres.select((-F.col("most.minus")).alias("a"), F.col("doc").alias("b"))
    texts = docs.filter("doc_id is not null")
    sets = real.select(F.col("doc_id").alias("doc"), "n", "counts")
    links = reuse(_checked(reuse(_bounded(centred, sets), "pairs"), texts), "links")
    parts = components(links)
    placed = cells.select("shingle", "doc").join(parts.withColumnRenamed("node", "doc"), "doc", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc"))
    met = placed.withColumns({"low": F.min("component").over(cell), "high": F.max("component").over(cell), "members": F.count("*").over(cell)})
    none = F.array_repeat(F.lit(2**63 - 1), FIRST_CELLS)
    first_cells = cells.groupBy("doc").agg(F.slice(F.concat(F.array_sort(F.collect_list("shingle")), none), 1, FIRST_CELLS).alias("first"))
    open_cells = (
        _dealt(met.filter("low < high"))
        .join(sets, "doc")
        .join(first_cells, "doc")
        .select("cell", "block", "shingle", "doc", "component", "n", "counts", "first")
        .repartition("cell")
        .sortWithinPartitions("cell", "n", "doc")
    )
    rest = reuse(open_cells.mapInArrow(tidy(_cell_pairs), "a long, b long").distinct(), "pairs")
    links = links.unionByName(_checked(rest, texts))
    found = components(links).withColumnRenamed("node", "doc")
    by_set = firsts.join(found, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component"))
    return points.select("doc_id", "row_key", *same).join(by_set, same, "left").select(
        "doc_id", "row_key", *same, F.coalesce("component", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates in ``docs``: one with the least id.

    Rows without an id go when their group has a row with one.  Of rows with the same id,
    or none, and the same shingles one stays; texts without shingles all stay."""
    rows = reuse(_grouped(docs).filter("n > 0"), "groups")
    later = F.coalesce(F.col("component_id") < F.col("doc_id"), F.col("component_id").isNotNull() & F.col("doc_id").isNull())
    same = ["doc_id", "n", "key1", "key2"]
    texts = rows.filter(~later).groupBy(*same, "row_key").agg(F.count("*").alias("copies"))
    first = texts.groupBy(*same).agg(F.min(F.struct("row_key", "copies")).alias("first"), F.count("*").alias("texts"))
    again = reuse(first.filter("texts > 1 or first.copies > 1"), "repeated")
    repeated = texts.alias("t").join(again.alias("a"), [F.col(f"t.{c}").eqNullSafe(F.col(f"a.{c}")) for c in same], "left_semi")
    out = reuse(rows.filter(later).select("row_key").union(repeated.select("row_key")).distinct(), "copies")
    keyed = docs.withColumn("__row", _row_key())
    kept = again.select(F.col("first.row_key").alias("__row"))
    names = [F.col(f"`{c}`") for c in docs.columns]
    single = possibly_in(keyed, "__row", kept).join(kept, "__row", "left_semi").groupBy("__row").agg(F.first(F.struct(*names)).alias("__one"))
    return not_in(keyed, "__row", out).drop("__row").unionByName(single.select("__one.*"))
