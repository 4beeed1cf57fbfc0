"""Document fingerprints from spot signatures.

A spot signature is a common word followed by the next two content words, so it marks
places in running text and passes over menus, tables and other fragments.  A
document's fingerprint is its set of signatures.  Two fingerprints are compared by the
Jaccard measure, pruned by set length: sets fall into partitions of similar length,
and pairs too different in length to reach ``FLOOR`` get 0 without being compared.

Defined results: null and empty texts have the empty fingerprint, which is wholly like
itself and unlike any other; a text without common words takes a signature at every
word, one without words a single signature of the whole text.  Equal texts have equal
fingerprints.  In the order of documents null ids come first and repeated ids follow
each other.
"""

from __future__ import annotations

import base64
import hashlib
import math
import sys
import zlib

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from floeflow.llm.common import slices, table, tidy

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Common words of English, German, French and Spanish that start a signature.
ANCHORS = """
a an the is are was of to and in that it for on with as by be this or at from
der die das und ein eine ist mit von zu den des im nicht sich auf
le la les de et un une est en que qui dans pour par sur pas
el los las del y es con por para se al
""".split()
#: Content words in a chain.
CHAIN = 2
#: Likeness below this counts as none.
FLOOR = 0.05


def _folding() -> bytes:
    """Byte translation: A-Z to lower case, ASCII other than letters and digits to spaces."""
    out = bytearray(range(256))
    for b in range(128):
        out[b] = ord(chr(b).lower()) if chr(b).isalnum() else 32
    return bytes(out)


FOLDING = _folding()
ANCHOR_HASHES = np.unique([zlib.crc32(w.encode()) for w in ANCHORS]).astype(np.uint32)


def signatures(text: str) -> np.ndarray:
    """The distinct spot signatures of a text as sorted 32-bit hashes."""
    if not text:
        return np.zeros(0, np.uint32)
    data = text.encode("utf-8", "surrogatepass")
    words = data.translate(FOLDING).split()
    if not words:
        return np.array([zlib.crc32(data)], np.uint32)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    near = np.minimum(np.searchsorted(ANCHOR_HASHES, hashes), len(ANCHOR_HASHES) - 1)
    common = ANCHOR_HASHES[near] == hashes
    spots = np.flatnonzero(common)
    content = np.append(hashes[~common], np.zeros(CHAIN, np.uint32))
    if len(spots) and len(content) > CHAIN:
        first = spots - np.arange(len(spots))  # content words before each spot
        spots, first = spots[first < len(content) - CHAIN], first[first < len(content) - CHAIN]
    if not len(spots) or len(content) == CHAIN:
        spots, content = np.arange(len(hashes)), np.append(hashes, np.zeros(CHAIN + 1, np.uint32))
        first = spots + 1
    mixed = hashes[spots].copy()
    for step in range(CHAIN):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1) + content[first + step]
    return np.unique(mixed)


def partition_of(size: int) -> int:
    """Length partition of a set: lengths in it differ by less than a factor of 1/FLOOR."""
    return int(math.log(size) / -math.log(FLOOR)) if size else -1


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Pruned Jaccard measure of two signature sets."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if abs(partition_of(len(a)) - partition_of(len(b))) > 1 or small < FLOOR * large:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    measure = both / (len(a) + len(b) - both)
    return measure if measure >= FLOOR else 0.0


def fingerprint(found: np.ndarray) -> str:
    """A signature set as text."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents dealt into ranges of ids and sorted, so that each document's successor
    follows it.  Each range ends with a guest (``guest`` = 1): the first document of the
    next range, or of the first range after the last one."""
    lowest = F.lit(-(2**63)).cast("long")
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(id_col).cast("long"), lowest).alias("place"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(keyed.select(F.col("place").cast("double").alias("at")).approxQuantile("at", marks, 0.25 / ranges)))
    keyed = keyed.withColumn("at", F.col("place").cast("double"))
    if cuts:
        splits = [-math.inf, *cuts, math.inf]
        keyed = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(keyed)
    else:
        keyed = keyed.withColumn("range", F.lit(0.0))
    keyed = keyed.drop("at").withColumn("guest", F.lit(0))
    firsts = keyed.groupBy("range").agg(F.min("place").alias("place")).orderBy("range").collect()
    if not firsts:
        return keyed
    hosts = [(r["place"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    spark = docs.sparkSession
    host = F.broadcast(spark.createDataFrame(hosts, "place long, host double"))  # one row per range
    guests = (
        keyed.filter(F.col("place").isin([p for p, _ in hosts]))
        .join(host, "place")
        .select("id", "text", "place", F.col("host").alias("range"), F.lit(1).alias("guest"))
    )
    return keyed.unionByName(guests).repartition(ranges, "range").sortWithinPartitions("range", "guest", "place")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every whole text, of an edited text and their likeness.

    The edited text has the last quarter of the document's characters replaced by the
    first as many of the next document.  ``near_edited`` compares the document with
    it, ``near_next`` with the next document."""
    ordered = with_next(docs, id_col, text_col)
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [LongType(), StringType(), StringType(), StringType(), DoubleType(), DoubleType()]
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *map(StructField, names, kinds)])

    def compare(batches):
        last = None  # the document whose successor is still to come
        for batch in batches:
            id_type = batch.schema.field(0).type
            for part in slices(batch):
                own = part.to_pydict()
                ids, rows = [], []
                for key, text, guest, span in zip(own["id"], own["text"], own["guest"], own["range"]):
                    text = text or ""
                    found = signatures(text)
                    if last is not None and last[4] == span and not last[3]:
                        ids.append(last[0])
                        rows.append(_row(last[1], last[2], text, found))
                    last = (key, text, found, guest, span)
                values = [pa.array(list(v)) for v in zip(*rows)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *values], names=schema.names)

    return ordered.select("id", "text", "guest", "range").mapInArrow(tidy(compare), schema)


def _row(text: str, found: np.ndarray, following: str, next_found: np.ndarray) -> tuple:
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[:quarter]
    edited_found = signatures(edited)
    return (
        len(text),
        hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        fingerprint(found),
        fingerprint(edited_found),
        likeness(found, edited_found),
        likeness(found, next_found),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprints(table(spark, folder, "documents"))
