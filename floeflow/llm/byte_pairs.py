"""Byte-level byte-pair encoding and decoding by replaying the merges over a corpus.

A task collects the distinct word pieces of its documents that it has not seen yet,
lays their bytes end to end and keeps an inverted index from each mergeable token
pair to the places where it stands.  Merges are then applied in rank order, each to
all of its places at once; only the pairs next to a merged place change and are
filed anew.  A document's ids are its pieces' ids in order.

Defined results: a null text is the empty text and has no ids; every other string,
however long, encodes whole, and decoding its ids gives back its bytes.
"""

from __future__ import annotations

import base64
import heapq
import sys
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.llm.common import annotate, table, tokenizer_file, without

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces a task remembers; beyond that it starts afresh.
MAX_REMEMBERED = 600_000
NO_RANK = np.int32(2**31 - 1)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of ``base64 rank``."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}


class MergeReplay:
    """Encodes many pieces at once by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NO_RANK where there is none (-1 is a border)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], NO_RANK)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece as little-endian 32-bit integers."""
        whole = [self.ranks.get(p) for p in pieces]
        rest = [p for p, w in zip(pieces, whole) if w is None]
        merged = iter(self._replay(rest)) if rest else iter(())
        return [next(merged) if w is None else w.to_bytes(4, "little") for w in whole]

    def _replay(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.array([len(p) for p in pieces], np.int64)
        starts = np.cumsum(sizes + 1) - sizes  # a border stands before every piece
        n = int(sizes.sum()) + len(pieces) + 1
        token = np.full(n, -1, np.int64)
        inner = np.ones(n, bool)
        inner[starts - 1] = inner[-1] = False
        token[inner] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.full(n, NO_RANK, np.int32)
        rank[:-1] = self._rank(token[:-1], token[1:])

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def file(places: np.ndarray) -> None:
            """Enter places into the index under the ranks of their pairs."""
            if not len(places):
                return
            of = rank[places]
            order = np.argsort(of, kind="stable")
            places, of = places[order], of[order]
            cuts = np.flatnonzero(of[1:] != of[:-1]) + 1
            begins = [0, *cuts.tolist()]
            for begin, end, r in zip(begins, [*begins[1:], len(of)], of[begins].tolist()):
                if r != NO_RANK:
                    if r not in index:
                        index[r] = []
                        heapq.heappush(queue, r)
                    index[r].append(places[begin:end])

        file(np.flatnonzero(rank != NO_RANK))
        while queue:
            r = heapq.heappop(queue)
            filed = index.pop(r)
            places = filed[0] if len(filed) == 1 else np.unique(np.concatenate(filed))
            places = places[rank[places] == r]
            if len(places) > 1:
                # in a run like "aaaa" every second place merges, from the left
                chained = np.append(False, after[places[:-1]] == places[1:])
                if chained.any():
                    nth = np.arange(len(places))
                    places = places[(nth - np.maximum.accumulate(np.where(chained, 0, nth))) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            follower = after[gone]
            token[places], token[gone] = r, -2
            rank[gone] = NO_RANK
            after[places], before[follower] = follower, places
            rank[places] = self._rank(token[places], token[follower])
            leader = before[places]
            rank[leader] = self._rank(token[leader], token[places])
            touched = np.concatenate([places, leader])
            touched = touched[rank[touched] != NO_RANK]
            file(np.unique(touched))
        kept = token != -2
        ids = token[kept].astype("<i4")
        borders = np.flatnonzero(ids == -1)
        data, edges = ids.tobytes(), (borders * 4).tolist()
        return [data[a + 4 : b] for a, b in zip(edges[:-1], edges[1:])]


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, by the rank file ``vocabulary``."""
    with open(vocabulary, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def setup():
        import regex


        replay, find = MergeReplay(read_ranks(shared.value)), regex.compile(SPLIT_PATTERN).findall
        known: dict[str, bytes] = {}

        def compute(texts: list[str]) -> dict:
            pieces = [find(t) for t in texts]
            if len(known) > MAX_REMEMBERED:
                known.clear()
            new = list(set().union(*pieces).difference(known))
            known.update(zip(new, replay.encode([p.encode() for p in new])))
            data = [b"".join(map(known.__getitem__, own)) for own in pieces]
            ends = np.cumsum([0] + [len(d) // 4 for d in data]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(data), "<i4"), pa.int32())
            return {ids_col: pa.ListArray.from_arrays(pa.array(ends), ids)}

        return compute

    return annotate(docs, text_col, f"`{ids_col}` array<int>", setup)


def _decode_batches(batches, tokens, ids_col: str):
    vocabulary = {rank: token for token, rank in read_ranks(tokens.value).items()}
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(ids_col))
        decoded = [
            None if ids.values is None else b"".join(map(vocabulary.__getitem__, ids.values.to_numpy().tolist()))
            for ids in column  # one document at a time
        ]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"]
        )


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the bytes its ids stand for, in column ``decoded`` (replaced if there)."""
    with open(vocabulary, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    kept = without(encoded, ["decoded"])
    schema = kept.withColumn("decoded", F.lit(b"")).schema
    return kept.mapInArrow(partial(_decode_batches, tokens=shared, ids_col=ids_col), schema)


def encoding_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), path).select("doc_id", "ids")
    return decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
