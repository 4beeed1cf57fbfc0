"""Packing of token sequences into as few fixed-length training sequences as possible.

Texts are tokenised and cut into pieces of at most ``capacity`` tokens.  How pieces
combine is decided on the histogram of their lengths alone, which has at most
``capacity`` entries however many documents there are.  Over it stands a linear
program whose variables are configurations (lengths that fit into one sequence
together).  Multiplicative weights price the lengths still poorly covered, a knapsack
dynamic program finds the best configurations at these prices, and the summed
configurations are rounded down.  What rounding leaves goes, longest first, to the
fullest sequence it fits.  Spark then numbers the pieces of each length and gives
each its place.

Defined results: a null or empty text is one piece holding only the separator; an
empty table gives no pieces; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from floeflow.llm.common import beside_text, no_cycles, slices, table, tokenizer_file, without
from floeflow.session import reuse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 2048
SEPARATOR = 0
#: Tokenised words a worker remembers; beyond that it starts afresh.
MAX_REMEMBERED = 400_000
PIECE_COLUMNS = ["piece", "start", "length", "ids_crc32"]
#: Rows numbered together when the pieces of one length are counted through.
RUN_ROWS = 50_000


class WordTokenizer:
    """Token ids of whole texts, with every distinct word tokenised once.

    The vocabulary drops white space and never joins over it, so a text's ids are
    those of its words in order.  It also folds case and never joins letters with
    punctuation, so ``Word,`` reuses the ids of ``word`` and ``,``."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        ids = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(ids.values()) + 1, bool)
        self.closing[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}

    def _add(self, new: set[str]) -> None:
        """Remember the ids of new words: a word of Latin letters by its lower case and
        its closing marks, any other word whole."""
        parts, letters, others, pairs = self.parts, set(), set(), []
        for word in new:
            stem = word.rstrip(".,;:!?")
            if stem.isalpha() and (stem.isascii() or max(stem) < "\u0130"):
                marks, stem = word[len(stem) :], stem.lower()
                if stem not in parts:
                    letters.add(stem)
                if marks not in parts:
                    others.add(marks)
                pairs.append((word, stem, marks))
            else:
                others.add(word)
                pairs.append((word, word, ""))
        self._tokenize_letters(list(letters))
        self._tokenize_others([p for p in others if p not in parts])
        for word, stem, marks in pairs:
            self.words[word] = parts[stem] + parts[marks] if marks else parts[stem]

    def _tokenize_letters(self, texts: list[str]) -> None:
        """Words of letters only, many in one text: each ends with a closing token."""
        for at in range(0, len(texts), 20_000):
            part = texts[at : at + 20_000]
            found = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids
            ids = np.array(found, "<u4")
            ends = ((np.flatnonzero(self.closing[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            self.parts.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def _tokenize_others(self, texts: list[str]) -> None:
        for at in range(0, len(texts), 20_000):
            part = texts[at : at + 20_000]
            for text, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.parts[text] = array("I", found.ids).tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > MAX_REMEMBERED:
            self._forget()
        words = self.words
        self._add(set().union(*split).difference(words))
        return [b"".join(map(words.__getitem__, own)) for own in split]


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, text_col: str = "text") -> DataFrame:
    """One row per piece: the columns of ``docs`` but the text, then piece (from 0),
    start, length and the checksum of its ids.  Columns with those names are replaced."""
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": f.read()})
    source = beside_text(docs, text_col, [*PIECE_COLUMNS, text_col])
    schema = StructType(source.schema.fields[:-1] + [StructField(c, LongType()) for c in PIECE_COLUMNS])
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches):
        # a worker keeps what it was sent from task to task, and the tokenizer with it
        held = shared.value
        with no_cycles():
            if "tokenizer" not in held:
                held["tokenizer"] = WordTokenizer(held["vocabulary"])
            yield from _cut(batches, held["tokenizer"])

    def _cut(batches, tokenize):
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column(part.num_columns - 1).to_pylist()]
                rows, out = [], []
                for row, ids in enumerate(tokenize(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append(row)
                        out.append((piece, at // 4, len(own) // 4, zlib.crc32(own)))
                own = part.select(range(part.num_columns - 1)).take(pa.array(rows, pa.int64()))
                numbers = np.array(out, np.int64).reshape(-1, 4)
                columns = [*own.columns, *(pa.array(np.ascontiguousarray(numbers[:, i])) for i in range(4))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(cut, schema)


def _knapsack(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price within every capacity, items repeatable, and the item that
    completes it (-1: none)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if k := fitting[c]:
            totals = best[c - sizes[:k]] + prices[:k]
            top = int(totals.argmax())
            if totals[top] > best[c]:
                best[c], last[c] = totals[top], top
    return best, last


def _configuration(first: int, last: np.ndarray, sizes: np.ndarray, capacity: int) -> Counter:
    """Item ``first`` with the best company that still fits."""
    found, room = Counter([first]), capacity - int(sizes[first])
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            found[int(last[room])] += 1
            room -= int(sizes[last[room]])
    return found


def configurations(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = 60, eta: float = 0.5) -> list[tuple[dict[int, int], int]]:
    """Sequences that hold every item of a length histogram: (items per length, how many)."""
    left = {size: n for size, n in histogram.items() if n > 0}
    found: list[tuple[dict[int, int], int]] = []
    if left:
        sizes = np.array(sorted(left))
        counts = np.array([left[s] for s in sizes.tolist()], float)
        covered, summed = np.zeros(len(sizes)), defaultdict(float)
        for _ in range(rounds):
            # poorly covered lengths are dear; a price is at least what the room is worth
            weight = np.exp(-eta * (covered - covered.min()))
            prices = sizes / capacity * (1 + 0.2 * weight)
            _, last = _knapsack(prices, sizes, capacity)
            for i in np.argsort(-sizes, kind="stable").tolist():
                if covered[i] > covered.mean():
                    continue
                config = _configuration(i, last, sizes, capacity)
                amount = min(counts[j] / k for j, k in config.items()) / 2
                summed[tuple(sorted(config.items()))] += amount
                for j, k in config.items():
                    covered[j] += amount * k / counts[j]
        scale = max(covered.min(), 1e-9)
        # fullest configurations first, each as often as the items left allow
        fill = lambda config: sum(int(sizes[j]) * k for j, k in config)
        for config, amount in sorted(summed.items(), key=lambda c: (-fill(c[0]), -c[1], c[0])):
            times = min([int(amount / scale), *(left[int(sizes[j])] // k for j, k in config)])
            if times > 0:
                items = {int(sizes[j]): k for j, k in config}
                found.append((items, times))
                for size, k in items.items():
                    left[size] -= k * times
    return found + _best_fit(left, capacity)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing on a histogram: equal sequences are handled as one entry."""
    opened: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    for size in sorted((s for s, n in left.items() if n > 0), reverse=True):
        n = left[size]
        while n:
            room = next((r for r in range(size, capacity) if opened.get(r)), None)
            if room is None:
                per = min(n, capacity // size)
                opened[capacity - per * size].append(({size: per}, n // per))
                n %= per
                continue
            items, times = opened[room].pop()
            per = min(n, room // size)
            used = min(times, n // per)
            if times > used:
                opened[room].append((items, times - used))
            opened[room - per * size].append(({**items, size: items.get(size, 0) + per}, used))
            n -= per * used
    return [entry for entries in opened.values() for entry in entries]


def _places(found: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first number of a piece, first sequence, pieces per
    sequence, offset), by the first number."""
    rows, numbered, sequence = defaultdict(list), Counter(), 0
    for items, times in found:
        offset = 0
        for size, per in items.items():
            rows[size].append((numbered[size], sequence, per, offset))
            numbered[size] += per * times
            offset += per * size
        sequence += times
    return {size: np.array(own, np.int64) for size, own in rows.items()}


def _numbered(cut: DataFrame) -> DataFrame:
    """Pieces with ``nth``: their number from 0 among the pieces of their length.

    A length may hold most rows, so each is numbered in runs of hashed rows."""
    runs = max(1, cut.count() // RUN_ROWS + 1)
    keys = [c for c in cut.columns if c != "ids_crc32"]
    marked = cut.withColumn("__run", F.pmod(F.xxhash64("ids_crc32", "piece", F.monotonically_increasing_id()), F.lit(runs)))
    marked = reuse(marked, "packing-runs")
    before = (
        marked.groupBy("length", "__run")
        .count()
        .select(
            "length",
            "__run",
            (F.sum("count").over(Window.partitionBy("length").orderBy("__run")) - F.col("count")).alias("__before"),
        )
    )
    within = F.row_number().over(Window.partitionBy("length", "__run").orderBy(*[F.col(f"`{k}`") for k in keys[-4:]]))
    return marked.withColumn("__within", within).join(before, ["length", "__run"]).withColumn(
        "nth", F.col("__before") + F.col("__within") - 1
    )


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``, gapless within each sequence."""
    cut = reuse(without(cut, ["sequence_id", "offset", "nth"]), "pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    shared = cut.sparkSession.sparkContext.broadcast(_places(configurations(histogram, capacity)))
    numbered = _numbered(cut).select(*[F.col(f"`{c}`") for c in cut.columns], "nth")
    schema = StructType(cut.schema.fields + [StructField(c, LongType()) for c in ("sequence_id", "offset")])

    def place(batches):
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False)
            nth = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            out = np.zeros((2, len(nth)), np.int64)
            for size in np.unique(length).tolist():
                own, at = shared.value[size], np.flatnonzero(length == size)
                row = own[np.searchsorted(own[:, 0], nth[at], side="right") - 1]
                sequence, item = np.divmod(nth[at] - row[:, 0], row[:, 2])
                out[0, at], out[1, at] = row[:, 1] + sequence, row[:, 3] + item * size
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out[0]), pa.array(out[1])], names=schema.names)

    return numbered.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of ``CAPACITY`` tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pack(pieces(docs, vocabulary or tokenizer_file("word_bpe_49k.json")))
