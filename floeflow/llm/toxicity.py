"""Toxicity scores from a subsequence string-kernel support vector machine.

The kernel compares two words by the runs of three to five letters they share in
order, with a skipped letter allowed at a discount, so ``idiot``, ``id-iot``, ``idxiot`` and
``i d i o t`` stay close to each other.  A sentence is as toxic as its worst word,
a document as its two worst sentences' words.

Training uses a bounded sample of labelled documents.  Their sentences are labelled
by rounds: all words of clean sentences are negative examples; of each toxic
document the words that look worst so far are positive.  Each round places
landmark words, maps words to the Nyström space of the kernel and solves a linear
machine there.  Because that machine is linear in the shared subsequences, it folds
into one table of their weights (``TABLE_SIZE`` entries, whatever the sample), and
scoring a text takes time in proportion to its length.

Defined results: null and empty texts score like a text without any word; repeated
rows score equally; a column named like an output column is replaced.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.llm.common import annotate, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DROPPED = 255
#: Places of a subsequence's letters from its first one; each skipped letter costs DECAY.
PATTERNS = (
    (0, 1, 2), (0, 1, 3), (0, 2, 3),
    (0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4),
    (0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 2, 4, 5), (0, 1, 3, 4, 5), (0, 2, 3, 4, 5),
)
DECAY = 0.5
#: Subsequences are numbered by a hash below this power of two.
TABLE_SIZE = 1 << 20
#: Scores from here on are reported as toxic.
THRESHOLD = 0.3
#: Bounds of the training sample, in documents of each label.
MAX_TOXIC, MAX_CLEAN = 2500, 4000
WORST = 2
#: Scoring needs some fifty bytes for each character at work.
SCORED_BYTES = 1_000_000


def _symbol_table() -> np.ndarray:
    """Symbol of every code point of the basic plane: 0 for white space, 1..26 for
    a..z, 27..31 for other letters and digits, DROPPED for punctuation."""
    out = np.full(65536, DROPPED, np.uint8)
    for cp in range(65536):
        c = chr(cp)
        if "a" <= c <= "z":
            out[cp] = cp - 96
        elif c.isspace():
            out[cp] = 0
        elif c.isalnum():
            out[cp] = 27 + cp % 5
    return out


def symbols(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, words led by a 0, and each symbol's text.

    Punctuation inside words is dropped and runs of single letters are joined."""
    lowered = [t.lower() for t in texts]
    joined = "  " + "  ".join(lowered) + "  "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sym = codes[np.minimum(points, 65535)]
    at = np.flatnonzero(sym != DROPPED)
    sym = sym[at]
    space = sym == 0
    alone = np.zeros(len(sym), bool)
    alone[1:-1] = ~space[1:-1] & space[:-2] & space[2:]
    joins = np.zeros(len(sym), bool)
    joins[1:-1] = space[1:-1] & alone[:-2] & alone[2:]
    sym, at = sym[~joins], at[~joins]
    starts = np.cumsum([2] + [len(t) + 2 for t in lowered[:-1]])
    return sym, np.maximum(np.searchsorted(starts, at, side="right") - 1, 0)


def _discount(places: tuple[int, ...]) -> float:
    return DECAY ** (places[-1] + 1 - len(places))


def _mass(length: np.ndarray) -> np.ndarray:
    """Norm of a word of so many symbols (its leading 0 included) that repeats no
    subsequence; kernel values are divided by it."""
    total = np.zeros(len(length), np.float32)
    for places in PATTERNS:
        total += _discount(places) ** 2 * np.maximum(length - places[-1], 0)
    return np.sqrt(np.maximum(total, 1.0))


def _subsequences(sym: np.ndarray, word: np.ndarray):
    """For each pattern: its discount, which first places keep it inside one word, and
    the subsequences' numbers."""
    wide = sym.astype(np.uint32) + np.uint32(1)
    for places in PATTERNS:
        n = len(sym) - places[-1]
        if n > 0:
            number = wide[:n].copy()
            for p in places[1:]:
                number *= np.uint32(0x9E3779B1)
                number += wide[p : p + n]
            number ^= number >> np.uint32(15)
            yield _discount(places), word[:n] == word[places[-1] :], number & np.uint32(TABLE_SIZE - 1)


def word_margins(sym: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Margin of every word (by the place of its leading 0), and those places."""
    word = np.cumsum(sym == 0, dtype=np.int32) - 1
    total = np.zeros(len(sym), np.float32)
    for scale, inside, number in _subsequences(sym, word):
        total[: len(number)] += scale * weights[number] * inside
    starts = np.flatnonzero(sym == 0)
    return np.add.reduceat(total, starts) / _mass(np.diff(np.append(starts, len(sym)))), starts


def worst_margins(texts: list[str], weights: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ``WORST`` greatest word margins of each text, greatest first (-1 if none)."""
    out = np.full((len(texts), WORST), -1.0, np.float64)
    if not texts:
        return out
    sym, owner = symbols(texts, codes)
    margins, starts = word_margins(sym, weights)
    real = np.diff(np.append(starts, len(sym))) > 1
    margins, owners = margins[real], owner[np.minimum(starts[real] + 1, len(sym) - 1)]
    for k in range(WORST):
        if not len(margins):
            break
        first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        top = np.maximum.reduceat(margins, first)
        out[owners[first], k] = np.maximum(top, -1.0)
        span = np.repeat(top, np.diff(np.append(first, len(margins))))
        # take out one word that reaches the top of its text
        hits = np.flatnonzero(margins >= span)
        hits = hits[np.append(True, owners[hits[1:]] != owners[hits[:-1]])]
        rest = np.ones(len(margins), bool)
        rest[hits] = False
        margins, owners = margins[rest], owners[rest]
    return out


@dataclass
class Model:
    """Subsequence weights of the folded machine; logistic weights of a text's worst margins."""

    weights: np.ndarray
    scale: np.ndarray

    def scores(self, texts: list[str], codes: np.ndarray) -> np.ndarray:
        z = worst_margins(texts, self.weights, codes) @ self.scale[:-1] + self.scale[-1]
        return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of the words: word number, subsequence number, value."""
    sym = np.frombuffer(b"".join(b"\0" + w for w in words) + b"\0", np.uint8)
    word = np.cumsum(sym == 0, dtype=np.int32) - 1
    length = np.diff(np.flatnonzero(sym == 0))
    norm = _mass(length)
    rows, cols, values = [], [], []
    for scale, inside, number in _subsequences(sym, word):
        at = np.flatnonzero(inside & (word[: len(number)] < len(words)))
        rows.append(word[at])
        cols.append(number[at])
        values.append(scale / norm[word[at]])
    return np.concatenate(rows), np.concatenate(cols), np.concatenate(values).astype(np.float32)


class Landmarks:
    """Landmark words as columns over the subsequences that occur in any of them."""

    def __init__(self, words: list[bytes]):
        rows, cols, values = _features(words)
        self.known, at = np.unique(cols, return_inverse=True)
        self.columns = np.zeros((len(self.known) + 1, len(words)), np.float32)  # the last row stays 0
        np.add.at(self.columns, (at, rows), values)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Kernel values of words (rows) against the landmarks."""
        parts = [np.zeros((0, self.columns.shape[1]), np.float32)]
        for begin in range(0, len(words), 200):
            part = words[begin : begin + 200]
            rows, cols, values = _features(part)
            at = np.minimum(np.searchsorted(self.known, cols), len(self.known) - 1)
            hit = np.flatnonzero(self.known[at] == cols)
            hit = hit[np.argsort(rows[hit], kind="stable")]
            rows, at, values = rows[hit], at[hit], values[hit]
            out = np.zeros((len(part), self.columns.shape[1]), np.float32)
            if len(rows):
                first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                out[rows[first]] = np.add.reduceat(self.columns[at] * values[:, None], first, axis=0)
            parts.append(out)
        return np.concatenate(parts)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Weights of all subsequences for a sum over landmarks."""
        weights = np.zeros(TABLE_SIZE, np.float32)
        weights[self.known] = self.columns[:-1] @ coefficients
        return weights


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the active rows."""
    w = np.zeros(x.shape[1])
    active = np.ones(len(y), bool)
    for _ in range(20):
        xa = x[active]
        xc = xa * cost[active, None].astype(x.dtype)
        w = np.linalg.solve((xc.T @ xa).astype(float) + ridge * np.eye(x.shape[1]), xc.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all() or not now.any():
            break
        active = now
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression with a constant, by Newton steps."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[str], toxic: list[int], rounds: int = 4, n_landmarks: int = 384) -> Model:
    """Fit the machine to labelled texts (see the module's description)."""
    codes, rng = _symbol_table(), np.random.default_rng(7)
    y = np.asarray(toxic, int)
    if len(y) == 0 or y.min() == y.max():
        share = float(y.mean()) if len(y) else 0.0
        constant = np.log((share * len(y) + 0.5) / ((1 - share) * len(y) + 0.5))
        return Model(np.zeros(TABLE_SIZE, np.float32), np.append(np.zeros(WORST), constant))
    # every fourth text of each label only calibrates the logistic weights
    rank = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y == 0))
    held = rank % 4 == 0
    calibration, held_labels = [t for t, h in zip(texts, held) if h], y[held]
    if len(set(held_labels.tolist())) < 2:
        calibration, held_labels = texts, y
    else:
        texts, y = [t for t, h in zip(texts, held) if not h], y[~held]
    # how much oftener toxic documents hold a subsequence than clean ones is a first guess
    held = np.zeros((2, TABLE_SIZE), np.float32)
    clean_set: set[bytes] = set()
    toxic_bags: list[list[bytes]] = []
    for text, label in zip(texts, y):
        bag = sorted({w for w in symbols([text], codes)[0].tobytes().split(b"\0") if len(w) > 1})
        if bag:
            held[label, np.unique(_features(bag)[1])] += 1
            if label:
                toxic_bags.append(bag)
            else:
                clean_set.update(bag)
    clean_words = sorted(clean_set)
    n = np.bincount(y, minlength=2)
    odds = np.log((held[1] + 0.5) / (n[1] + 1)) - np.log((held[0] + 0.5) / (n[0] + 1))
    weights = np.where(held.sum(0) > 1, odds, 0).astype(np.float32)

    def margins(words: list[bytes]) -> np.ndarray:
        parts = [words[at : at + 20_000] for at in range(0, len(words), 20_000)]
        joined = (np.frombuffer(b"".join(b"\0" + w for w in part), np.uint8) for part in parts)
        return np.concatenate([np.zeros(0, np.float32), *(word_margins(sym, weights)[0] for sym in joined)])

    # a word that several toxic documents share and no clean one has is likelier the cause
    shared = Counter(w for bag in toxic_bags for w in bag)
    for _ in range(rounds):
        positive: set[bytes] = set()
        for bag in toxic_bags:
            suspects = [w for w in bag if w not in clean_set]
            likely = margins(suspects) + 2 * np.log([shared[w] for w in suspects])
            order = np.argsort(-likely, kind="stable")
            positive |= {suspects[i] for i in order[:WORST]}
        good = sorted(positive) or sorted(shared)
        if clean_words:
            hardest = np.argsort(-margins(clean_words), kind="stable")[:6000]
            chosen = set(hardest) | set(rng.integers(0, len(clean_words), 14000))
            bad = [clean_words[i] for i in sorted(chosen)]
            near = [clean_words[i] for i in hardest[: n_landmarks // 4]]
        else:
            bad, near = [], []
        pick = lambda words, k: [words[i] for i in rng.permutation(len(words))[:k]]
        marks = sorted({*pick(good, n_landmarks // 2), *near, *pick(bad, n_landmarks // 4)})
        landmarks = Landmarks(marks)
        values, vectors = np.linalg.eigh((landmarks.columns.T @ landmarks.columns).astype(float))
        keep = values > 1e-4 * values.max()
        root = vectors[:, keep] / np.sqrt(values[keep])
        x = landmarks.kernel(good + bad) @ root.astype(np.float32)
        target = np.append(np.ones(len(good)), -np.ones(len(bad)))
        cost = np.where(target > 0, len(bad) / max(1, len(good)) / 4 + 1, 1.0)
        x = np.column_stack([x, np.ones(len(x), np.float32)])
        solved = _squared_hinge(x, target, cost, 1.0)
        weights = landmarks.fold(root @ solved[:-1])
    worst = [worst_margins([text], weights, codes) for text in calibration]
    return Model(weights, _logistic(np.concatenate(worst), held_labels))


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> Model:
    """Train on a bounded sample of the labelled documents, drawn by a hash of the id.

    ``labels`` carries doc_id and toxic; rows with a null in either take no part."""
    known = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    sample = known.filter("toxic = 1").orderBy(order, "doc_id").limit(max_toxic).unionByName(
        known.filter("toxic = 0").orderBy(order, "doc_id").limit(max_clean)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").toPandas()
    ).sort_values(["doc_id", "text"])
    return train([t or "" for t in rows["text"]], [int(v) for v in rows["toxic"]])


def score(docs: DataFrame, model: Model, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) of each whole text in column ``into``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.scale))

    def setup():
        own, codes = Model(*shared.value), _symbol_table()
        return lambda texts: {into: own.scores(texts, codes)}

    return annotate(docs, text_col, f"`{into}` double", setup, SCORED_BYTES)


def is_held_out() -> F.Column:
    """Rows whose labels training never sees: a quarter, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document; trained on the labels that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit(docs, labels.filter(~is_held_out()))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_clean(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return score(docs, model, into="__score").filter(F.col("__score") < threshold).drop("__score")
