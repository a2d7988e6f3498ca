"""Text quality by a generalised additive model with pairwise interactions.

The score of a text is a sum of table entries: one per feature, looked up by the bin its
value falls in, and one per chosen pair of features. The tables are learned by boosting:
in each round every feature in turn gets a tree of at most three leaves on what the
others leave unexplained, which is added to its table. Then the pairs that explain most
of the rest get tables of their own.

The model is fitted on at most TRAIN_ROWS labelled texts (those with the lowest hash of
their id); only their features reach the driver. Texts are scored whole. Null and empty
texts are scored by their features like any other. Without labels every score is 0.5.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
LEARNING_RATE = 0.1
LEAST_LEAF = 20

FEATURES = (
    "characters", "words", "word_length", "longest_word", "upper_share", "digit_share", "mark_share", "symbol_share",
    "space_share", "line_length", "repeated_lines", "distinct_words", "top_word", "word_change", "sentence_length",
)

_CLASS = np.zeros((256, 5), dtype=np.int64)  # upper case, digits, marks, symbols, space
for _i, _chars in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#*$%&|<>{}[]=_~^\\/@+", b" \t\n\r\x0b\x0c")
):
    _CLASS[list(_chars), _i] = 1
_SENTENCE_END = re.compile(rb"[.!?]")


def features(text: str | None) -> list[float]:
    """The FEATURES of a whole text."""
    data = (text or "").encode("utf-8", "replace")
    words, size = data.split(), max(len(data), 1)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS / size
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        (len(data) - size * classes[4]) / n,
        np.log1p(max(map(len, words), default=0)),
        *classes.tolist(),
        np.log1p(len(data) / max(len(lines), 1)),
        1 - len(set(lines)) / max(len(lines), 1),
        len(counts) / n**0.8,  # longer texts repeat more of their words
        max(counts.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        n / (1 + len(_SENTENCE_END.findall(data))),
    ]


def _bins(values: np.ndarray, parts: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, parts + 1)[1:-1]))


def _shallow_tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step for each bin: bins in at most ``leaves`` runs, split where it explains most."""
    cuts = [0, len(slope)]
    sums = [np.append(0, np.cumsum(x)) for x in (slope, weight, rows)]
    gain = lambda a, b: (sums[0][b] - sums[0][a]) ** 2 / (sums[1][b] - sums[1][a] + 1)
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            at = at[(sums[2][at] - sums[2][a] >= LEAST_LEAF) & (sums[2][b] - sums[2][at] >= LEAST_LEAF)]
            if len(at):
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (float(gains.max()), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    steps = np.zeros(len(slope))
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = (sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a] + 1)
    return steps


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of feature values."""
        total = np.full(len(values), self.start)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], values[:, i], "right")]
        if self.pairs:
            coarse = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.pair_edges)]
            for (i, j), table in self.pairs.items():
                total += table[coarse[i], coarse[j]]
        return _logistic(total)


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables by boosting one feature, then one pair, after the other."""
    if len(labels) == 0:
        return AdditiveModel()
    share = np.clip(labels.mean(), 0.001, 0.999)
    model = AdditiveModel(start=float(np.log(share / (1 - share))))
    width = values.shape[1]
    model.edges = [_bins(values[:, i], BINS) for i in range(width)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    spots = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(model.edges)]
    rows = [np.bincount(s, minlength=len(t)) for s, t in zip(spots, model.tables)]
    total = np.full(len(labels), model.start)
    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            chance = _logistic(total)
            slope = np.bincount(spots[i], labels - chance, len(table))
            weight = np.bincount(spots[i], chance * (1 - chance), len(table))
            step = LEARNING_RATE * _shallow_tree(slope, weight, rows[i])
            table += step
            total += step[spots[i]]
    model.pair_edges = [_bins(values[:, i], PAIR_BINS) for i in range(width)]
    coarse = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(model.pair_edges)]

    def unexplained(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chance = _logistic(total)
        spot = coarse[i] * (PAIR_BINS + 1) + coarse[j]
        size = (PAIR_BINS + 1) ** 2
        return spot, np.bincount(spot, labels - chance, size), np.bincount(spot, chance * (1 - chance), size)

    def gain(pair: tuple[int, int]) -> float:
        _, slope, weight = unexplained(*pair)
        return float((slope**2 / (weight + 1)).sum())

    chosen = sorted(combinations(range(width), 2), key=gain, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS + 1, PAIR_BINS + 1)) for pair in chosen}
    for _ in range(ROUNDS // 5):
        for pair, table in model.pairs.items():
            spot, slope, weight = unexplained(*pair)
            step = LEARNING_RATE * slope / (weight + 5)
            table += step.reshape(table.shape)
            total += step[spot]
    return model


def add_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``features`` (array of double) of each whole text."""

    @F.arrow_udf("array<double>")
    def featured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return df.withColumn("features", featured(F.col(text)))


def fit_on(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality") -> AdditiveModel:
    """Fit on at most TRAIN_ROWS of the labelled rows; rows without an id or label are left out."""
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
        .select(F.col(id_col), F.col(label).cast("double").alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col, "_label")
        .limit(TRAIN_ROWS)
    )
    known = df.select(id_col, text).join(F.broadcast(sample), id_col)
    rows = add_features(known, text).select(id_col, "_label", "features").collect()
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    return fit(np.array([r[2] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows]))


def score(df: DataFrame, model: AdditiveModel, text: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: higher where label 1 is likelier."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        values = np.array([features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(shared.value.scores(values))

    return df.withColumn(score_col, scored(F.col(text)))


def held_out(id_col: Column) -> Column:
    """Every third id, by checksum, is kept from training to measure the model."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 == 1
