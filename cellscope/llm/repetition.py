"""Quality rules on repetition inside a text, from a suffix array over its words.

The suffixes of a text are sorted by doubling the compared length, then the common
prefixes of neighbours give, for every word, the longest passage from there on that
also starts elsewhere in the text. The union of these passages is what the text
repeats. Many texts share one array: a word counts as equal only within its text.

Null and empty texts have no words and fail the base rules. Repeated rows are judged
alike; the length of a text is not limited.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base rules: fewest words, words in a counted passage, most repeated words in 100.
MIN_WORDS = 20
PASSAGE_WORDS = 8
MAX_REPEATED_PERCENT = 30
# Rules on maximal repeats: most repeated words in 100 and the longest repeated passage,
# in words and as a share of the text (a long text may quote itself once).
MAX_COVERED_PERCENT = 25
MAX_REPEAT_WORDS = 60
MAX_REPEAT_PERCENT = 10
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
# Words that share one suffix array.
BLOCK_WORDS = 400_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def longest_repeats(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest passage from it that starts elsewhere too.

    codes: numbers that are equal for equal words of the same text only.
    ends: for every word, the index after the last word of its text.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(codes, kind="stable")
    new = np.ones(n, dtype=bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    rank = np.empty(n, dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels = [rank]
    tied = ~(new & np.append(new[1:], True))
    places, length = np.flatnonzero(tied), 1
    while len(places):
        # Only suffixes that still tie are compared over twice the length.
        suffixes = order[places]
        ahead = suffixes + length
        behind = np.where(ahead < ends[suffixes], rank[np.minimum(ahead, n - 1)], -1)
        keys = rank[suffixes].astype(np.int64) * (n + 1) + behind + 1
        by = np.argsort(keys, kind="stable")
        keys, suffixes = keys[by], suffixes[by]
        order[places] = suffixes
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        levels.append(rank)
        places = places[~(new & np.append(new[1:], True))]
        length *= 2
    # Common prefix of each suffix and the one sorted before it, longest powers first.
    one, two = order[:-1], order[1:]
    pairs = np.flatnonzero(levels[0][one] == levels[0][two])
    one, two = one[pairs], two[pairs]
    shared = np.zeros(len(pairs), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = one + shared, two + shared
        inside = (a < ends[one]) & (b < ends[two])
        same = levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)]
        shared += (inside & same) << level
    longest = np.zeros(n, dtype=np.int64)
    longest[two] = shared
    longest[one] = np.maximum(longest[one], shared)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of at least so many words."""
    starts = np.flatnonzero(longest >= least)
    steps = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + longest[starts], -1)
    return np.cumsum(steps[:-1]) > 0


def _repeated_lines(data: bytes) -> int:
    seen: set[bytes] = set()
    repeats = 0
    for line in data.split(b"\n"):
        if line.strip():
            repeats += line in seen
            seen.add(line)
    return repeats


def measure(texts: list[str]) -> np.ndarray:
    """One row of MEASURES for each text."""
    out = np.zeros((len(texts), len(MEASURES)), dtype=np.int64)
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes, sizes = [], []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        words = data.split()
        out[i, :4] = (
            len(words),
            len(text) - sum(map(text.count, SPACES)),
            sum(map(text.count, SYMBOLS)),
            _repeated_lines(data),
        )
        codes.append(np.array([*map(number.__getitem__, words)], dtype=np.int64) + (i << 32))
        sizes.append(len(words))
    ends = np.cumsum(sizes)
    longest = longest_repeats(np.concatenate(codes), np.repeat(ends, sizes))
    repeated = np.append(0, np.cumsum(covered(longest, PASSAGE_WORDS)))
    for i, (end, size) in enumerate(zip(ends, sizes)):
        if size:
            out[i, 4:] = repeated[end] - repeated[end - size], longest[end - size : end].max()
    return out


def _blocks(texts: pa.Array):
    """Texts in lists of about BLOCK_WORDS words."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size > 6 * BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def measure_repetition(df: DataFrame, text: str = "text", measures: str = "measures") -> DataFrame:
    """Add ``measures``, a struct of the MEASURES of each whole text."""

    @F.arrow_udf("struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *map(measure, _blocks(texts))])
        return pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(rows.T)], names=list(MEASURES))

    return df.withColumn(measures, measured(F.col(text)))


def apply_quality_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures and the verdicts ``base_failed`` and ``kept``.

    The base rules ask for MIN_WORDS words and at most MAX_REPEATED_PERCENT of them in
    repeated passages of PASSAGE_WORDS. A text is kept if it also stays within the limits
    on all it repeats and on its longest repeat. Earlier columns of these names are replaced.
    """
    words, repeated, longest = F.col("n_words"), F.col("n_repeat_words"), F.col("longest_repeat")
    # Whole rows stay in one column, so that none of their names can clash with ours.
    rows = df.drop(*MEASURES, "base_failed", "kept").select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        measure_repetition(rows)
        .select("row", "measures.*")
        .withColumn("base_failed", (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (100 * repeated <= MAX_COVERED_PERCENT * words)
            & ((longest <= MAX_REPEAT_WORDS) | (100 * longest <= MAX_REPEAT_PERCENT * words)),
        )
        .select("row.*", *MEASURES, "base_failed", "kept")
    )
