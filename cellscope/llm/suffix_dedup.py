"""Removal of long passages that occur more than once anywhere in the corpus.

A byte goes if a string of WINDOW bytes over it also starts anywhere else. Comparing the
suffix at every byte of a large corpus would shuffle many times its size, so suffixes are
sampled by content: every window has an anchor, the short string with the lowest hash in
it, and equal windows have equal anchors at equal places. Neighbouring windows share an
anchor; together they are its context.

1. Contexts are dealt out by anchor, and each task keeps them in a logarithmic family of
   sorted arrays: a new batch is sorted, merge-scanned against the levels there are, and
   levels of about one size merge. A context that comes again is repeated as a whole.
2. Where one anchor has different contexts, their texts are fetched and the windows in
   them go through the same kind of index, one suffix per byte, cut at WINDOW bytes.
3. Each document loses the union of its repeated windows.

Arrays are sorted by 64-bit fingerprints of the suffixes, since only equality over
WINDOW bytes matters. An index holds each string once, however often it occurs.

Texts count as UTF-8 bytes; null texts are empty. Windows never cross documents. Rows
that repeat count as documents of their own, so all their long strings go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import fresh_output_dir

WINDOW = 200
ANCHOR = 40
# Bytes hashed at once; places in a block must fit PLACE_BITS.
BLOCK_BYTES = 4_000_000
PLACE_BITS = 24

_draw = np.random.default_rng(42)
_BYTE = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_draw.integers(1, 1 << 62)) * 2 + 1
_SPREAD = np.uint64(0xD6E8FEB86659FD93)

ENTRY = np.dtype(
    [("print", "u8"), ("anchor", "i8"), ("doc", "i8"), ("first", "i8"), ("windows", "i4"), ("seen", "?")]
)


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _SPREAD
    return h ^ (h >> np.uint64(29))


class BlockHash:
    """Hashes of any substrings of a block, from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.undo = self._powers(pow(_BASE, -1, 1 << 64), n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE[data] * self._powers(_BASE, n)[:-1], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    def of(self, starts, ends) -> np.ndarray:
        return _spread((self.sums[ends] - self.sums[starts]) * self.undo[starts])


def sample_suffixes(data: np.ndarray, sizes: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(document, first window, windows, anchor hash, context hash) of every anchor's windows.

    data: the bytes of several documents; sizes: the length of each.
    """
    starts = np.cumsum(sizes) - sizes
    n = len(data) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    hashes = BlockHash(data)
    places = np.arange(len(data) - anchor + 1)
    prints = hashes.of(places, places + anchor)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    low = (prints & ~mask) | places.astype(np.uint64)
    # The lowest value in every run of ``width`` places, by doubling.
    width, done = window - anchor + 1, 1
    while 2 * done <= width:
        low = np.minimum(low[:-done], low[done:])
        done *= 2
    chosen = (np.minimum(low[:n], low[width - done :][:n]) & mask).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)
    long = sizes >= window
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, (starts + sizes)[long] - window + 1, -1)
    inside = np.cumsum(inside)[:n] > 0
    joined = inside[1:] & inside[:-1] & (chosen[1:] == chosen[:-1])
    first = np.flatnonzero(inside & ~np.append(False, joined))
    last = np.flatnonzero(inside & ~np.append(joined, False))
    document = np.searchsorted(starts + sizes, first, "right")
    context = hashes.of(first, last + window)
    return document, first - starts[document], last - first + 1, prints[chosen[first]].view(np.int64), context


class SuffixLevels:
    """Sorted arrays of distinct suffixes whose sizes grow geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Take in a batch of entries; returns all entries, new or old, first found repeated now."""
        if not len(batch):
            return batch
        batch = batch[np.argsort(batch["print"], kind="stable")]
        new = np.ones(len(batch), bool)
        new[1:] = batch["print"][1:] != batch["print"][:-1]
        batch["seen"] = ~(new & np.append(new[1:], True))
        found = [batch[batch["seen"]]]
        batch = batch[new]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["print"], batch["print"]), len(level) - 1)
            same = level["print"][at] == batch["print"]
            older = at[same]
            found += [level[older[~level["seen"][older]]], batch[same & ~batch["seen"]]]
            level["seen"][older] = True
            batch = batch[~same]
        if len(batch):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            both = np.concatenate([self.levels.pop(), self.levels.pop()])
            self.levels.append(both[np.argsort(both["print"], kind="stable")])
        return np.concatenate(found)

    def all(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, ENTRY), *self.levels])


def _blocks(texts: pa.Array, docs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, sizes, document keys, offsets) of about BLOCK_BYTES; longer texts are cut with overlap."""
    parts: list[bytes] = []
    keys: list[int] = []
    offsets: list[int] = []
    held = 0

    def block():
        return np.frombuffer(b"".join(parts), np.uint8), np.array([*map(len, parts)]), np.array(keys), np.array(offsets)

    for text, key in zip(texts, docs.tolist()):
        data = text.as_py()
        for at in range(0, max(len(data) - WINDOW + 1, 0), BLOCK_BYTES):
            parts.append(data[at : at + BLOCK_BYTES + WINDOW - 1])
            keys.append(key)
            offsets.append(at)
            held += len(parts[-1])
            if held >= BLOCK_BYTES:
                yield block()
                parts, keys, offsets, held = [], [], [], 0
    if parts:
        yield block()


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns.values()], names=list(columns))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, sizes, keys, offsets in _blocks(batch["data"], batch["doc"].to_numpy()):
            document, first, windows, anchor, context = sample_suffixes(data, sizes)
            yield _batch(
                anchor=anchor, context=context.view(np.int64), doc=keys[document],
                first=first + offsets[document], windows=windows.astype(np.int32),
            )


def _repeated_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = SuffixLevels()
    for batch in batches:
        entries = np.zeros(len(batch), ENTRY)
        entries["print"] = batch["context"].to_numpy().view(np.uint64)
        for name in ("anchor", "doc", "first", "windows"):
            entries[name] = batch[name].to_numpy()
        found = index.add(entries)
        yield _found(found, False)
    rest = index.all()
    rest = rest[np.argsort(rest["anchor"], kind="stable")]
    if len(rest):
        same = rest["anchor"][1:] == rest["anchor"][:-1]
        yield _found(rest[np.append(False, same) | np.append(same, False)], True)


def _found(entries: np.ndarray, compare: bool) -> pa.RecordBatch:
    columns = {name: entries[name] for name in ("anchor", "doc", "first", "windows")}
    return _batch(**columns, compare=np.full(len(entries), compare))


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = SuffixLevels()
    for batch in batches:
        sizes = np.array([len(d.as_py()) for d in batch["data"]], np.int64)
        if not len(sizes):
            continue
        data = np.frombuffer(b"".join(d.as_py() for d in batch["data"]), np.uint8)
        windows = sizes - WINDOW + 1
        row = np.repeat(np.arange(len(sizes)), windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = (np.cumsum(sizes) - sizes)[row] + place
        entries = np.zeros(len(row), ENTRY)
        entries["print"] = BlockHash(data).of(start, start + WINDOW)
        entries["doc"] = batch["doc"].to_numpy()[row]
        entries["first"] = batch["first"].to_numpy()[row] + place
        found = index.add(entries)
        if not len(found):
            continue
        found = found[np.lexsort((found["first"], found["doc"]))]
        # Runs of neighbouring windows become one row.
        joined = (found["doc"][1:] == found["doc"][:-1]) & (found["first"][1:] <= found["first"][:-1] + 1)
        begin = np.flatnonzero(~np.append(False, joined))
        end = np.flatnonzero(~np.append(joined, False))
        first = found["first"][begin]
        yield _batch(doc=found["doc"][begin], first=first, windows=(found["first"][end] - first + 1).astype(np.int32))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc, first, windows): runs of repeated windows, for rows (doc, data) of keys and bytes."""
    contexts = (
        texts.where(F.length("data") >= WINDOW)
        .mapInArrow(_sampled, "anchor long, context long, doc long, first long, windows int")
        .repartition("anchor")
        .mapInArrow(_repeated_contexts, "anchor long, doc long, first long, windows int, compare boolean")
    )
    # Both uses below read what was written, so the index is built once.
    folder = fresh_output_dir(texts.sparkSession, "repeated-contexts")
    contexts.write.parquet(folder)
    contexts = texts.sparkSession.read.parquet(folder)
    doubtful = (
        contexts.where("compare")
        .join(texts, "doc")
        .select("anchor", "doc", "first", F.substring("data", F.col("first").cast("int") + 1, F.col("windows") + (WINDOW - 1)).alias("data"))
        .repartition("anchor")
        .mapInArrow(_repeated_windows, "doc long, first long, windows int")
    )
    return contexts.where("NOT compare").select("doc", "first", "windows").union(doubtful)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (binary, the bytes that stay) and ``removed`` (start and end of each cut, in bytes).

    Earlier columns of these names are replaced.
    """
    # Whole rows stay in one column, so that none of their names can clash with ours.
    keyed = df.drop("kept", "removed").select(
        F.struct("*").alias("row"), F.xxhash64(id_col, text).alias("_doc"), F.col(text).alias("text")
    )
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    spans = (
        repeated_spans(keyed.select(F.col("_doc").alias("doc"), data.alias("data")))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("first", "windows"))).alias("_runs"))
    )

    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:long,end:long>>>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, runs):
            whole, at, kept, removed = value.as_py(), 0, [], []
            for run in found.as_py() or ():
                start, end = run["first"], run["first"] + run["windows"] + WINDOW - 1
                if removed and start <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], end)
                else:
                    removed.append({"start": start, "end": end})
            for span in removed:
                kept.append(whole[at : span["start"]])
                at = span["end"]
            rows.append({"kept": b"".join([*kept, whole[at:]]), "removed": removed})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(span))]))

    joined = keyed.join(spans, F.col("_doc") == F.col("doc"), "left").withColumn("_cut", cut(data, F.col("_runs")))
    return joined.select("row.*", "_cut.kept", "_cut.removed")
