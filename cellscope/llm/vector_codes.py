"""Vector compression by product quantisation, with rounds that skip what can't change.

Vectors of whole numbers are cut into equal parts, and each part is replaced by the index
of the nearest entry in its position's codebook. The codebooks start from the vectors with
the smallest ids and are improved by Lloyd's rounds: assign every part, then replace each
entry by the mean of its parts, rounded down.

Every part keeps the exact distance to its entry. In the next round, a part whose entry
stayed as it was can only be drawn away by an entry that moved, so only those are compared.
All others are compared with the whole codebook. Equal distances go to the lower index, so
the outcome is that of comparing everything each time.

Only codebooks and their sums, whose size is fixed by the parameters, pass through the
driver. Each round writes its codes and distances next to the vectors, so a lost executor
costs no more than its tasks.

Vectors take part as ``whole_vectors`` says. The smallest id whose vector can be cut into
equal, non-empty parts sets the length; vectors of another length take no part. Of equal
ids, the smaller vector counts as first; rows without an id come last. Fewer vectors than
entries make a smaller codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.whole_vectors import matrix, whole_vector
from cellscope.session import written

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2

# Rows compared with a codebook at once.
ROWS_AT_ONCE = 4096


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all parts to all entries."""
    total = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for component, entry in zip(parts.T, entries.T):
        total += (component[:, None] - entry[None, :]) ** 2
    return total


def assign(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its distance, given those of the round before.

    ``moved`` marks the entries that have changed since; if all have, nothing is reused.
    """
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    if lost.any():
        found = _distances(parts[lost], entries)
        code[lost] = found.argmin(axis=1)
        distance[lost] = found.min(axis=1)
    active = np.flatnonzero(moved)
    held = np.flatnonzero(~lost)
    if len(active) and len(held):
        found = _distances(parts[held], entries[active])
        rival, near = active[found.argmin(axis=1)], found.min(axis=1)
        wins = (near < distance[held]) | ((near == distance[held]) & (rival < code[held]))
        code[held[wins]] = rival[wins]
        distance[held[wins]] = near[wins]
    return code, distance


def _with_codes(df: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Set ``codes`` and ``distances``, one number per part."""
    parts, width = codebooks.shape[0], codebooks.shape[2]
    fixed = df.sparkSession.sparkContext.broadcast((codebooks, moved))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, changed = fixed.value
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                vectors, codes, distances = (matrix(batch.column(c)) for c in ("vector", "codes", "distances"))
                for p in range(parts):
                    part = vectors[:, p * width : (p + 1) * width]
                    codes[:, p], distances[:, p] = assign(part, books[p], changed[p], codes[:, p], distances[:, p])
                ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
                kept = [batch.column(c) for c in batch.schema.names[:-2]]
                lists = [
                    pa.ListArray.from_arrays(ends, pa.array(codes.ravel(), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(distances.ravel(), pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([*kept, *lists], names=batch.schema.names)

    return df.mapInArrow(coded, df.schema)


def _sums(df: DataFrame, shape: tuple[int, int, int]) -> DataFrame:
    """(part, entry, position, n, total) over all parts, summed in each task first."""
    parts, entries, width = shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            slots = (matrix(batch.column("codes")) + np.arange(parts) * entries).ravel()
            np.add.at(total, slots, matrix(batch.column("vector")).reshape(-1, width))
            n += np.bincount(slots, minlength=parts * entries)
        slot, position = np.divmod(np.arange(parts * entries * width), width)
        used = n[slot] > 0
        columns = [slot[used], position[used], n[slot][used], total.ravel()[used]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["slot", "position", "n", "total"])

    partial = df.select("vector", "codes").mapInArrow(summed, "slot long, position long, n long, total long")
    return partial.groupBy("slot", "position").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )


def compress(
    df: DataFrame,
    id_col: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = ("label",),
    scale: int = SCALE,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """(rows, codebooks): id, ``keep``, codes, distances and error; codebooks by (part, entry, position).

    ``codes`` and ``distances`` are arrays with one number per part, ``error`` is the sum of
    the distances.
    """
    whole = df.select(
        F.struct(id_col, *keep).alias("row"), F.col(id_col).alias("id"), whole_vector(F.col(vector), scale).alias("vector")
    ).where((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = whole.orderBy(F.asc_nulls_last("id"), "vector").select(F.size("vector").alias("n")).first()
    length = first["n"] if first else parts
    whole = whole.where(F.size("vector") == length)
    seeds = [r["vector"] for r in whole.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).collect()]
    codebooks = np.array(seeds, np.int64).reshape(len(seeds), parts, length // parts).transpose(1, 0, 2).copy()

    none = F.array_repeat(F.lit(0), parts)
    state = whole.select("row", "vector", none.alias("codes"), none.cast("array<long>").alias("distances"))
    moved = np.ones(codebooks.shape[:2], dtype=bool)
    for _ in range(rounds):
        state = written(_with_codes(state, codebooks, moved), "vector-codes")
        means = codebooks.copy()
        for r in _sums(state, codebooks.shape).collect():
            part, entry = divmod(r["slot"], len(seeds))
            means[part, entry, r["position"]] = int(r["total"]) // r["n"]
        moved = (means != codebooks).any(axis=2)
        codebooks = means
    coded = _with_codes(state, codebooks, moved).drop("vector")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    return coded.select("row.*", "codes", "distances", error.alias("error")), codebooks


def code_hex() -> F.Column:
    """The codes as two hexadecimal digits a part."""
    return F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
