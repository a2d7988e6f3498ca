"""Packing all documents into the fewest training windows, planned on their lengths.

How many pieces there are of each length is all that a packing needs to know, and that
histogram has at most one row per possible length, however many documents there are. So
the windows are planned on the driver and filled on the cluster:

1. Every document is encoded whole, closed by an end id and cut only if it is longer than
   a window. The pieces are written once, with their number among their task's pieces of
   that length.
2. A configuration says how many pieces of which lengths share a window. The linear
   program asks for the fewest windows whose configurations cover the histogram. It is
   solved by multiplicative weights: a length's price falls with the share of its pieces
   that is already covered, and dynamic programming finds the configuration worth most at
   these prices. Each is used for as many whole windows as the lengths left over allow, so
   amounts are rounded down at once, and what rounding leaves is priced again.
3. The n-th piece of a length has one place in the plan, found by binary search.

Null and empty texts are one piece of only the end id. Rows that repeat an id, or have
none, are packed like any other. Only the id column is carried along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.word_bpe import encoder_for
from cellscope.session import written

WINDOW = 4096
END_ID = 1

# Longer pieces are worth a little more than their length, so that they aren't left over.
PRICE_POWER = 1.02
# How fast a length gets cheaper as its pieces are covered, and how many lengths one
# configuration is chosen from: a fresh, evenly spread selection each time.
PRICE_FALL = 0.1
PRICED_LENGTHS = 64

# A piece's key in the plan is its length and, in the bits below, its number in that length.
NUMBER_BITS = 48


def fullest(lengths: list[int], prices: list[float], left: list[int], window: int) -> dict[int, int]:
    """The configuration of highest price: how many pieces of each length to put in a window."""
    best = np.zeros(window + 1)
    steps = []
    for length, price, n in zip(lengths, prices, left):
        # Any number of pieces up to n is a sum of these bundles.
        n, bundle = min(n, window // length), 1
        while n > 0:
            bundle = min(bundle, n)
            size = bundle * length
            with_bundle = best[: window + 1 - size] + bundle * price
            steps.append((length, bundle, with_bundle > best[size:]))
            best[size:] = np.maximum(with_bundle, best[size:])
            n -= bundle
            bundle *= 2
    room, chosen = int(best.argmax()), {}
    for length, bundle, better in reversed(steps):
        size = bundle * length
        if room >= size and better[room - size]:
            chosen[length] = chosen.get(length, 0) + bundle
            room -= size
    return chosen


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """(configuration, number of windows) pairs that hold exactly the histogram's pieces."""
    lengths = np.array(sorted(histogram, reverse=True), dtype=np.int64)
    wanted = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    left = wanted.copy()
    plan = []
    while left.any():
        open_ = np.flatnonzero(left)
        stride = -(-len(open_) // PRICED_LENGTHS)
        priced = open_[len(plan) % stride :: stride]
        prices = lengths[priced] ** PRICE_POWER * np.exp(-PRICE_FALL * (1 - left[priced] / wanted[priced]))
        chosen = fullest(lengths[priced].tolist(), prices.tolist(), left[priced].tolist(), window)
        at = np.searchsorted(-lengths, [-n for n in chosen])
        pieces = np.array(list(chosen.values()))
        windows = int((left[at] // pieces).min())
        left[at] -= windows * pieces
        plan.append((chosen, windows))
    return plan


def plan_places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (first key, first window, offset), sorted: where runs of equally long pieces go."""
    placed: dict[int, int] = {}
    rows, first = [], 0
    for chosen, windows in plan:
        offset = 0
        for length, pieces in chosen.items():
            for _ in range(pieces):
                rows.append(((length << NUMBER_BITS) + placed.get(length, 0), first, offset))
                placed[length] = placed.get(length, 0) + windows
                offset += length
        first += windows
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def encoded_pieces(df: DataFrame, tokenizer_path: str, id_col: str, text: str, window: int, end_id: int) -> DataFrame:
    """One row per piece: id, piece, start, length, ids, its task, and its number in (task, length)."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = df.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")
    columns = ["piece", "start", "length", "ids", "task", "nth"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows, owner = [], []
            for number, value in enumerate(batch.column(1)):
                packed = encoder.encode(value.as_py()) + end
                for piece, at in enumerate(range(0, len(packed), 4 * window)):
                    ids = packed[at : at + 4 * window]
                    length = len(ids) // 4
                    nth = seen[length] = seen.get(length, -1) + 1
                    rows.append((piece, at // 4, length, ids, task, nth))
                    owner.append(number)
            if rows:
                own = batch.column(0).take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_pydict({id_col: own} | dict(zip(columns, zip(*rows))), schema=pa.schema(
                    [(id_col, own.type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())]))

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids binary, task int, nth long"
    return df.select(id_col, text).mapInArrow(encoded, schema)


def pack_fewest(
    df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids, ids_crc32, sequence_id, offset.

    ``ids`` are packed unsigned 32-bit numbers. Whoever doesn't select them doesn't
    shuffle them either.
    """
    pieces = encoded_pieces(df, tokenizer_path, id_col, text, window, end_id)
    pieces = written(pieces.withColumn("ids_crc32", F.crc32("ids")), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = df.sparkSession.sparkContext.broadcast(plan_places(plan_windows(histogram, window)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, windows, offsets = places.value.T
        wanted = (length.to_numpy() << NUMBER_BITS) + number.to_numpy()
        run = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": windows[run] + wanted - keys[run], "offset": offsets[run]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["task", "length"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select(id_col, "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")
    )
