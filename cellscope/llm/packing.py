"""Packing token sequences into training windows by best-fit decreasing.

Every document is encoded whole and closed by an end id. A document longer than a window
is first cut into full windows; the rest joins the shorter documents. These pieces are
placed from the longest down, each into the open window with the least room that still
takes it. A segment tree over the possible amounts of room finds that window.

A task packs its documents in groups of GROUP_TOKENS, so its memory is bounded and no
token is shuffled; only the last windows of a group can stay partly empty. Each task
numbers its own windows. Tiny input partitions should be coalesced first.

Null and empty texts are one piece of only the end id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.byte_bpe import Memo, split_pattern_for

WINDOW = 2048
END_ID = 1
GROUP_TOKENS = 8_000_000

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoomTree:
    """Open windows by the room they have left; finds the tightest fit in log time."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, step: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += step
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.open[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.counts[node]:
            # Up to the first subtree on the right that has a window, then down its left side.
            while node & (node + 1) and not (node % 2 == 0 and self.counts[node + 1]):
                node >>= 1
            if not node & (node + 1):
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()


def place(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, int]:
    """(window number, offset) of each piece, and how many windows there are."""
    tree = RoomTree(window)
    number, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found = window, used
            used += 1
        room, number[i] = found
        offset[i] = window - room
        if room > length:
            tree.add(room - length, int(number[i]))
    return number, offset, used


def _bytes_of_chars() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _piece_ids(vocabulary: str) -> Memo:
    """Packed ids of each piece that is encoded separately, remembered."""
    model = json.loads(vocabulary)
    special = {t["id"] for t in model["added_tokens"]}
    chars = _bytes_of_chars()
    ranks = {bytes(map(chars.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return Memo(lambda piece: np.array(encoding.encode_ordinary(piece), dtype="<u4").tobytes())


def _placed(docs: list[tuple[int, bytes]], window: int, first: int) -> tuple[dict[str, list], int]:
    """The pieces of documents (row number, packed ids) with their places."""
    row, start, ids, total = [], [], [], []
    for number, packed in docs:
        for at in range(0, len(packed), 4 * window):
            row.append(number)
            start.append(at // 4)
            ids.append(packed[at : at + 4 * window])
            total.append(len(packed) // 4)
    lengths = np.array([len(i) // 4 for i in ids], dtype=np.int64)
    sequence, offset, used = place(lengths, window)
    columns = {"start": start, "length": lengths, "ids": ids, "doc_tokens": total}
    return columns | {"sequence_id": sequence + first, "offset": offset, "row": row}, used


def pack(
    df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: id, start, length, ids (packed uint32), doc_tokens, sequence_id, offset."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = df.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_ids(vocabulary.value)
        used = TaskContext.get().partitionId() << 40
        docs: list[tuple[int, bytes]] = []
        names: list[pa.Array] = []
        held = rows = 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal used, held, rows
            columns, windows = _placed(docs, window, used)
            used += windows
            ids = pa.chunked_array(names).take(pa.array(columns.pop("row"), pa.int64())).combine_chunks()
            yield pa.RecordBatch.from_pydict({id_col: ids} | columns)
            docs.clear()
            names.clear()
            held = rows = 0

        for batch in batches:
            names.append(batch.column(0))
            for value in batch.column(1):
                whole = value.as_py() or ""
                ids = b"".join(map(pieces.__getitem__, split_pattern_for(whole).findall(whole))) + end
                docs.append((rows, ids))
                rows += 1
                held += len(ids) // 4
            if held >= GROUP_TOKENS:
                yield from close()
        if docs:
            yield from close()

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text).mapInArrow(packed, f"`{id_col}` {kind}, {PIECES}")


def ids_checksum(ids: str = "ids"):
    """CRC-32 of a piece's packed ids."""
    return F.crc32(ids)
