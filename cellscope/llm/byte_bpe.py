"""Byte-level BPE: whole texts to token ids and back, exactly as merging by rank would.

A piece of text is cut into tokens without replaying merges. An Aho-Corasick
automaton over the vocabulary (bytes written as Latin-1 characters) gives the
longest token at every byte. Encoding walks from the left with the longest token
and steps back to shorter ones whenever two neighbours could not stand side by
side in a merged text. Whether they can is worked out once per pair and kept.
Every byte is left for good after a bounded number of steps, so the time is
linear in the text.

Null texts count as empty and give no ids. Rows keep their other columns;
repeated rows are encoded like any other.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a worker remembers of each kind before it starts afresh, and the longest key kept.
MEMO_ENTRIES = 300_000
MEMO_KEY = 64


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from a rank file: one base64 token and its rank a line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _class_of(initial: str, last: int) -> str:
    """The characters up to ``last`` of a category (L: letters, N: numbers) as regex ranges."""
    hits = (c for c in range(last + 1) if unicodedata.category(chr(c))[0] == initial)
    parts = []
    for _, run in groupby(enumerate(hits), key=lambda x: x[1] - x[0]):
        run = [c for _, c in run]
        parts.append(f"\\U{run[0]:08x}-\\U{run[-1]:08x}")
    return "".join(parts)


# Characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

BEYOND_TABLE = re.compile("[\U00010000-\U0010ffff]")


@lru_cache(maxsize=2)
def split_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Pieces that are encoded separately: contractions, words, numbers, marks, space.

    ``last`` is the highest character that the texts hold: without the ranges beyond
    0xFFFF a character is looked up in one table, which is several times faster.
    """
    letters, numbers = _class_of("L", last), _class_of("N", last)
    return re.compile(
        f" ?[{letters}]+| ?[{numbers}]+|'(?:[stmd]|re|ve|ll)"
        f"| ?[^{SPACE}{letters}{numbers}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


def split_pattern_for(text: str) -> re.Pattern:
    """The fastest split pattern that is right for a text."""
    return split_pattern(sys.maxunicode if BEYOND_TABLE.search(text) else 0xFFFF)


class Memo(dict):
    """A dict that works out what it lacks, and starts afresh when full."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        value = self.work(key)
        if isinstance(key, int) or len(key) <= MEMO_KEY:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; built once per worker process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.token_bytes = [b""] * self.size
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.lengths = [len(t) for t in self.token_bytes]
        self.packed = [i.to_bytes(4, "little") for i in range(self.size)]
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter = [self._next_prefix(t) for t in self.token_bytes]
        self._find_merges()
        self.fits = Memo(self._fits)
        self.pieces = Memo(self._encode_piece)

    def _next_prefix(self, token: bytes) -> int:
        """The longest other token that ``token`` starts with; -1 without one."""
        for end in range(len(token) - 1, 0, -1):
            found = self.ranks.get(token[:end])
            if found is not None:
                return found
        return -1

    def _find_merges(self) -> None:
        """For every token, the two tokens whose merge makes it."""
        self.left = list(range(self.size))
        self.right = list(range(self.size))
        self.merged: dict[int, int] = {}
        for token, rank in sorted(self.ranks.items(), key=lambda x: x[1]):
            first = self.shorter[rank]
            while first >= 0:
                second = self.ranks.get(token[self.lengths[first] :])
                if second is not None and max(first, second) < rank and self._fits(first * self.size + second):
                    self.left[rank], self.right[rank] = first, second
                    self.merged[first * self.size + second] = rank
                    break
                first = self.shorter[first]

    def _fits(self, pair: int) -> bool:
        """Whether merging leaves these two tokens next to each other.

        Undoes the merges on both sides of the border, the latest first. If the
        tokens then at the border would have merged earlier than the merge just
        undone, the border would not have lasted.
        """
        one, two = divmod(pair, self.size)
        before = self.size
        while True:
            joined = self.merged.get(one * self.size + two)
            if joined is not None and joined < before:
                return False
            if self.right[one] == one and self.left[two] == two:
                return True
            # Of two merges, the one with the higher rank happened later. At equal
            # ranks the left one came first, so the right one is undone first.
            if self.left[two] == two or (self.right[one] != one and one > two):
                before, one = one, self.right[one]
            else:
                before, two = two + 1, self.left[two]

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode("utf-8", "replace")
        if piece in self.ranks:
            return self.packed[self.ranks[piece]]
        lengths, shorter, fits, size = self.lengths, self.shorter, self.fits, self.size
        longest = [-1] * (len(piece) + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token
        dead = bytearray(len(piece) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token >= 0 and (
                dead[at + lengths[token]] or (out and not fits[out[-1] * size + token])
            ):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += lengths[token]
                token = longest[at]
            else:
                # Nothing fits here: this position is never tried again.
                dead[at] = 1
                last = out.pop()
                at -= lengths[last]
                token = shorter[last]
        return b"".join(map(self.packed.__getitem__, out))

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit numbers."""
        text = text or ""
        return b"".join(map(self.pieces.__getitem__, split_pattern_for(text).findall(text)))

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder_for(rank_file: bytes) -> BytePairEncoder:
    """The encoder of a rank file's content, built once per worker process."""
    return BytePairEncoder(read_ranks(rank_file))


def encode(df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids`` (array of int), the tokens of each whole text. Null text gives no ids."""
    with open(rank_path, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(ranks.value)
        rows = [encoder.encode(t.as_py()) for t in texts]
        offsets = np.zeros(len(rows) + 1, dtype=np.int32)
        np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), dtype="<i4"))

    return df.withColumn(ids, token_ids(F.col(text)))


def decode(df: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded`` (binary), the bytes each row's ids stand for. Null ids give no bytes."""
    with open(rank_path, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(T.BinaryType())
    def token_text(rows: pa.Array) -> pa.Array:
        encoder = encoder_for(ranks.value)
        # Numbers leave Arrow all at once: one list a row costs more than decoding it.
        sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ids = rows.flatten().to_numpy().tolist()
        ends = np.cumsum(sizes).tolist()
        return pa.array([encoder.decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())

    return df.withColumn(decoded, token_text(F.col(ids)))
