"""Near-duplicate texts by SimHash, compared through BK-trees.

A text's fingerprint has 64 bits; texts that share most of their shingles differ in few
of them. Two fingerprints within MAX_BITS differ in at most four of six bit blocks, so
at least two blocks agree. Every pair of blocks makes shards of fingerprints that agree
there, and each shard gets a BK-tree: a child hangs under its parent by their distance
in bits, and a search follows only edges that differ from the query's distance by no
more than the radius. Trees are built where their shard's rows are shuffled to, since
nothing bounds a shard's size well enough to broadcast it.

Exact copies are one fingerprint before any comparison, and a search skips subtrees that
the query is already linked to, so large groups of copies cost little. Null and empty
texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.components import connected_components, smallest_linked
from cellscope.session import durable

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# First bit and width of the six blocks.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
# Pairs of a query and a tree node that a search holds at once, at most about.
FRONTIER = 2_000_000
ROWS_AT_ONCE = 200_000

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is what most of its shingle hashes have there."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return _hash(b" ".join(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(_hash, shingles), dtype="<u8", count=len(words) - shingle + 1)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(df: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long) of each whole text; A to Z count as lower case."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return df.withColumn("fingerprint", fingerprints(F.col(text)))


class BkForest:
    """One BK-tree for each run of equal keys, all built and searched level by level."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray):
        n = len(prints)
        self.prints = prints
        first = np.ones(n, dtype=bool)
        first[1:] = keys[1:] != keys[:-1]
        tree = np.flatnonzero(first)[np.cumsum(first) - 1]
        self.root = tree.copy()
        self.parent = np.full(n, -1)
        self.edge = np.zeros(n, dtype=np.int64)
        # Members of a subtree wait under its root; the first of each distance is a child.
        rest = np.flatnonzero(tree != np.arange(n))
        while len(rest):
            above = tree[rest]
            apart = np.bitwise_count(prints[rest] ^ prints[above]).astype(np.int64)
            spot = above * 65 + apart
            _, at, which = np.unique(spot, return_index=True, return_inverse=True)
            child = rest[at]
            self.parent[child], self.edge[child] = above[at], apart[at]
            tree[rest] = child[which]
            rest = rest[tree[rest] != rest]
        self.children = np.flatnonzero(self.parent >= 0)
        spots = self.parent[self.children] * 65 + self.edge[self.children]
        by = np.argsort(spots)
        self.children, self.spots = self.children[by], spots[by]

    def links(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Links of the queries (members by number) that join all members within the radius.

        A pair is left out only where both are linked to the same third member.
        """
        found = []
        query, node = queries, self.root[queries]
        while len(query):
            earlier = node <= query  # later members look for the pair themselves
            query, node = query[earlier], node[earlier]
            apart = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = (apart <= radius) & (query != node)
            found.append((query[near], node[near]))
            # Children within the radius of a node that the query is linked to need no search.
            low = np.where(apart <= radius, radius + 1, apart - radius)
            start = np.searchsorted(self.spots, node * 65 + low)
            size = np.searchsorted(self.spots, node * 65 + np.minimum(apart + radius, 64), "right") - start
            size = np.maximum(size, 0)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            query = np.repeat(query, size)
            node = self.children[np.repeat(start, size) + step]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def join_shards(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, smallest member it reaches) within each run of equal keys."""
    forest = BkForest(keys, prints)
    sizes = np.bincount(forest.root, minlength=len(keys))[forest.root]
    ends = np.cumsum(sizes) // FRONTIER
    one, two = [], []
    for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(ends)) + 1):
        a, b = forest.links(part, radius)
        one.append(a)
        two.append(b)
    reached = smallest_linked(np.concatenate(one), np.concatenate(two), len(keys))
    linked = np.flatnonzero(reached != np.arange(len(keys)))
    return prints[linked].view(np.int64), prints[reached[linked]].view(np.int64)


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches as tables that end where a shard ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < ROWS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        keys = table["key"].to_numpy()
        end = int(np.searchsorted(keys, keys[-1]))
        if end:
            yield table.slice(0, end)
            held = table.slice(end).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within the radius."""
    if not 0 <= radius <= len(BLOCKS) - 2:
        raise ValueError(f"the radius must be from 0 to {len(BLOCKS) - 2}, not {radius}")
    block = [F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << width) - 1) for at, width in BLOCKS]
    shards = [
        F.shiftleft(F.shiftleft(block[i], 11).bitwiseOR(block[j]), 4).bitwiseOR(F.lit(number))
        for number, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))
    ]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_shards(batches):
            a, b = join_shards(table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (
        prints.select(F.explode(F.array(*shards)).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(linked, "a long, b long")
        .distinct()
    )


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    component_id is the smallest id among all rows reachable over links of at most
    ``radius`` differing bits. Rows without an id are grouped but never name a group;
    rows that repeat an id stay separate rows.
    """
    rows = durable(add_fingerprint(df.select(F.col(id_col).alias("_id"), text), text, shingle).drop(text))
    prints = durable(rows.groupBy("fingerprint").agg(F.min("_id").alias("first")))
    roots = connected_components(near_links(prints.select("fingerprint"), radius))
    grouped = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def one_of_each_group(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """One row of every group of near-duplicates, whether or not ids repeat or are missing.

    It is the row with the smallest id; rows without one come last, and the hash of the
    text decides between rows that share an id.
    """
    # Two hashes with different seeds, so that rows are told apart by 128 bits.
    keys = {"_row": F.xxhash64(id_col, text), "_row2": F.xxhash64(text, id_col)}
    keyed = df.withColumns(keys)
    rank = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "_row", "_row2")
    rows = add_fingerprint(keyed.select(rank.alias("rank"), text), text, shingle)
    prints = durable(rows.groupBy("fingerprint").agg(F.min("rank").alias("rank")))
    roots = connected_components(near_links(prints.select("fingerprint"), radius))
    first = (
        prints.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("root", "fingerprint"))
        .agg(F.min("rank").alias("rank"))
        .select("rank._row", "rank._row2")
    )
    # Rows that repeat both id and text have the same keys.
    return keyed.join(first, [*keys], "left_semi").dropDuplicates([*keys]).select(*df.columns)


def fingerprint_hex(column: str = "fingerprint"):
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
