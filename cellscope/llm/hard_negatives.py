"""Hard negatives: rows of another label that score almost as high as an anchor's best matches.

A row's score is its inner product with an anchor. Two anchors that lie close together give
every row nearly the same score: the two differ by at most the distance between the anchors
times the row's length. So the anchors are joined into a spanning tree of short edges. Only
the root scores all rows; further down, each row has a lower and an upper bound from its
parent, and an exact score is worked out only where these reach into the range asked for.

That is done twice. First an anchor's positives are found: its best other rows of the same
label. Then its negatives: rows of another label whose score lies between a share of a
positive's score and that score itself.

Rows are dealt into blocks, and every block of rows meets every block of anchors once, so
neither a frequent label nor a large table ends up in one task. Results are exact.

Scores are exact whole numbers (see ``whole_vectors``), ties go to the smaller id, and only
vectors of equal length are compared. Rows without an id or label take no part. Of rows
that repeat an id, the one with the smallest vector and label counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.whole_vectors import matrix, products, whole_vector
from cellscope.session import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative's score in hundredths of the positive's.
SHARE = (80, 100)

# Rows and anchors that meet in one group, on average, and the anchors of one tree.
BLOCK_ROWS = 16384
BLOCK_ANCHORS = 4096
TREE_ANCHORS = 256


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, distance) from the root on, each time the anchor closest to the tree."""
    waiting = np.ones(len(anchors), dtype=bool)
    near, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    tree, latest = [(0, -1, 0.0)], 0
    for _ in range(len(anchors) - 1):
        waiting[latest] = False
        distance = np.linalg.norm(anchors - anchors[latest], axis=1)
        closer = waiting & (distance < near)
        near[closer], parent[closer] = distance[closer], latest
        latest = int(np.where(waiting, near, np.inf).argmin())
        tree.append((latest, int(parent[latest]), float(near[latest])))
    return tree


def scores_along_tree(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, positions, scores) of the rows that ``wanted`` picks by their lower and upper bounds."""
    lengths = np.linalg.norm(rows, axis=1)
    longest = np.linalg.norm(anchors, axis=1).max()
    tree = spanning_tree(anchors)
    children = Counter(parent for _, parent, _ in tree)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, distance in tree:
        if parent < 0:
            at = np.arange(len(rows))
            low, high = np.empty(len(rows)), np.empty(len(rows))
        else:
            # A little more than the exact reach, for rounding.
            reach = lengths * (distance * (1 + 1e-9) + longest * 1e-12) + 1
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            at = wanted(anchor, low, high)
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        scores = products(rows[at], anchors[anchor : anchor + 1])[:, 0]
        low[at] = high[at] = scores
        if children[anchor]:
            bounds[anchor] = low, high
        yield anchor, at, scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def best_matches(
    ids: np.ndarray, rows: np.ndarray, anchor_ids: np.ndarray, anchors: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """(anchor id, row id, score) of every anchor's k best other rows."""

    def rivals(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other = ids != anchor_ids[anchor]
        sure = low[other]
        # At least k others score as high as the k-th highest lower bound.
        least = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
        return np.flatnonzero(other & (high >= least))

    for anchor, at, scores in scores_along_tree(anchors, rows, rivals):
        other = ids[at] != anchor_ids[anchor]
        at, scores = at[other], scores[other]
        for i in _best(ids[at], scores, k).tolist():
            yield anchor_ids[anchor], ids[at[i]], scores[i]


def matches_in_range(
    ids: np.ndarray, rows: np.ndarray, other_label: Callable[[int], np.ndarray], anchors: np.ndarray,
    positives: list[list[dict]], k: int, share: tuple[int, int]
) -> Iterator[tuple[int, dict, int, int]]:
    """(anchor, positive, row id, score): for each positive the k best rows of another label in its range."""
    ranges = [[(p, *_range(p["positive_score"], share)) for p in own] for own in positives]

    def overlapping(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        reached = np.zeros(len(rows), dtype=bool)
        for _, least, most in ranges[anchor]:
            if least <= most:
                reached |= (high >= least) & (low <= most)
        return np.flatnonzero(reached & other_label(anchor))

    for anchor, at, scores in scores_along_tree(anchors, rows, overlapping):
        other = other_label(anchor)[at]
        at, scores = at[other], scores[other]
        for positive, least, most in ranges[anchor]:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_best(ids[at[inside]], scores[inside], k)].tolist():
                yield anchor, positive, ids[at[i]], scores[i]


def _range(score: int, share: tuple[int, int]) -> tuple[int, int]:
    """The lowest and highest whole score within the shares of a positive's score."""
    return -(-share[0] * int(score) // 100), share[1] * int(score) // 100


def _columns(found: list[tuple], schema: list[str]) -> pa.Table:
    """Tuples of whole numbers as a table."""
    return pa.table([pa.array([int(f[i]) for f in found], pa.int64()) for i in range(len(schema))], names=schema)


def mine(
    df: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    share: tuple[int, int] = SHARE,
    scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranked from 1."""
    usable = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(whole_vector(F.col(vector), scale).alias("vector"), F.col(label).alias("label")).alias("row"),
        is_anchor.alias("asks"),
    ).where("id IS NOT NULL AND row.vector IS NOT NULL AND row.label IS NOT NULL")
    single = usable.groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks"))
    rows = written(single.select("id", "row.*", F.size("row.vector").alias("length"), "asks"), "labelled-vectors")

    n, asking = rows.select(F.count("*"), F.count_if("asks")).first()
    blocks, anchor_blocks = -(-n // BLOCK_ROWS) or 1, -(-asking // BLOCK_ANCHORS) or 1
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys = ["block", "asked", "length"]
    # Columns get new identities, as the same rows stand on both sides.
    renewed = lambda frame: frame.select([F.col(c).alias(c) for c in frame.columns])
    base = rows.select(part(blocks).alias("block"), every(anchor_blocks).alias("asked"), "length", "id", "vector", "label")
    asked = lambda anchors: renewed(anchors.withColumns({"block": every(blocks), "asked": part(anchor_blocks)}))

    def labelled(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return table["id"].to_numpy(), matrix(table["vector"]), table["label"].to_numpy()

    def find_positives(table: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        (ids, vectors, labels), (anchor_ids, anchors, anchor_labels) = labelled(table), labelled(wanted)
        for one in np.unique(anchor_labels):
            same, asking = np.flatnonzero(labels == one), np.flatnonzero(anchor_labels == one)
            for at in range(0, len(asking) if len(same) else 0, TREE_ANCHORS):
                tree = asking[at : at + TREE_ANCHORS]
                found += best_matches(ids[same], vectors[same], anchor_ids[tree], anchors[tree], positives)
        return _columns(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(table: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        (ids, vectors, labels), (anchor_ids, anchors, anchor_labels) = labelled(table), labelled(wanted)
        own = wanted["positives"].to_pylist()
        # Anchors of one label tend to lie together.
        order = np.argsort(anchor_labels, kind="stable")
        for at in range(0, len(order) if len(ids) else 0, TREE_ANCHORS):
            tree = order[at : at + TREE_ANCHORS]
            other_label = lambda anchor: labels != anchor_labels[tree[anchor]]
            hits = matches_in_range(ids, vectors, other_label, anchors[tree], [own[i] for i in tree], negatives, share)
            found += (
                (anchor_ids[tree[anchor]], positive["positive_id"], negative, positive["positive_score"], score)
                for anchor, positive, negative, score in hits
            )
        return _columns(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    anchors = rows.where("asks").drop("asks")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matches = (
        base.groupBy(*keys)
        .cogroup(asked(anchors).groupBy(*keys))
        .applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= positives)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    nearest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        renewed(base)
        .groupBy(*keys)
        .cogroup(asked(anchors.join(matches, "id")).groupBy(*keys))
        .applyInArrow(
            find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
        )
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
