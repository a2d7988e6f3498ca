"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import durable


def smallest_linked(one: np.ndarray, two: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 and links one[i]-two[i]: the smallest node that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[one], label[two])
        before = label.copy()
        np.minimum.at(label, label[one], low)
        np.minimum.at(label, label[two], low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its smallest neighbour
    to its larger neighbours, then to its smaller ones. Both keep components as they are
    and halve distances, so a chain of n links needs about log n turns. Each turn is
    written to the shared checkpoint folder. A node with very many links is only ever
    aggregated and joined, never gathered in one place.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tree = durable(ordered.where("a > b").distinct())
    state = None
    while True:
        # tree: links from a larger node a to a smaller node b.
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        wide = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .where("a > b")
            .distinct()
        )
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")), "low")
        tree = durable(narrow.toDF("a", "b").distinct())
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = tree.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
