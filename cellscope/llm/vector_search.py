"""Exact top-k search by inner product over vector-approximation files.

Vectors are dealt into blocks, and a block's approximation file holds one small cell
number per component. Scanning the cells gives an upper bound on every score; exact
vectors are then read from the highest bound down, until no bound left can beat the
k-th exact score. The answer is exact, whatever the data.

Components are compared as floor(scale * x) in whole numbers, so ties are exact and go
to the smaller id. Vectors that are null or hold a null or non-finite component take no
part, nor do rows without an id; vectors are only compared with others of their length,
empty ones with other empty ones.
Of rows that repeat an id, the one with the smallest vector counts. The scaled
components must be below 2**24 in size, so that no sum can leave the range of a long.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
CELL_BITS = 6
# Vectors in a block and queries compared with it at once, on average.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


class ApproximationFile:
    """Cells of a block of vectors: equal steps between each component's extremes."""

    def __init__(self, vectors: np.ndarray, bits: int = CELL_BITS):
        self.vectors = vectors
        low = vectors.min(axis=0)
        self.step = (vectors.max(axis=0) - low + 1) / (1 << bits)
        self.middle = low + self.step / 2
        self.cells = ((vectors - low) / self.step).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bounds of all inner products, from the cells alone."""
        stretched = queries * self.step
        scores = stretched @ self.cells.T.astype(np.float64) + (queries @ self.middle)[:, None]
        # Half a cell in every component, and a little for rounding.
        slack = np.abs(stretched).sum(axis=1) / 2
        return scores + (slack + 1e-9 * np.abs(queries).sum(axis=1) * (np.abs(self.vectors).max(initial=0) + 1) + 1)[:, None]

    def top(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) of the k best vectors whose id isn't the query's own."""
        count = min(len(ids), 4 * k)
        while True:
            first = np.argpartition(-bounds, count - 1)[:count] if count < len(ids) else np.arange(len(ids))
            read = first[ids[first] != own]
            scores = self.vectors[read] @ query
            best = np.lexsort((ids[read], -scores))[:k]
            # What wasn't read is bounded by the lowest bound that was.
            if count == len(ids) or (len(best) == k and scores[best[-1]] > bounds[first].min()):
                return read[best], scores[best]
            count = min(len(ids), 4 * count)


def _usable(vector: Column, scale: int) -> Column:
    """The scaled whole components, or null if the vector takes no part."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.when(finite, whole)


def top_k(
    df: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector: str = "embedding",
    scale: int = SCALE,
    block_vectors: int = BLOCK_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each query, or all if fewer."""
    rows = (
        df.select(F.col(id_col).cast("long").alias("id"), _usable(F.col(vector), scale).alias("vector"), is_query.alias("asks"))
        .where("id IS NOT NULL AND vector IS NOT NULL")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    )
    n, asking = df.select(F.count("*"), F.coalesce(F.count_if(is_query), F.lit(0))).first()
    blocks, query_blocks = -(-n // block_vectors) or 1, -(-asking // block_queries) or 1
    # Every block of vectors meets every block of queries once, each pair in its own group.
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    length = F.size("vector").alias("length")
    base = rows.select(part(blocks).alias("block"), every(query_blocks).alias("asked"), length, "id", "vector")
    asked = rows.where("asks").select(every(blocks).alias("block"), part(query_blocks).alias("asked"), length, "id", "vector")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return ids, flat.reshape(len(ids), len(flat) // len(ids)).astype(np.int64)

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(vectors) and len(queries):
            (ids, exact), (query_ids, wanted) = matrix(vectors), matrix(queries)
            file = ApproximationFile(exact)
            for at in range(0, len(wanted), 256):
                bounds = file.bounds(wanted[at : at + 256].astype(np.float64))
                for query_id, query, bound in zip(query_ids[at : at + 256], wanted[at : at + 256], bounds):
                    places, scores = file.top(query, bound, ids, query_id, k)
                    found.append((np.full(len(places), query_id), ids[places], scores))
        columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    keys = ["block", "asked", "length"]
    near = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
