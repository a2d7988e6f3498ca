"""Vectors as whole numbers, so that products, distances and ties are exact.

A component x becomes floor(scale * x). Vectors take no part if they are null, hold a null
or non-finite component, or one whose whole number reaches 2**24 in size: sums of products
of larger ones could leave the range of a long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 1 << 24


def whole_vector(vector: Column, scale: int) -> Column:
    """The components as an array of int, or null if the vector takes no part."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    # A comparison with null or NaN isn't true, nor is it with an infinity.
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    return F.when(fits, scaled.cast("array<int>"))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of long."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(vectors), len(flat) // max(1, len(vectors)))


def products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows with all others."""
    most = [int(np.abs(m).max(initial=0)) for m in (rows, others)]
    if most[0] * most[1] * rows.shape[1] < 1 << 53:
        return np.rint(rows.astype(np.float64) @ others.T.astype(np.float64)).astype(np.int64)
    return rows @ others.T
