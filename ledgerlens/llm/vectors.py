"""Embeddings as vectors of whole numbers, on which sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """`columns` and `vector`, each component of `embedding` times `scale`, rounded down.

    Embeddings that are null, empty or hold a component that is null or not finite are left
    out. Components beyond 2**24 after scaling count as that, so that no later sum overflows.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * float(scale))
        return F.least(F.greatest(scaled, F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")

    kept = vectors.where(F.size("embedding") > 0).where(F.forall("embedding", finite))
    return kept.select(*columns, F.transform("embedding", whole).alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of vectors of equal width, one in each row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
