"""Which rows of a vector table can be compared by cosine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that have a direction, one for each ``vec_id``.

    Left out are null vectors, zero vectors and those with null or non-finite components. Of several
    vectors with one vec_id, the least stays.
    """
    good = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        "vec_id is not null and exists(embedding, x -> x <> 0) "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    return good.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def vector_lengths(vectors: DataFrame) -> list[int]:
    """The numbers of components that occur. Cosine is defined only between vectors of one length."""
    return sorted(r.n for r in vectors.select(F.size("embedding").alias("n")).distinct().collect())


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; very large and very small components don't overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
