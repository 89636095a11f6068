"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def sound_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and embedding of the rows whose vector is whole.

    NULL and empty vectors go, and those with NULL or non-finite components. All vectors must be as long as
    that of the smallest vec_id, so others go too.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.select(*columns, "embedding").where((F.size("embedding") > 0) & finite)
    width = whole.agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size("embedding").alias("width")))["width"]).first()[0]
    return whole.where(F.size("embedding") == (width or 0))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The vectors of a list column, which all have one length, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1 if len(column) else 0)
