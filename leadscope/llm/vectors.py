"""Embedding columns: which vectors are usable, and whole Arrow columns of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers; never null."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """The vectors of a batch as rows; all have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)
