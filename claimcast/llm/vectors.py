"""What jobs on embeddings share: which vectors count, their lengths, and samples of wide rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector can be compared: not null, not zero, every component a finite number."""
    v = F.col(embedding)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as rows in double precision."""
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very small or large components stay in range.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, those with the smallest hashes of ``key``. Only hashes are sorted, so
    wide rows are never gathered to be compared."""
    h = F.xxhash64(key)
    cutoff = rows.select(h.alias("h")).distinct().orderBy("h").limit(size).agg(F.max("h")).first()[0]
    return rows.where(h <= F.lit(cutoff if cutoff is not None else 0))
