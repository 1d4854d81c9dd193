"""Premium and score helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_premium(total: Column, incr: Column) -> Column:
    """The term's written premium: the total when the increment is 0 or equals the total, else a
    positive increment, else null."""
    return F.when((incr == 0) | (total == incr), total).when(incr > 0, incr)


def threshold_flag(probability: Column, threshold: float) -> Column:
    """1 when the probability is at least the threshold, else 0; null and NaN give 0."""
    return F.when(~F.isnan(probability) & (probability >= F.lit(threshold)), F.lit(1)).otherwise(F.lit(0))
