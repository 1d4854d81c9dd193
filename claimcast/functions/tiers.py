"""Equal-width volume tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_tier(n: Column, lo: Column, hi: Column, tiers: int = 5) -> Column:
    """Tier of count ``n`` among equal-width bins over [lo, hi]: 1 for the busiest, ``tiers`` for the
    quietest, the middle tier when every count is equal. Integer arithmetic keeps bin edges exact;
    a count on an edge takes the quieter tier."""
    width = hi - lo
    nonzero = F.when(width != 0, width)
    scaled = F.lit(tiers) * (hi - n)
    # floor(scaled / width) without floating point: subtract the remainder first.
    quotient = ((scaled - F.pmod(scaled, nonzero)) / nonzero).cast("long")
    return (
        F.when(width == 0, F.lit((tiers + 1) // 2))
        .otherwise(F.least(F.lit(tiers), quotient + 1))
        .cast("int")
    )
