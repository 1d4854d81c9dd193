"""Running totals inside groups of any size.

A window over a group puts the whole group into one task. Here each group is cut into blocks along
its order; a window runs inside a block, and the totals of earlier blocks come from a small table with
one row per block. Only that table is ever windowed by the whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(
    rows: DataFrame, group: str, block: str, order: list[Column], totals: dict[str, Column]
) -> DataFrame:
    """Adds, for each name in ``totals``, the sum of its column over the earlier rows of the group
    (0 on the first). ``block`` must grow along ``order``; neither it nor ``group`` may be null."""
    inputs = {f"_{name}_in": value for name, value in totals.items()}
    rows = rows.withColumns(inputs)
    per_block = rows.groupBy(group, block).agg(*[F.sum(c).alias(c) for c in inputs])
    earlier_blocks = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        group, block, *[F.coalesce(F.sum(f"_{n}_in").over(earlier_blocks), F.lit(0)).alias(f"_{n}_off") for n in totals]
    )
    inside = Window.partitionBy(group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_{n}": F.coalesce(F.sum(f"_{n}_in").over(inside), F.lit(0)) for n in totals})
    return (
        rows.join(offsets, [group, block])
        .withColumns({n: F.col(f"_{n}") + F.col(f"_{n}_off") for n in totals})
        .drop(*inputs, *[f"_{n}" for n in totals], *[f"_{n}_off" for n in totals])
    )
