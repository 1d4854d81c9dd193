"""The distinct rows of the ledger in the order of policy and transaction date, numbered within each policy.

Whole rows are shuffled once, by ranges of the policy: that brings the copies of a row together, puts the rows in
order and lets each policy be numbered where it lies. Only a policy with very many rows is cut further, by date and
by a hash of the row, so that it spreads over many tasks; the places of its parts follow from their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.operators.cleaning import clean_values
from claimcast.schema import LEDGER_COLUMNS
from claimcast.session import stored
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings

# Rows of a policy that one task may order.
POLICY_ROWS = 100_000


def ordered_ledger(ledger: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The cleaned ledger by policy_id and policy_transaction_date, nulls last, with ``row_in_policy``: the row's
    1-based position in its policy. Rows tied on the date are numbered in an arbitrary order."""
    date = F.col("policy_transaction_date")
    # Cleaning pools rows without a policy under id 0.
    rows = ledger.select(*LEDGER_COLUMNS, F.coalesce("policy_id", F.lit(0)).alias("_policy"))
    large = stored(rows.groupBy("_policy").count().where(F.col("count") > POLICY_ROWS).select("_policy", F.lit(True).alias("_large")), "large_policies")
    part = {
        "_undated": date.isNull(),
        "_date": F.coalesce(date, F.lit("9999-12-31").cast("date")),
        "_slice": F.pmod(F.xxhash64(*LEDGER_COLUMNS), F.lit(16)),
    }
    keys = ["_policy", *part]

    def in_parts(how: str) -> DataFrame:
        return rows.join(large, "_policy", how).select(*LEDGER_COLUMNS, "_policy", *[F.when(F.col("_large"), c).alias(k) for k, c in part.items()])

    counts = in_parts("inner").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_policy").orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")), "large_policy_parts")

    # Copies share every key, so they and all rows of a part meet in one task without another shuffle.
    distinct = in_parts("left").repartitionByRange(*keys).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(date.asc_nulls_last()))
    numbered = distinct.withColumn("_place", place).join(offsets, keys, "left")
    ordered = numbered.sortWithinPartitions(*keys, date.asc_nulls_last(), "_place")
    position = (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("int").alias("row_in_policy")
    return clean_values(ordered.select(*LEDGER_COLUMNS, position), settings)
