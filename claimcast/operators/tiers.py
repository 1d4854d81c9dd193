"""Volume share and equal-width volume tiers of territory and agency codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.functions.tiers import equal_width_tier
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings

CODE_COLUMNS = ("territory_code", "agency_code")
GROUP_NAMES = {"territory_code": "territory_group", "agency_code": "agency_code_group"}


def code_counts(cleaned: DataFrame, code_column: str) -> DataFrame:
    """Distinct policies per non-null code, as (code_column, code, policies). Distinct (policy, code)
    pairs are counted by a two-level aggregate (partial counts before the shuffle)."""
    counts = (
        cleaned.where(F.col(code_column).isNotNull())
        .groupBy(F.col(code_column).cast("string").alias("code"))
        .agg(F.count_distinct("policy_id").alias("policies"))
    )
    return counts.select(F.lit(code_column).alias("code_column"), "code", "policies")


def code_volume(cleaned: DataFrame, code_column: str) -> DataFrame:
    """:func:`code_counts` with each code's share of all policies of the cleaned ledger, policies
    without a code included; the denominator is a scalar subquery, so no join is needed for it."""
    all_policies = cleaned.select(F.count_distinct("policy_id").alias("n")).scalar()
    return code_counts(cleaned, code_column).withColumn("share", F.col("policies") / all_policies)


def volume_tiers(counts: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds ``tier`` to a table of code counts. The least and greatest counts are one scalar
    subquery over the (small) count table."""
    bounds = counts.agg(F.struct(F.min("policies").alias("lo"), F.max("policies").alias("hi")).alias("b")).scalar()
    return counts.withColumn("tier", equal_width_tier(F.col("policies"), bounds.getField("lo"), bounds.getField("hi"), settings.volume_tiers))


def code_groups(cleaned: DataFrame, code_column: str, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lookup of code -> 'decile_<tier>' for one code column, keyed by the code in its own type.

    The table has one row per distinct code. It is joined without a broadcast hint: adaptive execution
    measures it after its shuffle and broadcasts it only if it is below the broadcast threshold."""
    tiers = volume_tiers(code_counts(cleaned, code_column), settings)
    key_type = cleaned.schema[code_column].dataType
    return tiers.select(
        F.col("code").cast(key_type).alias(code_column),
        F.concat(F.lit("decile_"), F.col("tier").cast("string")).alias(GROUP_NAMES[code_column]),
    )
