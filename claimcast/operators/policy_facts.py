"""Per-policy facts of the cleaned ledger: the early and late activity flags, endorsement counts
before the first and last loss, second-address flag, address count and flat-cancel marker.

All of them come from ONE ``groupBy("policy_id")``. Every aggregate has a map-side partial step, so a
policy id holding a large share of the rows (such as the pooled rows without an id) is combined in
each task before the shuffle instead of landing whole in one task. Endorsement dates are gathered as a
set per policy; a set of calendar dates is bounded by the number of days in the ledger's range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.functions.dates import days_between
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings


# What a ledger row says of its policy, and how rows are combined.
_COMBINED = {
    "min_endorse_lag": F.min,
    "min_claim_lag": F.min,
    "max_end_lag": F.max,
    "has_garaging_address_2": F.max,
    "first_loss": F.min,
    "last_loss": F.max,
    "flat_cancel": F.bool_or,
}
_COUNTED = ("garaging_address", "effective_date_endorsement")


def _row_facts(cleaned: DataFrame, keys: tuple[str, ...], settings: ScoringSettings) -> DataFrame:
    start = F.col("policy_start_date")
    end = F.col("policy_end_date")
    loss = F.col("claim_date_of_loss")
    endorse = F.col("effective_date_endorsement")
    return cleaned.select(
        *keys,
        *_COUNTED,
        days_between(endorse, start).alias("min_endorse_lag"),
        days_between(loss, start).alias("min_claim_lag"),
        days_between(end, loss).alias("max_end_lag"),
        F.when(F.col("garaging_address_2").isNotNull(), F.lit(1)).alias("has_garaging_address_2"),
        loss.alias("first_loss"),
        loss.alias("last_loss"),
        ((F.col("transaction_type") == settings.cancel_type) & (F.col("policy_transaction_date") == start)).alias("flat_cancel"),
    )


def partial_facts(cleaned: DataFrame, codes: tuple[str, ...], settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A part of the cleaned ledger, reduced to one row per policy, ``codes``, address and endorsement date. Such parts
    can be put together for :func:`merged_facts` and for counts of policies per code."""
    keys = ("policy_id", *codes)
    return _row_facts(cleaned, keys, settings).groupBy(*keys, *_COUNTED).agg(*[f(c).alias(c) for c, f in _COMBINED.items()])


def policy_facts(cleaned: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per policy_id of the cleaned ledger with the per-policy facts the features need."""
    return merged_facts(_row_facts(cleaned, ("policy_id",), settings), settings)


def merged_facts(parts: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """:func:`policy_facts` of the ledger whose parts :func:`partial_facts` reduced."""
    agg = parts.groupBy("policy_id").agg(
        *[f(c).alias(c) for c, f in _COMBINED.items()],
        F.count_distinct("garaging_address").cast("int").alias("garaging_address_count"),
        F.collect_set("effective_date_endorsement").alias("endorse_dates"),
    )
    early_claim = F.when(F.col("min_claim_lag") <= settings.early_claim_window_days, 1).otherwise(0)
    late_claim = F.when(F.col("max_end_lag") <= settings.late_claim_window_days, 1).otherwise(0)
    has_endorsements = F.size("endorse_dates") > 0

    def dates_up_to(anchor: str):
        return F.size(F.filter("endorse_dates", lambda d: d <= F.col(anchor))).cast("int")

    return agg.select(
        "policy_id",
        F.when(F.col("min_endorse_lag") <= settings.endorsement_window_days, 1).otherwise(0).alias("has_endorsement_first_7"),
        early_claim.alias("has_claim_first_14"),
        late_claim.alias("has_claim_last_14"),
        "has_garaging_address_2",
        F.when((early_claim == 1) & has_endorsements, dates_up_to("first_loss")).alias("min_endorse_count"),
        F.when((late_claim == 1) & has_endorsements, dates_up_to("last_loss")).alias("max_endorse_count"),
        "garaging_address_count",
        F.coalesce(F.col("flat_cancel"), F.lit(False)).alias("flat_cancel"),
    )
