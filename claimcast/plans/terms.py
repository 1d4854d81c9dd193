"""What was known about a policy when each of its terms started, and how the term then began.

The per-policy flags look at a policy's whole history, so they also hold what happened after a term's
start. Rows built here do not: they suit training a model that scores terms on their first day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.functions.dates import days_between
from claimcast.operators.cleaning import fill_missing, lowercase_strings, relabel_claims
from claimcast.plans.preprocess import is_eligible_term
from claimcast.schema import LOADED_AT
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings

_MICROS_A_DAY = 86_400_000_000


def history_rows(raw: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ledger rows cleaned row by row. Repeats stay: nothing built from terms here counts a row twice."""
    return relabel_claims(lowercase_strings(fill_missing(raw)), settings)


def started_terms(rows: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS, **more: Column) -> DataFrame:
    """One row per policy and start date with an eligible term row, with both outcomes of that term and
    ``more`` aggregates over the policy's rows with that start."""
    start = F.col("policy_start_date")
    flat_cancel = (F.col("transaction_type") == settings.cancel_type) & (F.col("policy_transaction_date") == start)

    def early(date: str, window: int):
        return F.coalesce((F.min(days_between(F.col(date), start)) <= window).cast("int"), F.lit(0))

    starts = rows.where(start.isNotNull()).groupBy("policy_id", "policy_start_date").agg(
        F.bool_or(is_eligible_term(settings)).alias("eligible"),
        F.bool_or(flat_cancel).alias("flat_cancel"),
        early("claim_date_of_loss", settings.early_claim_window_days).alias("early_claim"),
        early("effective_date_endorsement", settings.endorsement_window_days).alias("early_endorsement"),
        *[value.alias(name) for name, value in more.items()],
    )
    cancelled = starts.where("flat_cancel").select("policy_id").distinct()
    return starts.where("eligible").drop("eligible", "flat_cancel").join(cancelled, "policy_id", "left_anti")


def _news_by_day(rows: DataFrame) -> DataFrame:
    """Per policy and day of loading, how many losses, endorsements and addresses were first heard of, and
    the latest loss date among them. A value counts on the first day that any row brought it."""
    kinds = "stack(3, 'claim', CAST(claim_date_of_loss AS STRING), 'endorsement', CAST(effective_date_endorsement AS STRING), 'address', garaging_address) AS (kind, value)"
    day = F.expr(f"CAST(unix_micros({LOADED_AT}) div {_MICROS_A_DAY} AS INT)")
    values = rows.select("policy_id", day.alias("day"), "claim_date_of_loss", "effective_date_endorsement", "garaging_address")
    first = values.selectExpr("policy_id", "day", kinds).where("value IS NOT NULL").groupBy("policy_id", "kind", "value").agg(F.min("day").alias("day"))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    return first.groupBy("policy_id", "day").agg(
        count("claim").alias("claims"),
        count("endorsement").alias("endorsements"),
        count("address").alias("addresses"),
        F.max(F.when(F.col("kind") == "claim", F.col("value"))).cast("date").alias("last_loss"),
    )


def terms_as_of_start(raw: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per policy and term start: losses, endorsements and addresses known from rows loaded before
    that day, days since the latest known loss, and whether the term had an early claim or endorsement.
    Rows without a load time are no history, since they may have come later.

    History is counted by running totals over a policy's days. That window holds at most a row per
    calendar day and term start, however many ledger rows the policy has."""
    rows = history_rows(raw, settings)
    terms = started_terms(rows, settings).withColumn("day", F.unix_date("policy_start_date"))
    earlier = Window.partitionBy("policy_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    known = lambda news: F.coalesce(F.sum(news).over(earlier), F.lit(0)).cast("int")
    timeline = terms.unionByName(_news_by_day(rows.where(F.col(LOADED_AT).isNotNull())), allowMissingColumns=True).select(
        "policy_id",
        "policy_start_date",
        known("claims").alias("known_claims"),
        known("endorsements").alias("known_endorsements"),
        known("addresses").alias("known_addresses"),
        F.datediff("policy_start_date", F.max("last_loss").over(earlier)).alias("days_since_loss"),
        "early_claim",
        "early_endorsement",
    )
    return timeline.where(F.col("policy_start_date").isNotNull())
