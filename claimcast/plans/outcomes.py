"""How terms turn out: how long they stay free of claims, which agencies' new terms begin to go wrong, and
what an agency's business costs.

Terms are one row per policy and start date (:func:`claimcast.plans.terms.started_terms`). Each report first
reduces them to counts per day or month, so its windows run over tables that calendars bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.functions.dates import days_between
from claimcast.functions.premium import written_premium
from claimcast.plans.preprocess import is_eligible_term
from claimcast.plans.terms import history_rows, started_terms
from claimcast.schema import LOADED_AT
from claimcast.session import stored
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings

NEW_BUSINESS = "new business"


def _last_day(raw: DataFrame) -> dict[str, Column]:
    """Aggregates for the last day a term was seen running: its end, its cancellation unless it was
    reinstated, or the day the ledger ends."""
    ledger_end = F.lit(raw.agg(F.max(F.unix_micros(LOADED_AT))).first()[0])
    last_loaded = F.date_from_unix_date(F.floor(ledger_end / 86_400_000_000).cast("int"))
    cancelled = F.when(F.coalesce(F.max("was_reinstated"), F.lit(0)) != 1, F.min("effective_date_cancel"))
    return {"last_end": F.max("policy_end_date"), "last_day": F.least(F.max("policy_end_date"), cancelled, last_loaded)}


def time_to_first_claim(raw: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The share of terms still free of claims after each day on which claims occur, for new business and
    renewals, by the Kaplan-Meier estimate: a term that was cut short counts as long as it was seen."""
    new = F.bool_or(is_eligible_term(settings) & (F.col("transaction_type") == NEW_BUSINESS))
    terms = started_terms(history_rows(raw, settings), settings, new=new, first_loss=F.min("claim_date_of_loss"), **_last_day(raw))
    claimed = F.coalesce(F.col("first_loss") <= F.col("last_day"), F.lit(False))
    until = F.when(claimed, F.col("first_loss")).otherwise(F.col("last_day"))
    by_day = (
        terms.where("last_end IS NOT NULL")
        .groupBy(
            F.when(F.col("new"), NEW_BUSINESS).otherwise("renewal").alias("term_type"),
            F.greatest(days_between(until, F.col("policy_start_date")), F.lit(0)).alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("terms"), F.count_if(claimed).alias("claims"))
    )
    days = Window.partitionBy("term_type").orderBy("day")
    at_risk = F.sum("terms").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_day.withColumn("at_risk", at_risk)
        .where("claims > 0")
        .select("term_type", "day", "at_risk", "claims", F.product(1 - F.col("claims") / F.col("at_risk")).over(so_far).alias("claim_free"))
    )


def agency_claim_alarms(
    raw: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS, least_terms: int = 100, alarm_at: float = 5.0
) -> DataFrame:
    """Per agency and month of term starts, whether early claims have become clearly more frequent.

    ``cusum`` sums the evidence that the rate has doubled over the agency's earlier months and never falls
    below 0. As a running total less its lowest point so far it needs no loop over months."""
    codes = F.collect_set(F.when(is_eligible_term(settings), F.col("agency_code")))
    terms = started_terms(history_rows(raw, settings), settings, codes=codes)
    monthly = (
        terms.select(F.explode("codes").alias("agency_code"), F.trunc("policy_start_date", "month").alias("start_month"), "early_claim")
        .groupBy("agency_code", "start_month")
        .agg(F.count(F.lit(1)).alias("terms"), F.sum("early_claim").cast("long").alias("early_claims"))
    )
    months = Window.partitionBy("agency_code").orderBy("start_month")
    earlier, so_far = (months.rowsBetween(Window.unboundedPreceding, last) for last in (-1, Window.currentRow))
    known = F.sum("terms").over(earlier)
    expected = F.when(known >= least_terms, F.col("terms") * F.sum("early_claims").over(earlier) / known)
    evidence = F.coalesce(F.col("early_claims") * F.log(F.lit(2.0)) - F.col("expected"), F.lit(0.0))
    total = monthly.withColumn("expected", expected).withColumn("_total", F.sum(evidence).over(so_far))
    cusum = F.when(F.col("expected").isNotNull(), F.col("_total") - F.least(F.lit(0.0), F.min("_total").over(so_far)))
    return total.withColumn("cusum", cusum).select(
        "agency_code", "start_month", "terms", "early_claims", "expected", "cusum", F.coalesce((F.col("cusum") >= alarm_at).cast("int"), F.lit(0)).alias("alarm")
    )


def agency_loss_ratio(raw: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per agency and calendar year, the premium earned, the claims and what they cost.

    A term earns its premium in equal parts on each of its days, until it is cancelled or the ledger ends.
    A claim is a loss date and coverage of a term; it costs the amount booked last."""
    rows = history_rows(raw, settings)
    eligible = is_eligible_term(settings)
    premium = written_premium(F.col("written_premium_total"), F.col("written_premium_incr"))
    terms = started_terms(rows, settings, agency_code=F.min(F.when(eligible, F.col("agency_code"))), premium=F.max(F.when(eligible, premium)), **_last_day(raw))
    terms = stored(terms.where("agency_code IS NOT NULL").select("policy_id", "policy_start_date", "agency_code", "premium", "last_end", "last_day"), "agency_terms")

    start, length = F.col("policy_start_date"), F.datediff("last_end", "policy_start_date")
    running = terms.where((length > 0) & (F.col("last_day") > start) & F.col("premium").isNotNull())
    years = running.withColumn("year", F.explode(F.sequence(F.year(start), F.year(F.date_sub("last_day", 1)))))
    opens, closes = F.make_date("year", F.lit(1), F.lit(1)), F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    days = F.datediff(F.least("last_day", closes), F.greatest(start, opens))
    earned = years.groupBy("agency_code", "year").agg(F.sum(F.col("premium") * days / length).alias("earned_premium"))

    amount = F.col("incurred_loss_dcc_total")
    latest = F.max(F.when(amount != 0, F.struct(F.col("policy_transaction_date").alias("day"), amount.alias("amount"))))
    keys = ["policy_id", "policy_start_date"]
    losses = rows.where("claim_date_of_loss IS NOT NULL").groupBy(*keys, "claim_date_of_loss", "claim_coverage").agg(latest["amount"].alias("loss"))
    claims = (
        losses.join(terms.select(*keys, "agency_code"), keys)
        .groupBy("agency_code", F.year("claim_date_of_loss").alias("year"))
        .agg(F.count(F.lit(1)).alias("claims"), F.sum(F.coalesce("loss", F.lit(0.0))).alias("incurred_loss"))
    )
    joined = earned.join(claims, ["agency_code", "year"], "full")
    values = {"earned_premium": 0.0, "claims": 0, "incurred_loss": 0.0}
    joined = joined.withColumns({c: F.coalesce(c, F.lit(v)) for c, v in values.items()})
    ratio = F.when(F.col("earned_premium") > 0, F.col("incurred_loss") / F.col("earned_premium"))
    return joined.select("agency_code", "year", "earned_premium", F.col("claims").cast("long").alias("claims"), "incurred_loss", ratio.alias("loss_ratio"))
