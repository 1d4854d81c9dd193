"""Reports over the cleaned ledger, the term table and the one-row-per-policy table.

Every report is a grouped aggregate (map-side partial, then one shuffle on the group key); distinct
counts are planned by Spark as a two-level aggregate, so a large group is split across tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.functions.buckets import city_bucket
from claimcast.functions.dates import days_between
from claimcast.operators.cleaning import row_key
from claimcast.schema import CLAIMS_CATEGORICAL, ENDORSEMENT_CATEGORICAL, LOADED_AT
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings


def _flag_count(column: str):
    return F.sum(F.when(F.col(column) == 1, 1).otherwise(0)).cast("long")


def early_claim_rate_by_age(policies: DataFrame) -> DataFrame:
    """Share of policies with an early claim per first age band."""
    return policies.groupBy("age_bucket").agg(
        F.count(F.lit(1)).alias("policies"), _flag_count("has_claim_first_14").alias("early_claims")
    ).select("age_bucket", "policies", "early_claims", (F.col("early_claims") / F.col("policies")).alias("rate"))


def flag_rates_by_segment(policies: DataFrame, columns: list[str] = ENDORSEMENT_CATEGORICAL) -> DataFrame:
    """Flag counts for every value of every shared categorical column.

    The wide table is unpivoted into (column, value) pairs with one ``stack`` generator in the same
    stage, then aggregated once; no per-column pass over the data."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = policies.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (segment_column, segment_value)",
        "has_claim_first_14",
        "has_endorsement_first_7",
        "has_claim_last_14",
    )
    return long.groupBy("segment_column", "segment_value").agg(
        F.count(F.lit(1)).alias("policies"),
        _flag_count("has_claim_first_14").alias("early_claims"),
        _flag_count("has_endorsement_first_7").alias("early_endorsements"),
        _flag_count("has_claim_last_14").alias("late_claims"),
    )


def agency_tier_report(policies: DataFrame) -> DataFrame:
    return policies.groupBy("agency_code_group").agg(
        F.count(F.lit(1)).alias("policies"),
        _flag_count("has_claim_first_14").alias("early_claims"),
        _flag_count("has_endorsement_first_7").alias("early_endorsements"),
        F.avg("written_premium_amt").alias("avg_written_premium"),
    )


def policy_summary(cleaned: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One history line per policy of the cleaned ledger."""
    typ = F.col("transaction_type")
    return cleaned.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("policy_start_date").cast("int").alias("terms"),
        F.min("policy_start_date").alias("first_start"),
        F.max("policy_end_date").alias("last_end"),
        F.count("effective_date_endorsement").alias("endorsements"),
        F.sum(F.when(typ == settings.claim_type, 1).otherwise(0)).cast("long").alias("claims"),
        F.sum(F.when(typ == settings.cancel_type, 1).otherwise(0)).cast("long").alias("cancels"),
        F.coalesce(F.sum(F.coalesce("written_premium_incr", F.lit(0.0))), F.lit(0.0)).alias("premium_change"),
    )


def claim_lag_rows(cleaned: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Claim rows with both dates, their lag from the term start, and their city group."""
    return cleaned.where(
        (F.col("transaction_type") == settings.claim_type)
        & F.col("policy_start_date").isNotNull()
        & F.col("claim_date_of_loss").isNotNull()
    ).select(
        "policy_id",
        days_between(F.col("claim_date_of_loss"), F.col("policy_start_date")).alias("lag_days"),
        city_bucket(F.col("garaging_city"), settings).alias("garaging_city_bucket"),
    )


def claim_lag_profile(cleaned: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    return claim_lag_rows(cleaned, settings).groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.count_distinct("policy_id").alias("policies")
    )


def endorsement_lag_profile(cleaned: DataFrame) -> DataFrame:
    rows = cleaned.where(F.col("policy_start_date").isNotNull() & F.col("effective_date_endorsement").isNotNull())
    return rows.groupBy(
        days_between(F.col("effective_date_endorsement"), F.col("policy_start_date")).alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("endorsement_rows"), F.count_distinct("policy_id").alias("policies"))


def term_volume_by_month(terms: DataFrame) -> DataFrame:
    return terms.groupBy(
        F.trunc("policy_start_date", "month").alias("start_month"), "transaction_type"
    ).agg(
        F.count(F.lit(1)).alias("terms"),
        F.count_distinct("policy_id").alias("policies"),
        F.coalesce(F.sum("written_premium_amt"), F.lit(0.0)).alias("written_premium"),
    )


def approx_policies_per_agency(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct policies per stored agency code; row counts are exact."""
    return raw.groupBy("agency_code").agg(
        F.approx_count_distinct("policy_id", rsd=relative_error).cast("double").alias("approx_policies"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float], accuracy: int = 10_000, cast: str = "double") -> DataFrame:
    """Per-group approximate quantiles (Greenwald-Khanna sketches merged across tasks); the rank error
    is at most n / accuracy."""
    probs = list(quantiles.values())
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].cast(cast).alias(name) for i, name in enumerate(quantiles)])


def approx_premium_quantiles(terms: DataFrame) -> DataFrame:
    return approx_quantiles(terms, "payplan_description", "written_premium_amt", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})


def approx_claim_lag_quantiles(cleaned: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    return approx_quantiles(
        claim_lag_rows(cleaned, settings), "garaging_city_bucket", "lag_days", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, cast="int"
    )


def _rule_exprs():
    """Rules a stored ledger row must pass before the scoring jobs can use it."""
    return {
        "null_policy_id": F.col("policy_id").isNull(),
        "null_start_date": F.col("policy_start_date").isNull(),
        "null_transaction_date": F.col("policy_transaction_date").isNull(),
        "end_before_start": F.coalesce(F.col("policy_end_date") < F.col("policy_start_date"), F.lit(False)),
    }


def with_broken_rules(raw: DataFrame) -> DataFrame:
    """Adds ``broken_rules``: the names of the rules the row breaks (empty when it passes)."""
    rules = _rule_exprs()
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return raw.withColumn("broken_rules", F.filter(names, lambda x: x.isNotNull()))


def validation_counts(checked: DataFrame) -> DataFrame:
    """Failing rows per rule, always one row for each rule."""
    rules = list(_rule_exprs())
    counts = checked.agg(
        *[F.sum(F.when(F.array_contains("broken_rules", r), 1).otherwise(0)).cast("long").alias(r) for r in rules]
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, failing_rows)")


def ledger_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct values of every column.

    Nulls come from one aggregate over the table. Distinct values come from unpivoting every value to
    (column, text) and grouping twice: the first grouping removes repeats map-side, so a column with
    few values costs little, and no per-column distinct aggregate multiplies the rows. Values are
    compared as their exact text form (doubles and timestamps render losslessly)."""
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    nulls = counts.selectExpr(
        f"stack({len(cols)}, {', '.join(f"'{c}', `{c}`" for c in cols)}) AS (column_name, non_null)", "`__rows` AS rows"
    )
    values = raw.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)").where(F.col("value").isNotNull())
    distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return nulls.join(distinct, "column_name", "left").select(
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("non_null")).cast("long").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def late_rows_report(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    lag = F.datediff(F.to_date(F.col(LOADED_AT)), F.col("policy_transaction_date"))
    return raw.groupBy(F.date_format(LOADED_AT, "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(lag > late_after_days, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Row count, distinct rows with and without the load time, and rows without a policy.

    Only each row's key and load time are shuffled, not its columns. Copies are combined in each task first,
    so heavy repetition never concentrates in one task."""
    without_policy = F.when(F.col("policy_id").isNull(), 1).otherwise(0).alias("without_policy")
    keyed = raw.select(row_key([c for c in raw.columns if c != LOADED_AT]).alias("key"), LOADED_AT, without_policy)
    copies = keyed.groupBy("key", LOADED_AT).agg(F.count(F.lit(1)).alias("rows"), F.sum("without_policy").alias("without_policy"))
    distinct = copies.groupBy("key").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("sent"), F.sum("without_policy").alias("without_policy"))
    return distinct.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("sent"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ledger_rows"),
        F.sum("without_policy").cast("long").alias("null_policy_id_rows"),
    )


def category_drift(new_terms: DataFrame, known_terms: DataFrame, columns: list[str] = CLAIMS_CATEGORICAL) -> DataFrame:
    """How far the values of each categorical column differ between two term tables.

    ``drift`` is half the sum of the absolute differences between the two shares of each value, null
    included: 0 for equal distributions, 1 without a common value, null if a side has no rows.
    ``unseen_levels`` counts the values that only new terms hold, ``unseen_terms`` their rows."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)

    def values(terms: DataFrame, new: int) -> DataFrame:
        return terms.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)", f"{new} AS new", f"{1 - new} AS known")

    both = values(new_terms, 1).union(values(known_terms, 0))
    counts = both.groupBy("column_name", "value").agg(F.sum("new").alias("new"), F.sum("known").alias("known"))
    totals = counts.groupBy("column_name").agg(F.sum("new").alias("all_new"), F.sum("known").alias("all_known"))
    unseen = F.col("value").isNotNull() & (F.col("known") == 0)
    apart = F.abs(F.try_divide("new", "all_new") - F.try_divide("known", "all_known"))
    found = counts.join(totals, "column_name").groupBy("column_name").agg(
        (F.sum(apart) / 2).alias("drift"),
        F.count(F.when(unseen, 1)).alias("unseen_levels"),
        F.sum(F.when(unseen, F.col("new")).otherwise(0)).alias("unseen_terms"),
    )
    names = new_terms.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", "drift", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("unseen_levels", "unseen_terms")]
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
