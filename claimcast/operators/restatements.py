"""Restated policy histories: each policy's latest restatement replaces everything known before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.schema import LEDGER_COLUMNS, LOADED_AT
from claimcast.session import stored


def latest_restatements(restatements: DataFrame) -> DataFrame:
    """One row per restated policy: its latest restatement by restated_at, ties by the larger id.

    Restatement headers are reduced first (one row per restatement), then ``max_by`` over a struct
    key picks the latest per policy; both steps are partial aggregates."""
    heads = restatements.groupBy("policy_id", "restatement_id").agg(
        F.max("restated_at").alias("restated_at"), F.count(F.lit(1)).alias("restated_rows")
    )
    key = F.struct("restated_at", "restatement_id")
    return heads.groupBy("policy_id").agg(
        F.count(F.lit(1)).cast("int").alias("restatements"),
        F.max_by("restatement_id", key).alias("latest_restatement_id"),
        F.max(key).getField("restated_at").alias("latest_restated_at"),
        F.max_by("restated_rows", key).alias("restated_rows"),
    )


def apply_restatements(ledger: DataFrame, restatements: DataFrame) -> DataFrame:
    """The ledger with every restated policy's rows replaced by its latest restatement's rows.

    Rows are copied unchanged; ``restatement_id`` names the source restatement (null for original
    rows) and ``as_of`` is the load time or the restatement time. Original rows of restated
    policies are removed with a left anti join. Rows without a policy id always stay; they bypass the
    join, where they would all meet in one task."""
    latest = latest_restatements(restatements).select(
        "policy_id", F.col("latest_restatement_id").alias("restatement_id")
    )
    latest = stored(latest, "latest_restatements")
    restated = restatements.join(latest, ["policy_id", "restatement_id"], "left_semi").select(
        *LEDGER_COLUMNS, "restatement_id", F.col("restated_at").alias("as_of")
    )
    original = ledger.select(*LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("restatement_id"), F.col(LOADED_AT).alias("as_of"))
    return with_restated(original, restated, latest.select("policy_id"))


def with_restated(original: DataFrame, restated: DataFrame, policies: DataFrame) -> DataFrame:
    """The rows of ``restated`` and those ``original`` rows whose policy is not among the restated ``policies``."""
    known = original.where(F.col("policy_id").isNotNull()).join(policies, "policy_id", "left_anti")
    return known.unionByName(original.where(F.col("policy_id").isNull())).unionByName(restated)


def restatement_audit(ledger: DataFrame, restatements: DataFrame) -> DataFrame:
    """Per restated policy: restatements received, original and restated row counts, and original
    rows that landed after the latest restatement."""
    # Stored, so that a policy with very many ledger rows can be split where they meet.
    latest = stored(latest_restatements(restatements), "latest_restatements")
    originals = ledger.join(latest.select("policy_id", "latest_restated_at"), "policy_id", "inner").groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.sum(F.when(F.col(LOADED_AT) > F.col("latest_restated_at"), 1).otherwise(0)).cast("long").alias("late_original_rows"),
    )
    return latest.join(originals, "policy_id", "left").select(
        "policy_id",
        "restatements",
        F.coalesce("original_rows", F.lit(0)).cast("long").alias("original_rows"),
        "latest_restatement_id",
        "latest_restated_at",
        F.col("restated_rows").cast("long").alias("restated_rows"),
        F.coalesce("late_original_rows", F.lit(0)).cast("long").alias("late_original_rows"),
    )
