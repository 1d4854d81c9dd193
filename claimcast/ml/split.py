"""Deterministic train/test split and stratified cross-validation folds.

Membership depends only on the policy id and the seed: a policy is a test policy when the first 8 hex
digits of md5('<seed>:<policy_id>'), modulo 10,000, fall below the test share. That holds on any
partitioning and row order, and the same expression runs in other SQL engines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings


def split_hash(policy_id: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), policy_id.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(10_000))


def split_label(policy_id: Column, settings: ScoringSettings = DEFAULT_SETTINGS) -> Column:
    cut = int(round(settings.test_share * 10_000))
    return F.when(split_hash(policy_id, settings.split_seed) < cut, F.lit("test")).otherwise(F.lit("train"))


def stratified_folds(train: DataFrame, folds: int, seed: int, buckets: int = 1024) -> DataFrame:
    """Adds ``fold`` (0 .. folds-1): rows of each label are dealt round-robin in a seeded hash order,
    so every fold holds the same share of each label, to within one row.

    The deal position is computed without a window over a whole label: rows are numbered inside
    (label, hash bucket) groups, and each bucket's offset comes from a running sum over the small
    table of bucket counts."""
    h = F.xxhash64(F.col("policy_id"), F.lit(seed))
    keyed = train.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy("label", "_b").orderBy("_h", "policy_id")
    numbered = keyed.withColumn("_rn", F.row_number().over(inside) - 1)
    joined = numbered.join(offsets, ["label", "_b"], "inner")
    return joined.withColumn("fold", F.pmod(F.col("_off") + F.col("_rn"), F.lit(folds)).cast("int")).drop("_h", "_b", "_rn", "_off")
