"""Indicator vocabulary and model matrices.

The vocabulary is the distinct non-null levels of each categorical column over all policies. Matrices in
long form look levels up with a join, so neither the plan nor the driver grows with the vocabulary. The
models get sparse vectors from Spark's own indexer and encoder; a level outside the vocabulary gives zeros."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.schema import CLAIMS_CATEGORICAL, CLAIMS_NUMERIC, ENDORSEMENT_CATEGORICAL, ENDORSEMENT_NUMERIC


def level_text(column: str) -> Column:
    """A categorical value as level text; integers as decimal digits."""
    return F.col(column).cast("string")


def category_levels(policies: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, level, level_index): distinct non-null levels, numbered from 0 in ascending
    code-point order of the text within each column. The window runs over the small distinct table."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = policies.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, level)").where(F.col("level").isNotNull())
    distinct = long.distinct()
    order = Window.partitionBy("column_name").orderBy(F.col("level").asc())
    return distinct.withColumn("level_index", (F.row_number().over(order) - 1).cast("int"))


@dataclass(frozen=True)
class MatrixSpec:
    """The columns of one model matrix."""

    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    excluded: tuple[str, ...]


CLAIMS = MatrixSpec(
    "claims",
    tuple(CLAIMS_NUMERIC),
    tuple(CLAIMS_CATEGORICAL),
    "has_claim_first_14",
    ("policy_id", "has_claim_first_14", "has_claim_last_14", "max_endorse_count"),
)
ENDORSEMENT = MatrixSpec(
    "endorsement",
    tuple(ENDORSEMENT_NUMERIC),
    tuple(ENDORSEMENT_CATEGORICAL),
    "has_endorsement_first_7",
    (
        "policy_id",
        "has_endorsement_first_7",
        "endorsement_date_diff",
        "endorse_bucket",
        "written_premium_total",
        "written_premium_incr",
        "incurred_loss_dcc_total",
        "claim_coverage",
        "claim_status",
        "claim_with_payment",
        "feature_status",
        "feature_with_payment",
    ),
)
SPECS = {CLAIMS.name: CLAIMS, ENDORSEMENT.name: ENDORSEMENT}


Levels = dict[str, list[str]]


def collected_levels(vocabulary: DataFrame) -> Levels:
    """The levels of each column in order; a model's features are defined by them."""
    levels: Levels = {}
    for row in vocabulary.orderBy("column_name", "level_index").toLocalIterator():
        levels.setdefault(row["column_name"], []).append(row["level"])
    return levels


def numeric_value(column: str) -> Column:
    """Null as 0, then truncated toward zero."""
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0)).cast("long")


def one_hot_long(policies: DataFrame, vocabulary: DataFrame, columns: tuple[str, ...] = tuple(CLAIMS_CATEGORICAL)) -> DataFrame:
    """(policy_id, feature, value) for every policy, categorical column and level."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), level_text(c).alias("own")) for c in columns])
    values = policies.select("policy_id", F.inline(pairs))
    return values.join(vocabulary, "column_name").select(
        "policy_id",
        F.concat("column_name", F.lit("_"), "level").alias("feature"),
        F.coalesce((F.col("own") == F.col("level")).cast("int"), F.lit(0)).alias("value"),
    )


def matrix_long(policies: DataFrame, spec: MatrixSpec, vocabulary: DataFrame) -> DataFrame:
    """Dense long form: one (policy_id, feature, value) row per policy and feature, zeros included."""
    numbers = F.array(*[F.struct(F.lit(c).alias("feature"), numeric_value(c).alias("value")) for c in spec.numeric])
    indicators = one_hot_long(policies, vocabulary, spec.categorical)
    return policies.select("policy_id", F.inline(numbers)).union(indicators.withColumn("value", F.col("value").cast("long")))


def used_columns(spec: MatrixSpec, levels: Levels, extra_excluded: tuple[str, ...] = ()) -> tuple[list[str], Levels]:
    """The numeric columns and the levels that a model uses."""
    drop = set(spec.excluded) | set(extra_excluded)
    kept = {c: [x for x in levels.get(c, []) if f"{c}_{x}" not in drop] for c in spec.categorical}
    return [c for c in spec.numeric if c not in drop], {c: x for c, x in kept.items() if x}


def feature_names(spec: MatrixSpec, levels: Levels, extra_excluded: tuple[str, ...] = ()) -> list[str]:
    """Names of the model's features in vector order: the matrix features not excluded."""
    numeric, kept = used_columns(spec, levels, extra_excluded)
    return numeric + [f"{c}_{x}" for c, own in kept.items() for x in own]


def feature_vector(policies: DataFrame, spec: MatrixSpec, levels: Levels, extra_excluded: tuple[str, ...] = ()) -> DataFrame:
    """policy_id, label and a sparse ``features`` vector."""
    numeric, kept = used_columns(spec, levels, extra_excluded)
    rows = policies.select(
        "policy_id",
        numeric_value(spec.label).cast("double").alias("label"),
        *[numeric_value(c).cast("double").alias(f"n_{c}") for c in numeric],
        *[level_text(c).alias(f"c_{c}") for c in kept],
    )
    blocks = [f"n_{c}" for c in numeric]
    if kept:
        indexer = StringIndexerModel.from_arrays_of_labels(
            list(kept.values()), inputCols=[f"c_{c}" for c in kept], outputCols=[f"i_{c}" for c in kept], handleInvalid="keep"
        )
        rows = indexer.transform(rows)
        # Only the number of levels: the encoder cannot name vector slots after every text, such as an empty one.
        for c, own in kept.items():
            rows = rows.withMetadata(f"i_{c}", {"ml_attr": {"type": "nominal", "num_vals": len(own)}})
        # Unknown and null values get the index after the last level, which is encoded as all zeros.
        encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in kept], outputCols=[f"v_{c}" for c in kept], handleInvalid="keep")
        rows = encoder.fit(rows).transform(rows)
        blocks += [f"v_{c}" for c in kept]
    return VectorAssembler(inputCols=blocks, outputCol="features").transform(rows).select("policy_id", "label", "features")
