"""Row-level cleaning of the ledger, in the order the scoring jobs apply it:
deduplicate, fill numeric nulls, lowercase text, relabel claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcast.schema import AMOUNT_COLUMNS, LEDGER_COLUMNS, LOADED_AT
from claimcast.session import stored
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def dedup_rows(ledger: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of the source columns (nulls equal, text exact).

    The load time is not part of a row's identity, so re-sent copies collapse. Spark plans this as a
    hash aggregate with a map-side partial step, so a row repeated many times is combined before the
    shuffle rather than piling up in one task."""
    cols = columns or [c for c in ledger.columns if c != LOADED_AT]
    return ledger.select(*cols).dropDuplicates()


# Keys that a join of :func:`distinct_rows` holds in every executor at most.
REPEATED_KEYS = 5_000_000


def distinct_rows(ledger: DataFrame) -> DataFrame:
    """:func:`dedup_rows` over the source columns for a result that is as large as the ledger, where most rows have no
    copy: only hashes are shuffled to find those that may have one, and only these are compared in full."""
    keyed = ledger.select(*LEDGER_COLUMNS, F.xxhash64(*LEDGER_COLUMNS).alias("_key"))
    repeated = stored(keyed.groupBy("_key").count().where(F.col("count") > 1).select("_key"), "repeated_rows")
    if repeated.count() > REPEATED_KEYS:
        return dedup_rows(ledger, LEDGER_COLUMNS)
    single = keyed.join(F.broadcast(repeated), "_key", "left_anti")
    copies = keyed.join(F.broadcast(repeated), "_key", "left_semi")
    return single.select(*LEDGER_COLUMNS).union(dedup_rows(copies, LEDGER_COLUMNS))


def row_key(columns: list[str]) -> Column:
    """128 bits of hashes as the identity of a distinct row: nulls equal, text exact, zeros of either sign equal.
    The hash passes over nulls, so which values are null is hashed as well."""
    nulls = [F.col(c).isNull() for c in columns]
    return F.concat_ws("-", *[F.xxhash64(F.lit(half), *nulls, *columns).cast("string") for half in (0, 1)])


def fill_missing(df: DataFrame, value: int = 0) -> DataFrame:
    """Every null in a numeric column becomes ``value``; dates, text and timestamps keep their nulls."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    return df.fillna(value, subset=numeric) if numeric else df


def lowercase_strings(df: DataFrame) -> DataFrame:
    """Lowercase every string column (full Unicode case mapping), never trimming."""
    return df.select(
        *[
            F.lower(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def relabel_claims(df: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Any row carrying a loss date is a claim, whatever type it was booked under."""
    return df.withColumn(
        "transaction_type",
        F.when(F.col("claim_date_of_loss").isNotNull(), F.lit(settings.claim_type)).otherwise(F.col("transaction_type")),
    )


def cast_to_int(df: DataFrame, columns: list[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Truncate the listed columns toward zero into bigint after nulls become 0; absent names are ignored."""
    present = set(df.columns)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in columns and c in present else F.col(c)
            for c in df.columns
        ]
    )


def normalize_name(raw: str) -> str:
    """Header text to a column name: lowercase, each space to '_'; other characters stay."""
    return raw.lower().replace(" ", "_")


def canonical_name(normalized: str) -> str:
    """A normalised header name in the ledger's spelling: '-' becomes '_', then '_+_' becomes '_'."""
    return normalized.replace("-", "_").replace("_+_", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns by :func:`normalize_name`, rejecting names that then collide."""
    names = [normalize_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after normalising: {', '.join(dupes)}")
    return df.toDF(*names)


def clean_ledger(ledger: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The cleaned ledger: distinct source rows, numeric nulls as 0 (policy_id included, so rows
    without a policy pool under id 0), lowercased text, and loss-date rows typed 'claim'."""
    return clean_values(dedup_rows(ledger, [c for c in LEDGER_COLUMNS]), settings)


def clean_values(rows: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The cleaning steps after the removal of repeated rows; each works on a row alone."""
    return relabel_claims(lowercase_strings(fill_missing(rows)), settings)
