"""The typed transaction ledger and its restatements, as landed in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.schema import LEDGER_COLUMNS, LEDGER_TYPES, LOADED_AT


def conform_ledger(df: DataFrame, extra: tuple[str, ...] = (LOADED_AT,)) -> DataFrame:
    """Select the ledger's columns in declared order and types, matching names case-insensitively.

    Fails early, naming every missing column. ``extra`` columns are kept after the ledger's when present."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in LEDGER_COLUMNS if c not in by_lower]
    if missing:
        raise ValueError(f"ledger is missing columns: {', '.join(missing)}")
    cols = [F.col(f"`{by_lower[c]}`").cast(LEDGER_TYPES[c]).alias(c) for c in LEDGER_COLUMNS]
    cols += [F.col(f"`{by_lower[e]}`").alias(e) for e in extra if e in by_lower]
    return df.select(*cols)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger: 58 source columns and loaded_at."""
    return conform_ledger(spark.read.parquet(path))


def read_restatements(spark: SparkSession, path: str) -> DataFrame:
    """Restated policy histories: the ledger's columns plus restatement_id and restated_at."""
    return conform_ledger(spark.read.parquet(path), extra=("restatement_id", "restated_at"))
