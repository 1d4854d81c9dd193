"""Readers and writers: the typed Parquet ledger, raw CSV export files and plain CSV."""
