"""Composed plans: the cleaned ledger, the featured term table, per-policy tables and reports."""
