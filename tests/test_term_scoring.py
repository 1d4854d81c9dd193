"""Scores of terms that stream in come from the rows received by then."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from claimcast.operators.cleaning import clean_ledger
from claimcast.operators.policy_facts import merged_facts, partial_facts, policy_facts
from claimcast.operators.tiers import CODE_COLUMNS, code_counts
from claimcast.sources.ledger import read_ledger
from tests.helpers import rows_of


def test_facts_of_parts_are_those_of_the_whole_ledger(spark, small_dir):
    cleaned = clean_ledger(read_ledger(spark, f"{small_dir}/policy_txns.parquet"))
    later = F.col("policy_transaction_date") >= F.lit(dt.date(2018, 6, 1))
    parts = [partial_facts(cleaned.where(p), CODE_COLUMNS) for p in (F.coalesce(later, F.lit(False)), ~F.coalesce(later, F.lit(False)))]
    both = parts[0].union(parts[1])
    assert all(p.count() for p in parts) and both.count() < cleaned.count()
    assert rows_of(merged_facts(both)) == rows_of(policy_facts(cleaned))
    assert rows_of(code_counts(both, "agency_code")) == rows_of(code_counts(cleaned, "agency_code"))
