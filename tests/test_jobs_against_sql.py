"""Each ledger job against an independent SQL statement of its result, run in DuckDB over the same
stored tables."""

import pytest

from claimcast import jobs
from claimcast.plans.oracle_sql import ORACLES
from tests.helpers import rows_of, sql_rows

# The stored vocabulary comes with trained models; its table is checked below without training.
NOT_HERE = {"category_vocabulary"}


@pytest.mark.parametrize("name", sorted(set(ORACLES) - NOT_HERE))
def test_job_matches_sql(spark, small_dir, duck, name):
    result = getattr(jobs, name)(spark, small_dir)
    assert rows_of(result) == sql_rows(duck, ORACLES[name])


def test_entry_totals(spark, small_dir):
    rates = jobs.early_claim_rate_by_age(spark, small_dir)
    policies = jobs.first_per_policy(spark, small_dir).count()
    assert sum(r["policies"] for r in rates.collect()) == policies
    for r in rates.collect():
        assert r["rate"] == pytest.approx(r["early_claims"] / r["policies"])


def test_vocabulary_matches_sql(spark, small_dir, duck):
    assert rows_of(jobs.category_vocabulary(spark, small_dir)) == sql_rows(duck, ORACLES["category_vocabulary"])
