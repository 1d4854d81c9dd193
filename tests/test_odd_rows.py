"""The jobs over the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from claimcast import jobs
from claimcast.plans.oracle_sql import ORACLES
from tests.helpers import rows_of, sql_rows

CHECKED = [
    "dedup_rows",
    "early_claim_flag",
    "late_claim_flag",
    "endorsements_before_first_claim",
    "equal_width_tier",
    "eligible_terms",
    "first_per_policy",
    "flag_rates_by_segment",
    "policy_summary",
    "validate_ledger",
    "duplicate_report",
    "apply_restatements",
    "restatement_audit",
    "sort_ledger",
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("policy_txns", "policy_restatements"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_odd_rows_match_sql(spark, odd_dir, odd_duck, name):
    assert rows_of(getattr(jobs, name)(spark, odd_dir)) == sql_rows(odd_duck, ORACLES[name])


def test_rows_without_policy_pool_under_zero(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/policy_txns.parquet")
    if raw.where("policy_id IS NULL").count() == 0:
        pytest.skip("no rows without a policy")
    ids = {r["policy_id"] for r in jobs.policy_summary(spark, odd_dir).collect()}
    assert 0 in ids and None not in ids
