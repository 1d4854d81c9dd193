"""A third of the rows under one policy id: with broadcasts off and skew splitting forced, the
per-policy results still equal the SQL statement of them."""

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from claimcast import jobs
from claimcast.operators import ordering
from claimcast.plans.oracle_sql import ORACLES
from claimcast.sources.ledger import read_ledger
from tests.helpers import rows_of, sql_rows

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_dir(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="/tmp/hot-")
    raw = spark.read.parquet(f"{small_dir}/policy_txns.parquet")
    # every third row loses its policy id, so the pooled id 0 holds a third of the ledger
    hot = raw.withColumn("policy_id", F.when(F.xxhash64("loaded_at", "policy_transaction_date") % 3 == 0, F.lit(None)).otherwise(F.col("policy_id")))
    hot.write.parquet(f"{folder}/policy_txns.parquet")
    return folder


@pytest.fixture()
def forced(spark):
    before = {k: spark.conf.get(k, None) for k in FORCED}
    for k, v in FORCED.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["first_per_policy", "term_features", "claim_features", "agency_group", "sort_ledger", "policy_summary"])
def test_hot_policy(spark, hot_dir, forced, name):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW policy_txns AS SELECT * FROM '{hot_dir}/policy_txns.parquet'")
    assert con.sql("SELECT count(*) FILTER (WHERE policy_id IS NULL) * 4 > count(*) FROM policy_txns").fetchall()[0][0]
    assert rows_of(getattr(jobs, name)(spark, hot_dir)) == sql_rows(con, ORACLES[name])


def test_sorted_ledger_shuffles_rows_once_and_cuts_a_hot_policy(spark, hot_dir, monkeypatch):
    monkeypatch.setattr(ordering, "POLICY_ROWS", 50)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW policy_txns AS SELECT * FROM '{hot_dir}/policy_txns.parquet'")
    assert rows_of(jobs.sort_ledger(spark, hot_dir)) == sql_rows(con, ORACLES["sort_ledger"])
    ordered = ordering.ordered_ledger(read_ledger(spark, f"{hot_dir}/policy_txns.parquet"))
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning" not in plan
    rows = [(r["policy_id"], r["policy_transaction_date"] is None, str(r["policy_transaction_date"]), r["row_in_policy"]) for r in ordered.collect()]
    assert rows == sorted(rows)
    # Rows of one policy in several partitions.
    parts = ordered.where("policy_id = 0").select(F.spark_partition_id()).distinct()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert parts.count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_policy_is_split(spark, hot_dir, forced):
    """Without merging of small partitions, the join of term rows and facts splits the hot policy."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        terms = jobs.term_table(spark, hot_dir)
        terms.collect()
        plan = terms._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert any("policy_id" in line and "skew=true" in line for line in plan.splitlines())
