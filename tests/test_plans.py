"""Plan shape: no Python in the ledger plans, no window partitioned by policy over ledger rows, and
filters reaching the Parquet scan."""

from claimcast import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_table_has_no_python_and_no_policy_window(spark, small_dir):
    plan = _plan(jobs.term_table(spark, small_dir))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan


def test_first_per_policy_is_an_aggregate(spark, small_dir):
    plan = _plan(jobs.first_per_policy(spark, small_dir))
    assert "Window" not in plan and "EvalPython" not in plan


def test_column_pruning_reaches_scan(spark, small_dir):
    plan = _plan(jobs.days_between(spark, small_dir))
    assert "ReadSchema: struct<policy_id:bigint,policy_transaction_date:date,policy_start_date:date>" in plan
