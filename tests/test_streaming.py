"""Streaming jobs stopped part-way and restarted on the same folder end equal to the batch jobs."""

import tempfile
import time

from pyspark.sql import functions as F

from claimcast import jobs
from claimcast.operators import cleaning
from claimcast.operators.restatements import apply_restatements
from claimcast.schema import LOADED_AT
from claimcast.sources.ledger import read_ledger
from claimcast.streaming.tables import KeyedTable
from tests.helpers import rows_of


def test_export_ingest_equals_scan(spark, small_dir):
    assert rows_of(jobs.ingest_exports_stream(spark, small_dir)) == rows_of(jobs.csv_scan(spark, small_dir))


def test_restatement_stream_equals_batch(spark, small_dir):
    assert rows_of(jobs.stream_restatements_merge(spark, small_dir)) == rows_of(jobs.apply_restatements(spark, small_dir))


def test_flags_can_be_read_after_any_batch_and_batches_may_run_again(spark, small_dir):
    raw = read_ledger(spark, f"{small_dir}/policy_txns.parquet")
    half = raw.select(F.percentile_approx(F.unix_micros(LOADED_AT), 0.5)).first()[0]
    early = raw.where(F.unix_micros(LOADED_AT) <= half)
    folder = tempfile.mkdtemp(prefix="/tmp/upsert-")
    table = KeyedTable(spark, folder, ("policy_id",), buckets=4)
    count = lambda rows: rows.groupBy("policy_id").agg(F.sum("n").alias("n"))
    ones = lambda rows: count(rows.select("policy_id", F.lit(1).cast("long").alias("n")))
    table.upsert(ones(early), 0, count)
    assert rows_of(table.read()) == rows_of(ones(early))
    for _ in range(2):
        table.upsert(ones(raw.where(F.unix_micros(LOADED_AT) > half)), 1, count)
        assert rows_of(table.read()) == rows_of(ones(raw))
    untouched = ones(early).where("policy_id IS NOT NULL").limit(1)
    table.upsert(untouched, 2, count)
    assert spark.read.parquet(f"{folder}/rows/batch_id=2").select("bucket").distinct().count() == 1


def test_row_keys_tell_apart_what_rows_hold(spark):
    rows = [(None, "a", 0.0), ("a", None, 0.0), ("a", "", 0.0), ("", "a", 0.0), (None, "a", -0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    keys = [r[0] for r in df.select(cleaning.row_key(df.columns)).collect()]
    assert len(set(keys)) == 4 and keys[0] == keys[4]
