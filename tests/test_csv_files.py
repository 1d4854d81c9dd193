"""CSV written and read back: every value with its type, whatever text it holds."""

import math
import tempfile
from collections import Counter
from datetime import date

from claimcast import jobs
from claimcast.operators import cleaning
from claimcast.operators.cleaning import clean_ledger
from claimcast.schema import LEDGER_COLUMNS
from claimcast.sources.ledger import read_ledger
from tests.helpers import rows_of


def test_cleaned_ledger_round_trip(spark, small_dir):
    cleaned = clean_ledger(read_ledger(spark, f"{small_dir}/policy_txns.parquet"))
    back = jobs.csv_sink_round_trip(spark, small_dir)
    assert Counter(map(repr, back.collect())) == Counter(map(repr, cleaned.collect()))


def test_ledger_from_a_csv_file_leads_to_the_term_table(spark, tmp_path):
    # A made-up export: odd header spelling, a quoted comma, null tokens, a short record and a bad date.
    (tmp_path / "export.csv").write_text(
        "Policy ID,Transaction Type,Policy Start Date,POLICY END DATE,Flagged For Non-Renewal,Garaging Address,Written Premium Total\n"
        '1,New Business,1/5/2018,07/05/2018,0,"1 Main St, Apt 2",N/A\n'
        "2.0,Renewal ,1/5/2018,1/5/2019,1.0,,812.5\n"
        "3,Renewal,1/5/2018\n"
        "4,Renewal,2/30/2018,1/5/2019,0,x,1\n"
    )
    rejected = jobs.import_ledger(spark, str(tmp_path / "export.csv"), str(tmp_path))
    assert sorted((r.reason, r.record.split(",")[0]) for r in rejected.collect()) == [("bad_value", "4"), ("field_count", "3")]
    rows = {r.policy_id: r for r in jobs.dedup_rows(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 2} and rows[1].garaging_address == "1 Main St, Apt 2" and rows[1].written_premium_total is None
    assert rows[2].transaction_type == "Renewal " and rows[2].flagged_for_non_renewal == 1 and rows[2].policy_start_date == date(2018, 1, 5)
    assert [(r.policy_id, r.transaction_type) for r in jobs.term_table(spark, str(tmp_path)).collect()] == [(1, "new business")]


def test_distinct_rows_shuffles_only_rows_that_may_have_copies(spark, small_dir, monkeypatch):
    ledger = read_ledger(spark, f"{small_dir}/policy_txns.parquet")
    twice = ledger.union(ledger.limit(100))
    want = rows_of(cleaning.dedup_rows(twice, LEDGER_COLUMNS))
    found = cleaning.distinct_rows(twice)
    assert rows_of(found) == want
    assert found._jdf.queryExecution().executedPlan().toString().count("LeftAnti, BuildRight") >= 1
    monkeypatch.setattr(cleaning, "REPEATED_KEYS", 1)
    assert rows_of(cleaning.distinct_rows(twice)) == want
