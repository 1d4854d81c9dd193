"""Boundary cases of the per-policy facts and term filter, on a small ledger built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimcast.functions.buckets import age_bucket, city_bucket, prior_insurer_group
from claimcast.functions.premium import threshold_flag, written_premium
from claimcast.functions.dates import parse_mdy_date
from claimcast.functions.tiers import equal_width_tier
from claimcast.operators import cleaning
from claimcast.plans import reports
from claimcast.schema import LEDGER_COLUMNS, LOADED_AT, STORED_SCHEMA
from claimcast.sources.ledger import read_ledger


def D(md, year=2018):
    m, d = md
    return dt.date(year, m, d)


def row(pid, ttype, txn, **kw):
    base = {c: None for c in LEDGER_COLUMNS}
    base.update(
        policy_id=pid,
        transaction_type=ttype,
        policy_transaction_date=txn,
        policy_start_date=dt.date(2018, 1, 1),
        policy_end_date=dt.date(2018, 7, 1),
        written_premium_total=600.0,
        written_premium_incr=600.0,
        garaging_address="1 Main St",
        territory_code=1,
        agency_code="AG1",
        driver_one_age=40,
    )
    base.update(kw)
    base["loaded_at"] = dt.datetime(2019, 1, 1)
    return base


def endorsement(pid, date, **kw):
    return row(pid, "Endorsement", date, effective_date_endorsement=date, **kw)


def loss(pid, date, **kw):
    return row(pid, "Endorsement", date, claim_date_of_loss=date, **kw)


def boundary_rows():
    # A made-up ledger for the test: thirteen policies, each pinning one boundary of the rules.
    nb = lambda pid, **kw: row(pid, "New Business", dt.date(2018, 1, 1), **kw)
    rows = []
    for pid in range(1, 14):
        if pid == 11:
            rows.append(nb(pid, policy_end_date=dt.date(2018, 1, 1)))
        elif pid == 12:
            rows.append(nb(pid, written_premium_incr=-50.0))
        elif pid == 13:
            rows.append(nb(pid, policy_end_date=None, garaging_address=None, written_premium_incr=None))
        else:
            rows.append(nb(pid))
    rows += [endorsement(2, D((1, 8))), loss(2, D((1, 15)))]
    rows += [endorsement(3, D((1, 9))), loss(3, D((1, 16)))]
    rows += [
        endorsement(4, D((3, 1))),
        endorsement(4, D((3, 1)), written_premium_incr=10.0),
        endorsement(4, D((6, 17))),
        endorsement(4, D((6, 18))),
        loss(4, D((6, 17))),
    ]
    rows += [loss(5, D((3, 1))), loss(5, D((6, 30)))]
    rows += [endorsement(6, dt.date(2017, 12, 30))]
    rows += [endorsement(7, D((2, 1))), loss(7, D((1, 5)))]
    rows += [loss(8, D((1, 5)))]
    rows += [row(9, "Cancel", dt.date(2018, 1, 1))]
    rows += [row(10, "Cancel", dt.date(2018, 1, 1), claim_date_of_loss=dt.date(2018, 1, 1))]
    rows += [
        row(
            12,
            "Renewal",
            dt.date(2018, 7, 1),
            policy_start_date=dt.date(2018, 7, 1),
            policy_end_date=dt.date(2019, 1, 1),
            written_premium_total=1300.0,
            written_premium_incr=700.0,
            garaging_address="2 Oak Ave",
            garaging_address_2="Apt 4",
        )
    ]
    return rows


EXPECTED = {
    # policy: (term rows, e7, c14, l14, min_count, max_count, address_count, address_2, first premium)
    1: (1, 0, 0, 0, None, None, 1, None, 600.0),
    2: (1, 1, 1, 0, 1, None, 1, None, 600.0),
    3: (1, 0, 0, 0, None, None, 1, None, 600.0),
    4: (1, 0, 0, 1, None, 2, 1, None, 600.0),
    5: (1, 0, 0, 0, None, None, 1, None, 600.0),
    6: (1, 1, 0, 0, None, None, 1, None, 600.0),
    7: (1, 0, 1, 0, 0, None, 1, None, 600.0),
    8: (1, 0, 1, 0, None, None, 1, None, 600.0),
    10: (1, 0, 1, 0, None, None, 1, None, 600.0),
    12: (2, 0, 0, 0, None, None, 2, 1, 700.0),
    13: (1, 0, 0, 0, None, None, 0, None, 600.0),
}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = boundary_rows()
    return spark.createDataFrame([tuple(r[f.name] for f in STORED_SCHEMA.fields) for r in rows], STORED_SCHEMA)


def _one(spark, expr, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_age_bucket_edges(spark):
    got = _one(spark, age_bucket(F.col("a")), [29, 30, 69, 70, None, -3, 199], "a int")
    assert got == ["less_than_30", "30_to_40", "60_to_70", "greater_than_70", "less_than_30", "less_than_30", "greater_than_70"]


def test_city_bucket(spark):
    got = _one(spark, city_bucket(F.col("c")), ["miami", "MIAMI", "opa locka", "opa-locka", "miami beach", None, " hialeah"], "c string")
    assert got == ["miami", "miami", "medium_vol_city", "low_vol_city", "low_vol_city", "low_vol_city", "low_vol_city"]


def test_prior_insurer_group(spark):
    got = _one(spark, prior_insurer_group(F.col("c")), ["united auto", "United Auto", "united  auto", None, "acme"], "c string")
    assert got == ["united_auto", "united_auto", "other", "other", "other"]


def test_written_premium(spark):
    df = spark.createDataFrame([(600.0, 0.0), (600.0, 200.0), (-50.0, -50.0), (600.0, -50.0)], "t double, i double")
    assert [r[0] for r in df.select(written_premium(F.col("t"), F.col("i"))).collect()] == [600.0, 200.0, -50.0, None]


def test_threshold_flag(spark):
    got = _one(spark, threshold_flag(F.col("p"), 0.5), [0.5, 0.49, None, float("nan"), 0.9], "p double")
    assert got == [1, 0, 0, 0, 1]


def test_dates(spark):
    got = _one(spark, parse_mdy_date(F.col("s")), ["1/5/2018", "01/05/2018", "2/30/2018", "2019-02-11", "", None], "s string")
    assert got == [dt.date(2018, 1, 5), dt.date(2018, 1, 5), None, None, None, None]


def test_equal_width_tier(spark):
    df = spark.createDataFrame([(n,) for n in [1, 3, 4, 9, 11]], "n long")
    got = [r[0] for r in df.select(equal_width_tier(F.col("n"), F.lit(1), F.lit(11))).collect()]
    assert got == [5, 5, 4, 2, 1]
    assert [r[0] for r in df.select(equal_width_tier(F.col("n"), F.lit(4), F.lit(4))).collect()] == [3] * 5


def test_cleaning_steps(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("a", 1), ("A", None)], "s string, n int")
    assert cleaning.dedup_rows(df).count() == 3
    filled = cleaning.fill_missing(df)
    assert sorted(r["n"] for r in filled.collect()) == [0, 1, 1, 1]
    assert {r["s"] for r in cleaning.lowercase_strings(df).collect()} == {"a"}
    amounts = spark.createDataFrame([(2.9,), (-2.9,), (0.5,), (None,)], "written_premium_total double")
    assert [r[0] for r in cleaning.cast_to_int(amounts).collect()] == [2, -2, 0, 0]
    assert cleaning.normalize_name("Flagged For Non-Renewal") == "flagged_for_non-renewal"
    assert cleaning.normalize_name("A  B") == "a__b"


def test_duplicate_report_reads_the_ledger_once(spark, small_dir):
    raw = read_ledger(spark, f"{small_dir}/policy_txns.parquet")
    report = reports.duplicate_report(raw)
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    columns = [c for c in raw.columns if c != LOADED_AT]
    expected = (raw.count(), raw.distinct().count(), raw.select(*columns).distinct().count(), raw.where("policy_id IS NULL").count())
    assert tuple(report.first()) == expected
