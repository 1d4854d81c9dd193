"""Reports on how terms turn out, against plain Python over the same made-up ledger."""

import collections
import datetime as dt
import math
import random

import pytest

from claimcast.plans import outcomes
from claimcast.schema import LEDGER_TYPES, LOADED_AT

DAY = dt.timedelta(1)
LEDGER_END = dt.datetime(2021, 3, 1, 12)


def ledger(spark, rows):
    """Ledger rows from dicts; absent columns are null."""
    schema = ", ".join([*(f"{c} {t.simpleString()}" for c, t in LEDGER_TYPES.items()), f"{LOADED_AT} timestamp"])
    return spark.createDataFrame([tuple(r.get(c) for c in LEDGER_TYPES) + (LEDGER_END,) for r in rows], schema)


def term(policy, start, **more):
    return {"policy_id": policy, "transaction_type": "New Business", "policy_start_date": start, "policy_end_date": start + 180 * DAY, "policy_transaction_date": start, "written_premium_total": 360.0, **more}


def test_claim_free_share_of_terms_cut_short(spark):
    start = dt.date(2020, 1, 1)
    claim = {"transaction_type": "Claim", "policy_transaction_date": start + 90 * DAY}
    rows = [term(i, start) for i in range(1, 6)] + [term(9, start, transaction_type="renewal"), term(10, start, policy_end_date=None)]
    rows += [term(1, start, claim_date_of_loss=start + 10 * DAY, **claim), term(2, start, claim_date_of_loss=start + 30 * DAY, **claim)]
    # Policy 3 ends before its loss, policy 4 is cancelled on day 20, and the cancel of 5 was taken back.
    rows += [term(3, start, claim_date_of_loss=start + 200 * DAY, **claim), term(4, start, transaction_type="cancel", policy_transaction_date=start + 20 * DAY, effective_date_cancel=start + 20 * DAY)]
    rows += [term(5, start, was_reinstated=1, transaction_type="reinstatement", effective_date_cancel=start + 5 * DAY)] + [rows[-1]] * 2
    got = [tuple(r) for r in outcomes.time_to_first_claim(ledger(spark, rows)).orderBy("day").collect()]
    assert [r[:4] for r in got] == [("new business", 10, 5, 1), ("new business", 30, 3, 1)]
    assert got[0][4] == pytest.approx(4 / 5) and got[1][4] == pytest.approx(4 / 5 * 2 / 3)


def test_alarm_where_early_claims_become_frequent(spark):
    pick = random.Random(3)
    rows, monthly, policy = [], collections.defaultdict(lambda: [0, 0]), 0
    for agency, rate_at_end in (("Steady", 0.05), ("Rising", 0.5)):
        for month in range(1, 13):
            for _ in range(30):
                policy += 1
                start = dt.date(2020, month, pick.randrange(1, 28))
                rows.append(term(policy, start, agency_code=agency))
                early = pick.random() < (rate_at_end if month > 8 else 0.05)
                if early:
                    rows.append(term(policy, start, agency_code="other", transaction_type="Payment", claim_date_of_loss=start + 3 * DAY))
                monthly[agency.lower(), start.replace(day=1)][0] += 1
                monthly[agency.lower(), start.replace(day=1)][1] += early
    expected, history = {}, collections.defaultdict(lambda: [0, 0, 0.0])
    for (agency, month), (n, claims) in sorted(monthly.items()):
        seen = history[agency]
        if seen[0] >= 100:
            usual = n * seen[1] / seen[0]
            seen[2] = max(0.0, seen[2] + claims * math.log(2) - usual)
            expected[agency, month] = (n, claims, usual, seen[2], int(seen[2] >= 5))
        else:
            expected[agency, month] = (n, claims, None, None, 0)
        seen[0], seen[1] = seen[0] + n, seen[1] + claims
    got = {(r.agency_code, r.start_month): tuple(r)[2:] for r in outcomes.agency_claim_alarms(ledger(spark, rows + rows[:50])).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key
    alarms = {agency for (agency, _), r in got.items() if r[-1]}
    assert alarms == {"rising"}


def test_premium_earned_and_losses_by_year(spark):
    start = dt.date(2019, 12, 2)
    claim = {"transaction_type": "claim", "claim_date_of_loss": dt.date(2020, 2, 1), "claim_coverage": "bi"}
    rows = [term(1, start, agency_code="a1"), term(2, start, agency_code="A1"), term(3, start)]
    rows += [term(2, start, transaction_type="cancel", effective_date_cancel=start + 40 * DAY, policy_transaction_date=start + DAY)]
    rows += [term(1, start, incurred_loss_dcc_total=x, **claim | {"policy_transaction_date": d}) for x, d in ((50.0, None), (70.0, start + 90 * DAY), (80.0, start + 80 * DAY), (0.0, start + 99 * DAY))]
    rows += [term(1, start, **claim | {"claim_coverage": None}), rows[-1]]
    got = {r.year: tuple(r) for r in outcomes.agency_loss_ratio(ledger(spark, rows)).collect()}
    assert got[2019] == ("a1", 2019, pytest.approx(2 * 30 * 2.0), 0, 0.0, 0.0)
    assert got[2020] == ("a1", 2020, pytest.approx((150 + 10) * 2.0), 2, 70.0, pytest.approx(70 / 320))
