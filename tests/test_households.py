"""Policies linked by address, on rows made up for the test and against a recursive query."""

import datetime
import random

import duckdb

from claimcast.operators.components import connected_components
from claimcast.plans.households import LINKED_POLICIES_SQL, linked_policies

SCHEMA = "policy_id long, garaging_address string, garaging_address_2 string, garaging_city string, policy_start_date date, claim_date_of_loss date"


def day(n):
    return datetime.date(2020, 1, n)


def test_links_reach_over_several_addresses(spark):
    rows = [
        (1, "1 Elm St", None, "Miami", day(10), day(12)),
        (1, "1 Elm St", None, "Miami", day(10), day(12)),
        (2, " 1  elm\tst ", "", "MIAMI", day(12), None),
        (2, "9 Oak Rd", "Apt 1", "Miami", day(20), day(3)),
        (3, "9 oak rd", "apt 1", "miami", day(13), None),
        (4, "9 Oak Rd", "Apt 2", "Miami", day(13), None),
        (5, " ", None, "Miami", day(1), None),
        (6, None, None, "Miami", day(1), None),
        (7, "1 Elm St", None, "Miami", None, day(1)),
        (0, "9 Oak Rd", "Apt 2", "Miami", day(1), None),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, linked_policies(table).collect()))
    assert got == [(1, 1, 4, 2), (2, 1, 4, 1), (3, 1, 4, 3), (7, 1, 4, 0)]
    assert linked_policies(table.limit(0)).count() == 0


def test_long_chains_and_stars_are_one_component(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 181)} | {i: 500 for i in range(500, 560)}


def test_households_match_sql(spark):
    # Made-up policies, a few of which share each address.
    pick = random.Random(8)
    maybe_day = lambda: day(pick.randint(1, 28)) if pick.random() < 0.7 else None
    rows = [(pick.randint(0, 150), f"{pick.randint(1, 140)} Elm St", None, "Miami", maybe_day(), maybe_day()) for _ in range(220)]
    table = spark.createDataFrame(rows, SCHEMA)
    db = duckdb.connect()
    db.execute("CREATE TABLE policy_txns (" + SCHEMA.replace("long", "bigint").replace("string", "varchar") + ")")
    db.executemany("INSERT INTO policy_txns VALUES (?, ?, ?, ?, ?, ?)", rows)
    got = sorted(map(tuple, linked_policies(table).collect()))
    assert got == sorted(db.execute(LINKED_POLICIES_SQL).fetchall())
    assert len(got) > 50 and sum(r[3] for r in got) > 50
