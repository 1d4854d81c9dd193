"""Policies that belong together because they are garaged at the same addresses.

A new policy of a household that has had claims before is a different risk from one without any history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.operators.components import connected_components
from claimcast.session import stored

ADDRESS_COLUMNS = ("garaging_address", "garaging_address_2", "garaging_city")

# The same result by a recursive query over all pairs, for checking small tables in another engine.
LINKED_POLICIES_SQL = r"""
WITH RECURSIVE c AS (
  SELECT policy_id, policy_start_date, claim_date_of_loss,
    trim(regexp_replace(lower(coalesce(garaging_address, '')), '[ \t\r\n]+', ' ', 'g')) AS a,
    trim(regexp_replace(lower(coalesce(garaging_address_2, '')), '[ \t\r\n]+', ' ', 'g')) AS b,
    trim(regexp_replace(lower(coalesce(garaging_city, '')), '[ \t\r\n]+', ' ', 'g')) AS t
  FROM policy_txns WHERE coalesce(policy_id, 0) <> 0),
p AS (SELECT DISTINCT policy_id, a, b, t FROM c WHERE a <> ''),
e AS (SELECT DISTINCT x.policy_id AS i, y.policy_id AS j FROM p x JOIN p y USING (a, b, t)),
r AS (SELECT i, j FROM e UNION SELECT r.i, e.j FROM r JOIN e ON r.j = e.i),
g AS (SELECT i AS policy_id, min(j) AS group_id, count(*) AS group_policies FROM r GROUP BY i HAVING count(*) > 1),
s AS (SELECT policy_id, min(policy_start_date) AS start FROM c GROUP BY policy_id),
l AS (SELECT DISTINCT policy_id, claim_date_of_loss AS loss FROM c WHERE claim_date_of_loss IS NOT NULL)
SELECT g.policy_id, g.group_id, g.group_policies, count(l.loss) AS earlier_claims
FROM g JOIN s USING (policy_id) JOIN g h ON h.group_id = g.group_id
LEFT JOIN l ON l.policy_id = h.policy_id AND h.policy_id <> g.policy_id AND l.loss < s.start
GROUP BY ALL
"""


def _plain(text: str) -> Column:
    """Lower case, with every run of white space as one space and none at the ends; null as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t\r\n]+", " "))


def linked_policies(cleaned: DataFrame) -> DataFrame:
    """``policy_id, group_id, group_policies, earlier_claims`` for each policy that shares an address with
    another one, directly or through others.

    ``earlier_claims`` counts the claims (distinct loss dates of a policy) on the group's other policies before
    this one first started; without a start date it is 0. Rows without a policy or an address link nothing.
    Neither the policies of an address nor those of a group are ever paired: each address links its policies to
    the smallest one, and claims are summed per group and day before policies look them up."""
    rows = cleaned.where("policy_id != 0")
    address = F.sha2(F.to_json(F.array(*[_plain(c) for c in ADDRESS_COLUMNS])), 256)
    places = stored(rows.where(_plain(ADDRESS_COLUMNS[0]) != "").select("policy_id", address.alias("address")).distinct(), "policy_addresses")
    first = stored(places.groupBy("address").agg(F.min("policy_id").alias("first_policy")), "address_policies")
    groups = connected_components(places.join(first, "address").select("policy_id", "first_policy"))
    dates = rows.groupBy("policy_id").agg(F.min("policy_start_date").alias("start"), F.collect_set("claim_date_of_loss").alias("losses"))
    members = groups.select(F.col("node").alias("policy_id"), F.col("component").alias("group_id")).join(stored(dates, "policy_dates"), "policy_id")
    members = stored(members, "group_members")

    # One row per group and day on which a policy started or a loss happened.
    days = members.select("group_id", F.col("start").alias("day"), F.lit(0).alias("claims")).union(
        members.select("group_id", F.explode("losses"), F.lit(1))
    )
    before = Window.partitionBy("group_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = days.where("day is not null").groupBy("group_id", "day").agg(F.sum("claims").alias("claims"))
    so_far = stored(per_day.select("group_id", F.col("day").alias("start"), F.sum("claims").over(before).alias("all_before")), "group_claims")
    sizes = stored(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_policies")), "group_sizes")
    own_before = F.size(F.filter("losses", lambda day: day < F.col("start")))
    return (
        members.join(sizes, "group_id")
        .join(so_far, ["group_id", "start"], "left")
        .select("policy_id", "group_id", "group_policies", F.coalesce(F.col("all_before") - own_before, F.lit(0)).cast("long").alias("earlier_claims"))
    )
