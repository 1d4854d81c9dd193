"""Category drift and threshold tables over small tables built here."""

import pytest

from claimcast import jobs
from claimcast.plans.reports import category_drift


def _terms(spark, values):
    return spark.createDataFrame([(a, b) for a, b in values], "kind string, term int")


def test_drift_counts_shares_and_unseen_values(spark):
    known = _terms(spark, [("a", 1), ("a", 1), ("b", 1), (None, 1)])
    new = _terms(spark, [("a", 2), ("c", 2), ("c", 2), ("d", None)])
    rows = {r["column_name"]: r for r in category_drift(new, known, ["kind", "term"]).collect()}
    assert rows["kind"]["drift"] == pytest.approx((0.25 + 0.25 + 0.25 + 0.5 + 0.25) / 2)
    assert (rows["kind"]["unseen_levels"], rows["kind"]["unseen_terms"]) == (2, 3)
    assert rows["term"]["drift"] == pytest.approx(1.0)
    assert (rows["term"]["unseen_levels"], rows["term"]["unseen_terms"]) == (1, 3)


def test_drift_without_rows(spark):
    known, none = _terms(spark, [("a", 1)]), _terms(spark, [])
    assert [tuple(r) for r in category_drift(none, known, ["kind"]).collect()] == [("kind", None, 0, 0)]
    assert [tuple(r) for r in category_drift(known, none, ["kind"]).collect()] == [("kind", None, 1, 1)]
    assert [tuple(r) for r in category_drift(none, none, ["kind"]).collect()] == [("kind", None, 0, 0)]


def test_drift_of_exports_covers_every_category(spark, small_dir):
    rows = jobs.category_drift(spark, small_dir).collect()
    assert len(rows) == 20 and all(0 <= r["drift"] <= 1 for r in rows)
