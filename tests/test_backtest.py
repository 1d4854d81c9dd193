"""Later years never reach a fit."""

from dataclasses import replace

from pyspark.sql import functions as F

from claimcast.ml.backtest import backtest_by_year, terms_on_first_day
from claimcast.session import stored
from claimcast.settings import DEFAULT_SETTINGS
from claimcast.sources.ledger import read_ledger

QUICK = replace(DEFAULT_SETTINGS, grid_max_iter=(3,), search_settings=1)


def test_scores_of_a_year_do_not_depend_on_later_terms(spark, small_dir):
    raw = read_ledger(spark, f"{small_dir}/policy_txns.parquet")
    terms = stored(terms_on_first_day(raw), "test_terms")
    assert terms.count() == terms.select("policy_id", "policy_start_date").distinct().count() > 0
    first, second, third = sorted(r.year for r in terms.select("year").distinct().collect())[:3]
    known = terms.where(F.col("year") <= third)
    # Everything about the third year is different, outcomes included.
    later = {"early_claim": 1 - F.col("early_claim"), "early_endorsement": 1 - F.col("early_endorsement"), "driver_one_gender": F.lit("new"), "policy_vehicles": F.lit(99)}
    changed = known.withColumns({c: F.when(F.col("year") == third, v).otherwise(F.col(c)) for c, v in later.items()})
    rows, others = ({(r.model, r.test_year): r for r in backtest_by_year(t, QUICK).collect()} for t in (known, changed))
    assert set(rows) == {(m, y) for m in ("claims", "endorsement") for y in (second, third)}
    for model in ("claims", "endorsement"):
        assert rows[model, second] == others[model, second]
        assert rows[model, second].train_terms == terms.where(F.col("year") == first).count()
        assert rows[model, third].positives + others[model, third].positives == rows[model, third].test_terms
    assert backtest_by_year(terms.where(F.col("year") == first), QUICK).count() == 0
