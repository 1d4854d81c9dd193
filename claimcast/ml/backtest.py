"""How well early claims and endorsements of a year's terms can be predicted from earlier years alone.

The per-policy models see a policy's whole history and are tested on other policies of the same years. Here
time is respected: features are what was known on a term's first day, each year's terms are scored by a
model fitted on all terms of earlier years, and the setting comes from the first year, which is never scored."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.functions.buckets import age_bucket, city_bucket, prior_insurer_group
from claimcast.functions.dates import start_dow, start_month
from claimcast.functions.premium import written_premium
from claimcast.ml.encoding import MatrixSpec, category_levels, collected_levels, feature_names, feature_vector
from claimcast.ml.evaluation import holdout_metrics
from claimcast.ml.search import random_search
from claimcast.plans.preprocess import first_per_policy, is_eligible_term
from claimcast.plans.terms import history_rows, terms_as_of_start
from claimcast.schema import ENDORSEMENT_CATEGORICAL, ENDORSEMENT_NUMERIC
from claimcast.session import spread, stored
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings

HISTORY = ("known_claims", "known_endorsements", "known_addresses", "days_since_loss")
# Not known on the first day: set later in the term, or taken from the whole ledger.
LATER = {
    "was_reinstated", "flagged_for_non_renewal", "non_renewal_reason",
    "has_endorsement_first_7", "has_garaging_address_2", "territory_group", "agency_code_group",
}
NUMERIC = tuple(c for c in ENDORSEMENT_NUMERIC if c not in LATER) + HISTORY
CATEGORICAL = tuple(c for c in ENDORSEMENT_CATEGORICAL if c not in LATER)
SPECS = (
    MatrixSpec("claims", NUMERIC, CATEGORICAL, "early_claim", ()),
    MatrixSpec("endorsement", NUMERIC, CATEGORICAL, "early_endorsement", ()),
)


def terms_on_first_day(raw: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per term with its start year, its policy's history before the start, the first values of the
    term's own rows, and both outcomes."""
    rows = history_rows(raw, settings).where(is_eligible_term(settings) & F.col("policy_start_date").isNotNull())
    rows = rows.withColumns(
        {
            "age_bucket": age_bucket(F.col("driver_one_age"), settings),
            "prior_insurance_group": prior_insurer_group(F.col("prior_insurance_company"), settings),
            "garaging_city_bucket": city_bucket(F.col("garaging_city"), settings),
            "written_premium_amt": written_premium(F.col("written_premium_total"), F.col("written_premium_incr")),
            "policy_start_dow": start_dow(F.col("policy_start_date")),
            "policy_start_month": start_month(F.col("policy_start_date")),
        }
    )
    own = first_per_policy(rows.drop(*LATER), ("policy_id", "policy_start_date"))
    history = terms_as_of_start(raw, settings).withColumn("days_since_loss", F.coalesce("days_since_loss", F.lit(10_000)))
    return history.join(own, ["policy_id", "policy_start_date"]).withColumn("year", F.year("policy_start_date"))


def backtest_by_year(terms: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per model and start year after the first: the terms trained on and tested, and the area under the
    ROC curve. ``terms`` as from :func:`terms_on_first_day`; a table without a second year gives no rows."""
    spark = terms.sparkSession
    terms = stored(terms, "backtest_terms")
    years = sorted(r.year for r in terms.select("year").distinct().collect())
    schema = "model string, test_year int, train_terms bigint, test_terms bigint, positives bigint, auc double"
    if len(years) < 2:
        return spark.createDataFrame([], schema)

    def levels_of(train: DataFrame) -> dict:
        return collected_levels(category_levels(train, list(CATEGORICAL)))

    def best_setting(spec: MatrixSpec) -> dict:
        first = terms.where(F.col("year") == years[0])
        # Fewest trees: each year's fit is a model of its own.
        search = random_search(first, spec, levels_of(first), replace(settings, grid_max_iter=settings.grid_max_iter[:1]))
        return next(r for r in search if r["best"])

    def test(spec: MatrixSpec, setting: dict, year: int) -> tuple:
        train = terms.where(F.col("year") < year)
        levels = levels_of(train)
        vectors = spread(stored(feature_vector(train, spec, levels), "backtest_vectors"), len(feature_names(spec, levels)))
        trees = GBTClassifier(maxIter=setting["max_iter"], stepSize=setting["step_size"], maxDepth=setting["max_depth"], seed=settings.search_seed, checkpointInterval=10)
        scored = trees.fit(vectors).transform(feature_vector(terms.where(F.col("year") == year), spec, levels))
        p = vector_to_array("probability")[1]
        scored = stored(scored.select("policy_id", F.col("label").cast("int").alias("label"), p.alias("probability"), (p > settings.threshold).cast("int").alias("prediction")), "backtest_scores")
        found = holdout_metrics(scored, spec.name).first()
        return spec.name, year, vectors.count(), found.test_policies, found.positives, found.auc

    # The fits are chains of small jobs; side by side they keep the cluster busy.
    with ThreadPoolExecutor(8) as pool:
        settings_of = dict(zip(SPECS, pool.map(best_setting, SPECS), strict=True))
        rows = list(pool.map(lambda task: test(task[0], settings_of[task[0]], task[1]), [(s, y) for s in SPECS for y in years[1:]]))
    return spark.createDataFrame(rows, schema)
