"""Runnable jobs: each takes a SparkSession and the folder holding the tables (policy_txns,
policy_restatements, ledger_exports as Parquet) and returns the job's result as a DataFrame.

Jobs whose purpose includes a written table (the sorted ledger, the merged ledger, the matrices, the
quarantine) write it under the session's shared checkpoint folder and return it read back."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.functions.buckets import age_bucket as age_bucket_expr
from claimcast.functions.buckets import city_bucket as city_bucket_expr
from claimcast.functions.buckets import prior_insurer_group as prior_insurer_group_expr
from claimcast.functions.dates import days_between as days_between_expr
from claimcast.functions.dates import start_dow, start_month
from claimcast.functions.premium import threshold_flag
from claimcast.functions.premium import written_premium as written_premium_expr
from claimcast.ml import backtest, calibration, explanations, models, retraining
from claimcast.ml.encoding import CLAIMS, ENDORSEMENT, SPECS, MatrixSpec, category_levels, collected_levels, matrix_long, one_hot_long
from claimcast.ml.evaluation import holdout_metrics, threshold_metrics
from claimcast.ml.split import split_label
from claimcast.operators import cleaning, restatements
from claimcast.operators.ordering import ordered_ledger
from claimcast.operators.policy_facts import policy_facts
from claimcast.operators.tiers import code_counts, code_groups, code_volume, volume_tiers
from claimcast.plans import households, outcomes, preprocess, reports
from claimcast.plans import terms as term_history
from claimcast.plans.scoring import attach_scores
from claimcast.schema import AMOUNT_COLUMNS, CLAIMS_CATEGORICAL, LEDGER_COLUMNS, LOADED_AT
from claimcast.session import job_folder, spread, stored, table_path
from claimcast.settings import DEFAULT_SETTINGS
from claimcast.sources import exports as export_parsing
from claimcast.sources.csv_files import read_ledger_csv, read_written_csv, write_csv
from claimcast.sources.ledger import read_ledger, read_restatements
from claimcast.streaming import jobs as stream_jobs
from claimcast.streaming import replay


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(data_dir, "policy_txns"))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ledger(_raw(spark, data_dir))


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "ledger_exports"))


def _run_key(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _write_table(spark: SparkSession, df: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Overwrite the job's table for these inputs and return it read back; re-running on the same
    inputs writes the same table."""
    path = job_folder(spark, job, _run_key(data_dir))
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Cleaning steps -------------------------------------------------------------------------------


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ledger rows over the 58 source columns (load time ignored)."""
    return cleaning.dedup_rows(_raw(spark, data_dir), LEDGER_COLUMNS)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric nulls as 0, every row kept."""
    return cleaning.fill_missing(_raw(spark, data_dir))


def lowercase_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.lowercase_strings(_raw(spark, data_dir))


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_to_int(_raw(spark, data_dir).select("policy_id", *AMOUNT_COLUMNS))


def relabel_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).select("policy_id", "policy_transaction_date", "claim_date_of_loss", "transaction_type")
    return cleaning.relabel_claims(raw)


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.select(
        "policy_id",
        "policy_transaction_date",
        "policy_start_date",
        days_between_expr(F.col("policy_transaction_date"), F.col("policy_start_date")).alias("days"),
    )


def start_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = _raw(spark, data_dir).select("policy_start_date").where(F.col("policy_start_date").isNotNull()).distinct()
    return starts.select(
        "policy_start_date",
        start_dow(F.col("policy_start_date")).alias("policy_start_dow"),
        start_month(F.col("policy_start_date")).alias("policy_start_month"),
    )


def age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    ages = _raw(spark, data_dir).select("driver_one_age").distinct()
    return ages.select("driver_one_age", age_bucket_expr(F.col("driver_one_age")).alias("age_bucket"))


def city_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = _raw(spark, data_dir).select("garaging_city").distinct()
    return cities.select("garaging_city", city_bucket_expr(F.col("garaging_city")).alias("garaging_city_bucket"))


def prior_insurer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = _raw(spark, data_dir).select("prior_insurance_company").distinct()
    return companies.select(
        "prior_insurance_company", prior_insurer_group_expr(F.col("prior_insurance_company")).alias("prior_insurance_group")
    )


def written_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = cleaning.fill_missing(_raw(spark, data_dir).select("written_premium_total", "written_premium_incr")).distinct()
    return pairs.select(
        "written_premium_total",
        "written_premium_incr",
        written_premium_expr(F.col("written_premium_total"), F.col("written_premium_incr")).alias("written_premium_amt"),
    )


# Per-policy facts ------------------------------------------------------------------------------


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_facts(_cleaned(spark, data_dir))


def early_endorsement_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "has_endorsement_first_7")


def early_claim_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "has_claim_first_14")


def late_claim_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "has_claim_last_14")


def second_address_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "has_garaging_address_2")


def address_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "garaging_address_count")


def endorsements_before_first_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "min_endorse_count")


def endorsements_before_last_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "max_endorse_count")


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).select("policy_id", "min_endorse_count", "max_endorse_count", "garaging_address_count")


# Volume tiers ----------------------------------------------------------------------------------


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, data_dir)
    return reports.union_all([code_volume(cleaned, c) for c in ("territory_code", "agency_code")])


def equal_width_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, data_dir)
    tiers = [volume_tiers(code_counts(cleaned, c)) for c in ("territory_code", "agency_code")]
    return reports.union_all(tiers).select("code_column", "code", "policies", "tier")


def territory_group(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, data_dir)
    pairs = cleaned.select("policy_id", "territory_code").distinct()
    return pairs.join(code_groups(cleaned, "territory_code"), "territory_code", "left").select(
        "policy_id", "territory_code", "territory_group"
    )


def agency_group(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, data_dir)
    pairs = cleaned.select("policy_id", "agency_code").distinct()
    return pairs.join(code_groups(cleaned, "agency_code"), "agency_code", "left").select(
        "policy_id", "agency_code", "agency_code_group"
    )


# Term rows ---------------------------------------------------------------------------------------


def drop_flat_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.drop_flat_cancels(_cleaned(spark, data_dir))


def eligible_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.eligible_terms(_cleaned(spark, data_dir))


def term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = preprocess.eligible_terms(_cleaned(spark, data_dir))
    return rows.select(
        "policy_id",
        "policy_transaction_date",
        "transaction_type",
        written_premium_expr(F.col("written_premium_total"), F.col("written_premium_incr")).alias("written_premium_amt"),
        start_dow(F.col("policy_start_date")).alias("policy_start_dow"),
        start_month(F.col("policy_start_date")).alias("policy_start_month"),
    )


def term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.term_table(_raw(spark, data_dir))


def terms_as_of_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of the policy when each term started, with the term's early claim and endorsement."""
    return term_history.terms_as_of_start(_raw(spark, data_dir))


def first_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.policy_table(_raw(spark, data_dir))


def sort_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned ledger sorted by policy and transaction date (nulls last) with each row's
    position in its policy, and returns policy_id, policy_transaction_date and row_in_policy."""
    written = _write_table(spark, ordered_ledger(_raw(spark, data_dir)), "sorted_ledger", data_dir)
    return written.select("policy_id", "policy_transaction_date", "row_in_policy")


def csv_sink_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned ledger as CSV and returns what is read back from the files."""
    cleaned = cleaning.clean_values(cleaning.distinct_rows(_raw(spark, data_dir)))
    path = job_folder(spark, "cleaned_ledger_csv", _run_key(data_dir))
    write_csv(cleaned, path)
    return read_written_csv(spark, path, cleaned.schema)


# Reports ---------------------------------------------------------------------------------------


def early_claim_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible policies with a claim in the first 14 days, by first-driver age band."""
    return reports.early_claim_rate_by_age(first_per_policy(spark, data_dir))


def flag_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_rates_by_segment(first_per_policy(spark, data_dir))


def agency_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agency_tier_report(first_per_policy(spark, data_dir))


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.policy_summary(_cleaned(spark, data_dir))


def claim_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claim_lag_profile(_cleaned(spark, data_dir))


def endorsement_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.endorsement_lag_profile(_cleaned(spark, data_dir))


def term_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.term_volume_by_month(term_table(spark, data_dir))


def approx_policies_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_policies_per_agency(_raw(spark, data_dir))


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_premium_quantiles(term_table(spark, data_dir))


def approx_claim_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_claim_lag_quantiles(_cleaned(spark, data_dir))


def validate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts rule failures; failing rows go to a quarantine table with the rules they break, and the
    passing rows to a checked ledger table."""
    checked = reports.with_broken_rules(_raw(spark, data_dir))
    folder = job_folder(spark, "validated_ledger", _run_key(data_dir))
    checked.where(F.size("broken_rules") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
    checked.where(F.size("broken_rules") == 0).drop("broken_rules").write.mode("overwrite").parquet(f"{folder}/passed")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    return reports.validation_counts(quarantine)


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ledger_profile(_raw(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rows_report(_raw(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_report(_raw(spark, data_dir))


def time_to_first_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long new business and renewal terms stay free of claims, terms cut short included."""
    return outcomes.time_to_first_claim(_raw(spark, data_dir))


def agency_claim_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies whose new terms begin to bring clearly more early claims than before, month by month."""
    return outcomes.agency_claim_alarms(_raw(spark, data_dir))


def agency_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium earned against losses incurred, per agency and year."""
    return outcomes.agency_loss_ratio(_raw(spark, data_dir))


def linked_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies that share garaging addresses, and the claims on the others before each one started."""
    return households.linked_policies(_cleaned(spark, data_dir))


# Restatements ----------------------------------------------------------------------------------


def _restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_restatements(spark, table_path(data_dir, "policy_restatements"))


def restated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged ledger as a DataFrame (not written)."""
    return restatements.apply_restatements(_raw(spark, data_dir), _restatements(spark, data_dir))


def apply_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the merged ledger table (overwriting it, so a re-run leaves it unchanged) and returns it."""
    return _write_table(spark, restated_ledger(spark, data_dir), "restated_ledger", data_dir)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.restatement_audit(_raw(spark, data_dir), _restatements(spark, data_dir))


# Export files ----------------------------------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export records; rejected ones are written to the quarantine table."""
    accepted, rejected = export_parsing.parse_exports(_exports(spark, data_dir))
    folder = job_folder(spark, "export_scan", _run_key(data_dir))
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return accepted


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side output of the export scan, written and read back."""
    _, rejected = export_parsing.parse_exports(_exports(spark, data_dir))
    return _write_table(spark, rejected, "export_quarantine", data_dir)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_parsing.header_fields(export_parsing.export_records(_exports(spark, data_dir)))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_parsing.parse_export_dates(_exports(spark, data_dir))


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_parsing.export_file_report(_exports(spark, data_dir))


def _exported_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted records of all export files as ledger rows."""
    return export_parsing.parse_exports(_exports(spark, data_dir))[0].select(*LEDGER_COLUMNS)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the categories of newly exported terms differ from those of the ledger."""
    return reports.category_drift(preprocess.term_table(_exported_rows(spark, data_dir)), term_table(spark, data_dir))


def import_ledger(spark: SparkSession, csv_path: str, data_dir: str, multi_line: bool = False) -> DataFrame:
    """Makes the ledger table of a new ``data_dir`` from CSV files, so that every job here can run on it, and
    returns the rejected records. Fails if the folder already has a ledger."""
    accepted, rejected = read_ledger_csv(spark, csv_path, multi_line)
    accepted.write.parquet(table_path(data_dir, "policy_txns"))
    return rejected


# Model matrices, training and scoring --------------------------------------------------------


def _files_key(spark: SparkSession, path: str) -> str:
    """Identity of a stored table: a checksum over its files' paths, sizes and modification times."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, checksum = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return _run_key(path, str(count), str(checksum))


def _policy_table(spark: SparkSession, data_dir: str, restated: bool = False) -> DataFrame:
    """The one-row-per-policy table, written so that encoding, training and scoring start from stored rows."""
    raw = restated_ledger(spark, data_dir).drop("restatement_id", "as_of") if restated else _raw(spark, data_dir)
    return stored(preprocess.policy_table(raw), "policy_table")


def _vocabulary(policies: DataFrame) -> DataFrame:
    """The levels of the categorical columns as a stored table, so that its size is known to joins."""
    return stored(category_levels(policies, CLAIMS_CATEGORICAL), "vocabulary")


def _models(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = tuple(SPECS), policies: DataFrame | None = None
) -> dict[str, models.FittedModel]:
    """The named models for this ledger, loaded if they were fitted on the same files and settings."""
    key = _run_key(_files_key(spark, table_path(data_dir, "policy_txns")), repr(DEFAULT_SETTINGS))
    folder = job_folder(spark, "models", key)
    stored = {n: models.load_model(spark, SPECS[n], f"{folder}/{n}") for n in names}
    missing = tuple(n for n, m in stored.items() if m is None)
    if missing:
        policies = policies or _policy_table(spark, data_dir)
        stored |= models.fit_models(policies, collected_levels(_vocabulary(policies)), folder, DEFAULT_SETTINGS, missing)
    return stored


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the twenty categorical per-policy values, one per level seen, long form."""
    policies = _policy_table(spark, data_dir)
    vocabulary = _vocabulary(policies)
    return one_hot_long(spread(policies, vocabulary.count()), vocabulary)


def _matrix(spark: SparkSession, data_dir: str, spec: MatrixSpec) -> DataFrame:
    policies = _policy_table(spark, data_dir)
    vocabulary = _vocabulary(policies)
    policies = spread(policies, vocabulary.count() + len(spec.numeric))
    return _write_table(spark, matrix_long(policies, spec, vocabulary), f"{spec.name}_matrix", data_dir)


def claims_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the early-claim model matrix in long form."""
    return _matrix(spark, data_dir, CLAIMS)


def endorsement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the early-endorsement model matrix in long form."""
    return _matrix(spark, data_dir, ENDORSEMENT)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features each model uses, after identifiers, labels and leaking columns are removed."""
    vocabulary = _vocabulary(_policy_table(spark, data_dir))
    indicators = vocabulary.select("column_name", F.concat("column_name", F.lit("_"), "level").alias("feature"))
    frames = []
    for spec in SPECS.values():
        excluded = [*spec.excluded, *DEFAULT_SETTINGS.extra_excluded_features]
        numeric = spark.createDataFrame([(c,) for c in spec.numeric], "feature string")
        names = numeric.union(indicators.where(F.col("column_name").isin(*spec.categorical)).select("feature"))
        frames.append(names.where(~F.col("feature").isin(*excluded)).select(F.lit(spec.name).alias("model"), "feature"))
    return reports.union_all(frames)


def claims_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.labelled_split(_policy_table(spark, data_dir), CLAIMS)


def endorsement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.labelled_split(_policy_table(spark, data_dir), ENDORSEMENT)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator levels of each model's matrix; fitted models are stored with them."""
    vocabulary = _vocabulary(_policy_table(spark, data_dir))
    frames = [vocabulary.where(F.col("column_name").isin(*spec.categorical)).withColumn("matrix", F.lit(name)) for name, spec in SPECS.items()]
    return reports.union_all(frames).select("matrix", "column_name", "level", "level_index")


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sampled setting of both searches with its mean fold accuracy; best marks the chosen one."""
    return models.search_table(spark, _models(spark, data_dir))


def train_claims_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_table(spark, _models(spark, data_dir, ("claims",)), "claims")


def train_endorsement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_table(spark, _models(spark, data_dir, ("endorsement",)), "endorsement")


def _scores(spark: SparkSession, policies: DataFrame, fitted: dict[str, models.FittedModel]) -> DataFrame:
    claims = models.score(policies, fitted["claims"]).select(
        "policy_id", F.col("probability").alias("claim_probability"), F.col("prediction").alias("claim_prediction")
    )
    endorse = models.score(policies, fitted["endorsement"]).select(
        "policy_id", F.col("probability").alias("endorsement_probability"), F.col("prediction").alias("endorsement_prediction")
    )
    return claims.join(endorse, "policy_id", "inner").select(
        "policy_id", "claim_probability", "claim_prediction", "endorsement_probability", "endorsement_prediction"
    )


def score_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' class-1 probability and prediction for every policy, training policies included."""
    policies = _policy_table(spark, data_dir)
    return _scores(spark, policies, _models(spark, data_dir, policies=policies))


def threshold_prediction(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    scores = score_policies(spark, data_dir)
    return scores.select(
        "policy_id",
        "claim_probability",
        threshold_flag(F.col("claim_probability"), threshold).alias("claim_flag"),
        "endorsement_probability",
        threshold_flag(F.col("endorsement_probability"), threshold).alias("endorsement_flag"),
    )


def _held_out_scores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each model's scores of the test policies, which it was not fitted on."""
    policies = _policy_table(spark, data_dir)
    test = policies.where(split_label(F.col("policy_id")) == "test")
    fitted = _models(spark, data_dir, policies=policies)
    return {name: stored(models.score(test, fitted[name]), "held_out_scores") for name in SPECS}


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and accuracy of both models on the held-out test policies."""
    return reports.union_all([holdout_metrics(scored, name) for name, scored in _held_out_scores(spark, data_dir).items()])


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each year's early claims and endorsements are predicted from earlier years alone."""
    return backtest.backtest_by_year(backtest.terms_on_first_day(_raw(spark, data_dir)))


def threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each score threshold would flag and catch among the held-out test policies, for both models."""
    return reports.union_all([threshold_metrics(scored, name) for name, scored in _held_out_scores(spark, data_dir).items()])


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features raised or lowered each policy's scores, and by how much."""
    policies = _policy_table(spark, data_dir)
    fitted = _models(spark, data_dir, policies=policies)
    return reports.union_all([explanations.explain(policies, m) for m in fitted.values()])


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' scores with the share of policies that have the event at such a score."""
    policies = _policy_table(spark, data_dir)
    fitted = _models(spark, data_dir, policies=policies)
    return reports.union_all([calibration.calibrated_scores(policies, m) for m in fitted.values()])


def rescore_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the restated ledger's policies with the models and vocabulary fitted on the original
    ledger, without retraining."""
    fitted = _models(spark, data_dir)
    scores = _scores(spark, _policy_table(spark, data_dir, restated=True), fitted)
    return _write_table(spark, scores, "restated_scores", data_dir)


def retrain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits both models anew on the ledger as it stands now, restatements and exported records included, and
    compares them with those fitted on the stored ledger. The better ones are used from then on by
    :func:`score_current_ledger`."""
    policies = stored(preprocess.policy_table(_current_ledger(spark, data_dir)), "policy_table")
    return retraining.retrain(policies, _models(spark, data_dir), job_folder(spark, "retrained_models"), _decisions(spark, data_dir))


def score_current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' scores for every policy of the ledger as it stands now, by the models that the latest
    retraining chose, or by those fitted on the stored ledger if there was none."""
    fitted = retraining.decided_models(spark, _decisions(spark, data_dir)) or _models(spark, data_dir)
    return _scores(spark, stored(preprocess.policy_table(_current_ledger(spark, data_dir)), "policy_table"), fitted)


def _current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restated ledger and the accepted records of all export files."""
    return restated_ledger(spark, data_dir).select(*LEDGER_COLUMNS).union(_exported_rows(spark, data_dir))


def _decisions(spark: SparkSession, data_dir: str) -> str:
    return job_folder(spark, "model_decisions", _run_key(data_dir))


# Streaming -------------------------------------------------------------------------------------


def _replayed(spark: SparkSession, df: DataFrame, time_col: str, folder: str, slices: int) -> DataFrame:
    files = replay.stage_arrivals(df, time_col, f"{folder}/landing", slices)
    return replay.arrivals(spark, f"{folder}/landing", df.schema, files)


def ingest_exports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the export files in arrival order through the export parser into a ledger table and
    a quarantine table, and returns the ledger table after the whole stream."""
    folder = job_folder(spark, "export_ingest")
    exports = _exports(spark, data_dir)
    stream = _replayed(spark, exports, "exported_at", folder, slices=4)
    stream_jobs.run_export_ingest(stream, folder)
    ledger = stream_jobs.ingested_ledger(spark, folder)
    if ledger is None:
        return export_parsing.parse_exports(exports.limit(0))[0]
    return ledger.select("export_id", "record_no", *LEDGER_COLUMNS)


def stream_ledger_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ledger in load order, keeping each distinct row once with its first load time."""
    folder = job_folder(spark, "ledger_dedup_stream")
    stream = _replayed(spark, _raw(spark, data_dir), LOADED_AT, folder, slices=8)
    stream_jobs.run_ledger_dedup(stream, folder)
    return stream_jobs.deduped_ledger(spark, folder)


def stream_policy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ledger in load order, keeping each policy's three flags current."""
    folder = job_folder(spark, "policy_flags_stream")
    stream = _replayed(spark, _raw(spark, data_dir), LOADED_AT, folder, slices=8)
    stream_jobs.run_policy_flags(stream, folder)
    return stream_jobs.current_policy_flags(spark, folder)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ledger in load order, keeping row and policy counts per transaction date and type."""
    folder = job_folder(spark, "daily_activity_stream")
    # The columns that the counts depend on, of every row.
    rows = _raw(spark, data_dir).select("policy_id", "policy_transaction_date", "transaction_type", "claim_date_of_loss", LOADED_AT)
    stream = _replayed(spark, rows, LOADED_AT, folder, slices=8)
    stream_jobs.run_daily_activity(stream, folder)
    return stream_jobs.current_daily_activity(spark, folder)


def stream_restatements_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams restatements in restated_at order into a table that starts as the ledger, and returns the
    table after the whole stream."""
    folder = job_folder(spark, "restatements_stream")
    stream = _replayed(spark, _restatements(spark, data_dir), "restated_at", folder, slices=4)
    stream_jobs.start_merged_ledger(_raw(spark, data_dir), folder)
    stream_jobs.run_restatement_merge(stream, folder)
    return stream_jobs.merged_ledger(spark, folder)


def stream_score_new_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ledger in load order and scores, with the stored models, every policy that gets a
    new eligible term row in a batch, from what has arrived by then; returns each policy's latest scores."""
    fitted = _models(spark, data_dir)
    folder = job_folder(spark, "term_scoring_stream")
    stream = _replayed(spark, _raw(spark, data_dir), LOADED_AT, folder, slices=4)
    stream_jobs.run_term_scoring(stream, fitted, folder)
    return stream_jobs.latest_scores(spark, folder)


def score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full run: every term row with its policy's claim and endorsement scores, written as a
    CSV export under the checkpoint folder and returned."""
    return _scored_csv(spark, term_table(spark, data_dir), score_policies(spark, data_dir), "scored_ledger_csv", data_dir)


def score_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the terms of new export files with the models fitted on the ledger, without refitting, and
    writes them as CSV. Returns each term row's policy, date, type and scores as read from the files."""
    fitted = _models(spark, data_dir)
    rows = _exported_rows(spark, data_dir)
    scores = _scores(spark, stored(preprocess.policy_table(rows), "exported_policies"), fitted)
    written = _scored_csv(spark, preprocess.term_table(rows), scores, "scored_exports_csv", data_dir)
    return written.select("policy_id", "policy_transaction_date", "transaction_type", *scores.columns[1:])


def _scored_csv(spark: SparkSession, terms: DataFrame, scores: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Writes term rows with their policy's scores as CSV and returns them as read back."""
    # Written first: the two halves below would each run both models.
    scores = stored(scores, "policy_scores")
    claims = scores.select("policy_id", "claim_probability", "claim_prediction")
    endorse = scores.select("policy_id", "endorsement_probability", "endorsement_prediction")
    scored = attach_scores(terms, claims, endorse)
    path = job_folder(spark, job, _run_key(data_dir))
    write_csv(scored, path)
    return read_written_csv(spark, path, scored.schema)
