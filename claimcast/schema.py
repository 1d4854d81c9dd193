"""Declared schema of the policy transaction ledger and the column groups the jobs use."""

from __future__ import annotations

from pyspark.sql import types as T

# The ledger's 58 source columns, in file order, with their Spark types.
LEDGER_FIELDS: list[tuple[str, T.DataType]] = [
    ("policy_id", T.LongType()),
    ("transaction_type", T.StringType()),
    ("policy_transaction_date", T.DateType()),
    ("policy_start_date", T.DateType()),
    ("policy_end_date", T.DateType()),
    ("effective_date_endorsement", T.DateType()),
    ("claim_date_of_loss", T.DateType()),
    ("original_inception_date", T.DateType()),
    ("term_inception_date", T.DateType()),
    ("expiration_date", T.DateType()),
    ("effective_date_new_business", T.DateType()),
    ("effective_date_renewal", T.DateType()),
    ("effective_date_cancel", T.DateType()),
    ("territory_code", T.IntegerType()),
    ("agency_code", T.StringType()),
    ("driver_one_age", T.IntegerType()),
    ("prior_insurance_company", T.StringType()),
    ("garaging_city", T.StringType()),
    ("garaging_address", T.StringType()),
    ("garaging_address_2", T.StringType()),
    ("written_premium_total", T.DoubleType()),
    ("written_premium_incr", T.DoubleType()),
    ("policy_coverages_desc", T.StringType()),
    ("policy_coverages_count", T.IntegerType()),
    ("flag_transfer_discount", T.IntegerType()),
    ("rating_program", T.StringType()),
    ("term", T.IntegerType()),
    ("term_length", T.IntegerType()),
    ("is_renewal", T.IntegerType()),
    ("prior_insurance_limits", T.StringType()),
    ("was_reinstated", T.IntegerType()),
    ("flagged_for_non_renewal", T.IntegerType()),
    ("non_renewal_reason", T.StringType()),
    ("payplan_description", T.StringType()),
    ("payplan_autopay_required", T.IntegerType()),
    ("autopay_enrolled", T.IntegerType()),
    ("agency_type", T.StringType()),
    ("commission_type", T.StringType()),
    ("signing_method", T.StringType()),
    ("policy_drivers", T.IntegerType()),
    ("policy_drivers_excluded", T.IntegerType()),
    ("policy_drivers_unlicensed", T.IntegerType()),
    ("policy_drivers_minor", T.IntegerType()),
    ("flag_excluded_driver", T.IntegerType()),
    ("flag_unlicensed", T.IntegerType()),
    ("flag_minor", T.IntegerType()),
    ("driver_one_gender", T.StringType()),
    ("driver_one_marital_status", T.StringType()),
    ("policy_vehicles", T.IntegerType()),
    ("usage_index_min", T.DoubleType()),
    ("usage_index_max", T.DoubleType()),
    ("usage_index_avg", T.DoubleType()),
    ("incurred_loss_dcc_total", T.DoubleType()),
    ("claim_coverage", T.StringType()),
    ("claim_status", T.StringType()),
    ("claim_with_payment", T.IntegerType()),
    ("feature_status", T.StringType()),
    ("feature_with_payment", T.IntegerType()),
]

LEDGER_COLUMNS: list[str] = [name for name, _ in LEDGER_FIELDS]
LEDGER_TYPES: dict[str, T.DataType] = dict(LEDGER_FIELDS)
LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEDGER_FIELDS])

LOADED_AT = "loaded_at"
STORED_SCHEMA = T.StructType(list(LEDGER_SCHEMA.fields) + [T.StructField(LOADED_AT, T.TimestampType(), True)])

DATE_COLUMNS = [n for n, t in LEDGER_FIELDS if isinstance(t, T.DateType)]
STRING_COLUMNS = [n for n, t in LEDGER_FIELDS if isinstance(t, T.StringType)]
NUMERIC_COLUMNS = [n for n, t in LEDGER_FIELDS if isinstance(t, (T.LongType, T.IntegerType, T.DoubleType))]

# Columns an export file may leave out; the scoring jobs never read them.
OPTIONAL_COLUMNS = [
    "original_inception_date",
    "term_inception_date",
    "expiration_date",
    "effective_date_new_business",
    "effective_date_renewal",
    "effective_date_cancel",
    "incurred_loss_dcc_total",
    "claim_coverage",
    "claim_status",
    "claim_with_payment",
    "feature_status",
    "feature_with_payment",
]

# Premium and usage amounts that the model matrices truncate to whole numbers.
AMOUNT_COLUMNS = [
    "written_premium_total",
    "written_premium_incr",
    "usage_index_min",
    "usage_index_max",
    "usage_index_avg",
]

# Categorical per-policy columns encoded as indicators; the endorsement model uses all but the last.
CLAIMS_CATEGORICAL = [
    "transaction_type",
    "policy_start_dow",
    "policy_start_month",
    "policy_coverages_desc",
    "rating_program",
    "term",
    "term_length",
    "prior_insurance_limits",
    "payplan_description",
    "agency_type",
    "commission_type",
    "signing_method",
    "driver_one_gender",
    "driver_one_marital_status",
    "territory_group",
    "age_bucket",
    "prior_insurance_group",
    "agency_code_group",
    "garaging_city_bucket",
    "non_renewal_reason",
]
ENDORSEMENT_CATEGORICAL = CLAIMS_CATEGORICAL[:-1]

# Numeric per-policy features of the endorsement matrix; the claims matrix adds five more.
ENDORSEMENT_NUMERIC = [
    "policy_coverages_count",
    "flag_transfer_discount",
    "is_renewal",
    "was_reinstated",
    "flagged_for_non_renewal",
    "payplan_autopay_required",
    "autopay_enrolled",
    "policy_drivers",
    "policy_drivers_excluded",
    "policy_drivers_unlicensed",
    "policy_drivers_minor",
    "flag_excluded_driver",
    "flag_unlicensed",
    "flag_minor",
    "policy_vehicles",
    "usage_index_min",
    "usage_index_max",
    "usage_index_avg",
    "has_endorsement_first_7",
    "written_premium_amt",
    "has_garaging_address_2",
]
CLAIMS_NUMERIC = ENDORSEMENT_NUMERIC + [
    "min_endorse_count",
    "max_endorse_count",
    "garaging_address_count",
    "has_claim_first_14",
    "has_claim_last_14",
]

# Columns of the one-row-per-policy table that both matrices start from, in order.
FIRST_PER_POLICY_FIELDS: list[tuple[str, T.DataType]] = [
    ("policy_id", T.LongType()),
    ("transaction_type", T.StringType()),
    ("policy_start_dow", T.StringType()),
    ("policy_start_month", T.StringType()),
    ("policy_coverages_desc", T.StringType()),
    ("policy_coverages_count", T.IntegerType()),
    ("flag_transfer_discount", T.IntegerType()),
    ("rating_program", T.StringType()),
    ("term", T.IntegerType()),
    ("term_length", T.IntegerType()),
    ("is_renewal", T.IntegerType()),
    ("prior_insurance_limits", T.StringType()),
    ("was_reinstated", T.IntegerType()),
    ("flagged_for_non_renewal", T.IntegerType()),
    ("non_renewal_reason", T.StringType()),
    ("payplan_description", T.StringType()),
    ("payplan_autopay_required", T.IntegerType()),
    ("has_garaging_address_2", T.IntegerType()),
    ("has_endorsement_first_7", T.IntegerType()),
    ("autopay_enrolled", T.IntegerType()),
    ("agency_type", T.StringType()),
    ("commission_type", T.StringType()),
    ("signing_method", T.StringType()),
    ("policy_drivers", T.IntegerType()),
    ("policy_drivers_excluded", T.IntegerType()),
    ("policy_drivers_unlicensed", T.IntegerType()),
    ("policy_drivers_minor", T.IntegerType()),
    ("flag_excluded_driver", T.IntegerType()),
    ("flag_unlicensed", T.IntegerType()),
    ("flag_minor", T.IntegerType()),
    ("driver_one_gender", T.StringType()),
    ("driver_one_marital_status", T.StringType()),
    ("policy_vehicles", T.IntegerType()),
    ("usage_index_min", T.DoubleType()),
    ("usage_index_max", T.DoubleType()),
    ("usage_index_avg", T.DoubleType()),
    ("territory_group", T.StringType()),
    ("age_bucket", T.StringType()),
    ("prior_insurance_group", T.StringType()),
    ("agency_code_group", T.StringType()),
    ("garaging_city_bucket", T.StringType()),
    ("written_premium_amt", T.DoubleType()),
    ("min_endorse_count", T.IntegerType()),
    ("max_endorse_count", T.IntegerType()),
    ("garaging_address_count", T.IntegerType()),
    ("has_claim_first_14", T.IntegerType()),
    ("has_claim_last_14", T.IntegerType()),
]
FIRST_PER_POLICY_COLUMNS = [n for n, _ in FIRST_PER_POLICY_FIELDS]

# Per-policy facts that are the same on every row of a policy.
POLICY_FACT_COLUMNS = [
    "has_endorsement_first_7",
    "has_claim_first_14",
    "has_claim_last_14",
    "has_garaging_address_2",
    "min_endorse_count",
    "max_endorse_count",
    "garaging_address_count",
]
