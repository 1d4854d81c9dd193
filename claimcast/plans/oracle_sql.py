"""Independent SQL statements of what the ledger jobs compute, written as plain aggregates and
joins (the Spark plans use different operators), for checking the jobs against another engine.

Each statement reads the stored tables as views named policy_txns, policy_restatements and
ledger_exports. They are built from the declared schema so that the column lists cannot drift."""

from __future__ import annotations

from claimcast.schema import LEDGER_COLUMNS, LEDGER_TYPES, NUMERIC_COLUMNS, STRING_COLUMNS
from claimcast.settings import DEFAULT_SETTINGS as S


def _q(name: str) -> str:
    return f'"{name}"'


def _cleaned_select() -> str:
    parts = []
    for c in LEDGER_COLUMNS:
        if c == "transaction_type":
            parts.append(f"CASE WHEN claim_date_of_loss IS NOT NULL THEN 'claim' ELSE lower(transaction_type) END AS transaction_type")
        elif c in NUMERIC_COLUMNS:
            parts.append(f"coalesce({_q(c)}, 0) AS {_q(c)}")
        elif c in STRING_COLUMNS:
            parts.append(f"lower({_q(c)}) AS {_q(c)}")
        else:
            parts.append(_q(c))
    return ",\n  ".join(parts)


_COLS = ", ".join(_q(c) for c in LEDGER_COLUMNS)
_MEDIUM = ", ".join(f"'{c}'" for c in S.medium_volume_cities)
_INSURERS = ", ".join(f"'{c}'" for c in S.named_prior_insurers)

# The cleaned ledger: distinct source rows, numeric nulls as 0, lowercased text, claims relabelled.
CLEANED_LEDGER_SQL = f"""
SELECT
  {_cleaned_select()}
FROM (SELECT DISTINCT {_COLS} FROM policy_txns) AS d
"""

# Per-policy flags and counts, as separate aggregates joined together.
POLICY_FACTS_SQL = f"""
WITH c AS ({CLEANED_LEDGER_SQL}),
ids AS (SELECT DISTINCT policy_id FROM c),
e7 AS (SELECT policy_id, 1 AS f FROM c WHERE effective_date_endorsement IS NOT NULL AND policy_start_date IS NOT NULL
       GROUP BY policy_id HAVING min(effective_date_endorsement - policy_start_date) <= {S.endorsement_window_days}),
c14 AS (SELECT policy_id, 1 AS f FROM c WHERE claim_date_of_loss IS NOT NULL AND policy_start_date IS NOT NULL
       GROUP BY policy_id HAVING min(claim_date_of_loss - policy_start_date) <= {S.early_claim_window_days}),
l14 AS (SELECT policy_id, 1 AS f FROM c WHERE claim_date_of_loss IS NOT NULL AND policy_end_date IS NOT NULL
       GROUP BY policy_id HAVING max(policy_end_date - claim_date_of_loss) <= {S.late_claim_window_days}),
a2 AS (SELECT DISTINCT policy_id, 1 AS f FROM c WHERE garaging_address_2 IS NOT NULL),
ac AS (SELECT policy_id, CAST(count(DISTINCT garaging_address) AS INTEGER) AS n FROM c GROUP BY policy_id),
ed AS (SELECT DISTINCT policy_id, effective_date_endorsement AS d FROM c WHERE effective_date_endorsement IS NOT NULL),
fl AS (SELECT policy_id, min(claim_date_of_loss) AS first_loss, max(claim_date_of_loss) AS last_loss
       FROM c WHERE transaction_type = 'claim' GROUP BY policy_id),
mn AS (SELECT ed.policy_id, CAST(sum(CASE WHEN fl.first_loss - ed.d >= 0 THEN 1 ELSE 0 END) AS INTEGER) AS n
       FROM ed JOIN fl ON ed.policy_id = fl.policy_id JOIN c14 ON c14.policy_id = ed.policy_id GROUP BY ed.policy_id),
mx AS (SELECT ed.policy_id, CAST(sum(CASE WHEN fl.last_loss - ed.d >= 0 THEN 1 ELSE 0 END) AS INTEGER) AS n
       FROM ed JOIN fl ON ed.policy_id = fl.policy_id JOIN l14 ON l14.policy_id = ed.policy_id GROUP BY ed.policy_id)
SELECT ids.policy_id,
  CAST(coalesce(e7.f, 0) AS INTEGER) AS has_endorsement_first_7,
  CAST(coalesce(c14.f, 0) AS INTEGER) AS has_claim_first_14,
  CAST(coalesce(l14.f, 0) AS INTEGER) AS has_claim_last_14,
  CAST(a2.f AS INTEGER) AS has_garaging_address_2,
  mn.n AS min_endorse_count,
  mx.n AS max_endorse_count,
  ac.n AS garaging_address_count
FROM ids
LEFT JOIN e7 ON e7.policy_id = ids.policy_id
LEFT JOIN c14 ON c14.policy_id = ids.policy_id
LEFT JOIN l14 ON l14.policy_id = ids.policy_id
LEFT JOIN a2 ON a2.policy_id = ids.policy_id
LEFT JOIN ac ON ac.policy_id = ids.policy_id
LEFT JOIN mn ON mn.policy_id = ids.policy_id
LEFT JOIN mx ON mx.policy_id = ids.policy_id
"""


def _tier_sql(code_expr: str, name: str) -> str:
    return f"""
  SELECT '{name}' AS code_column, code, policies, policies / (SELECT count(DISTINCT policy_id) FROM c) AS share,
    CAST(CASE WHEN hi = lo THEN 3 ELSE least(5, floor(5 * (hi - policies) / (hi - lo)) + 1) END AS INTEGER) AS tier
  FROM (SELECT code, policies, min(policies) OVER () AS lo, max(policies) OVER () AS hi
        FROM (SELECT CAST({code_expr} AS VARCHAR) AS code, count(DISTINCT policy_id) AS policies
              FROM c WHERE {code_expr} IS NOT NULL GROUP BY 1) AS k) AS t"""


# Volume share and equal-width tier per code column and code.
CODE_TIERS_SQL = f"""
WITH c AS ({CLEANED_LEDGER_SQL})
{_tier_sql('territory_code', 'territory_code')}
UNION ALL
{_tier_sql('agency_code', 'agency_code')}
"""

_AGE = (
    "CASE WHEN driver_one_age < 30 THEN 'less_than_30' WHEN driver_one_age < 40 THEN '30_to_40' "
    "WHEN driver_one_age < 50 THEN '40_to_50' WHEN driver_one_age < 60 THEN '50_to_60' "
    "WHEN driver_one_age < 70 THEN '60_to_70' ELSE 'greater_than_70' END"
)
_CITY = f"CASE WHEN garaging_city = 'miami' THEN 'miami' WHEN garaging_city IN ({_MEDIUM}) THEN 'medium_vol_city' ELSE 'low_vol_city' END"
_INSURER = f"CASE WHEN prior_insurance_company IN ({_INSURERS}) THEN replace(prior_insurance_company, ' ', '_') ELSE 'other' END"
_PREMIUM = (
    "CASE WHEN written_premium_incr = 0 OR written_premium_total = written_premium_incr THEN written_premium_total "
    "WHEN written_premium_incr > 0 THEN written_premium_incr END"
)

# Eligible term rows of policies not cancelled flat, with every feature.
TERM_TABLE_SQL = f"""
WITH c AS ({CLEANED_LEDGER_SQL}),
f AS ({POLICY_FACTS_SQL}),
tiers AS ({CODE_TIERS_SQL}),
cancelled AS (SELECT DISTINCT policy_id FROM c WHERE transaction_type = 'cancel' AND policy_transaction_date = policy_start_date)
SELECT c.*,
  CAST(c.effective_date_endorsement - c.policy_start_date AS INTEGER) AS diff_effective_date_policy_start,
  f.has_endorsement_first_7, f.has_claim_first_14, f.has_claim_last_14,
  'decile_' || CAST(tt.tier AS VARCHAR) AS territory_group,
  {_AGE} AS age_bucket,
  {_INSURER} AS prior_insurance_group,
  'decile_' || CAST(ta.tier AS VARCHAR) AS agency_code_group,
  {_CITY} AS garaging_city_bucket,
  f.has_garaging_address_2, f.min_endorse_count, f.max_endorse_count, f.garaging_address_count,
  {_PREMIUM} AS written_premium_amt,
  strftime(c.policy_start_date, '%A') AS policy_start_dow,
  strftime(c.policy_start_date, '%B') AS policy_start_month
FROM c
JOIN f ON f.policy_id = c.policy_id
LEFT JOIN tiers tt ON tt.code_column = 'territory_code' AND tt.code = CAST(c.territory_code AS VARCHAR)
LEFT JOIN tiers ta ON ta.code_column = 'agency_code' AND ta.code = c.agency_code
WHERE c.policy_id NOT IN (SELECT policy_id FROM cancelled)
  AND c.transaction_type IN ('new business', 'renewal')
  AND c.claim_date_of_loss IS NULL
  AND (c.policy_start_date IS NULL OR c.policy_end_date IS NULL OR c.policy_start_date <> c.policy_end_date)
"""


def _first_value(c: str) -> str:
    return (
        f"(min(struct_pack(n := policy_transaction_date IS NULL, d := coalesce(policy_transaction_date, DATE '9999-12-31'), v := {_q(c)})) "
        f"FILTER (WHERE {_q(c)} IS NOT NULL)).v AS {_q(c)}"
    )


def _first_per_policy_sql() -> str:
    from claimcast.schema import FIRST_PER_POLICY_COLUMNS, POLICY_FACT_COLUMNS

    parts = []
    for c in FIRST_PER_POLICY_COLUMNS[1:]:
        parts.append(f"max({_q(c)}) AS {_q(c)}" if c in POLICY_FACT_COLUMNS else _first_value(c))
    return f"SELECT policy_id, {', '.join(parts)} FROM ({TERM_TABLE_SQL}) AS t GROUP BY policy_id"


# One row per policy of the term table, each column's first non-null value by transaction date.
FIRST_PER_POLICY_SQL = _first_per_policy_sql()

_FILLED = ", ".join(
    f"coalesce({_q(c)}, 0) AS {_q(c)}" if c in NUMERIC_COLUMNS else _q(c) for c in LEDGER_COLUMNS
) + ", loaded_at"
_LOWERED = ", ".join(f"lower({_q(c)}) AS {_q(c)}" if c in STRING_COLUMNS else _q(c) for c in LEDGER_COLUMNS) + ", loaded_at"
_LAG_CLAIMS = "SELECT policy_id, CAST(claim_date_of_loss - policy_start_date AS INTEGER) AS lag_days, garaging_city FROM c WHERE transaction_type = 'claim' AND policy_start_date IS NOT NULL AND claim_date_of_loss IS NOT NULL"
_FLAG_SUM = "CAST(sum(CASE WHEN {0} = 1 THEN 1 ELSE 0 END) AS BIGINT)"
_SEGMENTS = [
    "transaction_type", "policy_start_dow", "policy_start_month", "policy_coverages_desc", "rating_program", "term",
    "term_length", "prior_insurance_limits", "payplan_description", "agency_type", "commission_type", "signing_method",
    "driver_one_gender", "driver_one_marital_status", "territory_group", "age_bucket", "prior_insurance_group",
    "agency_code_group", "garaging_city_bucket",
]
_SEGMENT_UNION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS segment_column, CAST({_q(c)} AS VARCHAR) AS segment_value, has_claim_first_14, has_endorsement_first_7, has_claim_last_14 FROM p"
    for c in _SEGMENTS
)
_ALL_COLS = [*LEDGER_COLUMNS, "loaded_at"]
_PROFILE_UNION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({_q(c)}) AS nulls, count(DISTINCT {_q(c)}) AS distinct_values FROM policy_txns"
    for c in _ALL_COLS
)
_RESTATED_LATEST = """
SELECT policy_id, arg_max(restatement_id, (restated_at, restatement_id)) AS rid, max((restated_at, restatement_id))[1] AS at,
       count(*) AS restatements
FROM (SELECT policy_id, restatement_id, max(restated_at) AS restated_at FROM policy_restatements GROUP BY 1, 2) AS h
GROUP BY policy_id
"""
_LEDGER_COLS = ", ".join(_q(c) for c in LEDGER_COLUMNS)
_MERGED_SQL = f"""
SELECT {_LEDGER_COLS}, CAST(NULL AS BIGINT) AS restatement_id, loaded_at AS as_of FROM policy_txns
WHERE policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM ({_RESTATED_LATEST}) AS l)
UNION ALL
SELECT {', '.join('r.' + _q(c) for c in LEDGER_COLUMNS)}, r.restatement_id, r.restated_at AS as_of
FROM policy_restatements AS r JOIN ({_RESTATED_LATEST}) AS l ON r.policy_id = l.policy_id AND r.restatement_id = l.rid
"""
_WITH_C = f"WITH c AS ({CLEANED_LEDGER_SQL})"
_WITH_P = f"WITH p AS ({FIRST_PER_POLICY_SQL})"
_SPLIT = "CASE WHEN CAST(('0x' || substr(md5('123:' || CAST(policy_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000 THEN 'test' ELSE 'train' END"
_FACT = f"WITH f AS ({POLICY_FACTS_SQL})"

ORACLES: dict[str, str] = {
    "dedup_rows": f"SELECT DISTINCT {_COLS} FROM policy_txns",
    "fill_missing": f"SELECT {_FILLED} FROM policy_txns",
    "lowercase_strings": f"SELECT {_LOWERED} FROM policy_txns",
    "cast_to_int": "SELECT policy_id, "
    + ", ".join(f"CAST(trunc(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in ("written_premium_total", "written_premium_incr", "usage_index_min", "usage_index_max", "usage_index_avg"))
    + " FROM policy_txns",
    "relabel_claims": "SELECT policy_id, policy_transaction_date, claim_date_of_loss, CASE WHEN claim_date_of_loss IS NOT NULL THEN 'claim' ELSE transaction_type END AS transaction_type FROM policy_txns",
    "days_between": "SELECT policy_id, policy_transaction_date, policy_start_date, CAST(policy_transaction_date - policy_start_date AS INTEGER) AS days FROM policy_txns",
    "start_calendar_parts": "SELECT DISTINCT policy_start_date, strftime(policy_start_date, '%A') AS policy_start_dow, strftime(policy_start_date, '%B') AS policy_start_month FROM policy_txns WHERE policy_start_date IS NOT NULL",
    "age_bucket": f"SELECT driver_one_age, {_AGE.replace('driver_one_age', 'coalesce(driver_one_age, 0)')} AS age_bucket FROM (SELECT DISTINCT driver_one_age FROM policy_txns) AS a",
    "city_bucket": f"SELECT garaging_city, {_CITY.replace('garaging_city', 'lower(garaging_city)')} AS garaging_city_bucket FROM (SELECT DISTINCT garaging_city FROM policy_txns) AS a",
    "prior_insurer_group": f"SELECT prior_insurance_company, {_INSURER.replace('prior_insurance_company', 'lower(prior_insurance_company)')} AS prior_insurance_group FROM (SELECT DISTINCT prior_insurance_company FROM policy_txns) AS a",
    "written_premium": f"SELECT written_premium_total, written_premium_incr, {_PREMIUM} AS written_premium_amt FROM (SELECT DISTINCT coalesce(written_premium_total, 0) AS written_premium_total, coalesce(written_premium_incr, 0) AS written_premium_incr FROM policy_txns) AS a",
    "early_endorsement_flag": f"{_FACT} SELECT policy_id, has_endorsement_first_7 FROM f",
    "early_claim_flag": f"{_FACT} SELECT policy_id, has_claim_first_14 FROM f",
    "late_claim_flag": f"{_FACT} SELECT policy_id, has_claim_last_14 FROM f",
    "second_address_flag": f"{_FACT} SELECT policy_id, has_garaging_address_2 FROM f",
    "address_count": f"{_FACT} SELECT policy_id, garaging_address_count FROM f",
    "endorsements_before_first_claim": f"{_FACT} SELECT policy_id, min_endorse_count FROM f",
    "endorsements_before_last_claim": f"{_FACT} SELECT policy_id, max_endorse_count FROM f",
    "claim_features": f"{_FACT} SELECT policy_id, min_endorse_count, max_endorse_count, garaging_address_count FROM f",
    "stream_policy_flags": f"{_FACT} SELECT policy_id, has_endorsement_first_7, has_claim_first_14, has_claim_last_14 FROM f",
    "volume_share": f"SELECT code_column, code, policies, share FROM ({CODE_TIERS_SQL}) AS t",
    "equal_width_tier": f"SELECT code_column, code, policies, tier FROM ({CODE_TIERS_SQL}) AS t",
    "territory_group": f"WITH c AS ({CLEANED_LEDGER_SQL}), t AS ({CODE_TIERS_SQL}) SELECT DISTINCT c.policy_id, c.territory_code, 'decile_' || CAST(t.tier AS VARCHAR) AS territory_group FROM c LEFT JOIN t ON t.code_column = 'territory_code' AND t.code = CAST(c.territory_code AS VARCHAR)",
    "agency_group": f"WITH c AS ({CLEANED_LEDGER_SQL}), t AS ({CODE_TIERS_SQL}) SELECT DISTINCT c.policy_id, c.agency_code, CASE WHEN c.agency_code IS NOT NULL THEN 'decile_' || CAST(t.tier AS VARCHAR) END AS agency_code_group FROM c LEFT JOIN t ON t.code_column = 'agency_code' AND t.code = c.agency_code",
    "drop_flat_cancels": f"{_WITH_C} SELECT * FROM c WHERE policy_id NOT IN (SELECT policy_id FROM c WHERE transaction_type = 'cancel' AND policy_transaction_date = policy_start_date)",
    "eligible_terms": f"SELECT {_COLS} FROM ({TERM_TABLE_SQL}) AS t",
    "term_features": f"SELECT policy_id, policy_transaction_date, transaction_type, written_premium_amt, policy_start_dow, policy_start_month FROM ({TERM_TABLE_SQL}) AS t",
    "terms_as_of_start": f"""
WITH t AS (SELECT DISTINCT policy_id, policy_start_date FROM ({TERM_TABLE_SQL}) AS e WHERE policy_start_date IS NOT NULL),
r AS (SELECT coalesce(policy_id, 0) AS policy_id, policy_start_date, claim_date_of_loss AS loss, effective_date_endorsement AS endorsed,
        lower(garaging_address) AS address, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded FROM policy_txns)
SELECT t.policy_id, t.policy_start_date,
  CAST(count(DISTINCT h.loss) AS INTEGER) AS known_claims,
  CAST(count(DISTINCT h.endorsed) AS INTEGER) AS known_endorsements,
  CAST(count(DISTINCT h.address) AS INTEGER) AS known_addresses,
  CAST(t.policy_start_date - max(h.loss) AS INTEGER) AS days_since_loss,
  CAST(EXISTS (SELECT 1 FROM r WHERE r.policy_id = t.policy_id AND r.policy_start_date = t.policy_start_date
    AND r.loss - r.policy_start_date <= {S.early_claim_window_days}) AS INTEGER) AS early_claim,
  CAST(EXISTS (SELECT 1 FROM r WHERE r.policy_id = t.policy_id AND r.policy_start_date = t.policy_start_date
    AND r.endorsed - r.policy_start_date <= {S.endorsement_window_days}) AS INTEGER) AS early_endorsement
FROM t LEFT JOIN r AS h ON h.policy_id = t.policy_id AND h.loaded < CAST(t.policy_start_date AS TIMESTAMP)
GROUP BY t.policy_id, t.policy_start_date""",
    "first_per_policy": FIRST_PER_POLICY_SQL,
    "early_claim_rate_by_age": f"{_WITH_P} SELECT age_bucket, count(*) AS policies, {_FLAG_SUM.format('has_claim_first_14')} AS early_claims, {_FLAG_SUM.format('has_claim_first_14')} / count(*) AS rate FROM p GROUP BY age_bucket",
    "flag_rates_by_segment": f"{_WITH_P}, s AS ({_SEGMENT_UNION}) SELECT segment_column, segment_value, count(*) AS policies, {_FLAG_SUM.format('has_claim_first_14')} AS early_claims, {_FLAG_SUM.format('has_endorsement_first_7')} AS early_endorsements, {_FLAG_SUM.format('has_claim_last_14')} AS late_claims FROM s GROUP BY 1, 2",
    "agency_tier_report": f"{_WITH_P} SELECT agency_code_group, count(*) AS policies, {_FLAG_SUM.format('has_claim_first_14')} AS early_claims, {_FLAG_SUM.format('has_endorsement_first_7')} AS early_endorsements, avg(written_premium_amt) AS avg_written_premium FROM p GROUP BY 1",
    "policy_summary": f"{_WITH_C} SELECT policy_id, count(*) AS rows, CAST(count(DISTINCT policy_start_date) AS INTEGER) AS terms, min(policy_start_date) AS first_start, max(policy_end_date) AS last_end, count(effective_date_endorsement) AS endorsements, CAST(sum(CASE WHEN transaction_type = 'claim' THEN 1 ELSE 0 END) AS BIGINT) AS claims, CAST(sum(CASE WHEN transaction_type = 'cancel' THEN 1 ELSE 0 END) AS BIGINT) AS cancels, sum(written_premium_incr) AS premium_change FROM c GROUP BY policy_id",
    "claim_lag_profile": f"{_WITH_C}, l AS ({_LAG_CLAIMS}) SELECT lag_days, count(*) AS claim_rows, count(DISTINCT policy_id) AS policies FROM l GROUP BY 1",
    "endorsement_lag_profile": f"{_WITH_C} SELECT CAST(effective_date_endorsement - policy_start_date AS INTEGER) AS lag_days, count(*) AS endorsement_rows, count(DISTINCT policy_id) AS policies FROM c WHERE policy_start_date IS NOT NULL AND effective_date_endorsement IS NOT NULL GROUP BY 1",
    "term_volume_by_month": f"SELECT CAST(date_trunc('month', policy_start_date) AS DATE) AS start_month, transaction_type, count(*) AS terms, count(DISTINCT policy_id) AS policies, coalesce(sum(written_premium_amt), 0) AS written_premium FROM ({TERM_TABLE_SQL}) AS t GROUP BY 1, 2",
    "validate_ledger": "SELECT 'null_policy_id' AS rule, count(*) FILTER (WHERE policy_id IS NULL) AS failing_rows FROM policy_txns UNION ALL SELECT 'null_start_date', count(*) FILTER (WHERE policy_start_date IS NULL) FROM policy_txns UNION ALL SELECT 'null_transaction_date', count(*) FILTER (WHERE policy_transaction_date IS NULL) FROM policy_txns UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE policy_end_date < policy_start_date) FROM policy_txns",
    "ledger_profile": _PROFILE_UNION,
    "late_rows_report": "SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month, count(*) AS rows, count(*) FILTER (WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - policy_transaction_date > 30) AS late_rows, CAST(max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - policy_transaction_date) AS INTEGER) AS max_lag_days FROM policy_txns GROUP BY 1",
    "duplicate_report": f"SELECT (SELECT count(*) FROM policy_txns) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_txns)) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM policy_txns)) AS distinct_ledger_rows, (SELECT count(*) FROM policy_txns WHERE policy_id IS NULL) AS null_policy_id_rows",
    "stream_ledger_dedup": f"SELECT {_COLS}, min(loaded_at) AS first_loaded_at FROM policy_txns GROUP BY ALL",
    "stream_daily_activity": "SELECT policy_transaction_date AS activity_date, CASE WHEN claim_date_of_loss IS NOT NULL THEN 'claim' ELSE lower(transaction_type) END AS transaction_type, count(*) AS rows, count(DISTINCT policy_id) AS policies FROM policy_txns GROUP BY 1, 2",
    "apply_restatements": _MERGED_SQL,
    "stream_restatements_merge": _MERGED_SQL,
    "restatement_audit": f"""
WITH l AS ({_RESTATED_LATEST})
SELECT l.policy_id, CAST(l.restatements AS INTEGER) AS restatements,
  (SELECT count(*) FROM policy_txns t WHERE t.policy_id = l.policy_id) AS original_rows,
  l.rid AS latest_restatement_id, l.at AS latest_restated_at,
  (SELECT count(*) FROM policy_restatements r WHERE r.restatement_id = l.rid AND r.policy_id = l.policy_id) AS restated_rows,
  (SELECT count(*) FROM policy_txns t WHERE t.policy_id = l.policy_id AND t.loaded_at > l.at) AS late_original_rows
FROM l""",
    "sort_ledger": f"{_WITH_C} SELECT policy_id, policy_transaction_date, CAST(row_number() OVER (PARTITION BY policy_id ORDER BY policy_transaction_date NULLS LAST) AS INTEGER) AS row_in_policy FROM c",
    "claims_split": f"{_WITH_P} SELECT policy_id, CAST(coalesce(has_claim_first_14, 0) AS INTEGER) AS label, {_SPLIT} AS split FROM p",
    "endorsement_split": f"{_WITH_P} SELECT policy_id, CAST(coalesce(has_endorsement_first_7, 0) AS INTEGER) AS label, {_SPLIT} AS split FROM p",
}


def _unpivot(columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT policy_id, '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value FROM p" for c in columns
    )


def _indicator_sql(columns: list[str]) -> str:
    return f"""
  SELECT s.policy_id, lv.column_name || '_' || lv.level AS feature, CASE WHEN s.value = lv.level THEN 1 ELSE 0 END AS value
  FROM s JOIN lv ON s.column_name = lv.column_name
  WHERE s.column_name IN ({', '.join(f"'{c}'" for c in columns)})"""


def _numeric_sql(columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT policy_id, '{c}' AS feature, CAST(trunc(CAST(coalesce({_q(c)}, 0) AS DOUBLE)) AS BIGINT) AS value FROM p" for c in columns
    )


def _levels_prefix() -> str:
    from claimcast.schema import CLAIMS_CATEGORICAL

    return f"""WITH p AS ({FIRST_PER_POLICY_SQL}),
s AS ({_unpivot(CLAIMS_CATEGORICAL)}),
lv AS (SELECT DISTINCT column_name, value AS level FROM s WHERE value IS NOT NULL)"""


def _matrix_sql(numeric: list[str], categorical: list[str]) -> str:
    return f"""{_levels_prefix()}
{_numeric_sql(numeric)}
UNION ALL
SELECT policy_id, feature, CAST(value AS BIGINT) AS value FROM ({_indicator_sql(categorical)}) AS i"""


def _model_sql():
    from claimcast.schema import CLAIMS_CATEGORICAL, CLAIMS_NUMERIC, ENDORSEMENT_CATEGORICAL, ENDORSEMENT_NUMERIC

    claims_drop = ("has_claim_first_14", "has_claim_last_14", "max_endorse_count")
    claims_numeric = [c for c in CLAIMS_NUMERIC if c not in claims_drop]
    endorse_numeric = [c for c in ENDORSEMENT_NUMERIC if c != "has_endorsement_first_7"]
    numeric_rows = ", ".join([f"('claims', '{c}')" for c in claims_numeric] + [f"('endorsement', '{c}')" for c in endorse_numeric])
    endorse_cols = ", ".join(f"'{c}'" for c in ENDORSEMENT_CATEGORICAL)
    return {
        "one_hot": f"{_levels_prefix()} {_indicator_sql(CLAIMS_CATEGORICAL)}",
        "claims_matrix": _matrix_sql(CLAIMS_NUMERIC, CLAIMS_CATEGORICAL),
        "endorsement_matrix": _matrix_sql(ENDORSEMENT_NUMERIC, ENDORSEMENT_CATEGORICAL),
        "select_features": f"""{_levels_prefix()}
SELECT * FROM (VALUES {numeric_rows}) AS n(model, feature)
UNION ALL SELECT 'claims', column_name || '_' || level FROM lv
UNION ALL SELECT 'endorsement', column_name || '_' || level FROM lv WHERE column_name IN ({endorse_cols})""",
        "category_vocabulary": f"""{_levels_prefix()},
idx AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS level_index FROM lv)
SELECT 'claims' AS matrix, column_name, level, level_index FROM idx
UNION ALL SELECT 'endorsement', column_name, level, level_index FROM idx WHERE column_name IN ({endorse_cols})""",
    }


# Indicator columns, model matrices, feature lists and the stored vocabulary.
ORACLES.update(_model_sql())
