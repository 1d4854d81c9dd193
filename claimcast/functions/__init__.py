"""Column expressions: pure functions from Columns to a Column, evaluated inside whole-stage codegen."""

from claimcast.functions.buckets import age_bucket, city_bucket, prior_insurer_group
from claimcast.functions.dates import days_between, parse_mdy_date, start_dow, start_month
from claimcast.functions.premium import threshold_flag, written_premium
from claimcast.functions.tiers import equal_width_tier

__all__ = [
    "age_bucket",
    "city_bucket",
    "prior_insurer_group",
    "days_between",
    "parse_mdy_date",
    "start_dow",
    "start_month",
    "threshold_flag",
    "written_premium",
    "equal_width_tier",
]
