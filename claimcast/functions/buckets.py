"""Lookups of driver age, garaging city and prior insurer into the model's category groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings


def age_bucket(age: Column, settings: ScoringSettings = DEFAULT_SETTINGS) -> Column:
    """Age band with inclusive lower bounds. A null age counts as 0, as after the numeric fill."""
    age = F.coalesce(age, F.lit(0))
    labels = settings.age_labels
    expr = F.when(age < settings.age_edges[0], F.lit(labels[0]))
    for upper, label in zip(settings.age_edges[1:], labels[1:-1]):
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def city_bucket(city: Column, settings: ScoringSettings = DEFAULT_SETTINGS) -> Column:
    """'miami', 'medium_vol_city' or 'low_vol_city' from the lowercased, untrimmed city."""
    city = F.lower(city)
    return (
        F.when(city == settings.top_city, F.lit(settings.top_city))
        .when(city.isin(*settings.medium_volume_cities), F.lit("medium_vol_city"))
        .otherwise(F.lit("low_vol_city"))
    )


def prior_insurer_group(company: Column, settings: ScoringSettings = DEFAULT_SETTINGS) -> Column:
    """A named prior insurer with spaces as underscores, else 'other'."""
    company = F.lower(company)
    return F.when(
        company.isin(*settings.named_prior_insurers), F.replace(company, F.lit(" "), F.lit("_"))
    ).otherwise(F.lit("other"))
