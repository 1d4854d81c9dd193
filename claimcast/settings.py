"""Business constants of the scoring jobs, kept in one place so they can be tuned per book of business."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ScoringSettings:
    # Day windows of the three per-policy flags; each limit is inclusive and has no lower bound.
    endorsement_window_days: int = 7
    early_claim_window_days: int = 14
    late_claim_window_days: int = 14

    # Transaction types (after lowercasing) that open a scorable term, and the cancel type.
    term_types: tuple[str, ...] = ("new business", "renewal")
    cancel_type: str = "cancel"
    claim_type: str = "claim"

    # Lower edges of the driver age bands after the first, and the band labels in order.
    age_edges: tuple[int, ...] = (30, 40, 50, 60, 70)
    age_labels: tuple[str, ...] = (
        "less_than_30",
        "30_to_40",
        "40_to_50",
        "50_to_60",
        "60_to_70",
        "greater_than_70",
    )

    # Garaging city groups: the one city kept by name, and the medium-volume cities.
    top_city: str = "miami"
    medium_volume_cities: tuple[str, ...] = (
        "hialeah",
        "homestead",
        "miami gardens",
        "hollywood",
        "opa locka",
        "pembroke pines",
        "miramar",
        "fort lauderdale",
        "coral springs",
    )

    # Prior insurers kept as their own group (space becomes underscore); all others are 'other'.
    named_prior_insurers: tuple[str, ...] = (
        "windhaven",
        "infinity",
        "united auto",
        "responsive auto",
        "ocean harbor",
        "progressive",
    )

    # Number of equal-width volume tiers for territory and agency codes.
    volume_tiers: int = 5

    # Train/test split: seed and test share of policies.
    split_seed: int = 123
    test_share: float = 0.4

    # Randomised search over the boosted-tree grid.
    search_seed: int = 314
    search_settings: int = 10
    folds: int = 3
    grid_max_iter: tuple[int, ...] = (100, 200, 300)
    grid_step_size: tuple[float, ...] = (0.05, 0.1, 0.15)
    grid_max_depth: tuple[int, ...] = (2, 3, 4)
    # Classification threshold: a probability above it predicts class 1.
    threshold: float = 0.5
    # Training policies that the search over settings uses at most; the chosen model is fitted on all.
    search_policies: int = 10_000
    extra_excluded_features: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_SETTINGS = ScoringSettings()
