"""Randomised search with stratified k-fold cross-validation over the boosted-tree grid.

The grid has 27 settings (trees x learning rate x depth), of which a seeded sample is scored by mean fold
accuracy. Spark runs one task per learning rate, depth and fold. Each fits its trees once, with the most
trees asked for, and reads the accuracy of smaller settings off the same fit."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.ml.boosting import fit_trees
from claimcast.ml.encoding import Levels, MatrixSpec, level_text, numeric_value, used_columns
from claimcast.ml.split import split_hash, stratified_folds
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings

# Steps into which a numeric column is divided, as the distributed trainer does by default.
BINS = 32


@dataclass(frozen=True)
class Setting:
    max_iter: int
    step_size: float
    max_depth: int


def grid(settings: ScoringSettings = DEFAULT_SETTINGS) -> list[Setting]:
    return [
        Setting(i, s, d)
        for i, s, d in itertools.product(settings.grid_max_iter, settings.grid_step_size, settings.grid_max_depth)
    ]


def sampled_settings(settings: ScoringSettings = DEFAULT_SETTINGS) -> list[Setting]:
    """A seeded sample of distinct grid settings (all of them if the grid is smaller)."""
    full = grid(settings)
    k = min(settings.search_settings, len(full))
    return random.Random(settings.search_seed).sample(full, k)


def coded(rows: pd.DataFrame, numeric: list[str], levels: Levels) -> tuple[np.ndarray, np.ndarray]:
    """Columns as small integer codes, and which of them are categories (0: no known level)."""
    columns = []
    for c in numeric:
        values = rows[c].to_numpy(np.float64)
        edges = np.unique(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1])) if len(values) else np.zeros(0)
        columns.append(np.searchsorted(edges, values))
    columns += [pd.Categorical(rows[c], categories=own).codes.astype(np.int64) + 1 for c, own in levels.items()]
    return np.column_stack(columns).astype(np.int32), np.arange(len(columns)) >= len(numeric)


def random_search(train: DataFrame, spec: MatrixSpec, levels: Levels, settings: ScoringSettings = DEFAULT_SETTINGS) -> list[dict]:
    """Every sampled setting with its mean fold accuracy; ``best`` marks the first of the most accurate.

    ``train`` holds the training policies. The search uses all of them up to ``settings.search_policies``,
    else about that many by a hash of the policy id."""
    share = min(1.0, settings.search_policies / max(1, train.count()))
    chosen = train.where(split_hash(F.col("policy_id"), settings.search_seed) < int(np.ceil(share * 10_000)))
    numeric, kept = used_columns(spec, levels, settings.extra_excluded_features)
    rows = chosen.select(
        "policy_id", numeric_value(spec.label).alias("label"), *[numeric_value(c).alias(c) for c in numeric], *[level_text(c).alias(c) for c in kept]
    )
    rows = stratified_folds(rows, settings.folds, settings.search_seed).toPandas()
    table, categories = coded(rows, numeric, kept)
    labels, fold_of = rows["label"].to_numpy(np.float64), rows["fold"].to_numpy()
    sampled = sampled_settings(settings)
    most = {(s.step_size, s.max_depth): 0 for s in sampled}
    for s in sampled:
        most[s.step_size, s.max_depth] = max(most[s.step_size, s.max_depth], s.max_iter)
    counts = sorted({s.max_iter for s in sampled})

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for task in frame.itertuples():
                held_out = fold_of == task.fold
                fitted = fit_trees(table[~held_out], labels[~held_out], categories, task.trees, task.step_size, task.max_depth)
                for trees in (k for k in counts if k <= task.trees):
                    right = (fitted.margins(table[held_out], trees) > 0) == labels[held_out]
                    yield pd.DataFrame({"max_iter": [trees], "step_size": task.step_size, "max_depth": task.max_depth, "accuracy": right.mean() if len(right) else 0.0})

    work = [(rate, depth, trees, fold) for (rate, depth), trees in most.items() for fold in range(settings.folds)]
    tasks = train.sparkSession.createDataFrame(work, "step_size double, max_depth int, trees int, fold int")
    # One task per fit: range partitioning on a dense number keeps two fits from sharing a task.
    tasks = tasks.repartitionByRange(len(work), "step_size", "max_depth", "fold")
    accuracy = tasks.mapInPandas(fit, "max_iter int, step_size double, max_depth int, accuracy double")
    means = {tuple(r)[:3]: r["mean"] for r in accuracy.groupBy("max_iter", "step_size", "max_depth").agg(F.avg("accuracy").alias("mean")).collect()}
    found = [{"max_iter": s.max_iter, "step_size": s.step_size, "max_depth": s.max_depth, "mean_accuracy": means[s.max_iter, s.step_size, s.max_depth]} for s in sampled]
    best = max(range(len(found)), key=lambda i: (found[i]["mean_accuracy"], -i))
    return [row | {"best": i == best} for i, row in enumerate(found)]
