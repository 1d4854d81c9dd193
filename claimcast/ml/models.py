"""Training, storing and applying the two scoring models.

A fitted model is stored with its indicator levels and search results in one folder, so scoring new data
later yields exactly the training columns (unseen levels give zeros). The training vectors are written and
read back before the fit, so the many boosting iterations run on a short lineage that survives the loss
of an executor."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from claimcast.ml.encoding import SPECS, Levels, MatrixSpec, feature_names, feature_vector
from claimcast.ml.search import random_search
from claimcast.ml.split import split_label
from claimcast.session import spread
from claimcast.settings import DEFAULT_SETTINGS, ScoringSettings


@dataclass
class FittedModel:
    spec: MatrixSpec
    model: GBTClassificationModel
    levels: Levels
    features: list[str]
    search: list[dict]
    train_policies: int
    folder: str

    @property
    def best(self) -> dict:
        return next(r for r in self.search if r["best"])


def labelled_split(policies: DataFrame, spec: MatrixSpec, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    return policies.select(
        "policy_id", F.coalesce(F.col(spec.label), F.lit(0)).cast("int").alias("label"), split_label(F.col("policy_id"), settings).alias("split")
    )


def fit_model(
    policies: DataFrame, spec: MatrixSpec, levels: Levels, folder: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> FittedModel:
    """Search for the best setting, fit it on all training policies and store the model under ``folder``."""
    spark = policies.sparkSession
    train = policies.where(split_label(F.col("policy_id"), settings) == "train")
    search = random_search(train, spec, levels, settings)
    best = next(r for r in search if r["best"])
    feature_vector(train, spec, levels, settings.extra_excluded_features).write.mode("overwrite").parquet(f"{folder}/train")
    names = feature_names(spec, levels, settings.extra_excluded_features)
    # The trainer keeps every feature of every row in memory.
    vectors = spread(spark.read.parquet(f"{folder}/train"), len(names))
    fitted = GBTClassifier(
        maxIter=best["max_iter"], stepSize=best["step_size"], maxDepth=best["max_depth"], seed=settings.search_seed, checkpointInterval=10
    ).fit(vectors)
    fitted.write().overwrite().save(f"{folder}/model")
    meta = {"features": names, "search": search, "train_policies": vectors.count(), "levels": levels}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(f"{folder}/meta")
    return FittedModel(spec, fitted, levels, names, search, meta["train_policies"], folder)


def load_model(spark: SparkSession, spec: MatrixSpec, folder: str) -> FittedModel | None:
    """The model stored under ``folder``, if a complete fit is there; its description is written last."""
    try:
        meta = json.loads(spark.read.text(f"{folder}/meta", wholetext=True).first()["value"])
    except AnalysisException:
        return None
    model = GBTClassificationModel.load(f"{folder}/model")
    return FittedModel(spec, model, meta["levels"], meta["features"], meta["search"], meta["train_policies"], folder)


def fit_models(
    policies: DataFrame, levels: Levels, folder: str, settings: ScoringSettings = DEFAULT_SETTINGS, names: tuple[str, ...] = tuple(SPECS)
) -> dict[str, FittedModel]:
    """The named models, fitted side by side."""
    with ThreadPoolExecutor(len(names)) as pool:
        fits = {n: pool.submit(fit_model, policies, SPECS[n], levels, f"{folder}/{n}", settings) for n in names}
        return {n: f.result() for n, f in fits.items()}


def score(policies: DataFrame, fitted: FittedModel, settings: ScoringSettings = DEFAULT_SETTINGS) -> DataFrame:
    """policy_id, label, probability of class 1 and prediction (1 above the threshold)."""
    vectors = feature_vector(policies, fitted.spec, fitted.levels, settings.extra_excluded_features)
    scored = fitted.model.transform(vectors)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "policy_id",
        F.col("label").cast("int").alias("label"),
        p.alias("probability"),
        F.when(p > settings.threshold, 1).otherwise(0).alias("prediction"),
    )


def search_table(spark: SparkSession, models: dict[str, FittedModel]) -> DataFrame:
    rows = [
        (name, r["max_iter"], float(r["step_size"]), r["max_depth"], r["mean_accuracy"], r["best"])
        for name, m in models.items()
        for r in m.search
    ]
    return spark.createDataFrame(
        rows, "model string, max_iter int, step_size double, max_depth int, mean_accuracy double, best boolean"
    )


def model_table(spark: SparkSession, models: dict[str, FittedModel], name: str) -> DataFrame:
    m = models[name]
    b = m.best
    return spark.createDataFrame(
        [(name, m.spec.label, b["max_iter"], float(b["step_size"]), b["max_depth"], m.train_policies, len(m.features), b["mean_accuracy"])],
        "model string, label string, max_iter int, step_size double, max_depth int, train_policies bigint, features int, cv_accuracy double",
    )
