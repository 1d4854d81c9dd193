"""Splits, folds, the vocabulary and a small search: the mechanics of training and scoring."""

import shutil
import tempfile
from dataclasses import replace

import numpy as np

from pyspark.sql import functions as F

from claimcast import jobs, session
from claimcast.ml import models
from claimcast.ml.boosting import fit_trees
from claimcast.ml.encoding import CLAIMS, SPECS, collected_levels, feature_names, feature_vector
from claimcast.ml.search import grid, sampled_settings
from claimcast.ml.split import split_label, stratified_folds
from claimcast.settings import DEFAULT_SETTINGS

SMALL = replace(DEFAULT_SETTINGS, grid_max_iter=(2, 3), grid_step_size=(0.1,), grid_max_depth=(2,), search_settings=2)


def test_grid_and_sample():
    assert len(grid()) == 27
    sample = sampled_settings()
    assert len(sample) == 10 and len(set(sample)) == 10
    assert sample == sampled_settings()


def test_split_is_deterministic_and_disjoint(spark, data_root):
    ids = spark.range(20000).select(F.col("id").alias("policy_id"))
    labelled = ids.select("policy_id", split_label(F.col("policy_id")).alias("split"))
    share = labelled.where("split = 'test'").count() / 20000
    assert abs(share - 0.4) < 0.01
    again = ids.repartition(5).select("policy_id", split_label(F.col("policy_id")).alias("split"))
    assert sorted(labelled.collect()) == sorted(again.collect())


def test_folds_are_stratified(spark):
    df = spark.range(3000).select(F.col("id").alias("policy_id"), (F.col("id") % 7 == 0).cast("double").alias("label"))
    folds = stratified_folds(df, 3, 314)
    counts = folds.groupBy("label", "fold").count().collect()
    by_label = {}
    for r in counts:
        by_label.setdefault(r["label"], []).append(r["count"])
    for sizes in by_label.values():
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
    assert folds.count() == 3000


def test_unseen_level_gives_zeros(spark):
    spec = replace(CLAIMS, numeric=("driver_one_age",), categorical=("rating_program",))
    df = spark.createDataFrame(
        [(1, "a", 30, 0), (2, "z", 30, 0), (3, None, 30, 0), (4, "", 30, 1)],
        "policy_id long, rating_program string, driver_one_age int, has_claim_first_14 int",
    )
    levels = {"rating_program": ["", "a"]}
    assert feature_names(spec, levels) == ["driver_one_age", "rating_program_", "rating_program_a"]
    rows = {r["policy_id"]: list(r["features"]) for r in feature_vector(df, spec, levels).collect()}
    assert rows == {1: [30, 0, 1], 2: [30, 0, 0], 3: [30, 0, 0], 4: [30, 1, 0]}


def test_more_trees_extend_fewer_and_learn_both_kinds_of_column():
    random = np.random.default_rng(1)
    table = random.integers(0, 8, (2000, 3)).astype(np.int32)
    labels = ((table[:, 0] == 3) | (table[:, 1] > 5)).astype(float)
    unordered = np.array([True, False, False])
    long, short = (fit_trees(table, labels, unordered, trees, 0.3, 3) for trees in (30, 10))
    assert np.allclose(long.margins(table, 10), short.margins(table))
    assert ((long.margins(table) > 0) == labels).all()


def test_small_search_fit_and_score(spark, small_dir):
    policies = jobs._policy_table(spark, small_dir)
    levels = collected_levels(jobs._vocabulary(policies))
    folder = tempfile.mkdtemp(prefix="claimcast-models-")
    fitted = models.fit_models(policies, levels, folder, SMALL)
    for name, m in fitted.items():
        assert sum(r["best"] for r in m.search) == 1
        assert m.best["mean_accuracy"] == max(r["mean_accuracy"] for r in m.search)
        assert not set(m.features) & set(m.spec.excluded)
        rows = models.score(policies, m).collect()
        assert len(rows) == policies.count()
        assert all(0 <= r["probability"] <= 1 and r["prediction"] == int(r["probability"] > 0.5) for r in rows)
        again = models.load_model(spark, SPECS[name], f"{folder}/{name}")
        assert sorted(models.score(policies, again).collect()) == sorted(rows)
    assert "max_endorse_count" not in fitted["claims"].features and "min_endorse_count" in fitted["claims"].features
    assert "has_endorsement_first_7" not in fitted["endorsement"].features


def test_changed_values_are_seen_at_the_same_row_count(spark, small_dir, tmp_path):
    shutil.copyfile(f"{small_dir}/policy_txns.parquet", tmp_path / "policy_txns.parquet")
    before = {r[0] for r in jobs.one_hot(spark, str(tmp_path)).select("feature").distinct().collect()}
    changed = spark.read.parquet(f"{small_dir}/policy_txns.parquet").withColumn("driver_one_gender", F.lit("changed")).toPandas()
    changed.to_parquet(tmp_path / "policy_txns.parquet", coerce_timestamps="us")
    after = {r[0] for r in jobs.one_hot(spark, str(tmp_path)).select("feature").distinct().collect()}
    assert "driver_one_gender_changed" in after and "driver_one_gender_changed" not in before


def test_matrix_is_dense(spark, small_dir):
    policies = jobs._policy_table(spark, small_dir)
    m = jobs.endorsement_matrix(spark, small_dir)
    per_policy = m.groupBy("policy_id").count().select("count").distinct().collect()
    assert len(per_policy) == 1
    assert m.select("policy_id").distinct().count() == policies.count()


def test_claims_and_endorsement_splits_agree(spark, small_dir):
    a = {r["policy_id"]: r["split"] for r in jobs.claims_split(spark, small_dir).collect()}
    b = {r["policy_id"]: r["split"] for r in jobs.endorsement_split(spark, small_dir).collect()}
    assert a == b


def test_selected_features_are_those_of_the_fitted_models(spark, small_dir):
    levels = collected_levels(jobs._vocabulary(jobs._policy_table(spark, small_dir)))
    want = {(name, f) for name, spec in SPECS.items() for f in feature_names(spec, levels)}
    assert sorted(map(tuple, jobs.select_features(spark, small_dir).collect())) == sorted(want)


def test_rows_are_spread_by_the_values_they_expand_into(spark, small_dir, monkeypatch):
    whole = jobs.one_hot(spark, small_dir)
    monkeypatch.setattr(session, "VALUES_PER_TASK", 1000)
    levels = jobs.category_vocabulary(spark, small_dir).where("matrix = 'claims'").count()
    parts = jobs.one_hot(spark, small_dir)
    assert parts.count() == whole.count()
    assert parts.rdd.getNumPartitions() >= parts.count() / 1000
    assert levels * parts.select("policy_id").distinct().count() == parts.count()


def test_rows_of_a_single_row_group_are_dealt_among_tasks(spark, tmp_path, monkeypatch):
    spark.range(4000).withColumnRenamed("id", "policy_id").coalesce(1).write.parquet(str(tmp_path / "t"))
    monkeypatch.setattr(session, "VALUES_PER_TASK", 2000)
    small = {"spark.sql.files.maxPartitionBytes": "512", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        rows = spark.read.parquet(str(tmp_path / "t"))
        # A scan of many partitions, of which one has all rows.
        assert rows.rdd.getNumPartitions() > 8 and max(map(len, rows.rdd.glom().collect())) == 4000
        assert max(map(len, session.spread(rows, 4).rdd.glom().collect())) < 1000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
