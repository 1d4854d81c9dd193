"""Spark session defaults and the shared working folder of the jobs."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "claimcast", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive execution with skew-join
    splitting, UTC time, and the web UI off. On a cluster pass master=None and let spark-submit decide."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a fresh
    folder of its own, so that tests and laptops work; a cluster session without it is an error."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if conf_dir:
        if not current:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimcast-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of a job under the shared checkpoint root; a new one unless ``run`` is given."""
    return f"{checkpoint_root(spark)}/claimcast/{job}/{run or uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint root and returns it as read back: joins then know its size,
    can broadcast it from the start if it is small, and can split a skewed partition on the other side."""
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Values that one task makes or holds at most, where rows are expanded into one value per feature.
VALUES_PER_TASK = 10_000_000


def spread(df: DataFrame, values_per_row: int, key: str = "policy_id") -> DataFrame:
    """``df`` dealt evenly over enough partitions for a step that needs ``values_per_row`` values for each row. Stored
    tables of categories compress so well that Spark, which goes by file size, gives one task millions of rows. The
    number of partitions of a scan says little: all rows of a row group go to one of them, and others stay empty."""
    needed = math.ceil(df.count() * values_per_row / VALUES_PER_TASK)
    return df if needed <= 1 else df.repartition(max(needed, df.sparkSession.sparkContext.defaultParallelism), key)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")
