"""Intermediate tables in the shared checkpoint folder.

A written table cuts lineage: a lost executor costs a re-read, not a re-run of everything before it,
and Spark knows the real size of what it reads back when it plans the next join.

Where both sides of a join grow with the corpus, the operators ask for a merge join: the smaller side may
fit a broadcast today and not tomorrow, and a job should need the same resources per row at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimcast.session import job_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and returns it as read back from there."""
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
