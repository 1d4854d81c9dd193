"""Tables that batches of a stream update by key, in plain Parquet.

Rows are dealt into buckets by a hash of their key. A batch rewrites the buckets its keys fall into, in a
folder of its own, and then notes which these are; a reader takes each bucket from the latest batch that
noted it. So the table can be read at any time, a batch that failed half-way is never seen, and one that is
run again starts from what earlier batches left and replaces its own output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.streaming.sinks import read_batches, write_batch

# Rows without a key have a bucket of their own, so updates of other rows never touch it.
NO_KEY = -1


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], buckets: int = 32):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets

    def _bucket(self) -> Column:
        hashed = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        return F.when(F.coalesce(*[F.col(k).cast("string") for k in self.keys]).isNull(), NO_KEY).otherwise(hashed)

    def _versions(self, before: int | None = None) -> dict[int, int]:
        noted = read_batches(self.spark, f"{self.path}/versions", before=before)
        # One row per bucket.
        return {} if noted is None else {r.bucket: r.v for r in noted.groupBy("bucket").agg(F.max("batch_id").alias("v")).collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.path}/rows/batch_id={v}/bucket={b}" for b, v in versions.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """The table as it is now; None before the first batch."""
        return self._read(self._versions())

    def upsert(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replaces the rows of every bucket that ``changes`` touches by ``merge`` of its rows and the changes,
        which have the same columns. ``merge`` must keep at least a row of each key and not change keys."""
        changes = changes.persist()
        touched = [r[0] for r in changes.select(self._bucket()).distinct().collect()]
        if touched:
            versions = self._versions(before=batch_id)
            current = self._read({b: v for b, v in versions.items() if b in touched})
            merged = merge(changes if current is None else current.unionByName(changes))
            # Rebalancing gives each bucket few files and splits one that is much larger than the others.
            write_batch(merged.withColumn("bucket", self._bucket()).hint("rebalance", "bucket"), f"{self.path}/rows", batch_id, partition_by="bucket")
            write_batch(self.spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1), f"{self.path}/versions", batch_id)
        changes.unpersist()
