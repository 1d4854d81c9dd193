"""Connected components of a link graph of any size, by alternating large-star and small-star steps.

Each step relinks neighbours to the smallest node they can see, so the graph shrinks to stars whose centre
is the smallest node of the component, in a number of steps that grows far more slowly than its longest
chain. Every step is written to the shared checkpoint folder; only a row count and a checksum reach the
driver. The centres are written too before links join them: Spark can split the many links of one node only
if neither side of that join is still an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "near")
    centre = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("centre")), "centres")
    larger = both.where("near > node").join(centre, "node")
    return larger.select(F.col("near").alias("high"), F.col("centre").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centre = stored(edges.groupBy("high").agg(F.min("low").alias("centre")), "centres")
    moved = edges.join(centre, "high").where("low > centre").select(F.col("low").alias("high"), F.col("centre").alias("low"))
    return moved.union(centre.select("high", "centre")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links``: two columns of the same orderable type, each row an undirected link. Returns
    ``node, component`` for every node with a link to another node, the component being its smallest node."""
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    edges, state = stored(pairs.distinct(), "links"), None
    while True:
        new_state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if new_state == state or new_state[0] == 0:
            break
        state = new_state
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
