"""A manifest of hashes over a document table: one root to publish, and a proof for every row.

Rows of a source, in order of their ids, are the leaves of a tree whose nodes hash runs of three; the
sources' roots are the leaves of one more tree. Whoever holds the root can check a single row with the
hashes beside its path.

A tree is built from windows over its own leaves. A node stands on the row of its first leaf, so on level
n its siblings are a fixed 3**n rows apart: ``lag`` and ``lead`` with that offset, masked by the node's
place in its run and by the end of the tree, fetch them. The windows never hold more than ``BLOCK`` rows:
a block is a whole subtree, its top is a leaf of the next pass, and a later pass is tiny."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.tables import saved

RUN = 3
LEVELS_A_PASS = 7
BLOCK = RUN**LEVELS_A_PASS


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The hash of a row: every value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def with_places(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """A stored table of ``rows`` with ``place``, counted from 0 in each ``tree`` along ``order``.

    Spark sorts by ranges, so no task holds a whole tree; a row's place is its place in its range plus the
    tree's rows in earlier ranges."""
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = saved(ranged.select("*", F.monotonically_increasing_id().alias("_at")), "merkle_sorted")
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy(tree).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(tree, "_range")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(tree, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    placed = ranged.join(starts, [tree, "_range"]).withColumn("place", F.col("_at") + F.col("_shift"))
    return placed.drop("_at", "_range", "_shift")


def _subtrees(nodes: DataFrame, tree: str) -> DataFrame:
    """Adds to ``nodes`` (``place``, ``node``, and ``size``, the nodes of the whole tree) the way up through
    their block: ``path`` with the siblings left and right of each level, ``block``, and ``top`` on the
    block's first row."""
    rows = Window.partitionBy(tree, "block").orderBy("place")
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("top", F.col("node"))
    steps = []
    for level in range(LEVELS_A_PASS):
        apart = RUN**level
        slot = F.floor(F.col("place") / apart) % RUN
        stands_here = (F.col("place") % apart == 0) & (F.col("size") > apart)
        left = [F.when(slot >= i, F.lag("top", i * apart).over(rows)) for i in range(RUN - 1, 0, -1)]
        right = [F.when(slot < RUN - i, F.lead("top", i * apart).over(rows)) for i in range(1, RUN)]
        step = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        steps.append(f"_step{level}")
        nodes = nodes.withColumn(steps[-1], F.when(stands_here, step))
        first = stands_here & (slot == 0)
        parent = digest(F.col("top"), F.col(f"{steps[-1]}.right"))
        nodes = nodes.withColumn("top", F.when(first, parent).when(F.col("size") <= apart, F.col("top")))
    # Every row below a node takes that node's siblings: those last seen on the way from the block's start.
    above = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.array_compact(F.array(*[F.last(s, ignorenulls=True).over(above) for s in steps]))
    return nodes.withColumn("path", path).drop(*steps)


def with_proofs(leaves: DataFrame, tree: str) -> DataFrame:
    """Adds ``path`` and ``top`` to ``leaves`` (``place``, ``node``): for each level of the whole tree the
    siblings to the left and right, from the leaf up, and the root of the row's tree."""
    sizes = saved(leaves.groupBy(tree).agg(F.count(F.lit(1)).alias("size")), "merkle_sizes")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    passes = []
    nodes = leaves.join(sizes, tree)
    while True:
        passes.append(saved(_subtrees(nodes, tree), "merkle_levels"))
        if largest <= BLOCK:
            break
        largest = -(-largest // BLOCK)
        tops = passes[-1].where(F.col("place") % BLOCK == 0)
        nodes = tops.select(tree, F.col("block").alias("place"), F.col("top").alias("node"), F.ceil(F.col("size") / BLOCK).alias("size"))
    upper = passes[-1].where("place = 0").select(tree, F.lit(0).cast("long").alias("block"), F.col("top").alias("_top"), F.array().cast(passes[-1].schema["path"].dataType).alias("_path"))
    for nodes in reversed(passes):
        joined = nodes.drop("top").join(upper, [tree, "block"]).withColumn("path", F.concat("path", "_path"))
        upper = joined.select(tree, F.col("place").alias("block"), F.col("_top"), F.col("path").alias("_path"))
    return joined.withColumnRenamed("_top", "top").drop("block", "size", "_path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def build_manifest(docs: DataFrame, columns: tuple[str, ...], arrived: dict[str, Column]) -> DataFrame:
    """Hashes ``columns`` of every row of ``docs`` and checks the table as it arrived elsewhere, where the
    columns named in ``arrived`` have other values.

    One row per document: ``doc_id, source, leaf, subroot, root``; ``path``, the siblings on its way to the
    root; ``proof_sha256``, their hash; ``folded_root``, what the row as it arrived leads to, and
    ``verified``, whether that is the root. Null values have a hash of their own. Rows without an id come
    first in their source, rows without a source form the first source; rows that repeat an id are ordered
    by their hash, so storage order never matters. An empty table gives no rows."""
    as_sent = leaf_digest(*[F.col(c) for c in columns])
    as_arrived = leaf_digest(*[arrived.get(c, F.col(c)) for c in columns])
    # The mark in front keeps names in order and null, which gets none, before them.
    hashed = docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), as_sent.alias("node"), as_arrived.alias("_arrived"))
    leaves = saved(with_proofs(with_places(hashed, "tree", ["doc_id", "node"]), "tree"), "merkle_leaves")
    subroots = leaves.where("place = 0").select(F.lit(0).alias("all"), "tree", F.col("top").alias("node"))
    roots = saved(with_proofs(with_places(subroots, "all", ["tree"]), "all").select("tree", F.col("path").alias("_upper"), F.col("top").alias("root")), "merkle_roots")
    full = leaves.join(roots, "tree").withColumn("path", F.concat("path", "_upper"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = full.withColumn("folded_root", fold(F.col("_arrived"), F.col("path")))
    return folded.select(
        "doc_id",
        "source",
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        "path",
        digest(siblings).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
