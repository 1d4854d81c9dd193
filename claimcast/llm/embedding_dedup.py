"""Near-duplicate embeddings: all pairs above a cosine threshold, by traversing cover trees in pairs.

On unit vectors a cosine threshold is a distance. A cover tree nests balls whose radii halve from level to
level. Two nodes whose balls are too far apart hold no pair, two whose balls lie close enough hold only
pairs, and just the rest is split further and finally compared. Whole blocks of links are counted
without being listed. Leaves are compared along a few orthonormal directions first: a distance along them
never exceeds the full one, so a pair that is too far apart there needs no full comparison.

Spark lays out the top of the tree: pivots from a bounded sample, each vector with its nearest pivot and
in rings around it, no block larger than ``block_size``. Pairs of blocks that the same bounds cannot
exclude are traversed in one task each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.tables import saved
from claimcast.llm.vectors import hashed_sample, matrix, unit, usable
from claimcast.operators.components import connected_components

# Rounding allowed for in distance bounds; pairs this near the threshold are compared themselves.
SLACK = 1e-7
LEAF = 64
# Children of a node; what they do not cover becomes one more child with its own radius.
CHILDREN = 24
# Orthonormal directions of the first comparison, and the share of pairs above which it saves nothing.
DIRECTIONS = 16
DENSE = 0.05


def bounding_factors(points: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices such that ``left[i] @ right[j] < 0`` only if points i and j are more than ``limit`` apart.

    With p and q the points along the directions, ``2pq - pp - qq + limit ** 2`` is written as one product."""
    width = points.shape[1]
    axes = np.linalg.qr(np.random.default_rng(3).standard_normal((width, min(width, DIRECTIONS))))[0]
    along = points @ axes
    squares, ones = (along**2).sum(1, keepdims=True), np.ones((len(points), 1))
    # Single precision errs by less than the slack added here.
    left, right = np.hstack([2 * along, ones, limit**2 + 1e-5 - squares]), np.hstack([along, -squares, ones])
    return left.astype(np.float32), right.astype(np.float32)


def close_pairs(x: np.ndarray, y: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` have at least this cosine, given their bounding factors."""
    maybe = left @ right.T >= 0
    if np.count_nonzero(maybe) > DENSE * maybe.size:
        return x @ y.T >= cosine
    i, j = np.nonzero(maybe)
    maybe[i, j] = (x[i] * y[j]).sum(1) >= cosine
    return maybe


class CoverTree:
    """Nodes over ``points`` in an order where each node is a slice."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        self.nodes: list[tuple[int, int, np.ndarray, float, list[int]]] = []  # from, to, centre, radius, children
        self._build(0, len(points), None)

    def _build(self, lo: int, hi: int, reach: float | None) -> int:
        members = self.order[lo:hi].copy()
        centre = self.points[members[0]]
        away = np.sqrt(np.maximum(((self.points[members] - centre) ** 2).sum(1), 0))
        radius = float(away.max())
        children: list[int] = []
        at = len(self.nodes)
        self.nodes.append((lo, hi, centre, radius, children))
        if hi - lo <= LEAF or radius <= SLACK:
            return at
        half, start, rest = min(radius, reach or radius) / 2, lo, members
        bounds = []
        while len(rest) and len(bounds) < CHILDREN:
            near = ((self.points[rest] - self.points[rest[0]]) ** 2).sum(1) <= half * half
            self.order[start : start + near.sum()] = rest[near]
            bounds.append((start, start + int(near.sum())))
            start, rest = bounds[-1][1], rest[~near]
        if len(rest):
            self.order[start:hi] = rest
            if start - lo > LEAF:
                bounds.append((start, hi))
            else:  # scattered points: halving the radius separates nearly all of them, so they stay a leaf
                return at
        children += [self._build(a, b, half) for a, b in bounds]
        return at


def linked(a: np.ndarray, b: np.ndarray | None, copies_a: np.ndarray, copies_b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the unit vectors of ``a`` and ``b`` (None: pairs within ``a``): how many rows each one links
    with, copies counted, and a group number for each such that linked ones share it."""
    limit = np.sqrt(max(0.0, 2 - 2 * cosine))
    left = CoverTree(a)
    right = left if b is None else CoverTree(b)
    b = a if b is None else b
    same, shift = right is left, 0 if right is left else len(a)
    left_factor, right_factor = bounding_factors(a, limit)[0], bounding_factors(b, limit)[1]
    counts_a = np.zeros(len(a), np.int64)
    counts_b = counts_a if same else np.zeros(len(b), np.int64)
    group = np.arange(len(a) + (0 if same else len(b)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def join(i: int, j: int) -> None:
        i, j = root(i), root(j)
        group[max(i, j)] = min(i, j)

    stack = [(0, 0)]
    while stack:
        i, j = stack.pop()
        lo, hi, c, r, below = left.nodes[i]
        lo2, hi2, c2, r2, below2 = right.nodes[j]
        itself = same and i == j
        apart = float(np.sqrt(((c - c2) ** 2).sum()))
        if apart - r - r2 > limit + SLACK:
            continue
        x, y = left.order[lo:hi], right.order[lo2:hi2]
        if apart + r + r2 < limit - SLACK:
            # Every pair links. Within one node a row's own copies are counted by the caller.
            counts_a[x] += copies_b[y].sum() - (copies_a[x] if itself else 0)
            if not itself:
                counts_b[y] += copies_a[x].sum()
            first = root(x[0])
            for k in (*x[1:].tolist(), *(y + shift).tolist()):
                join(first, k)
        elif below and (not below2 or r >= r2):
            if itself:
                stack += [(p, q) for k, p in enumerate(below) for q in below[k:]]
            else:
                stack += [(p, j) for p in below]
        elif below2:
            stack += [(i, q) for q in below2]
        else:
            for at in range(0, len(x), 1024):
                part = x[at : at + 1024]
                close = close_pairs(a[part], b[y], left_factor[part], right_factor[y], cosine)
                if itself:
                    close[np.arange(len(part)), np.arange(at, at + len(part))] = False
                if close.any():
                    counts_a[part] += close @ copies_b[y]
                    if not itself:
                        counts_b[y] += copies_a[part] @ close
                    for p, q in zip(*np.nonzero(close), strict=True):
                        join(part[p], y[q] + shift)
    groups = np.array([root(i) for i in range(len(group))])
    return counts_a, counts_b, groups[: len(a)], groups[shift:]


def link_embeddings(vectors: DataFrame, cosine: float, block_size: int = 8192, max_pivots: int = 1024) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding, label``): ``vec_id, n_links, component_id, kept``.

    Rows link when their labels are equal and not null, their vectors have the same length and their
    cosine is at least ``cosine``. ``component_id`` is the smallest id reachable over links, the row's own
    included, and ``kept`` marks the row with that id. Vectors that are null, zero or not finite link with
    nothing, and neither do rows without an id, whose component_id is null. A repeated id counts as
    another vector. An empty table gives an empty result."""
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label")
    comparable = rows.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Equal vectors are compared once, under their smallest id and a number of their own, since unlike vectors may
    # share an id. The number is written down here, so that it stays the same from now on.
    same = comparable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = same.select("label", "embedding", "first_id", "copies", F.monotonically_increasing_id().alias("rep"))
    distinct = saved(distinct.withColumn("kind", F.struct("label", F.size("embedding").alias("width"))), "distinct_vectors")
    sample = hashed_sample(distinct.select("embedding", "kind"), "embedding", max(1, min(max_pivots, distinct.count() // block_size))).collect()
    pivots: dict[tuple, list] = {}
    for number, row in enumerate(sample):
        pivots.setdefault(tuple(row["kind"]), []).append((number, unit(np.array([row["embedding"]], np.float64))[0]))

    @F.pandas_udf("pivot int, away double")
    def nearest(label: pd.Series, embedding: pd.Series) -> pd.DataFrame:
        out = np.full((len(label), 2), [-1.0, 1.0])
        for kind, at in pd.DataFrame({"l": label, "w": embedding.map(len)}).groupby(["l", "w"]).indices.items():
            if near := pivots.get(kind):
                cosines = unit(matrix(embedding.iloc[at])) @ np.array([p for _, p in near]).T
                best = cosines.argmax(1)
                out[at, 0] = np.array([n for n, _ in near])[best]
                out[at, 1] = np.sqrt(np.maximum(0, 2 - 2 * cosines[np.arange(len(at)), best]))
        return pd.DataFrame({"pivot": out[:, 0].astype(np.int32), "away": out[:, 1]})

    reach = float(np.sqrt(2 - 2 * cosine)) + 10 * SLACK
    placed = saved(
        distinct.withColumn("near", nearest("label", "embedding")).select(
            "rep", "copies", "embedding", "kind", "near.*", F.floor(F.col("near.away") / reach).cast("int").alias("ring")
        ),
        "placed_vectors",
    )
    rings = placed.groupBy("kind", "pivot", "ring").agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("chunks"))
    rings = saved(rings, "vector_rings")
    ids = ["kind", "pivot", "ring"]
    blocks = rings.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select("kind", F.struct("pivot", "ring", "chunk").alias("block"))
    centres = {n: v for near in pivots.values() for n, v in near}

    @F.pandas_udf("boolean")
    def may_link(p: pd.Series, ring: pd.Series, p2: pd.Series, ring2: pd.Series) -> pd.Series:
        apart = [float(np.linalg.norm(centres[x] - centres[y])) if x != y else 0.0 for x, y in zip(p, p2, strict=True)]
        return pd.Series(np.array(apart) <= (ring + ring2 + 3) * reach)

    pairs = (
        blocks.alias("a")
        .join(blocks.withColumnRenamed("block", "other").alias("b"), "kind")
        .where("block <= other and (block.pivot != other.pivot or abs(block.ring - other.ring) <= 1)")
        .where(may_link("block.pivot", "block.ring", "other.pivot", "other.ring"))
        .select("kind", "block", "other")
    )
    pairs = saved(pairs, "vector_block_pairs")
    sides = pairs.select("kind", F.explode(F.array_distinct(F.array("block", "other"))).alias("mine"), "block", "other")
    members = placed.join(rings, ids).select(
        "rep", "copies", "embedding", "kind", F.struct("pivot", "ring", F.pmod(F.hash("rep"), F.col("chunks")).alias("chunk")).alias("mine")
    )
    work = members.join(sides, ["kind", "mine"]).select(
        "rep", "copies", "embedding", (F.col("mine") == F.col("block")).alias("first"), (F.col("block") == F.col("other")).alias("within"), F.struct("kind", "block", "other").alias("pair")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep")
        points, copies, reps = unit(matrix(group["embedding"])), group["copies"].to_numpy(), group["rep"].to_numpy()
        if group["within"].iloc[0]:
            counts, _, joined, _ = linked(points, None, copies, copies, cosine)
        else:
            a = group["first"].to_numpy()
            if a.all() or not a.any():
                return pd.DataFrame({"rep": [], "links": [], "near": []})
            first, second = np.flatnonzero(a), np.flatnonzero(~a)
            got = linked(points[first], points[second], copies[first], copies[second], cosine)
            reps = reps[np.concatenate([first, second])]
            counts, joined = np.concatenate(got[:2]), np.concatenate(got[2:])
        found = counts > 0
        return pd.DataFrame({"rep": reps[found], "links": counts[found], "near": reps[joined[found]]})

    found = saved(work.groupBy("pair").applyInPandas(compare, "rep long, links long, near long"), "vector_links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("rep", "near")).withColumnRenamed("node", "rep")
    grouped = saved(
        distinct.select("label", "embedding", "rep", "first_id", "copies")
        .join(counts, "rep", "left")
        .join(groups, "rep", "left")
        .select("label", "embedding", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")),
        "vector_groups",
    )
    smallest = saved(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "vector_group_ids")
    results = saved(grouped.join(smallest, "component").select("label", "embedding", "n_links", "component_id"), "vector_results")
    linked_rows = comparable.join(results, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    others = rows.where(~(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()))
    everyone = linked_rows.union(others.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return everyone.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
