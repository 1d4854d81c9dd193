"""Approximate nearest neighbours by cosine, through low-dimensional stable projections and kd-trees.

Projected on a few random directions, a distance turns into a chi-square variable around its true value.
Neighbours are therefore verified from the nearest leaves of a kd-tree outwards, and a vector is left out once
it projects so far away that, by the chi-square distribution, one closer than the worst of the best k would lie
there only with a small probability. A leaf or a cell whose whole box is that far is not opened at all.

Spark uses the same tree twice. Its top, fitted on a bounded sample, deals all vectors into cells. A query
first searches its own cell; with the distance found there, the same test says which other cells it still
has to visit. Below that, each task builds the tree of one cell, or of one of several chunks of a large one,
for one block of the queries that visit it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.tables import saved
from claimcast.llm.vectors import hashed_sample, matrix, unit, usable


@dataclass(frozen=True)
class SearchSettings:
    projections: int = 32
    # Chance that a vector closer than the current k-th lies within the projected distance searched.
    confidence: float = 0.95
    cell_size: int = 4096
    # Queries that one task searches a chunk for, about.
    query_block: int = 8192
    max_cells: int = 1024
    # Vectors that the top of the tree is fitted on, at most.
    sample: int = 20_000
    leaf: int = 256
    seed: int = 5


def chi_square_quantile(p: float, degrees: int) -> float:
    """For an even number of degrees, where the distribution is a finite sum."""
    half = degrees // 2
    low, high = 0.0, 100.0 * degrees
    for _ in range(80):
        x = (low + high) / 2
        term = total = np.exp(-x / 2)
        for i in range(1, half):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - total < p else (low, x)
    return high


class Cells:
    """The top of the tree: ``2 ** depth`` cells cut at medians of a sample, each along its widest axis."""

    def __init__(self, sample: np.ndarray, depth: int, axes: int):
        inner = 2**depth - 1
        self.depth, self.axis, self.at = depth, np.zeros(inner, np.int64), np.zeros(inner)
        self.low, self.high = np.full((2 * inner + 1, axes), -np.inf), np.full((2 * inner + 1, axes), np.inf)
        members = {0: sample}
        for node in range(inner):
            own = members.pop(node)
            if len(own):
                self.axis[node] = np.argmax(own.max(0) - own.min(0))
                self.at[node] = np.median(own[:, self.axis[node]])
            axis, at, below, above = self.axis[node], self.at[node], 2 * node + 1, 2 * node + 2
            for child in (below, above):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[below, axis] = self.low[above, axis] = at
            members[below], members[above] = own[own[:, axis] < at], own[own[:, axis] >= at]
        self.low, self.high = self.low[inner:], self.high[inner:]

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] >= self.at[node])
        return node - len(self.axis)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from points to boxes."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - x, x - high[:, axis]), 0) ** 2
    return total


def tree_leaves(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """The members of a kd-tree's leaves, halved along the widest axis down to ``leaf`` of them."""
    done, open_parts = [], [np.arange(len(points))]
    while open_parts:
        part = open_parts.pop()
        if len(part) <= leaf:
            done.append(np.sort(part))
            continue
        own = points[part]
        order = np.argpartition(own[:, np.argmax(own.max(0) - own.min(0))], len(part) // 2)
        open_parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return done


def search(
    vectors: np.ndarray, projected: np.ndarray, queries: np.ndarray, near: np.ndarray, bound: np.ndarray, k: int, ratio: float, leaf: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` most similar of ``vectors`` for each query: their numbers (-1: none) and cosines, and how many
    pairs were compared in full. ``bound``: a cosine for each query that its k-th must reach."""
    leaves = tree_leaves(projected, leaf)
    low, high = (np.array([f(projected[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    squares = (projected**2).sum(1)
    best, scores = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    compared = 0
    # Queries that project near each other go through the leaves together.
    for block in tree_leaves(near, 256):
        away = box_distances(near[block], low, high)
        for at in np.argsort(away.sum(0), kind="stable"):
            reach = ratio * np.maximum(2 - 2 * np.maximum(scores[block, -1], bound[block]), 0) + 1e-9
            going = away[:, at] <= reach
            rows, members = block[going], leaves[at]
            apart = (near[rows] ** 2).sum(1)[:, None] + squares[members] - 2 * near[rows] @ projected[members].T
            row, member = np.nonzero(apart <= reach[going, None])
            compared += len(row)
            cosines = np.full(apart.shape, -np.inf)
            cosines[row, member] = (vectors[members[member]] * queries[rows[row]]).sum(1)
            better = (cosines > -np.inf).any(1) & (cosines.max(1, initial=-np.inf) >= scores[rows, -1])
            rows, cosines = rows[better], cosines[better]
            both = np.concatenate([best[rows], np.where(cosines > -np.inf, members, -1)], axis=1)
            all_scores = np.concatenate([scores[rows], cosines], axis=1)
            top = np.lexsort((both, -all_scores), axis=1)[:, :k]
            best[rows], scores[rows] = np.take_along_axis(both, top, 1), np.take_along_axis(all_scores, top, 1)
    return best, scores, compared


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """For each row of ``queries``, its ``k`` nearest found among the other rows of ``vectors``, both with
    ``vec_id, embedding``: ``query_id, rank, vec_id, score``.

    Scores are cosines of the given vectors in double precision; ties go to the smaller id. Vectors that
    are null, zero or not finite, or have no id, take no part; vectors of different lengths are not
    compared. Rows that repeat an id are one vector under that id if they are equal. With fewer than
    ``k`` other vectors, a query gets all. An empty table gives an empty result."""
    takes_part = usable() & F.col("vec_id").isNotNull()
    width = F.size("embedding").alias("width")
    # Of equal vectors only the first k + 1 ids can be among anyone's nearest.
    in_order = Window.partitionBy("embedding").orderBy("vec_id")
    rows = vectors.where(takes_part).select("vec_id", "embedding").distinct()
    first = rows.withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= k + 1)
    items = first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select("embedding", "ids", width)
    items = saved(items, "search_vectors")
    count = items.count()
    sample = hashed_sample(items.select("ids", "width", "embedding"), "ids", settings.sample).collect()
    depth = int(max(1, min(settings.max_cells, count / settings.cell_size)) - 1).bit_length()
    ratio = chi_square_quantile(settings.confidence, settings.projections)

    def project(points: np.ndarray) -> np.ndarray:
        directions = np.random.default_rng(settings.seed).standard_normal((points.shape[1], settings.projections))
        return points @ directions

    by_width: dict[int, list] = {}
    for row in sample:
        by_width.setdefault(row["width"], []).append(row["embedding"])
    cells = {w: Cells(project(unit(np.array(x, np.float64))), depth, settings.projections) for w, x in by_width.items()}
    whole = Cells(np.zeros((0, settings.projections)), 0, settings.projections)  # of lengths not in the sample

    @F.pandas_udf("int")
    def cell(embedding: pd.Series) -> pd.Series:
        out = np.zeros(len(embedding), np.int32)
        for w, at in embedding.map(len).groupby(embedding.map(len)).indices.items():
            out[at] = cells.get(w, whole).of(project(unit(matrix(embedding.iloc[at]))))
        return pd.Series(out)

    chunk = F.pmod(F.hash("ids"), F.col("chunks"))
    located = saved(items.withColumn("cell", cell("embedding")), "search_cells")
    chunks = saved(located.groupBy("width", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * settings.cell_size)).cast("int").alias("chunks")), "search_chunks")
    data = located.join(chunks, ["width", "cell"]).select("width", "cell", chunk.alias("chunk"), "ids", "embedding")
    asked = queries.where(takes_part).select(F.col("vec_id").alias("query_id"), "embedding", width).distinct()
    asked = saved(asked.withColumn("home", cell("embedding")), "search_queries")
    key = ["width", "cell", "chunk", "block"]

    def visit(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        there = there.assign(first=[x[0] for x in there["ids"]]).sort_values("first")
        points, looked_for = unit(matrix(there["embedding"])), unit(matrix(wanted["embedding"]))
        # One more than k, for the query itself may be among them.
        found, scores, _ = search(
            points, project(points), looked_for, project(looked_for), wanted["bound"].to_numpy(), k + 1, ratio, settings.leaf
        )
        ids, out = there["ids"].tolist(), []
        for query, at, score in zip(wanted["query_id"].tolist(), found.tolist(), scores.tolist(), strict=True):
            near = [(-s, i) for n, s in zip(at, score, strict=True) if n >= 0 for i in ids[n] if i != query]
            out += [(query, i, -s) for s, i in sorted(near)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    def visited(wanted: DataFrame, visits: DataFrame) -> DataFrame:
        """``visits``: the ``width, cell`` of every visit, from which follows how many blocks of queries a cell gets."""
        blocks = visits.groupBy("width", "cell").agg(F.ceil(F.count(F.lit(1)) / settings.query_block).cast("int").alias("blocks"))
        blocks = saved(blocks, "search_blocks")
        asking = wanted.join(blocks, ["width", "cell"]).withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int"))
        there = data.join(blocks, ["width", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        grouped = asking.drop("blocks").groupBy(key).cogroup(there.drop("blocks").groupBy(key))
        return grouped.applyInPandas(visit, "query_id long, vec_id long, score double")

    # First each query's own cell (one chunk of it), whose k-th cosine bounds the rest of the search.
    at_home = asked.join(chunks.withColumnRenamed("cell", "home"), ["width", "home"]).select(
        "query_id", "embedding", "width", F.col("home").alias("cell"), F.pmod(F.hash("query_id"), F.col("chunks")).alias("chunk"), F.lit(-1.0).alias("bound")
    )
    home_found = saved(visited(at_home, at_home), "search_home")
    bounds = home_found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(-1.0).alias("bound"))

    @F.pandas_udf("array<int>")
    def cells_to_visit(embedding: pd.Series, bound: pd.Series) -> pd.Series:
        out = np.empty(len(embedding), object)
        for w, at in embedding.map(len).groupby(embedding.map(len)).indices.items():
            top = cells.get(w, whole)
            away = box_distances(project(unit(matrix(embedding.iloc[at]))), top.low, top.high)
            reach = ratio * np.maximum(2 - 2 * bound.to_numpy()[at], 0) + 1e-12
            for i, near in zip(at, away <= reach[:, None], strict=True):
                out[i] = np.flatnonzero(near).astype(np.int32)
        return pd.Series(out)

    asked = asked.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(-1.0)))
    asked = saved(asked.withColumn("cells", cells_to_visit("embedding", "bound")), "search_visits")
    onward = (
        asked.withColumn("cell", F.explode("cells"))
        .join(chunks, ["width", "cell"])
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .where((F.col("cell") != F.col("home")) | (F.col("chunk") != F.pmod(F.hash("query_id"), F.col("chunks"))))
        .select("query_id", "embedding", "width", "cell", "chunk", "bound")
    )
    found = home_found.union(visited(onward, asked.select("width", F.explode("cells").alias("cell")))).distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
