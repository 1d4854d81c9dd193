"""Jobs on embeddings against brute force, on small made-up vectors."""

import collections

import numpy as np
import pytest

from claimcast.llm import embedding_dedup, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.12 * (i % 7) * random.standard_normal(16)).astype(np.float32).tolist(), i % 3) for i in range(900)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(40)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[3][1], None), (2004, [None] * 16, 1), (2005, [1.0, 2.0], 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def usable(rows):
    good = [r for r in rows if r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    points = np.array([r[1] for r in good], np.float64)
    return good, points / np.linalg.norm(points, axis=1, keepdims=True)


def test_links_match_brute_force(vectors):
    rows, table = vectors
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(table, 0.93, block_size=128).collect()}
    assert len(got) == len(rows)
    good, points = usable([r for r in rows if r[2] is not None])
    labels = np.array([r[2] for r in good])
    close = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    assert close.sum() > 1000
    assert [got[r[0]].n_links for r in good] == close.sum(1).tolist()
    group = np.arange(len(good))
    for _ in good:
        lower = np.where(close, group, len(good)).min(1)
        if (lower >= group).all():
            break
        group = np.minimum(group, lower)
    ids = np.array([r[0] for r in good])
    assert [got[i].component_id for i in ids.tolist()] == ids[group].tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (2000, 2001, 2002, 2003, 2004, 2005))
    assert embedding_dedup.link_embeddings(table.limit(0), 0.93).count() == 0


def test_nearest_neighbours_recall(vectors):
    rows, table = vectors
    queries = table.where("vec_id % 20 = 0")
    found = neighbours.nearest_neighbours(table, queries, 5, neighbours.SearchSettings(cell_size=128)).collect()
    good, points = usable(rows)
    got = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got[r.query_id].append((r.vec_id, r.score))
    hits = total = 0
    for i, r in enumerate(good):
        if r[0] % 20 == 0:
            scores = points @ points[i]
            scores[i] = -2
            near = got[r[0]]
            assert len(near) == 5 and r[0] not in dict(near) and near == sorted(near, key=lambda x: (-x[1], x[0]))
            hits += sum(s >= np.sort(scores)[-5] - 1e-9 for _, s in near)
            total += 5
    assert hits / total >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), queries.limit(0)).count() == 0


def test_unlike_vectors_with_one_id_keep_their_own_links(spark):
    # Made-up vectors along three axes: the two rows with id 7 are unlike, and only one has a near copy.
    rows = [(7, [1.0, 0.0, 0.0], 1), (7, [0.0, 1.0, 0.0], 1), (8, [1.0, 0.01, 0.0], 1), (9, [1.0, 0.02, 0.0], 1), (3, [0.0, 0.0, 1.0], 1)]
    got = embedding_dedup.link_embeddings(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(3, 0, 3), (7, 0, 7), (7, 2, 7), (8, 2, 7), (9, 2, 7)]


def test_pairs_far_apart_along_a_few_directions_are_left_out_rightly():
    random = np.random.default_rng(4)
    points = random.standard_normal((600, 48))
    points[300:] = points[:300] + random.uniform(0, 0.6, (300, 1)) * random.standard_normal((300, 48))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    left, right = embedding_dedup.bounding_factors(points, np.sqrt(2 - 2 * 0.93))
    exact = points @ points.T >= 0.93
    assert (left @ right.T >= 0).mean() < embedding_dedup.DENSE
    assert (embedding_dedup.close_pairs(points, points, left, right, 0.93) == exact).all()
    # Each point itself, and both directions of some, not all, of the 300 pairs.
    assert 700 < exact.sum() < 1200


def test_search_stops_before_most_vectors_are_compared():
    random = np.random.default_rng(6)
    points = random.standard_normal((6000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    settings, queries = neighbours.SearchSettings(), points[::50]
    projected = points @ random.standard_normal((64, settings.projections))
    ratio = neighbours.chi_square_quantile(settings.confidence, settings.projections)
    found, scores, compared = neighbours.search(points, projected, queries, projected[::50], np.full(len(queries), -1.0), 6, ratio, settings.leaf)
    exact = -np.sort(-(queries @ points.T), axis=1)[:, :6]
    assert (found[:, 0] == np.arange(0, 6000, 50)).all()
    assert (scores >= exact[:, -1:] - 1e-9).mean() >= 0.9
    assert compared <= len(queries) * len(points) / 2
