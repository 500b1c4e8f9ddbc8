"""Ward merge tree against a naive one-pair-at-a-time Ward, layout and cut."""

import numpy as np
import pytest

from ratelens.operators import cluster
from ratelens.plans import clustering, profiles


def naive_ward(points):
    act = {i: (1, np.asarray(p, dtype=float)) for i, p in enumerate(points)}
    out, nid = [], len(points)
    while len(act) > 1:
        ids = sorted(act)
        best = None
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                na, ca = act[a]
                nb, cb = act[b]
                h = np.sqrt(2 * na * nb / (na + nb) * sum((ca - cb) ** 2))
                if best is None or (h, a, b) < best:
                    best = (h, a, b)
        h, a, b = best
        na, ca = act.pop(a)
        nb, cb = act.pop(b)
        act[nid] = (na + nb, (na * ca + nb * cb) / (na + nb))
        out.append((a, b, h, na + nb))
        nid += 1
    return out


def test_four_points(spark):
    pts = spark.createDataFrame([("a", [0.0]), ("b", [2.0]), ("c", [10.0]), ("d", [14.0])], "hotel_name string, vector array<double>")
    linkage, leaves = cluster.ward_linkage(pts)
    rows = sorted(linkage.collect())
    assert [(r.left_id, r.right_id, r.size) for r in rows] == [(0, 1, 2), (2, 3, 2), (4, 5, 4)]
    assert [round(r.height, 6) for r in rows] == [2.0, 4.0, 15.556349]
    layout = {r.hotel_name: (r.position, r.first_merge_height) for r in cluster.dendrogram_layout(linkage, leaves).collect()}
    assert layout == {"a": (0, 2.0), "b": (1, 2.0), "c": (2, 4.0), "d": (3, 4.0)}
    cut = {r.hotel_name: r.cluster for r in cluster.cluster_cut(linkage, leaves).collect()}
    assert cut == {"a": 1, "b": 1, "c": 2, "d": 2}


@pytest.mark.parametrize("task_clusters", [cluster.TASK_CLUSTERS, 2])
def test_equal_heights_go_to_the_smallest_pair(spark, task_clusters):
    pts = [[0.0], [0.0], [0.0], [5.0], [5.0], [100.0]]
    df = spark.createDataFrame([(f"h{i}", p) for i, p in enumerate(pts)], "hotel_name string, vector array<double>")
    got = sorted(cluster.ward_linkage(df, task_clusters=task_clusters)[0].collect())
    assert [(r.left_id, r.right_id) for r in got] == [(a, b) for a, b, _, _ in naive_ward(pts)]
    assert [(r.left_id, r.right_id) for r in got[:3]] == [(0, 1), (2, 6), (3, 4)]


def pairs_by_id(merges, keys):
    """Merges as (smaller id, larger id), with clusters numbered by their keys."""
    ids = {key: i for i, key in enumerate(sorted(keys))}
    made = sorted(zip(keys[len(keys) - len(merges) :], merges, strict=True))
    return [tuple(sorted((ids[keys[a]], ids[keys[b]]))) for _, (a, b, _) in made]


@pytest.mark.parametrize("shape", [(5, 4, 2), (7, 1, 5), (4, 4, 3), (12, 3, 1)])
def test_one_task_equals_naive_ward_on_a_grid_full_of_ties(shape):
    wide, high, times = shape
    pts = np.array([[x, y] for x in range(wide) for y in range(high)] * times, float)
    keys = [(-1.0, float(i)) for i in range(len(pts))]
    got = cluster._merge_closest(keys, np.ones(len(pts)), pts)
    assert pairs_by_id(got, keys) == [e[:2] for e in naive_ward(pts)]


@pytest.mark.parametrize("task_clusters", [2, 15])
def test_rounds_keep_the_order_of_ties(spark, task_clusters):
    pts = [[float(x), float(y)] for x in range(4) for y in range(4)] * 2 + [[9.0, 9.0]] * 4
    df = spark.createDataFrame([(f"h{i:02d}", p) for i, p in enumerate(pts)], "hotel_name string, vector array<double>")
    got = sorted(cluster.ward_linkage(df, task_clusters=task_clusters)[0].collect())
    assert [(r.left_id, r.right_id) for r in got] == [(a, b) for a, b, _, _ in naive_ward(pts)]


def test_many_copies_merge_in_few_rounds(spark):
    pts = [[1.0, 2.0]] * 21 + [[5.0, 5.0]] * 4 + [[50.0, 0.0]]
    start = spark.createDataFrame(
        [(i, [-1.0, float(i)], 1, i, p) for i, p in enumerate(pts)], "id long, key array<double>, size long, first long, centroid array<double>"
    )
    merges, rest = cluster._merge_rounds(start, len(pts), 1)
    assert len(merges) <= 8 and rest.count() == 1
    df = spark.createDataFrame([(f"h{i:02d}", p) for i, p in enumerate(pts)], "hotel_name string, vector array<double>")
    got = sorted(cluster.ward_linkage(df, task_clusters=1)[0].collect())
    assert [(r.left_id, r.right_id) for r in got] == [(a, b) for a, b, _, _ in naive_ward(pts)]


def test_search_between_blocks_finds_the_first_of_the_lowest():
    rng = np.random.default_rng(4)
    centres, sizes, ids = rng.integers(0, 3, (60, 4)) + 1e6, rng.integers(1, 3, 60).astype(float), np.arange(60)
    row, at, height = cluster._lowest(ids, sizes, centres, (ids, sizes, centres))
    every = np.sqrt(2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes) * ((centres[:, None] - centres) ** 2).sum(axis=2))
    np.fill_diagonal(every, np.inf)
    assert row.tolist() == ids.tolist()
    assert at.tolist() == every.argmin(axis=1).tolist() and height.tolist() == every.min(axis=1).tolist()


@pytest.mark.parametrize("task_clusters", [cluster.TASK_CLUSTERS, 6])
def test_matches_naive_ward_and_invariants(spark, task_clusters):
    rng = np.random.default_rng(7)
    centers = rng.normal(0, 20, size=(4, 6))
    pts = [centers[i % 4] + rng.normal(0, 1, 6) for i in range(18)]
    pts.append(pts[3].copy())  # an exact duplicate merges at height 0
    df = spark.createDataFrame([(f"h{i:02d}", [float(x) for x in p]) for i, p in enumerate(pts)],
                               "hotel_name string, vector array<double>")
    linkage, leaves = cluster.ward_linkage(df, task_clusters=task_clusters)
    got = sorted(linkage.collect())
    exp = naive_ward(pts)
    assert [(r.left_id, r.right_id, r.size) for r in got] == [(a, b, s) for a, b, _, s in exp]
    assert all(abs(r.height - e[2]) < 1e-6 for r, e in zip(got, exp))
    heights = [r.height for r in got]
    assert heights == sorted(heights)
    total = sum(float(np.sum((p - np.mean(pts, axis=0)) ** 2)) for p in pts)
    assert abs(sum(h * h for h in heights) / 2 - total) < 1e-6 * total
    pos = sorted(r.position for r in cluster.dendrogram_layout(linkage, leaves).collect())
    assert pos == list(range(len(pts)))


def test_segments_follow_the_nearest_group(spark, sf0001):
    got = {r.hotel_name: r.cluster for r in clustering.hotel_segments(spark, sf0001).collect()}
    clusters = {r.hotel_name: r.cluster for r in clustering.hotel_clusters(spark, sf0001).collect()}
    assert {h: got[h] for h in clusters} == clusters
    df = spark.read.parquet(f"{sf0001}/hotel_offers.parquet")
    matrix = profiles.matrix_of(df).toPandas().pivot(index="hotel_name", columns="combo", values="value")
    centres = matrix.groupby(matrix.index.map(clusters)).mean()
    offers = df.select("hotel_name", "checkin_date", "discount_code", "discount_price").toPandas().dropna()
    offers["combo"] = offers.checkin_date.astype(str) + "_" + offers.discount_code.astype(int).astype(str)
    cells = offers[offers.combo.isin(matrix.columns)].groupby(["hotel_name", "combo"]).discount_price.min()
    top = cells[cells.index.get_level_values(0).isin(matrix.index)]
    wide = ((cells - top.min()) / (top.max() - top.min()) * 100).unstack().reindex(columns=matrix.columns).fillna(-1.0)
    assert set(wide.index) == set(got) and len(got) > len(clusters)
    for hotel in wide.index.difference(matrix.index):
        distance = ((centres - wide.loc[hotel]) ** 2).sum(axis=1)
        assert distance[got[hotel]] <= distance.min() + 1e-6
