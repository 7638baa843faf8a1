import random

import numpy as np

from strayline.operators import kmeans


def points_frame(spark, rows, partitions):
    return spark.createDataFrame(rows, "id string, vec array<double>").repartition(partitions)


def make_rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for c, centre in enumerate([(0.1, 0.1), (0.9, 0.1), (0.5, 0.9)]):
        for i in range(40):
            rows.append((f"{c}-{i}", [centre[0] + rng.uniform(-0.05, 0.05), centre[1] + rng.uniform(-0.05, 0.05)]))
    return rows


def test_fixed_point_law(spark):
    rows = make_rows()
    pts = points_frame(spark, rows, 3)
    centres, _ = kmeans.fit_kmeans(pts, k=5, max_iter=100, seed="1", dim=2)
    labelled = kmeans.assign(pts, centres).collect()
    by_cluster = {}
    for r in labelled:
        by_cluster.setdefault(r["cluster"], []).append(r["vec"])
    for cl, vecs in by_cluster.items():
        mean = np.mean(np.array(vecs), axis=0)
        assert np.allclose(mean, centres[cl], atol=1e-9)
    ids = sorted(centres)
    coords = np.array([centres[i] for i in ids])
    for r in labelled:
        d = ((coords - np.array(r["vec"])) ** 2).sum(axis=1)
        assert d[ids.index(r["cluster"])] <= d.min() + 1e-9


def test_separated_groups_are_recovered(spark):
    rows = make_rows()
    pts = points_frame(spark, rows, 2)
    centres, _ = kmeans.fit_kmeans(pts, k=3, max_iter=100, seed="1", dim=2)
    labelled = kmeans.assign(pts, centres).collect()
    groups = {}
    for r in labelled:
        groups.setdefault(r["id"].split("-")[0], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3


def test_independent_of_partitioning(spark):
    rows = make_rows(5)
    a, _ = kmeans.fit_kmeans(points_frame(spark, rows, 1), k=6, max_iter=100, seed="1", dim=2)
    b, _ = kmeans.fit_kmeans(points_frame(spark, list(reversed(rows)), 5), k=6, max_iter=100, seed="1", dim=2)
    assert a == b


def test_weights_stand_for_repeated_points(spark):
    rows = [(f"{i}-{k}", vec) for k, (i, vec) in enumerate(make_rows(7)) for _ in range(1 + k % 9 * (k % 3 == 0))]
    points = kmeans.weighted_points(points_frame(spark, rows, 3))
    assert points.count() == 120 and sum(r["weight"] for r in points.collect()) == len(rows)
    centres = {0: [0.2, 0.2], 1: [0.8, 0.5]}
    moved = kmeans.lloyd_step(points, centres, 2)
    vectors = np.array([v for _, v in rows])
    nearest = ((vectors[:, None] - np.array([centres[0], centres[1]])) ** 2).sum(axis=2).argmin(axis=1)
    assert all(np.allclose(moved[c], vectors[nearest == c].mean(axis=0), atol=1e-12) for c in (0, 1))


def test_a_pass_has_no_more_tasks_than_its_points_need(spark, monkeypatch):
    tasks, step = [], kmeans.lloyd_step

    def counted(points, centres, dim):
        tasks.append(points.rdd.getNumPartitions())
        return step(points, centres, dim)

    monkeypatch.setattr(kmeans, "lloyd_step", counted)
    monkeypatch.setattr(kmeans, "TASK_POINTS", 60)
    kmeans.fit_kmeans(points_frame(spark, make_rows(), 3), k=3, max_iter=2, seed="1", dim=2)
    assert set(tasks) == {2}
