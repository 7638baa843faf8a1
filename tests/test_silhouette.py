import random

import numpy as np
import pandas as pd
import pytest

from strayline.plans.recommender import _silhouette_kernel, silhouette_of


def brute(rows):
    pts = np.array([r[2] for r in rows])
    labels = np.array([r[1] for r in rows])
    out = {}
    for i, (name, c, _) in enumerate(rows):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        same = labels == c
        same[i] = False
        a = d[same].mean() if same.sum() else 0.0
        others = [d[labels == o].mean() for o in set(labels.tolist()) if o != c]
        b = min(others) if others else 0.0
        out[name] = 0.0 if same.sum() == 0 or max(a, b) == 0 else (b - a) / max(a, b)
    return out


@pytest.mark.parametrize("block_rows", [1024, 16, 3])
def test_silhouette_matches_brute_force(spark, block_rows):
    rng = random.Random(2)
    rows = [(f"{i}", i % 3, [i % 3 + rng.random() * 0.5, rng.random() * 0.5]) for i in range(90)]
    rows.append(("copy", 0, rows[0][2]))
    rows.append(("alone", 7, [5.0, 5.0]))
    df = spark.createDataFrame(rows, "desertion_no string, cluster int, vec array<double>")
    got = {r["desertion_no"]: r["silhouette"] for r in silhouette_of(df, block_rows=block_rows).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9, k


def test_two_blocks_give_one_row_a_vector_however_many_clusters_there_are():
    rng = np.random.default_rng(3)
    asked, others, labels, counts = rng.random((70, 4)), rng.random((3000, 4)), rng.integers(0, 50, 3000), rng.integers(1, 4, 3000)
    labels[:1500] = 7  # a cluster that takes several tiles
    got = _silhouette_kernel(pd.DataFrame({"vec": list(asked)}), pd.DataFrame({"cvec": list(others), "ccluster": labels, "cnt": counts}))
    assert len(got) == len(asked)
    apart = np.sqrt(((asked[:, None] - others[None]) ** 2).sum(axis=2)) * counts
    want = np.stack([apart[:, labels == c].sum(axis=1) for c in np.unique(labels)], axis=1)
    assert np.allclose(np.stack(got["dist_sums"]), want, rtol=1e-12)
    assert all(list(o) == np.unique(labels).tolist() for o in got["others"])
