import hashlib
import os

import numpy as np

from strayline.plans import recommender


def test_cluster_laws_and_samples(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labelled = recommender.labelled_vectors(spark, root).collect()
    centres = {}
    for r in labelled:
        centres.setdefault(r["cluster"], r["centroid"])
    ids = sorted(centres)
    coords = np.array([centres[i] for i in ids])
    members = {}
    for r in labelled:
        d = ((coords - np.array(r["vec"])) ** 2).sum(axis=1)
        assert d[ids.index(r["cluster"])] <= d.min() + 1e-9
        members.setdefault(r["cluster"], []).append(r["vec"])
    for c, vecs in members.items():
        assert np.allclose(np.mean(np.array(vecs), axis=0), centres[c], atol=1e-9)

    picks = recommender.cluster_sample(spark, root).collect()
    by_cluster = {}
    for r in picks:
        by_cluster.setdefault(r["cluster"], []).append((r["pick"], r["desertion_no"]))
    for c, rows in by_cluster.items():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        keys = [hashlib.md5(f"1|{c}|{d}".encode()).hexdigest() for _, d in rows]
        assert keys == sorted(keys)


def test_survey_recommendations_share_the_nearest_cluster(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    recs = recommender.survey_recommendations(spark, root).collect()
    per_survey = {}
    for r in recs:
        per_survey.setdefault(r["sv_id"], set()).add(r["cluster"])
    assert per_survey and all(len(v) == 1 for v in per_survey.values())
    surveys = spark.read.parquet(os.path.join(root, "surveys.parquet")).select("sv_id").distinct().count()
    assert len(per_survey) == surveys
