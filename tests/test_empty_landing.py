"""Recommender jobs over a folder whose notice table has no rows."""

import os

import pytest

from strayline.plans import recommender


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    source = os.path.join(data_dir, "sf0.001")
    for name in ("notice_landing", "lexicon", "surveys", "shelters"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.limit(0) if name == "notice_landing" else table).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", ["survey_recommendations", "similar_animals_approx", "animal_clusters", "cluster_silhouette",
                                 "build_recommender", "new_animal_matches", "similar_animals_by_cluster"])
def test_no_notices_give_no_rows(spark, folder, job):
    assert getattr(recommender, job)(spark, folder).collect() == []


def test_surveys_without_animals_have_no_profile(spark, folder):
    rows = recommender.survey_profiles(spark, folder).collect()
    assert rows and all(r[f] is None for r in rows for f in recommender.FEATURES)
