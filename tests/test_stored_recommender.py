import os

import pytest

from strayline.plans import recommender


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def model(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    recommender.build_recommender(spark, root, folder)
    return folder


@pytest.mark.parametrize("job", [recommender.similar_animal_rows, recommender.cluster_sample,
                                 recommender.survey_recommendations])
def test_a_stored_model_serves_the_same_rows(spark, root, model, job):
    served = job(spark, root, model=model)
    fresh = job(spark, root)
    assert served.schema.simpleString() == fresh.schema.simpleString()
    assert sorted(map(str, served.collect())) == sorted(map(str, fresh.collect())) != []


def test_silhouette_of_a_stored_model(spark, root, model):
    served = {r["desertion_no"]: r for r in recommender.cluster_silhouette(spark, root, model=model).collect()}
    fresh = recommender.cluster_silhouette(spark, root).collect()
    assert len(served) == len(fresh) > 0
    for r in fresh:
        assert served[r["desertion_no"]]["cluster"] == r["cluster"]
        assert served[r["desertion_no"]]["silhouette"] == pytest.approx(r["silhouette"])
