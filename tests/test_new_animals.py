import os

import numpy as np
from strayline.plans import recommender
from strayline.plans.notices import current_notices


def test_newcomers_are_answered_from_the_stored_model(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = recommender.new_animal_matches(spark, root, folder=scratch_dir).collect()
    dates = {r["desertion_no"]: r["notice_dt"] for r in current_notices(spark, root).collect()}
    animals = {r["desertion_no"]: [float(r[f]) for f in recommender.FEATURES]
               for r in spark.read.parquet(f"{scratch_dir}/animals").collect()}
    late = {n for n in animals if str(dates[n] or "") > "20220930"}
    assert late and {r["desertion_no"] for r in rows} == late and len(rows) == len(late)
    trained = np.array([v for n, v in animals.items() if n not in late])
    low, width = trained.min(axis=0), np.ptp(trained, axis=0)
    centres = {r["cluster"]: r["centroid"] for r in spark.read.parquet(f"{scratch_dir}/centres").collect()}
    for r in rows:
        expected = np.where(width > 0, (np.array(animals[r["desertion_no"]]) - low) / np.where(width > 0, width, 1), 0)
        assert np.allclose(r["vec"], expected)
        away = {c: np.linalg.norm(np.subtract(r["vec"], x)) for c, x in centres.items()}
        assert away[r["cluster"]] <= min(away.values()) + 1e-12 and r["centroid"] == centres[r["cluster"]]
        assert len(r["neighbors"]) == min(10, len(trained)) and not late & set(r["neighbors"])
