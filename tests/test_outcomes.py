import datetime as dt
import os
import statistics
from collections import Counter, defaultdict

from strayline.plans import access, features, movies, notices, outcomes
from strayline.sources.notices import readable_fetch_items


def test_care_outcomes_match_a_plain_count(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    closed = {}
    for r in readable_fetch_items(notices.landing(spark, folder)).selectExpr(
            "desertionNo", "processState", "to_date(to_utc_timestamp(fetched_at, current_timezone())) day").collect():
        if (r["processState"] or "").startswith("종료"):
            closed[r["desertionNo"]] = min(closed.get(r["desertionNo"], dt.date.max), r["day"])
    count, days = Counter(), defaultdict(list)
    for r in notices.current_notices(spark, folder).collect():
        key = (r["kind_nm"], r["process_state"])
        count[key] += 1
        try:
            if (r["process_state"] or "").startswith("종료"):
                days[key].append((closed[r["desertion_no"]] - dt.datetime.strptime(r["notice_dt"] or "", "%Y%m%d").date()).days)
        except ValueError:
            pass
    got = {(r["kind_nm"], r["process_state"]): (r["notices"], r["timed"], r["median_days"])
           for r in outcomes.care_outcomes(spark, folder).collect()}
    assert got == {k: (n, len(days[k]), statistics.median(days[k]) if days[k] else None) for k, n in count.items()}


def test_detail_views_take_only_whole_detail_paths(spark):
    # Made-up requests.
    urls = ["/animals/detail/1/", "/animals/detail/1/?a=/x/", "/animals/detail/1", "/animals/detail/", "/Animals/detail/1/",
            "/animals/detail/1/edit/", None, "?/animals/detail/1/"]
    log = spark.createDataFrame([(f"ip{n % 2}" if n else None, u) for n, u in enumerate(urls)], "ip string, url string")
    got = {r["desertion_no"]: (r["views"], r["visitors"]) for r in outcomes.detail_views(log).collect()}
    assert got == {"1": (2, 1), "1/edit": (1, 1)}


def test_animal_interest_matches_a_plain_count(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    views, likers = Counter(), defaultdict(set)
    for r in access.access_log_decode(spark, folder).collect():
        views[(r["url"] or "").split("?")[0]] += 1
    for r in spark.read.parquet(f"{folder}/pet_likes.parquet").collect():
        likers[str(r["desertion_no"])].add(r["user_id"])
    rows = outcomes.animal_interest(spark, folder).collect()
    assert len(rows) == notices.current_notices(spark, folder).count()
    for r in rows:
        assert r["views"] == views[f"/animals/detail/{r['desertion_no']}/"] and r["visitors"] <= r["views"]
        assert r["likers"] == len(likers[r["desertion_no"]])


def test_rating_mart_keeps_every_movie(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    texts = {r["movie_code"]: r for r in movies.rating_snapshot_read(spark, folder).collect()}
    rows = movies.movie_rating_mart(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/movies.parquet").count()
    for r in rows:
        text = texts[r["movie_code"]]["audi_sc"].strip() if r["movie_code"] in texts else ""
        assert r["audience_rating"] == (float(text) if text.replace(".", "", 1).isdigit() and text[0] != "." != text[-1] else None)


def test_temperament_moves_affinity(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = features.affinity_adjusted(spark, folder).collect()
    assert {r["label"] for r in rows} == {"high", "low", None}
    assert all(r["adjusted_affinity"] == r["affinity"] + {"high": 2, "low": -2}.get(r["label"], 0) for r in rows)
