import datetime as dt

from strayline.plans.movies import dedup_box_office, opening_rank_flags

D0 = dt.date(2022, 12, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def test_rank_mart_examples(spark):
    movies = spark.createDataFrame([
        ("a", "A", D0, "12"), ("b", "B", D0, "12"), ("c", "C", D0, "15"), ("d", "D", D0, "all"),
        ("e", "E", D0, "12"), ("f", "F", D0, None), ("g", "G", D0, "12"),
    ], "movie_code string, movie_name string, open_date date, hit_grade string")
    daily = spark.createDataFrame([
        ("a", 1, day(0)), ("a", 3, day(7)),
        ("b", 1, day(0)), ("b", 1, day(7)),
        ("c", 4, day(0)), ("c", 2, day(7)),
        ("d", 2, day(0)), ("d", 10, day(7)),
        ("e", 1, day(0)), ("e", 2, day(6)), ("e", 3, day(8)),
        ("f", 1, day(0)), ("f", 2, day(7)),
        ("g", 2, day(0)), ("g", 1, day(7)), ("g", 5, day(7)),
    ], "movie_code string, rank int, std_date date")
    got = sorted(tuple(r) for r in opening_rank_flags(daily, movies).collect())
    assert got == [("a", "A", "12", "Y", "Y"), ("b", "B", "12", "Y", "N"), ("c", "C", "15", "N", "N"),
                   ("d", "D", "all", "N", "Y"), ("g", "G", "12", "N", "N"), ("g", "G", "12", "N", "Y")]


def test_box_office_dedup_keeps_latest_load(spark):
    t1, t2 = dt.datetime(2022, 12, 2, 1), dt.datetime(2022, 12, 3, 1)
    daily = spark.createDataFrame([
        ("a", 2, D0, 10, 100, "0", t1), ("a", 1, D0, 12, 120, "0", t2), ("a", None, D0, 12, 120, "0", t2),
        ("a", 5, D0, 3, 30, "1", t1),
    ], "movie_code string, rank int, std_date date, audi_cnt long, sales_amt long, area_cd string, loaded_at timestamp")
    got = sorted(tuple(r) for r in dedup_box_office(daily).collect())
    assert got == [("a", D0, "0", 1, 12, 120, t2), ("a", D0, "1", 5, 3, 30, t1)]
