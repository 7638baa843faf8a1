import datetime as dt
import os
import random

from pyspark.sql import functions as F

from strayline.plans.warehouse import BATCH_SCHEMA, batch_rows, daily_changes, newest_rows, nightly_run, notice_refresh_batches, refresh_notices

T = dt.datetime(2022, 1, 1)


def listings(spark, rows):
    # Made-up listings: (fetch_id, minutes after T, pos, desertionNo, processState)
    data = [(f, T + dt.timedelta(minutes=m), p, d, s, "[개] 믹스견", "흰색", "2020(년생)", "4(Kg)")
            for f, m, p, d, s in rows]
    df = spark.createDataFrame(data, "fetch_id long, fetched_at timestamp, pos int, desertionNo string, "
                                     "processState string, kindCd string, colorCd string, age string, weight string")
    for c in ["sexCd", "neuterYn", "happenDt", "happenPlace", "specialMark", "filename", "noticeSdt"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("ord", F.struct("fetched_at", "fetch_id", "pos"))


ROWS = [(1, 0, 0, "a", "보호중"), (2, 10, 0, "a", "종료(입양)"), (3, 20, 0, "a", "보호중"),
        (1, 0, 1, "b", "종료(반환)"), (4, 30, 0, "c", "보호중"), (5, 40, 0, "c", "종료(자연사)"),
        (6, 50, 0, "c", "종료(자연사)")]


def table(df):
    return sorted((r["desertion_no"], r["process_state"], r["first_fetch_id"], r["updated_fetch_id"])
                  for r in df.collect())


def applied(spark, rows, known=None):
    known = known or spark.createDataFrame([], BATCH_SCHEMA)
    return batch_rows(daily_changes(listings(spark, rows)), known)


def test_refresh_rules(spark):
    got = table(newest_rows(applied(spark, ROWS)))
    assert got == [("a", "종료(입양)", 1, 2), ("b", "종료(반환)", 1, None), ("c", "종료(자연사)", 4, 6)]


def test_split_batches_and_reapplying_give_the_same_table(spark):
    # The same listings, with those after the third a day later.
    later = ROWS[:3] + [(f, m + 1440, p, d, s) for f, m, p, d, s in ROWS[3:]]
    whole = table(newest_rows(applied(spark, later)))
    first, second = applied(spark, later[:3]), lambda known: applied(spark, later[3:], known)
    assert table(newest_rows(first.union(second(newest_rows(first))))) == whole
    assert table(second(newest_rows(first))) == table(applied(spark, later).where("batch_day > '2022-01-01'"))


def test_every_batch_equals_applying_listings_one_by_one(spark):
    rng = random.Random(3)
    rows = [(f, f * 200, p, rng.choice("abcdef"), rng.choice(["보호중", "종료(입양)", "종료(반환)", None])) for f in range(60) for p in range(2)]
    held, want = {}, {}
    for fetch, minutes, _, notice, state in rows:
        day = (T + dt.timedelta(minutes=minutes)).date()
        if notice not in held:
            held[notice] = [state, fetch, None]
            want[day, notice] = (True, *held[notice])
        elif state and state.startswith("종료"):
            held[notice][0], held[notice][2] = state, fetch
            want[day, notice] = (want.get((day, notice), (False,))[0], *held[notice])
    got = {(r["batch_day"], r["desertion_no"]): (r["inserted"], r["process_state"], r["first_fetch_id"], r["updated_fetch_id"]) for r in applied(spark, rows).collect()}
    assert got == want


def test_resumable_refresh_matches_one_batch(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    whole = sorted(map(tuple, refresh_notices(spark, root, target=f"{scratch_dir}/a").collect()), key=str)
    monthly = sorted(map(tuple, refresh_notices(spark, root, target=f"{scratch_dir}/b", batch_days=120).collect()), key=str)
    assert monthly == whole
    resumed = sorted(map(tuple, refresh_notices(spark, root, target=f"{scratch_dir}/b", batch_days=120).collect()), key=str)
    assert resumed == whole


def test_fetches_that_arrive_later_join_their_day(spark, data_dir, scratch_dir):
    fetches = spark.read.parquet(os.path.join(data_dir, "sf0.001", "notice_landing.parquet"))
    middle = fetches.selectExpr("percentile(unix_seconds(fetched_at), 0.5)").first()[0]
    fetches.where(F.unix_seconds("fetched_at") < middle).write.parquet(f"{scratch_dir}/half/notice_landing.parquet")
    fetches.write.parquet(f"{scratch_dir}/all/notice_landing.parquet")
    rows = lambda folder, target: sorted(map(tuple, notice_refresh_batches(spark, f"{scratch_dir}/{folder}", f"{scratch_dir}/{target}").collect()), key=str)
    half = rows("half", "table")
    assert 0 < len(half) < len(rows("all", "whole"))
    assert rows("all", "table") == rows("all", "whole")


def test_a_night_run_again_changes_nothing(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    night = lambda: sorted(map(str, nightly_run(spark, root, folder=f"{scratch_dir}/night").collect()))
    warehouse = lambda: sorted(map(str, spark.read.parquet(f"{scratch_dir}/night/warehouse").collect()))
    first, table = night(), warehouse()
    assert night() == first and warehouse() == table
    rows = spark.read.parquet(f"{scratch_dir}/night/notices")
    assert len(first) == rows.count() and len(table) == rows.where("is_new").count()
    assert spark.read.parquet(f"{scratch_dir}/night/neighbours").count() > 0
