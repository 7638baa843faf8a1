import datetime as dt
import os

from strayline.plans import movies, notices


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_notice_ingest_relanding_keeps_one_row_per_day_and_page(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    store, fails = f"{scratch_dir}/store", f"{scratch_dir}/fails"
    first = rows(notices.notice_ingest(spark, root, target=store, failures=fails))
    again = rows(notices.notice_ingest(spark, root, target=store, failures=fails))
    assert first == again
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))
    later = notices.notice_ingest(spark, root, as_of=dt.date(2023, 1, 11), target=store, failures=fails)
    everything = notices.read_landed(spark, store).collect()
    assert len({(r["req_day"], r["page_no"]) for r in everything}) == len(everything)
    assert later.count() > 0
    written = spark.read.json(fails).collect()
    assert all("serviceKey" not in (r["params"].asDict() if r["params"] else {}) for r in written)


def test_mart_overwrite_twice_leaves_one_copy(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    target = f"{scratch_dir}/mart"
    movies.mart_overwrite(spark, root, target=target)
    again = rows(movies.mart_overwrite(spark, root, target=target))
    assert again == rows(movies.opening_rank_mart(spark, root))


def test_rating_documents_read_back(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    target = f"{scratch_dir}/ratings"
    harvested = rows(movies.rating_harvest(spark, root, target=target))
    back = rows(movies.rating_snapshot_read(spark, root, source=target))
    assert back == harvested
    doc = spark.read.json(target).first()
    assert set(doc["meta"]["cols"].asDict()) == {"movie_code", "std_date", "title", "audi_sc", "expe_sc", "neti_sc"}


def test_export_reports_skipped_days(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    notices.history_export(spark, root, target=f"{scratch_dir}/h", report=f"{scratch_dir}/r")
    report = spark.read.json(f"{scratch_dir}/r").collect()
    assert all(r["reason"] in ("missing", "unreadable") for r in report)


def test_backfill_appends_again_on_rerun(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    export, table = f"{scratch_dir}/export", f"{scratch_dir}/warehouse"
    notices.history_export(spark, root, target=export)
    once = notices.warehouse_backfill(spark, root, source=export, target=table).count()
    notices.warehouse_backfill(spark, root, source=export, target=table)
    assert spark.read.parquet(table).count() == 2 * once
