"""The warehouse notice table, merged batch by batch, and the nightly run that keeps it current.

The table is kept as what every batch did: one partition for each day of fetches, holding the
notices that the day inserted or closed as they were right after it.  A batch writes its own
partition and no other, and a notice's newest row is its current state.  Work and writes
follow the size of a batch, and a batch that is applied again replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strayline.functions.cleaning import CLOSED_PREFIX, compact_date
from strayline.operators.similarity import cosine_top_k
from strayline.plans.features import eligible, feature_columns, with_lexicon
from strayline.plans.notices import (DEFAULT_AS_OF, cleaned_columns, landing, notice_ingest, ordered_listings, read_landed,
                                     shelters_by_phone)
from strayline.plans.recommender import bounds_of, collect_bounds, neighbor_lists_of, scaled_vector, training_rows
from strayline.session import work_path
from strayline.sources import notices as src
from strayline.sources.tables import read_table

NOTICE_COLUMNS = ["color", "sex", "kind_nm", "age", "weight", "neuter_yn", "process_state", "happen_dt", "happen_place",
                  "special_mark", "profile", "notice_dt"]
BATCH_SCHEMA = ("desertion_no string, inserted boolean, " + ", ".join(f"{c} string" for c in NOTICE_COLUMNS)
                + ", first_fetch_id bigint, updated_fetch_id bigint, batch_day date")
BATCH_COLUMNS = ["batch_day", "desertion_no", "inserted", *NOTICE_COLUMNS, "first_fetch_id", "updated_fetch_id"]


def utc_day(moment: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def is_closed(state: Column) -> Column:
    return F.coalesce(F.startswith(state, F.lit(CLOSED_PREFIX)), F.lit(False))


def daily_changes(listings: DataFrame) -> DataFrame:
    """Each notice's first listing (``ins``) and last closing listing (``upd``) of every day of fetches."""
    cols = cleaned_columns(listings)
    first = F.struct(*[cols[c].alias(c) for c in NOTICE_COLUMNS], F.col("fetch_id").alias("first_fetch_id"), "ord")
    closing = is_closed(F.col("processState"))
    update = F.struct("ord", F.col("processState").alias("state"), "fetch_id")
    return listings.groupBy(F.col("desertionNo").alias("desertion_no"), utc_day(F.col("fetched_at")).alias("batch_day")).agg(
        F.min_by(first, "ord").alias("ins"), F.max_by(F.when(closing, update), F.when(closing, F.col("ord"))).alias("upd"))


def batch_rows(changes: DataFrame, known: DataFrame) -> DataFrame:
    """What every day of ``changes`` did to the table that held ``known`` before the first of them.

    A notice's first listing inserts it.  Later ones change its status only, and only to a
    closing one.  Returns the rows of the notices that a day inserted or closed, as they were after it.
    """
    kinds = dict(changes.dtypes)
    before = known.select("desertion_no", F.lit(None).cast("date").alias("batch_day"),
                          F.struct(*NOTICE_COLUMNS, "first_fetch_id", F.lit(None).cast("struct<fetched_at:timestamp,fetch_id:bigint,pos:int>").alias("ord")).cast(kinds["ins"]).alias("ins"),
                          F.lit(None).cast(kinds["upd"]).alias("upd"), "updated_fetch_id")
    days = Window.partitionBy("desertion_no").orderBy(F.col("batch_day").asc_nulls_first())
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = changes.withColumn("updated_fetch_id", F.lit(None).cast("bigint")).unionByName(before)
    rows = rows.withColumn("inserted", (F.row_number().over(days) == 1) & F.col("batch_day").isNotNull())
    closed = F.col("upd").isNotNull() & (~F.col("inserted") | (F.col("upd.ord") > F.col("ins.ord")))
    rows = rows.withColumn("closed", closed).select(
        "batch_day", "desertion_no", "inserted", "closed", F.first("ins").over(so_far).alias("ins"),
        F.first("updated_fetch_id").over(so_far).alias("earlier"), F.last(F.when(F.col("closed"), F.col("upd")), ignorenulls=True).over(so_far).alias("upd"))
    state = F.coalesce("upd.state", "ins.process_state").alias("process_state")
    return rows.where(F.col("batch_day").isNotNull() & (F.col("inserted") | F.col("closed"))).select(
        "batch_day", "desertion_no", "inserted", *[state if c == "process_state" else F.col(f"ins.{c}") for c in NOTICE_COLUMNS],
        "ins.first_fetch_id", F.coalesce("upd.fetch_id", "earlier").alias("updated_fetch_id"))


def newest_rows(batches: DataFrame, day: str = "batch_day") -> DataFrame:
    """Every notice's row of the last batch that touched it."""
    columns = [c for c in batches.columns if c not in ("desertion_no", "inserted", day)]
    return batches.groupBy("desertion_no").agg(F.max_by(F.struct(*columns), day).alias("row")).select("desertion_no", "row.*")


def batch_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(BATCH_SCHEMA).parquet(f"{target}/batches").select(*BATCH_COLUMNS)


def notice_refresh_batches(spark: SparkSession, root: str, target: str | None = None, batch_days: int | None = None) -> DataFrame:
    """Apply all fetches that the warehouse table under ``target`` has not seen, and return what every batch did.

    A batch is a UTC day of fetches.  All waiting days are merged in one job, or ``batch_days`` of them
    at a time.  After each job a mark tells the last fetch applied.  A stop before the mark leaves partitions
    that the next run replaces; a run without new fetches changes nothing.
    """
    target = target or work_path(spark, "notice_refresh")
    marks = "upto_time timestamp, upto_fetch bigint"
    spark.createDataFrame([], BATCH_SCHEMA).write.mode("ignore").partitionBy("batch_day").parquet(f"{target}/batches")
    spark.createDataFrame([], marks).write.mode("ignore").parquet(f"{target}/applied")
    last = spark.read.schema(marks).parquet(f"{target}/applied").agg(F.max(F.struct("upto_time", "upto_fetch")).alias("last")).first()["last"]
    fetches = read_table(spark, root, "notice_landing", ["fetch_id", "fetched_at", "http_status"]).where("http_status = 200")
    if last:
        at, upto = F.col("fetched_at"), F.lit(last["upto_time"])
        fetches = fetches.where((at > upto) | ((at == upto) & (F.col("fetch_id") > last["upto_fetch"])))
    # One row a day: the days to apply, each with its last fetch.
    days = fetches.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last")).orderBy("day").collect()
    for start in range(0, len(days), batch_days or len(days) or 1):
        chunk = days[start:start + (batch_days or len(days))]
        begin, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (chunk[0]["day"], chunk[-1]["day"] + dt.timedelta(days=1)))
        listings = ordered_listings(landing(spark, root).where((F.col("fetched_at") >= F.lit(begin)) & (F.col("fetched_at") < F.lit(end))))
        work = work_path(spark, "changes")
        daily_changes(listings).write.parquet(work)
        changes = spark.read.parquet(work)
        earlier = batch_table(spark, target).where(F.col("batch_day") < F.lit(chunk[0]["day"])).join(changes.select("desertion_no").distinct(), "desertion_no", "left_semi")
        (batch_rows(changes, newest_rows(earlier)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_day").parquet(f"{target}/batches"))
        done = chunk[-1]["last"]
        spark.createDataFrame([(done["fetched_at"], done["fetch_id"])], marks).coalesce(1).write.mode("append").parquet(f"{target}/applied")
    return batch_table(spark, target)


def refresh_notices(spark: SparkSession, root: str, target: str | None = None, batch_days: int | None = None) -> DataFrame:
    """The warehouse notice table after all readable fetches: every notice as its last batch left it."""
    return newest_rows(notice_refresh_batches(spark, root, target, batch_days))


# --------------------------------------------------------------------------- the nightly run

NIGHT_COLUMNS = ["kind_nm", "color", "age_text", "weight_text", "sex", "neuter_yn", "process_state", "happen_dt", "notice_dt", "special_mark"]


def load_night(spark: SparkSession, notices: DataFrame, as_of: dt.date, target: str) -> None:
    """Insert the night's new notices into the table under ``target`` and close those that it holds.

    The rows go to the night's own partition; running a night again replaces them.
    """
    schema = "desertion_no string, " + ", ".join(f"{c} string" for c in NIGHT_COLUMNS) + ", night date"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("night").parquet(target)
    held = newest_rows(spark.read.schema(schema).parquet(target).where(F.col("night") < F.lit(as_of)), "night")
    closed = notices.where("is_closed").select("desertion_no", F.col("process_state").alias("closed_state"))
    updates = held.join(closed, "desertion_no").where(~F.col("process_state").eqNullSafe(F.col("closed_state"))) \
        .withColumn("process_state", F.col("closed_state")).drop("closed_state")
    inserts = notices.where("is_new").select("desertion_no", *NIGHT_COLUMNS).join(held, "desertion_no", "left_anti")
    (inserts.unionByName(updates).withColumn("night", F.lit(as_of)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("night").parquet(target))


def nightly_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Land the fetched days, then clean, load and model the notices from the landed store alone.

    ``folder`` keeps the landed bodies (``landed``), failed fetches (``failures``), unreadable bodies
    (``unreadable``), the notices, the warehouse table, the features and the neighbour index.  Returns every
    landed notice in its latest state with its shelters' codes, whether it is new or closed, and its ten most
    similar animals.  Running a night again gives the same rows and the same tables.
    """
    folder = folder or work_path(spark, "nightly_run")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    notice_ingest(spark, root, as_of, target=f"{folder}/landed", failures=f"{folder}/failures/night={as_of}/{work_path(spark).rsplit('/', 1)[-1]}")
    landed = read_landed(spark, f"{folder}/landed").withColumn("http_status", F.lit(200))
    stored(src.with_parsed_body(landed).where(~F.col("readable")).select("req_day", "page_no", "fetch_id"), "unreadable")
    new = F.coalesce(F.col("notice_dt") == F.lit(compact_date(as_of)), F.lit(False))
    notices = stored(src.current_notices_of(landed).select("*", new.alias("is_new"), is_closed(F.col("process_state")).alias("is_closed")), "notices")
    load_night(spark, notices, as_of, f"{folder}/warehouse")
    animals, words = with_lexicon(spark, root, eligible(notices))
    training = training_rows(stored(animals.select(*feature_columns(words)), "features"))
    vectors = training.select("desertion_no", scaled_vector(collect_bounds(bounds_of(training))).alias("vec"))
    edges = cosine_top_k(vectors, "desertion_no", "vec", folder=work_path(spark, "search")).withColumnRenamed("neighbor_id", "neighbor_no")
    lists = stored(neighbor_lists_of(edges), "neighbours")
    return (notices.join(shelters_by_phone(spark, root).select("care_tel", "st_cds"), "care_tel", "left").join(lists, "desertion_no", "left")
            .select("desertion_no", "process_state", "notice_dt", F.coalesce("st_cds", F.array().cast("array<bigint>")).alias("st_cds"),
                    "is_new", "is_closed", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors")))
