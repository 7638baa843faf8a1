"""Request plans and HTTP fetch steps.

``fetch_table`` sends one request per row through a caller-supplied transport
inside ``mapInPandas`` tasks; a failing request yields a row with its status
and error instead of failing the job.  ``replay_fetch`` answers a plan from a
table of recorded responses (a landing table or a page archive) with a join,
which is how a backfill re-runs a fetch without touching the service.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Transport = Callable[[str, dict], tuple]


def daily_request_plan(spark: SparkSession, url: str, as_of: dt.date, days_back: int = 40,
                       params: dict | None = None, pages: int = 1) -> DataFrame:
    """One request per day (``as_of`` minus 0..``days_back``) and page; begin and end day are equal."""
    base = dict(params or {})
    day = F.date_format(F.date_sub(F.lit(as_of.isoformat()).cast("date"), F.col("offset").cast("int")), "yyyyMMdd")
    plan = spark.range(0, days_back + 1).withColumnRenamed("id", "offset") \
        .withColumn("page_no", F.explode(F.sequence(F.lit(1), F.lit(pages)))) \
        .withColumn("req_day", day)
    entries = [x for k, v in base.items() for x in (F.lit(k), F.lit(str(v)))]
    entries += [F.lit("bgnde"), F.col("req_day"), F.lit("endde"), F.col("req_day"),
                F.lit("pageNo"), F.col("page_no").cast("string")]
    return plan.select("req_day", F.col("page_no").cast("int").alias("page_no"), F.lit(url).alias("url"),
                       F.create_map(*entries).alias("params"))


def fetch_table(requests: DataFrame, transport: Transport, partitions: int | None = None,
                more: Callable[[str, int], bool] | None = None) -> DataFrame:
    """Add ``http_status``, ``body`` and ``error`` to each request row (columns ``url``, ``params``).

    ``transport(url, params)`` returns ``(status, body)``; anything it raises is
    caught and recorded for that row only.  Requests are spread over
    ``partitions`` tasks.  With ``more(body, page_no)``, a request goes on to its next
    pages (column ``page_no``, parameter ``pageNo``) for as long as that is true.
    """
    schema = requests.schema.simpleString()[len("struct<"):-1] + ", http_status int, body string, error string"

    def answer(url: str, params: dict) -> tuple:
        try:
            code, text = transport(url, params)
            return code, text, None if code == 200 else f"http status {code}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                while True:
                    params = dict(row["params"]) if row["params"] is not None else {}
                    code, text, error = answer(row["url"], params)
                    out = pd.DataFrame([row | {"body": text, "error": error}])
                    yield out.assign(http_status=pd.array([code], dtype="Int32"))
                    if more is None or code != 200 or not more(text, row["page_no"]):
                        break
                    page_no = row["page_no"] + 1
                    row = row | {"page_no": page_no, "params": params | {"pageNo": str(page_no)}}

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, schema)


def replay_fetch(requests: DataFrame, recorded: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Answer each request with the newest recorded response for its keys (404 when none)."""
    latest = recorded.groupBy(*keys).agg(
        F.max_by(F.struct("http_status", "body"), F.struct(*order)).alias("r"))
    joined = requests.join(latest, keys, "left")
    status = F.coalesce(F.col("r.http_status"), F.lit(404))
    return joined.select(*requests.columns, status.alias("http_status"), F.col("r.body").alias("body"),
                         F.when(status != 200, F.concat(F.lit("http status "), status.cast("string"))).alias("error"))
