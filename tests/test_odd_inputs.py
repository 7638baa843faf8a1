"""Inputs that are almost right: payloads, notice bodies, hand-off files, links and pages."""

import datetime as dt
import json

from strayline.functions.html import block_links
from strayline.plans import notices
from strayline.sources import files
from strayline.sources.http import fetch_table
from strayline.sources.notices import with_parsed_body


def test_notice_body_followed_by_text_is_not_readable(spark):
    body = json.dumps({"response": {"body": {"items": {"item": [{"desertionNo": "1"}]}, "numOfRows": 10}}})
    rows = spark.createDataFrame([(0, body), (1, body + " x"), (2, body + body), (3, None)], "id int, body string")
    assert {r["id"]: r["readable"] for r in with_parsed_body(rows).collect()} == {0: True, 1: False, 2: False, 3: False}


def test_csv_keeps_null_empty_and_backslash_n_apart(spark, scratch_dir):
    values = [None, "", "\\N", " a,\"b\"\nc ", "null"]
    rows = spark.createDataFrame([(i, v, "z") for i, v in enumerate(values)], "i string, v string, z string")
    files.write_csv(rows, f"{scratch_dir}/csv")
    got = files.read_csv(spark, f"{scratch_dir}/csv", rows.schema).collect()
    assert {int(r["i"]): r["v"] for r in got} == dict(enumerate(values))


def test_nested_blocks_have_links_of_their_own():
    html = '<div class="b"><a>none</a><div class="b"><a href="/2">x</a></div></div><div class="b">text</div>'
    assert block_links(html, "div.b", 15) == [(True, None), (True, "/2"), (False, None)]


def test_a_day_with_two_pages_is_fetched_whole(spark):
    def transport(url, params):
        return 200, json.dumps({"response": {"body": {"numOfRows": 10, "totalCount": 15, "pageNo": params["pageNo"]}}})

    from strayline.sources.http import daily_request_plan
    plan = daily_request_plan(spark, "http://notices.example", dt.date(2023, 1, 1), 1, {"numOfRows": 10})
    got = fetch_table(plan, transport, more=notices.more_notices).collect()
    assert sorted((r["req_day"], r["page_no"], r["params"]["pageNo"]) for r in got) == [
        (day, page, str(page)) for day in ("20221231", "20230101") for page in (1, 2)]
    assert not notices.more_notices("<html>", 1)
