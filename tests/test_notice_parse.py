import json

from pyspark.sql import functions as F

from strayline.sources.notices import explode_items, with_parsed_body


def body(items):
    return json.dumps({"response": {"header": {"resultCode": "00"},
                                    "body": {"items": items, "numOfRows": 2, "pageNo": 1, "totalCount": 1}}},
                      ensure_ascii=False)


ITEM = {"desertionNo": "1", "kindCd": "[개] 믹스견", "age": "2020(년생)", "weight": 4.5, "specialMark": None}

# Response bodies made up for the test, one per kind of delivery the service produces.
BODIES = [
    (1, body({"item": [ITEM, dict(ITEM, desertionNo="2")]}), True, 2),
    (2, body({"item": ITEM}), True, 1),
    (3, body(""), True, 0),
    (4, "<html><body><h1>503 Service Unavailable</h1></body></html>", False, 0),
    (5, body({"item": [ITEM]})[:60], False, 0),
    (6, "", False, 0),
    (7, body({"item": [1, ITEM]}), False, 0),
    (8, body({"other": []}), False, 0),
    (9, body(None), False, 0),
    (10, "<OpenAPI_ServiceResponse><cmmMsgHeader><errMsg>SERVICE ERROR</errMsg></cmmMsgHeader></OpenAPI_ServiceResponse>",
     False, 0),
]


def test_readable_and_items(spark):
    df = spark.createDataFrame([(i, b) for i, b, _, _ in BODIES], "fetch_id long, body string")
    parsed = with_parsed_body(df)
    got = {r["fetch_id"]: (r["readable"], r["n"]) for r in
           parsed.select("fetch_id", "readable", F.size("items").alias("n")).collect()}
    for fid, _, readable, n in BODIES:
        assert got[fid][0] is readable, fid
        if readable:
            assert got[fid][1] == n, fid


def test_item_fields_are_raw_text(spark):
    df = spark.createDataFrame([(1, BODIES[0][1])], "fetch_id long, body string")
    items = explode_items(with_parsed_body(df), ["fetch_id"]).orderBy("pos").collect()
    assert [r["pos"] for r in items] == [0, 1]
    assert items[0]["weight"] == "4.5"
    assert items[0]["specialMark"] is None
    assert items[0]["noticeNo"] is None
    assert items[1]["desertionNo"] == "2"
