from strayline.sources.files import read_csv, string_schema, write_csv


def test_csv_round_trip_keeps_null_and_empty_distinct(spark, scratch_dir):
    rows = [("1", ""), ("2", None), ("3", ' 따옴표 "q", 쉼표\n줄바꿈 '), ("4", "  ")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = f"{scratch_dir}/out"
    write_csv(df, path)
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, string_schema(["k", "v"])).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_json_documents_with_a_broken_file(spark, scratch_dir):
    from pyspark.sql import types as T

    from strayline.sources.files import json_document_scan
    # Two made-up day files, one cut off.
    with open(f"{scratch_dir}/day1.json", "w", encoding="utf-8") as f:
        f.write('{\n "response": {"body": {"numOfRows": "3"}}\n}\n')
    with open(f"{scratch_dir}/day2.json", "w", encoding="utf-8") as f:
        f.write('{\n "response": {"body": {"numOf')
    schema = T.StructType([T.StructField("response", T.StructType([
        T.StructField("body", T.StructType([T.StructField("numOfRows", T.StringType())]))]))])
    rows = json_document_scan(spark, f"{scratch_dir}/*.json", schema).collect()
    good = [r for r in rows if r["_corrupt_record"] is None]
    bad = [r for r in rows if r["_corrupt_record"] is not None]
    assert [r["response"]["body"]["numOfRows"] for r in good] == ["3"]
    assert len(bad) == 1 and bad[0]["source_file"].endswith("day2.json")
