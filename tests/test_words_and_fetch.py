from strayline.operators.words import content_words
from strayline.sources.http import fetch_table


def test_content_words(spark):
    # A made-up tag table standing in for a morphological analyser.
    tags = spark.createDataFrame([("얌전", "XR"), ("짖음", "NNG"), ("매우", "MAG"), ("은", "JX")], "morpheme string, tag string")
    texts = spark.createDataFrame([(1, "매우 얌전함, 짖음 짖음"), (2, "   "), (3, "은은"), (4, None)], "k int, t string")
    got = {r["k"]: r["words"] for r in content_words(texts, "k", "t", tags).collect()}
    assert got == {1: "매우 얌전 짖음 짖음", 2: "-", 3: "", 4: "-"}


def test_fetch_table_fails_only_the_bad_row(spark):
    reqs = spark.createDataFrame([(1, "http://a", {"p": "1"}), (2, "http://b", {}), (3, "http://c", None)],
                                 "n int, url string, params map<string,string>")

    def transport(url, params):
        # A made-up transport: one good page, one server error, one broken connection.
        if url == "http://a":
            return 200, "ok " + params["p"]
        if url == "http://b":
            return 500, ""
        raise ConnectionError("refused")

    got = {r["n"]: (r["http_status"], r["body"], r["error"]) for r in fetch_table(reqs, transport, 2).collect()}
    assert got[1] == (200, "ok 1", None)
    assert got[2] == (500, "", "http status 500")
    assert got[3][0] is None and "refused" in got[3][2]
