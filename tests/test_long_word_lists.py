import random

import pytest

from strayline.operators.words import listed_terms
from strayline.plans import features


def test_found_terms_equal_a_plain_search(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("가나다 a𝄞\n") for _ in range(n))
    texts = [word(rng.randint(0, 40)) for _ in range(60)]
    texts += [texts[0]] * 20 + [None, "", "가" * 3000]
    entries = [(rng.choice("xy"), rng.randrange(200), word(rng.randint(1, 5))) for _ in range(300)]
    entries += entries[:5] + [("x", 7, ""), ("y", 8, None), ("other", 9, "가")]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    lexicon = spark.createDataFrame(entries, "list_nm string, term_id int, term string")
    got = {r["i"]: r["found_terms"] for r in listed_terms(df, "t", lexicon, ("x", "y", "none")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        for name in ("x", "y", "none"):
            want = sorted((k, t) for n, k, t in entries if n == name and None not in (t, text) and t in text)
            assert [tuple(e) for e in got[i][name]] == want
    nothing = listed_terms(df, "t", lexicon.limit(0), ("x",)).collect()
    assert len(nothing) == len(texts) and not any(r["found_terms"]["x"] for r in nothing)


@pytest.mark.parametrize("job", [features.remark_hits, features.intensified_pairs, features.symptom_categories, features.build_features])
def test_long_lists_give_the_same_rows(spark, sf001, monkeypatch, job):
    inlined = job(spark, sf001)
    monkeypatch.setattr(features, "INLINE_TERMS", 0)
    joined = job(spark, sf001)
    assert joined.columns == inlined.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, inlined.collect()))
