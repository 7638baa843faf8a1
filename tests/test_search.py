import os

from strayline.plans import notices


def test_facets_are_filters_of_the_full_search(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    everything = notices.search_animals(spark, root).collect()
    some = next(r for r in everything if r["sido_cd"] is not None and r["kind_nm"] is not None)
    got = notices.search_animals(spark, root, sido_cd=some["sido_cd"], kind_nm=some["kind_nm"]).collect()
    want = [r for r in everything if r["sido_cd"] == some["sido_cd"] and r["kind_nm"] == some["kind_nm"]]
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    district = notices.search_animals(spark, root, sigungu_cd=some["sigungu_cd"]).collect()
    assert all(r["sigungu_cd"] == some["sigungu_cd"] for r in district) and district


def test_page_past_the_end_is_empty(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    assert notices.search_page(spark, root, page=10_000, size=20).count() == 0
    first = notices.search_page(spark, root, page=1, size=5).collect()
    assert [r["row_no"] for r in first] == [1, 2, 3, 4, 5]
