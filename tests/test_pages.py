import html
import os
import re

import duckdb

from strayline.plans import movies

MISSING = "없음"


def strip_tags(fragment):
    fragment = re.sub(r"<script.*?</script>", "", fragment, flags=re.S)
    return html.unescape(re.sub(r"<[^>]+>", "", fragment))


def field(page, pattern, sep, index):
    m = re.search(pattern, page, flags=re.S)
    if not m:
        return MISSING
    parts = strip_tags(m.group(1)).split(sep) if sep else [strip_tags(m.group(1))]
    return parts[index] if index < len(parts) else MISSING


def expected_fields(page):
    if not page:
        return (MISSING,) * 4
    title = field(page, r'<h3 class="h_movie">(.*?)</h3>', "\n", 1)
    audi = field(page, r'<span class="st_on">(.*?)</span>', " ", 2)
    audi = audi.replace("점", "") if audi != MISSING else audi
    expe = field(page, r'<div class="spc_score_area">(.*?)</div>', "\n\n", 2)
    neti = field(page, r'<a id="pointNetizenPersentBasic"[^>]*>(.*?)</a>', None, 0)
    return title, audi, expe, neti


def test_page_fields_match_a_regex_reading(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    pages = con.execute(f"""
        SELECT movie_code, html FROM (
            SELECT *, row_number() OVER (PARTITION BY movie_code ORDER BY fetched_at DESC, page_id DESC) AS n
            FROM read_parquet('{root}/web_pages.parquet') WHERE movie_code IS NOT NULL AND http_status = 200)
        WHERE n = 1""").fetchall()
    want = {code: expected_fields(page) for code, page in pages}
    got = {r["movie_code"]: (r["title"], r["audi_sc"], r["expe_sc"], r["neti_sc"])
           for r in movies.movie_page_fields(spark, root).collect()}
    assert got == want


def test_breed_links_match_a_regex_reading(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    pages = con.execute(f"""SELECT page_id, html FROM read_parquet('{root}/web_pages.parquet')
                            WHERE movie_code IS NULL AND http_status = 200 AND url LIKE '%page=%'""").fetchall()
    want = set()
    for pid, page in pages:
        blocks = re.split(r'<div class="info_area">', page or "")[1:16]
        for slot, block in enumerate(blocks, start=1):
            # a block ends before the page's pagination links
            m = re.search(r'<a href="([^"]*)"', block.split('<div class="paginate">')[0])
            if m:
                want.add((pid, slot, "https://encyclopedia.example/" + html.unescape(m.group(1))))
    got = {(r["page_id"], r["slot"], r["url"]) for r in movies.breed_link_crawl(spark, root).collect()}
    assert got == want
