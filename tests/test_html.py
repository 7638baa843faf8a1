from strayline.functions.html import block_links, element_texts

# A made-up page with an unclosed tag, entities and a closing tag inside a script.
PAGE = """<html><head><script>var s='</p>'; if (a < b) {}</script></head><body>
<div class="mv_info"><h3 class="h_movie">
<a href="/m/1">제목 &amp; 부제</a>
<strong>Movie 1</strong>
</h3><span class="x st_on">관람객 평점 9.79점</span>
<div class="spc_score_area">평론가

평점

4.32

(23명)<p>unclosed</div><a id="pointNetizenPersentBasic" href="#"><em>8.05</em></a></div>
<div class="info_area"><a href="entry?docId=1&amp;g=2">one</a><a href="x">two</a></div>
<div class="info_area other"><span>no link</span></div>
</body></html>"""


def test_element_texts():
    t, a, e, n, missing = element_texts(PAGE, ["h3.h_movie", "span.st_on", "div.spc_score_area",
                                               "a#pointNetizenPersentBasic", "div.nothing"])
    assert t.split("\n")[1] == "제목 & 부제"
    assert a.split(" ")[2] == "9.79점"
    assert e.split("\n\n")[2] == "4.32"
    assert n == "8.05"
    assert missing is None


def test_block_links():
    assert block_links(PAGE, "div.info_area", 15) == [(True, "entry?docId=1&g=2"), (False, None)]
    assert block_links(None, "div.info_area", 15) == []
