"""Items taken out of listing pages, well-formed and not."""

import pytest

from curio.sources.html_listing import compile_selector, listed_items, read_html_listings

SELECTORS = {"list": "div.item", "title": "h2.title", "link": "a.link", "desc": "p.desc", "asset": "a.asset"}


def items(page, **changed):
    chosen = {role: compile_selector(s) for role, s in {**SELECTORS, **changed}.items() if s}
    return [
        (i["title"].text(), i["link"].href, i["desc"].text() if "desc" in i else None, i["assets"])
        for i in listed_items(page, chosen)
    ]


def test_an_item_has_its_first_title_link_and_description_and_all_assets():
    page = """<div class="item big"><h2 class=title> One <b>more</b><!-- no --> &amp; last</h2><h2 class="title">x</h2>
      <a class="link" href="/1">a</a><a class="asset" href="f.txt">f</a><a class="asset">none</a><a class=asset href=g></a>
      <p class="desc">text<script>var no;</script><br/> end</p></div>
      <div class="item"><h2 class="title">no link</h2></div>
      <div class="item"><h2 class="title">Two</h2><a class="link">no address</a></div>"""
    assert items(page) == [("One more & last", "/1", "text end", ["f.txt", "g"]), ("Two", None, None, [])]


def test_unclosed_tags_end_with_their_parent_and_stray_ends_are_ignored():
    page = """</p><div class="item"><h2 class="title">One<a class="link" href="/1">go</div>
      <div class="item"><h2 class="title">Two</h2></span><a class="link" href="/2">go</a></div> after"""
    assert items(page) == [("One go", "/1", None, []), ("Two", "/2", None, [])]


def test_an_outer_item_also_has_what_inner_ones_have():
    page = """<div class="item"><div class="item"><h2 class="title">In</h2><a class="link" href="/i">i</a>
      <a class="asset" href="f"></a></div><h2 class="title">Out</h2></div>"""
    assert items(page) == [("In", "/i", None, ["f"])] * 2


@pytest.mark.parametrize("selector, count", [("ul li", 2), ("ul.a li#x", 1), ("ul ul li", 1), ("ol li", 0), ("div ul li", 2)])
def test_selectors_of_several_parts(selector, count):
    inner = '<h2 class="title">t</h2><a class="link">l</a>'
    page = f'<div><ul class="a"><li id="x">{inner}</li><ul><li>{inner}</li></ul></ul></div><li>{inner}</li>'
    assert len(items(page, list=selector)) == count


def test_a_page_of_a_hundred_thousand_unclosed_tags_gives_its_items(spark):
    item = '<div class="item"><h2 class="title">T</h2><a class="link" href="/x">x</a></div>'
    bodies = ["<b>" * 100_000 + item + "</i>" * 100_000 + item, '<div class="item">' * 100_000 + item, "", None]
    rows = [(i, 0, "q", 0, "http://h/", "html_listing", 200, b) for i, b in enumerate(bodies)]
    schema = "page_id long, query_rank int, query_string string, page_no int, request_url string, source_name string, http_status int, body string"
    pages = spark.createDataFrame(rows, schema)
    found = read_html_listings(pages, SELECTORS["list"], SELECTORS["title"], SELECTORS["link"], max_items=2)
    assert sorted((r.page_id, r.position, r.title, r.source_url, r.description) for r in found.collect()) == [
        (p, i, "T", "/x", None) for p in (0, 1) for i in (0, 1)
    ]
