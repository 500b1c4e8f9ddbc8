"""Main text of pages; all pages are made up for these tests."""

from ratelens.llm.page_blocks import parse_page
from ratelens.llm.pages import article_paths, extract_articles

SCHEMA = "page_id long, url string, html string, text string"


def page(body, number=1):
    return f"""<!DOCTYPE html><html><head><title>T</title><style>p > a {{}}</style></head><body class="has-sidebar">
        <div id="top-nav">Home <a href=/>Start</a></div><header><h1>Site name</h1></header>
        <div class="layout"><div class="post-{number} entry">{body}</div>
        <div class="sidebar"><p>{'Beside the article. ' * 40}</p></div></div>
        <div class="comments"><p>{'A reader says so. ' * 30}</p></div>
        <form><p>Write to us</p></form><footer>&copy; Nobody</footer></body></html>"""


def texts(df):
    return {row["page_id"]: row["text"] for row in df.collect()}


def test_article_without_its_surroundings(spark):
    body = """<h2>A  headline</h2><p>One &amp; two&nbsp;three,<br>four<b>teen</b>
        <p>Next <a href="x?a>b">link</a> &lt;p&gt;<script>var p = "</p><p>no";</script> goes on.</p>
        <!-- <p>not this</p> --><div class="ad banner"><p>Buy now</p></div>
        <ul><li>first<li>second</ul><p hidden>unseen</p><p style="display: none">unseen</p>5 < 6 <p></p>"""
    expected = "A headline\nOne & two three, fourteen\nNext link <p> goes on.\nfirst\nsecond\n5 < 6"
    rows = [(1, "http://A.example/x", page(body), "old"), (2, None, page(body, 77), None), (3, "no address", page(body, 3), None)]
    rows += [(4, "http://a.example", None, None), (5, "http://a.example", "", None), (6, "http://a.example", "<p>", None), (7, "http://b.example", " plain  text ", None)]
    got = extract_articles(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["page_id", "url", "text"]
    assert texts(got) == {1: expected, 2: expected, 3: expected, 4: "", 5: "", 6: "", 7: "plain text"}
    assert extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_of_a_host_decide_where_the_article_is(spark):
    def two(main, other):
        return f"<body><div class='story'><p>{main}</p></div><div class='extra'><p>{other}</p></div></body>"

    long, short = "Many words stand here. " * 20, "Few words."
    rows = [(i, "https://news.example/1", two(long, short), None) for i in range(5)]
    rows += [(9, "https://user@NEWS.example:80/2", two(short, long), None), (10, "https://other.example", two(short, long), None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert article_paths(table).where("host = 'news.example'").first()["paths"] == ["/body/div.story", "/body/div.extra"]
    got = texts(extract_articles(table))
    assert got[9] == short and got[0] == got[10] == long.strip()


def test_broken_markup_keeps_its_text():
    for html in ("<div><p>a<div>b</p>c", "a<table><tr><td>b<td>c</table>", "<a href='open>a</a><p>b</p>c", "<p>a</section></div>b<hr>c<!-- open"):
        assert "".join(text for _, text, _ in parse_page(html).blocks).endswith("c")
