"""Main text of made-up pages whose articles are known."""

from __future__ import annotations

import pytest

from eventide.llm import main_text

SCHEMA = "page_id long, url string, html string, host string, text string"


def _extract(spark, pages):
    rows = [(i, url, source, "h", "t") for i, (url, source) in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(2))
    assert got.columns == ["page_id", "url", "text"]
    return [r.text for r in got.orderBy("page_id").collect()]


def test_same_branches_of_a_site_go(spark):
    names = ["ada", "bea", "cleo", "dora", "eva", "fay"]
    page = (
        "<html><body><div id=top><ul><li><a href=/>Home</a><li><a href=/n>All about {0}</a></ul></div>"
        "<div class=text><div>We store data on your device</div><h2>Summary</h2><p>It was <b>{0}</b>&#39;s day.<br>So what?"
        "<p>Caf&eacute; &lt;b&gt; {0}{0}</div><div>All rights reserved 20{1}</div></body></html>"
    )
    texts = _extract(spark, [(f"http://site.example/{n}", page.format(n, i)) for i, n in enumerate(names)])
    assert texts == [f"Summary It was {n}'s day. So what? Café <b> {n}{n}" for n in names]


def test_copies_of_an_article_stay(spark):
    page = "<body><nav>{0}</nav><article><h1>Title</h1><p>Same words.</p><p>Same end.</article><div>{0}</div>"
    assert _extract(spark, [(f"http://copy.example/{i}", page.format(i)) for i in range(8)]) == ["Title Same words. Same end."] * 8


@pytest.mark.parametrize("noise", [
    "<nav>Home</nav>", "<script>var a = '<p>no</p>';</script>", "<style>p{}</style>", "<!-- <p>no</p> -->",
    "<aside>Read this too</aside>", "<form><p>Name</form>", "<div class='ad-slot'>Buy</div>",
    "<section id=\"comments\"><article>First!</article></section>", "<div class=cookieNotice>We use cookies</div>",
    "<p hidden>gone</p>", "<div role=navigation><p>Home</div>", "<ul class='share-buttons'><li>Post<li>Mail</ul>",
])
def test_named_parts_go_on_a_single_page(spark, noise):
    source = f"<body><header>Site</header><article><p>One</p>{noise}<p>two</p></article>{noise}<footer>End</footer>"
    assert _extract(spark, [("http://one.example/", source)]) == ["One two"]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    pages = [
        (None, None), ("no address", ""), ("http://a.example", "plain &amp; simple"), ("http://a.example", "<p"),
        ("http://b.example", deep), ("http://b.example", "<p>a\x00b</b></p></div>\n\n c"), ("http://c.example", "<p>w </p>" * 20_000),
    ]
    assert _extract(spark, pages) == ["", "", "plain & simple", "", "deep", "a\x00b c", " ".join("w" * 20_000)]
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []
