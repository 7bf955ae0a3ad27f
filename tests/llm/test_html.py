from wastelytics.llm import html

# Made-up pages of two hosts with different templates.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies on this site to make everything much better for everybody.</div>
<div class="{kind}-{n}"><h1>Title {n}</h1><p>First &amp; <b>bold</b>&nbsp;text<br>goes   on<p>Second, unclosed
<ul><li>one<li>two</ul><div class="comments"><p>Reader says hi</p></div><script>var a="<p>no</p>";</script></div>
<aside>Side</aside><form><p>Search</p></form><footer>&copy; me</footer></body></html>"""


def test_text_of_the_path_that_a_host_agrees_on(spark):
    rows = [(n, f"https://User@A.example:80/x{n}", PAGE.format(kind="post", n=n)) for n in range(4)]
    rows.append((9, "http://b.example", "<p>Only</p> this &lt;b&gt;<!-- not this -->"))
    rows += [(10, None, None), (11, "no host", ""), (12, "http://b.example/", "<nav>menu</nav>"), (13, "http://a.example/", "<div><p>Other template")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in html.extract_text(pages.selectExpr("*", "'x' path", "'y' text")).collect()}
    assert found[2] == "Title 2\nFirst & bold text goes on\nSecond, unclosed\none\ntwo"
    assert found[9] == "Only\nthis <b>"
    assert found[10] == found[11] == found[12] == ""
    assert found[13] == "Other template"
    assert html.extract_text(pages.limit(0)).count() == 0


def test_scores_are_shares_and_prefer_text_over_links():
    page = '<body><div class="a1"><a href=x>many many many linked words</a></div><div class="main"><p>plain words in here</p></div></body>'
    scores = html.container_scores(page)
    assert abs(sum(scores.values()) - 1) < 1e-9
    assert max(scores, key=scores.get) == "/body/div.main"


def test_articles_in_parts_are_whole():
    words = "many plain words in a part of the text " * 9
    parts = f"<section><h2>One</h2><p>{words}</p></section><section><h2>Two</h2><p>{words}</p></section>"
    links = '<div class="more"><a href="/x">Another story that is only linked here</a></div>'
    for page in (
        f"<body>{links}<article><h1>Title</h1><p>Lead</p>{parts}<p>Closing</p></article>{links}</body>",
        f"<body><div class=post><h1>Title</h1><p>Lead</p>{parts.replace('section', 'div')}<p>Closing</p></div></body>",
        f"<article><h1>Title</h1><p>Lead</p><table><tr><td><h2>One</h2>{words}<tr><td><h2>Two</h2>{words}</table><p>Closing</p></article>",
    ):
        scores = html.container_scores(page)
        best = max(scores, key=scores.get)
        assert html.text_at(page, best).split("\n") == ["Title", "Lead", "One", words.strip(), "Two", words.strip(), "Closing"]


def test_names_that_do_not_make_an_aside():
    words = "many plain words in a part of the text " * 9
    body = f"<h1>Title</h1><p>{words}</p><h2 id='related-work'>Related work</h2><section id='search-results'><p>{words}</p></section>"
    beside = "<div class='sidebar'><p>About the author of these pages, who has written much.</p></div><div class='share'>Share this</div>"
    for kind in ("content no-sidebar", "elementor-widget-text-editor", "has-header with-ads post"):
        page = f"<body><div class='{kind}'>{body}</div>{beside}</body>"
        scores = html.container_scores(page)
        best = max(scores, key=scores.get)
        assert html.text_at(page, best).split("\n") == ["Title", words.strip(), "Related work", words.strip()]


def main_text(page):
    scores = html.container_scores(page)
    return html.text_at(page, max(scores, key=scores.get)).split("\n")


def test_small_parts_of_an_article_stay():
    words = "many plain words in a part of the text " * 30
    part = "<div class='share-price'><p>Price is 5</p></div><section class='notice-board'><p>Closed on Monday</p></section>"
    links = "<div class='related'><a href=x>Other story</a></div><div class='comment odd'><p>A reader says hi</p></div>"
    for before, after in (("<article>", "</article>"), ("<div class=post>", "</div>")):
        assert main_text(f"<body>{before}<p>{words}</p>{part}{links}<p>End</p>{after}</body>") == [words.strip(), "Price is 5", "Closed on Monday", "End"]


def test_icons_and_headers_of_articles():
    words = "many plain words in a part of the text " * 9
    page = f"<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header><p><svg class='a>b' width=1/> {words}</p><svg><path d='M0'/></svg><p>End</p></article></body>"
    assert main_text(page) == ["Title", words.strip(), "End"]
    page = f"<body><div class='site-header'>Site</div><div class=main><div class='entry-header'><h1>Title</h1></div><p>{words}</p></div></body>"
    assert main_text(page) == ["Title", words.strip()]


def test_repeated_pages_and_tied_paths(spark):
    """Two containers with equal text: the first path in order wins, however often the page occurs."""
    page = "<body><div class=b><p>equal words</p></div><div class=a><p>words equal</p></div></body>"
    pages = spark.createDataFrame([(1, "http://a.example/1", page)] * 3 + [(2, "http://a.example/2", page)], "page_id int, url string, html string")
    found = html.extract_text(pages).collect()
    assert len(found) == 4 and len({r["text"] for r in found}) == 1


def test_long_page():
    page = "<article>" + "<p>some text</p>" * 50_000 + "</article>"
    assert html.text_at(page, "/article").count("\n") == 49_999
