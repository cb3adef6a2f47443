"""Main text and URL rules of web pages."""

import itertools
import re
import time

import pytest

from proxylens.llm import main_text, url_rules

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<div class="sidebar">Read this too, it is long enough to look like text, with commas, and more.</div>
<article class="post"><h1>Fish &amp; chips</h1><p>First,  a <b>bold</b>&nbsp;start<br>of the text. It goes on, as text does.<p>Second &lt;one&gt;.</p>
<ul><li>item one</li><li>item two</li></ul><form><input name="q"><button>Send</button></form><p>The end.</p></article>
<section id="comments"><p>I liked this article very much, thank you, and so did my friends, all of them.</p></section>
<footer>&copy; nobody</footer></body></html>"""


def test_article_without_its_surroundings():
    wanted = ["Fish & chips", "First, a bold start of the text. It goes on, as text does.", "Second <one>.", "item one", "item two", "The end."]
    assert main_text.main_text(PAGE) == "\n\n".join(wanted)


def test_wrappers_with_misleading_labels_stay():
    body = "<p>A first paragraph, with some text in it.</p><p>A second one, about as long as that.</p>"
    wanted = "A first paragraph, with some text in it.\n\nA second one, about as long as that."
    side = "<div class='sidebar'><p>Read more, here.</p></div>"
    for page in (f"<article>{body}</article>", body, f"<main>{body}</main>"):
        assert main_text.main_text(f"<body><div class='content has-sidebar'>{page}</div>{side}</body>") == wanted
        assert main_text.main_text(f"<body><form id='page'>{page}</form>{side}</body>") == wanted


def test_text_beside_the_longest_paragraph_stays():
    long = "A long paragraph, which goes on, and on. " * 30
    page = f"<body><div><h1>Heading</h1></div><div><p>{long}</p><p>A short end.</p></div></body>"
    assert main_text.main_text(page) == f"Heading\n\n{long.strip()}\n\nA short end."


@pytest.mark.parametrize("between", ["<svg/>", "<iframe src='x' />", "<title-card>", "<svg>", '<p class="a>', "<a title='x > y' href=\"b\">", "<div class='a' <b>"])
def test_odd_tags_take_no_text(between):
    first, second = "A first paragraph, with some text in it.", "A second one, about as long as that."
    assert main_text.main_text(f'<article><p>{first}</p>{between}<p class="b">{second}</p></article>') == f"{first}\n\n{second}"


def test_parts_of_an_article():
    text = "A paragraph, with some text in it, and more."
    page = f"""<body><header><h2>Site</h2></header><article><header><h1>Headline</h1></header><p>{text}</p>
    <section id="related-work"><p>Related work, {text}</p></section><div class="related-posts"><p>Also read, {text}</p></div>
    <div class="share"><p>Share it</p></div><div class="ad-slot-3"><p>Buy, {text}</p></div></article></body>"""
    assert main_text.main_text(page) == f"Headline\n\n{text}\n\nRelated work, {text}"


@pytest.mark.parametrize("piece", ["<div>", "<font>", "<a ", "<a '", "<svg>", "</b>", "<!-- ", "<div>x", "<font>x<p>y", "<li><b>", '<a "'])
def test_time_grows_with_the_page(piece):
    def seconds(size):
        began = time.process_time()
        main_text.main_text("<article><p>Text.</p>" + piece * (size // len(piece)))
        return time.process_time() - began

    seconds(10_000)
    assert seconds(800_000) < 16 * max(seconds(100_000), 0.05)


def test_odd_pages(spark):
    pages = [None, "", "no markup at all", "<p>open <b>ended", "<!-- only a comment", "<nav>menu</nav>", "<article><p>" + "word " * 50_000]
    table = spark.createDataFrame([(i, None, p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(table).collect()}
    wanted = ["", "", "no markup at all", "open ended", "", "", ("word " * 50_000).strip()]
    assert got == {i: (t, len(t)) for i, t in enumerate(wanted)}
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_url_rules_match_brute_force(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.example.org", "/", "block"), ("com", "/de/", "block"), ("com", "/de/", "block")]
    hosts = ["example.org", "m.example.org", "A.Example.ORG", "x.a.example.org", "notexample.org", "example.org.com", "com", "org", "net", "ample.org", ""]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, ["", "/", "/es/1", "/en/12?x=/es/", "/de/", "?q", "#/es/"])]
    urls += [None, "", "example.org/es/", "http://example.org/es/" + "x" * 50_000, "a://b://example.org/es/"]
    table = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(table, spark.createDataFrame(rules, "host string, path string, action string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, a) for h, p, a in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, rule, verdict), url
