"""Page text and archives: hand-written pages and exact round trips."""

import base64
import gzip
import hashlib
import io

from pedalstream.llm import warc
from pedalstream.llm.html_extraction import extract_main_text, main_text

# A made-up page with everything that does not belong to its article.
PAGE = """<!DOCTYPE html><html lang=en><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header class="site"><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this long and winding page of text</div>
<main><article><header><h1>Fish &amp; chips</h1></header><p>The first   paragraph is long enough to be found,
it goes&nbsp;on <b>and</b> on.</p><div class="ad">Buy now</div><p>Short.</p><ul><li>One<li>Two</ul><p>Another long paragraph that
ends the article &lt;here&gt;.</p><form><input><button>Send</button></form></article>
<section id="comments"><p>First! This is a long comment of a reader who has much to say about fish.</p></section></main>
<aside><p>Related: a long list of other pages you may like</p></aside><footer>&copy; 2020</footer>"""

TEXT = """Fish & chips
The first paragraph is long enough to be found, it goes on and on.
Short.
One
Two
Another long paragraph that ends the article <here>."""


def test_main_text():
    assert main_text(PAGE) == TEXT
    plain = PAGE.replace("<header><h1>", "<h1>").replace("</h1></header>", "</h1>")
    assert main_text(plain.replace("main>", "div>").replace("article>", "div>")) == TEXT
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text("plain text") == "plain text"
    assert main_text("<p>open <b>and <i>never <p>closed &am") == "open and never\nclosed &am"
    assert main_text("<article>" + "<p>word</p>" * 50_000) == "\n".join(["word"] * 50_000)


LONG = "This paragraph has enough words to be taken for the text of an article at first sight."


def test_pages_without_article_element_keep_all_their_text():
    menu = "<div><a href=/>Home</a><a href=/a>About</a></div>"
    lead = f"<h1>Title</h1><p>Lead.</p><div class=body>{f'<p>{LONG}</p>' * 9}</div>"
    assert main_text(f"<body>{menu}<div id=content>{lead}</div>") == "\n".join(["Title", "Lead."] + [LONG] * 9)
    for row in (f"<ul>{f'<li>{LONG}' * 9}</ul>", f"<table>{f'<tr><td>{LONG}' * 9}</table>"):
        page = f"<body>{menu}<div><section><h2>Title</h2><p>{LONG}</p></section>{row}<section><p>End.</p></section></div>"
        assert main_text(page) == "\n".join(["Title"] + [LONG] * 10 + ["End."])
    parts = f"<div><div>Lead.</div><div><div>{LONG}</div><div>{LONG}</div></div></div>"
    assert main_text(f"<body>{menu}{parts}") == "\n".join(["Lead.", LONG, LONG])
    short = f"<div><section>{f'<p>{LONG}</p>' * 5}</section><section>{'<p>So it is.</p>' * 40}</section></div>"
    assert main_text(f"<body>{menu}{short}") == "\n".join([LONG] * 5 + ["So it is."] * 40)


def test_open_heads_and_forms_around_the_page_lose_no_text():
    for start in ("<body>", "<p>", "<div>", ""):
        assert main_text(f"<html><head><meta charset=utf-8><title>T</title>{start}{LONG}") == LONG
    search = "<form><label>Find</label><input></form>"
    for inside in (f"<p>{LONG}</p>", f"<article><p>{LONG}</p></article>"):
        assert main_text(f"<body><form id=aspnetForm><nav>Menu</nav>{inside}</form>") == LONG
        assert main_text(f"<body>{search}<div>{inside}</div>{search}") == LONG


def test_extraction_keeps_rows_and_columns(spark):
    rows = [(1, PAGE, "x"), (1, PAGE, "x"), (None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert got.columns == ["page_id", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got.collect()) == [(0, "", 0), (1, TEXT, len(TEXT)), (1, TEXT, len(TEXT))]
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_archives_round_trip(spark):
    texts = ["same", "é\r\n\r\nWARC/1.1\r\n", None, "", "same", "only", "same", "x" * 3_000_000]
    rows = [(i, f"http://h/{i}", text) for i, text in enumerate(texts)] + [(6, "http://h/6", "same"), (None, None, "other")]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), archive_bytes=2000).collect()
    assert len(got) == len(rows)
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    wanted = {
        (i, url, len((text or "").encode()), digest(text)): {"same": 6, None: 3, "": 3}.get(text) if i != 6 else 6 for i, url, text in rows
    }
    for r in got:
        refers = wanted[r.page_id, r.url, r.payload_bytes, r.payload_digest]
        if r.record_type == "revisit":
            assert r.refers_to == refers
        else:
            assert r.refers_to is None and refers in (None, r.page_id)
    assert sum(r.record_type == "response" for r in got) == len({r.payload_digest for r in got})
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_records_of_any_gzip_layout():
    raws = [warc.record("response", i, f"u{i}", "D", 5, b"\r\n\r\n" + bytes([48 + i])) for i in range(4)]
    whole = gzip.compress(b"".join(raws))
    members = b"".join(map(gzip.compress, raws))
    assert list(warc.records(io.BytesIO(whole))) == list(warc.records(io.BytesIO(members))) == raws
    headers, http, payload = warc.parse(raws[2])
    assert (warc.page_of(headers["WARC-Record-ID"]), http["Content-Length"], payload) == (2, "5", b"\r\n\r\n2")


def test_names_that_only_mention_furniture_lose_no_text():
    for name in ("layout with-sidebar", "no-sidebar", "has-menu"):
        for inside in (f"<article><p>{LONG}</p></article>", f"<div><h1>Title</h1><p>{LONG}</p></div>"):
            assert LONG in main_text(f'<body><nav>Menu</nav><div class="{name}">{inside}</div>')
    assert main_text(f'<body><div class="sidebar"><article><p>{LONG}</p></article></div>') == LONG
    section = f'<section id="related-work"><h2>Related work</h2><p>{LONG}</p></section>'
    assert main_text(f"<article><p>{LONG}</p>{section}</article>") == f"{LONG}\nRelated work\n{LONG}"


def test_named_elements_of_every_kind_are_left_out():
    adverts = '<figure class="advert">Buy</figure><p class="ad">Now</p><div class="site-footer">Us</div><p>End.</p>'
    assert main_text(f"<article><p>{LONG}</p>{adverts}</article>") == f"{LONG}\nEnd."
