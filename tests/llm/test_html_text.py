"""Main text of made-up pages."""

from __future__ import annotations

import re
from html import unescape

import pytest

from recordsync.llm.html_text import extract_main_text, main_text, page_texts
from recordsync.sources.tables import read_table

LONG = "Plain words make up a sentence of the article, and then some more."
PAGES = {
    "<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy &amp; save</div><article><h1>Title</h1>"
    f"<p><b>One<br>two<p>Three &lt; &eacute;  four\n five</p></article><footer>&copy; {LONG}</footer></body>": "Title\n\nOne two\n\nThree < é four five",
    f"<div id=top-menu>{LONG}</div><div class=content><h2>Head</h2><p>{LONG}</p><ul><li>a<li>b</ul><p>{LONG}</div>"
    f"<div id=comments><p>{LONG}</div>": f"Head\n\n{LONG}\n\na\n\nb\n\n{LONG}",
    f"<main><div><p>{LONG}</div><aside>{LONG}</aside><form>{LONG}</form><div role=alert>{LONG}</div><p>End.</main>": f"{LONG}\n\nEnd.",
    f"<div class='layout with-sidebar'><article><h2 id=search-methods>Search</h2><p>{LONG}</p><section id=related-work><p>Work.</p>"
    f"</section><section id=search><p>{LONG}</section></article></div>": f"Search\n\n{LONG}\n\nWork.\n\n{LONG}",
    f"<div class='site sidebar'><article><p>{LONG}</article></div><div class=footer>{LONG}</div>": LONG,
    f"<form id=page><div class=menu><a href=/>Home</a></div><h1 id=notice>Head</h1><p>{LONG}<p>{LONG}</form>": f"Head\n\n{LONG}\n\n{LONG}",
    f"<main><h1>Head</h1><form><p>{LONG}<p>{LONG}</form></main>": f"Head\n\n{LONG}\n\n{LONG}",
    f"<main><article><p>{LONG}</article><div id=comments><p>{LONG * 9}</div></main>": LONG,
    f"<div><p>{LONG}</div><div class=comments-area><p>{LONG * 9}</div>": LONG,
    f"<div><p>{LONG}<p>{LONG}</div><aside><article>A teaser.</article></aside>": f"{LONG}\n\n{LONG}",
    f"<head><title>T</title><body><p>{LONG}": LONG,
    f"<main><article><p>{LONG}</article><article><p>{LONG}</article></main>": f"{LONG}\n\n{LONG}",
    f"<article><p>{LONG * 80}</article><article><p>{LONG * 5}</article><article><p>{LONG * 5}</article>": "\n\n".join([LONG * 80, LONG * 5, LONG * 5]),
    f"<main><h1>Title</h1><p>A lead.</p><article><p>{LONG * 9}</article></main>": f"Title\n\nA lead.\n\n{LONG * 9}",
    f"<article><header><h1>Title</h1><p>By A. Writer</p></header><p>{LONG}</article>": f"Title\n\n{LONG}",
    f"<div><a href=/>Home</a> <a href=/a>All</a></div><div>We use cookies. <a href=/c>More</a></div><div><h1>Title</h1><p>{LONG * 3}</p>"
    f"<p>Short.</p><p>{LONG * 2}</p><p>The end.</p></div><div>© 2025 A company</div>": f"Title\n\n{LONG * 3}\n\nShort.\n\n{LONG * 2}\n\nThe end.",
    "<script>var t='</p>'; if (a < b) x()</script><style>p{}</style>": "",
    "no tags &amp; all": "no tags & all",
    "<p>cut off <b": "cut off",
    "<!-- open": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


def test_a_long_section_does_not_hide_short_ones():
    texts = [("words " * (size // 6)).strip() for size in (5000, 300, 300, 300, 300, 300)]
    sections = "".join(f"<section><p>{text}</p></section>" for text in texts)
    links = "<ul><li><a href=/>Home</a> | <li><a href=/all>All</a></ul>"
    for page in (f"<body>{sections}</body>", f"<body>{links}<div><div>{sections}</div></div>{links}</body>"):
        assert main_text(page) == "\n\n".join(texts)


def test_table(spark, tiny):
    rows = [(i, None, h, 1) for i, h in enumerate(PAGES)] + [(None, "u", None, 1), (1, "u", "", 1), (1, "u", "", 1), (2, "u", "<p>" + "x " * 200_000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_main_text(pages).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(pages.limit(0)).collect() == []
    assert page_texts(spark, tiny).where("n_chars = 0").count() == 0


def test_table_against_its_own_layout(spark, small):
    """Every page of the table holds one article; its text is all text between its tags."""
    rows = read_table(spark, small, "pages").select("page_id", "html").collect()
    blocks = re.compile(r"</?(?:article|h1|p)>")

    def plain(html):
        parts = blocks.split(html[html.index("<article>") : html.index("</article>")])
        parts = [" ".join(unescape(re.sub(r"<[^>]*>", " ", part)).split()) for part in parts]
        return "\n\n".join(part for part in parts if part)

    want = {r["page_id"]: plain(r["html"]) for r in rows}
    got = {r["page_id"]: r["text"] for r in page_texts(spark, small).collect()}
    assert [i for i in want if want[i] != got[i]] == []
