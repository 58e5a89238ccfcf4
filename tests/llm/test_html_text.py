"""Main text extraction keeps the full article and removes boilerplate. All test pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinmart.llm import queries
from spinmart.llm.html_text import BlockRules, extract_main_text
from tests.llm.corpora import generate_text, read_corpus

FIRST, SECOND = (" of the ".join(generate_text(seed, 14).split()) for seed in (1, 2))
KEYWORDS = generate_text(3, 40)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>News and more</a></ul>"
HTML_FRAGMENTS = [
    " ",
    *'< > </ <! <![ -- & &# ; " = / p a br div nav script article class ad x 9'.split(),
]

PAGES = {
    "short blocks between running text stay": (
        f"{LINKS}<p>{FIRST}<p>So.<h2>Next</h2><p>{SECOND}</p>{LINKS}",
        f"{FIRST} So. Next {SECOND}",
    ),
    "short blocks between links go": (
        f"<div>Hello</div>{LINKS}<p>Or</p>{LINKS}<p>{FIRST}</p>{LINKS}<p>© us",
        FIRST,
    ),
    "long blocks without stop words are no running text": (
        f"<p>{FIRST}</p>{LINKS}<div>{KEYWORDS}</div>",
        FIRST,
    ),
    "at the border the nearer neighbour decides": (
        f"<div>{LINKS}<p>Log in</div><div><h1>Title</h1><p>Start.<p>{FIRST}<p>End.</div><div>Buy now</div>{LINKS}",
        f"Title Start. {FIRST} End.",
    ),
    "stray running text goes without any hint in the markup": (
        f"<div class=x1>{SECOND}</div>{LINKS}<div class=x2>{f'<p>{FIRST}' * 4}<blockquote>{SECOND}</blockquote></div>"
        f"<div class=x3><div><b>Ann</b><p>{SECOND}</div></div>{LINKS}",
        f"{FIRST} " * 4 + SECOND,
    ),
    "text goes on after an interruption": (
        f"<div><div><p>{FIRST}<p>{FIRST}<p>{FIRST}</div>{LINKS}<div><p>{SECOND}<p>End.</div></div>{LINKS}",
        f"{FIRST} " * 3 + f"{SECOND} End.",
    ),
    "furniture goes however well it is written": (
        f"<header>{SECOND}</header><div class='cookieNotice'>{SECOND}</div><p>{FIRST}</p><aside>{SECOND}</aside>"
        f"<form>{SECOND}<input></form><div id=comments><article>{SECOND}</article></div><footer>{SECOND}",
        FIRST,
    ),
    "furniture inside the article goes": (
        f"<article><p>{FIRST}<div class='ad-slot'>Buy</div><p>Yes.<span class=ad>Buy</span></p>{LINKS}</article>",
        f"{FIRST} Yes.",
    ),
    "a declared article overrules what wraps it": (
        f"<form><div class='sidebar-layout'><article><p>{KEYWORDS}<p>Done.</article></div></form><p>{FIRST}",
        f"{KEYWORDS} Done.",
    ),
    "scripts, styles and hidden text go": (
        f'<title>T</title><style>p{{}}</style><p>{FIRST}<script>x="</p><p>y"</script> on<!-- no --></p><p hidden>No',
        f"{FIRST} on",
    ),
    "references are decoded once and white space is one space": (
        "<article><p> a&amp;lt;b \n\t&eacute;&#x1F600;<b>c</b>d<br>e&nbsp;f <a href=x>g</a> </article>",
        "a&lt;b é😀cd e f g",
    ),
    "a short page has its one paragraph": (f"{LINKS}<p>Just this.</p>", "Just this."),
    "a page of links has no text": (LINKS, ""),
    "deep nesting is no obstacle": (
        "<div><b>" * 20_000 + FIRST + "</i>" * 20_000,
        FIRST,
    ),
    "nor are many unclosed blocks": (
        f"<article><p>{FIRST}" + "<div>x" * 20_000,
        FIRST + " x" * 20_000,
    ),
}


@pytest.mark.parametrize("case", PAGES)
def test_block_rules(case):
    page, expected = PAGES[case]
    assert BlockRules().main_text(page) == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_whitespace_is_normalized_for_arbitrary_markup(fragments):
    text = BlockRules().main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_null_and_empty_pages_return_empty_text(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>😀 x",)], "html string")
    assert extract_main_text(pages).select("text", "n_chars").collect() == [
        ("", 0),
        ("", 0),
        ("😀 x", 3),
    ]


def test_query_extracts_article_from_every_stored_page(spark, small_folder):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_corpus(small_folder, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(queries.page_main_text(spark, small_folder).collect()) == sorted(
        expected
    )
