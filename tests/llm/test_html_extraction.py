"""Tests for main text extraction from HTML with and without semantic markup. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notesieve.llm import queries
from notesieve.llm.html_extraction import main_text
from tests.helpers import assert_rows_equal

FIRST, SECOND, ASIDE = (
    " ".join(
        [f"The {topic} was in the news, and it is said that there will be more of it."]
        * 3
    )
    for topic in ("river", "bridge", "reader")
)
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 4 + "</ul>"
KEYWORDS = (
    "shoes boots sandals slippers sneakers loafers clogs moccasins pumps wedges mules"
)
SHORT_PARAGRAPH = "The ferry is back in service, and it is said that it will run all through the winter."

PAGES = {
    "semantic markup": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1><p>By Ann</p></header>"
        f"<p>{FIRST}<div class='ad-slot'>{ASIDE}</div><p>Short.<aside>{ASIDE}</aside><form><p>{ASIDE}</form>"
        f"<p>{KEYWORDS}<footer>Tags</footer></article><section id=comments><article><p>{ASIDE * 9}</article></section>"
        f"<div><p>{ASIDE}</div></main><footer>{ASIDE}</footer>",
        ["Title", FIRST, "Short.", KEYWORDS],
    ),
    "class names": (
        f"<div class='page has-sidebar'><div class=cookieBanner>{ASIDE}</div><div class=post>"
        f"<div class=post-header><h1>Title</h1>By Ann</div><p>{FIRST}"
        f"<p>Short.</div><div id=sidebar-left><p>{ASIDE}</div><div class='comment-list'><p>{ASIDE}</div></div>",
        ["Title", FIRST, "Short."],
    ),
    "meaningless names": (
        f"<div class=a1>{MENU}</div><div class=b2><div><h1>Title</h1></div><div><p>{FIRST}</div><div><h2>Part</h2>"
        f"<p>{SECOND}<p>Short.</div><h3>Related</h3>{MENU}</div><div class=c3><p>{ASIDE}</div>",
        ["Title", FIRST, "Part", SECOND, "Short."],
    ),
    "sections that only a subheading gives away": (
        f"<article><h1>Comments</h1><p>{FIRST}<div><h3>Related posts</h3><p>{ASIDE}</div><p>Short."
        f"<h2>2 comments</h2><h3>Ann</h3><p>{ASIDE}<h2>Comments on the plan</h2><p>{SECOND}"
        f"<h2>Kommentare (1)</h2><p>{ASIDE}</article>",
        ["Comments", FIRST, "Short.", "Comments on the plan", SECOND],
    ),
    "no structure": (
        f"{MENU}<p>Welcome<p>{KEYWORDS}<h2>Part</h2><p>{FIRST}<p>Short.<p>{SECOND}<p>Share{MENU}<p>© Example",
        ["Part", FIRST, "Short.", SECOND],
    ),
    "a form around everything": (
        f"<form><nav>{MENU}</nav><article><h1>Title</h1><p>{FIRST}<aside>{ASIDE}</aside></article></form>",
        ["Title", FIRST],
    ),
    "inline markup": (
        "<title>Tab</title><script>a='</p><p>no'</script><style>p{}</style><article><p>One <b>bo</b>ld\n &lt;b&gt;"
        "&#233;&nbsp;<a href=x>link</a><br>line<!-- no --><span hidden>no</span><button>no</button>"
        "<br> <br>Two</i></div>",
        ["One bold <b>é link line", "Two"],
    ),
    "a story beside a teaser": (
        f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>Short.</div>{MENU}<article><p>Teaser.</article>",
        ["Title", FIRST, SECOND, "Short.", "Teaser."],
    ),
    "a story beside a teaser that has the only headline": (
        f"<article><h1>Teaser</h1></article><div><p>{FIRST}<p>{SECOND}</div><p>{KEYWORDS}{MENU}",
        ["Teaser", FIRST, SECOND],
    ),
    "brief paragraphs beside a teaser": (
        f"<div><p>{SHORT_PARAGRAPH} One.<p>{SHORT_PARAGRAPH} Two.</div><article><p>{SHORT_PARAGRAPH}</article>",
        [f"{SHORT_PARAGRAPH} One.", f"{SHORT_PARAGRAPH} Two.", SHORT_PARAGRAPH],
    ),
    "a brief remark beside an article": (
        f"<article><p>{FIRST}</article><div><p>{SHORT_PARAGRAPH}</div>",
        [FIRST],
    ),
    "prose beside a larger article without a headline": (
        f"<article><p>{FIRST}<p>{SHORT_PARAGRAPH}</article><div><p>{SECOND}</div>",
        [FIRST, SHORT_PARAGRAPH, SECOND],
    ),
    "sibling articles": (
        f"<main><article><h1>One</h1><p>{FIRST}<p>{SECOND}</article><article><h2>Two</h2><p>{SHORT_PARAGRAPH}</article></main>",
        ["One", FIRST, SECOND, "Two", SHORT_PARAGRAPH],
    ),
    "a form around sibling articles": (
        f"<form><article><h1>One</h1><p>{FIRST}</article><article><p>{SHORT_PARAGRAPH}</article><aside>{ASIDE}</aside></form>",
        ["One", FIRST, SHORT_PARAGRAPH],
    ),
    "only a menu": (MENU, []),
    "deep nesting": ("<div>" * 20_000 + FIRST + "</b>" * 20_000, [FIRST]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected_blocks = PAGES[name]
    assert main_text(page) == "\n\n".join(expected_blocks)


def test_page_texts_query_extracts_article_text(spark, corpus):
    expected = []
    for row in corpus.rows("pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", row["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
            for part in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, corpus.folder), expected)


TAGS = "p li td tr h1 a b br hr article main nav header script html body".split()
MARKUP = [
    template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>", "<{}/>")
]


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *MARKUP,
                "<",
                "<!",
                "<![x",
                "<!--",
                "&",
                "&#" + "9" * 5_000,
                "<a href",
                "word ",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()
