"""Tests for article text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.main_text import extract_article_text, extract_articles
from tests.llm.plain import with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows, run_sql

FIRST_PARAGRAPH = "The mill stood by the river, old and grey, and its wheel had not turned for many years."
SECOND_PARAGRAPH = (
    "When the flood came, late in March, the wheel began to move, and the village woke."
)
COMMENT_HTML = "<p>I think, and I have said so before, that mills, wheels and rivers are overrated.</p>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = (
    "<ul>" + '<li><a href="/x">Another story, long, that you may like</a>' * 9 + "</ul>"
)
MARKUP_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <div> </div> <article> </html> <a\thref> </a> <nav> <h1> <br> <![ "
    "<!-- --> <script> < > &# ; word , <form> <header> </b> <main>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><footer>{COMMENT_HTML}",
        f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>Copyright</div>",
        f"<article>{BODY}<section id=comments>{COMMENT_HTML * 20}</section></article>",
        f"<main><div>{BODY}</div><div class='commentList'><article>{COMMENT_HTML * 9}</article></div>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy</div><aside>{COMMENT_HTML}</aside><p>{SECOND_PARAGRAPH}",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</section>{LINKS}</article>",
        f"<div class=part><p>{FIRST_PARAGRAPH}</div><div>{LINKS}</div><div class=part><p>{SECOND_PARAGRAPH}</div>",
        f"<div class=c1>We use cookies, sorry.</div><div class=c2>{BODY}</div><h3>More</h3><p>Bye",
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<td>Today: rain</table>",
        f"<body class=menu><form><main class='has-sidebar'>{BODY}</main><button>Go</button></form>",
        f"<div class=cookie-notice>{COMMENT_HTML}</div><div>{BODY}<form>{COMMENT_HTML}</form></div>",
        f"<article>{BODY}<p hidden>x<p style='display: none'>y</article><div>{COMMENT_HTML * 3}</div>",
        f"\ufeff<head><title>T</title><script>a = '<p>'</script><body><!-- <p>x --><![x]>{BODY}",
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert extract_article_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_block_order_and_text():
    page = f"""<article><header><h1>Mill &amp; wheel</h1><p>By a reporter</p></header>
        <p> Un<b>bro</b>ken,\n\t<a href=x>linked</a><br>on &lt;b&gt; &#233;&#x1F600;<p>&nbsp;
        <ul><li>One<li>Two</ul><blockquote>{FIRST_PARAGRAPH}</blockquote><h2 class=section-header>Later</h2>
        <p><a href=y>Source</a><p>Ok.<p>Ok.</article>"""
    lines = [
        "Mill & wheel",
        "Unbroken, linked on <b> é😀",
        "One",
        "Two",
        FIRST_PARAGRAPH,
        "Later",
        "Source",
    ]
    assert extract_article_text(page).split("\n") == [*lines, "Ok.", "Ok."]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS.split(" "))))
def test_arbitrary_markup_produces_trimmed_nonempty_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (None, None, None),
        (1, "a", ""),
        (2, "b", BODY),
        (2, "b", BODY),
        (3, "c", nested_html),
    ]
    rows += [
        (4, "d", f"<div>{LINKS}</div><footer>{COMMENT_HTML}"),
        (5, "e", f"&#{'9' * 5_000};"),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, "page_id long, url string, html string, text string", rows
        )
    )
    assert collect_sorted_rows(extract_articles(pages_df)) == [
        (None, None, ""),
        (1, "a", ""),
        *[(2, "b", f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}")] * 2,
        (3, "c", "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (4, "d", ""),
        (5, "e", "\ufffd"),
    ]
    assert extract_articles(pages_df.limit(0)).isEmpty()


def test_extracted_text_matches_article_elements_in_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in run_sql("FROM pages ORDER BY page_id", medium_dir)[1]:
        fragments = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_articles(spark, medium_dir)) == expected
