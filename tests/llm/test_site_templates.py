"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_rows
from tillbook.llm.html_blocks import parse_html
from tillbook.llm.queries import page_texts
from tillbook.llm.site_templates import extract_main_text
from tillbook.llm.tables import read_corpus_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_TEXT = prose("story", 60)
HTML_FRAGMENTS = "<p> </p> <nav> </div> <a <![ <!-- &#xD800; & > x </ <h1/>".split()


def extract_texts(spark, pages: list[tuple]) -> list[tuple]:
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages))
    return collect_rows(extract_main_text(pages_df), "page_id", "text")


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp; b&#33; &lt;i&gt;\n\t<b>c</b>d<br>e </p>", ["a & b! <i> cd e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            ["text"],
        ),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>five",
            "one two three four five".split(),
        ),
        (
            "<header>a</header><nav>b</nav><p>c<aside>d</aside><form>e</form><footer>f",
            ["c"],
        ),
        ("x<article><header><h1>A</h1></header><p><a>B</a></p></article>y", ["A", "B"]),
        (
            "<main><h1>A</h1>x<article>B<div id=comments><article>c</article></div>",
            ["A", "B"],
        ),
        (
            "<div class='top-ad'>a</div><div class='read has-sidebar'>b</div><p hidden>c",
            ["b"],
        ),
        (
            "<p role=navigation>a<p style='display: none'>b<p>c<button>d</button> e",
            ["c e"],
        ),
        (
            "<div><a>Home</a> | <a>About</a></div><p>See <a>this</a> page</p>",
            ["See this page"],
        ),
        (
            "<h2 id=social-life>A</h2><pre><span class=comment>b</span></pre>",
            ["A", "b"],
        ),
        (
            f"<form><div class=header><h1>Site</h1></div><h1>A</h1><p>{ARTICLE_TEXT}</form>",
            ["A", ARTICLE_TEXT],
        ),
        ("<nav>never closed<main>text", ["text"]),
        pytest.param(
            f"a<![ x>&#{'9' * 5000};{'<a ' * 50_000}", ["a\ufffd"], id="hostile"
        ),
        pytest.param("<div>" * 50_000 + "deep", ["deep"], id="deeply nested"),
    ],
)
def test_parse_html_extracts_content_blocks(markup, blocks):
    assert [text for _, text in parse_html(markup)[0]] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parse_html_tolerates_malformed_markup(fragments):
    blocks, _ = parse_html("".join(fragments))
    assert all(text.encode() for _, text in blocks)


def test_removes_repeated_subtrees_per_host(spark):
    banner = "<div><p>Welcome to our site</p><p>Open <b>daily</b></p></div>"
    articles = [[prose(n, 20), *["A much quoted line"] * (n < 5)] for n in range(20)]
    markup = [
        banner + "".join(f"<p>{line}</p>" for line in article) for article in articles
    ]
    pages = [(n, f"http://big.test/{n}", page) for n, page in enumerate(markup)]
    pages += [
        (20 + n, "http://small.test/" if n < 3 else None, markup[n]) for n in range(9)
    ]
    articles_with_banner = [
        ["Welcome to our site", "Open daily", *article] for article in articles[:9]
    ]
    assert extract_texts(spark, pages) == list(
        enumerate(map("\n\n".join, articles + articles_with_banner))
    )


def test_removes_only_sitewide_boilerplate_from_articles_despite_duplicate_pages(spark):
    articles = [[prose(n, 20), *["A common licence"] * (n < 7)] for n in range(10)]
    articles += articles[:1] * 200
    pages = [
        (
            n,
            "http://a.test/",
            f"<article><p>{'<p>'.join(article)}<div>Follow us</div></article>",
        )
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == list(enumerate(map("\n\n".join, articles)))


def test_edge_case_pages_return_one_row_each(spark):
    paragraphs = [prose(n, 10) for n in range(30_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>x", "x"),
        (3, "y", "y"),
        (3, "y", "y"),
    ]
    cases += [(4, "<p>".join(paragraphs), "\n\n".join(paragraphs))]
    pages = [(page_id, "http://a.test/", markup) for page_id, markup, _ in cases]
    assert extract_texts(spark, pages) == sort_rows(
        (page_id, text) for page_id, _, text in cases
    )
    assert extract_texts(spark, []) == []


def test_sample_page_texts_match_article_content(spark, sample_dir):
    def extract_article(markup: str) -> str:
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = collect_rows(read_corpus_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, text := extract_article(markup), len(text))
        for page_id, url, markup in pages
    ]
    assert (
        collect_rows(page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars")
        == expected
    )
