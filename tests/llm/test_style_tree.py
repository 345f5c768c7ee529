"""Tests for main text extraction from web pages. All sites and pages are synthetic."""

import math
import random

import pytest

from ledgermill.llm.html_blocks import Page
from ledgermill.llm.main_text import get_main_text
from ledgermill.llm.style_tree import extract_main_text, build_style_tree
from tests.llm.support import (
    collect_by_id,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
BODY = "<h1>Title</h1><p>The story itself.</p>"
REPLY = "<div><b>Kim</b><p>I do not agree at all.</div>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        ("<p>a&amp;b &#233;&#x41; &amp;lt; &lt;i&gt;</p>", "a&b éA &lt; <i>"),
        (
            "<P>un<B>bro</B>ken<br>line\n\t two<p>next<ul><li>x<li>y</ul>",
            "unbroken line two next x y",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>a',
            "a",
        ),
        (
            '<p title="a > b">a</i></div><span style="display: none">b</span><p hidden>c<p>d',
            "a d",
        ),
        ("<p>a<script>never closed", "a"),
        ("<p>a<!-- never closed", "a"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("<nav>Home</nav><div class=ad>Buy</div><footer>Legal</footer>", ""),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>a</article>",
            "T a",
        ),
        (
            '<article><p>See <a href="/x">this report</a>.<p>It says so.',
            "See this report. It says so.",
        ),
    ],
)
def test_extracts_text_from_html(html, text):
    assert get_main_text(Page(html), ()) == text


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="cookieNotice">We use cookies.</div><div>{BODY}</div><aside>More</aside>',
        f'<form><div class="page has-sidebar">{BODY}<button>Send</button></div></form>',
        f'<div class="sidebar-left"><div>{BODY}<form><label>Name</label></form></div></div>',
        f'<div><a href="/">Home</a> | <a href="/a">About</a></div><div>{BODY}</div>',
        f'<main>{BODY}<div id="comments"><article><p>{"A long reply. " * 9}</article></div></main>',
        f'<article>{BODY}<section><article><p>{"A long reply. " * 9}</article></section></article>',
        f'<header><h1>Site</h1><p>{"Our motto. " * 9}</header><div>{BODY}</div>',
        f'<div id="header"><h1>Site</h1></div><div>{BODY}</div><div><p>Nice one!</div>',
        f"<div>{BODY}</div><div><h3>3 replies</h3>{REPLY * 3}</div>",
        '<form class="sidebar"><h2>Title</h2><div>The story<br><br>itself.</div></form>',
        "<main><h1>Title</h1><article>The story itself.</article><div>Elsewhere</div></main>",
        "<div class=t><h1>Title</h1>The story</div><div>Buy!</div><div class=t>itself.</div>",
    ],
)
def test_removes_boilerplate_around_article(html):
    assert get_main_text(Page(html), ()) == "Title The story itself."


def test_handles_very_long_class_names_and_character_references():
    html = f'<div class="{"a-" * 100_000}">x &#{"1" * 5000};</div><p>and more'
    assert get_main_text(Page(html), ()) == "x \N{REPLACEMENT CHARACTER} and more"


def test_preserves_short_article_next_to_long_menu():
    article = random_sentence(random.Random(1), 15)
    html = f"<div><ul>{'<li><a href=/>A section</a>' * 40}</ul><p>{article}</p></div>"
    assert (
        get_main_text(Page(f"{html}<footer>{'Legal. ' * 40}</footer>"), ()) == article
    )


def unlabelled_page(rng, article, notices):
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in article)
    return (
        f"<div><div>Welcome to the finest site on the web.</div><div>{rng.choice(notices)}</div>"
        f"<div>{paragraphs}<div>Tell your friends about us.</div></div>"
        f"<div><p>We were founded long ago.</p><p>Page made in {rng.random()} s.</p></div></div>"
    )


def test_learns_template_per_host(spark, any_size):
    rng = random.Random(1)
    notices = [random_sentence(rng, 30) for _ in range(2)]
    articles = [
        [*(random_sentence(rng, 20) for _ in range(1 + n % 3)), "A shared ending."]
        for n in range(30)
    ]
    pages = [unlabelled_page(rng, article, notices) for article in articles]
    rows = [(n, f"https://News.example:80/{n}", page) for n, page in enumerate(pages)]
    rows.append((30, "https://other.example/", rows[0][2]))
    results_by_id = collect_by_id(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert [results_by_id[n].text for n in range(30)] == [
        " ".join(article) for article in articles
    ]
    assert results_by_id[30].text.startswith("Welcome")


@pytest.mark.parametrize("n_sections", [30, 400])
def test_learns_all_templates_for_host_with_many_layouts(spark, any_size, n_sections):
    rng = random.Random(3)
    rows, expected = [], []
    for n in range(3 * n_sections):
        article = [random_sentence(rng, 20), random_sentence(rng, 20)]
        page = unlabelled_page(rng, article, ["This section is closed on Sundays."])
        section = f'<div class="{"x" * (1 + n // 60)}"><div class="{"y" * (1 + n // 3 % 20)}">'
        rows.append((n, "//big.example/", f"{section}{page}</div></div>"))
        expected.append((n, " ".join(article)))
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows))
    assert_same_rows(result_df.select("page_id", "text"), expected)


def test_learns_template_under_deeply_nested_unclosed_tags(spark):
    rng = random.Random(4)
    articles = [random_sentence(rng, 40) for _ in range(3)]
    pages = [
        "<div>" * 3000 + unlabelled_page(rng, [text], ["A notice."])
        for text in articles
    ]
    result_df = extract_main_text(
        table(spark, PAGES_SCHEMA, [(0, "//deep/", page) for page in pages])
    )
    assert_same_rows(result_df.select("text"), [(text,) for text in articles])


def test_preserves_data_tables_and_strips_layout_table_boilerplate(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for n in range(6):
        article = random_sentence(rng, 20)
        data_table = f"<table><tr><th>Team<th>Goals<tr><td>Home<td>{n}<tr><td>Away<td>{9 - n}</table>"
        layout_table = f"<table><tr><td>Our motto.<td><p>{article}</p>{data_table}<td>Our address.</table>"
        rows += [
            (n, "//a/", f"<article><p>{article}</p>{data_table}</article>"),
            (n, "//b/", layout_table),
        ]
        expected += [(n, f"{article} Team Goals Home {n} Away {9 - n}")] * 2
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows))
    assert_same_rows(result_df.select("page_id", "text"), expected)


def test_computes_node_entropies_for_small_site(spark):
    bodies = ["<p>a", "<p>a", "<p>b<h2>x", "<p>c<h2>x"]
    nodes_df = build_style_tree(
        table(spark, PAGES_SCHEMA, [(0, "//h/", body) for body in bodies])
    )
    columns = "depth", "n_pages", "n_styles", "presentation", "content"
    result_df = nodes_df.filter("depth > 0").select(*columns)
    assert_same_rows(
        result_df, [(1, 4, 1, 0.0, 1 - 0.5 * math.log(2, 4)), (1, 2, 1, 0.0, 0.0)]
    )
    assert nodes_df.filter("depth = 0").first().presentation == pytest.approx(0.5)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "http://a.example/", None),
        (2, None, BODY),
        (None, "no url", "<div>" * 50_000 + "deep"),
        (3, "http://long.example/", "<p>word</p>" * 50_000),
        *[(4, "http://copies.example/", f"<div>{BODY}</div><footer>Legal</footer>")]
        * 3,
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "text", "host", "noise"
    )
    expected_texts = [
        "",
        "deep",
        " ".join(["word"] * 50_000),
        *["Title The story itself."] * 4,
    ]
    assert_same_rows(
        extract_main_text(pages_df).select("text", "host"),
        [(t, "mine") for t in expected_texts],
    )
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
