"""Tests that extracted text matches the articles used to generate the pages. All pages are synthetic."""

import html
import random
import re
import tracemalloc
from functools import cache

import pytest

from hearthmart.llm import queries
from hearthmart.llm.markup import Page
from hearthmart.llm.rows import read_table
from hearthmart.llm.tree_matching import TreeAligner
from hearthmart.llm.wrappers import induce_wrappers, with_main_text
from tests.llm.support import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows


def pages(spark, rows):
    return with_clashing_columns(
        make_dataframe(
            spark, "page_id bigint, url string, html string", rows
        ).repartition(3)
    )


def article(number):
    return [
        random_text(1000 * number + part, 30 if part else 5)
        for part in range(2 + number % 5)
    ]


def nameless_page(number):
    """Build a page from plain `div`s, so its template can only be inferred from other pages on the same host."""
    title, *paragraphs = article(number)
    return f"""
        {"<div><ul><li>Now with free delivery</li></ul></div>" * (number % 3 == 0)}
        <div><a href="/">Home</a> <a href="/{number}">{random_text(-number, 2)}</a></div>
        <div><h1>{title}</h1><div>Share this story</div><p>{"<p>".join(paragraphs)}<p>Subscribe today!</div>
        <div><h3>Readers say</h3><p>{random_text(number + 500, 400 if number == 5 else 6)}</p></div>
        <div><p>{random_text(77, 300)}</p></div>"""


def declared_page(number):
    title, *paragraphs = article(number)
    return f"""
        <form><div class="page has-sidebar"><header><h1>The Site</h1></header><div id="cookieNotice">We bake.</div>
        <main><article class="post-{number} tag-social"><header><h1>{title}</h1></header>
        {"".join(f"<section><p>{text}</p></section><div class='ad-slot'>{text[::-1]}</div>" for text in paragraphs)}
        <p hidden>{number}</p><footer>Filed on day {number}</footer></article>
        <section id="comments"><article><p>{random_text(number + 500, 300)}</p></article></section></main>
        <aside>{random_text(number + 900, 20)}</aside></div></form>"""


def table_page(number):
    title, *paragraphs = article(number)
    return f"""
        <h1>{title}</h1><table><tr><td>{random_text(number + 500, 4)}
        <td>{"".join(f"<div class=x>{text}</div>" for text in paragraphs)}<td>Visitor {number}</table>"""


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</B>c<br>d\n\t e&nbsp;f<p>&lt;p&gt; &amp;amp; &#233;&#x1F3E0;",
            ["a bc d e f", "<p> &amp; é🏠"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->yes<!-->!",
            ["yes!"],
        ),
        (
            "<div title='a>b'>1 < 2 > 0<hr>x</span></p></div></div>tail<a href='",
            ["1 < 2 > 0", "x", "tail"],
        ),
        (
            "<ul><li>a<li>b<svg/>c<button>no</button></ul><script>never closed",
            ["a", "bc"],
        ),
        (
            "<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<" * 50_000,
            ["deep", "<" * 50_000],
        ),
    ],
    ids=range(5),
)
def test_extracts_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in Page(markup).root.walk() if node.text] == blocks


def test_tree_alignment_matches_recursive_definition():
    rng = random.Random(1)

    def make_tree(depth):
        return rng.choice("ab"), tuple(
            make_tree(depth - 1) for _ in range(rng.randrange(5) if depth else 0)
        )

    @cache
    def count_matches(left, right):
        if not left or not right:
            return 0
        paired = (
            1 + count_matches(left[0][1], right[0][1])
            if left[0][0] == right[0][0]
            else 0
        )
        return max(
            count_matches(left[1:], right),
            count_matches(left, right[1:]),
            paired + count_matches(left[1:], right[1:]),
        )

    for left, right in ((make_tree(3), make_tree(3)) for _ in range(200)):
        size, pairs = TreeAligner().match(left, right)
        assert size == count_matches((left,), (right,))
        assert size in (
            0,
            1
            + sum(
                count_matches((left[1][i],), (right[1][j],)) for i, j in pairs.items()
            ),
        )


def test_tree_alignment_breaks_ties_by_earliest_match():
    a, b = ("a", ()), ("b", ())
    assert TreeAligner().match(("root", (a, a, a, a)), ("root", (b, a, a)))[1] == {
        0: 1,
        1: 2,
    }
    assert TreeAligner().match(("root", (b, a, a)), ("root", (a, a, a, a)))[1] == {
        1: 0,
        2: 1,
    }


def test_wide_tree_alignment_has_low_peak_memory():
    children = (("div", ()), ("ul", ())) * 1500
    tracemalloc.start()
    size, _ = TreeAligner().match(("body", children), ("body", children[::-1]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == len(children) and peak_bytes < 2_000_000


def test_removes_template_for_each_host(spark):
    layouts = {
        "a.example": nameless_page,
        "b.example": declared_page,
        "c.example": table_page,
    }
    rows = [
        (n, f"https://{host}/{n}", layout(n))
        for host, layout in layouts.items()
        for n in range(1, 21)
    ]
    extracted_df = with_main_text(pages(spark, rows))
    assert_same_rows(
        extracted_df.select("url", "text"),
        [(url, "\n".join(article(n))) for n, url, _ in rows],
    )
    assert_clashing_columns_preserved(extracted_df)


def test_keeps_article_body_regardless_of_css_class(spark):
    def make_page(number, css_class):
        title, *paragraphs = article(number)
        return f"""
            <h1>{title}</h1><div class='{css_class}'><p>{"<p>".join(paragraphs)}</p><div class=ad>Offer {number}</div></div>
            <div class=comments><p>{random_text(number + 500, 20)}</p></div><footer>{random_text(77, 300)}</footer>"""

    css_classes = [
        "entry-content has-comments",
        "post tag-social",
        "story comments-open",
        "notice",
    ]
    rows = [
        (n, f"https://{host}.example/{n}", make_page(n, css_class))
        for host, css_class in enumerate(css_classes)
        for n in range(1, 11)
    ]
    rows += [(1, None, make_page(1, css_class)) for css_class in css_classes[:2]]
    extracted_df = with_main_text(pages(spark, rows))
    assert_same_rows(
        extracted_df.select("url", "text"),
        [(url, "\n".join(article(n))) for n, url, _ in rows],
    )


def test_articles_on_near_duplicate_pages_are_not_treated_as_template(spark):
    rows = [
        (
            n,
            f"https://{page_count}.example/{n}",
            f"{nameless_page(n)}<div>Visitor {3 * n + fetch}</div>",
        )
        for page_count in (8, 200)
        for n in range(10, 10 + page_count)
        for fetch in range(1 if n == 10 else 3)
    ]
    extracted_df = with_main_text(pages(spark, rows))
    assert_same_rows(
        extracted_df.select("url", "text"),
        [(url, "\n".join(article(n))) for n, url, _ in rows],
    )


def test_wrapper_applies_to_new_pages_from_same_host_only(spark):
    wrappers = induce_wrappers(
        pages(
            spark,
            [(n, f"http://a.example/{n}", nameless_page(n)) for n in range(10, 20)],
        )
    )
    new_pages_df = pages(
        spark,
        [
            (1, "HTTPS://user@A.example:8080/x", nameless_page(1)),
            (2, "//b.example", nameless_page(1)),
        ],
    )
    texts = dict(
        collect_rows(with_main_text(new_pages_df, wrappers), "page_id", "text")
    )
    assert texts[1] == "\n".join(article(1)) and random_text(77, 300) in texts[2]


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(n, 5) for n in range(30_000)]
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (3, "http://a.example", "<nav>only a menu</nav>", ""),
        (None, None, "bare text", "bare text"),
        (4, "no url at all", "<div>" * 5000 + "deep", "deep"),
        (
            5,
            "http://long.example",
            "<article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        (
            7,
            "http://busy.example",
            "<p>Short." + "<div class=comment><h1>Re</h1>Yes.</div>" * 20_000,
            "Short.",
        ),
        *[
            (
                6,
                "http://copies.example",
                "<p>One page, many times.",
                "One page, many times.",
            )
        ]
        * 9,
    ]
    extracted_df = with_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        extracted_df.select("page_id", "text"), [(case[0], case[3]) for case in cases]
    )


def test_main_texts_query_extracts_article_from_every_page(spark, large_data_dir):
    def extract_article_text(markup):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = [
        (*row[:2], extract_article_text(row[2]))
        for row in collect_rows(read_table(spark, large_data_dir, "pages"))
    ]
    assert_same_rows(
        queries.main_texts(spark, large_data_dir),
        [(*row, len(row[2])) for row in expected],
    )
