import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import find_plan_nodes, prose, read_rows, table, sort_rows
from wattledger.llm import queries
from wattledger.llm.html_lines import extract_content_lines
from wattledger.llm.page_differencing import lcs_indices, extract_main_text


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        f"Welcome to {section}",
        "We use biscuits.",
        *paragraphs,
        f"More from {section}",
        "Imprint",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_texts_by_page(spark, rows):
    return dict(
        extract_main_text(table(spark, "pages", rows))
        .select("page_id", "text")
        .collect()
    )


@given(
    st.lists(st.sampled_from("abcde"), max_size=25),
    st.lists(st.sampled_from("abcdf"), max_size=25),
)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths = lcs_lengths[:]
        for i, right_line in enumerate(right, 1):
            lcs_lengths[i] = (
                prev_lengths[i - 1] + 1
                if left_line == right_line
                else max(prev_lengths[i], lcs_lengths[i - 1])
            )
    indices = sorted(lcs_indices(left, right))
    remaining = iter(right)
    assert len(indices) == lcs_lengths[-1] and all(
        left[i] in remaining for i in indices
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;lt; &#233;\n\t b<p> <p>c<b>d</b> e<br>f",
            ["a &lt; é b", "cd e", "f"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c -->text',
            ["text"],
        ),
        (
            "<header>site</header><main><header><h1>title</h1></header>body</main>end",
            ["title", "body"],
        ),
        (
            "<article><p>a<aside>b</aside><form>c</form><div id=comments><p>d</div><p>e",
            ["a", "e"],
        ),
        (
            "<article>a</article><section class=comment-list><article>b</article></section>",
            ["a"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">a</div><p hidden>b<p class="ad top">c<p>d',
            ["a", "d"],
        ),
        ("<ul><li><a>Home</a><li class=share>x<li>see <a>this</a></ul>", ["see this"]),
        ("</div></p>a < b <![ broken]> c", ["a < b c"]),
        (
            "<form><div class=sidebar-layout><main><p>a &#" + "9" * 5000 + ";</main>b",
            ["a \ufffd"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_content_lines_from_html(page, expected):
    assert [line.text for line in extract_content_lines(page)] == expected


def test_removes_section_specific_boilerplate(spark):
    sections = ["news", "shop", "sport"]
    rows = [
        (
            n,
            f"https://big.example/{sections[n % 3]}/{n}",
            make_non_semantic_page(sections[n % 3], prose(n, 12), f"p{n}"),
        )
        for n in range(600)
    ]
    assert extract_texts_by_page(spark, rows) == {
        n: f"{prose(n, 12)}\np{n}" for n in range(600)
    }


def test_preserves_text_shared_by_duplicates_other_hosts_or_article_paragraphs(spark):
    article_template = (
        "<article><p>Same in both.</p><p>{}</p><div>Print this</div></article>"
    )
    rows = [
        (1, "http://a.example/x", "<p>alone</p><p>shared across hosts</p>"),
        (2, "http://b.example/x", "<p>twice</p><p>shared across hosts</p>"),
        (3, "http://B.example:80/x?again", "<p>twice</p><p>shared across hosts</p>"),
        (4, "http://c.example/1", article_template.format("first story")),
        (5, "https://c.example/2#top", article_template.format("second story")),
    ]
    assert extract_texts_by_page(spark, rows) == {
        1: "alone\nshared across hosts",
        2: "twice\nshared across hosts",
        3: "twice\nshared across hosts",
        4: "Same in both.\nfirst story",
        5: "Same in both.\nsecond story",
    }


@pytest.mark.parametrize(("count", "different"), [(5, 0), (400, 0), (400, 399)])
def test_consecutive_duplicates_are_compared_with_nearest_distinct_page(
    spark, count, different
):
    articles = {n: prose(int(n == different), 20) for n in range(count)}
    rows = [
        (n, f"http://a.example/{n:03}", make_non_semantic_page("a", text))
        for n, text in articles.items()
    ]
    assert extract_texts_by_page(spark, rows) == articles


def test_removes_only_boilerplate_from_near_duplicates_and_duplicate_rows(spark):
    articles = {n: [prose(1, 100), f"seen {n}"] for n in range(4)} | {
        4: [prose(2, 100)]
    }
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page("a", *articles[n]))
        for n in [0, 1, 1, 1, 2, 3, 4]
    ]
    result = (
        extract_main_text(table(spark, "pages", rows))
        .select("page_id", "text")
        .collect()
    )
    assert sort_rows(result) == sort_rows(
        (n, "\n".join(articles[n])) for n, _, _ in rows
    )
    assert all(
        prose(1, 100) in text
        for text in extract_texts_by_page(spark, rows[:-1]).values()
    )


def test_removes_long_boilerplate_from_short_article(spark):
    menu = [f"Department {n}" for n in range(300)]
    articles = {0: prose(0, 8), 1: prose(1, 8), 2: "Closed.", 3: prose(3, 200)}
    rows = [
        (
            n,
            f"http://{n // 2}.example/{n}",
            make_non_semantic_page("a", *menu, articles[n]),
        )
        for n in articles
    ]
    assert extract_texts_by_page(spark, rows) == articles


def test_edge_case_rows_each_produce_one_output_row(spark):
    long_page_lines = [f"line {n}" for n in range(20_000)]
    rows = [
        (1, None, "<p>a"),
        (None, "", "<p>b"),
        (2, "x", None),
        (3, "x", ""),
        (4, "x", "c"),
        (4, "x", "c"),
    ]
    rows += [
        (5, "y/1", make_non_semantic_page("y", *long_page_lines)),
        (6, "y/2", make_non_semantic_page("y", "a short one")),
    ]
    result = (
        extract_main_text(table(spark, "pages", rows))
        .select("page_id", "text")
        .collect()
    )
    expected = [
        (1, "a"),
        (None, "b"),
        (2, ""),
        (3, ""),
        (4, "c"),
        (4, "c"),
        (6, "a short one"),
    ]
    assert sort_rows(result) == sort_rows([*expected, (5, "\n".join(long_page_lines))])
    assert extract_texts_by_page(spark, []) == {}


def test_extracts_articles_from_sample_pages_with_one_shuffle(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )

    result = queries.page_texts(spark, medium_dir).drop("shared_lines")
    assert find_plan_nodes(result, "Exchange|Python") == [
        "ArrowEvalPython",
        "Exchange",
        "ArrowEvalPython",
    ]
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in read_rows(medium_dir, "pages")
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)
