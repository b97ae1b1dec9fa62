"""Tests that articles are extracted in full and without boilerplate. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm import queries
from rainledger.llm.html_blocks import page_blocks
from rainledger.llm.main_text import extract_main_text, suffix_array
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt;\n c&nbsp;d<p>e<b>f</b> <i>g</i><br>h",
            ["a & b! <p> c d", "ef g h"],
        ),
        (
            "<title>t</title><script>x='<p>'</script><style>p{}</style><!-- <p>c -->text",
            ["text"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>x",
            ["a"],
        ),
        (
            "<div>x</div><article><header><h1>T</h1>by me</header><p>a</article>y",
            ["T", "a"],
        ),
        (
            "<main><p>a<div class='ad-box'>x</div><p>b<div id=userComments><p>c</div></main>",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar'><main><p>a</main><div class=sidebar>s</div></div>",
            ["a"],
        ),
        (
            "<div class=x><h1>T</h1><p>aaa<p>bbb</div><div class=y><p>nice</div>",
            ["T", "aaa", "bbb"],
        ),
        (
            "<div class=x><h1>T</h1><p>aaa<p>bbb</div><div class=x><p>c</div>",
            ["T", "aaa", "bbb", "c"],
        ),
        (
            "<article class='tag-social'><h1>T</h1></article><footer>a long footer",
            ["T"],
        ),
        ("<form><h1>Title</h1><p>all of it</p></form>", ["Title", "all of it"]),
        (
            "<ul><li><a href=/>Home<li><a href=/a>About</ul><p>see <a>this</a> page",
            ["see this page"],
        ),
        (
            "<p title='a>b'>a<span hidden>x</span></p><p style='display: none'>y</p></div>",
            ["a"],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>1 < 2 <p",
            [*"abcd", "1 < 2"],
        ),
    ],
)
def test_markup_rules(page, expected):
    assert [block.text for block in page_blocks(page)[0]] == expected


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& a", "<p>", "</p>", "<li>", "<!--", "<script>", "<svg/>"]
        )
    )
)
def test_parser_tolerates_malformed_html(parts):
    assert all(block.text.strip() for block in page_blocks("".join(parts))[0])


@given(st.lists(st.integers(0, 2), min_size=1), st.integers(1, 9))
def test_suffix_array_sorts_and_ranks_prefixes(tokens, depth):
    order, ranks = suffix_array(np.array(tokens), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert prefixes == sorted(prefixes)
    assert list(ranks) == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 21, 1500])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    boilerplate = prose(100, 25)
    quotation = prose(101, 30)
    articles = [
        ["Summary", prose(n, 40), *[quotation] * (n % 5 == 0)] for n in range(20)
    ]
    articles.append(articles[1])
    rows = [
        (
            n,
            f"https://Site.example:80/{n}",
            f"<div><p>{boilerplate} visitor {n}</p></div><div>{''.join(f'<p>{p}</p>' for p in article)}"
            "</div><div>Share</div>",
        )
        for n, article in enumerate(articles)
    ]
    articles.append([boilerplate])
    rows.append((21, "https://other.example/", f"<p>{boilerplate}</p>"))
    result_df = extract_main_text(
        spark.createDataFrame(rows, PAGES_SCHEMA), shard_bytes=shard_bytes
    )
    assert_rows_equal(
        result_df.select("page_id", "text"), enumerate(map("\n\n".join, articles))
    )


def test_handles_edge_case_rows(spark):
    text, long_text = prose(1, 50), prose(2, 80_000)
    duplicates = [(3, "http://a.example/", f"<p>{text}</p>")] * 5
    rows = [
        (None, None, None),
        (1, "::", ""),
        (2, None, "<div>" * 5000 + long_text),
        *duplicates,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    )
    expected = [
        (None, None, ""),
        (1, "::", ""),
        (2, None, long_text),
        *[(3, duplicates[0][1], text)] * 5,
    ]
    assert_rows_equal(result_df, expected)
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()


def test_query_parses_generated_pages_once(spark, generated_dir):
    expected = []
    for page in pq.read_table(f"{generated_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(raw).split()) for raw in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_texts(spark, generated_dir)
    assert_rows_equal(result_df, expected)
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("MapInArrow")
        == 1
    )
