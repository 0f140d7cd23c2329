import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabmill.llm.html_blocks import BlockRole, extract_page_blocks
from tabmill.llm.main_text import (
    ExtractionSettings,
    extract_main_text,
    build_suffix_array,
)
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.tables import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def extract(table):
    def extract_texts(rows, **settings):
        pages = with_conflicting_columns(table(PAGE_SCHEMA, rows))
        return [
            row[2]
            for row in collect_sorted_rows(
                extract_main_text(pages, ExtractionSettings(**settings))
            )
        ]

    return extract_texts


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 11))
def test_suffix_array_matches_naive_sort(tokens, depth):
    order, ranks = build_suffix_array(np.array(tokens, int), depth)
    prefixes = [tuple(tokens[i : i + depth]) for i in range(len(tokens))]
    assert order.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefixes[i]) + 1 for i in order
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a &amp;\n b&#233;<b>c</b>&nbsp;<p> d<br>e", ["a & béc", "d", "e"]),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style>yes<!-- no -->',
            ["yes"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><footer>f</footer>",
            ["text"],
        ),
        (
            '<p>out<main>m<article><h1>T</h1><p><a href="/">in</a></article></main>',
            ["T", "in"],
        ),
        (
            '<article><p>a<div id="comments"><article>c</div><form>f</form><p>b',
            ["a", "b"],
        ),
        (
            '<div class="has-sidebar"><p>a <span class="ad">buy</span>b<p hidden>c</div>',
            ["a b"],
        ),
        (
            '<ul><li><a href="/">Home</a><li><a href="x">Up</a></ul><p>words</p></b></i>',
            ["words"],
        ),
        (
            "<article>a longer teaser</article><article><h1>T</h1>a<article>reply",
            ["T", "a"],
        ),
        (
            '<form><div id="header">s</div><h1>T</h1><p>a<div class="ad">b</div></form>',
            ["T", "a"],
        ),
        (
            "<div class=x><h1>T</h1>a</div><div class=x>b</div><div class=y>c</div>",
            ["T", "a", "b"],
        ),
    ],
)
def test_markup_rules_separate_content_from_boilerplate(html, expected):
    assert [
        block.text
        for block in extract_page_blocks(html)
        if block.role != BlockRole.FURNITURE
    ] == expected


def make_non_semantic_page(i):
    advert = generate_text(f"advert{i % 7}", 9)
    notice = generate_text("notice", 200)
    article = f"<div><h1>Title {i}</h1><p>{generate_text(i)}</p><p>The end.</p></div>"
    return f"<div>Home</div><div>News</div><div>Shop</div><div>{advert}</div>{article}<p>{notice}"


@pytest.mark.parametrize("slice_pages", [256, 4])
def test_removes_unmarked_boilerplate_regardless_of_slice_size(extract, slice_pages):
    rows = [
        (i, f"https://A.example:{i}/x", make_non_semantic_page(i)) for i in range(40)
    ]
    other_host_row = (
        40,
        "https://b.example/",
        f"<p>{generate_text('notice', 200)}<p>{generate_text('notice', 200)}",
    )
    *texts, other_host_text = extract([*rows, other_host_row], slice_pages=slice_pages)
    assert texts == [f"Title {i}\n{generate_text(i)}" for i in range(40)]
    assert other_host_text == "\n".join([generate_text("notice", 200)] * 2)


def test_keeps_text_shared_by_few_pages_and_removes_template(extract):
    articles = [
        f"{generate_text(i // 2)}\n{generate_text('quote' if i < 6 else -i)}"
        for i in range(12)
    ]
    bodies = [
        f"<article><p>{text}<p>{generate_text('plea')}".replace("\n", "<p>")
        for text in articles
    ]
    assert (
        extract([(i, "http://a.example", body) for i, body in enumerate(bodies)])
        == articles
    )


def test_handles_edge_case_pages(extract):
    long_text = generate_text("long", 100_000)
    rows = [
        (None, None, "<p>no name"),
        (1, "x", None),
        (2, "//a.example", ""),
        (3, "", "<nav>n"),
    ]
    rows += [(4, "http://b.example", f"{'<div>' * 5000}{long_text}")]
    rows += [(5, "http://c.example", f"<p>{generate_text(5)}")] * 6
    assert extract(rows) == ["no name", "", "", "", long_text, *[generate_text(5)] * 6]
    assert extract([]) == []
