"""Tests for main text extraction on synthetic and sample pages."""

import cProfile
import html
import pstats
import re
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text
from tests.support import (
    assert_same_rows,
    create_df,
    measure_shuffle_bytes,
    read_table_rows,
)
from tillbook.llm.html_blocks import extract_candidate_blocks
from tillbook.llm.main_text import ExtractionConfig, extract_main_text
from tillbook.llm.page_shards import (
    SHARDS_PER_GROUP,
    WordStream,
    map_shards,
    build_page_shards,
    find_recurring_anchors,
    count_pages_per_ngram,
)
from tillbook.llm.queries import page_texts
from tillbook.llm.suffix_array import SharedNgrams, suffix_array
from tillbook.primitives import scratch

HTML_FRAGMENTS = [
    *"< </ > /> <! <![ <!-- --> <? & &# &#x ; = ' p li td h1 a br main script title class=ad".split(),
    " ",
]
COMPLETE_TAGS = (
    "<p>|</P>|<br/>|<div/>|<li>|<h1>|<header>|<article>|</article>|<a href=x/>|</a>|<div CLASS='&#97;d'>|</div>|"
    '<b title="a>b" hidden >|</b>|<script>|<script/>|</SCRIPT >|<style>|</style>|<!-- a-b -->|<!doctype html>|'
    "&amp;|text"
).split("|")


def pages(spark, rows):
    conflicting_columns = dict.fromkeys(("host", "text", "page", "shard"), F.lit("own"))
    return (
        create_df(spark, "page_id long, url string, html string", rows)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def run_extraction(spark, rows, **options):
    return extract_main_text(pages(spark, rows), ExtractionConfig(**options)).select(
        "page_id", "text"
    )


def make_non_semantic_page(day, paragraphs):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    menu = "".join(
        f"<div>{item}</div>" for item in ("Home", "World news", "Sport", "About us")
    )
    footer = f"<div>This page was put together by our editors on day {day} and may not be copied in any form</div>"
    return (
        f"<body>{menu}{''.join(f'<p>{text}</p>' for text in paragraphs)}{footer}</body>"
    )


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 500])
def test_sorts_suffixes_and_counts_shared_ngrams(depth):
    rng = np.random.default_rng(depth)
    streams = [[*rng.integers(0, 2, 60).tolist(), -1 - i] for i in range(4)]
    tokens = [token for stream in streams for token in stream]
    prefixes = [tokens[i : i + depth] for i in range(len(tokens))]
    order, _ = suffix_array(np.array(tokens), depth)
    assert order.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    expected_counts = [
        len({i // 61 for i, other in enumerate(prefixes) if other == prefix})
        for prefix in prefixes
    ]
    ngrams = SharedNgrams(np.array(tokens), np.arange(len(tokens)) // 61, depth)
    assert ngrams.count(np.ones(4, bool)).tolist() == expected_counts


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a&amp;b \n &#233;&nbsp;<b>bo</b>ld<br>next<p>open",
            ["a&b é bold", "next", "open"],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->1 &lt; 2 < 3",
            ["1 < 2 < 3"],
        ),
        (
            "<header>h</header><nav>n</nav><aside>a</aside><form>f</form><p>text</p><footer>f",
            ["text"],
        ),
        (
            "<div id=cookieNotice>c</div><p class='ad top'>a<p>text<div class=reader-comments><p>c</div>",
            ["text"],
        ),
        (
            "<p>out</p><article><header><h1>Title</h1>by me</header><p>text</article>",
            ["Title", "text"],
        ),
        (
            "<main><article>text</article><section id=comments><article>c</article></section></main>",
            ["text"],
        ),
        (
            "<body class=sidebar><form><main class='has-sidebar tag-ads'>text</main></form>",
            ["text"],
        ),
        (
            "<form><div class='page sidebar-left'><h1>Title</h1>the text<p class=ad>buy</div>",
            ["Title", "the text"],
        ),
        ("<div id=header><h1>Site</h1></div><p>the longer text", ["the longer text"]),
        (
            "<h1>Title</h1><div id=comments><h1>Comments</h1>much longer talk</div>",
            ["Title"],
        ),
        pytest.param(
            f"<a name=top>text &#{'9' * 5_000};",
            ["text \N{REPLACEMENT CHARACTER}"],
            id="endless",
        ),
        (
            "<ul><li><a href=x>menu</a><li>see <a href=y>it</a> here</ul>",
            ["see it here"],
        ),
        (
            "<p hidden>h</p><p style='display: none'>h</p></div></b><![bogus]><td>a<td>b",
            ["a", "b"],
        ),
    ],
)
def test_parses_html_into_blocks(page, expected):
    assert [block.text for block in extract_candidate_blocks(page)] == expected


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    )
)
def test_malformed_html_yields_nonempty_normalized_blocks(page):
    assert all(
        block.text and block.text == " ".join(block.text.split())
        for block in extract_candidate_blocks(page)
    )


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(COMPLETE_TAGS), max_size=15),
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=8),
)
def test_malformed_prefix_does_not_affect_parsing(tags, fragments):
    page = "".join(tags + fragments)
    assert extract_candidate_blocks(page) == extract_candidate_blocks(f"</>{page}")


def test_well_formed_html_takes_few_calls_per_tag():
    page = (
        "<!DOCTYPE html><script>1 < 2</script><!-- list -->"
        + '<li><a href="/x">see</a> this text</li>' * 500
    )
    with cProfile.Profile() as profile:
        blocks = extract_candidate_blocks(page)
    assert [block.text for block in blocks] == ["see this text"] * 500
    assert pstats.Stats(profile).total_calls < 25 * page.count("<")


@pytest.mark.parametrize("length", [1, 3])
def test_ngram_hashes_are_equal_iff_tokens_are_equal(length):
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(18)
        for suffix_len in range(18)
        for char in "abé\0"
    ]
    words += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a" * 5_000, "a" * 4_999 + "b"]
    texts = [
        " ".join(words),
        "\n".join(reversed(words)),
        " ".join(words[5:]),
        " ".join(words),
    ]
    stream = WordStream(pa.table({"host": ["a", "a", "a", "b"], "text": texts}), length)
    tokens = stream.tokens().tolist()
    assert len(set(tokens)) == 2 * (len(set(words)) + 1) + len(texts)
    ngrams = [tuple(tokens[i : i + length]) for i in stream.starts]
    hashes = stream.runs.tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@pytest.mark.parametrize(("count", "shard_pages"), [(3, 256), (120, 20)])
def test_removes_boilerplate_repeated_within_host(
    spark, as_on_a_cluster, count, shard_pages
):
    articles = [
        [f"The {generate_text(i, 30)}", generate_text(-i - 1, 3)] for i in range(count)
    ]
    urls = ["https://WWW.news.example:443/", "http://news.example?page="]
    rows = [
        (i, f"{urls[i % 2]}{i}", make_non_semantic_page(i, texts))
        for i, texts in enumerate(articles)
    ]
    other_host_row = (-1, "http://other.example/", make_non_semantic_page(0, ["Lone"]))
    expected = [(i, "\n".join(texts)) for i, texts in enumerate(articles)]
    full_text = "\n".join(
        block.text for block in extract_candidate_blocks(other_host_row[2])
    )
    assert_same_rows(
        run_extraction(spark, [*rows, other_host_row], shard_pages=shard_pages),
        [*expected, (-1, full_text)],
    )


def test_detects_multiple_templates_per_host(spark):
    texts = [generate_text(i, 40) for i in range(20)]
    rows = [
        (
            i,
            f"http://a.example/{i}",
            f"<p>{generate_text(f'section {i % 4}', 12)}<p>{texts[i]}",
        )
        for i in range(20)
    ]
    assert_same_rows(run_extraction(spark, rows), list(enumerate(texts)))


@pytest.mark.parametrize(
    "shards",
    [{}, {"shard_pages": 1}, {"shard_pages": 7}, {"shard_bytes": 1_000}],
    ids=str,
)
def test_host_boilerplate_detection_is_independent_of_sharding(
    spark, as_on_a_cluster, shards
):
    notice = generate_text("notice", 12)
    passage = generate_text("passage", 12)
    story = generate_text("story", 60)
    # Of 40 distinct pages, 8 contain the notice, 7 the passage, and 9 are near duplicates. Exact duplicates count once.
    texts = [generate_text(i, 30) for i in range(24)] + [
        f"{passage}\n{generate_text(i, 30)}" for i in range(24, 31)
    ]
    texts += [f"{story} {suffix}" for suffix in range(9)]
    bodies = [f"{notice}\n{text}" if i < 8 else text for i, text in enumerate(texts)]
    text_indices = [*range(40), *[0, 10, 24] * 4]
    rows = [
        (i, f"http://a.example/{i}", bodies[text_index].replace("\n", "<p>"))
        for i, text_index in enumerate(text_indices)
    ]
    rows += [
        (
            -i,
            f"http://b.example/{i}",
            f"<article>{generate_text(i, 30)}<p>{passage}</article>",
        )
        for i in range(1, 6)
    ]
    expected = [(i, texts[text_index]) for i, text_index in enumerate(text_indices)] + [
        (-i, generate_text(i, 30)) for i in range(1, 6)
    ]
    assert_same_rows(run_extraction(spark, rows, **shards), expected)


def test_removes_section_templates_and_article_boilerplate_on_large_hosts(spark):
    texts = [generate_text(i, 30) for i in range(3_000)]
    boilerplate = generate_text("plea", 12)
    menus, footers = (
        [generate_text(f"{part} {section}", 12) for section in range(20)]
        for part in ("menu", "footer")
    )
    bodies = [
        f"<div>{menus[i % 20]}</div><p>{text}</p><div>{footers[i % 20]}</div>"
        for i, text in enumerate(texts)
    ]
    near_duplicates = [
        f"{generate_text('story', 60)} {suffix}" for suffix in range(100)
    ]
    articles = [
        f"<article><p>{text}<p>{boilerplate * (i % 2)}</article>"
        for i, text in enumerate(texts[:200])
    ]
    rows = [("http://a.example/", body) for body in bodies + near_duplicates]
    rows += [("http://b.example/", article) for article in articles]
    actual = run_extraction(spark, [(i, *row) for i, row in enumerate(rows)])
    assert_same_rows(actual, list(enumerate(texts + near_duplicates + texts[:200])))


def test_removes_inline_boilerplate_but_keeps_duplicates_and_quotes(spark):
    boilerplate = "Please support our work with a small gift every month"
    quote = generate_text("quote", 60)
    texts = (
        [generate_text(i, 50) for i in range(8)]
        + [generate_text(0, 50)] * 30
        + [f"{quote} {suffix}" for suffix in "abcd"]
    )
    rows = [
        (i, f"http://a.example/{i}", f"<article><p>{text} {boilerplate}</article>")
        for i, text in enumerate(texts)
    ]
    assert_same_rows(run_extraction(spark, rows), list(enumerate(texts)))


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_article_on_host_of_near_duplicates(spark, tag):
    words = generate_text("article", 300).split()
    texts = [
        " ".join([*words[: 7 * i], "edited", *words[7 * i + 1 :]]) for i in range(40)
    ] + [generate_text("other", 50)]
    rows = [
        (i, f"http://a.example/{i}", f"<{tag}>{text}") for i, text in enumerate(texts)
    ]
    assert_same_rows(run_extraction(spark, rows), list(enumerate(texts)))


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    page = f"<p>{generate_text(1, 30)}"
    rows = [
        (1, "http://a.example/", None),
        (2, "http://a.example/", ""),
        (3, "http://a.example/", "<nav>only</nav>"),
    ]
    rows += [
        (None, None, page),
        (5, None, f"{page} too"),
        (6, "::", "<div>" * 5_000 + "deep"),
    ]
    rows += [(7, "http://b.example/", page)] * 2 + [
        (7, "http://b.example/long", long_text)
    ]
    texts = [
        "",
        "",
        "",
        page[3:],
        f"{page[3:]} too",
        "deep",
        page[3:],
        page[3:],
        long_text,
    ]
    assert_same_rows(
        run_extraction(spark, rows),
        [(row[0], text) for row, text in zip(rows, texts, strict=True)],
    )
    assert_same_rows(
        run_extraction(spark, rows[:4]), [(1, ""), (2, ""), (3, ""), (None, page[3:])]
    )
    assert run_extraction(spark, []).count() == 0


def test_joining_detection_results_does_not_shuffle_page_text(spark, as_on_a_cluster):
    texts = [generate_text(i, 2_000) for i in range(100)]
    rows = [
        (i, f"http://a.example/{i}", make_non_semantic_page(i, [text]))
        for i, text in enumerate(texts)
    ]
    rows += [rows[0], (None, None, None), (None, "http://a.example/", "")]
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, run_extraction(spark, rows, shard_pages=10).collect
    )
    assert_same_rows(actual, [*enumerate(texts), (0, texts[0]), (None, ""), (None, "")])
    assert shuffle_bytes < sum(map(len, texts)) / 20


def test_ngrams_unique_to_one_shard_are_not_shuffled(
    spark, as_on_a_cluster, monkeypatch
):
    texts = [generate_text(i, 10_000) for i in range(40)]
    rows = [
        (i, f"http://a.example/{i}", make_non_semantic_page(i, [text]))
        for i, text in enumerate(texts)
    ]
    materialized = scratch.materialize(pages(spark, rows))
    # Disable eager cleanup of shuffle files so they can be measured.
    monkeypatch.setattr(scratch, "sparing_disk", nullcontext)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: extract_main_text(materialized).select("page_id", "text").collect(),
    )
    assert_same_rows(actual, list(enumerate(texts)))
    assert shuffle_bytes < 3 * 40 * 10_000


@pytest.mark.parametrize(
    ("length", "own_words"), [(1, 20), (2, 200), (3, 20), (8, 200), (8, 0), (21, 40)]
)
def test_anchor_filtering_counts_all_recurring_ngrams(
    spark, as_on_a_cluster, length, own_words
):
    # Pages share passages just below, at and just above the n-gram length; some pages are duplicates or too short.
    texts = [
        f"{generate_text(i, own_words)} {generate_text(f'passage {i % 5}', length - 1 + i % 4)}".strip()
        for i in range(30)
    ]
    texts += [texts[1], texts[1], "short"]
    rows = [("a.example", text) for text in texts] + [("", texts[2]), ("a.example", "")]
    shards = build_page_shards(
        create_df(spark, "host string, text string", rows).repartition(2), 4, 1 << 20
    )
    anchors = find_recurring_anchors(shards, length)

    def compute_page_counts(shard, anchors, totals):
        stream = WordStream(shard, length)
        local_counts = SharedNgrams(stream.tokens(), stream.page, length).count(
            np.ones(len(stream.rows), bool)
        )
        source_texts = shard["text"].take(stream.rows[stream.page[stream.starts]])
        return pa.table(
            {
                "text": source_texts,
                "pages": stream.totals(local_counts[stream.starts], anchors, totals),
            }
        )

    def extract_ngrams(text):
        tokens = [*text.split(), ""]
        return [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]

    actual = map_shards(
        shards,
        [anchors, count_pages_per_ngram(shards, anchors, length)],
        compute_page_counts,
        "text string, pages long",
    )
    expected = Counter(ngram for text in texts for ngram in set(extract_ngrams(text)))
    assert_same_rows(
        actual,
        [(text, expected[ngram]) for text in texts for ngram in extract_ngrams(text)],
    )


def test_handles_edge_case_pages_in_single_page_shards(spark, as_on_a_cluster):
    texts = [generate_text(i, 30) for i in range(3)]
    rows = [
        (1, "http://a.example/", make_non_semantic_page(i, [text]))
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (None, None, None),
        (2, "http://a.example/", ""),
        (3, "http://a.example/", "short"),
    ]
    rows += [(None, "http://b.example/", texts[0])]
    expected = [(1, text) for text in [*texts, texts[0]]] + [
        (None, ""),
        (2, ""),
        (3, "short"),
        (None, texts[0]),
    ]
    assert_same_rows(run_extraction(spark, rows, shard_pages=1), expected)


def test_sharding_bounds_group_size_and_leaves_catalog_unchanged(spark):
    texts = create_df(
        spark,
        "host string, text string",
        [("a.example", generate_text(i, 10)) for i in range(200)],
    )
    tables_before = spark.catalog.listTables()
    shards = build_page_shards(texts.repartition(1), shard_pages=1, shard_bytes=1_000)
    assert spark.catalog.listTables() == tables_before
    assert shards.count() == 200
    assert len(shards.inputFiles()) <= 16
    assert (
        max(group["count"] for group in shards.groupBy("pile").count().collect())
        <= SHARDS_PER_GROUP
    )


def test_query_extracts_full_article_from_each_sample_page(spark, large_tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    texts = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(large_tables, "pages")
    ]
    assert_same_rows(
        page_texts(spark, large_tables), [(*row, len(row[2]), 0) for row in texts]
    )
