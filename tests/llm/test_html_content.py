"""Test main-text extraction on handwritten pages and its accuracy on held-out sample pages."""

from __future__ import annotations

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from stayledger.llm import queries
from stayledger.llm.html_content import find_max_subarray, extract_text, fit_weights
from tests.llm.corpus import to_sorted_tuples, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 90)

# Pairs of synthetic HTML and expected main text.
CASES = [
    (None, ""),
    ("", ""),
    ("just  text", "just text"),
    (f"<nav>{MENU_HTML}</nav><footer>{CHATTER}</footer>", ""),
    (
        "<article><h1>A &amp; B</h1><p>x&lt;y&#33; <b>bo</b>ld\n\tz<p>1 < 2</article>",
        "A & B\nx<y! bold z\n1 < 2",
    ),
    (
        "<title>T</title><script>'</p><p>no'</script><main><p>Kept<!-- <p>no --></p><style>p{}</style>",
        "Kept",
    ),
    ('<ARTICLE><P><A HREF="/a>b">Link</A> text</P></ARTICLE>', "Link text"),
    (
        "<article><header><h1>Headline</h1></header><p>Cut off <a href='/x",
        "Headline\nCut off",
    ),
    (
        f"<body class='has-sidebar'><div class='with-comments'><p>{FIRST}</p></div>",
        FIRST,
    ),
    (
        f"<header>Site</header><div id='cookieNotice'>{CHATTER}</div><main><article><p>Hi.</p>"
        f"<aside>{MENU_HTML}</aside><div class='ad-slot'>Buy</div><p>{FIRST}</p><form>Subscribe <input></form>"
        f"<p hidden>no</p><p>End.</p><section class='comments'><article><p>{CHATTER}</p></article></section>"
        f"</article><div><p>{CHATTER}</p></div></main>",
        f"Hi.\n{FIRST}\nEnd.",
    ),
    (
        f"<div>{MENU_HTML}</div><div>{generate_text(4, 15)}</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p></div>"
        f"<div>{f'<div><b>Reader</b><p>{generate_text(5, 25)}</p></div>' * 4}</div><div>{MENU_HTML}</div>",
        f"Title\n{FIRST}\n{SECOND}\nEnd.",
    ),
    (
        f"<form><nav>{MENU_HTML}</nav><div><h1>Title</h1><p>{FIRST}</p></div><footer>Site</footer></form>",
        f"Title\n{FIRST}",
    ),
    (
        f"<form>Search <input><article><p>{FIRST}</p><form><h1>Subscribe</h1></form></article>",
        FIRST,
    ),
    ("<article>" + "<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ("<article>" + f"<p>{FIRST}" * 3_000, "\n".join([FIRST] * 3_000)),
    ("<p>big &#" + "9" * 5_000 + ";" + "<a " * 30_000, "big \ufffd"),
]


def extract_article_text(page: str) -> str:
    blocks = re.split(
        "</?(?:h1|p|br)>",
        page.partition("<article>")[2].partition("</article>")[0].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.fixture(scope="module")
def sample_pages(spark, sample_exports):
    return queries.read_table(spark, sample_exports, "pages")


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = rng.choices(range(-5, 5), k=rng.randint(0, 12))
        sums = [
            sum(scores[start:end])
            for start in range(len(scores) + 1)
            for end in range(start, len(scores) + 1)
        ]
        assert sum(scores[find_max_subarray(scores)]) == max(sums)
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize("trained_on", ["nothing", "the sample", "the cases"])
def test_extracts_main_text_from_handwritten_pages(spark, sample_pages, trained_on):
    rows = [
        (None if n == 2 else n // 2, None, page) for n, (page, _) in enumerate(CASES)
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[4]], PAGE_SCHEMA)
    ).withColumn("text", F.lit(1))
    training_df = {
        "nothing": pages.limit(0),
        "the sample": sample_pages,
        "the cases": pages,
    }[trained_on]
    actual = (
        extract_text(pages, fit_weights(training_df)).select("html", "text").collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples([*CASES, CASES[4]])


def test_extracts_main_text_from_sample_pages(spark, sample_exports, sample_pages):
    expected = [
        (page.page_id, page.url, extract_article_text(page.html))
        for page in sample_pages.collect()
    ]
    actual = queries.html_extraction(spark, sample_exports).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, len(row[2])) for row in expected
    )


def test_words_score_positive_and_tags_negative(sample_pages):
    weights = fit_weights(sample_pages)
    assert all(
        weights.score(kind) * (1 if kind.is_word else -1) > 0 for kind in weights.counts
    )


def test_weights_from_text_labels_generalize_to_held_out_pages_without_semantic_markup(
    spark, sample_pages
):
    def mask_container_tags(page: str) -> str:
        """Replace container tags with one neutral tag, so only the learned weights can distinguish block types."""
        return re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1center>", page)

    rows = [
        (page.page_id, mask_container_tags(page.html), extract_article_text(page.html))
        for page in sample_pages.collect()
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, wanted string")

    def compute_accuracy(training_df) -> float:
        extracted_df = extract_text(
            pages.filter("page_id >= 100"), fit_weights(training_df, label="wanted")
        )
        return extracted_df.agg(
            F.avg((F.col("text") == F.col("wanted")).cast("int"))
        ).first()[0]

    assert (
        compute_accuracy(pages.filter("page_id < 100"))
        >= 0.98
        > compute_accuracy(pages.limit(0))
    )


def test_handles_empty_input(spark):
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    assert extract_text(pages, fit_weights(pages)).collect() == []
