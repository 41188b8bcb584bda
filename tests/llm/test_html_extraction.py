"""Test main text extraction on sample pages and synthetic HTML with and without semantic markup."""

import re
import time
from collections import Counter
from html import unescape
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import row_multiset
from tracemend.llm import jobs
from tracemend.llm.html_extraction import (
    TokenWeights,
    max_sum_subarray,
    fit_weights,
    label_by_landmarks,
    sample_pages,
    with_main_text,
)
from tracemend.llm.html_scan import Page
from tracemend.operators.frames import create_local_dataframe

LONG = "The river rose through the night and by morning the lower fields lay under brown water."
MORE = "Farmers moved their animals to the ridge, where the old school has room for all of them."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)

CASES = {
    f"""<html><head><title>Flood</title><style>p {{}}</style><script>x = "</p><p>no";</script>
    <body class="has-sidebar"><header><h1>The Daily Made-Up</h1></header><nav>{MENU}</nav>
    <div id="cookieNotice">We use cookies. {MORE}</div>
    <main><article class="post tag-social"><header><h1>Flood</h1><span>by A. Writer</span></header>
    <p>{LONG}<div class="ad-slot">Buy boats. {MORE}</div><p>{MORE}<p>Yes.
    <section class="comments"><article><p>{LONG} {LONG}</article></section></article>
    <div>Read next: {MORE}</div></main><aside><p>{LONG}</aside>
    <form><label>Mail</label><button>Join</button></form><footer>{MORE}</footer>""": (
        f"Flood\n\n{LONG}\n\n{MORE}\n\nYes."
    ),
    f"""<div><div>Made-up site</div>{MENU}</div><div><h2>Flood</h2><p>{LONG}</p>
    <p><a href="/x">Local</a> {MORE}</p><p>The end.</p></div>
    <div><div>{MENU}</div><div>All rights reserved</div></div>""": (
        f"Flood\n\n{LONG}\n\nLocal {MORE}\n\nThe end."
    ),
    """<ARTICLE><P title="a > b">Fish &amp; ch<b>ip</b>s&nbsp;&#8364;3 &lt;p&gt;\n\t1 < 2<br>x
    <!-- <p>no --><p hidden>no<p style="display: none">no</p>
    <ul><li>one<li><a href=/a/>two</a></ul>""": (
        "Fish & chips €3 <p> 1 < 2 x\n\none\n\ntwo"
    ),
    f'<form><div class="sidebar-layout"><main><p>{LONG}</main></div></form>': LONG,
    "Just text, 日本語 😀": "Just text, 日本語 😀",
    f"<nav>{MENU}</nav><footer>{LONG}</footer>": "",
    "</div></p><p>Cut off <script>var x = '<p>": "Cut off",
    "": "",
    None: "",
}


def extract_article(html: str) -> str:
    blocks = re.search("<article>(.*)</article>", html, re.DOTALL)[1].split("<p>")
    texts = (" ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks)
    return "\n\n".join(filter(None, texts))


def extract(spark, html_pages, weights) -> Counter:
    pages = create_local_dataframe(
        spark, [(html, 5) for html in html_pages], "html string, text int"
    )
    return row_multiset(with_main_text(pages, weights))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[max_sum_subarray(scores)]) == max([0, *sums])


def test_job_extracts_article_from_every_sample_page(spark, medium_archive):
    pages = row_multiset(
        jobs.read_corpus(spark, medium_archive, "pages"), "page_id", "url", "html"
    )
    expected = Counter(
        (n, url, extract_article(html), len(extract_article(html)))
        for n, url, html in pages
    )
    assert row_multiset(jobs.main_texts(spark, medium_archive)) == expected


def test_held_out_precision_and_recall_without_semantic_markup(spark, medium_archive):
    def strip_semantic_markup(html: str) -> str:
        return re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", html)

    html_pages = [
        row.html for row in jobs.read_corpus(spark, medium_archive, "pages").collect()
    ]
    examples = [
        (strip_semantic_markup(html), extract_article(html)) for html in html_pages
    ]
    weights = fit_weights(
        create_local_dataframe(spark, examples[::2], "html string, text string")
    )
    held_out = dict(examples[1::2])
    n_correct = 0
    n_extracted = 0
    n_expected = 0
    for html, text in extract(spark, held_out, weights):
        extracted = Counter(text.split())
        expected = Counter(held_out[html].split())
        n_correct += (extracted & expected).total()
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
    assert n_correct / n_expected > 0.99 and n_correct / n_extracted > 0.93


def test_extracts_other_layouts_with_fitted_and_default_weights(spark, medium_archive):
    sample = sample_pages(jobs.read_corpus(spark, medium_archive, "pages"), 100)
    assert 50 < sample.count() <= 100
    for weights in (fit_weights(label_by_landmarks(sample)), TokenWeights()):
        assert extract(spark, [*CASES, *CASES], weights) == Counter(
            [*CASES.items()] * 2
        )


def test_learns_article_tags_from_labelled_pages(spark):
    def make_page(page_id: int) -> tuple[str, str]:
        cells = [f"row{page_id}-{row}" for row in range(8)]
        table = "".join(f"<tr><td>{cell} value</td></tr>" for cell in cells)
        text = "\n\n".join([LONG, *(f"{cell} value" for cell in cells)])
        html = f"<div>{MENU}</div><div><p>{LONG}</p><table>{table}</table></div><div>Bye</div>"
        return html, text

    labelled = create_local_dataframe(
        spark, [*map(make_page, range(50)), (None, None)], "html string, text string"
    )
    held_out = make_page(99)
    assert extract(spark, held_out[:1], TokenWeights()) == Counter(
        [(held_out[0], LONG)]
    )
    assert extract(spark, held_out[:1], fit_weights(labelled)) == Counter([held_out])


def test_fully_parses_adversarial_and_long_pages_in_linear_time():
    start_time = time.monotonic()
    for fragment in (
        "<div>",
        "</b>",
        "<a x='",
        "<!--",
        "<",
        "<p><i>word ",
        "<a b=c d ",
        "&#",
    ):
        Page(fragment * 100_000)
    assert len(Page(f"<p>{LONG}" * 50_000).blocks) == 50_000
    assert time.monotonic() - start_time < 30


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty = create_local_dataframe(spark, [], "page_id bigint, url string, html string")
    empty.write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.main_texts(spark, str(tmp_path)).collect() == []
