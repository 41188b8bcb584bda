"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags negative ones, so an article, with its high word-to-tag ratio,
is the token span with the highest sum. It is found in a single pass (Pasternack and Roth,
"Extracting article text from the web with maximum subsequence segmentation", 2009).

Weights are the log odds of being inside the article, estimated from labelled pages. Each token gets
one weight for its kind and one for its zone: whether it is inside the page's <article> or <main>
element, if there is one. When no labelled pages are available, ``label_by_landmarks`` uses those
elements as weak labels, and the per-kind weights then generalize to pages without them.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.llm.documents import text_or_empty
from tracemend.llm.html_scan import LINK_WORD, NO_LANDMARK, WORD, Page, Token
from tracemend.shipping import ship_package

_INSIDE, _OUTSIDE, _UNMARKED = "#inside", "#outside", "#unmarked"
_MIN_SCORE = 0.01
# Prior log odds: 1 for a word and -3 for a tag, except for tags common in body text.
_PRIORS = {WORD: 1.0, LINK_WORD: -1.0, _INSIDE: 4.0, _OUTSIDE: -4.0, _UNMARKED: 0.0}
_PRIORS |= dict.fromkeys(
    "p br h1 h2 h3 h4 b i em strong code pre blockquote sub sup".split(), -0.2
)
_TAG_PRIOR = -3.0
_PRIOR_TOKENS = 20
# Adjacent tokens are highly correlated, so clip the log odds that each one contributes.
_KIND_LIMITS = (-4.0, 1.0)
_ZONE_LIMITS = (-8.0, 8.0)


@dataclass(frozen=True)
class TokenWeights:
    """Token counts per kind and zone, inside (True) and outside (False) the article."""

    counts: Mapping[tuple[str, bool], int] = field(default_factory=dict)

    def score(self, kind: str, zone: str) -> float:
        log_odds = self._log_odds(kind, *_KIND_LIMITS) + self._log_odds(
            zone, *_ZONE_LIMITS
        )
        if kind in (WORD, LINK_WORD):
            return max(log_odds, _MIN_SCORE)
        return min(log_odds, -_MIN_SCORE)

    def _log_odds(self, feature: str, lower: float, upper: float) -> float:
        prior_prob = 1 / (1 + math.exp(-_PRIORS.get(feature, _TAG_PRIOR)))
        inside_count = self.counts.get((feature, True), 0) + _PRIOR_TOKENS * prior_prob
        outside_count = self.counts.get((feature, False), 0) + _PRIOR_TOKENS * (
            1 - prior_prob
        )
        return min(max(math.log(inside_count / outside_count), lower), upper)


def sample_pages(pages: DataFrame, size: int = 5_000) -> DataFrame:
    """Sample up to ``size`` distinct pages for labelling, based on a hash of their HTML."""
    html_hash = F.xxhash64("html")
    sampled = (
        pages.select("html")
        .dropna()
        .filter(F.pmod(html_hash, F.lit(max(pages.count(), 1))) < size)
    )
    return sampled.distinct().orderBy(html_hash).limit(size)


def label_by_landmarks(pages: DataFrame) -> DataFrame:
    """Return ``html`` and ``text`` for pages with a landmark, using its content as the text."""
    ship_package(pages.sparkSession)
    html_df = pages.select(text_or_empty("html"))
    return html_df.mapInArrow(_landmark_texts, "html string, text string")


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from pages with ``html`` and the expected ``text``.

    Rows with null text are ignored. If no rows remain, the weights fall back to the priors.
    """
    ship_package(labelled_pages.sparkSession)
    examples = labelled_pages.filter(F.isnotnull("text")).select(
        text_or_empty("html"), "text"
    )
    counts = examples.mapInArrow(
        _count_tokens, "feature string, within boolean, tokens bigint"
    )
    totals = counts.groupBy("feature", "within").sum("tokens").collect()
    return TokenWeights(
        {(feature, in_article): count for feature, in_article, count in totals}
    )


def with_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each row's ``html``.

    HTML entities are decoded, whitespace is collapsed within each block, and blocks are joined with
    a blank line. Any block that overlaps the best span is included in full. Boilerplate inside the
    span, such as an ad between paragraphs, is removed. The text is empty if the HTML is null or has
    no words outside boilerplate. Ties go to the first span. Each row is processed in full and
    independently, so duplicate rows give the same text, other columns pass through unchanged, and
    empty input produces an empty result.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_main_text, cache(weights.score)), _read(htmls)), pa.string()
        )

    return pages.withColumn("text", main_text(text_or_empty("html")))


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, end)
            best_sum = current_sum
        elif current_sum <= 0:
            start, current_sum = end, 0.0
    return best_span


def _read(htmls: pa.Array) -> Iterator[Page]:
    return (
        Page(html.as_py().decode(errors="replace")) for html in htmls.cast("binary")
    )


def _zone(page: Page, token: Token) -> str:
    if page.landmark == NO_LANDMARK:
        return _UNMARKED
    return _INSIDE if token.landmark == page.landmark else _OUTSIDE


def _main_text(score, page: Page) -> str:
    span = max_sum_subarray(
        score(token.kind, _zone(page, token)) * token.count for token in page.tokens
    )
    # The best span starts and ends with words, since tags always have negative scores.
    tokens = page.tokens[span]
    return (
        "\n\n".join(page.blocks[tokens[0].block : tokens[-1].block + 1])
        if tokens
        else ""
    )


def _landmark_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_landmark_text(page: Page) -> str | None:
        block_ids = {
            token.block for token in page.tokens if _zone(page, token) == _INSIDE
        } - {-1}
        return (
            "\n\n".join(page.blocks[block_id] for block_id in sorted(block_ids)) or None
        )

    for batch in batches:
        texts = pa.array(map(extract_landmark_text, _read(batch["html"])), pa.string())
        yield batch.append_column("text", texts).drop_null()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for page, text in zip(_read(batch["html"]), batch["text"].to_pylist()):
            expected_blocks = {" ".join(block.split()) for block in text.split("\n\n")}
            matches = [
                index
                for index, token in enumerate(page.tokens)
                if token.block >= 0 and page.blocks[token.block] in expected_blocks
            ]
            article_span = range(matches[0], matches[-1] + 1) if matches else range(0)
            for index, token in enumerate(page.tokens):
                for feature in {token.kind, _zone(page, token)} - {_UNMARKED}:
                    counts[feature, index in article_span] += token.count
    if counts:
        features, in_article = zip(*counts)
        yield pa.record_batch(
            {"feature": features, "within": in_article, "tokens": [*counts.values()]}
        )
