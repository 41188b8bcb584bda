"""Match rule patterns natively, falling back to an Arrow UDF for those the JVM cannot run."""

import operator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracemend.functions.text import Text, or_empty
from tracemend.rules.patterns import (
    needs_python,
    python_regex,
    extract_required_keyword_sets,
    to_spark_regex,
)


def casefold_bytes(text: Column) -> Column:
    """Lowercase the text, mapping letters to their case-insensitive ASCII equivalents, if any.

    The result is binary because searching bytes is twice as fast as searching a string.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.lower(
        F.when(is_ascii, text).otherwise(F.translate(text, "İıſ", "iis"))
    ).cast("binary")


def contains_pattern(text: Column, casefolded: Column, pattern: str) -> Column:
    """Return whether the pattern matches anywhere, prefiltering by keywords in ``casefolded``."""
    if needs_python(pattern):
        return _python_match(text, pattern).isNotNull()
    return _has_keywords(casefolded, pattern) & text.rlike(to_spark_regex(pattern))


def extract_group(text: Text, pattern: str, group: int) -> Column:
    """Return a group from the leftmost match, or an empty string. Group 0 is the whole match."""
    if needs_python(pattern):
        return or_empty(F.get(_python_match(text, pattern), group + 1))
    return F.regexp_extract(text, to_spark_regex(pattern), group)


def text_before(text: Text, pattern: str) -> Column:
    """Return the text before the leftmost match."""
    if needs_python(pattern):
        return F.coalesce(F.get(_python_match(text, pattern), 0), text)
    return F.regexp_replace(text, f"(?:{to_spark_regex(pattern)})(?s:.*)", "")


def _has_keywords(casefolded: Column, pattern: str) -> Column:
    def contains_any(keywords: tuple[str, ...]) -> Column:
        return reduce(
            operator.or_,
            (F.contains(casefolded, F.lit(word.encode())) for word in keywords),
        )

    return reduce(
        operator.and_, map(contains_any, extract_required_keyword_sets(pattern))
    )


def _python_match(text: Text, pattern: str) -> Column:
    """Return ``[preceding text, match, *groups]`` for the leftmost match, or null if none."""
    text = or_empty(text)
    return _make_search_udf(pattern)(
        F.when(_has_keywords(casefold_bytes(text), pattern), text)
    )


@lru_cache(maxsize=1024)
def _make_search_udf(pattern: str):
    compiled = python_regex(pattern)

    def extract_match_parts(text: str | None) -> list[str] | None:
        match = None if text is None else compiled.search(text)
        return match and [text[: match.start()], match[0], *match.groups("")]

    @F.arrow_udf("array<string>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_match_parts, texts.to_pylist()), pa.list_(pa.string())
        )

    return search
