"""Tests that Spark expressions match Python's ``re`` and ``str`` on generated patterns and text."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.cases import ALL_CASES
from tests.support import make_errors_df, sorted_rows
from tracemend import BUILTIN_RULES, DEFAULT_FIX, Rule, diagnose
from tracemend.functions.diagnosis import extract_error_types, error_type
from tracemend.functions.prompts import excerpt
from tracemend.functions.text import is_blank, preview, signature, strip, word_set
from tracemend.rules.patterns import (
    extract_keywords,
    needs_python,
    extract_required_keyword_sets,
)

TYPE_NAMES = "[A-Za-z]+Error|[A-Za-z]+Exception|EADDRINUSE|ENOENT|EACCES"

spark_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def text_lists_strategy(*fragments: str) -> st.SearchStrategy[list[str]]:
    text = st.lists(st.sampled_from(fragments), max_size=8).map("".join)
    return st.lists(text, min_size=100, max_size=100)


def evaluate(spark, texts, *columns):
    aliased = [column.alias(f"c{i}") for i, column in enumerate(columns)]
    return [
        row[1:]
        for row in sorted_rows(
            make_errors_df(spark, *texts).select("request_offset", *aliased)
        )
    ]


def collect_fixes(spark, texts, rules):
    diagnoses = diagnose(make_errors_df(spark, *texts), rules)
    return [fix for _, fix in sorted_rows(diagnoses, "request_offset", "fix")]


def reference_fix(text: str) -> str:
    searches = (
        (rule, re.search(f"(?i){rule.pattern}", text)) for rule in BUILTIN_RULES
    )
    rule, match = next((search for search in searches if search[1]), (None, None))
    if rule is None:
        return DEFAULT_FIX

    def substitute(placeholder: re.Match) -> str:
        captured = match[int(placeholder[1])]
        return captured.partition(".")[0] if placeholder[2] else captured

    return re.sub(r"\{(\d)(:root)?\}", substitute, rule.template)


_KNOWN_TEXTS = [case.text for case in ALL_CASES if case.text]
_CASE_FOLDING_TEXTS = [
    text.translate(str.maketrans("isk", "ıſK")) for text in _KNOWN_TEXTS
]
_DOTTED_I_TEXTS = [text.upper().replace("I", "İ") for text in _KNOWN_TEXTS]


@spark_settings
@given(
    text_lists_strategy(
        *_KNOWN_TEXTS, *_CASE_FOLDING_TEXTS, *_DOTTED_I_TEXTS, *"'\n\r :.7٣ \x85ß😀"
    )
)
def test_fixes_match_python_reference(spark, texts):
    assert collect_fixes(spark, texts, BUILTIN_RULES) == [
        reference_fix(text) for text in texts
    ]


def test_unicode_case_folding_matches_python_reference(spark):
    texts = _CASE_FOLDING_TEXTS + _DOTTED_I_TEXTS
    assert collect_fixes(spark, texts, BUILTIN_RULES) == [
        reference_fix(text) for text in texts
    ]


@spark_settings
@given(
    text_lists_strategy(
        "Error", "Exception", "ENOENT", "EACCES", "EADDRINUSE", "error", *"EaZ3é \n😀"
    )
)
def test_error_types_match_reference_regex(spark, texts):
    names = [re.findall(TYPE_NAMES, text) for text in texts]
    expected = [
        (matches[0] if matches else "UnknownError", matches) for matches in names
    ]
    assert (
        evaluate(spark, texts, error_type("error"), extract_error_types("error"))
        == expected
    )


@spark_settings
@given(
    text_lists_strategy(
        "x" * 118, "😀" * 299, "42", "Ab", *"\n\n\r \t\x1c\x85\xa0​　٣K"
    )
)
def test_text_functions_match_python_reference(spark, texts):
    def compute_expected(text: str) -> tuple:
        unindented = ["", *(line for line in text.split("\n") if line[:1].strip())]
        one_line = " ".join(text.split("\n"))
        return (
            text.strip(),
            not text.strip(),
            one_line[:120],
            one_line[:600].strip(),
            re.sub("[0-9]+", "#", unindented[-1].strip()),
            list(dict.fromkeys(word.lower() for word in re.findall("[A-Za-z]+", text))),
        )

    functions = (strip, is_blank, preview, excerpt, signature, word_set)
    actual = evaluate(spark, texts, *(function("error") for function in functions))
    assert actual == [compute_expected(text) for text in texts]


_ATOMS = st.sampled_from(
    ["a", "B", "ab", "ba", ".", r"\.", r"\(", r"\b", "[ab]", "[]|(]", r"\x61"]
)
_QUANTIFIERS = st.sampled_from(["", "", "", "?", "*", "+", "{0}", "{,2}", "{2}", "??"])
_PATTERNS = st.recursive(
    st.tuples(_ATOMS, _QUANTIFIERS)
    .filter(lambda pair: pair[0] != r"\b" or not pair[1])
    .map("".join),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=3).map("".join),
        st.lists(inner | st.just(""), min_size=2, max_size=2).map("|".join),
        st.tuples(
            st.sampled_from(["(", "(?:", "(?!"]), inner, st.just(")"), _QUANTIFIERS
        ).map("".join),
    ),
    max_leaves=6,
)


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(_PATTERNS, st.text("aAbB.(|]", max_size=6))
def test_keyword_prefilter_has_no_false_negatives(pattern, text):
    if re.search(f"(?i){pattern}", text):
        assert all(
            any(word in text.lower() for word in words)
            for words in extract_required_keyword_sets(pattern)
        )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (r"KeyError: '(.+)'", ("keyerror: '",)),
        ("timed? ?out", ("time",)),
        ("out of memory|OOM", ("out of memory", "oom")),
        ("(Syntax|Indentation)Error", ("syntax", "indentation")),
        (r"([a-z_]+)\(\) takes", ("() takes",)),
        ("[0-9]+", ("",)),
        ("(?x) a b c", ("",)),
    ],
)
def test_extract_keywords_returns_longest_required_literals(pattern, expected):
    assert extract_keywords(pattern) == expected


@pytest.mark.parametrize(
    ("pattern", "text", "captured"),
    [
        (r"exit (?P<exit_code>\d+)", "EXIT 12", "12"),
        (r"(?P<a_word>\w+) (?P=a_word)\b", "so it it is", "it"),
        (r"(?<a_word>\w+) \k<a_word>\b", "so it it is", "it"),
        (r"exit(?# of [a job) (\d+)", "exit 3", "3"),
        (r"got {(\w+)}", "got {größe}", "größe"),
        (r"(ab{,2})", "abbb", "abb"),
        (r"([[\]]+)", "a[]b", "[]"),
        (r"([a&&b]+)", "xa&&b", "a&&b"),
        (r"([]a]+)", "x]a", "]a"),
        (r"([^[:digit:] ]+)", "12 ab3", "ab"),
        (r"(ÉCHEC)", "échec", "échec"),
        (r"(\Q{[\E)", "a{[", "{["),
        (r"((?:a|-|[^ -~]|\d)+)", "x A-é1b", "A-é1"),
        (r"(a|b)+(?:.|\n)c", "ab\nc", "b"),
        (r"(\101[\102\x{43}]+)", "xabc", "abc"),
        (r"((?:\x{e9}t|\Q.(\E)+)\z", "x.(Ét", ".(Ét"),
    ],
)
def test_perl_style_regex_syntax_works_on_spark(spark, pattern, text, captured):
    assert collect_fixes(spark, [text], [Rule("r", 1, pattern, "{1}")]) == [captured]


@pytest.mark.parametrize(
    "pattern", [r"(?:.|\n)*", r"(ab)+", r"(a|bc)?", r"\(?|a", r"(a+b){3}"]
)
def test_stack_safe_patterns_run_on_jvm(pattern):
    assert not needs_python(pattern)
