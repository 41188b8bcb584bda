"""Null-safe column functions that extract error types and suggest rule-based fixes."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracemend.functions.search import (
    casefold_bytes,
    extract_group,
    contains_pattern,
    text_before,
)
from tracemend.functions.text import Text, or_empty
from tracemend.rules import BUILTIN_RULES, DEFAULT_FIX, Rule, Rules, in_order
from tracemend.rules.rule import Placeholder

UNKNOWN_TYPE = "UnknownError"

# Recognized error types: exception class names and three system error codes.
_CLASS_NAMES = "[A-Za-z]+Error|[A-Za-z]+Exception"
_ERROR_CODES = "EADDRINUSE|ENOENT|EACCES"

# A naive search attempts a match at every letter of a word, which takes quadratic time on a long
# run of letters. This regex finds the same names in one pass. Every name contains a capital E, so
# it skips to the next word with an E and only tries to match a class name at the start of a word.
_SKIP_AHEAD = "(?>[^E]*[^A-Za-z]|)"
_UP_TO_NAME = f"(?={_CLASS_NAMES})|[A-Za-z]*?(?={_ERROR_CODES})"
_WORDS_WITHOUT_NAME = f"{_SKIP_AHEAD}(?:(?!{_UP_TO_NAME})[A-Za-z]++{_SKIP_AHEAD})*+"
_NEXT_NAME = f"{_WORDS_WITHOUT_NAME}(?:{_UP_TO_NAME})({_CLASS_NAMES}|{_ERROR_CODES})"


def error_type(text: Text) -> Column:
    """Return the first exception class or system error code in the text, or ``UnknownError``."""
    name = F.regexp_extract(text, rf"\A{_NEXT_NAME}", 1)
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_TYPE)).alias(
        "error_type"
    )


def extract_error_types(text: Text) -> Column:
    """Extract all exception classes and system error codes in order of appearance."""
    return F.regexp_extract_all(or_empty(text), F.lit(rf"\G{_NEXT_NAME}"), 1)


def suggested_fix(text: Text, rules: Rules = BUILTIN_RULES) -> Column:
    """Return the fix from the first matching rule, or the default fix if none matches."""
    text = or_empty(text)
    rule_fix = case_when(
        (condition, render_template(rule, partial(capture, text, rule)))
        for rule, condition in rule_conditions(text, rules)
    )
    return F.coalesce(rule_fix, F.lit(DEFAULT_FIX)).alias("fix")


def matched_rule(
    text: Text, rules: Rules = BUILTIN_RULES, as_of: str | None = None
) -> Column:
    """Return the ID of the first matching rule, or null if none matches.

    ``as_of`` names a timestamp column. Rules added after a row's timestamp are skipped.
    """

    def apply_as_of(rule: Rule, condition: Column) -> Column:
        if as_of is None or rule.added_at is None:
            return condition
        return (F.col(as_of) >= F.lit(rule.added_at)) & condition

    conditions = rule_conditions(text, rules)
    return case_when(
        (apply_as_of(rule, condition), F.lit(rule.rule_id))
        for rule, condition in conditions
    )


def matching_rules(text: Text, rules: Rules) -> Column:
    """Return the IDs of all matching rules in priority order."""
    empty_array = F.array().cast("array<string>")
    matches = [
        F.when(condition, F.array(F.lit(rule.rule_id))).otherwise(empty_array)
        for rule, condition in rule_conditions(text, rules)
    ]
    return F.concat(empty_array, *matches)


def rule_conditions(text: Text, rules: Rules) -> list[tuple[Rule, Column]]:
    """Return (rule, match condition) pairs in priority order.

    A pattern is only evaluated on texts that contain its keywords. The conditions share one
    case-folded copy of the text, which Spark computes once per row within a projection.
    """
    text = or_empty(text)
    casefolded = casefold_bytes(text)
    return [
        (rule, contains_pattern(text, casefolded, rule.pattern))
        for rule in in_order(rules)
    ]


def render_template(rule: Rule, get_group: Callable[[int], Column]) -> Column:
    """Render the rule's fix template, inserting each ``get_group(index)`` value literally."""
    parts = [
        (
            _slot_value(get_group(part.group), part)
            if isinstance(part, Placeholder)
            else F.lit(part)
        )
        for part in rule.template_parts()
    ]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def capture(text: Text, rule: Rule, group: int) -> Column:
    """Extract a capture group from the rule's leftmost match. Group 0 is the whole match."""
    return extract_group(text, rule.pattern, group)


def first_slot_value(text: Text, rule: Rule) -> Column:
    """Extract the value for the first placeholder in the rule's fix template."""
    placeholder = rule.slots[0]
    return _slot_value(capture(text, rule, placeholder.group), placeholder)


def text_before_match(text: Text, rule: Rule) -> Column:
    """Return the text before the rule's leftmost match.

    Its length is the match offset in characters, whereas ``regexp_instr`` counts UTF-16 code units.
    """
    return text_before(text, rule.pattern)


def value_for_rule(
    rule_id: Column, rules: Rules, value_fn: Callable[[Rule], Column]
) -> Column:
    """Return ``value_fn(rule)`` for ``rule_id``, or null. Spark evaluates only that branch."""
    return case_when((rule_id == rule.rule_id, value_fn(rule)) for rule in rules)


def case_when(branches: Iterable[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    expr = None
    for condition, value in branches:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(None).cast("string") if expr is None else expr


def _slot_value(captured: Column, placeholder: Placeholder) -> Column:
    return F.substring_index(captured, ".", 1) if placeholder.root else captured
