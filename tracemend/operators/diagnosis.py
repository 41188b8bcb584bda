"""Apply rules to the errors in a batch or streaming DataFrame, without shuffling."""

from collections.abc import Collection, Mapping
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.diagnosis import (
    capture,
    error_type,
    render_template,
    value_for_rule,
    matched_rule,
    text_before_match,
)
from tracemend.functions.text import or_empty, signature
from tracemend.operators.frames import with_pushdown_barrier
from tracemend.rules import BUILTIN_RULES, DEFAULT_FIX, Rule, Rules, in_chunks, in_order
from tracemend.rules.loading import count_capture_groups

# Values of the fix_source column.
SOURCE_RULE = "rule"
SOURCE_MODEL = "llm"
SOURCE_CACHE = "cache"
SOURCE_DEFAULT = "default"


def diagnose(
    df: DataFrame,
    rules: Rules = BUILTIN_RULES,
    text: str = "error",
    as_of: str | None = None,
) -> DataFrame:
    """Add error_type, rule_id, fix_source and fix based on the ``text`` column.

    Rule order determines the fix, while position in the text determines the type, so in a chained
    traceback the two can describe different exceptions. Null text is treated as empty. If ``as_of``
    names a timestamp column, each row is only matched against the rules that existed at that time.

    Fixes quote the error text and are advisory only. They are never executed.
    """
    source = F.when(F.col("rule_id").isNotNull(), SOURCE_RULE).otherwise(SOURCE_DEFAULT)
    matched = with_rule(
        df.withColumn("error_type", error_type(text)), rules, text, as_of
    )
    return with_fix(matched.withColumn("fix_source", source), rules, text)


def with_rule(
    df: DataFrame,
    rules: Rules = BUILTIN_RULES,
    text: str = "error",
    as_of: str | None = None,
) -> DataFrame:
    """Add the rule_id of the first rule matching the ``text`` column, or null if none matches.

    Long rule lists are applied in chunks, each evaluated only for rows that are still unmatched.
    """
    first_chunk, *remaining_chunks = list(in_chunks(in_order(rules))) or [()]
    df = with_pushdown_barrier(
        df, "rule_id", _cached_matched_rule(text, first_chunk, as_of)
    )
    for chunk in remaining_chunks:
        rule_id = F.coalesce("rule_id", _cached_matched_rule(text, chunk, as_of))
        df = with_pushdown_barrier(df, "rule_id", rule_id)
    return df


def with_fix(
    df: DataFrame, rules: Rules = BUILTIN_RULES, text: str = "error"
) -> DataFrame:
    """Add the fix of the rule identified by rule_id, falling back to the default fix.

    Each capture group is extracted once, in a separate projection, even if a template reuses it.
    """
    group_cols, fix = _build_fix_columns(text, tuple(rules))
    return df.withColumns(group_cols).withColumn("fix", fix).drop(*group_cols)


def filter_rule_hits(df: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Return the rows whose error matches a rule, with the rule_id of the first matching rule."""
    return with_rule(df, rules).filter(F.col("rule_id").isNotNull())


def filter_rule_misses(df: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Return the rows whose error matches no rule."""
    return with_rule(df, rules).filter(F.col("rule_id").isNull()).drop("rule_id")


def locate_matches(df: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Return ``filter_rule_hits`` with matched_text and match_start (1-based character index)."""
    text = or_empty("error")
    prefix = value_for_rule(F.col("rule_id"), rules, partial(text_before_match, text))
    return filter_rule_hits(df, rules).withColumns(
        {
            "match_start": F.length(prefix) + 1,
            "matched_text": _extract_matched_group(text, rules, 0),
        }
    )


def explain_matches(df: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Return ``locate_matches`` with captures, an array of the matched rule's capture groups."""
    spark = df.sparkSession
    groups_by_rule = {
        rule: range(1, count_capture_groups(spark, rule.pattern) + 1) for rule in rules
    }
    captures = F.array(
        *_extract_matched_groups(or_empty("error"), groups_by_rule).values()
    ).cast("array<string>")
    return locate_matches(df, rules).withColumn("captures", F.array_compact(captures))


def with_signature(df: DataFrame) -> DataFrame:
    """Add each error's signature and drop the rows that have none."""
    signatures = with_pushdown_barrier(df, "signature", signature("error"))
    return signatures.filter(F.col("signature") != "")


def _extract_matched_group(text: Column, rules: Rules, group: int) -> Column:
    """Extract a capture group of the matched rule, or null if that rule is not in ``rules``."""
    return value_for_rule(
        F.col("rule_id"), rules, lambda rule: capture(text, rule, group)
    )


def _extract_matched_groups(
    text: Column, groups_by_rule: Mapping[Rule, Collection[int]]
) -> dict[int, Column]:
    """Map each group index, in order, to ``_extract_matched_group`` for the rules that use it."""
    return {
        group: _extract_matched_group(
            text,
            [rule for rule in groups_by_rule if group in groups_by_rule[rule]],
            group,
        )
        for group in sorted(set().union(*groups_by_rule.values()))
    }


# Cache these expressions, since building them takes a large share of a one-second micro-batch.
_cached_matched_rule = lru_cache(maxsize=128)(matched_rule)


@lru_cache(maxsize=16)
def _build_fix_columns(
    text: str, rules: tuple[Rule, ...]
) -> tuple[dict[str, Column], Column]:
    """Return the capture groups used by the matched rule, by column name, and the rendered fix."""
    groups_by_rule = {rule: {slot.group for slot in rule.slots} for rule in rules}
    group_cols = {
        f"_group_{n}": value
        for n, value in _extract_matched_groups(or_empty(text), groups_by_rule).items()
    }

    def render_fix(rule: Rule) -> Column:
        return render_template(rule, lambda n: F.col(f"_group_{n}"))

    return group_cols, F.coalesce(
        value_for_rule(F.col("rule_id"), rules, render_fix), F.lit(DEFAULT_FIX)
    )
