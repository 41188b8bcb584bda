"""Load a site's rule table and reject invalid rules before any errors are processed."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.rules.patterns import (
    max_backreference,
    needs_python,
    python_regex,
    to_spark_regex,
)
from tracemend.rules.rule import LIVE, Rule, Rules, in_order

BAD_PATTERN = "bad_pattern"
BAD_GROUP = "bad_group"
DUPLICATE_ID = "repeated_id"
INCOMPLETE = "incomplete"

_REQUIRED_COLUMNS = ("rule_id", "priority", "pattern", "template")
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class InvalidRules(ValueError):
    """Raised when rules fail validation. ``faults`` maps each invalid rule id to its error code."""

    def __init__(self, faults: dict[str, str]):
        details = ", ".join(f"{rule_id}: {fault}" for rule_id, fault in faults.items())
        super().__init__(f"unusable rules ({details})")
        self.faults = faults


def count_capture_groups(spark: SparkSession, pattern: str) -> int | None:
    """Return the number of capture groups, or None if the pattern is invalid for its engine."""
    try:
        if needs_python(pattern):
            group_count = python_regex(pattern).groups
        else:
            compiled = getattr(spark._jvm, "java.util.regex.Pattern").compile(
                to_spark_regex(pattern)
            )
            group_count = compiled.matcher("").groupCount()
    except (IllegalArgumentException, regex.error):
        return None
    return group_count if max_backreference(pattern) <= group_count else None


def rule_fault(spark: SparkSession, rule: Rule) -> str | None:
    """Return the rule's validation error code, or None if it is valid."""
    if None in (rule.rule_id, rule.priority, rule.pattern, rule.template):
        return INCOMPLETE
    group_count = count_capture_groups(spark, rule.pattern)
    if group_count is None:
        return BAD_PATTERN
    if any(placeholder.group > group_count for placeholder in rule.slots):
        return BAD_GROUP
    return None


def check_rules(spark: SparkSession, rules: Rules) -> tuple[Rule, ...]:
    """Validate the rules and return them in evaluation order, or raise ``InvalidRules``."""
    id_counts = Counter(rule.rule_id for rule in rules)
    faults = {
        rule.rule_id: fault
        for rule in rules
        if (
            fault := (
                DUPLICATE_ID if id_counts[rule.rule_id] > 1 else rule_fault(spark, rule)
            )
        )
    }
    if faults:
        raise InvalidRules(faults)
    return in_order(rules)


def read_rules(table: DataFrame) -> tuple[Rule, ...]:
    """Load and validate rules from a table with rule_id, priority, pattern and template columns.

    The stage and added_at columns are optional. Filter the table first to exclude a stage.
    """
    stage = F.col("stage") if "stage" in table.columns else F.lit(LIVE)
    added_us = F.unix_micros("added_at") if "added_at" in table.columns else F.lit(None)
    rules = [
        Rule(
            *fields, None if micros is None else _EPOCH + timedelta(microseconds=micros)
        )
        for *fields, micros in table.select(
            *_REQUIRED_COLUMNS, stage, added_us
        ).collect()
    ]
    return check_rules(table.sparkSession, rules)
