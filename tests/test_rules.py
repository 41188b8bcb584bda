"""Tests for built-in rules, site-specific rules and rule validation."""

import time

import pytest
from pyspark.sql import functions as F

from tests.cases import ALL_CASES, NO_FIX, PER_RULE_CASES
from tests.support import time_at, make_errors_df, sorted_rows, table
from tracemend import (
    BUILTIN_RULES,
    Rule,
    diagnose,
    error_type,
    read_rules,
    suggested_fix,
)
from tracemend.operators.diagnosis import explain_matches
from tracemend.operators.rule_edits import apply_edits, with_verdict
from tracemend.plans.rule_upkeep import merge_rule_edits
from tracemend.reports.rules import with_match_counts
from tracemend.rules import InvalidRules, check_rules
from tracemend.sources.archive import SCHEMAS, read_table
from tracemend.sources.tables import AppendTable, VersionedTable


def test_every_builtin_rule_has_a_case():
    assert [case.rule_id for case in PER_RULE_CASES] == [
        rule.rule_id for rule in BUILTIN_RULES
    ]


def test_builtin_rules_return_expected_diagnoses(spark):
    diagnoses = diagnose(make_errors_df(spark, *(case.text for case in ALL_CASES)))
    actual = sorted_rows(
        diagnoses, "request_offset", "error", "error_type", "rule_id", "fix"
    )
    assert [row[1:] for row in actual] == ALL_CASES


def test_column_functions_work_on_any_streaming_column(spark, folder):
    source = AppendTable(folder / "feed", SCHEMAS["captures"])
    source.append(
        table(spark, "captures", ({"content": case.text} for case in ALL_CASES))
    )
    diagnoses = source.follow().select(
        "capture_id",
        error_type("content").alias("type"),
        suggested_fix(F.col("content")).alias("fix"),
    )
    writer = diagnoses.writeStream.trigger(availableNow=True)
    writer.start(
        f"{folder.path}/out", checkpointLocation=f"{folder.path}/saved"
    ).awaitTermination()
    actual = sorted_rows(spark.read.parquet(f"{folder.path}/out"))
    assert [row[1:] for row in actual] == [
        (case.error_type, case.fix) for case in ALL_CASES
    ]


def test_long_texts_are_fully_searched_within_time_limit(spark):
    texts = [
        "E" * 1_000_000 + " KeyError: 'last'",
        "step ok\n" * 200_000 + "MemoryError",
    ]
    # Adversarial input: makes a rule with two wildcards backtrack from 50,000 start positions.
    texts.append("ImportError: cannot import name '" * 50_000 + " Killed")
    start_time = time.monotonic()
    actual = sorted_rows(
        diagnose(make_errors_df(spark, *texts)), "error_type", "rule_id"
    )
    assert actual == [
        ("ImportError", "R26"),
        ("KeyError", "R11"),
        ("MemoryError", "R15"),
    ]
    assert time.monotonic() - start_time < 30


def test_match_position_counts_characters_and_respects_anchors(spark):
    rules = [Rule("word", 1, r"\b(o+)(x)?m\b", "")]
    explained_df = explain_matches(make_errors_df(spark, "😀 room oom"), rules)
    assert sorted_rows(explained_df, "match_start", "matched_text", "captures") == [
        (8, "oom", ["oo", ""])
    ]


def test_rules_are_evaluated_by_priority_then_id_regardless_of_input_order(spark):
    rules = [Rule("b", 1, "x", "b"), Rule("c", 0, "y", "c"), Rule("a", 1, "x", "a")]
    actual = sorted_rows(
        diagnose(make_errors_df(spark, "x", "x y", "z"), rules), "request_offset", "fix"
    )
    assert actual == [(0, "a"), (1, "c"), (2, NO_FIX)]


def test_rule_matching_empty_string_also_matches_null(spark):
    rules = [Rule("any", 1, "(x*)", "[{1}]")]
    assert sorted_rows(diagnose(make_errors_df(spark, None), rules), "fix") == [("[]",)]


def test_rule_applies_from_its_added_at_timestamp(spark):
    rules = [Rule("new", 1, "x", "", added_at=time_at(10)), Rule("old", 2, "x", "")]
    requests = table(
        spark,
        "requests",
        [{"error": "x", "sent_at": time_at(s)} for s in (9.999999, 10)],
    )
    actual = sorted_rows(
        diagnose(requests, rules, as_of="sent_at"), "request_offset", "rule_id"
    )
    assert actual == [(0, "old"), (1, "new")]


def test_check_rules_reports_all_validation_errors(spark):
    rules = [
        Rule("sound", 1, "(a)(?:b)", "{1:root} {0} {x}"),
        Rule("open", 1, "(a", ""),
        Rule("short", 1, r"(a)\(b\)", "{2}"),
        Rule("twice", 1, "a", ""),
        Rule("twice", 2, "b", ""),
        Rule("bare", None, "a", ""),
    ]
    with pytest.raises(InvalidRules) as exc_info:
        check_rules(spark, rules)
    assert exc_info.value.faults == {
        "open": "bad_pattern",
        "short": "bad_group",
        "twice": "repeated_id",
        "bare": "incomplete",
    }


def test_reads_thousands_of_rules(spark):
    rules_df = spark.range(2_001).selectExpr(
        "string(id) AS rule_id", "1 AS priority", "'x' AS pattern", "'y' AS template"
    )
    assert len(read_rules(rules_df)) == 2_001


def evaluate_patterns(spark, patterns, requests) -> list[tuple]:
    base_edit = {"edit_kind": "put", "rule_id": "r", "priority": 1, "template": "t"}
    edits = table(
        spark, "rule_edits", ({**base_edit, "pattern": pattern} for pattern in patterns)
    )
    validated_df = with_match_counts(with_verdict(edits), requests)
    return [
        row[1:] for row in sorted_rows(validated_df, "edit_id", "verdict", "matches")
    ]


def test_validates_thousands_of_edits(spark):
    patterns = [f"code {i % 260};" for i in range(2_001)]
    actual = evaluate_patterns(
        spark,
        patterns,
        make_errors_df(spark, *(f"code {n};" for n in range(0, 260, 2))),
    )
    assert actual == [("ok", 1 - i % 2) for i in range(2_001)]


def test_edit_validation_uses_perl_regex_semantics_without_stack_overflow(spark):
    expected = {
        r"^(?:.|\n)*Killed": ("ok", 1),
        r"^(ab|\s)+Killed": ("ok", 1),
        r"[\b]": ("ok", 1),
        r"a\0": ("ok", 1),
        r"[[:word:]]+": ("ok", 2),
        r"^(a)?(?(1)b|c)": ("ok", 1),
        r"(a)\2": ("bad_pattern", None),
        r"(ab|c)*(": ("bad_pattern", None),
    }
    requests = make_errors_df(spark, "ab\n" * 100_000 + "Killed", "\b", "a\0")
    assert evaluate_patterns(spark, expected, requests) == list(expected.values())


def test_explain_matches_supports_rules_evaluated_in_python(spark):
    python_rule = Rule("dotted", 1, r"at ((?:\w+\.)+)(x)?run", "{1:root}")
    rules = [python_rule, Rule("any", 2, "a(t)", "{1}")]
    explained_df = diagnose(
        explain_matches(make_errors_df(spark, "😀 AT a.b.Run", "at", None), rules),
        rules,
    )
    assert sorted_rows(
        explained_df, "match_start", "matched_text", "captures", "fix"
    ) == [
        (1, "at", ["t"], "t"),
        (3, "AT a.b.Run", ["a.b.", ""], "a"),
    ]


def test_returns_first_match_among_hundreds_of_rules(spark):
    rules = [
        Rule(f"r{n}", n, f"code {n} in ([a-z]+)", f"{n}: {{1}}") for n in range(400)
    ]
    actual = sorted_rows(
        diagnose(make_errors_df(spark, "code 399 in a, code 250 in b"), rules), "fix"
    )
    assert actual == [("250: b",)]


def test_apply_edits_is_idempotent(spark, odd_archive):
    edits = with_verdict(read_table(spark, odd_archive, "rule_edits"))
    edited_rules = apply_edits(read_table(spark, odd_archive, "fix_rules"), edits)
    assert sorted_rows(apply_edits(edited_rules, edits)) == sorted_rows(edited_rules)


def test_merge_rule_edits_stores_valid_rules_and_rejected_edits(
    spark, odd_archive, folder
):
    merged_df = merge_rule_edits(spark, odd_archive, folder.path)
    assert len(read_rules(VersionedTable(folder / "rules").read())) == merged_df.count()
    verdicts = sorted_rows(VersionedTable(folder / "rejected_edits").read(), "verdict")
    expected = {"bad_kind", "no_id", "incomplete", "bad_pattern", "bad_group"}
    assert {verdict for (verdict,) in verdicts} == expected
