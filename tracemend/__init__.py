"""Error diagnosis on Apache Spark: classify the error and suggest a fix for each failed command."""

from tracemend.functions.diagnosis import error_type, matched_rule, suggested_fix
from tracemend.operators.diagnosis import diagnose
from tracemend.rules import BUILTIN_RULES, DEFAULT_FIX, Rule, read_rules

__all__ = [
    "BUILTIN_RULES",
    "DEFAULT_FIX",
    "Rule",
    "diagnose",
    "error_type",
    "matched_rule",
    "read_rules",
    "suggested_fix",
]
