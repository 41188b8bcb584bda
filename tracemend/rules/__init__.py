"""Rules as data: built-in rules, site-specific rule tables, and validation for both."""

from tracemend.rules.builtin import BUILTIN_RULES, DEFAULT_FIX, builtin_rule
from tracemend.rules.loading import InvalidRules, check_rules, read_rules, rule_fault
from tracemend.rules.rule import LIVE, TRIAL, Rule, Rules, in_chunks, in_order, in_stage

__all__ = [
    "BUILTIN_RULES",
    "DEFAULT_FIX",
    "LIVE",
    "TRIAL",
    "InvalidRules",
    "Rule",
    "Rules",
    "builtin_rule",
    "check_rules",
    "in_chunks",
    "in_order",
    "in_stage",
    "read_rules",
    "rule_fault",
]
