"""The rule data model and the template placeholders that reference capture groups."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import islice
from typing import NamedTuple

LIVE = "live"
TRIAL = "trial"

# Maximum number of rules per expression, since rules are inlined into the query plan.
RULES_PER_CHUNK = 250

_PLACEHOLDER = re.compile(r"\{([1-9])(:root)?\}")


class Placeholder(NamedTuple):
    """A template reference to capture ``group``, truncated at its first dot if ``root`` is set."""

    group: int
    root: bool = False


@dataclass(frozen=True)
class Rule:
    """A fix template for errors that contain a case-insensitive match of ``pattern``.

    In ``template``, ``{n}`` expands to capture group n of the leftmost match and ``{n:root}`` to
    that group up to its first dot. Everything else is literal. Lower priority values go first.
    """

    rule_id: str
    priority: int
    pattern: str
    template: str
    stage: str = LIVE
    added_at: datetime | None = None

    def template_parts(self) -> Iterator[str | Placeholder]:
        """Yield the template's literal segments and placeholders from left to right."""
        position = 0
        for match in _PLACEHOLDER.finditer(self.template):
            yield self.template[position : match.start()]
            yield Placeholder(int(match[1]), root=match[2] is not None)
            position = match.end()
        yield self.template[position:]

    @property
    def slots(self) -> list[Placeholder]:
        return [part for part in self.template_parts() if isinstance(part, Placeholder)]


Rules = Sequence[Rule]


def in_order(rules: Iterable[Rule]) -> tuple[Rule, ...]:
    """Sort rules into evaluation order: by priority, then by id."""
    return tuple(sorted(rules, key=lambda rule: (rule.priority, rule.rule_id)))


def in_chunks(rules: Iterable[Rule]) -> Iterator[tuple[Rule, ...]]:
    """Yield chunks of rules that each fit in one expression, preserving order."""
    remaining = iter(rules)
    while chunk := tuple(islice(remaining, RULES_PER_CHUNK)):
        yield chunk


def in_stage(rules: Iterable[Rule], stage: str) -> tuple[Rule, ...]:
    """Return the rules in the given stage: active (``LIVE``) or proposed (``TRIAL``)."""
    return tuple(rule for rule in rules if rule.stage == stage)
