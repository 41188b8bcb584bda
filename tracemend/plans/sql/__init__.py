"""Reference DuckDB SQL queries for jobs with deterministic results.

``<job>.sql`` is a simple, unoptimised query that the tests compare the Spark job against. It reads
the archive tables as views. Its ``-- uses:`` line lists the files in ``shared/`` that define the
CTEs it depends on. Timestamps are returned as timezone-naive UTC.
"""

import re
from importlib.resources import files

from tracemend.rules import BUILTIN_RULES, Rule

_SQL_DIR = files(__name__)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load each reference query as a self-contained SQL statement, keyed by job name."""
    filenames = sorted(
        entry.name for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): expand_dependencies(_read(name))
        for name in filenames
    }


def expand_dependencies(query: str) -> str:
    """Prepend the shared CTEs listed in the query's ``-- uses:`` line, if any."""
    uses_match = _USES_PATTERN.search(query)
    if uses_match is None:
        return query
    ctes = ",\n".join(
        _load_shared_cte(name.strip()) for name in uses_match[1].split(",")
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query})"


def _load_shared_cte(name: str) -> str:
    if name != "builtin_rules":
        return _read(f"shared/{name}.sql").rstrip()
    rows = ",\n".join(map(_format_rule_row, BUILTIN_RULES))
    return f"rules (rule_id, priority, pattern, template) AS (VALUES\n{rows})"


def _format_rule_row(rule: Rule) -> str:
    rule_id, pattern, template = map(
        _quote, (rule.rule_id, rule.pattern, rule.template)
    )
    return f"({rule_id}, {rule.priority}, {pattern}, {template})"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _read(relative_path: str) -> str:
    return _SQL_DIR.joinpath(relative_path).read_text(encoding="utf-8")
