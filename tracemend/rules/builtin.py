"""Built-in rules, available without a rule table, and the fallback fix."""

from tracemend.rules.rule import Rule

# Fallback message for when neither a rule nor a model provides a fix.
DEFAULT_FIX = (
    "No known fix found. Try searching the exact error message on Stack Overflow or the "
    "project's GitHub issues."
)

# Patterns for common Python, Node.js and shell errors, mapped to fix templates in evaluation
# order. Rule ids are assigned by position, starting at R01.
_FIX_BY_PATTERN = {
    r"ModuleNotFoundError: No module named '(.+)'": "pip install {1:root}",
    r"ImportError: No module named '(.+)'": "pip install {1:root}",
    r"ImportError: cannot import name '(.+)' from '(.+)'": (
        "'{1}' doesn't exist in '{2}' — check the module version or spelling"
    ),
    r"SyntaxError: invalid syntax": (
        "Syntax error — check for missing colons, brackets, or quotes near the line shown above"
    ),
    r"NameError: name '(.+)' is not defined": (
        "'{1}' is not defined — check spelling or make sure it is imported/assigned first"
    ),
    r"TypeError: (.+) takes (\d+) positional argument": (
        "Wrong number of arguments passed to {1} — expected {2}"
    ),
    r"TypeError: '(.+)' object is not (iterable|subscriptable|callable)": (
        "Cannot use '{1}' as {2} — check the variable type"
    ),
    r"FileNotFoundError: .* '(.+)'": (
        "File '{1}' not found — check the path is correct and the file exists"
    ),
    r"PermissionError: .* '(.+)'": "Permission denied on '{1}' — try: chmod +x {1}",
    r"IndexError: list index out of range": (
        "List index out of range — check your loop bounds or print len(list) to debug"
    ),
    r"KeyError: '(.+)'": "Key '{1}' not in dictionary — use .get('{1}') to safely access it",
    r"AttributeError: '(.+)' object has no attribute '(.+)'": (
        "'{1}' has no attribute '{2}' — check spelling or object type"
    ),
    r"ZeroDivisionError": "Division by zero — add a check: if denominator != 0 before dividing",
    r"RecursionError: maximum recursion depth exceeded": (
        "Infinite recursion detected — check your base case or add a depth limit"
    ),
    r"MemoryError": "Out of memory — try processing data in chunks or reducing batch size",
    r"Cannot find module '(.+)'": "npm install {1}",
    r"EADDRINUSE.*:(\d+)": "Port {1} is already in use — run: lsof -ti:{1} | xargs kill",
    r"ENOENT: no such file or directory, open '(.+)'": (
        "File '{1}' not found — check the path is correct"
    ),
    r"EACCES: permission denied": (
        "Permission denied — try: sudo npm install or fix directory ownership"
    ),
    r"command not found: (.+)": "'{1}' is not installed — install it or check: which {1}",
    r"No such file or directory": "File or directory not found — double-check the path",
    r"connection refused": (
        "Connection refused — check if the target service is running on the expected port"
    ),
    r"timed? ?out": "Request timed out — check network connectivity or increase the timeout value",
    r"out of memory|OOM": (
        "Out of memory — reduce data size, increase memory allocation, or process in batches"
    ),
    r"disk quota exceeded": "Disk quota exceeded — free up space with: du -sh * | sort -rh | head",
    r"Killed": "Process was killed — likely OOM. Check memory usage with: free -h",
}

BUILTIN_RULES = tuple(
    Rule(f"R{position:02d}", position, pattern, template)
    for position, (pattern, template) in enumerate(_FIX_BY_PATTERN.items(), start=1)
)

_RULE_BY_ID = {rule.rule_id: rule for rule in BUILTIN_RULES}


def builtin_rule(rule_id: str) -> Rule:
    """Return the built-in rule with the given id."""
    return _RULE_BY_ID[rule_id]
