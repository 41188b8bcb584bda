"""Synthetic error messages and their expected diagnoses under the built-in rules."""

from typing import NamedTuple


class Case(NamedTuple):
    text: str | None
    error_type: str
    rule_id: str | None
    fix: str


NO_FIX = (
    "No known fix found. Try searching the exact error message on Stack Overflow or the "
    "project's GitHub issues."
)
_OOM_FIX = "Out of memory — reduce data size, increase memory allocation, or process in batches"
_TIMEOUT_FIX = (
    "Request timed out — check network connectivity or increase the timeout value"
)
_KILLED_FIX = "Process was killed — likely OOM. Check memory usage with: free -h"
_CHUNKING_FIX = "Out of memory — try processing data in chunks or reducing batch size"

PER_RULE_CASES = [
    Case(
        "ModuleNotFoundError: No module named 'yaml.loader'",
        "ModuleNotFoundError",
        "R01",
        "pip install yaml",
    ),
    Case(
        "ImportError: No module named 'requests'",
        "ImportError",
        "R02",
        "pip install requests",
    ),
    Case(
        "ImportError: cannot import name 'Mapping' from 'collections'",
        "ImportError",
        "R03",
        "'Mapping' doesn't exist in 'collections' — check the module version or spelling",
    ),
    Case(
        "SyntaxError: invalid syntax",
        "SyntaxError",
        "R04",
        "Syntax error — check for missing colons, brackets, or quotes near the line shown above",
    ),
    Case(
        "NameError: name 'total' is not defined",
        "NameError",
        "R05",
        "'total' is not defined — check spelling or make sure it is imported/assigned first",
    ),
    Case(
        "TypeError: load() takes 2 positional arguments but 3 were given",
        "TypeError",
        "R06",
        "Wrong number of arguments passed to load() — expected 2",
    ),
    Case(
        "TypeError: 'int' object is not subscriptable",
        "TypeError",
        "R07",
        "Cannot use 'int' as subscriptable — check the variable type",
    ),
    Case(
        "FileNotFoundError: [Errno 2] No such file or directory: 'in.csv'",
        "FileNotFoundError",
        "R08",
        "File 'in.csv' not found — check the path is correct and the file exists",
    ),
    Case(
        "PermissionError: [Errno 13] Permission denied: 'run.sh'",
        "PermissionError",
        "R09",
        "Permission denied on 'run.sh' — try: chmod +x run.sh",
    ),
    Case(
        "IndexError: list index out of range",
        "IndexError",
        "R10",
        "List index out of range — check your loop bounds or print len(list) to debug",
    ),
    Case(
        "KeyError: 'user'",
        "KeyError",
        "R11",
        "Key 'user' not in dictionary — use .get('user') to safely access it",
    ),
    Case(
        "AttributeError: 'NoneType' object has no attribute 'split'",
        "AttributeError",
        "R12",
        "'NoneType' has no attribute 'split' — check spelling or object type",
    ),
    Case(
        "ZeroDivisionError: division by zero",
        "ZeroDivisionError",
        "R13",
        "Division by zero — add a check: if denominator != 0 before dividing",
    ),
    Case(
        "RecursionError: maximum recursion depth exceeded",
        "RecursionError",
        "R14",
        "Infinite recursion detected — check your base case or add a depth limit",
    ),
    Case("MemoryError", "MemoryError", "R15", _CHUNKING_FIX),
    Case(
        "Error: Cannot find module 'lodash.get'",
        "UnknownError",
        "R16",
        "npm install lodash.get",
    ),
    Case(
        "Error: listen EADDRINUSE: address already in use 0.0.0.0:8080",
        "EADDRINUSE",
        "R17",
        "Port 8080 is already in use — run: lsof -ti:8080 | xargs kill",
    ),
    Case(
        "Error: ENOENT: no such file or directory, open 'app.json'",
        "ENOENT",
        "R18",
        "File 'app.json' not found — check the path is correct",
    ),
    Case(
        "Error: EACCES: permission denied, mkdir '/opt/app'",
        "EACCES",
        "R19",
        "Permission denied — try: sudo npm install or fix directory ownership",
    ),
    Case(
        "zsh: command not found: jq",
        "UnknownError",
        "R20",
        "'jq' is not installed — install it or check: which jq",
    ),
    Case(
        "cat: notes: No such file or directory",
        "UnknownError",
        "R21",
        "File or directory not found — double-check the path",
    ),
    Case(
        "ConnectionRefusedError: [Errno 111] Connection refused",
        "ConnectionRefusedError",
        "R22",
        "Connection refused — check if the target service is running on the expected port",
    ),
    Case(
        "ssh: connect to host db port 22: Operation timed out",
        "UnknownError",
        "R23",
        _TIMEOUT_FIX,
    ),
    Case("RuntimeError: CUDA out of memory", "RuntimeError", "R24", _OOM_FIX),
    Case(
        "OSError: [Errno 122] Disk quota exceeded",
        "OSError",
        "R25",
        "Disk quota exceeded — free up space with: du -sh * | sort -rh | head",
    ),
    Case("Killed", "UnknownError", "R26", _KILLED_FIX),
]

EDGE_CASES = [
    # Rule order determines the fix; position in the text determines the error type.
    Case(
        "KeyError: 'a'\nImportError: No module named 'b'",
        "KeyError",
        "R02",
        "pip install b",
    ),
    # Rules are case-insensitive; error types are case-sensitive.
    Case(
        "importerror: no module named 'Pillow'",
        "UnknownError",
        "R02",
        "pip install Pillow",
    ),
    # Capture groups are greedy.
    Case(
        "Cannot find module 'a' or 'b'?", "UnknownError", "R16", "npm install a' or 'b"
    ),
    Case(
        "Error: listen EADDRINUSE :::3000 at net:1280:14",
        "EADDRINUSE",
        "R17",
        "Port 14 is already in use — run: lsof -ti:14 | xargs kill",
    ),
    # Unicode digits from any script match.
    Case(
        "😀 EADDRINUSE :٨٠",
        "EADDRINUSE",
        "R17",
        "Port ٨٠ is already in use — run: lsof -ti:٨٠ | xargs kill",
    ),
    # Line feed is the only line terminator.
    Case(
        "zsh: command not found: jq\r\nexit 127",
        "UnknownError",
        "R20",
        "'jq\r' is not installed — install it or check: which jq\r",
    ),
    Case("Cannot find module 'a b'", "UnknownError", "R16", "npm install a b"),
    # Captured text is substituted literally.
    Case(
        r"Cannot find module '$1 \1 {1} %s'",
        "UnknownError",
        "R16",
        r"npm install $1 \1 {1} %s",
    ),
    Case(
        "ImportError: No module named '.hidden'", "ImportError", "R02", "pip install "
    ),
    # Patterns match without regard to word boundaries.
    Case("no room left", "UnknownError", "R24", _OOM_FIX),
    Case(
        "ReferenceError: setTimeout is not defined",
        "ReferenceError",
        "R23",
        _TIMEOUT_FIX,
    ),
    Case(
        "java.lang.OutOfMemoryError: Java heap space",
        "OutOfMemoryError",
        "R15",
        _CHUNKING_FIX,
    ),
    Case("unskilled worker", "UnknownError", "R26", _KILLED_FIX),
]

UNMATCHED_CASES = [
    Case("bash: jq: command not found", "UnknownError", None, NO_FIX),
    Case("KeyError: 0", "KeyError", None, NO_FIX),
    Case("ImportError: No module named yaml", "ImportError", None, NO_FIX),
    Case("Error: connect ECONNREFUSED 192.0.2.1:5432", "UnknownError", None, NO_FIX),
    Case("java.lang.NullPointerException", "NullPointerException", None, NO_FIX),
    Case("S3Error: denied", "UnknownError", None, NO_FIX),
    Case("ParseErrorException", "ParseError", None, NO_FIX),
    Case("GrößeError in xENOENT", "eError", None, NO_FIX),
    Case("KeyError: 'a\nb'", "KeyError", None, NO_FIX),
    Case("", "UnknownError", None, NO_FIX),
    Case(None, "UnknownError", None, NO_FIX),
]

ALL_CASES = PER_RULE_CASES + EDGE_CASES + UNMATCHED_CASES
