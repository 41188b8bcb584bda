"""Translate a rule's Perl-style pattern for the regex engine that will run it.

Patterns run on the JVM unless they use unsupported syntax or could overflow its stack.
"""

import re
from collections import deque
from functools import lru_cache

import regex

# i: ignore case. d: only a line feed ends a line. U: digits, letters and case follow Unicode.
_FLAGS = "(?idU)"

_TOKEN = re.compile(
    r"""
      \\Q.*?\\E                                    # quoted text
    | \(\?\#[^)]*\)                                # comment
    | \(\?P=\w+\) | \\k<\w+>                       # repeat of a named group
    | \\[pPxN]\{[^}]*\}                            # escape with an argument
    | \\0[0-7]{0,2} | \\[1-3][0-7]{2}              # octal escape
    | \\.                                          # any other escape
    | \[\^?+\]?+(?:\[:[a-z]+:\]|\\.|[^\]\\])*+\]   # character class
    | \((?:\?:|\?P?<\w+>)?                         # start of a group
    | \{(?:[0-9]+,?[0-9]*|,[0-9]+)\}               # counted repeat
    | .
    """,
    re.VERBOSE | re.DOTALL,
)
_NAMED_GROUP = re.compile(r"\(\?P?<(\w+)>")
_NAMED_BACKREFERENCE = re.compile(r"(?:\(\?P=|\\k<)(\w+)[)>]")
_CLASS_MEMBER = re.compile(
    r"\[:[a-z]+:\]|\\[pPx]\{[^}]*\}|\\[0-7]{1,3}|\\.|.", re.DOTALL
)
_OCTAL = re.compile(r"\\(0[0-7]*|[0-7]{3})")
_HEX = re.compile(r"\\x\{([0-9A-Fa-f]{1,5})\}")
_NUMBERED_BACKREFERENCE = re.compile(r"\\([1-9])")
_SINGLE_CHARACTER = re.compile(
    r"[^\\^$*+?()\[{|]|\\[dDsSwWnrtf]|\\[^0-9A-Za-z]|\[.+\]", re.DOTALL
)
# Quantifiers that allow more than 99 repetitions.
_LARGE_QUANTIFIER = re.compile(r"[*+]|\{[0-9]+,\}|\{.*[0-9]{3}\}")
_INLINE_FLAGS = re.compile(r"\(\?[a-zA-Z]*[sx-]")
# Conditionals, recursion, branch reset groups and match resets.
_JVM_UNSUPPORTED_SYNTAX = re.compile(r"\(\?(?:[(|R&0-9]|P>)|\\K")
_QUANTIFIER = re.compile(r"[*+?]|\{.+\}")
_ASCII_LITERAL = re.compile(r"(?![.^$*+?(])[ -~]|\\(?![0-9A-Za-z])[ -~]")

_SELECTIVE_KEYWORD_LENGTH = 4

# Inline flags, lookarounds and multi-character escapes, after which characters may not be literal.
_UNANALYZABLE_SYNTAX = re.compile(r"\(\?(?!:|P?<\w)|\\[0-9cgkpPuxNQ]")


def to_spark_regex(pattern: str) -> str:
    """Translate the pattern to JVM regex syntax and prepend the flags shared by all rules."""
    return _FLAGS + "".join(_to_jvm_tokens(pattern))


@lru_cache(maxsize=1024)
def python_regex(pattern: str) -> regex.Pattern:
    """Compile the pattern with the ``regex`` package, matching ``to_spark_regex`` semantics."""
    return regex.compile(
        "".join(map(_to_python_syntax, _TOKEN.findall(pattern))), regex.IGNORECASE
    )


def needs_python(pattern: str) -> bool:
    """Return whether the pattern is unsupported on the JVM or could overflow its stack.

    The JVM engine recurses on each repetition of a group containing alternation or quantifiers.
    A few thousand repetitions overflow the stack, which kills the executor.
    """
    tokens = _to_jvm_tokens(pattern)
    if _JVM_UNSUPPORTED_SYNTAX.search(
        "".join(t if len(t) == 1 or t == r"\K" else "_" for t in tokens)
    ):
        return True
    branching_stack = [False]
    for token, next_token in zip(tokens, [*tokens[1:], ""]):
        if token.startswith("("):
            branching_stack.append(False)
        elif token == ")" and len(branching_stack) > 1:
            has_branches = branching_stack.pop()
            if has_branches and _LARGE_QUANTIFIER.fullmatch(next_token):
                return True
            branching_stack[-1] |= has_branches
        elif (
            token == "|"
            or _QUANTIFIER.fullmatch(token)
            or _NUMBERED_BACKREFERENCE.fullmatch(token)
        ):
            branching_stack[-1] = True
    return False


def max_backreference(pattern: str) -> int:
    """Return the highest numbered backreference, or 0 if none. The JVM does not validate these."""
    references = filter(
        None, map(_NUMBERED_BACKREFERENCE.fullmatch, _TOKEN.findall(pattern))
    )
    return max((int(reference[1]) for reference in references), default=0)


def extract_keywords(pattern: str) -> tuple[str, ...]:
    """Return lowercase ASCII keywords, at least one of which appears in every match.

    A substring prefilter is several times cheaper than a case-insensitive search, and it avoids
    heavy backtracking on text that cannot match anyway. If no required literal can be found, the
    keyword is the empty string, which matches any text.
    """
    return extract_required_keyword_sets(pattern)[0]


def extract_required_keyword_sets(pattern: str) -> list[tuple[str, ...]]:
    """Return candidate sets for ``extract_keywords``, best first. Every match satisfies each."""
    tokens = deque(_TOKEN.findall(pattern))
    if _UNANALYZABLE_SYNTAX.search(pattern) or r"\K" in tokens:
        return [("",)]
    best, *others = _parse_alternative_keywords(tokens)
    if tokens:
        return [_parse_group_keywords(deque(_TOKEN.findall(pattern)))]
    return [
        best,
        *(
            keywords
            for keywords in others
            if min(map(len, keywords)) >= _SELECTIVE_KEYWORD_LENGTH
        ),
    ]


def _to_jvm_tokens(pattern: str) -> list[str]:
    """Return JVM tokens, rewriting single-character alternations as classes to avoid recursion."""
    tokens = _TOKEN.findall(pattern)
    jvm_tokens = list(map(_to_jvm_syntax, tokens))
    if _INLINE_FLAGS.search(pattern):
        return jvm_tokens
    start = 0
    for index, token in enumerate(tokens):
        if token.startswith("(") and not token.endswith(")"):
            start = index + 1
        elif token == ")" and start and _are_single_characters(tokens[start:index]):
            members = "".join(map(_to_class_member, jvm_tokens[start:index:2]))
            jvm_tokens[start:index] = [f"[{members}]", *[""] * (index - start - 1)]
            if tokens[start - 1] == "(?:":
                jvm_tokens[start - 1] = jvm_tokens[index] = ""
    return list(filter(None, jvm_tokens))


def _are_single_characters(group_tokens: list[str]) -> bool:
    is_alternation = len(group_tokens) % 2 == 1 and set(group_tokens[1::2]) == {"|"}
    return is_alternation and all(map(_SINGLE_CHARACTER.fullmatch, group_tokens[::2]))


def _to_class_member(token: str) -> str:
    if token == ".":
        return r"[^\n]"
    return token if len(token) > 1 else rf"\x{{{ord(token):x}}}"


def _to_python_syntax(token: str) -> str:
    if token.startswith(r"\Q") and token.endswith(r"\E"):
        return regex.escape(token[2:-2])
    if backreference := _NAMED_BACKREFERENCE.fullmatch(token):
        return f"(?P={backreference[1]})"
    replacements = {"{": r"\{", r"\e": r"\x1b", r"\z": r"\Z", r"\Z": r"(?=\n?\Z)"}
    return replacements.get(token) or _HEX.sub(
        lambda match: rf"\U{int(match[1], 16):08x}", token
    )


def _to_jvm_syntax(token: str) -> str:
    if _OCTAL.fullmatch(token):
        return _to_jvm_class_member(token)
    if token == "{":
        return r"\{"
    if token.startswith("{,"):
        return "{0" + token[1:]
    if token.startswith("(?#"):
        return ""
    if group := _NAMED_GROUP.fullmatch(token):
        return f"(?<{_to_jvm_group_name(group[1])}>"
    if backreference := _NAMED_BACKREFERENCE.fullmatch(token):
        return rf"\k<{_to_jvm_group_name(backreference[1])}>"
    if token.startswith("[") and len(token) > 1:
        return "[" + "".join(
            map(_to_jvm_class_member, _CLASS_MEMBER.findall(token[1:]))
        )
    return token


def _to_jvm_group_name(name: str) -> str:
    """Hex-encode a group name, since the JVM allows only ASCII letters and digits in it."""
    return f"g{name.encode().hex()}"


def _to_jvm_class_member(member: str) -> str:
    if replacement := {
        r"\b": r"\x08",
        "[:word:]": r"\w",
        "[:ascii:]": r"\p{ASCII}",
    }.get(member):
        return replacement
    if re.fullmatch(r"\\[0-7]+", member):
        return rf"\x{{{int(member[1:], 8):x}}}"
    if member.startswith("[:"):
        return rf"\p{{{member[2:-2]}}}"
    return "\\" + member if member in ("[", "&") else member


def _parse_group_keywords(tokens: deque[str]) -> tuple[str, ...]:
    """Consume a group through its closing parenthesis and collect each alternative's keywords."""
    keywords = _parse_alternative_keywords(tokens)[0]
    while tokens and tokens.popleft() == "|":
        keywords += _parse_alternative_keywords(tokens)[0]
    return keywords


def _parse_alternative_keywords(tokens: deque[str]) -> list[tuple[str, ...]]:
    """Consume one alternative and return its required literals and group keywords, longest first."""
    keyword_sets = []
    literal = ""
    while tokens and tokens[0] not in ("|", ")"):
        token = tokens.popleft()
        group_keywords = _parse_group_keywords(tokens) if token.startswith("(") else ()
        is_required = not (tokens and _QUANTIFIER.fullmatch(tokens[0]))
        if is_required and _ASCII_LITERAL.fullmatch(token):
            literal += token[-1].lower()
            continue
        keyword_sets.append((literal,))
        literal = ""
        if is_required and group_keywords:
            keyword_sets.append(group_keywords)
    return sorted(
        [*keyword_sets, (literal,)], key=lambda keywords: -min(map(len, keywords))
    )
