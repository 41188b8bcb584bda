"""Shared helpers that keep text processing consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# All Unicode whitespace and separator characters. Spark's trim removes only U+0020 by default.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

PREVIEW_LENGTH = 120

_LAST_UNINDENTED_LINE = rf"(?s)\A(?:.*\n)?([^{WHITE_SPACE}][^\n]*)"


def or_empty(text: Text) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Text) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Text) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return ~or_empty(text).rlike(f"[^{WHITE_SPACE}]")


def single_line_prefix(text: Text, length: int) -> Column:
    """Return the first ``length`` characters, replacing line feeds with spaces."""
    return F.replace(F.substring(or_empty(text), 1, length), F.lit("\n"), F.lit(" "))


def preview(text: Text) -> Column:
    """Return a truncated, single-line preview of the text for logging."""
    return single_line_prefix(text, PREVIEW_LENGTH)


def signature(text: Text) -> Column:
    """Return the error signature: the last unindented line, with numbers replaced by '#'.

    Stack frames are indented, so this is the final message of a Python traceback or the last cause
    in a Java stack trace. The signature is empty if there is no such line.
    """
    line = F.regexp_extract(or_empty(text), _LAST_UNINDENTED_LINE, 1)
    return F.regexp_replace(strip(line), "[0-9]+", "#")


def word_set(text: Text) -> Column:
    """Tokenize the text into distinct, lowercased runs of ASCII letters."""
    normalized = F.lower(F.regexp_replace(or_empty(text), "[^A-Za-z]+", " "))
    return F.array_distinct(F.array_remove(F.split(normalized, " "), ""))


def digest(text: Text) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle instead of the text when only equality matters."""
    return F.unhex(F.sha2(text, 256))
