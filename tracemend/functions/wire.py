"""The wire format: one UTF-8 JSON object per message, with timestamps in epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracemend.functions.clock import SECOND

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_NUMBER_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?\s*\z"
)
_SECONDS_TYPE = "decimal(19,6)"

# Valid range in epoch seconds: start of year 1 (inclusive) to start of year 10000 (exclusive).
_MIN_EPOCH_SECONDS = -62_135_596_800
_END_EPOCH_SECONDS = 253_402_300_800


def encode_object(*fields: Column | str) -> Column:
    """Serialize the fields, in order, to a UTF-8 JSON object. Null fields are omitted."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).cast("binary")


def parse_object(value: Column | str, schema_ddl: str) -> Column:
    """Parse message bytes with a fixed schema. Validate the result with ``is_valid_object``."""
    text = F.try_validate_utf8(value)
    return F.from_json(
        text, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON
    )


def is_valid_object(parsed: Column) -> Column:
    """Return whether the parsed message was one complete JSON object in valid UTF-8."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, using a decimal to preserve microsecond precision."""
    return (F.unix_micros(timestamp).cast("decimal(19,0)") / SECOND).cast(_SECONDS_TYPE)


def from_epoch_seconds(seconds_text: Column) -> Column:
    """Parse epoch seconds as a timestamp. Return null if malformed or outside years 1 to 9999."""
    seconds = F.when(
        seconds_text.rlike(_NUMBER_PATTERN), seconds_text.try_cast(_SECONDS_TYPE)
    )
    in_range = (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _END_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))
