"""Build, encode and decode request and response messages in batch or streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.text import is_blank, or_empty, strip
from tracemend.functions.wire import (
    encode_object,
    from_epoch_seconds,
    is_valid_object,
    parse_object,
    to_epoch_seconds,
)
from tracemend.operators.frames import with_pushdown_barrier

# A variant preserves the timestamp's full precision, whether it was sent as a number or a string.
REQUEST_SCHEMA = "request_id string, error string, timestamp variant"
RESPONSE_SCHEMA = "request_id string, error_type string, fix string"

# Defaults for a missing request id (opt-in) and a missing response error type.
UNKNOWN_ID = "unknown"
UNKNOWN_RESPONSE_TYPE = "Unknown"


def drop_blank_errors(df: DataFrame, text_column: str = "error") -> DataFrame:
    """Drop rows where ``text_column`` is blank and set ``error`` to its stripped value."""
    return df.filter(~is_blank(text_column)).withColumn("error", strip(text_column))


def build_requests(captures: DataFrame) -> DataFrame:
    """Build one request per non-blank capture: capture_id, request_id, error and sent_at.

    The ids are non-deterministic. Materialize the result before reusing it to keep them stable.
    """
    return drop_blank_errors(captures, "content").select(
        "capture_id",
        F.expr("uuid()").alias("request_id"),
        "error",
        F.col("captured_at").alias("sent_at"),
    )


def request_value() -> Column:
    """Serialize request_id, error and sent_at into a request payload."""
    return encode_object(
        "request_id", "error", to_epoch_seconds("sent_at").alias("timestamp")
    )


def response_value() -> Column:
    """Serialize only request_id, error_type and fix into a response payload."""
    return encode_object("request_id", "error_type", "fix")


def encode_requests(requests: DataFrame) -> DataFrame:
    """Add a ``value`` column with the serialized payload of each request."""
    return requests.withColumn("value", request_value())


def encode_responses(diagnoses: DataFrame) -> DataFrame:
    """Add a ``value`` column with the serialized response payload of each diagnosis."""
    return diagnoses.withColumn("value", response_value())


def decode_requests(messages: DataFrame) -> DataFrame:
    """Add readable, request_id, error and event_time, and rename offset to request_offset.

    No message is dropped. Anything other than a complete JSON object gets readable=false and null
    fields. Missing keys also decode to null. An invalid timestamp only makes event_time null.
    """
    fields = {
        "request_id": _parsed_field("request_id"),
        "error": _parsed_field("error"),
        "event_time": from_epoch_seconds(_parsed_field("timestamp").try_cast("string")),
    }
    return _decode(messages, REQUEST_SCHEMA, fields).withColumnRenamed(
        "offset", "request_offset"
    )


def decode_responses(messages: DataFrame) -> DataFrame:
    """Parse responses, adding readable, request_id, error_type and fix.

    Renames offset to response_offset and broker_time to received_at. No message is dropped.
    Anything other than a complete JSON object is treated as having no keys.
    """
    fields = {
        "request_id": _parsed_field("request_id"),
        "error_type": response_type(_parsed_field("error_type")),
        "fix": _parsed_field("fix"),
    }
    renames = {"offset": "response_offset", "broker_time": "received_at"}
    return _decode(messages, RESPONSE_SCHEMA, fields).withColumnsRenamed(renames)


def with_request_defaults(
    requests: DataFrame, default_id: str | None = None
) -> DataFrame:
    """Fill a null error with an empty string and a null request_id with ``default_id``, if set."""
    return requests.withColumns(
        {
            "request_id": F.coalesce("request_id", F.lit(default_id)),
            "error": or_empty("error"),
        }
    )


def response_type(error_type: Column | str = "error_type") -> Column:
    """Return the error type shown to the sender, defaulting to 'Unknown' when null."""
    return F.coalesce(error_type, F.lit(UNKNOWN_RESPONSE_TYPE))


def _decode(messages: DataFrame, schema: str, fields: dict[str, Column]) -> DataFrame:
    return (
        with_pushdown_barrier(messages, "_parsed", parse_object("value", schema))
        .withColumn("readable", is_valid_object(F.col("_parsed")))
        .withColumns(fields)
        .drop("_parsed")
    )


def _parsed_field(name: str) -> Column:
    return F.when(F.col("readable"), F.col("_parsed")[name])
