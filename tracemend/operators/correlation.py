"""Correlate requests with responses, avoiding many-to-many joins since ids repeat on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.clock import SECOND
from tracemend.operators.bloom import apply_bloom_filter
from tracemend.operators.frames import keep_first
from tracemend.operators.messages import drop_blank_errors, response_type
from tracemend.operators.neighbours import with_neighbours
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.sources.folders import materialize

# How long a sender waits for a response. The deadline is inclusive.
DEADLINE_US = 30 * SECOND

# On equal timestamps a request sorts before a response, so that the two can be matched.
_REQUEST, _RESPONSE = 0, 1


def lookup_responses(responses: DataFrame, request_ids: DataFrame | str) -> DataFrame:
    """Return all responses for a single request id, or for a DataFrame's request_id values."""
    if isinstance(request_ids, str):
        matched = responses.filter(F.col("request_id") == request_ids)
    else:
        matched = filter_by_request_ids(responses, request_ids)
    return matched.withColumn("error_type", response_type())


def get_first_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest response per request id, deduplicating redeliveries."""
    responses_with_id = responses.filter(F.col("request_id").isNotNull())
    typed_responses = responses_with_id.withColumn("error_type", response_type())
    return keep_first(typed_responses, "request_id", "received_at", "response_offset")


def distinct_request_ids(df: DataFrame) -> DataFrame:
    """Return the distinct request ids in a DataFrame."""
    return df.select("request_id").distinct()


def filter_by_request_ids(df: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Semi-join to ``request_ids``. A Bloom filter prunes most other rows before the shuffle."""
    hot_keys = find_hot_keys(df, "request_id")
    candidates = apply_bloom_filter(df, request_ids, "request_id")
    return lookup_join(
        candidates,
        distinct_request_ids(request_ids),
        "request_id",
        how="left_semi",
        hot=hot_keys,
    )


def with_first_response(
    requests: DataFrame, responses: DataFrame, *detail_cols: Column | str
) -> DataFrame:
    """Add the first response, however late, to each request that has an id and a send time.

    This is the earliest response with the same id received at or after sent_at, with ties broken by
    lowest offset. wait_us is the latency in microseconds, and reply is a struct containing
    ``detail_cols``. Both are null if there is no such response. answered_before indicates whether
    a response with the same id arrived before sent_at.

    Requests and responses are unioned into one timeline per id, so an id used a million times
    produces two million rows rather than a million squared.
    """
    request_events = requests.dropna(subset=["request_id", "sent_at"]).withColumns(
        {
            "_time": F.unix_micros("sent_at"),
            "_side": F.lit(_REQUEST),
            "_offset": F.col("request_offset"),
        }
    )
    received_us = F.unix_micros("received_at")
    response_events = responses.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        received_us.alias("_time"),
        F.lit(_RESPONSE).alias("_side"),
        F.col("response_offset").alias("_offset"),
        F.struct(received_us.alias("received_us"), *detail_cols).alias("_reply"),
    )
    timeline = request_events.unionByName(response_events, allowMissingColumns=True)
    order_cols = ["_time", "_side", "_offset"]
    return (
        with_neighbours(timeline, ["request_id"], order_cols, F.col("_reply"))
        .filter(F.col("_side") == _REQUEST)
        .select(
            *requests.columns,
            F.col("next").alias("reply"),
            (F.col("next.received_us") - F.col("_time")).alias("wait_us"),
            F.col("previous").isNotNull().alias("answered_before"),
        )
    )


def get_requests_with_response(
    requests: DataFrame, responses: DataFrame, *detail_cols: Column | str
) -> DataFrame:
    """Apply ``with_first_response`` and keep only the requests that received a response."""
    return with_first_response(requests, responses, *detail_cols).filter(
        F.col("wait_us").isNotNull()
    )


def is_within_deadline(deadline_us: int = DEADLINE_US) -> Column:
    """Return whether a ``with_first_response`` row was answered by the deadline. Never null."""
    return F.coalesce(F.col("wait_us") <= deadline_us, F.lit(False))


def get_answered_requests(
    requests: DataFrame, responses: DataFrame, deadline_us: int = DEADLINE_US
) -> DataFrame:
    """Return each request answered by the deadline, with the response its sender received."""
    detail_cols = ["response_offset", response_type().alias("error_type"), "fix"]
    return (
        with_first_response(requests, responses, *detail_cols)
        .filter(is_within_deadline(deadline_us))
        .select(
            "request_offset",
            "request_id",
            "reply.response_offset",
            "reply.error_type",
            "reply.fix",
            "wait_us",
        )
    )


def get_timed_out_requests(
    requests: DataFrame, responses: DataFrame, deadline_us: int = DEADLINE_US
) -> DataFrame:
    """Return each request that was not answered by the deadline, with the reason.

    - 'late': a response arrived after the deadline.
    - 'early': all responses arrived before the request, according to the sender's clock.
    - 'lost': no response arrived.
    """
    timed_out = with_first_response(requests, responses).filter(
        ~is_within_deadline(deadline_us)
    )
    reason = (
        F.when(F.col("wait_us").isNotNull(), "late")
        .when(F.col("answered_before"), "early")
        .otherwise("lost")
    )
    return timed_out.select(
        "request_offset", "request_id", "sent_at", reason.alias("reason")
    )


def unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first request with a non-blank error for each id that has no response.

    The anti-join uses only the id columns, so error text is shuffled only for unanswered ids.
    """
    unanswered_ids = materialize(
        distinct_request_ids(requests).join(
            distinct_request_ids(responses), "request_id", "anti"
        )
    )
    candidates = requests.select("request_id", "request_offset", "error", "sent_at")
    unanswered = filter_by_request_ids(drop_blank_errors(candidates), unanswered_ids)
    return keep_first(unanswered, "request_id", "request_offset").drop("request_offset")
