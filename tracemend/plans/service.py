"""Jobs that correlate requests with responses and report on delivery and latency."""

from pyspark.sql import DataFrame, SparkSession

from tracemend.operators import correlation
from tracemend.reports import delivery, service
from tracemend.sources.archive import read_table
from tracemend.sources.topics import ArchivedTopic


def lookup_response(
    spark: SparkSession, archive: str, request_id: str | None = None
) -> DataFrame:
    """Look up the responses for ``request_id``, or for every id with a triage label if omitted.

    Returns all matching responses, including redeliveries.
    """
    lookup_ids = (
        read_table(spark, archive, "triage_labels")
        if request_id is None
        else request_id
    )
    return correlation.lookup_responses(
        read_table(spark, archive, "responses"), lookup_ids
    )


def first_response(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate responses by request id, keeping the one the sender would have seen.

    The earliest response is kept, with ties broken by lowest offset.
    """
    first_responses = correlation.get_first_responses(
        read_table(spark, archive, "responses")
    )
    return first_responses.select(
        "request_id", "response_offset", "error_type", "fix", "received_at"
    )


def correlate_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Join each request to its first response within the timeout.

    A request is included if a response with its id arrived within 30 seconds of sent_at. wait_us is
    the latency of the first such response.
    """
    return correlation.get_answered_requests(
        *_read_requests_and_responses(spark, archive)
    )


def timed_out_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Return the timed-out requests, which ``correlate_responses`` excludes.

    reason is 'late' if a response arrived after the 30-second timeout, 'early' if all responses
    predate the request, and 'lost' if there was no response.
    """
    return correlation.get_timed_out_requests(
        *_read_requests_and_responses(spark, archive)
    )


def reconcile_request_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile the request and response logs by request id.

    Returns the ids that do not have exactly one request and one response, with both counts and the
    number of distinct errors and fixes.
    """
    return delivery.reconcile_ids(*_read_requests_and_responses(spark, archive))


def request_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Report request data quality by host to identify faulty clients.

    Counts missing, malformed and duplicate ids, blank errors and missing timestamps.
    """
    return delivery.request_quality(read_table(spark, archive, "requests"))


def offset_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Detect message loss from offset gaps, which the worker skips silently.

    Returns one row per gap in either topic, with its first and last missing offsets and its size.
    """
    topic_names = ("request_topic", "response_topic")
    topics = {name: ArchivedTopic(spark, archive, name).read() for name in topic_names}
    return delivery.find_offset_gaps(topics).drop("partition")


def response_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the daily latency of model responses with that of all other responses.

    Returns the exact p50, p95, p99 and maximum per day and tier, in microseconds. Late responses
    are included with their full latency.
    """
    return service.daily_latency(*_read_requests_and_responses(spark, archive))


def approx_wait_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate latency percentiles by host to find where users wait longest.

    Returns the sample count and approximate p50, p90 and p99 for each host.
    """
    return service.latency_quantiles_by_host(
        *_read_requests_and_responses(spark, archive)
    )


def hourly_service_level(spark: SparkSession, archive: str) -> DataFrame:
    """Report hourly compliance with the 30-second response SLA.

    For each hour with requests, returns the fraction answered on time. share_24h is the same metric
    over a rolling window of 24 clock hours ending with that hour.
    """
    return service.hourly_service_level(*_read_requests_and_responses(spark, archive))


def request_backlog(spark: SparkSession, archive: str) -> DataFrame:
    """Report the worker's queue depth by minute.

    For each minute with activity, counts the requests sent, answered and still pending at its end.
    Requests that were never answered are excluded.
    """
    return service.backlog_by_minute(*_read_requests_and_responses(spark, archive))


def worker_outages(spark: SparkSession, archive: str) -> DataFrame:
    """Detect worker outages and report their time ranges and user impact.

    An outage is a gap of more than 5 minutes between consecutive responses during which at least 3
    requests were sent.
    """
    return service.worker_outages(*_read_requests_and_responses(spark, archive))


def _read_requests_and_responses(
    spark: SparkSession, archive: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, archive, "requests"), read_table(
        spark, archive, "responses"
    )
