"""Jobs that build, encode, publish, read and decode messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.functions.text import preview
from tracemend.operators import messages
from tracemend.operators.correlation import unanswered_requests
from tracemend.operators.diagnosis import diagnose
from tracemend.operators.loading import RequestLoader
from tracemend.operators.submission import Outbox
from tracemend.sources.archive import read_archived_requests, read_table
from tracemend.sources.folders import resolve_output_folder
from tracemend.sources.topics import EARLIEST, ArchivedTopic, FolderTopic
from tracemend.streaming.client import ResponseLoader


def decode_requests(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Decode the request topic into a typed table, quarantining malformed messages.

    Writes two plain Parquet partitions to ``<output>/version=current``: ``kind=requests`` for typed
    rows and ``kind=quarantine`` for raw payloads that are not JSON objects. A rerun overwrites
    both. Returns one row per message, with readable=false for quarantined ones.
    """
    loader = RequestLoader(resolve_output_folder(spark, output))
    loader.load(ArchivedTopic(spark, archive, "request_topic").read())
    columns = ["request_offset", "readable", "request_id", "error", "event_time"]
    return loader.requests().select(columns).union(loader.quarantined().select(columns))


def decode_responses(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Stream the response topic into a typed table, quarantining malformed messages.

    Progress is checkpointed in ``output``, so a rerun only appends new messages. Returns one row
    per message, with readable=false for quarantined ones. A missing type defaults to 'Unknown'.
    """
    topic = ArchivedTopic(spark, archive, "response_topic")
    loader = ResponseLoader(topic, resolve_output_folder(spark, output), EARLIEST)
    loader.drain()
    columns = [
        "response_offset",
        "readable",
        "request_id",
        "error_type",
        "fix",
        "received_at",
    ]
    return (
        loader.table.read()
        .select(columns)
        .union(loader.quarantine.read().select(columns))
    )


def request_defaults(spark: SparkSession, archive: str) -> DataFrame:
    """Decode request messages and fill nulls, as a worker using default ids would."""
    requests = messages.decode_requests(
        ArchivedTopic(spark, archive, "request_topic").read()
    )
    filled = messages.with_request_defaults(requests, messages.UNKNOWN_ID)
    return filled.select("request_offset", "request_id", "error")


def error_preview(spark: SparkSession, archive: str) -> DataFrame:
    """Return a single-line preview of each archived error, for logs and listings."""
    requests = read_archived_requests(spark, archive)
    return requests.select("request_offset", preview("error").alias("preview"))


def drop_blank_errors(spark: SparkSession, archive: str) -> DataFrame:
    """Return the non-blank captured outputs, stripped as they would be for publishing."""
    captures = read_table(spark, archive, "captures")
    return messages.drop_blank_errors(captures, "content").select("capture_id", "error")


def build_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Assign a new request id and a send time to each non-blank capture, without publishing."""
    return messages.build_requests(read_table(spark, archive, "captures"))


def encode_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Serialize each archived request as a JSON message."""
    encoded = messages.encode_requests(read_archived_requests(spark, archive))
    return encoded.select(
        "request_offset", F.col("value").cast("string").alias("message")
    )


def encode_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Serialize each archived response as a JSON message."""
    encoded = messages.encode_responses(read_table(spark, archive, "responses"))
    return encoded.select(
        "response_offset", F.col("value").cast("string").alias("message")
    )


def write_requests(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Publish all archived requests to a topic, to load-test a worker, and read them back."""
    return _publish_requests(read_archived_requests(spark, archive), output)


def write_responses(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Diagnose archived requests with the current rules, publish the responses and read them back."""
    topic = FolderTopic(resolve_output_folder(spark, output))
    topic.publish(
        messages.encode_responses(diagnose(read_archived_requests(spark, archive)))
    )
    return messages.decode_responses(topic.read()).select(
        "request_id", "error_type", "fix"
    )


def submit_captures(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Submit captured command outputs for diagnosis.

    Each capture is stripped, assigned a random UUID and published to a topic in ``output``. Blank
    captures are skipped and their count is logged. The result is read back from the topic.
    """
    folder = resolve_output_folder(spark, output)
    topic = FolderTopic(folder / "requests")
    outbox = Outbox(folder / "outbox", topic)
    outbox.submit(read_table(spark, archive, "captures"))
    sent_ids = outbox.sent.read().select("capture_id", "request_id")
    published = _read_published_requests(topic).join(sent_ids, "request_id")
    return published.select("capture_id", "request_id", "error", "sent_at")


def resend_unanswered_requests(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Republish requests that went unanswered during an outage.

    For each id with no response, the first non-blank request is published to a topic in ``output``
    with its original id and send time. The result is read back from the topic.
    """
    requests = read_archived_requests(spark, archive)
    responses = read_table(spark, archive, "responses")
    return _publish_requests(unanswered_requests(requests, responses), output)


def _publish_requests(requests: DataFrame, output: str | None) -> DataFrame:
    topic = FolderTopic(resolve_output_folder(requests.sparkSession, output))
    topic.publish(messages.encode_requests(requests))
    return _read_published_requests(topic)


def _read_published_requests(topic: FolderTopic) -> DataFrame:
    decoded = messages.decode_requests(topic.read())
    return decoded.select("request_id", "error", F.col("event_time").alias("sent_at"))
