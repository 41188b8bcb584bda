"""Jobs that run the streaming services over archived traffic and return their output.

Jobs that take ``output`` stream directly from the archive and checkpoint their progress, so a rerun
only processes new files. The others simulate a service before it is connected to live topics: they
replay the traffic in ordered batches and restart the service between batches.
"""

from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.language_models import GenerationConfig, LanguageModel, model_or_stub
from tracemend.operators.answer_cache import (
    AnswerCache,
    CachingFallback,
    get_latest_answers,
)
from tracemend.operators.frames import create_local_dataframe
from tracemend.operators.inference import ModelFallback
from tracemend.operators.messages import UNKNOWN_ID, decode_responses
from tracemend.operators.submission import Outbox
from tracemend.rules import LIVE, TRIAL, in_stage
from tracemend.sources.archive import read_table, load_site_rules
from tracemend.sources.folders import (
    Folder,
    resolve_output_folder,
    create_scratch_folder,
)
from tracemend.sources.tables import AppendTable
from tracemend.sources.topics import (
    EARLIEST,
    LATEST,
    ArchivedTopic,
    FolderTopic,
    Source,
)
from tracemend.streaming.client import ResponseDeduplicator, ResponseLoader, TopicMirror
from tracemend.streaming.monitors import (
    ErrorRegistry,
    WindowedErrorCounter,
    MissRateMonitor,
)
from tracemend.streaming.replay import (
    equal_width_boundaries,
    replay,
    split_at_boundaries,
    split_by_range,
)
from tracemend.streaming.storms import RetryStormDetector
from tracemend.streaming.waiting import ResponseAwaiter
from tracemend.streaming.worker import BatchReport, Worker

# Default time of a simulated deployment, subscription or rule rollout.
DEFAULT_SWITCH_TIME = datetime(2025, 3, 18, tzinfo=UTC)

_ANSWER_COLUMNS = ["request_offset", "request_id", "error_type", "fix"]
_Monitor = TypeVar("_Monitor", WindowedErrorCounter, ErrorRegistry, RetryStormDetector)


def stream_diagnose(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Run the ``Worker`` with the built-in rules over the request topic.

    Returns the decoded response topic: one response per message, including malformed messages.
    """
    worker = _create_worker(
        _requests(spark, archive), resolve_output_folder(spark, output)
    )
    worker.drain()
    return _read_worker_responses(worker)


def stream_diagnose_with_model(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: LanguageModel | None = None,
    generation: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Run the ``Worker`` with the built-in rules and a language model fallback.

    Returns the decoded response topic. If the model fails or returns an empty answer, the response
    uses the default fix.
    """
    fallback = ModelFallback(model_or_stub(model, output), generation)
    worker = _create_worker(
        _requests(spark, archive),
        resolve_output_folder(spark, output),
        fallback=fallback,
    )
    worker.drain()
    return _read_worker_responses(worker)


def resolve_from_cache(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Run the ``Worker`` with cached model answers as the fallback, so no model is required.

    Returns one row per message, with fix_source set to 'rule', 'cache' or 'default'.
    """
    folder = resolve_output_folder(spark, output)
    cache = _build_cache_from_call_log(archive, folder / "cache")
    worker = _create_journaling_worker(
        _requests(spark, archive), folder, fallback=cache
    )
    worker.drain()
    return worker.journal.read().select("request_offset", "fix_source", "fix")


def resolve_from_cache_or_model(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: LanguageModel | None = None,
    generation: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Run the ``Worker`` with rule, cache and model tiers, calling the model only on a cache miss.

    Returns one row per message, with fix_source set to 'rule', 'cache', 'llm' or 'default'. The
    cache is seeded from the call log and updated with new model answers.
    """
    model_fallback = ModelFallback(model_or_stub(model, output), generation)
    folder = resolve_output_folder(spark, output)
    fallback = CachingFallback(
        _build_cache_from_call_log(archive, folder / "cache"), model_fallback
    )
    worker = _create_journaling_worker(
        _requests(spark, archive), folder, fallback=fallback
    )
    worker.drain()
    return worker.journal.read().select("request_offset", "fix_source", "fix")


def stream_request_log(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Run the ``Worker`` with a human-readable journal for operators.

    Returns one row per message, with its fix and a single-line preview of the error's first 120
    characters. Messages without an id are answered and logged as 'unknown'.
    """
    folder = resolve_output_folder(spark, output)
    worker = _create_journaling_worker(
        _requests(spark, archive), folder, default_id=UNKNOWN_ID
    )
    worker.drain()
    return worker.journal.read().select(
        "request_offset", "request_id", "preview", "fix"
    )


def stream_resume(spark: SparkSession, archive: str) -> DataFrame:
    """Simulate maintenance downtime: the worker stops, a backlog builds up, and it resumes.

    Returns the worker's journal, which must contain every offset exactly once.
    """
    folder = create_scratch_folder(spark, "worker")
    topic = FolderTopic(folder / "requests")
    worker = _create_journaling_worker(topic, folder)
    replay(
        split_by_range(_requests(spark, archive).read(), "offset"),
        topic.restore,
        worker,
    )
    return worker.journal.read().select(_ANSWER_COLUMNS)


def batch_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Collect the worker's progress reports while replaying the request topic.

    Returns the id, offset range and message count of each non-empty micro-batch.
    """
    folder = create_scratch_folder(spark, "worker")
    topic = FolderTopic(folder / "requests")
    reports: list[BatchReport] = []
    worker = _create_worker(topic, folder, on_batch=reports.append)
    replay(
        split_by_range(_requests(spark, archive).read(), "offset"),
        topic.restore,
        worker,
    )
    return create_local_dataframe(
        spark, reports, ", ".join(f"{name} bigint" for name in BatchReport._fields)
    )


def stream_from_latest(
    spark: SparkSession, archive: str, started_at: datetime = DEFAULT_SWITCH_TIME
) -> DataFrame:
    """Simulate an initial deployment at ``started_at`` on a topic with existing messages.

    The worker skips those messages because their senders are no longer waiting. Returns its
    journal, with one row per subsequent message.
    """
    folder = create_scratch_folder(spark, "worker")
    topic = FolderTopic(folder / "requests")
    worker = _create_journaling_worker(topic, folder, start_at=LATEST)
    replay(
        _split_topic_by_time(_requests(spark, archive), started_at),
        topic.restore,
        worker,
    )
    return worker.journal.read().select(_ANSWER_COLUMNS)


def stream_rule_rollout(
    spark: SparkSession, archive: str, rolled_out_at: datetime = DEFAULT_SWITCH_TIME
) -> DataFrame:
    """Simulate a rollout that adds the trial rules to the live rules at ``rolled_out_at``.

    The worker keeps its checkpoint. Returns its journal, where rule_version is 1 for messages
    before the rollout and 2 for the rest.
    """
    rules = load_site_rules(spark, archive, LIVE, TRIAL)
    pre_rollout, post_rollout = _split_topic_by_time(
        _requests(spark, archive), rolled_out_at
    )
    folder = create_scratch_folder(spark, "worker")
    topic = FolderTopic(folder / "requests")
    worker = _create_journaling_worker(topic, folder, rules=in_stage(rules, LIVE))
    replay([pre_rollout], topic.restore, worker)
    worker.roll_out(rules, version=2)
    replay([post_rollout], topic.restore, worker)
    return worker.journal.read().select(
        "request_offset", "rule_version", "rule_id", "fix"
    )


def capture_round_trip(spark: SparkSession, archive: str) -> DataFrame:
    """Run the service end to end: sender, request topic, worker, response topic and back.

    Returns one row per capture: 'answered', with the error type and fix returned for its id, or
    'no_input' if the capture was blank.
    """
    folder = create_scratch_folder(spark, "service")
    captures = read_table(spark, archive, "captures")
    topic = FolderTopic(folder / "requests")
    outbox = Outbox(folder / "outbox", topic)
    outbox.submit(captures)
    worker = _create_worker(topic, folder)
    worker.drain()
    return outbox.answers(captures, decode_responses(worker.responses.read()))


def await_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Run the ``ResponseAwaiter`` over both topics, replayed in broker time order.

    Each request with an id is marked 'answered', with the first response within 30 seconds and its
    latency, or 'timed_out' otherwise.
    """
    folder = create_scratch_folder(spark, "waiting")
    request_topic = FolderTopic(folder / "requests")
    response_topic = FolderTopic(folder / "responses")
    awaiter = ResponseAwaiter(
        request_topic, response_topic, folder, start_at=EARLIEST, partitions=1
    )
    requests = _requests(spark, archive).read()
    responses = _responses(spark, archive).read()
    boundaries = equal_width_boundaries(requests, "broker_time")
    batches = [
        split_at_boundaries(messages, "broker_time", boundaries)
        for messages in (requests, responses)
    ]
    for request_batch, response_batch in zip(*batches, strict=True):
        request_topic.restore(request_batch)
        response_topic.restore(response_batch)
        awaiter.drain()
    awaiter.finish()
    return awaiter.outcomes.read().drop("partition")


def read_requests(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Mirror the raw messages of the request topic, starting from the earliest offset."""
    folder = resolve_output_folder(spark, output)
    mirror_topic = FolderTopic(folder / "copy")
    TopicMirror(
        _requests(spark, archive), mirror_topic, folder / "checkpoint", EARLIEST
    ).drain()
    return mirror_topic.read().select(
        F.col("offset").alias("request_offset"), "broker_time", "value"
    )


def read_responses(
    spark: SparkSession, archive: str, subscribed_at: datetime = DEFAULT_SWITCH_TIME
) -> DataFrame:
    """Simulate a sender that consumes the response topic from ``subscribed_at`` onwards."""
    folder = create_scratch_folder(spark, "subscriber")
    topic = FolderTopic(folder / "topic")
    loader = ResponseLoader(topic, folder, LATEST)
    replay(
        _split_topic_by_time(_responses(spark, archive), subscribed_at),
        topic.restore,
        loader,
    )
    return loader.table.read().select(
        "response_offset", "request_id", "error_type", "fix"
    )


def stream_first_response(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the response topic into a table with one row per request id.

    Keeps the message with the lowest offset, regardless of how late a duplicate arrives.
    """
    folder = create_scratch_folder(spark, "first-responses")
    topic = FolderTopic(folder / "topic")
    deduplicator = ResponseDeduplicator(topic, folder, EARLIEST)
    replay(
        split_by_range(_responses(spark, archive).read(), "offset"),
        topic.restore,
        deduplicator,
    )
    return deduplicator.table.read()


def stream_miss_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Alert when the miss rate of the live rules is high enough to overload the model.

    Uses one-hour windows sliding every 15 minutes. alert is set for windows with at least 5
    messages and a miss rate above 40%.
    """
    folder = create_scratch_folder(spark, "miss-alerts")
    topic = FolderTopic(folder / "topic")
    monitor = MissRateMonitor(
        topic, folder, load_site_rules(spark, archive), start_at=EARLIEST
    )
    messages = _requests(spark, archive).read()
    replay(split_by_range(messages, "broker_time"), topic.restore, monitor)
    return monitor.table.read()


def stream_error_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests by error type in 10-minute windows of send time, for a live dashboard.

    Requests are replayed in offset order. Late-arriving requests are still counted in their
    event-time window.
    """
    return _replay_to_monitor(
        spark, archive, WindowedErrorCounter, "request_offset"
    ).table.read()


def stream_error_registry(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain a registry of all error signatures seen so far.

    Each signature has its first and last send time, the offset of its first request, and a count.
    """
    return _replay_to_monitor(
        spark, archive, ErrorRegistry, "request_offset"
    ).table.read()


def stream_retry_storms(spark: SparkSession, archive: str) -> DataFrame:
    """Detect retry storms caused by scripts stuck in a loop.

    A storm is at least 5 identical errors from one account, each within 2 minutes of the previous
    one. Returns both completed storms and those still ongoing at the end of the replay.
    """
    detector = _replay_to_monitor(spark, archive, RetryStormDetector, "sent_at")
    return detector.finished.read().unionByName(detector.ongoing())


def _replay_to_monitor(
    spark: SparkSession, archive: str, kind: type[_Monitor], order: str
) -> _Monitor:
    """Create a monitor and replay all archived requests to it, ordered by the ``order`` column."""
    folder = create_scratch_folder(spark, "monitor")
    requests = read_table(spark, archive, "requests").drop("request_id", "host")
    source_table = AppendTable(folder / "feed", requests.schema)
    monitor = kind(source_table.follow(), folder)
    replay(split_by_range(requests, order), source_table.append, monitor)
    return monitor


def _requests(spark: SparkSession, archive: str) -> ArchivedTopic:
    return ArchivedTopic(spark, archive, "request_topic")


def _responses(spark: SparkSession, archive: str) -> ArchivedTopic:
    return ArchivedTopic(spark, archive, "response_topic")


def _build_cache_from_call_log(archive: str, folder: Folder) -> AnswerCache:
    calls = read_table(folder.spark, archive, "model_calls")
    cache = AnswerCache(folder)
    cache.merge(
        get_latest_answers(calls, read_table(folder.spark, archive, "requests"))
    )
    return cache


def _split_topic_by_time(topic: Source, cutoff: datetime) -> list[DataFrame]:
    return split_at_boundaries(topic.read(), "broker_time", [cutoff])


def _create_worker(
    requests: Source, folder: Folder, start_at: str = EARLIEST, **settings
) -> Worker:
    responses = FolderTopic(folder / "responses")
    return Worker(
        requests, responses, folder / "checkpoint", start_at=start_at, **settings
    )


def _create_journaling_worker(requests: Source, folder: Folder, **settings) -> Worker:
    return _create_worker(
        requests, folder, journal=AppendTable(folder / "journal"), **settings
    )


def _read_worker_responses(worker: Worker) -> DataFrame:
    return decode_responses(worker.responses.read()).select(
        "request_id", "error_type", "fix"
    )
