"""Streaming worker that consumes the request topic and publishes a response for each message."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tracemend.functions.text import preview
from tracemend.operators.diagnosis import diagnose
from tracemend.operators.frames import cached
from tracemend.operators.inference import (
    Fallback,
    apply_answers,
    get_unresolved_excerpts,
    with_unresolved_excerpt,
)
from tracemend.operators.messages import (
    decode_requests,
    encode_responses,
    with_request_defaults,
)
from tracemend.rules import BUILTIN_RULES, Rules, check_rules
from tracemend.sources.folders import Folder
from tracemend.sources.tables import AppendTable
from tracemend.sources.topics import LATEST, Source, Topic
from tracemend.streaming.job import Batch, StreamJob

log = logging.getLogger(__name__)


class BatchReport(NamedTuple):
    """Offset range and count of the messages answered in a non-empty micro-batch."""

    batch_id: int
    first_offset: int
    last_offset: int
    messages: int


def log_batch(report: BatchReport) -> None:
    log.info("batch %d: offsets %d to %d, %d message(s) answered", *report)


class Worker(StreamJob):
    """Publishes exactly one response per request message, including malformed ones.

    With a fallback, each batch's rule matches are published first so they never wait on inference.

    Args:
        requests: the source to read requests from.
        responses: the topic to publish responses to.
        checkpoint: the checkpoint location.
        start_at: the starting position when there is no checkpoint, ``LATEST`` or ``EARLIEST``.
        rules: the rules to use instead of the built-in ones.
        fallback: a model or an answer cache for errors that match no rule.
        default_id: the response id for requests without an id. Omitted by default.
        journal: an audit table with one row per message, holding the offset, an error preview,
            the answer and its provenance.
        on_batch: called with a ``BatchReport`` after each non-empty batch.
    """

    def __init__(
        self,
        requests: Source,
        responses: Topic,
        checkpoint: Folder,
        *,
        start_at: str = LATEST,
        rules: Rules | None = None,
        fallback: Fallback | None = None,
        default_id: str | None = None,
        journal: AppendTable | None = None,
        on_batch: Callable[[BatchReport], None] = log_batch,
    ):
        super().__init__(checkpoint)
        self.requests = requests
        self.responses = responses
        self.journal = journal
        self._start_at = start_at
        self._fallback = fallback
        self._default_id = default_id
        self._on_batch = on_batch
        self._release: tuple[Rules, int] = (BUILTIN_RULES, 1)
        if rules is not None:
            self.roll_out(rules, version=1)

    def roll_out(self, rules: Rules, version: int) -> None:
        """Apply these rules starting with the next batch. Safe to call while the worker is running.

        Invalid rules raise ``InvalidRules`` and leave the current rules unchanged.
        """
        self._release = (check_rules(self.checkpoint.spark, rules), version)

    def stream(self) -> DataFrame:
        fallback_name = (
            "no fallback" if self._fallback is None else type(self._fallback).__name__
        )
        log.info(
            "answering with %d rule(s) and %s", len(self._release[0]), fallback_name
        )
        messages = self.requests.follow(self.checkpoint, self._start_at)
        requests = with_request_defaults(decode_requests(messages), self._default_id)
        return requests.select("partition", "request_offset", "request_id", "error")

    def write(self, batch: Batch) -> bool:
        rules, version = self._release
        diagnoses = diagnose(batch.rows, rules).withColumns(
            {"rule_version": F.lit(version), "preview": preview("error")}
        )
        if self._fallback is None:
            return self._report(
                batch, self._respond(diagnoses.drop("error"), batch.name)
            )
        with cached(with_unresolved_excerpt(diagnoses).drop("error")) as rule_results:
            is_hit = F.isnull("excerpt")
            null_error = F.lit(None).cast("string")
            hits = rule_results.filter(is_hit).withColumn("model_error", null_error)
            rule_metrics = self._respond(hits, f"{batch.name}-rules")
            misses = rule_results.filter(~is_hit)
            answers = apply_answers(
                misses, self._fallback.answers(get_unresolved_excerpts(misses))
            )
            return self._report(
                batch, rule_metrics, self._respond(answers, f"{batch.name}-fallback")
            )

    def _respond(self, answers: DataFrame, part_name: str) -> dict:
        """Publish the answers and return their metrics, or an empty dict if already published."""
        if self.journal is not None:
            # Publish from the journal to compute each answer once and keep both sinks consistent.
            self.journal.append(answers, part_name)
            answers = self.journal.read(part_name)
        model_error = (
            F.lit(None).cast("string")
            if self._fallback is None
            else F.col("model_error")
        )
        metrics = Observation()
        observed = answers.observe(
            metrics,
            F.min("request_offset").alias("first_offset"),
            F.max("request_offset").alias("last_offset"),
            F.count("*").alias("messages"),
            F.max(model_error).alias("model_error"),
        )
        return (
            metrics.get
            if self.responses.publish(encode_responses(observed), part_name)
            else {}
        )

    def _report(self, batch: Batch, *part_metrics: dict) -> bool:
        published = [metrics for metrics in part_metrics if metrics.get("messages")]
        if not published:
            return False
        if model_error := published[-1]["model_error"]:
            log.warning(
                "batch %d: the model failed on some messages: %s",
                batch.batch_id,
                model_error,
            )
        first_offset = min(metrics["first_offset"] for metrics in published)
        last_offset = max(metrics["last_offset"] for metrics in published)
        message_count = sum(metrics["messages"] for metrics in published)
        self._on_batch(
            BatchReport(batch.batch_id, first_offset, last_offset, message_count)
        )
        return True
