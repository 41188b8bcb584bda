"""Streaming monitors for request traffic: counts by error type, signatures and rule miss rate."""

from fractions import Fraction
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.functions.clock import MINUTE, period_index, period_start
from tracemend.functions.diagnosis import error_type
from tracemend.operators.diagnosis import with_rule, with_signature
from tracemend.operators.messages import decode_requests
from tracemend.rules import BUILTIN_RULES, Rules
from tracemend.sources.folders import Folder
from tracemend.sources.tables import KeyedTable, MergeRule
from tracemend.sources.topics import LATEST, Source
from tracemend.streaming.job import Batch, StreamJob


class _AggregationJob(StreamJob):
    """Base class for jobs that upsert each micro-batch into the keyed ``table`` exactly once."""

    interval = "1 minute"
    merge_rule: ClassVar[MergeRule]
    schema: ClassVar[str | None] = None

    def __init__(self, folder: Folder):
        super().__init__(folder / "checkpoint")
        self.table = KeyedTable(folder / "summary", self.merge_rule, self.schema)

    def write(self, batch: Batch) -> bool:
        merged = self.table.merge(batch.rows, batch.name)
        self.table.tidy()
        return merged


class WindowedErrorCounter(_AggregationJob):
    """Counts a stream of requests by error type in tumbling windows over ``sent_at``.

    Counts are stored in the table rather than the state store, so no watermark is needed and late
    data always updates its window.
    """

    merge_rule = MergeRule(["window_start", "error_type"], summed=["requests"])

    def __init__(
        self, requests: DataFrame, folder: Folder, window_us: int = 10 * MINUTE
    ):
        super().__init__(folder)
        self._requests = requests
        self._window_us = window_us

    def stream(self) -> DataFrame:
        window_start = period_start(
            period_index("sent_at", self._window_us), self._window_us
        )
        return self._requests.filter(F.col("sent_at").isNotNull()).select(
            window_start.alias("window_start"),
            error_type("error"),
            F.lit(1).cast("bigint").alias("requests"),
        )


class ErrorRegistry(_AggregationJob):
    """Tracks the first-seen time, last-seen time and request count of each error signature."""

    merge_rule = MergeRule(
        ["signature"],
        lowest=["first_seen", "first_offset"],
        highest=["last_seen"],
        summed=["requests"],
    )

    def __init__(self, requests: DataFrame, folder: Folder):
        super().__init__(folder)
        self._requests = requests

    def stream(self) -> DataFrame:
        return with_signature(
            self._requests.filter(F.col("sent_at").isNotNull())
        ).select(
            "signature",
            F.col("sent_at").alias("first_seen"),
            F.col("sent_at").alias("last_seen"),
            F.col("request_offset").alias("first_offset"),
            F.lit(1).cast("bigint").alias("requests"),
        )


class MissRateMonitor(_AggregationJob):
    """Tracks the fraction of messages that match no rule and fall back to the slow model tier.

    Uses one-hour windows that slide every 15 minutes. A window raises an alert if it has at least
    ``min_messages`` messages and its miss rate exceeds ``max_miss_share``. Counts accumulate in the
    table rather than the state store, so late messages are always counted.
    """

    merge_rule = MergeRule(["window_start"], highest=["messages", "misses", "alert"])
    schema = "window_start timestamp, messages bigint, misses bigint, alert boolean"

    def __init__(
        self,
        requests: Source,
        folder: Folder,
        rules: Rules = BUILTIN_RULES,
        *,
        start_at: str = LATEST,
        min_messages: int = 5,
        max_miss_share: Fraction = Fraction(40, 100),
    ):
        super().__init__(folder)
        self._requests = requests
        self._rules = rules
        self._start_at = start_at
        self._min_messages = min_messages
        self._max_miss_share = max_miss_share

    def stream(self) -> DataFrame:
        requests_df = decode_requests(
            self._requests.follow(self.checkpoint, self._start_at)
        )
        window = F.window("broker_time", "1 hour", "15 minutes")
        miss_flag = F.isnull("rule_id").cast("bigint").alias("misses")
        windowed_df = with_rule(requests_df, self._rules).select(window, miss_flag)
        return windowed_df.select(F.col("window.start").alias("window_start"), "misses")

    def write(self, batch: Batch) -> bool:
        messages = F.col("messages")
        misses = F.col("misses")
        threshold = self._max_miss_share
        exceeds_threshold = (
            misses * threshold.denominator > messages * threshold.numerator
        )
        incoming_df = batch.rows.withColumns(
            {"messages": F.lit(1), "is_new": F.lit(True)}
        )
        updated_df = (
            incoming_df.unionByName(
                self.table.read().drop("alert"), allowMissingColumns=True
            )
            .groupBy("window_start")
            .agg(F.sum(messages), F.sum(misses), F.bool_or("is_new"))
            .toDF("window_start", "messages", "misses", "is_new")
            .filter("is_new")
        )
        alert = exceeds_threshold & (messages >= self._min_messages)
        return super().write(
            batch._replace(rows=updated_df.drop("is_new").withColumn("alert", alert))
        )
