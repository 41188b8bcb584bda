"""Correlate streaming requests with responses and record each request's fix or timeout."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tracemend.functions.clock import SECOND, floor_divide
from tracemend.operators.correlation import DEADLINE_US
from tracemend.operators.messages import decode_requests, decode_responses
from tracemend.operators.submission import ANSWERED, TIMED_OUT
from tracemend.shipping import ship_package
from tracemend.sources.folders import Folder
from tracemend.sources.tables import AppendTable
from tracemend.sources.topics import LATEST, Source
from tracemend.streaming.job import Batch, StreamJob

OUTCOME_SCHEMA = (
    "partition int, request_offset bigint, request_id string, status string, error_type string, "
    "fix string, wait_us bigint"
)
_REPLY_SCHEMA = (
    "time_us bigint, offset bigint, request_id string, error_type string, fix string"
)
_STATE_SCHEMA = (
    f"waits array<struct<{OUTCOME_SCHEMA}, time_us bigint>>, "
    f"replies array<struct<{_REPLY_SCHEMA}>>, progress array<struct<lane int, time_us bigint>>"
)
_FINAL_PART = "final"
_MAX_CLOCK_US = 1 << 53


class _PendingRequest(NamedTuple):
    """A request and its provisional outcome, which a better matching response can still replace."""

    partition: int
    request_offset: int
    request_id: str
    status: str
    error_type: str | None
    fix: str | None
    wait_us: int | None
    time_us: int


class _Reply(NamedTuple):
    time_us: int
    offset: int
    request_id: str
    error_type: str
    fix: str | None


class ResponseAwaiter(StreamJob):
    """Consumes both topics and appends one row to ``outcomes`` for each request with an id.

    Pending requests are held in Spark's state store. The watermark tracks the slowest partition of
    the response topic, and an outcome is written once the watermark passes the response time or
    the deadline. A stream-stream join would be many-to-many for duplicate ids, so each request is
    instead matched to the first response at or after its own timestamp.

    Args:
        requests, responses: the source topics.
        folder: the location of the outcomes table and the checkpoint.
        start_at: the starting position when there is no checkpoint, ``LATEST`` or ``EARLIEST``.
        deadline_us: how long a request waits for a response before timing out.
        disorder_us: how far out of event-time order messages may be within a partition.
        max_lag_us: how far a partition may lag the latest message of either topic. Set it to emit
            timeouts while the worker is down. Without it, the job waits for the slowest partition.
        live: add a wall-clock heartbeat stream, so that with ``max_lag_us`` outcomes are emitted
            even while the topics are idle. Only safe if the job never lags by more than that.
        partitions: the number of partitions per topic. By default the job scans the topics at
            startup and waits for the non-empty partitions.
        buckets: the number of state groups for pending requests, each processed by one task. Must
            not change across restarts.
    """

    keeps_state = True
    # Each partition needs its own watermark, and Spark otherwise allows only one per stream.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

    def __init__(
        self,
        requests: Source,
        responses: Source,
        folder: Folder,
        *,
        start_at: str = LATEST,
        deadline_us: int = DEADLINE_US,
        disorder_us: int = 0,
        max_lag_us: int | None = None,
        live: bool = False,
        partitions: int | None = None,
        buckets: int = 256,
    ):
        super().__init__(folder / "checkpoint")
        self.outcomes = AppendTable(folder / "outcomes", OUTCOME_SCHEMA)
        self._requests = requests
        self._responses = responses
        self._start_at = start_at
        self._deadline_us = deadline_us
        self._disorder_us = disorder_us
        self._max_lag_us = _MAX_CLOCK_US if max_lag_us is None else max_lag_us
        self._live = live
        self._partitions = partitions
        self._buckets = buckets

    def stream(self) -> DataFrame:
        if self.outcomes.has_part(_FINAL_PART):
            raise RuntimeError(
                f"the wait in {self.outcomes.folder.path} has been finished"
            )
        ship_package(self.checkpoint.spark)
        partitions = self._lanes(self._requests)
        processor = _BucketProcessor(
            self._deadline_us, self._disorder_us, self._max_lag_us, partitions
        )
        return (
            self._with_watermark(self._messages())
            .withColumn("bucket", F.explode(self._buckets_of_message()))
            .groupBy("bucket")
            .applyInPandasWithState(
                processor.advance,
                OUTCOME_SCHEMA,
                _STATE_SCHEMA,
                self.output_mode,
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def write(self, batch: Batch) -> bool:
        return self.outcomes.append(batch.rows, batch.name)

    def waiting(self) -> DataFrame:
        """Return the partition, offset and id of each pending request."""
        return self._waits().select("partition", "request_offset", "request_id")

    def finish(self) -> None:
        """Flush pending requests to ``outcomes``. Call once both topics have ended and drained."""
        self.outcomes.append(self._waits().drop("time_us"), _FINAL_PART)

    def _waits(self) -> DataFrame:
        return self.saved_groups(_STATE_SCHEMA).select(F.inline("waits"))

    def _messages(self) -> DataFrame:
        raw_requests = self._requests.follow(self.checkpoint, self._start_at)
        raw_responses = self._responses.follow(self.checkpoint, self._start_at)
        requests = decode_requests(raw_requests).select(
            F.lit(True).alias("is_request"),
            F.unix_micros("broker_time").alias("time_us"),
            "partition",
            F.col("request_offset").alias("offset"),
            "request_id",
        )
        responses = decode_responses(raw_responses).select(
            F.lit(False).alias("is_request"),
            F.unix_micros("received_at").alias("time_us"),
            "partition",
            F.col("response_offset").alias("offset"),
            "request_id",
            "error_type",
            "fix",
        )
        messages = requests.unionByName(responses, allowMissingColumns=True)
        if self._live:
            rate_stream = self.checkpoint.spark.readStream.format("rate").load(
                numPartitions=1
            )
            heartbeats = rate_stream.select(F.unix_micros("timestamp").alias("time_us"))
            messages = messages.unionByName(
                heartbeats, allowMissingColumns=True
            ).fillna(0)
        return messages.withColumn("lane", _logical_partition())

    def _lanes(self, topic: Source) -> list[int]:
        if self._partitions is not None:
            return list(range(self._partitions))
        return sorted(
            p for (p,) in topic.read().select(_logical_partition()).distinct().collect()
        )

    def _with_watermark(self, messages: DataFrame) -> DataFrame:
        """Add a watermark per response partition. Spark uses the minimum as the global watermark.

        Watermarks have millisecond precision, so ``clock`` encodes microseconds as milliseconds.
        """
        time_us = F.col("time_us")
        for in_partition in [
            F.col("lane") == p for p in self._lanes(self._responses)
        ] or [True]:
            partition_time_us = F.when(
                ~F.col("is_request") & in_partition, time_us - self._disorder_us
            )
            watermark_us = F.greatest(
                partition_time_us, time_us - self._max_lag_us, F.lit(0)
            )
            clock = F.timestamp_millis(F.least(watermark_us, F.lit(_MAX_CLOCK_US)))
            messages = messages.withColumn("clock", clock).withWatermark(
                "clock", "0 seconds"
            )
        # Spark drops rows behind the watermark, so set the clock to null to retain late rows.
        watermark_metadata = messages.schema["clock"].metadata
        null_clock = (
            F.lit(None).cast("timestamp").alias("clock", metadata=watermark_metadata)
        )
        return messages.drop("clock").select("*", null_clock)

    def _buckets_of_message(self) -> Column:
        """Return a message's buckets, salting its id with a time slot to spread out hot ids.

        A slot is at least as long as the deadline, so a response only needs to be routed to the
        buckets for its own slot and the previous one.
        """
        slot = floor_divide(F.col("time_us"), max(self._deadline_us, SECOND))
        key = F.coalesce("request_id", F.col("offset").cast("string"))
        current, previous = (
            F.pmod(F.xxhash64(key, slot - n), F.lit(self._buckets)) for n in (0, 1)
        )
        return F.array_distinct(
            F.array(current, F.when(~F.col("is_request"), previous).otherwise(current))
        )


def _logical_partition() -> Column:
    """Return the partition id, mapping all negative ids to -1.

    A folder topic's partitions are negative and appear together, so they are treated as one.
    """
    return F.greatest("partition", F.lit(-1))


@dataclass(frozen=True)
class _BucketProcessor:
    """Updates a bucket's state with each micro-batch's messages and emits finalized outcomes."""

    deadline_us: int
    disorder_us: int
    max_lag_us: int
    request_lanes: Sequence[int]

    def advance(
        self, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        saved = state.get if state.exists else ((), (), ())
        requests, replies = list(map(_PendingRequest._make, saved[0])), list(
            map(_Reply._make, saved[1])
        )
        progress = dict.fromkeys(self.request_lanes, 0) | dict(map(tuple, saved[2]))
        for row in (row for batch in batches for row in batch.itertuples()):
            if row.is_request:
                progress[row.lane] = max(progress.get(row.lane, 0), row.time_us)
            if row.request_id is None:
                continue
            if row.is_request:
                request_key = (row.partition, row.offset, row.request_id)
                requests.append(
                    _PendingRequest(
                        *request_key, TIMED_OUT, None, None, None, row.time_us
                    )
                )
            else:
                replies.append(
                    _Reply._make(getattr(row, name) for name in _Reply._fields)
                )

        watermark = state.getCurrentWatermarkMs()
        requests = self._answered(requests, replies)
        pending = [request for request in requests if self._end(request) >= watermark]
        # Retain a reply while an earlier request could still be pending or unread.
        request_watermark = min(progress.values(), default=0) - self.disorder_us
        retention_cutoff = min(
            watermark, max(request_watermark, watermark - self.max_lag_us)
        )
        retained_replies = [
            reply for reply in replies if reply.time_us >= retention_cutoff
        ]
        new_state = (pending, retained_replies, progress.items())
        state.update(tuple(list(map(tuple, records)) for records in new_state))
        if pending:
            state.setTimeoutTimestamp(max(1, min(map(self._end, pending))))
        if outcomes := [
            request[:-1] for request in requests if self._end(request) < watermark
        ]:
            yield pd.DataFrame(
                outcomes, columns=_PendingRequest._fields[:-1], dtype=object
            )

    def _answered(
        self, requests: list[_PendingRequest], replies: list[_Reply]
    ) -> list[_PendingRequest]:
        replies_by_id = defaultdict(list)
        for reply in sorted(replies, key=lambda reply: (reply.time_us, reply.offset)):
            replies_by_id[reply.request_id].append(reply)

        def match_reply(request: _PendingRequest) -> _PendingRequest:
            candidates = replies_by_id[request.request_id]
            idx = bisect_left(
                candidates, request.time_us, key=lambda reply: reply.time_us
            )
            if (
                idx == len(candidates)
                or candidates[idx].time_us > request.time_us + self.deadline_us
            ):
                return request
            time_us, _, _, error_type, fix = candidates[idx]
            wait_us = time_us - request.time_us
            return request._replace(
                status=ANSWERED, error_type=error_type, fix=fix, wait_us=wait_us
            )

        return list(map(match_reply, requests))

    def _end(self, request: _PendingRequest) -> int:
        return request.time_us + (
            self.deadline_us if request.wait_us is None else request.wait_us
        )
