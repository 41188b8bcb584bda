"""Client-side streaming jobs that submit new captures and store the responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.operators.frames import cached, keep_first
from tracemend.operators.loading import (
    filter_readable,
    filter_unreadable,
    clear_readable_payloads,
)
from tracemend.operators.messages import decode_responses
from tracemend.operators.submission import Outbox
from tracemend.sources.folders import Folder
from tracemend.sources.tables import AppendTable
from tracemend.sources.topics import LATEST, FolderTopic, Source
from tracemend.streaming.job import Batch, StreamJob


class CaptureSender(StreamJob):
    """Submits a stream of captures through an outbox, calling ``after_batch`` after each batch."""

    def __init__(
        self,
        captures: DataFrame,
        outbox: Outbox,
        checkpoint: Folder,
        after_batch: Callable[[], object] = lambda: None,
    ):
        super().__init__(checkpoint)
        self._captures = captures
        self._outbox = outbox
        self._after_batch = after_batch

    def stream(self) -> DataFrame:
        return self._captures

    def write(self, batch: Batch) -> bool:
        self._outbox.submit(batch.rows, batch.name)
        self._after_batch()
        return True


class _ResponseReader(StreamJob):
    """Consumes the response topic with its own checkpoint, so it receives every message."""

    def __init__(self, responses: Source, folder: Folder, start_at: str = LATEST):
        super().__init__(folder / "checkpoint")
        self.table = AppendTable(folder / "responses")
        self._responses = responses
        self._start_at = start_at

    def _decoded(self) -> DataFrame:
        return decode_responses(self._responses.follow(self.checkpoint, self._start_at))


class ResponseLoader(_ResponseReader):
    """Appends decoded responses to ``table`` and malformed messages to ``quarantine``."""

    def __init__(self, responses: Source, folder: Folder, start_at: str = LATEST):
        super().__init__(responses, folder, start_at)
        self.quarantine = AppendTable(folder / "quarantine")

    def stream(self) -> DataFrame:
        return clear_readable_payloads(self._decoded())

    def write(self, batch: Batch) -> bool:
        with cached(batch.rows) as decoded_df:
            self.quarantine.append(filter_unreadable(decoded_df), batch.name)
            return self.table.append(filter_readable(decoded_df), batch.name)


class ResponseDeduplicator(_ResponseReader):
    """Deduplicates responses by request ID, appending the first to arrive to ``table``.

    A message can be redelivered at any time, so IDs are never evicted from the state store; use the
    RocksDB provider for high-volume topics. Within a batch, this keeps the duplicate with the
    lowest offset, whereas ``dropDuplicates`` would keep an arbitrary one.
    """

    output_mode = "update"
    keeps_state = True

    def stream(self) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        batch_time = F.current_timestamp()
        responses_df = self._decoded().filter(F.col("request_id").isNotNull())
        timestamped_df = responses_df.select(
            "request_id",
            "response_offset",
            "error_type",
            "fix",
            batch_time.alias("arrived"),
        )
        deduplicated_df = keep_first(
            timestamped_df, "request_id", "arrived", "response_offset"
        )
        return deduplicated_df.filter(F.col("arrived") == batch_time).drop("arrived")

    def write(self, batch: Batch) -> bool:
        return self.table.append(batch.rows, batch.name)


class TopicMirror(StreamJob):
    """Mirrors a topic to a folder topic, preserving offsets and timestamps.

    Use this to archive a Kafka topic beyond its retention period.
    """

    def __init__(
        self,
        source: Source,
        copy: FolderTopic,
        checkpoint: Folder,
        start_at: str = LATEST,
    ):
        super().__init__(checkpoint)
        self._source = source
        self._copy = copy
        self._start_at = start_at

    def stream(self) -> DataFrame:
        return self._source.follow(self.checkpoint, self._start_at)

    def write(self, batch: Batch) -> bool:
        return self._copy.restore(batch.rows, batch.name)
