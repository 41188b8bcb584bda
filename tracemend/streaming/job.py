"""Shared streaming job infrastructure: trigger modes, checkpointing and idempotent replays."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracemend.operators.frames import create_local_dataframe
from tracemend.sources.folders import Folder

log = logging.getLogger(__name__)

_QUERY_ID = "sql.streaming.queryId"


class Batch(NamedTuple):
    """A micro-batch. Its ``name`` is unique across queries and stable across replays."""

    rows: DataFrame
    batch_id: int
    name: str


class StreamJob(ABC):
    """Base class that pairs a streaming DataFrame with a ``foreachBatch`` sink.

    Progress is committed to ``checkpoint`` after each batch. Spark replays the last batch after a
    crash, so ``write`` uses the batch name as an idempotency key to avoid duplicates.
    """

    output_mode: ClassVar[str] = "append"
    interval: ClassVar[str] = "1 second"
    keeps_state: ClassVar[bool] = False
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, checkpoint: Folder):
        self.checkpoint = checkpoint

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame that produces the micro-batches."""

    @abstractmethod
    def write(self, batch: Batch) -> bool:
        """Write one micro-batch. Return False if it was already written."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Run in micro-batches until the returned query is stopped."""
        return self._start(processingTime=interval or self.interval)

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def saved_groups(self, schema: str) -> DataFrame:
        """Read the last checkpointed ``applyInPandasWithState`` state for each group."""
        spark = self.checkpoint.spark
        if not (self.checkpoint / "commits").names():
            return create_local_dataframe(spark, [], schema)
        state_df = spark.read.format("statestore").load(self.checkpoint.path)
        return state_df.select("value.groupState.*")

    def _start(self, **trigger) -> StreamingQuery:
        log.info(
            "%s starts with its progress in %s",
            type(self).__name__,
            self.checkpoint.path,
        )
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with _temporary_session_settings(self.checkpoint.spark, self.settings):
            return writer.start(checkpointLocation=self.checkpoint.path)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.checkpoint.spark.sparkContext.getLocalProperty(_QUERY_ID)
        written = self.write(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))
        if self.keeps_state and not written:
            # Force evaluation, since Spark only commits state for batches that were computed.
            batch_df.write.format("noop").mode("append").save()


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
