"""Request and response topics, backed by Kafka or a shared folder.

For every transport, consumed messages have the columns of ``MESSAGE_SCHEMA``, and published
messages need only a ``value`` column.
"""

import hashlib
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.sources.archive import read_table, stream_table
from tracemend.sources.folders import Folder
from tracemend.sources.tables import AppendTable

MESSAGE_SCHEMA = "partition int, offset bigint, broker_time timestamp, value binary"

LATEST = "latest"
EARLIEST = "earliest"

_KAFKA_SCHEME = "kafka://"
_CONNECTOR = "kafka"

# The lower 33 bits of monotonically_increasing_id hold the row number within a partition.
_ROW_NUMBER_MASK = (1 << 33) - 1


class Source(Protocol):
    """A readable source of messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def follow(self, checkpoint: Folder, start_at: str = LATEST) -> DataFrame:
        """Stream the messages for the query checkpointed at ``checkpoint``.

        A new query skips the backlog with ``LATEST`` and reads it with ``EARLIEST``. A restarted
        query resumes from its checkpoint regardless of ``start_at``.
        """


class Topic(Source, Protocol):
    """A message source that also supports publishing."""

    def publish(self, messages_df: DataFrame, batch_name: str | None = None) -> bool:
        """Publish each row's ``value``. Return False if ``batch_name`` is a known duplicate."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector: ``minPartitions`` increases read parallelism,
    ``maxOffsetsPerTrigger`` limits the batch size, and ``kafka.*`` configures the client.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._load(self.spark.read, EARLIEST)

    def follow(self, checkpoint: Folder, start_at: str = LATEST) -> DataFrame:
        return self._load(self.spark.readStream, _validate_start_position(start_at))

    def publish(self, messages_df: DataFrame, batch_name: str | None = None) -> bool:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }
        messages_df.select("value").write.format(_CONNECTOR).options(**options).mode(
            "append"
        ).save()
        return True

    def _load(self, reader, start_at: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start_at,
            "failOnDataLoss": "false",
            **self.options,
        }
        records_df = reader.format(_CONNECTOR).options(**options).load()
        broker_time = F.col("timestamp").alias("broker_time")
        return records_df.select("partition", "offset", broker_time, "value")


class FolderTopic:
    """A topic backed by Parquet files on shared storage. A named batch is written exactly once.

    ``options`` are passed to Spark's file source, e.g. ``maxFilesPerTrigger`` to limit batch size.
    """

    def __init__(self, folder: Folder, options: Mapping[str, str] | None = None):
        self.folder = folder
        self._options = dict(options or {})
        self._log = AppendTable(folder, MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self._log.read()

    def follow(self, checkpoint: Folder, start_at: str = LATEST) -> DataFrame:
        stream_df = self._log.follow(**{"ignoreMissingFiles": "true", **self._options})
        position = self._start_position(checkpoint, _validate_start_position(start_at))
        if position == EARLIEST:
            return stream_df
        # Spark pushes this filter down to the file listing, so backlog files are never opened.
        return stream_df.filter(
            F.unix_micros("_metadata.file_modification_time") > int(position)
        )

    def publish(self, messages_df: DataFrame, batch_name: str | None = None) -> bool:
        """Append the messages, using one topic partition per task, numbered from -1 downwards."""
        # Tasks write less than one row per nanosecond, so clock-based offsets are monotonic.
        base_offset = time.time_ns()
        row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        records_df = messages_df.withColumns(
            {
                "partition": -1 - F.spark_partition_id(),
                "offset": row_number + base_offset,
                "broker_time": F.current_timestamp(),
            }
        )
        return self.restore(records_df, batch_name)

    def restore(self, messages_df: DataFrame, batch_name: str | None = None) -> bool:
        """Append messages from another topic, preserving their offsets and timestamps."""
        records_df = messages_df.select("partition", "offset", "broker_time", "value")
        return self._log.append(records_df, batch_name)

    def _start_position(self, checkpoint: Folder, start_at: str) -> str:
        """Return ``EARLIEST`` or the last skipped file's mtime, as recorded on the first run."""
        topic_key = hashlib.sha256(self.folder.path.encode()).hexdigest()[:16]
        marker_folder = checkpoint / f"start-{topic_key}"
        if not marker_folder.names():
            last_write_us = self._last_write() if start_at == LATEST else None
            (marker_folder / str(last_write_us or EARLIEST)).create()
        return marker_folder.names()[0]

    def _last_write(self) -> int | None:
        reader = self.folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self.folder.path)
        return files_df.agg(F.max(F.unix_micros("modificationTime"))).first()[0]


@dataclass(frozen=True)
class ArchivedTopic:
    """An archived copy of a topic. It receives no new messages, so it is always read in full."""

    spark: SparkSession
    archive: str
    name: str

    def read(self) -> DataFrame:
        return self._as_messages(read_table(self.spark, self.archive, self.name))

    def follow(self, checkpoint: Folder, start_at: str = EARLIEST) -> DataFrame:
        if start_at != EARLIEST:
            raise ValueError(
                f"an archived topic can only be followed from {EARLIEST!r}"
            )
        return self._as_messages(stream_table(self.spark, self.archive, self.name))

    @staticmethod
    def _as_messages(df: DataFrame) -> DataFrame:
        offset = F.col(df.columns[0]).alias("offset")
        return df.select(F.lit(0).alias("partition"), offset, "broker_time", "value")


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(Folder(spark, uri), options)
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, not {uri!r}")
    return KafkaTopic(spark, servers, name, dict(options or {}))


def _validate_start_position(start_at: str) -> str:
    if start_at not in (LATEST, EARLIEST):
        raise ValueError(
            f"start_at must be {LATEST!r} or {EARLIEST!r}, not {start_at!r}"
        )
    return start_at
