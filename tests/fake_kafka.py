"""A file-backed fake with the schema and options of Spark's Kafka connector; no broker needed.

The bootstrap servers option is a directory, each topic is a subdirectory, and each message is a
file in its topic's directory.
"""

import sys
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafka(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"
        )

    def streamReader(self, schema):
        return _Reader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )

    def writer(self, schema, overwrite):
        return _Writer(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )


class _Reader(DataSourceStreamReader):
    def __init__(self, topic: Path):
        self.topic = topic

    def initialOffset(self):
        return {"next": 0}

    def latestOffset(self):
        return {"next": len(list(self.topic.iterdir()))}

    def partitions(self, start, end):
        return [InputPartition(range(start["next"], end["next"]))]

    def read(self, partition):
        for offset in partition.value:
            value = (self.topic / str(offset)).read_bytes()
            yield None, value, self.topic.name, 0, offset, datetime.now(UTC), 0


class _Writer(DataSourceWriter):
    def __init__(self, topic: Path):
        self.topic = topic

    def write(self, iterator):
        for (value,) in iterator:
            (self.topic / uuid.uuid4().hex).write_bytes(value)
        return WriterCommitMessage()
