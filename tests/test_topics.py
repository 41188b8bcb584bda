"""Tests for Kafka and folder topics, excluding the Kafka connector, which requires a broker."""

import json
from unittest.mock import MagicMock

import pytest

from tests.fake_kafka import FakeKafka
from tests.support import messages, sorted_rows, encode_message
from tracemend.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    open_topic,
)
from tracemend.streaming.worker import BatchReport, Worker


def test_open_topic_selects_transport_from_address(spark, folder):
    servers = "a:9092,b:9092"
    assert open_topic(spark, f"kafka://{servers}/errors") == KafkaTopic(
        spark, servers, "errors"
    )
    assert isinstance(open_topic(spark, folder.path), FolderTopic)
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://a:9092")


def test_kafka_stream_starts_at_latest_offset_and_tolerates_data_loss(folder):
    mock_spark = MagicMock()
    KafkaTopic(mock_spark, "broker:9092", "errors", {"minPartitions": "64"}).follow(
        folder
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_spark.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "errors",
        "startingOffsets": LATEST,
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }


def test_kafka_publish_writes_unkeyed_values_with_only_client_options():
    mock_df = MagicMock()
    options = {"kafka.acks": "all", "maxOffsetsPerTrigger": "10"}
    KafkaTopic(MagicMock(), "broker:9092", "fixes", options).publish(mock_df)
    mock_df.select.assert_called_once_with("value")
    assert mock_df.select().write.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "fixes",
        "kafka.acks": "all",
    }


def test_worker_consumes_from_and_publishes_to_kafka(
    spark, folder, tmp_path, monkeypatch
):
    spark.dataSource.register(FakeKafka)
    monkeypatch.setattr("tracemend.sources.topics._CONNECTOR", FakeKafka.name())
    for name in ("errors", "fixes"):
        (tmp_path / name).mkdir()
    (tmp_path / "errors" / "0").write_bytes(
        encode_message(request_id="a", error="Cannot find module 'x'")
    )
    topics = [KafkaTopic(spark, str(tmp_path), name) for name in ("errors", "fixes")]
    reports = []
    query = Worker(
        *topics, folder / "saved", start_at=EARLIEST, on_batch=reports.append
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    responses = [
        json.loads(file.read_bytes()) for file in (tmp_path / "fixes").iterdir()
    ]
    assert responses == [
        {"request_id": "a", "error_type": "UnknownError", "fix": "npm install x"}
    ]
    assert reports == [BatchReport(0, 0, 0, 1)]


def test_folder_topic_offsets_are_unique_and_increase_across_batches(spark, folder):
    topic = FolderTopic(folder)
    for value in (b"first", b"second"):
        topic.publish(messages(spark, *[(0, 0, value)] * 50).repartition(3))
    rows = sorted_rows(topic.read(), "offset", "partition", "value")
    assert len({row[:2] for row in rows}) == 100
    assert [row[2] for row in rows] == [b"first"] * 50 + [b"second"] * 50


def test_publishing_named_batch_is_idempotent(spark, folder):
    topic = FolderTopic(folder)
    batch = messages(spark, (0, 0, b"x"))
    assert [topic.publish(batch, "same"), topic.publish(batch, "same")] == [True, False]
    assert topic.read().count() == 1


def test_rejects_invalid_start_position(folder):
    with pytest.raises(ValueError, match=EARLIEST):
        FolderTopic(folder / "topic").follow(folder / "saved", "yesterday")
