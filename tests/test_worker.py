"""Tests for the streaming worker: progress, restarts, replays, start positions and rule updates."""

import json
import os
import time
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.cases import NO_FIX
from tests.support import delete_last_commit, messages, sorted_rows, encode_message
from tracemend import Rule
from tracemend.operators.messages import decode_responses
from tracemend.plans.streams import batch_counts, stream_diagnose
from tracemend.rules import InvalidRules
from tracemend.sources.archive import read_table
from tracemend.sources.tables import AppendTable
from tracemend.sources.topics import EARLIEST, LATEST, FolderTopic
from tracemend.streaming.worker import BatchReport, Worker


class WorkerHarness:
    """Request and response topics and a checkpoint shared by successive worker runs."""

    def __init__(self, folder):
        self.folder = folder
        self.requests = FolderTopic(folder / "requests")
        self.responses = FolderTopic(folder / "responses")
        self.reports = []

    def worker(self, start_at=EARLIEST, **settings) -> Worker:
        return Worker(
            self.requests,
            self.responses,
            self.folder / "saved",
            start_at=start_at,
            on_batch=self.reports.append,
            **settings,
        )

    def send(self, *offsets: int) -> None:
        records = [
            (offset, 0, encode_message(request_id=str(offset), error="Killed"))
            for offset in offsets
        ]
        self.requests.restore(messages(self.folder.spark, *records))

    def answered(self) -> list[int]:
        ids = sorted_rows(decode_responses(self.responses.read()), "request_id")
        return sorted(int(request_id) for (request_id,) in ids)

    def bodies(self) -> list[dict]:
        return [
            json.loads(value)
            for (value,) in sorted_rows(self.responses.read(), "value")
        ]


@pytest.fixture
def service(folder):
    return WorkerHarness(folder)


def test_restarted_worker_processes_only_new_requests(service):
    service.send(1, 2, 7)
    service.worker().drain()
    service.worker().drain()
    service.send()
    service.worker().drain()
    service.send(900)
    service.worker().drain()
    assert service.answered() == [1, 2, 7, 900]
    assert service.reports == [BatchReport(0, 1, 7, 3), BatchReport(2, 900, 900, 1)]


def test_batch_replay_after_crash_writes_no_duplicates(service, folder):
    journal = AppendTable(folder / "journal")
    service.send(1, 2)
    worker = service.worker(journal=journal)
    worker.drain()
    delete_last_commit(worker)
    service.send(3)
    service.worker(journal=journal).drain()
    assert service.answered() == [1, 2, 3]
    assert (
        journal.read().count()
        == sum(report.messages for report in service.reports)
        == 3
    )


def test_unsent_journaled_responses_are_published_after_restart(
    service, folder, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the broker is down")

    journal = AppendTable(folder / "journal")
    service.send(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(service.responses, "publish", raise_connection_error)
        service.worker(journal=journal).drain()
    assert service.answered() == []
    service.worker(journal=journal).drain()
    assert service.answered() == [1] and journal.read().count() == 1


def test_new_worker_skips_backlog_and_restarted_worker_resumes_from_checkpoint(service):
    service.send(1)
    Worker(service.requests, service.responses, service.folder / "saved").drain()
    service.send(2)
    service.worker(LATEST).drain()
    service.send(3)
    service.worker(EARLIEST).drain()
    assert service.answered() == [2, 3]


def test_worker_started_on_empty_topic_misses_no_requests(service):
    service.worker(LATEST).drain()
    service.send(1)
    service.worker(LATEST).drain()
    assert service.answered() == [1]


def test_workers_with_separate_checkpoints_can_share_response_topic(service, folder):
    service.send(1)
    for name in ("one", "other"):
        Worker(
            service.requests, service.responses, folder / name, start_at=EARLIEST
        ).drain()
    assert service.answered() == [1, 1]


@pytest.mark.parametrize(
    ("default_id", "identity"), [(None, {}), ("unknown", {"request_id": "unknown"})]
)
def test_worker_responds_to_malformed_message(spark, service, default_id, identity):
    service.requests.restore(messages(spark, (1, 0, b"not json")))
    service.worker(default_id=default_id).drain()
    assert service.bodies() == [
        {**identity, "error_type": "UnknownError", "fix": NO_FIX}
    ]


def test_running_worker_applies_rule_updates_between_batches(service):
    worker = service.worker(rules=[Rule("old", 1, "kill", "old fix")])
    query = worker.start()
    try:
        service.send(1)
        query.processAllAvailable()
        with pytest.raises(InvalidRules):
            worker.roll_out([Rule("broken", 1, "(", "")], version=2)
        service.send(2)
        query.processAllAvailable()
        worker.roll_out([Rule("new", 1, "kill", "new fix")], version=2)
        service.send(3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert [body["fix"] for body in service.bodies()] == [
        "old fix",
        "old fix",
        "new fix",
    ]


def test_backfill_processes_new_archive_files_incrementally(spark, folder):
    for offset in (1, 2):
        message_df = messages(
            spark, (offset, 0, encode_message(request_id=str(offset)))
        )
        archived_df = message_df.withColumnRenamed("offset", "request_offset")
        archived_df.write.parquet(f"{folder.path}/request_topic.parquet", mode="append")
        stream_diagnose(spark, folder.path, f"{folder.path}/out")
    responses = stream_diagnose(spark, folder.path, f"{folder.path}/out")
    assert sorted_rows(responses, "request_id") == [("1",), ("2",)]


def test_late_arriving_file_is_processed_regardless_of_age(spark, tmp_path):
    topic_dir = tmp_path / "request_topic.parquet"
    for offset, age_days in ((1, 0), (2, 8)):
        existing_files = set(topic_dir.glob("*.parquet"))
        message_df = messages(
            spark, (offset, 0, encode_message(request_id=str(offset)))
        )
        message_df.withColumnRenamed("offset", "request_offset").write.parquet(
            str(topic_dir), "append"
        )
        for file in set(topic_dir.glob("*.parquet")) - existing_files:
            os.utime(file, (time.time() - age_days * 86_400,) * 2)
        responses = stream_diagnose(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted_rows(responses, "request_id") == [("1",), ("2",)]


def test_worker_handles_repeated_regex_groups_on_long_message(spark, service):
    rules = [
        Rule("words", 1, r"^(?:\w+ )*oom", "words"),
        Rule("any", 2, r"^(?:.|\n)*Killed", "any"),
    ]
    service.requests.restore(
        messages(spark, (1, 0, encode_message(error="ok " * 100_000 + "- oom\nKilled")))
    )
    service.worker(rules=rules).drain()
    assert [body["fix"] for body in service.bodies()] == ["any"]


def test_batch_counts_cover_each_offset_once_and_in_order(spark, archive):
    topic_df = read_table(spark, archive, "request_topic")
    offsets = [offset for (offset,) in sorted_rows(topic_df, "request_offset")]
    reports = [BatchReport(*row) for row in sorted_rows(batch_counts(spark, archive))]
    assert len(reports) >= 2
    assert all(prev.last_offset < curr.first_offset for prev, curr in pairwise(reports))
    assert sum(report.messages for report in reports) == len(offsets)
    for _, first_offset, last_offset, count in reports:
        assert count == sum(first_offset <= offset <= last_offset for offset in offsets)
