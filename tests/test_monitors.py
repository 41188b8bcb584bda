"""Tests that streaming monitors preserve state across restarts and are idempotent on replay."""

import pytest

from tests.support import (
    time_at,
    delete_last_commit,
    messages,
    sorted_rows,
    table,
    encode_message,
)
from tracemend.sources.archive import SCHEMAS
from tracemend.sources.tables import AppendTable
from tracemend.sources.topics import EARLIEST, FolderTopic
from tracemend.streaming.client import ResponseDeduplicator
from tracemend.streaming.monitors import (
    ErrorRegistry,
    WindowedErrorCounter,
    MissRateMonitor,
)
from tracemend.streaming.storms import RetryStormDetector


@pytest.fixture
def feed(folder):
    return AppendTable(folder / "feed", SCHEMAS["requests"])


@pytest.fixture
def topic(folder):
    return FolderTopic(folder / "topic")


def send(feed, *rows, account=1):
    """Append requests for one account from (offset, seconds since base time, error) tuples."""
    records = [
        {
            "request_offset": offset,
            "sent_at": time_at(second),
            "error": error,
            "account_id": account,
        }
        for offset, second, error in rows
    ]
    feed.append(table(feed.folder.spark, "requests", records))


def drain_with_crash_recovery(job):
    job.drain()
    delete_last_commit(job)
    job.drain()
    return job


def test_late_request_updates_its_event_time_window(feed, folder):
    send(feed, (1, 599, "AError"), (2, 600, "AError"), (3, 86_400 * 400, "AError"))
    drain_with_crash_recovery(WindowedErrorCounter(feed.follow(), folder))
    send(feed, (4, 0, "AError"))
    job = drain_with_crash_recovery(WindowedErrorCounter(feed.follow(), folder))
    actual = sorted_rows(job.table.read(), "window_start", "requests")
    assert actual == [(time_at(0), 2), (time_at(600), 1), (time_at(days=400), 1)]


def test_late_request_updates_first_seen_timestamp(feed, folder):
    send(feed, (5, 50, "code 1"), (6, 60, "  indented only"))
    drain_with_crash_recovery(ErrorRegistry(feed.follow(), folder))
    send(feed, (8, 10, "code 22"), (7, 10, "code 333"))
    job = drain_with_crash_recovery(ErrorRegistry(feed.follow(), folder))
    assert sorted_rows(job.table.read()) == [("code #", time_at(10), time_at(50), 7, 3)]


def test_deduplicates_arbitrarily_late_responses(spark, topic, folder):
    def process_responses(*entries):
        values = [
            (offset, second, encode_message(request_id=key))
            for offset, second, key in entries
        ]
        topic.restore(messages(spark, *values))
        job = drain_with_crash_recovery(ResponseDeduplicator(topic, folder, EARLIEST))
        return sorted_rows(job.table.read(), "request_id", "response_offset")

    assert process_responses((2, 0, "a"), (1, 5, "a"), (3, 0, None)) == [("a", 1)]
    assert process_responses((4, 86_400 * 400, "a"), (5, 0, "b")) == [
        ("a", 1),
        ("b", 5),
    ]


def test_miss_rate_monitor_writes_open_windows_and_counts_late_messages(
    spark, topic, folder
):
    def process_requests(second, *texts):
        topic.restore(
            messages(
                spark, *((0, second, encode_message(error=text)) for text in texts)
            )
        )
        job = drain_with_crash_recovery(
            MissRateMonitor(topic, folder, start_at=EARLIEST)
        )
        return {row[0]: row[1:] for row in sorted_rows(job.table.read())}

    assert process_requests(0, "Killed", "Killed", "Killed", "?", "?")[time_at(0)] == (
        5,
        2,
        False,
    )
    assert process_requests(3599, "?")[time_at(0)] == (6, 3, True)
    process_requests(86_400, "?")
    assert process_requests(86_401, "?")[time_at(0)] == (6, 3, True)
    assert process_requests(1, "Killed", "Killed")[time_at(0)] == (8, 3, False)
    assert not (folder / "checkpoint/state").exists()


def test_retry_storm_stays_open_across_restarts_and_is_written_once(feed, folder):
    send(feed, (9, 0, "x"), (2, 120, "x"), (3, 130, "other"), (4, 240, "x"))
    assert (
        drain_with_crash_recovery(RetryStormDetector(feed.follow(), folder))
        .ongoing()
        .isEmpty()
    )

    expected = [(2, 1, time_at(0), time_at(360), 5)]
    send(feed, (5, 240, "x"), (6, 360, "x"), (7, 480.000001, "x"))
    job = drain_with_crash_recovery(RetryStormDetector(feed.follow(), folder))
    assert (sorted_rows(job.ongoing()), sorted_rows(job.finished.read())) == (
        expected,
        [],
    )

    send(feed, (8, 9000, "x"))
    job = drain_with_crash_recovery(RetryStormDetector(feed.follow(), folder))
    assert (sorted_rows(job.ongoing()), sorted_rows(job.finished.read())) == (
        [],
        expected,
    )


def test_pre_epoch_retry_storm_is_not_dropped_as_late(feed, folder):
    pre_epoch = -60 * 365 * 86_400
    send(feed, *((offset, pre_epoch + offset, "x") for offset in range(5)), (9, 0, "x"))
    job = RetryStormDetector(feed.follow(), folder)
    job.drain()
    assert sorted_rows(job.finished.read()) == [
        (0, 1, time_at(pre_epoch), time_at(pre_epoch + 4), 5)
    ]


def test_clock_skew_does_not_mask_retry_storm_in_another_account(feed, folder):
    send(feed, (1, 0, "x"), (2, 1, "x"))
    send(feed, (3, 7_200, "x"), account=2)
    RetryStormDetector(feed.follow(), folder).drain()
    send(feed, *((offset, offset, "x") for offset in range(4, 8)))
    job = RetryStormDetector(feed.follow(), folder)
    job.drain()
    assert sorted_rows(job.ongoing()) == [(1, 1, time_at(0), time_at(7), 6)]


def test_retry_storm_closes_after_idle_timeout(feed, folder):
    for account in (1, 2):
        send(
            feed,
            *((10 * account + second, second, "x") for second in range(5)),
            account=account,
        )
        job = RetryStormDetector(feed.follow(), folder, idle="0 seconds")
        job.drain()
    assert sorted_rows(job.finished.read(), "account_id") == [(1,)]
    assert sorted_rows(job.ongoing(), "account_id") == [(2,)]
