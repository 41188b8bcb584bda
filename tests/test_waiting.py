"""Tests that ResponseAwaiter emits one outcome per request across batch boundaries and restarts."""

import time

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    delete_last_commit,
    messages,
    sorted_rows,
    run_sql,
    encode_message,
)
from tracemend.cli import main
from tracemend.functions.clock import SECOND
from tracemend.plans import sql
from tracemend.sources.topics import EARLIEST, ArchivedTopic, FolderTopic
from tracemend.streaming.replay import split_by_range
from tracemend.streaming.waiting import ResponseAwaiter


class TopicsHarness:
    def __init__(self, folder, **settings):
        self.folder = folder
        self.requests = FolderTopic(folder / "requests")
        self.responses = FolderTopic(folder / "responses")
        self.settings = settings

    def awaiter(self) -> ResponseAwaiter:
        return ResponseAwaiter(
            self.requests,
            self.responses,
            self.folder,
            start_at=EARLIEST,
            **self.settings,
        )

    def step(self, asked=(), answered=()) -> list[tuple]:
        """Write (offset, seconds, request_id) messages, restart the job, and return all outcomes."""
        for topic, entries in ((self.requests, asked), (self.responses, answered)):
            records = [
                (offset, ts, encode_message(request_id=key, fix=f"fix {offset}"))
                for offset, ts, key in entries
            ]
            topic.restore(messages(self.folder.spark, *records))
        self.awaiter().drain()
        return sorted_rows(
            self.awaiter().outcomes.read(), "request_id", "status", "fix"
        )


def test_pending_requests_survive_restarts_and_are_evicted_once_resolved(folder):
    topics = TopicsHarness(folder)
    assert topics.step(asked=[(1, 0, "a"), (2, 0, "b"), (3, 0, "c")]) == []

    first_outcomes = [("a", "answered", "fix 1")]
    assert topics.step(answered=[(1, 1, "a"), (9, 30, "b")]) == first_outcomes
    assert sorted_rows(topics.awaiter().waiting(), "request_id") == [("b",), ("c",)]

    delete_last_commit(topics.awaiter())
    outcomes = topics.step(answered=[(5, 30, "b"), (6, 30.000001, "c")])
    assert outcomes == [
        *first_outcomes,
        ("b", "answered", "fix 5"),
        ("c", "timed_out", None),
    ]
    assert topics.awaiter().waiting().isEmpty()


def test_response_is_buffered_until_request_topic_catches_up(folder):
    topics = TopicsHarness(folder)
    topics.step(answered=[(1, 10, "a"), (2, 9000, "other")])
    assert topics.step(asked=[(1, 5, "a")]) == [("a", "answered", "fix 1")]


@pytest.mark.parametrize(
    ("max_lag_us", "expected"), [(None, []), (60 * SECOND, [("a", "timed_out", None)])]
)
def test_max_lag_triggers_timeouts_while_worker_is_down(folder, max_lag_us, expected):
    topics = TopicsHarness(folder, max_lag_us=max_lag_us)
    assert topics.step(asked=[(1, 0, "a"), (2, 91, "b")]) == expected


def test_live_mode_emits_timeouts_while_both_topics_are_idle(spark, folder):
    topics = TopicsHarness(folder, deadline_us=SECOND, max_lag_us=SECOND, live=True)
    topics.requests.publish(messages(spark, (1, 0, encode_message(request_id="a"))))
    awaiter = topics.awaiter()
    query = awaiter.start()
    poll_deadline = time.monotonic() + 60
    try:
        while awaiter.outcomes.read().isEmpty() and time.monotonic() < poll_deadline:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert sorted_rows(awaiter.outcomes.read(), "request_id", "status") == [
        ("a", "timed_out")
    ]


def test_selects_earliest_response_within_allowed_lateness(folder):
    topics = TopicsHarness(folder, disorder_us=5 * SECOND)
    assert topics.step(asked=[(1, 0, "a")], answered=[(1, 4, "a"), (2, 6, "x")]) == []
    assert topics.step(answered=[(3, 2, "a"), (4, 20, "x")]) == [
        ("a", "answered", "fix 3")
    ]


def test_awaiter_leaves_session_config_unchanged(spark, folder):
    [conf_key] = ResponseAwaiter.settings
    original_value = spark.conf.get(conf_key)
    TopicsHarness(folder).step()
    assert spark.conf.get(conf_key) == original_value


def test_finished_awaiter_cannot_be_resumed(folder):
    topics = TopicsHarness(folder)
    topics.step(asked=[(1, 0, "a")])
    for _ in range(2):
        topics.awaiter().finish()
    assert sorted_rows(topics.awaiter().outcomes.read(), "status") == [("timed_out",)]
    with pytest.raises(RuntimeError, match="finished"):
        topics.awaiter().drain()


def test_outcomes_match_sql_when_topics_advance_unevenly(spark, odd_archive, folder):
    topics = TopicsHarness(folder)
    awaiter = topics.awaiter()
    request_splits, response_splits = (
        split_by_range(
            ArchivedTopic(spark, odd_archive, name).read(), "broker_time", num_splits
        )
        for name, num_splits in (("request_topic", 3), ("response_topic", 4))
    )
    for is_request in (True, True, False, False, True, False, False):
        topic, splits = (
            (topics.requests, request_splits)
            if is_request
            else (topics.responses, response_splits)
        )
        topic.restore(splits.pop(0))
        awaiter.drain()
    awaiter.finish()
    expected = run_sql(sql.load_statements()["await_responses"], odd_archive)
    assert_same_rows(awaiter.outcomes.read().drop("partition").toArrow(), expected)


def test_lagging_partition_does_not_cause_false_timeout(spark, folder):
    topics = TopicsHarness(folder)

    def send_responses(partition, *entries):
        records = [
            (offset, ts, encode_message(request_id=key, fix=f"fix {offset}"))
            for offset, ts, key in entries
        ]
        topics.responses.restore(
            messages(spark, *records).withColumn("partition", F.lit(partition))
        )

    send_responses(1, (1, 1, "other"))
    assert (
        topics.step(asked=[(1, 0, "a"), (2, 0, "b")], answered=[(1, 100, "other")])
        == []
    )
    send_responses(1, (2, 2, "a"), (3, 101, "other"))
    outcomes = topics.step(answered=[(2, 102, "other")])
    assert outcomes == [("a", "answered", "fix 2"), ("b", "timed_out", None)]


def test_await_command_waits_for_lagging_topic(spark, folder):
    topics = TopicsHarness(folder)
    topic_args = (
        f"--requests {folder.path}/requests --responses {folder.path}/responses"
    )
    argv = (
        f"await {topic_args} --output {folder.path} --drain --start-at earliest".split()
    )
    for topic, first_ts in ((topics.requests, 0), (topics.responses, 2)):
        records = [
            (1, first_ts, encode_message(request_id="a")),
            (2, 100, encode_message(request_id="b")),
        ]
        topic.restore(messages(spark, *records))
        main(argv)
    assert sorted_rows(topics.awaiter().outcomes.read(), "request_id", "status") == [
        ("a", "answered")
    ]


def test_duplicate_request_ids_do_not_cause_join_explosion(spark, folder):
    topics, count = TopicsHarness(folder), 100_000
    same_id_df = spark.range(count).select(
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_millis(F.col("id") * 3 + 1).alias("broker_time"),
        F.lit(encode_message(request_id="same")).alias("value"),
    )
    topics.requests.restore(same_id_df)
    topics.responses.restore(same_id_df)
    awaiter = topics.awaiter()
    awaiter.drain()
    assert awaiter.waiting().count() == 1
    awaiter.finish()
    assert awaiter.outcomes.read().filter("wait_us = 0").count() == count
