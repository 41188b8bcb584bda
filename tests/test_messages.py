"""Tests for the wire format and the jobs that load and publish messages."""

import json
import re
from datetime import UTC, datetime
from decimal import Decimal

from tests.support import time_at, messages, sorted_rows, run_sql, table, encode_message
from tracemend.operators.loading import RequestLoader
from tracemend.operators.messages import (
    decode_requests,
    encode_requests,
    encode_responses,
)
from tracemend.operators.submission import Outbox, Submission
from tracemend.plans import messages as jobs
from tracemend.sources.archive import read_table
from tracemend.sources.captures import stream_captures, read_captures
from tracemend.sources.topics import EARLIEST, FolderTopic
from tracemend.streaming.client import CaptureSender, ResponseLoader

UUID4 = re.compile(
    "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def test_request_is_encoded_as_json_with_numeric_timestamp(spark):
    sent_at = datetime(2024, 1, 1, 0, 0, 7, 179575, UTC)
    request = {"request_id": "a", "error": 'é "x"\n', "sent_at": sent_at}
    [(value,)] = sorted_rows(
        encode_requests(table(spark, "requests", [request])), "value"
    )
    assert (
        value.decode()
        == r'{"request_id":"a","error":"é \"x\"\n","timestamp":1704067207.179575}'
    )


def test_response_encoding_preserves_key_order_and_omits_null_id(spark, configure):
    configure({"spark.sql.jsonGenerator.ignoreNullFields": False})
    payload = {"error_type": "T", "fix": "f"}
    responses = table(spark, "responses", [{"request_id": "a", **payload}, payload])
    assert sorted_rows(encode_responses(responses), "response_offset", "value") == [
        (0, b'{"request_id":"a","error_type":"T","fix":"f"}'),
        (1, b'{"error_type":"T","fix":"f"}'),
    ]


def test_decoding_parses_timestamps_exactly_and_nulls_only_invalid_ones(spark):
    expected = {
        "1.0000005": datetime(1970, 1, 1, 0, 0, 1, 1, UTC),
        '"1e3"': datetime(1970, 1, 1, 0, 16, 40, tzinfo=UTC),
        "253402300799.999999": datetime.max.replace(tzinfo=UTC),
        "-62135596800": datetime.min.replace(tzinfo=UTC),
        **dict.fromkeys(
            ["253402300800", "-62135596800.000001", "1e99", "1e999", "true", "[1]"]
        ),
        **dict.fromkeys(['"1,5"', '"NaN"', '"1e-999999999"', '"٣"', '""', '{"s": 1}']),
    }
    values = [
        b'{"timestamp": %s, "error": "e"}' % timestamp.encode()
        for timestamp in expected
    ]
    decoded = decode_requests(
        messages(spark, *((n, 0, value) for n, value in enumerate(values)))
    )
    actual = sorted_rows(decoded, "request_offset", "readable", "error", "event_time")
    assert actual == [(n, True, "e", time) for n, time in enumerate(expected.values())]


def test_reloading_requests_quarantines_malformed_messages_once(spark, folder):
    # Synthetic payload, deliberately truncated.
    malformed = b'{"request_id": "b'
    topic = messages(
        spark, (1, 0, encode_message(request_id="a")), (2, 0, malformed), (3, 0, None)
    )
    for _ in range(2):
        RequestLoader(folder).load(topic)
    loader = RequestLoader(folder)
    assert sorted_rows(loader.requests(), "request_offset", "request_id") == [(1, "a")]
    quarantined = sorted_rows(loader.quarantined(), "request_offset", "value")
    assert quarantined == [(2, malformed), (3, None)]


def test_each_response_consumer_receives_every_message(spark, folder):
    topic = FolderTopic(folder / "topic")
    # Synthetic messages. The second is deliberately invalid UTF-8.
    topic.restore(
        messages(
            spark, (1, 0, encode_message(request_id="a", fix="f")), (2, 0, b"\xff")
        )
    )
    for name in ("first", "second", "second"):
        loader = ResponseLoader(topic, folder / name, EARLIEST)
        loader.drain()
        assert sorted_rows(loader.table.read(), "request_id", "error_type") == [
            ("a", "Unknown")
        ]
        assert sorted_rows(loader.quarantine.read(), "response_offset", "value") == [
            (2, b"\xff")
        ]


def test_non_blank_captures_get_unique_request_ids(spark, archive):
    captures_df = read_table(spark, archive, "captures")
    captures = sorted_rows(captures_df, "capture_id", "content", "captured_at")
    expected = [
        (key, text.strip(), time)
        for key, text, time in captures
        if (text or "").strip()
    ]
    for job in (jobs.build_requests, jobs.submit_captures):
        actual = sorted_rows(
            job(spark, archive), "capture_id", "error", "sent_at", "request_id"
        )
        assert [row[:3] for row in actual] == expected
        ids = {row[3] for row in actual}
        assert len(ids) == len(expected) and all(map(UUID4.fullmatch, ids))


def test_encoded_archive_round_trips_through_python_json(spark, archive):
    def parse_messages(df):
        return [json.loads(text, parse_float=Decimal) for _, text in sorted_rows(df)]

    def query_non_null_fields(query):
        rows = run_sql(query, archive).to_pylist()
        return [
            {key: value for key, value in row.items() if value is not None}
            for row in rows
        ]

    assert parse_messages(
        jobs.encode_requests(spark, archive)
    ) == query_non_null_fields(
        "SELECT request_id, error, epoch_us(sent_at) * 0.000001 AS timestamp "
        "FROM requests ORDER BY request_offset"
    )
    assert parse_messages(
        jobs.encode_responses(spark, archive)
    ) == query_non_null_fields(
        "SELECT request_id, error_type, fix FROM responses ORDER BY response_offset"
    )


def test_directory_submission_sends_one_request_per_non_blank_file(
    spark, folder, tmp_path
):
    captures = tmp_path / "captures"
    (captures / "nested").mkdir(parents=True)
    (captures / "trace.txt").write_bytes(b"\nline one\r\nline two\n")
    (captures / "blank.txt").write_bytes(b"\t\n")
    (captures / "empty.txt").write_bytes(b"")
    (captures / "__main__.log").write_bytes(b"main")
    (captures / "nested" / ".npm [1].log").write_bytes(b"npm")
    # Synthetic content, deliberately invalid UTF-8.
    (captures / "nested" / "latin.txt").write_bytes(b"caf\xe9")
    topic = FolderTopic(folder / "topic")
    outbox = Outbox(folder / "outbox", topic)

    for _ in range(2):
        submission = outbox.submit(read_captures(spark, str(captures)), "monday")

    assert submission == Submission(sent=4, rejected=2)
    published = sorted_rows(decode_requests(topic.read()), "error", "request_id")
    assert [error for error, _ in published] == [
        "caf�",
        "line one\r\nline two",
        "main",
        "npm",
    ]
    assert published == sorted_rows(outbox.sent.read(), "error", "request_id")


def test_capture_stream_sends_each_new_file_once(spark, folder, tmp_path):
    captures = tmp_path / "captures"
    captures.mkdir()
    topic = FolderTopic(folder / "topic")
    outbox = Outbox(folder / "outbox", topic)
    for name in ("first", "second"):
        (captures / name).write_text(f"{name}\noutput\n")
        CaptureSender(
            stream_captures(spark, str(captures)), outbox, folder / "saved"
        ).drain()
    published = sorted_rows(decode_requests(topic.read()), "error")
    assert published == [("first\noutput",), ("second\noutput",)]


def test_capture_stream_logs_skipped_hidden_and_empty_files(spark, tmp_path, caplog):
    for name, content in (
        ("seen", "x"),
        ("_hidden", "x"),
        (".hidden", "x"),
        ("empty", ""),
    ):
        (tmp_path / name).write_text(content)
    stream_captures(spark, str(tmp_path))
    assert "3 hidden or empty file(s)" in caplog.text


def test_capture_without_response_has_waiting_status(spark, folder):
    records = [{"content": text, "captured_at": time_at()} for text in ("x", " ")]
    captures = table(spark, "captures", records)
    outbox = Outbox(folder / "outbox", FolderTopic(folder / "topic"))
    outbox.submit(captures)
    answers = outbox.answers(captures, table(spark, "responses", []))
    assert sorted_rows(answers, "capture_id", "status") == [
        (0, "waiting"),
        (1, "no_input"),
    ]
