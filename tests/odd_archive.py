"""A small synthetic test archive with deliberately malformed messages.

It covers nulls in all nullable columns, ties, boundary and outlier timestamps, and a hot key: one
request that accounts for a third of all rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.cases import ALL_CASES
from tests.support import time_at, table, encode_message
from tracemend.sources.archive import SCHEMAS

_TICK = 1e-6
_FRAME_TEMPLATE = '  File "/srv/{}.py", line {}, in {}\n    step()\n'

_TEXTS = [case.text for case in ALL_CASES] + [
    " \t\n",
    "　 ",
    "​",
    "  padded ValueError: 12 of 345 \r\n\x1f",
    "  only indented\n\tlines",
    "x" * 599 + "\nLateError: past the prompt",
    "😀" * 590 + " StraddlingError " + "z" * 3000,
    "KeyError then KeyError, ValueErrorFooException, ENOENT and KeyError",
    f"Traceback:\n{_FRAME_TEMPLATE.format('a', 7, 'run') * 3}{_FRAME_TEMPLATE.format('b', '007', '<module> ')}E",
    _FRAME_TEMPLATE.format("b", 7, "<module>").replace("\n", "\r\n")
    + 'x File "c.py", line 1, in no',
    'File "d.py", line 1234567890, in long\nFile "d.py", line 0, in  zero\nFile "e", line 2, in ',
    "ModuleNotFoundError: No module named '-e x; reboot'",
    "zsh: command not found:  　",
    'quoted "text" with \\ and \x00 and \x1b[31m colour',
    *(
        f"tool: the {part} of {name} is gone"
        for part in ("lock", "log")
        for name in "abc"
    ),
    "tool: the key of c is gone",
    "tool: the key of z is  stale",
    "tool: the key of z is gone",
]
_HOT_TEXT = "KeyError: 'user'"
_HOT_ID = "00000000-0000-4000-8000-000000000000"
_IDS = [None, "", "unknown", "ID", "id", "id ", _HOT_ID + "\n", _HOT_ID] + [
    f"{i:08x}-0000-4000-8000-00000000000a" for i in range(150)
]
_GAP_THRESHOLDS = (120, 300, 600, 1800)
_GAPS = [
    0,
    0,
    1,
    45,
    *(threshold + delta for threshold in _GAP_THRESHOLDS for delta in (0, _TICK)),
    40000,
]
_DELAYS = [-5, -_TICK, 0, 0, 0.25, 1, 1, 29, 30, 30 + _TICK, 4000, 90000]
_OUTLIER_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    datetime(2500, 1, 1, 0, 0, 0, 1, UTC),
]
_MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b'"text"',
    b"[]",
    b'[{"request_id": "id"}]',
    b"{}",
    b'{"request_id": "id", "error": "cut',
    b'{"request_id": "id"',
    b'{"request_id": "id", "error": "\xff", "fix": "\xff"}',
    b'{"Request_ID": "id", "Error": "Killed", "env": {"error": "Killed"}}',
]
_RAW_TIMESTAMPS = [
    1742169618.456211,
    1742169618,
    "1742169618.5",
    -1,
    1e99,
    253402300800,
    "soon",
    "",
    None,
]
_FIXES = [
    "[LLM] retry",
    "[LLM]tight",
    " [LLM] padded",
    "Restart it.",
    "restart it.",
    "",
    None,
]

_SPECIAL_CHARS_TEMPLATE = "{1}{2} costs $5, 10% \\n {0} {x}"
_RULES = [
    ("module", 10, r"no module named '([^'\n]+)'", "add {1:root} for {1}", "live"),
    (
        "scoped",
        20,
        r"find module '(@[a-z]+/)?([^'\n]+)'",
        _SPECIAL_CHARS_TEMPLATE,
        "live",
    ),
    ("b-slow", 30, "time(d)? ?out", "wait{1}", "live"),
    ("a-denied", 30, "denied|connect to", "ask", "live"),
    ("memory", 40, "MemoryError|out of memory|oom", "", "live"),
    ("heap", 50, "heap space", "shadowed", "live"),
    ("killed", 60, "killed", "look", "live"),
    ("dead", 70, "never seen ([0-9]+)", "{1}", "live"),
    ("bare", 5, "no module named '?([a-z]+)", "try {1}", "trial"),
    ("key", 80, r"KeyError: (\d+|'.*')", "key {1}", "trial"),
    ("any-key", 90, "key", "some key", "trial"),
    ("gone", 90, "of ([a-z]) is gone", "restore {1}", "trial"),
    ("tool", 95, "^tool:", "tool", "trial"),
    ("useless", 99, "killed", "late", "trial"),
]
_EDITS = [
    ("put", "killed", 1, "kill(ed)", "{1}"),
    ("drop", "killed", None, None, None),
    ("put", "killed", 2, "skill", "again"),
    ("drop", "memory", None, "(", None),
    ("drop", "absent", None, None, None),
    ("put", "gone", 30, r"[(]?of\) ?|(?:is) (gone)", "{1:root}"),
    ("put", "gone", 30, r"[(]of \(x\) (?:is)", "{1}"),
    ("put", "new", 3, "(", "x"),
    ("put", "new", 3, "[z-a]", "x"),
    ("put", "new", 3, "*x", "{1}"),
    ("put", "new", 3, "{x", "brace"),
    ("put", "new", None, "x", "x"),
    ("put", "new", 3, "", "x"),
    ("put", "new", 3, "x", None),
    ("put", None, 3, "x", "x"),
    ("PUT", "new", 3, "x", "x"),
    (None, None, None, None, None),
]


def write_empty_archive(spark: SparkSession, path: Path) -> str:
    return _write(spark, path, {name: [] for name in SCHEMAS})


def write_edge_case_archive(spark: SparkSession, path: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    requests = _requests(rng)
    request_messages, response_messages = _generate_topic_records(rng)
    rule_fields = ("rule_id", "priority", "pattern", "template", "stage")
    edit_fields = ("edit_kind", "rule_id", "priority", "pattern", "template")
    tables = {
        "requests": _with_offsets(rng, "request_offset", requests),
        "responses": _with_offsets(rng, "response_offset", _responses(rng, requests)),
        "request_topic": _with_offsets(rng, "request_offset", request_messages),
        "response_topic": _with_offsets(rng, "response_offset", response_messages),
        "captures": [
            {"content": text, "captured_at": time_at(i + _TICK)}
            for i, text in enumerate(_TEXTS * 2)
        ],
        "model_calls": _generate_model_calls(rng),
        "triage_labels": [
            {
                "request_id": rng.choice(_IDS[1:50]),
                "cause": rng.choice(["config", "memory", "network"]),
                "labeled_at": time_at(rng.randrange(2)),
            }
            for _ in range(60)
        ],
        "fix_rules": [
            dict(
                zip(rule_fields, rule, strict=True), added_at=requests[i * 9]["sent_at"]
            )
            for i, rule in enumerate(_RULES)
        ],
        "rule_edits": [
            dict(zip(edit_fields, edit, strict=True), edited_at=time_at(-(i // 3)))
            for i, edit in enumerate(_EDITS)
        ],
    }
    return _write(spark, path, tables)


def _write(spark: SparkSession, path: Path, tables: dict[str, list[dict]]) -> str:
    for name, records in tables.items():
        pq.write_table(table(spark, name, records).toArrow(), path / f"{name}.parquet")
    return str(path)


def _with_offsets(
    rng: random.Random, offset_column: str, records: list[dict]
) -> list[dict]:
    offsets = rng.sample(range(-70, len(records) + 200), len(records))
    return [
        {**record, offset_column: offset}
        for record, offset in zip(records, offsets, strict=True)
    ]


def _requests(rng: random.Random) -> list[dict]:
    records, sent_at = [], time_at()
    for text in rng.sample(_TEXTS * 2, len(_TEXTS) * 2):
        base_request = {
            "error": text,
            "account_id": rng.choice([None, 1, 1, 2]),
            "host": rng.choice([None, "a", "A", ""]),
        }
        for _ in range(rng.randint(1, 3)):
            sent_at += timedelta(seconds=rng.choice(_GAPS))
            records.append(
                {"request_id": rng.choice(_IDS), "sent_at": sent_at, **base_request}
            )
    records += [
        {**rng.choice(records), "sent_at": sent_at}
        for sent_at in _OUTLIER_TIMESTAMPS * 3
    ]
    hot_request = {
        "request_id": _HOT_ID,
        "error": _HOT_TEXT,
        "account_id": 1,
        "host": "a",
    }
    records += [{**hot_request, "sent_at": time_at(hours=5)}] * 90
    records += [
        {**hot_request, "sent_at": time_at(120 * step + step // 7 * _TICK)}
        for step in range(60)
    ]
    return records


def _responses(rng: random.Random, requests: list[dict]) -> list[dict]:
    return [
        {
            "request_id": request["request_id"],
            "error_type": rng.choice(["Fault", "Unknown", None]),
            "fix": rng.choice(_FIXES),
            "received_at": (request["sent_at"] or time_at())
            + timedelta(seconds=rng.choice(_DELAYS)),
        }
        for request in [*requests, {"request_id": "never asked", "sent_at": None}]
        for _ in range(rng.choice([0, 1, 1, 2]))
        if request["sent_at"] not in _OUTLIER_TIMESTAMPS[1:]
    ]


def _generate_topic_records(rng: random.Random) -> tuple[list[dict], list[dict]]:
    request_messages, response_messages = [], []
    for text in [*_TEXTS, 137, *[_HOT_TEXT] * 30]:
        request_id = _HOT_ID if text == _HOT_TEXT else rng.choice([12, *_IDS[:60]])
        broker_time = time_at(
            rng.choice([0, 15, 900, 7200]) * rng.randint(-3, 3), days=8
        )
        payload = {
            "timestamp": rng.choice(_RAW_TIMESTAMPS),
            "error": text,
            "request_id": request_id,
        }
        value = json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()
        request_messages.append({"broker_time": broker_time, "value": value})
        for delay in rng.sample(_DELAYS, rng.randint(0, 2)):
            response = {
                "error_type": rng.choice(["Fault", None]),
                "fix": rng.choice(_FIXES),
            }
            value = encode_message(
                request_id=request_id and str(request_id), **response
            )
            response_messages.append(
                {"broker_time": broker_time + timedelta(seconds=delay), "value": value}
            )
    malformed = [
        {"broker_time": time_at(days=8), "value": value} for value in _MALFORMED_VALUES
    ]
    return request_messages + malformed, response_messages + malformed


def _generate_model_calls(rng: random.Random) -> list[dict]:
    texts = [
        "\tRestore a. \n",
        "Restore b.",
        "Use {1} twice",
        "two\nlines",
        "　",
        "",
        None,
    ]
    finish_reasons = ["stop", "length", None]
    calls = []
    for call_id in range(200):
        first_choice = {
            "text": rng.choice(texts),
            "finish_reason": rng.choice(finish_reasons),
        }
        second_choice = {"text": "second choice", "finish_reason": "length"}
        choices = [
            None,
            [],
            [None, second_choice],
            [first_choice, second_choice],
            *[[first_choice]] * 4,
        ]
        usage = {"prompt_tokens": 2**31 - 1, "completion_tokens": rng.choice([9, None])}
        calls.append(
            {
                "call_id": call_id,
                "request_id": rng.choice([*_IDS, "never asked"]),
                "worker": rng.choice(["w1", "w2"]),
                "started_at": time_at(days=rng.randrange(6)),
                "duration_ms": rng.choice([None, 900, 4000, 5500]),
                "load_ms": rng.choice([None, None, None, 0]),
                "choices": rng.choice(choices),
                "token_usage": rng.choice([None, usage]),
                "failure": rng.choice([None, None, None, None, ""]),
            }
        )
    return calls + calls[::5]
