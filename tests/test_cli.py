"""Tests for the CLI commands, run in-process against directory-backed topics."""

from pathlib import Path

import pytest

from tests.support import time_at, sorted_rows, table
from tracemend.cli import build_parser, main
from tracemend.plans.catalog import discover_jobs
from tracemend.sources.tables import AppendTable, VersionedTable, read_current_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_captured_output_is_processed_end_to_end(spark, run, folder, tmp_path):
    (tmp_path / "captures").mkdir()
    (tmp_path / "captures" / "out").write_text(
        "ModuleNotFoundError: No module named 'pandas'\n"
    )
    drain_flags = "--drain --start-at earliest"
    for _ in range(2):
        run("submit --captures @captures --requests @asked --outbox @outbox")
        run(
            f"worker --requests @asked --responses @told --checkpoint @saved --journal @log {drain_flags}"
        )
    run(
        f"await --requests @asked --responses @told --output @wait --disorder 0 {drain_flags}"
    )
    run(f"collect --responses @told --output @kept --first-only {drain_flags}")
    run(
        f"mirror --topic @told --output @copy --option maxFilesPerTrigger 1 {drain_flags}"
    )
    run(f"miss-alerts --requests @asked --output @alerts {drain_flags}")

    expected = ("ModuleNotFoundError", "pip install pandas")
    for name, count in (("log", 2), ("wait/outcomes", 1), ("kept/responses", 2)):
        assert (
            sorted_rows(AppendTable(folder / name).read(), "error_type", "fix")
            == [expected] * count
        )
    assert spark.read.parquet(f"{folder.path}/copy/messages").count() == 2
    assert set(sorted_rows(read_current_rows(folder / "alerts/summary"), "misses")) == {
        (0,)
    }


def test_diagnose_applies_rule_table_to_arbitrary_input(
    run, folder, tmp_path, odd_archive
):
    lines = '{"job": 1, "log": "Killed"}\n{"job": 2, "log": "KeyError: 3"}'
    (tmp_path / "in.json").write_text(lines)
    run(
        "diagnose --input @in.json --format json --text-column log --output @out "
        f"--rules {odd_archive}/fix_rules.parquet --model @absent.gguf"
    )
    actual = sorted_rows(
        VersionedTable(folder / "out").read(), "job", "rule_id", "fix_source"
    )
    assert actual == [(1, "killed", "rule"), (2, None, "default")]


@pytest.mark.parametrize("model", ["", "--model @absent.gguf"])
def test_backfill_uses_answer_cache_built_by_job(run, folder, odd_archive, model):
    run(f"run merge_answer_cache {odd_archive} --output @cache")
    requests_path = f"{odd_archive}/requests.parquet"
    run(f"diagnose --input {requests_path} --output @out --answer-cache @cache {model}")
    sources = sorted_rows(VersionedTable(folder / "out").read(), "fix_source")
    assert set(sources) == {("rule",), ("cache",), ("default",)}


def test_monitor_processes_new_request_files_incrementally(spark, run, folder):
    requests_df = table(spark, "requests", [{"error": "AError", "sent_at": time_at(5)}])
    for count in (1, 2):
        requests_df.write.parquet(f"{folder.path}/requests", mode="append")
        run("monitor windows --input @requests --output @out --drain")
        run(f"show @out/summary --result @export-{count}")
        exported_df = spark.read.parquet(f"{folder.path}/export-{count}")
        assert sorted_rows(exported_df) == [(time_at(0), "AError", count)]


def test_job_accepts_parameters_as_cli_options(spark, run, folder, odd_archive):
    run(
        f"run forecast_hourly_requests {odd_archive} --cut 2025-03-11 --hours 2 --result @out"
    )
    actual = sorted_rows(spark.read.parquet(f"{folder.path}/out"), "hour_start")
    assert actual == [(time_at(days=1),), (time_at(days=1, hours=1),)]


def test_inference_job_requires_explicit_model(spark, run, folder, odd_archive, capsys):
    command = f"run infer_fixes {odd_archive} --output @out"
    with pytest.raises(SystemExit):
        run(command)
    run(f"{command} --stand-in")
    run(
        f"{command} --model @absent.gguf --model-threads 2 --context-tokens 512 --max-tokens 9"
    )
    model_errors = set(sorted_rows(read_current_rows(folder / "out"), "model_error"))
    assert model_errors == {
        (f"FileNotFoundError: no model weights at '{folder.path}/absent.gguf'",)
    }
    capsys.readouterr()
    run("superseded @out")
    assert capsys.readouterr().out == f"{folder.path}/out/_replaced/0000000001\n"


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_docs_list_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in guide] == []
