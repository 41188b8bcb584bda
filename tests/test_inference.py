"""Tests for the model tier: fallback routing, prompt deduplication, caching and error handling."""

import json
import os
import sys
import uuid
from dataclasses import asdict, dataclass
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import cloudpickle

from tests.cases import NO_FIX
from tests.support import (
    make_errors_df,
    messages,
    physical_plan,
    sorted_rows,
    encode_message,
)
from tracemend.language_models import GenerationConfig, GgufModel, StubModel
from tracemend.operators.answer_cache import AnswerCache, CachingFallback
from tracemend.operators.inference import (
    ModelFallback,
    diagnose_with_fallback,
    apply_fallback,
)
from tracemend.plans import model_tier as jobs
from tracemend.sources.tables import AppendTable, VersionedTable
from tracemend.sources.topics import EARLIEST, FolderTopic
from tracemend.streaming.worker import Worker

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RecordingModel:
    """Fake model that echoes the error in the prompt and logs each load and call to a file."""

    log: Path
    loads: bool = True

    def load(self):
        self._record("load", os.getpid())
        if not self.loads:
            raise OSError("weights are damaged")

        def complete(prompt, generation):
            self._record("call", {"prompt": prompt, **asdict(generation)})
            excerpt = prompt.split('"')[1]
            if excerpt == "crash":
                raise ValueError("bad token")
            return None if excerpt == "nothing" else f"\t{excerpt}　\n"

        return complete

    def records(self, kind: str) -> list:
        return [json.loads(file.read_text()) for file in self.log.glob(f"{kind}-*")]

    def _record(self, kind: str, content) -> None:
        (self.log / f"{kind}-{uuid.uuid4()}").write_text(json.dumps(content))


def run_cascade(spark, model, *texts):
    diagnoses = diagnose_with_fallback(
        make_errors_df(spark, *texts), ModelFallback(model, tasks=2)
    )
    rows = diagnoses.select(
        "request_offset", "fix_source", "fix", "model_error"
    ).collect()
    return [row[1:] for row in sorted(rows)]


def test_cascade_falls_back_from_rule_to_model_to_default(spark, tmp_path):
    texts = ["Cannot find module 'a'", "odd\nthing", "crash", "nothing", None]
    assert run_cascade(spark, RecordingModel(tmp_path), *texts) == [
        ("rule", "npm install a", None),
        ("llm", "[LLM] odd thing", None),
        ("default", NO_FIX, "ValueError: bad token"),
        ("default", NO_FIX, None),
        ("default", NO_FIX, None),
    ]


def test_model_is_called_only_for_distinct_rule_misses(spark, tmp_path):
    model = RecordingModel(tmp_path)
    run_cascade(spark, model, "Killed", "a b", "a\nb", " a b\n", "x" * 700 + " Killed")
    assert model.records("call") == [
        {
            "prompt": 'Instruct: You are a terminal error assistant. A user got this error: "a b". '
            "Respond with ONE concise fix: a shell command or a short explanation under 20 words. "
            "Output:",
            "max_tokens": 80,
            "stop": ["Instruct:", "\n\n"],
            "echo": False,
        }
    ]


def test_model_is_not_loaded_without_rule_misses(spark, tmp_path):
    model = RecordingModel(tmp_path)
    run_cascade(spark, model, "Killed", "MemoryError")
    assert model.records("load") == []


def test_failed_load_is_attempted_once_per_task_and_reported_per_row(spark, tmp_path):
    model = RecordingModel(tmp_path, loads=False)
    actual = run_cascade(spark, model, *(f"miss {i}" for i in range(20)))
    assert actual == [("default", NO_FIX, "OSError: weights are damaged")] * 20
    assert 1 <= len(model.records("load")) <= 2


def test_worker_calls_model_once_per_prompt_and_loads_once_per_process(
    spark, folder, tmp_path
):
    model = RecordingModel(tmp_path)
    requests = FolderTopic(folder / "requests")
    fallback = ModelFallback(model, tasks=40)
    responses = FolderTopic(folder / "responses")
    worker = Worker(
        requests, responses, folder / "saved", start_at=EARLIEST, fallback=fallback
    )
    for batch in range(2):
        entries = [
            (n, 0, encode_message(error=f"{batch} {n % 80}")) for n in range(160)
        ]
        requests.restore(messages(spark, *entries))
        worker.drain()
    pids = model.records("load")
    assert len(pids) == len(set(pids)) < 40
    assert len(model.records("call")) == 160
    assert responses.read().count() == 320


@pytest.mark.parametrize(("prompts", "tasks"), [(1, 1), (100_001, 1_001)])
def test_partition_count_scales_with_prompt_count(spark, prompts, tasks):
    excerpts = spark.range(prompts).selectExpr("string(id) AS excerpt")
    completions = ModelFallback(StubModel(), prompts_per_task=100).complete(excerpts)
    assert (
        f"Repartition {tasks}, true"
        in completions._jdf.queryExecution().analyzed().toString()
    )


def test_empty_input_starts_no_python_tasks(spark):
    empty_df = spark.range(5).filter("id < 0").selectExpr("string(id) AS excerpt")
    completions = ModelFallback(StubModel()).complete(empty_df)
    assert completions.columns == ["excerpt", "completion", "model_error"]
    assert "MapInArrow" not in physical_plan(completions) and completions.isEmpty()


def test_reading_backfill_twice_does_not_repeat_model_calls(spark, tmp_path):
    model = RecordingModel(tmp_path)
    diagnoses = diagnose_with_fallback(
        make_errors_df(spark, "odd"), ModelFallback(model)
    )
    assert (
        sorted_rows(diagnoses, "fix")
        == sorted_rows(diagnoses, "fix")
        == [("[LLM] odd",)]
    )
    assert len(model.records("call")) == 1


def test_rows_stored_while_model_unavailable_can_be_backfilled(spark, archive, folder):
    jobs.model_unavailable(spark, archive, folder.path)
    backfilled = apply_fallback(
        VersionedTable(folder).read(), ModelFallback(StubModel())
    )
    expected = jobs.resolve_fixes(spark, archive)
    assert sorted_rows(backfilled, *expected.columns) == sorted_rows(expected)


def test_caching_worker_retries_only_failed_prompts(spark, folder, tmp_path, caplog):
    model = RecordingModel(tmp_path)
    requests = FolderTopic(folder / "requests")
    responses = FolderTopic(folder / "responses")
    journal = AppendTable(folder / "journal")
    for batch in ({1: "odd", 2: "crash"}, {3: "odd", 4: "crash", 5: "new"}, {6: "new"}):
        requests.restore(
            messages(
                spark,
                *((n, 0, encode_message(error=text)) for n, text in batch.items()),
            )
        )
        fallback = CachingFallback(AnswerCache(folder / "cache"), ModelFallback(model))
        settings = {"start_at": EARLIEST, "fallback": fallback, "journal": journal}
        Worker(requests, responses, folder / "saved", **settings).drain()
    assert sorted_rows(
        journal.read(), "request_offset", "fix_source", "fix", "model_error"
    ) == [
        (1, "llm", "[LLM] odd", None),
        (2, "default", NO_FIX, "ValueError: bad token"),
        (3, "cache", "[LLM] odd", None),
        (4, "default", NO_FIX, "ValueError: bad token"),
        (5, "llm", "[LLM] new", None),
        (6, "cache", "[LLM] new", None),
    ]
    assert len(model.records("call")) == fallback.calls.read().count() == 4
    assert caplog.text.count("ValueError: bad token") == 2


def test_answer_cache_is_isolated_per_model(spark, folder, tmp_path):
    def collect_fixes(fallback):
        return sorted_rows(
            diagnose_with_fallback(make_errors_df(spark, "odd"), fallback),
            "fix_source",
            "fix",
        )

    cache = AnswerCache(folder / "cache")
    stub_fallback = CachingFallback(cache, ModelFallback(StubModel()))
    [(source, fix)] = collect_fixes(stub_fallback)
    assert source == "llm" and collect_fixes(stub_fallback) == [("cache", fix)]
    assert collect_fixes(cache) == [("default", NO_FIX)]
    recording_fallback = CachingFallback(cache, ModelFallback(RecordingModel(tmp_path)))
    assert collect_fixes(recording_fallback) == [("llm", "[LLM] odd")]


def test_persisting_job_output_requires_model(spark, odd_archive, folder):
    with pytest.raises(ValueError, match="needs a model"):
        jobs.resolve_fixes(spark, odd_archive, folder.path)


def test_rule_hits_are_published_before_inference(spark, folder):
    requests = FolderTopic(folder / "requests")
    responses = FolderTopic(folder / "responses")
    published_counts, reports = [], []

    class SpyFallback(ModelFallback):
        def answers(self, excerpts):
            published_counts.append(responses.read().count())
            return super().answers(excerpts)

    requests.restore(
        messages(
            spark,
            (1, 0, encode_message(error="odd")),
            (2, 0, encode_message(error="Killed")),
        )
    )
    settings = {"fallback": SpyFallback(StubModel()), "on_batch": reports.append}
    Worker(requests, responses, folder / "saved", start_at=EARLIEST, **settings).drain()
    assert (
        published_counts == [1]
        and responses.read().count() == 2
        and reports == [(0, 1, 2, 2)]
    )


def test_gguf_model_passes_generation_config_to_runtime(tmp_path, monkeypatch):
    runtime = MagicMock()
    runtime.Llama().create_completion.return_value = {
        "choices": [{"text": " a"}, {"text": "b"}]
    }
    monkeypatch.setitem(sys.modules, "llama_cpp", runtime)
    weights = tmp_path / "model.gguf"
    weights.touch()

    assert GgufModel(str(weights)).load()("prompt", GenerationConfig()) == " a"
    runtime.Llama.assert_called_with(
        str(weights), n_ctx=2048, n_threads=4, verbose=False
    )
    runtime.Llama().create_completion.assert_called_once_with(
        "prompt", max_tokens=80, stop=["Instruct:", "\n\n"], echo=False
    )


def test_missing_runtime_error_names_required_package(tmp_path, monkeypatch):
    monkeypatch.setitem(sys.modules, "llama_cpp", None)
    (tmp_path / "model.gguf").touch()
    with pytest.raises(RuntimeError, match="llama-cpp-python"):
        GgufModel(str(tmp_path / "model.gguf")).load()


def test_missing_weights_set_model_error_on_every_rule_miss(
    spark, odd_archive, configure, caplog
):
    configure({jobs.WEIGHTS_CONF_KEY: "/nowhere/model.gguf"})
    fixes = jobs.generate_model_fixes(spark, odd_archive)
    prompts = jobs.build_prompts(spark, odd_archive)
    assert sorted_rows(fixes, "request_offset") == sorted_rows(
        prompts, "request_offset"
    )
    expected_error = "FileNotFoundError: no model weights at '/nowhere/model.gguf'"
    assert set(sorted_rows(fixes, "fix", "model_error")) == {(NO_FIX, expected_error)}
    assert expected_error in caplog.text
