"""Tests that stored tables stay consistent after reruns, duplicate loads and interrupted writes."""

from itertools import permutations
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import time_at, sorted_rows, table
from tracemend import diagnose
from tracemend.operators.answer_cache import AnswerCache
from tracemend.operators.frames import create_local_dataframe
from tracemend.operators.stored_diagnoses import CurrentDiagnoses, VersionedDiagnoses
from tracemend.plans import diagnosis as jobs
from tracemend.plans.messages import decode_requests
from tracemend.rules import LIVE, TRIAL
from tracemend.sources.archive import read_table, load_site_rules
from tracemend.sources.folders import Folder, Steps, materialize, get_shared_folder
from tracemend.sources.tables import (
    AppendTable,
    KeyedTable,
    MergeRule,
    VersionedTable,
    read_current_rows,
    superseded,
)

SUM_RULE = MergeRule(["key"], summed=["n"])


def counts(spark, **counts_by_key):
    return create_local_dataframe(
        spark, list(counts_by_key.items()), "key string, n bigint"
    )


def make_failing_df(spark):
    """Return a DataFrame that causes a task failure after some rows have been written."""
    count = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("lost")))
    return spark.range(0, 4, 1, 4).select(F.lit("a").alias("key"), count.alias("n"))


def test_interrupted_write_leaves_table_unchanged(spark, folder):
    keyed_table = KeyedTable(folder / "keyed", SUM_RULE)
    append_table = AppendTable(folder / "appended")
    for target, write in (
        (keyed_table, keyed_table.merge),
        (append_table, append_table.append),
    ):
        write(counts(spark, a=1), "first")
        with pytest.raises(PySparkException):
            write(make_failing_df(spark), "second")
        assert sorted_rows(target.read()) == [("a", 1)]
        assert write(counts(spark, b=2), "second")
        assert sorted_rows(target.read()) == [("a", 1), ("b", 2)]


def test_keyed_table_compaction_preserves_rows_and_load_ids(spark, folder):
    keyed_table = KeyedTable(folder, SUM_RULE, fold_every=2)
    for load_id in "abcde":
        keyed_table.merge(counts(spark, shared=1, **{load_id: 1}), load_id)
    for path in keyed_table.superseded():
        for file in Path(path).iterdir():
            file.unlink()
    assert len(keyed_table.superseded()) == 4
    assert not keyed_table.merge(counts(spark, shared=1), "a")
    assert sorted_rows(keyed_table.read()) == [
        *((load_id, 1) for load_id in "abcde"),
        ("shared", 5),
    ]


def test_cleanup_limits_versions_without_affecting_recent_readers_or_other_writers(
    spark, folder
):
    KeyedTable(Folder(spark, folder.path), SUM_RULE).merge(counts(spark, a=1), "theirs")
    keyed_table = KeyedTable(folder, SUM_RULE, fold_every=2)
    for total in range(1, 9):
        snapshot_df = keyed_table.read()
        keyed_table.merge(counts(spark, a=1))
        keyed_table.tidy()
        assert sorted_rows(snapshot_df) == [("a", total)]
    assert folder.names()[0].endswith("theirs") and len(folder.names()) <= 5


def test_key_lookup_handles_empty_table_and_multiple_merges(spark, folder):
    keyed_table = KeyedTable(folder, SUM_RULE, "key string, n bigint")
    keys_df = counts(spark, a=0, z=0).select("key")
    assert sorted_rows(keyed_table.find(keys_df)) == []
    for _ in range(2):
        keyed_table.merge(counts(spark, a=1, b=1))
    assert sorted_rows(keyed_table.find(keys_df)) == [("a", 2)]


def test_read_current_rows_infers_table_type_from_folder(spark, folder):
    for count in (1, 2):
        AppendTable(folder / "appended").append(counts(spark, a=count))
        VersionedTable(folder / "replaced").replace(counts(spark, a=count))
        KeyedTable(folder / "merged", SUM_RULE).merge(counts(spark, a=count))
    assert {
        name: sorted_rows(read_current_rows(folder / name)) for name in folder.names()
    } == {
        "appended": [("a", 1), ("a", 2)],
        "replaced": [("a", 2)],
        "merged": [("a", 3)],
    }


def test_folder_rolls_back_only_its_own_writes(spark, folder):
    folder.write_once("mine", counts(spark, a=1))
    Folder(spark, folder.path).write_once("theirs", counts(spark, a=1))
    folder.take_back("mine")
    folder.take_back("theirs")
    assert folder.names() == ["theirs"]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(counts(spark, a=1)).inputFiles()
    assert files and all(
        get_shared_folder(spark).path.removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_backfill_rerun_overwrites_output(spark, small_archive, odd_archive, folder):
    jobs.diagnose(spark, small_archive, folder.path)
    rerun_df = jobs.diagnose(spark, odd_archive, folder.path)
    assert rerun_df.count() == read_table(spark, odd_archive, "requests").count()
    assert sorted_rows(VersionedTable(folder).read()) == sorted_rows(rerun_df)
    assert sorted_rows(
        spark.read.parquet(f"{folder.path}/version=current")
    ) == sorted_rows(rerun_df)
    assert sorted_rows(spark.read.parquet(folder.path).drop("version")) == sorted_rows(
        rerun_df
    )
    assert len(superseded(folder)) == 1


def test_decoded_requests_are_readable_as_parquet_after_rerun(
    spark, odd_archive, folder
):
    for _ in range(2):
        decoded_df = decode_requests(spark, odd_archive, folder.path)
    for kind, readable in (("requests", True), ("quarantine", False)):
        stored_df = spark.read.parquet(f"{folder.path}/version=current/kind={kind}")
        expected_df = decoded_df.filter(F.col("readable") == readable)
        assert sorted_rows(stored_df, "request_offset") == sorted_rows(
            expected_df, "request_offset"
        )


def test_replace_failing_between_renames_loses_no_data(spark, folder, monkeypatch):
    versioned_table = VersionedTable(folder)
    versioned_table.replace(counts(spark, a=1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "_publish", MagicMock(side_effect=OSError))
        versioned_table.replace(counts(spark, a=2))
    assert (
        sorted_rows(read_current_rows(folder)) == [("a", 1)]
        and superseded(folder) == []
    )
    assert sorted_rows(versioned_table.replace(counts(spark, a=3))) == [("a", 3)]


def test_steps_deletes_intermediate_results_on_exit(spark):
    with Steps() as steps:
        intermediate_df = steps.keep(counts(spark, a=1))
        result_df = materialize(intermediate_df)
    assert not any(
        Folder(spark, file).exists() for file in intermediate_df.inputFiles()
    )
    assert sorted_rows(result_df) == [("a", 1)]


def test_incremental_upserts_match_full_recompute(
    spark, small_archive, folder, monkeypatch
):
    requests = read_table(spark, small_archive, "requests")
    requests.filter("request_offset % 10 > 1").write.parquet(
        f"{folder.path}/requests.parquet"
    )
    output = folder / "out"
    jobs.upsert_diagnoses(spark, folder.path, output.path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "replace", MagicMock(side_effect=OSError))
        CurrentDiagnoses(output).merge(requests.filter("request_offset % 2 = 0"))
    upserted_df = jobs.upsert_diagnoses(spark, small_archive, output.path, loads=2)
    assert sorted_rows(upserted_df) == sorted_rows(
        jobs.upsert_diagnoses(spark, small_archive)
    )
    unidentified_df = CurrentDiagnoses(output).unidentified.read()
    assert sorted_rows(unidentified_df) == sorted_rows(
        requests.filter("request_id IS NULL")
    )


def test_diagnosis_merge_is_idempotent_and_order_independent(spark, folder):
    def make_batch(*rows):
        fields = ("request_offset", "request_id", "error")
        return table(
            spark, "requests", (dict(zip(fields, row, strict=True)) for row in rows)
        )

    batches = [
        make_batch((1, "a", "AError"), (2, None, "x")),
        make_batch((9, "a", "BError"), (3, "b", None)),
    ]
    for i, order in enumerate(permutations(batches)):
        diagnoses = CurrentDiagnoses(folder / str(i))
        assert [diagnoses.merge(df) for df in (*order, *order)] == [
            True,
            True,
            False,
            False,
        ]
        actual = sorted_rows(
            diagnoses.table.read(), "request_id", "error_type", "deliveries"
        )
        assert actual == [("a", "BError", 2), ("b", "UnknownError", 1)]
        assert sorted_rows(diagnoses.unidentified.read(), "request_offset") == [(2,)]


def test_revised_diagnoses_match_full_recompute_with_all_rules(
    spark, odd_archive, folder
):
    changes = jobs.rediagnose_with_trial_rules(spark, odd_archive, folder.path)
    stored_df = VersionedDiagnoses(folder / "diagnoses").read()
    rules = load_site_rules(spark, odd_archive, LIVE, TRIAL)
    expected_df = diagnose(read_table(spark, odd_archive, "requests"), rules)
    columns = ("request_offset", "rule_id", "fix")
    assert sorted_rows(stored_df, *columns) == sorted_rows(expected_df, *columns)
    revised_df = stored_df.filter("rule_version = 2")
    assert sorted_rows(revised_df, "request_offset") == sorted_rows(
        changes, "request_offset"
    )


def test_late_arriving_older_call_does_not_overwrite_cached_answer(spark, folder):
    schema = "excerpt string, started_at timestamp, call_id bigint, answer string"
    newer_df = create_local_dataframe(
        spark, [("e", time_at(9), 1, "tied"), ("e", time_at(9), 2, "new")], schema
    )
    older_df = create_local_dataframe(
        spark, [("e", time_at(1), 3, "old"), ("f", time_at(1), 4, "only")], schema
    )
    cache = AnswerCache(folder)
    for batch in (newer_df, older_df, older_df):
        cache.merge(batch)
    assert sorted_rows(cache.read(), "excerpt", "answer") == [
        ("e", "new"),
        ("f", "only"),
    ]
