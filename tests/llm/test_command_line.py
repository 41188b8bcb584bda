"""Test the command-line interface for the corpus jobs."""

import pytest

from tests.llm.corpora import run_statement
from tests.support import assert_same_rows
from tracemend.llm.__main__ import JOBS, main


def test_job_writes_report(spark, small_archive, tmp_path):
    main(["common_lines", small_archive, f"{tmp_path}/report"])
    report = spark.read.parquet(f"{tmp_path}/report").toArrow()
    assert_same_rows(report, run_statement("common_lines", small_archive))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())
