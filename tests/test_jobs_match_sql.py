"""Tests that every deterministic job exactly matches its reference SQL."""

import pytest

from tests.support import assert_same_rows, run_sql
from tracemend.plans import sql
from tracemend.plans.catalog import discover_jobs

JOBS = discover_jobs()
STATEMENTS = sql.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, archive, name):
    expected = run_sql(STATEMENTS[name], archive)
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, archive).toArrow(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_archive(spark, empty_archive, name):
    expected_rows = 96 if name == "forecast_hourly_requests" else 0
    assert len(JOBS[name](spark, empty_archive).collect()) == expected_rows
