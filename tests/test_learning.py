"""Tests for the ML models: quality on held-out rows and no data leakage from after the cutoff."""

import math
import shutil
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import time_at, sorted_rows, run_sql
from tracemend.learning.call_times import fit_call_times, with_predicted_time
from tracemend.learning.demand import forecast_requests
from tracemend.operators.frames import create_local_dataframe
from tracemend.plans import predictions as jobs
from tracemend.plans import sql

CUTOFF_SQL = f"TIMESTAMPTZ '{jobs.DEFAULT_CUTOFF.isoformat()}'"


def query_rows(query: str, archive: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in run_sql(sql.expand_dependencies(query), archive).to_pylist()
    )


def copy_archive_with_table(
    archive: str, path: Path, table_name: str, query: str
) -> str:
    """Copy the archive, replace one table with the query result, and return the new path."""
    archive_copy = shutil.copytree(
        archive, path / "altered", ignore=lambda *_: [f"{table_name}.parquet"]
    )
    pq.write_table(run_sql(query, archive), archive_copy / f"{table_name}.parquet")
    return str(archive_copy)


def test_cause_predictions_meet_holdout_accuracy_threshold(spark, medium_archive):
    query = f"""
        SELECT request_offset, first(cause ORDER BY labeled_at DESC, cause)
        FROM requests LEFT JOIN triage_labels USING (request_id)
        WHERE sent_at >= {CUTOFF_SQL} GROUP BY request_offset
    """
    labels = dict(query_rows(query, medium_archive))
    predictions = sorted_rows(jobs.predict_cause(spark, medium_archive))
    assert [row[0] for row in predictions] == list(labels)
    assert all(0 <= confidence <= 1 for _, _, confidence in predictions)
    is_correct = [
        cause == labels[offset] for offset, cause, _ in predictions if labels[offset]
    ]
    assert np.mean(is_correct) >= 0.7


def test_cause_predictions_are_null_only_without_training_data(spark, odd_archive):
    assert not any(
        None in row for row in sorted_rows(jobs.predict_cause(spark, odd_archive))
    )
    untrained = jobs.predict_cause(spark, odd_archive, cut=time_at(days=-30_000))
    assert set(sorted_rows(untrained, "cause", "confidence")) == {(None, None)}


def test_timeout_risk_meets_holdout_auc_threshold(spark, medium_archive):
    query = """-- uses: replies
        SELECT request_offset, coalesce(wait_us > 30000000, true)
        FROM replies WHERE sent_at >= TIMESTAMP '2025-03-13'
    """
    predictions = sorted_rows(jobs.predict_timeouts(spark, medium_archive))
    assert [row[:2] for row in predictions] == query_rows(query, medium_archive)
    _, timed_out, risk = map(np.array, zip(*predictions, strict=True))
    assert ((risk >= 0) & (risk <= 1)).all()
    assert np.mean(np.sign(risk[timed_out, None] - risk[~timed_out]) + 1) / 2 >= 0.62


def test_timeout_risk_defaults_to_half_without_training_data(spark, odd_archive):
    untrained = jobs.predict_timeouts(spark, odd_archive, cut=time_at(days=-30_000))
    assert set(sorted_rows(untrained, "risk")) == {(0.5,)}


def test_call_time_predictions_outperform_training_mean(spark, large_archive):
    query = f"""
        SELECT DISTINCT call_id, duration_ms, started_at >= {CUTOFF_SQL}
        FROM model_calls SEMI JOIN requests USING (request_id)
        WHERE duration_ms IS NOT NULL AND failure IS NULL AND load_ms IS NULL
    """
    calls = query_rows(query, large_archive)
    predictions = sorted_rows(jobs.predict_model_time(spark, large_archive))
    assert [row[:2] for row in predictions] == [call[:2] for call in calls if call[2]]
    _, actual, predicted = map(np.array, zip(*predictions, strict=True))
    training_mean = np.mean([call[1] for call in calls if not call[2]])
    assert np.mean((actual - predicted) ** 2) <= 0.92 * np.mean(
        (actual - training_mean) ** 2
    )


def test_call_time_uses_average_fit_for_unseen_worker_and_is_non_negative(spark):
    schema = "worker string, prompt_length int, duration_ms int"
    coefficients = fit_call_times(
        create_local_dataframe(spark, [("a", 100, 100), ("a", 200, 1100)], schema)
    )
    calls = create_local_dataframe(spark, [("a", 0, None), ("new", 300, None)], schema)
    predicted = sorted_rows(
        with_predicted_time(calls, coefficients), "worker", "predicted_ms"
    )
    assert predicted == [("a", 0), ("new", pytest.approx(2100))]


def test_forecast_halves_mae_of_constant_baseline(spark, large_archive):
    query = f"""
        SELECT floor((epoch_us(sent_at) - epoch_us({CUTOFF_SQL})) / 3600e6), count(*)
        FROM requests WHERE sent_at IS NOT NULL GROUP BY 1
    """
    counts = dict(query_rows(query, large_archive))
    rows = sorted_rows(jobs.forecast_hourly_requests(spark, large_archive))
    expected_counts = [
        (jobs.DEFAULT_CUTOFF + timedelta(hours=hour), counts.get(hour, 0))
        for hour in range(96)
    ]
    assert [row[:2] for row in rows] == expected_counts
    _, actual, forecast = map(np.array, zip(*rows, strict=True))
    baseline = np.mean([counts.get(hour, 0) for hour in range(-240, 0)])
    assert np.mean(abs(actual - forecast)) <= np.mean(abs(actual - baseline)) / 2


def test_forecast_ignores_traffic_spike_and_clock_skew(spark):
    monday = int(time_at().timestamp()) // 3600
    normal_counts = {day * 24 + 9: 40 if day % 7 >= 5 else 100 for day in range(-14, 0)}
    clock_skew_counts = {day * 24: 1 for day in range(-400, -370)}
    counts = normal_counts | clock_skew_counts | {-7 * 24 + 9: 900}
    rows = [(monday + hour, count) for hour, count in counts.items()]
    hourly = create_local_dataframe(spark, rows, "hour bigint, requests bigint")
    forecast = forecast_requests(hourly, time_at(), 168)
    nonzero_rows = [
        row for row in sorted_rows(forecast, "hour_start", "forecast") if row[1]
    ]
    assert nonzero_rows == [
        (time_at(days=day, hours=9), 40 if day >= 5 else 100) for day in range(7)
    ]


@pytest.mark.parametrize(("busy_day", "factor"), [(-1, 21), (-6, 21), (-1, 5_000)])
def test_forecast_is_robust_to_single_outlier_day(spark, busy_day, factor):
    thursday = int(time_at(days=3).timestamp()) // 3600
    rows = [
        (thursday + n, 100 * (factor if n // 24 == busy_day else 1))
        for n in range(-240, 0)
    ]
    hourly = create_local_dataframe(spark, rows, "hour bigint, requests bigint")
    forecast = forecast_requests(hourly, time_at(days=3), 96)
    assert set(sorted_rows(forecast, "forecast")) == {(100,)}


@pytest.mark.parametrize(
    ("job", "name", "query"),
    [
        (
            jobs.predict_cause,
            "triage_labels",
            "FROM triage_labels WHERE request_id IN "
            f"(SELECT request_id FROM requests WHERE sent_at < {CUTOFF_SQL})",
        ),
        (
            jobs.predict_timeouts,
            "responses",
            f"FROM responses WHERE received_at < {CUTOFF_SQL} + INTERVAL 1 MINUTE",
        ),
        (
            jobs.predict_model_time,
            "model_calls",
            f"SELECT * REPLACE (duration_ms * if(started_at < {CUTOFF_SQL}, 1, 9) AS duration_ms) "
            "FROM model_calls",
        ),
        (
            jobs.forecast_hourly_requests,
            "requests",
            f"FROM requests WHERE sent_at < {CUTOFF_SQL}",
        ),
    ],
    ids=["causes", "timeouts", "call times", "demand"],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, odd_archive, tmp_path, job, name, query
):
    original = sorted_rows(job(spark, odd_archive))
    modified = sorted_rows(
        job(spark, copy_archive_with_table(odd_archive, tmp_path, name, query))
    )
    assert original and all(math.isfinite(row[2]) and row[2] >= 0 for row in original)
    assert [row[0] for row in modified] == [row[0] for row in original]
    assert [row[2] for row in modified] == pytest.approx([row[2] for row in original])
