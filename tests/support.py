"""Helpers for building small inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tracemend.operators.frames import create_local_dataframe
from tracemend.sources.archive import SCHEMAS
from tracemend.sources.topics import MESSAGE_SCHEMA
from tracemend.streaming.job import StreamJob

BASE_TIME = datetime(2025, 3, 10, tzinfo=UTC)


def time_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp relative to BASE_TIME, a Monday at midnight UTC."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Build an archive table from partial records. The first column defaults to the row index."""
    columns = create_local_dataframe(spark, [], SCHEMAS[name]).columns
    indexed_records = [{columns[0]: i, **record} for i, record in enumerate(records)]
    rows = [[row.get(column) for column in columns] for row in indexed_records]
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def make_errors_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a requests DataFrame with only the offset and error columns populated."""
    return table(spark, "requests", ({"error": text} for text in texts))


def encode_message(**fields) -> bytes:
    return json.dumps(fields).encode()


def messages(
    spark: SparkSession, *entries: tuple[int, float, bytes | None]
) -> DataFrame:
    """Build a DataFrame of topic messages from (offset, seconds after BASE_TIME, value) tuples."""
    rows = [(0, offset, time_at(seconds), value) for offset, seconds, value in entries]
    return create_local_dataframe(spark, rows, MESSAGE_SCHEMA)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, archive: str) -> pa.Table:
    """Run SQL in DuckDB with the archive tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(archive).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the columns and rows match, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def _row_multiset(arrow_table: pa.Table) -> Counter:
    return Counter(
        tuple(map(_to_hashable, row.values())) for row in arrow_table.to_pylist()
    )


def _to_hashable(value):
    if isinstance(value, datetime):
        return (
            value
            if value.tzinfo is None
            else value.astimezone(UTC).replace(tzinfo=None)
        )
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(job.checkpoint.path, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
