"""Reference DuckDB SQL queries that define the expected output of the deterministic corpus jobs."""

from importlib.resources import files


def load_reference_sql(job_name: str) -> str:
    """Load the simple, unoptimized reference query that tests compare the job's output against."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
