"""Readers for the archive, which stores each table as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.rules import LIVE, Rule, read_rules
from tracemend.sources.folders import file_stream_reader

SCHEMAS = {
    "request_topic": "request_offset bigint, broker_time timestamp, value binary",
    "response_topic": "response_offset bigint, broker_time timestamp, value binary",
    "requests": (
        "request_offset bigint, request_id string, error string, sent_at timestamp, "
        "account_id bigint, host string"
    ),
    "responses": (
        "response_offset bigint, request_id string, error_type string, fix string, "
        "received_at timestamp"
    ),
    "captures": "capture_id bigint, account_id bigint, captured_at timestamp, content string",
    "model_calls": (
        "call_id bigint, request_id string, worker string, started_at timestamp, "
        "duration_ms int, load_ms int, choices array<struct<text string, finish_reason string>>, "
        "token_usage struct<prompt_tokens int, completion_tokens int>, failure string"
    ),
    "triage_labels": "request_id string, cause string, labeled_at timestamp",
    "fix_rules": (
        "rule_id string, priority int, pattern string, template string, stage string, "
        "added_at timestamp"
    ),
    "rule_edits": (
        "edit_id bigint, edited_at timestamp, edit_kind string, rule_id string, priority int, "
        "pattern string, template string"
    ),
}

_BATCH_BYTES_PER_PARTITION = 128 << 20


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{archive}/{name}.parquet")


def read_archived_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Read the requests table, the input to most jobs."""
    return read_table(spark, archive, "requests")


def stream_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Stream an archive table in place, with no guarantee on file order.

    Micro-batches are sized to fit roughly one shuffle, so a long backfill checkpoints often.
    """
    max_bytes = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _BATCH_BYTES_PER_PARTITION
    )
    reader = (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes)
    )
    # A streaming file source accepts a glob or a directory, but not the path of a single file.
    return reader.parquet(f"{archive}/{{{name}}}.parquet")


def load_site_rules(
    spark: SparkSession, archive: str, *stages: str
) -> tuple[Rule, ...]:
    """Load and validate the archive's rules for ``stages``, defaulting to the live rules."""
    rules_df = read_table(spark, archive, "fix_rules")
    return read_rules(rules_df.filter(F.col("stage").isin(*(stages or [LIVE]))))
