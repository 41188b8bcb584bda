"""Jobs for rule-based diagnosis of archived errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.functions.diagnosis import error_type, suggested_fix
from tracemend.operators import diagnosis
from tracemend.operators.stored_diagnoses import (
    CurrentDiagnoses,
    VersionedDiagnoses,
    find_changed_diagnoses,
)
from tracemend.rules import LIVE, TRIAL, in_stage
from tracemend.sources.archive import (
    read_archived_requests,
    read_table,
    load_site_rules,
)
from tracemend.sources.folders import resolve_output_folder
from tracemend.sources.tables import VersionedTable
from tracemend.streaming.replay import split_by_range


def diagnose(spark: SparkSession, archive: str, output: str | None = None) -> DataFrame:
    """Apply the built-in rules to the full request history and write the results.

    Each request gets a row with its error_type, top matching rule_id, fix_source and fix. The rows
    are written as plain Parquet to ``<output>/version=current`` and overwritten on rerun.
    """
    diagnoses = diagnosis.diagnose(read_archived_requests(spark, archive)).select(
        "request_offset", "request_id", "error_type", "rule_id", "fix_source", "fix"
    )
    return VersionedTable(resolve_output_folder(spark, output)).replace(diagnoses)


def match_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Return the rule match details behind each fix, for auditing.

    Each request matched by a built-in rule gets the rule id, the position and text of the leftmost
    match, and the capture groups used in the fix. Unmatched requests are excluded.
    """
    matches = diagnosis.explain_matches(read_archived_requests(spark, archive))
    return matches.select(
        "request_offset", "rule_id", "match_start", "matched_text", "captures"
    )


def render_fixes(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests for each fix produced by the built-in rules.

    Returns one row per rule and rendered fix, with its request count.
    """
    hits = diagnosis.diagnose(read_archived_requests(spark, archive)).filter(
        F.col("rule_id").isNotNull()
    )
    return hits.groupBy("rule_id", "fix").agg(F.count("*").alias("requests"))


def diagnosis_functions(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the ``error_type`` and ``suggested_fix`` column functions to the captures table.

    Content is evaluated as is, without stripping whitespace. Neither result is ever null.
    """
    captures = read_table(spark, archive, "captures")
    return captures.select(
        "capture_id", error_type("content"), suggested_fix("content")
    )


def fix_function(spark: SparkSession, archive: str) -> DataFrame:
    """Return the fix for each archived error using only the ``suggested_fix`` column function."""
    return read_archived_requests(spark, archive).select(
        "request_offset", suggested_fix("error")
    )


def error_type_function(spark: SparkSession, archive: str) -> DataFrame:
    """Return the type of each archived error using only the ``error_type`` column function."""
    requests = read_archived_requests(spark, archive)
    return requests.select("request_offset", error_type("error"))


def custom_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Diagnose the request history using the site's custom rule table.

    Only live rules are applied, and an invalid one fails the job before any request is read.
    Unmatched requests get a null rule_id and the default fix.
    """
    diagnoses = diagnosis.diagnose(
        read_archived_requests(spark, archive), load_site_rules(spark, archive)
    )
    return diagnoses.select("request_offset", "rule_id", "fix")


def diagnose_as_of(spark: SparkSession, archive: str) -> DataFrame:
    """Reconstruct point-in-time diagnoses from the site's rules, to investigate a complaint.

    Each request is evaluated only against live rules with added_at <= sent_at. Requests with a
    null sent_at are excluded.
    """
    requests = read_archived_requests(spark, archive).filter(
        F.col("sent_at").isNotNull()
    )
    diagnoses = diagnosis.diagnose(
        requests, load_site_rules(spark, archive), as_of="sent_at"
    )
    return diagnoses.select("request_offset", "rule_id", "fix")


def upsert_diagnoses(
    spark: SparkSession, archive: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Build a table of the latest diagnosis per request id, for support lookups.

    The history is split by offset into ``loads`` batches and upserted through ``CurrentDiagnoses``,
    simulating scheduled loads. Each id keeps the diagnosis with the highest offset, and deliveries
    counts all its requests. A rerun with the same ``output`` only adds newly archived requests.
    """
    current_diagnoses = CurrentDiagnoses(resolve_output_folder(spark, output))
    requests = read_archived_requests(spark, archive)
    for batch in split_by_range(requests, "request_offset", loads):
        current_diagnoses.merge(batch)
    return current_diagnoses.table.read()


def rediagnose_with_trial_rules(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Find the diagnoses that change when the trial rules go live, and update only those rows.

    Writes the live-rule diagnoses to ``output`` and merges in the changes. Returns old_rule_id,
    new_rule_id and new_fix for each request whose top match is a trial rule.
    """
    rules = load_site_rules(spark, archive, LIVE, TRIAL)
    live_rules = in_stage(rules, LIVE)
    trial_rules = in_stage(rules, TRIAL)
    requests = read_archived_requests(spark, archive)
    folder = resolve_output_folder(spark, output)
    diagnoses_table = VersionedDiagnoses(folder / "diagnoses")
    diagnoses_table.store(requests, live_rules, rule_version=1)
    changes = VersionedTable(folder / "changes").replace(
        find_changed_diagnoses(requests, live_rules, trial_rules)
    )
    diagnoses_table.revise(changes, rule_version=2)
    return changes
