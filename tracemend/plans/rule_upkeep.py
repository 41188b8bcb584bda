"""Rule maintenance jobs: validate edits, audit results and mine new rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.mining import families, similarity, templates
from tracemend.operators.rule_edits import OK, apply_edits, with_verdict
from tracemend.reports import rules as reports
from tracemend.rules import LIVE, TRIAL, in_stage
from tracemend.sources.archive import (
    read_archived_requests,
    read_table,
    load_site_rules,
)
from tracemend.sources.folders import resolve_output_folder
from tracemend.sources.tables import VersionedTable


def validate_rule_edits(spark: SparkSession, archive: str) -> DataFrame:
    """Validate each rule edit and count the requests it would match.

    verdict is 'ok' or the first validation failure (see ``with_verdict``). For a valid put, matches
    is the number of archived requests that match its pattern.
    """
    validated_edits = with_verdict(read_table(spark, archive, "rule_edits"))
    match_counts = reports.with_match_counts(
        validated_edits, read_archived_requests(spark, archive)
    )
    return match_counts.select("edit_id", "verdict", "matches")


def merge_rule_edits(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Merge pending edits into a new version of the rule table.

    Applies the latest valid edit per rule and writes the new table and rejected edits to ``output``
    without modifying the input. wins counts the archived requests where a rule is the first match.
    """
    folder = resolve_output_folder(spark, output)
    validated_edits = with_verdict(read_table(spark, archive, "rule_edits"))
    VersionedTable(folder / "rejected_edits").replace(
        validated_edits.filter(F.col("verdict") != OK)
    )
    merged_rules = apply_edits(read_table(spark, archive, "fix_rules"), validated_edits)
    saved_rules = VersionedTable(folder / "rules").replace(merged_rules)
    return reports.with_win_counts(
        saved_rules, read_archived_requests(spark, archive)
    ).drop("added_at")


def rule_usage(spark: SparkSession, archive: str) -> DataFrame:
    """Report usage of each live rule to identify candidates for removal.

    Returns one row per rule with its match count, win count, accounts served and latest win. A rule
    with no matches is unused; one with matches but no wins is shadowed by earlier rules.
    """
    return reports.rule_usage(
        read_archived_requests(spark, archive), load_site_rules(spark, archive)
    )


def rule_overlaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find overlapping live rules, where priority determines the response.

    Returns the number of requests matched by both, and an example, per (winner_id, shadowed_id).
    """
    return reports.rule_overlaps(
        read_archived_requests(spark, archive), load_site_rules(spark, archive)
    )


def midword_rule_matches(spark: SparkSession, archive: str) -> DataFrame:
    """Find false positives where a live rule matches inside a word, such as 'oom' in 'room'.

    A winning match is counted if it is adjacent to an ASCII letter. context is the match plus the
    adjacent letters. Returns a count and an example per rule and context.
    """
    return reports.midword_matches(
        read_archived_requests(spark, archive), load_site_rules(spark, archive)
    )


def unsafe_fixes(spark: SparkSession, archive: str) -> DataFrame:
    """Find built-in fixes that are unsafe to paste into a terminal.

    Five rules interpolate error text into a command. A request is listed if that text is empty,
    looks like a command-line option or contains characters not found in a plain name or path.
    """
    return reports.unsafe_fixes(read_archived_requests(spark, archive))


def fix_recurrence(spark: SparkSession, archive: str) -> DataFrame:
    """Evaluate each live rule's fix by how often the identical error recurs.

    recurrence is the fraction of its attempts that the same account repeated within 10 minutes. The
    row with a null rule_id is the baseline for errors that match no rule.
    """
    return reports.fix_recurrence(
        read_archived_requests(spark, archive), load_site_rules(spark, archive)
    )


def rule_cause_agreement(spark: SparkSession, archive: str) -> DataFrame:
    """Use triage labels to check whether each live rule corresponds to a single cause.

    Returns each rule's labelled win count, most common cause and the fraction with that cause. Low
    agreement means the pattern is too broad.
    """
    requests = read_archived_requests(spark, archive)
    labels = read_table(spark, archive, "triage_labels")
    return reports.cause_agreement(requests, labels, load_site_rules(spark, archive))


def compare_with_earlier_worker(spark: SparkSession, archive: str) -> DataFrame:
    """Compare archived responses with the built-in rules to evaluate a worker change.

    Counts requests by the error type of their id's first response and the current winning rule, or
    'none'. from_model is the number that originally required the model.
    """
    responses = read_table(spark, archive, "responses")
    return reports.compare_with_responses(
        read_archived_requests(spark, archive), responses
    )


def review_sample(spark: SparkSession, archive: str, seed: int = 0) -> DataFrame:
    """Sample 20 diagnoses per built-in rule, plus 20 unmatched requests, for manual review.

    Rules with fewer wins are included in full. The sample is deterministic for a given ``seed``.
    """
    return reports.sample_per_rule(read_archived_requests(spark, archive), seed=seed)


def frequent_misses(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 100 most frequent errors that match no live rule, to prioritise new rules.

    Errors are grouped by signature: the last unindented line with numbers masked. Each row has a
    rank, request and account counts, and an example.
    """
    return reports.frequent_misses(
        read_archived_requests(spark, archive), load_site_rules(spark, archive)
    )


def choose_trial_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Rank trial rules for promotion using greedy set cover.

    Each step selects the rule matching the most requests not covered by a live or already selected
    rule, and reports the gained and remaining counts. Rules that add no coverage are omitted.
    """
    rules = load_site_rules(spark, archive, LIVE, TRIAL)
    live_rules = in_stage(rules, LIVE)
    trial_rules = in_stage(rules, TRIAL)
    return reports.rank_by_added_coverage(
        read_archived_requests(spark, archive), live_rules, trial_rules
    )


def cluster_misses(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster near-duplicate error messages that match no live rule.

    Signatures of five or more words are linked if they differ by one word. Returns each signature's
    family (its cluster, identified by the minimum member) and the family's total request count.
    """
    return families.cluster_signatures(_load_miss_signatures(spark, archive))


def mine_error_templates(spark: SparkSession, archive: str) -> DataFrame:
    """Mine message templates from errors that match no live rule.

    In a template, '<*>' is a variable token and '#' is a number. Each row has slot, signature and
    request counts, and an example.
    """
    return templates.summarise_templates(
        templates.with_template(_load_miss_signatures(spark, archive))
    )


def propose_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Generate candidate rules for manual review.

    Each template the model has answered becomes a pattern, with its most common answer as the fix.
    Rows have the rule table columns, followed by supporting evidence and warning flags.
    """
    calls = read_table(spark, archive, "model_calls")
    requests = read_archived_requests(spark, archive)
    return templates.propose_rules(requests, calls, load_site_rules(spark, archive))


def similar_triaged_errors(spark: SparkSession, archive: str) -> DataFrame:
    """Match unlabelled error signatures to similar labelled ones to assist triage.

    A signature with no labelled requests is paired with a labelled one if they share at least 60%
    of their words. The reported similarity is exact, and nearly always within 0.09 of the best.
    """
    labels = read_table(spark, archive, "triage_labels")
    signatures = similarity.get_triaged_signatures(
        read_archived_requests(spark, archive), labels
    )
    return similarity.find_similar_known_signatures(signatures)


def _load_miss_signatures(spark: SparkSession, archive: str) -> DataFrame:
    return families.aggregate_miss_signatures(
        read_archived_requests(spark, archive), load_site_rules(spark, archive)
    )
