"""Rule quality reports: usage, shadowing, coverage gaps and incorrect fixes."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tracemend.functions.clock import MINUTE, floor_divide
from tracemend.functions.diagnosis import (
    first_slot_value,
    value_for_rule,
    matched_rule,
    matching_rules,
)
from tracemend.functions.prompts import is_model_fix
from tracemend.functions.text import digest
from tracemend.operators.bloom import apply_bloom_filter
from tracemend.operators.correlation import get_first_responses
from tracemend.operators.diagnosis import (
    diagnose,
    locate_matches,
    filter_rule_hits,
    filter_rule_misses,
    with_rule,
    with_signature,
)
from tracemend.operators.frames import create_local_dataframe, with_pushdown_barrier
from tracemend.operators.labels import with_cause
from tracemend.operators.rule_edits import OK, PUT
from tracemend.reports.measures import account_count, example_offset, request_count
from tracemend.rules import (
    BUILTIN_RULES,
    LIVE,
    Rule,
    Rules,
    builtin_rule,
    in_chunks,
    read_rules,
)
from tracemend.sources.folders import materialize

NO_RULE = "none"

# Built-in rules that interpolate free text into a shell command, and the pattern for safe values.
_INTERPOLATING_RULE_IDS = ("R01", "R02", "R09", "R16", "R20")
_SHELL_SAFE_PATTERN = r"\A(?!-)[A-Za-z0-9_./@-]+\z"


def rule_usage(requests: DataFrame, rules: Rules) -> DataFrame:
    """Count matches and wins per rule. Dead rules never match; shadowed rules never match first."""
    is_winner = F.col("pos") == 0
    usage = (
        _with_matching_rules(requests, rules)
        .select(
            "account_id", "sent_at", F.posexplode("rule_ids").alias("pos", "rule_id")
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(is_winner).alias("wins"),
            F.count_distinct(F.when(is_winner, F.col("account_id"))).alias("accounts"),
            F.max(F.when(is_winner, F.col("sent_at"))).alias("last_win_at"),
        )
    )
    rule_ids = create_local_dataframe(
        requests.sparkSession, [[rule.rule_id] for rule in rules], "rule_id string"
    )
    return rule_ids.join(usage, "rule_id", "left").fillna(
        0, ["matches", "wins", "accounts"]
    )


def rule_overlaps(requests: DataFrame, rules: Rules) -> DataFrame:
    """Count requests for each pair of winning and shadowed rules, with an example offset."""
    shadowed_id = F.explode(F.slice("rule_ids", 2, len(rules)))
    return (
        _with_matching_rules(requests, rules)
        .withColumn("shadowed_id", shadowed_id)
        .groupBy(F.get("rule_ids", 0).alias("winner_id"), "shadowed_id")
        .agg(request_count(), example_offset())
    )


def with_win_counts(rule_table: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``wins``, the number of requests each rule would answer. Non-live rules get 0."""
    live_rules = read_rules(rule_table.filter(F.col("stage") == LIVE))
    wins = (
        filter_rule_hits(requests, live_rules)
        .groupBy("rule_id")
        .agg(F.count("*").alias("wins"))
    )
    return rule_table.join(wins, "rule_id", "left").fillna(0, ["wins"])


def with_match_counts(validated_edits: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``matches``, the number of requests matching the pattern of each valid ``PUT`` edit.

    Each distinct pattern is evaluated once, in batches of hundreds per scan.
    """
    is_valid_put = (F.col("verdict") == OK) & (F.col("edit_kind") == PUT)
    patterns = (
        validated_edits.filter(is_valid_put)
        .select("pattern")
        .distinct()
        .toLocalIterator()
    )
    counts = create_local_dataframe(
        requests.sparkSession, [], "pattern string, count bigint"
    )
    for chunk in in_chunks(Rule(pattern, 0, pattern, "") for (pattern,) in patterns):
        hits = _with_matching_rules(requests, chunk).select(
            F.explode("rule_ids").alias("pattern")
        )
        counts = counts.union(materialize(hits.groupBy("pattern").count()))
    matches = F.when(is_valid_put, F.coalesce("count", F.lit(0))).alias("matches")
    return validated_edits.join(counts, "pattern", "left").select(
        *validated_edits.columns, matches
    )


def frequent_misses(requests: DataFrame, rules: Rules, top_n: int = 100) -> DataFrame:
    """Return the most frequent unmatched error signatures, where a new rule would help most."""
    sort_order = [F.desc("requests"), F.asc("signature")]
    return (
        with_signature(filter_rule_misses(requests, rules))
        .groupBy("signature")
        .agg(request_count(), account_count(), example_offset())
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
        .select("signature", "place", "requests", "accounts", "example_offset")
    )


def rank_by_added_coverage(
    requests: DataFrame, current: Rules, proposed: Rules
) -> DataFrame:
    """Rank proposed rules by greedy set cover of the errors that the current rules miss.

    Requests are scanned once and aggregated to a count per set of matching rules.
    """
    misses = _with_matching_rules(filter_rule_misses(requests, current), proposed)
    counts = materialize(misses.groupBy("rule_ids").count())
    remaining = counts.agg(F.sum("count")).first()[0]
    selected = {}
    while best := _find_max_gain_rule(counts, list(selected)):
        remaining -= best.gained
        selected[best.rule_id] = (
            len(selected) + 1,
            best.rule_id,
            best.gained,
            remaining,
        )
    schema = "pick int, rule_id string, gained bigint, remaining bigint"
    return create_local_dataframe(
        requests.sparkSession, list(selected.values()), schema
    )


def _find_max_gain_rule(counts: DataFrame, selected_ids: list[str]) -> Row | None:
    """Return (rule_id, gained) for the rule adding the most coverage, or None if none adds any."""
    return (
        counts.filter(
            ~F.arrays_overlap("rule_ids", F.lit(selected_ids).cast("array<string>"))
        )
        .select(F.explode("rule_ids").alias("rule_id"), "count")
        .groupBy("rule_id")
        .agg(F.sum("count").alias("gained"))
        .orderBy(F.desc("gained"), "rule_id")
        .first()
    )


def midword_matches(requests: DataFrame, rules: Rules) -> DataFrame:
    """Count winning matches inside a longer word, such as 'oom' in 'room', per rule and word."""
    start = F.col("match_start")
    matched = F.col("matched_text")
    prefix = F.reverse(
        _leading_letters(F.reverse(F.substr("error", F.lit(1), start - 1)))
    )
    suffix = _leading_letters(F.substr("error", start + F.length(matched)))
    context = F.concat(prefix, matched, suffix)
    return (
        with_pushdown_barrier(locate_matches(requests, rules), "context", context)
        .filter(F.col("context") != matched)
        .groupBy("rule_id", "context")
        .agg(request_count(), example_offset())
    )


def _leading_letters(text: Column) -> Column:
    return F.regexp_extract(text, r"\A[A-Za-z]*", 0)


def unsafe_fixes(requests: DataFrame) -> DataFrame:
    """Return the built-in fixes that interpolate shell-unsafe text into a command."""
    rules = [builtin_rule(rule_id) for rule_id in _INTERPOLATING_RULE_IDS]
    capture = value_for_rule(
        F.col("rule_id"), rules, lambda rule: first_slot_value("error", rule)
    )
    commands = diagnose(requests).filter(
        F.col("rule_id").isin(*_INTERPOLATING_RULE_IDS)
    )
    return (
        commands.withColumn("pasted", capture)
        .filter(~F.col("pasted").rlike(_SHELL_SAFE_PATTERN))
        .select("request_offset", "rule_id", "pasted", "fix")
    )


def fix_recurrence(
    requests: DataFrame, rules: Rules, within_us: int = 10 * MINUTE
) -> DataFrame:
    """Compute, per rule, how often an account resent an identical error within ``within_us``.

    Duplicate messages share a send time and count as one attempt. In a time bucket of width
    ``within_us``, every attempt but the last is known to recur, so only the buckets need sorting.
    """
    time_us = F.col("time_us")
    events = requests.dropna(subset=["account_id", "sent_at", "error"]).select(
        "account_id",
        digest("error").alias("error"),
        matched_rule("error", rules).alias("rule_id"),
        F.unix_micros("sent_at").alias("time_us"),
    )
    buckets = events.groupBy(
        "account_id", "error", "rule_id", floor_divide(time_us, within_us)
    ).agg(
        F.count_distinct(time_us).alias("attempts"),
        F.min(time_us).alias("first_us"),
        F.max(time_us).alias("last_us"),
    )
    error_window = Window.partitionBy("account_id", "error").orderBy("first_us")
    last_recurs = F.lead("first_us").over(error_window) - F.col("last_us") <= within_us
    return (
        buckets.withColumn(
            "recurred", F.col("attempts") - F.when(last_recurs, 0).otherwise(1)
        )
        .groupBy("rule_id")
        .agg(F.sum("attempts").alias("attempts"), F.sum("recurred").alias("recurred"))
        .withColumn("recurrence", F.col("recurred") / F.col("attempts"))
    )


def cause_agreement(requests: DataFrame, labels: DataFrame, rules: Rules) -> DataFrame:
    """Return the most common staff-labeled cause among each rule's wins, and its share.

    Rules are evaluated before any shuffle, on requests that pass a Bloom filter of labeled ids.
    """
    candidates = apply_bloom_filter(requests, labels, "request_id")
    wins = materialize(
        filter_rule_hits(candidates, rules).select("request_id", "rule_id")
    )
    most_common = F.min(F.struct((-F.col("count")).alias("rank"), "cause"))
    return (
        with_cause(wins, labels)
        .groupBy("rule_id", "cause")
        .count()
        .groupBy("rule_id")
        .agg(
            F.sum("count").alias("labeled"),
            most_common["cause"].alias("top_cause"),
            (F.max("count") / F.sum("count")).alias("agreement"),
        )
    )


def compare_with_responses(
    requests: DataFrame, responses: DataFrame, rules: Rules = BUILTIN_RULES
) -> DataFrame:
    """Count requests by the error type originally returned and the rule that would answer now."""
    flagged_responses = responses.withColumn("from_model", is_model_fix("fix")).drop(
        "fix"
    )
    first_responses = get_first_responses(flagged_responses).select(
        "request_id", F.col("error_type").alias("old_type"), "from_model"
    )
    requests_with_id = requests.filter(F.col("request_id").isNotNull())
    row_count = F.col("count")
    return (
        with_rule(requests_with_id, rules)
        .groupBy("request_id", _rule_id_or_default())
        .count()
        .join(first_responses, "request_id")
        .groupBy("old_type", "rule_id")
        .agg(
            F.sum(row_count).alias("requests"),
            F.sum(F.when(F.col("from_model"), row_count).otherwise(0)).alias(
                "from_model"
            ),
        )
    )


def sample_per_rule(
    requests: DataFrame, rules: Rules = BUILTIN_RULES, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` diagnoses uniformly per rule, so that rare rules are reviewed too.

    Rows are ranked by a hash of the seed and offset, so the sample is independent of row order.
    Only offsets are sampled; error text is then fetched for the selected rows.
    """
    sample_window = Window.partitionBy("rule_id").orderBy(
        F.xxhash64(F.lit(seed), "request_offset"), "request_offset"
    )
    sampled_offsets = (
        with_rule(requests, rules)
        .select("request_offset", F.row_number().over(sample_window).alias("place"))
        .filter(F.col("place") <= size)
    )
    # Materialize the offsets so Spark knows their size and can join without shuffling error text.
    sample = requests.join(materialize(sampled_offsets), "request_offset", "left_semi")
    return diagnose(sample, rules).select(
        "request_offset", _rule_id_or_default(), "error", "fix"
    )


def _with_matching_rules(requests: DataFrame, rules: Rules) -> DataFrame:
    return with_pushdown_barrier(requests, "rule_ids", matching_rules("error", rules))


def _rule_id_or_default() -> Column:
    return F.coalesce("rule_id", F.lit(NO_RULE)).alias("rule_id")
