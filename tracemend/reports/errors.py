"""Error reports aggregated by type, day, host, package, port and source line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemend.functions.clock import HOUR, period_index, period_start, utc_date
from tracemend.functions.diagnosis import (
    extract_error_types,
    capture,
    error_type,
    first_slot_value,
    value_for_rule,
)
from tracemend.functions.text import WHITE_SPACE, or_empty, strip
from tracemend.operators.diagnosis import filter_rule_hits, with_rule
from tracemend.operators.frames import with_pushdown_barrier
from tracemend.reports.measures import account_count, request_count
from tracemend.rules import BUILTIN_RULES, Rules, builtin_rule

# Package kind for each built-in rule that suggests an installation.
_PACKAGE_KINDS = {"R01": "pip", "R02": "pip", "R16": "npm", "R20": "command"}
_PORT_RULE_ID = "R17"

# Patterns for a Python traceback frame and for a frame line with optional surrounding whitespace.
_FRAME_PATTERN = (
    r'(?d)File "([^"\n]+)", line ([0-9]{1,9}), in ' + rf"(.*[^{WHITE_SPACE}])"
)
_FRAME_LINE_PATTERN = rf"(?dm)^[{WHITE_SPACE}&&[^\n]]*+({_FRAME_PATTERN})"
_LEADING_ZEROS_PATTERN = r'(?dm)^(File "[^"]++", line )0+(?=[0-9])'


def with_error_type(requests: DataFrame) -> DataFrame:
    return requests.withColumn("error_type", error_type("error"))


def errors_by_type(requests: DataFrame) -> DataFrame:
    """Return request and account counts and first and last seen timestamps per error type."""
    return (
        with_error_type(requests)
        .groupBy("error_type")
        .agg(
            request_count(),
            account_count(),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )


def diagnosis_summary(requests: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Aggregate requests, accounts and rule coverage over a cube of day and error type.

    level distinguishes totals from groups with a null day. The cube expands its input fourfold,
    so requests are pre-aggregated by day, error type and account.
    """
    per_account = (
        with_rule(with_error_type(requests), rules)
        .groupBy(utc_date("sent_at").alias("day"), "error_type", "account_id")
        .agg(F.count("*").alias("sent"), F.count("rule_id").alias("covered"))
    )
    levels = F.lit(["day_type", "day", "type", "all"])
    return (
        per_account.cube("day", "error_type")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("sent").alias("requests"),
            account_count(),
            (F.sum("covered") / F.sum("sent")).alias("coverage"),
        )
        .select("level", "day", "error_type", "requests", "accounts", "coverage")
    )


def top_errors_per_host(requests: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each host's ``top_n`` error types. lift is the ratio of host share to site share."""
    requests_with_host = requests.filter(F.col("host").isNotNull())
    counts = (
        with_error_type(requests_with_host)
        .groupBy("host", "error_type")
        .agg(request_count())
    )
    host_window = Window.partitionBy("host")
    total_requests = requests_with_host.agg(F.count("*")).scalar()
    site_share = (
        F.sum("requests").over(Window.partitionBy("error_type")) / total_requests
    )
    return (
        counts.withColumn("site_share", site_share)
        .select(
            "host",
            F.row_number()
            .over(host_window.orderBy(F.desc("requests"), "error_type"))
            .alias("place"),
            "error_type",
            "requests",
            (
                F.col("requests")
                / F.sum("requests").over(host_window)
                / F.col("site_share")
            ).alias("lift"),
        )
        .filter(F.col("place") <= top_n)
    )


def error_spikes(
    requests: DataFrame, min_requests: int = 5, spike_factor: int = 4
) -> DataFrame:
    """Find hours when an error type's count exceeds ``spike_factor`` times its prior 24-hour mean."""
    lookback_hours = 24
    lookback_window = (
        Window.partitionBy("error_type")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    current_count = F.col("requests")
    lookback_count = F.col("before")
    return (
        with_error_type(requests.filter(F.col("sent_at").isNotNull()))
        .groupBy("error_type", period_index("sent_at", HOUR).alias("hour"))
        .agg(request_count(), account_count())
        .withColumn(
            "before", F.coalesce(F.sum("requests").over(lookback_window), F.lit(0))
        )
        .filter(
            (current_count >= min_requests)
            & (current_count * lookback_hours > lookback_count * spike_factor)
        )
        .select(
            "error_type",
            period_start(F.col("hour"), HOUR).alias("hour_start"),
            "requests",
            "accounts",
            (lookback_count / lookback_hours).alias("baseline"),
        )
    )


def missing_packages(requests: DataFrame) -> DataFrame:
    """Count requests, accounts and hosts per package that a built-in rule suggests installing."""
    rules = [builtin_rule(rule_id) for rule_id in _PACKAGE_KINDS]
    rule_id = F.col("rule_id")
    kind = value_for_rule(
        rule_id, rules, lambda rule: F.lit(_PACKAGE_KINDS[rule.rule_id])
    )
    package = value_for_rule(
        rule_id, rules, lambda rule: first_slot_value("error", rule)
    )
    matched_requests = with_rule(requests).filter(rule_id.isin(*_PACKAGE_KINDS))
    return (
        with_pushdown_barrier(matched_requests, "package", strip(package))
        .filter(F.col("package") != "")
        .groupBy(kind.alias("kind"), "package")
        .agg(request_count(), account_count(), F.count_distinct("host").alias("hosts"))
    )


def port_conflicts(requests: DataFrame) -> DataFrame:
    """Count port-in-use errors by host and port, regardless of which rule supplied the fix."""
    rule = builtin_rule(_PORT_RULE_ID)
    return (
        filter_rule_hits(requests.filter(F.col("host").isNotNull()), [rule])
        .withColumn("port", capture("error", rule, 1))
        .groupBy("host", "port")
        .agg(
            request_count(),
            account_count(),
            F.count_distinct(utc_date("sent_at")).alias("days"),
        )
    )


def exception_chains(requests: DataFrame) -> DataFrame:
    """Count requests per chain of two or more exception types, collapsing consecutive duplicates.

    The first type in the text is reported to the user, but the last one usually ended the run.
    """
    error_types = F.col("names")
    chain = F.col("steps")
    collapsed_types = F.filter(
        error_types, lambda name, index: ~name.eqNullSafe(F.get(error_types, index - 1))
    )
    return (
        with_pushdown_barrier(requests, "names", extract_error_types("error"))
        .filter(F.array_min(error_types) != F.array_max(error_types))
        .groupBy(collapsed_types.alias("steps"))
        .agg(request_count())
        .select(
            F.array_join(chain, " > ").alias("chain"),
            F.element_at(chain, 1).alias("reported_type"),
            F.element_at(chain, -1).alias("last_type"),
            F.size(chain).alias("depth"),
            "requests",
        )
    )


def failing_frames(requests: DataFrame) -> DataFrame:
    """Count the requests containing each Python traceback frame, and how often it is innermost.

    Frames are aggregated as strings, so only distinct frames are parsed into fields.
    """
    frame_lines = F.regexp_extract_all(or_empty("error"), F.lit(_FRAME_LINE_PATTERN), 1)
    normalised = F.regexp_replace(
        F.array_join(frame_lines, "\n"), _LEADING_ZEROS_PATTERN, "$1"
    )
    tracebacks = requests.filter(F.col("error").contains('File "'))
    frame = F.col("frame")
    return (
        with_pushdown_barrier(tracebacks, "frames", F.split(normalised, "\n"))
        .select("account_id", "frames", F.element_at("frames", -1).alias("last_frame"))
        .withColumn("frame", F.explode(F.array_distinct("frames")))
        .filter(frame != "")
        .groupBy(frame)
        .agg(
            request_count(),
            F.count_if(frame == F.col("last_frame")).alias("innermost"),
            account_count(),
        )
        .select(
            F.regexp_extract(frame, _FRAME_PATTERN, 1).alias("file"),
            F.regexp_extract(frame, _FRAME_PATTERN, 2).cast("int").alias("line_no"),
            F.regexp_extract(frame, _FRAME_PATTERN, 3).alias("routine"),
            "requests",
            "innermost",
            "accounts",
        )
    )
