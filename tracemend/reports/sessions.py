"""Debugging session reports: each account's errors, sessionized by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemend.functions.clock import MINUTE, floor_divide
from tracemend.functions.diagnosis import error_type
from tracemend.operators.linear_system import solve
from tracemend.operators.neighbours import with_neighbours
from tracemend.sources.folders import materialize

SESSION_GAP_US = 30 * MINUTE
END = "END"


def debugging_sessions(requests: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Return one row per session with its time range, counts, and first and last error types.

    Requests in the same time bucket of width ``gap_us`` always share a session. Pre-aggregating by
    account, bucket and error type therefore keeps the window small, even for bot accounts.
    """
    event = F.struct("time_us", "request_offset", "error_type")
    buckets = (
        _select_error_events(requests)
        .groupBy("account_id", floor_divide(F.col("time_us"), gap_us), "error_type")
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            F.count("*").alias("rows"),
        )
    )
    window = Window.partitionBy("account_id").orderBy(
        "first.time_us", "first.request_offset"
    )
    last_activity = F.max("last.time_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("opens", F.col("first.time_us") - last_activity > gap_us)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("account_id", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("requests"),
            F.count_distinct("error_type").alias("distinct_types"),
        )
        .select(
            "account_id",
            F.timestamp_micros("first.time_us").alias("started_at"),
            F.timestamp_micros("last.time_us").alias("ended_at"),
            "requests",
            "distinct_types",
            F.col("first.error_type").alias("first_type"),
            F.col("last.error_type").alias("last_type"),
        )
    )


def transition_counts(requests: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Count transitions from each error type to the next one in its session, or to ``END``."""
    errors = _select_error_events(requests)
    event = F.struct("time_us", "error_type")
    session_continues = F.col("next.time_us") - F.col("time_us") <= gap_us
    return (
        with_neighbours(errors, ["account_id"], ["time_us", "request_offset"], event)
        .groupBy(
            F.col("error_type").alias("from_type"),
            F.when(session_continues, F.col("next.error_type"))
            .otherwise(END)
            .alias("to_type"),
        )
        .agg(F.count("*").alias("transitions"))
    )


def transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Add ``probability`` to ``transition_counts`` output, normalizing counts per source type."""
    total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return transitions.withColumn("probability", F.col("transitions") / total)


def expected_remaining_errors(
    transitions: DataFrame, block_types: int = 1_000
) -> DataFrame:
    """Compute the expected number of further errors after each type from ``transition_counts``.

    This is the expected time to absorption of a Markov chain: a sparse linear system with one
    unknown per type. Types of similar frequency are grouped into blocks of about ``block_types``,
    which co-locates the frequent types as well as those that alternate within one long session.
    """
    counts = materialize(transitions)
    session_continues = F.col("to_type") != END
    types = counts.groupBy(F.col("from_type").alias("name")).agg(
        F.sum("transitions").alias("requests"),
        F.sum(F.when(session_continues, F.col("transitions")).otherwise(0)).alias(
            "onward"
        ),
    )
    edges = counts.filter(session_continues).join(
        types, F.col("from_type") == F.col("name")
    )
    matrix = edges.select(
        "from_type", "to_type", -F.col("transitions") / F.col("requests")
    ).union(types.select("name", F.col("name").alias("itself"), F.lit(1.0)))
    constant = (F.col("onward") / F.col("requests")).alias("constant")
    unknowns = _assign_blocks(types, block_types).select("name", constant, "block")
    solution = solve(matrix.toDF("row", "column", "coefficient"), unknowns)
    expected = F.when(F.col("onward") > 0, F.col("value")).otherwise(0.0)
    return types.join(solution, "name").select(
        F.col("name").alias("error_type"), "requests", expected.alias("expected_more")
    )


def _assign_blocks(types: DataFrame, block_types: int) -> DataFrame:
    """Add ``block`` by hashing each type within its log2 request-count bucket (at most 64)."""
    bucketed = types.withColumn("grade", F.floor(F.log2("requests")))
    running_count = F.sum("count").over(Window.orderBy(F.desc("grade")))
    offsets = (
        bucketed.groupBy("grade")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    position = F.col("before") + F.pmod(F.xxhash64("name"), F.col("count"))
    block = F.floor(position / block_types)
    return bucketed.join(F.broadcast(offsets), "grade").withColumn("block", block)


def _select_error_events(requests: DataFrame) -> DataFrame:
    return requests.dropna(subset=["account_id", "sent_at"]).select(
        "account_id",
        F.unix_micros("sent_at").alias("time_us"),
        "request_offset",
        error_type("error"),
    )
