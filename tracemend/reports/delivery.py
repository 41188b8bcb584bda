"""Message delivery and data quality reports: offset gaps, duplicate ids and invalid requests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.text import digest, is_blank
from tracemend.operators.neighbours import with_neighbours
from tracemend.reports.measures import request_count
from tracemend.sources.folders import materialize

_UUID_PATTERN = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def reconcile_ids(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the request ids that do not have exactly one request and one response.

    Multiple distinct errors indicate a reused id; multiple distinct fixes indicate inconsistent
    responses.
    """

    def normalise_messages(df: DataFrame, text_col: str, is_request: bool) -> DataFrame:
        return df.filter(F.col("request_id").isNotNull()).select(
            "request_id",
            F.lit(is_request).alias("is_request"),
            digest(text_col).alias("text"),
        )

    is_request_row = F.col("is_request")
    has_text = F.col("text").isNotNull()
    return (
        normalise_messages(requests, "error", True)
        .unionByName(normalise_messages(responses, "fix", False))
        .groupBy("request_id", "is_request", "text")
        .count()
        .groupBy("request_id")
        .agg(
            F.sum(F.when(is_request_row, F.col("count")).otherwise(0)).alias(
                "requests"
            ),
            F.sum(F.when(~is_request_row, F.col("count")).otherwise(0)).alias(
                "responses"
            ),
            F.count_if(is_request_row & has_text).alias("distinct_errors"),
            F.count_if(~is_request_row & has_text).alias("distinct_fixes"),
        )
        .filter((F.col("requests") != 1) | (F.col("responses") != 1))
    )


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the missing offset ranges in each partition of the given topics."""
    offsets = reduce(
        DataFrame.unionByName,
        (
            messages.select(F.lit(name).alias("topic"), "partition", "offset")
            for name, messages in topics.items()
        ),
    )
    range_end = F.col("last")
    next_start = F.col("next")
    return (
        with_neighbours(
            _find_contiguous_ranges(offsets),
            ["topic", "partition"],
            ["first"],
            F.col("first"),
        )
        .filter(next_start - 1 > range_end)
        .select(
            "topic",
            "partition",
            (range_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - 1 - range_end).alias("missing"),
        )
    )


def _find_contiguous_ranges(offsets: DataFrame) -> DataFrame:
    """Return contiguous offset ranges per 64-bit bitmap, pre-aggregated before the shuffle."""
    word_index = F.shiftright("offset", 6).alias("word")
    bit_mask = F.expr("shiftleft(1L, cast(offset & 63 AS int))")
    bitmaps = offsets.groupBy("topic", "partition", word_index).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    def get_boundary_offsets(shifted_bits: Column) -> Column:
        boundary_bits = F.col("bits").bitwiseAND(F.bitwise_not(shifted_bits))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda pos: F.bit_get(boundary_bits, pos) == 1,
        )
        return F.transform(positions, lambda pos: F.shiftleft("word", 6) + pos)

    range_starts = get_boundary_offsets(F.shiftleft("bits", 1))
    range_ends = get_boundary_offsets(F.shiftrightunsigned("bits", 1))
    ranges = F.inline(F.arrays_zip(range_starts, range_ends)).alias("first", "last")
    return materialize(bitmaps.select("topic", "partition", ranges))


def request_quality(requests: DataFrame) -> DataFrame:
    """Count the requests that fail each data quality check, per host.

    Every occurrence of an id after the first is a duplicate. Subtracting first occurrences from
    each host's non-null id count gives the duplicate count without ranking the rows of each id.
    """
    request_id = F.col("request_id")
    quality_counts = requests.groupBy("host").agg(
        request_count(),
        F.count_if(request_id.isNull()).alias("missing_id"),
        F.count_if(~request_id.rlike(_UUID_PATTERN)).alias("malformed_id"),
        F.count(request_id).alias("repeated_id"),
        F.count_if(is_blank("error")).alias("blank_error"),
        F.count_if(F.col("sent_at").isNull()).alias("missing_time"),
    )
    first_occurrences = (
        requests.filter(request_id.isNotNull())
        .groupBy(request_id)
        .agg(F.min_by("host", "request_offset").alias("first_host"))
        .groupBy("first_host")
        .agg(F.count("*").alias("first_uses"))
    )
    return (
        quality_counts.join(
            first_occurrences, F.col("host").eqNullSafe(F.col("first_host")), "left"
        )
        .withColumn(
            "repeated_id", F.col("repeated_id") - F.coalesce("first_uses", F.lit(0))
        )
        .select(*quality_counts.columns)
    )
