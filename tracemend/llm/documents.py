"""Native column expressions and DataFrame transformations shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemend.operators.bloom import with_may_match
from tracemend.sources.folders import materialize

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Just under twice the slice size that packing encodes, to avoid a tiny third slice per batch.
_BATCH_BYTES = 2_000_000

# Matches any whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 2 MB, unless a size is already configured.

    Spark's default batches hold up to 64 MB of text, and each task keeps several off-heap copies of
    a batch. The setting is not restored, because Spark reads it at execution time. Rows are never
    split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def text_digest() -> Column:
    """Hash the text to distinguish rows with a duplicate or null doc_id."""
    return F.xxhash64(text_or_empty()).alias("digest")


def word_count() -> Column:
    """Count words delimited by ASCII whitespace, without splitting the text into an array."""
    normalized = F.trim(collapse_whitespace(text_or_empty()))
    num_spaces = F.octet_length(normalized) - F.octet_length(
        F.replace(normalized, F.lit(" "))
    )
    return num_spaces + (normalized != "").cast("bigint")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def dedup_priority(*tiebreakers: str) -> Column:
    """Return the sort key for choosing a duplicate to keep: doc_id (nulls last), then digest."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "digest", *tiebreakers
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``decisions``, which has doc_id, digest and kept for each input row.

    Rows with the same doc_id and text are deduplicated, keeping the one whose JSON sorts first. A
    Bloom filter lets rows unaffected by any decision bypass the shuffle.
    """
    key_cols = ["doc_id", "digest"]
    affected_keys = materialize(
        decisions.groupBy(*key_cols)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed = docs.select(F.struct("*").alias("row"), doc_id(), text_digest())
    flagged = with_may_match(keyed, "touched", affected_keys, *key_cols)
    join_key = F.struct(*key_cols).alias("place")
    deduplicated = (
        flagged.filter("touched")
        .groupBy(join_key)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .join(
            affected_keys.filter(~F.col("kept")).select(join_key), "place", "left_anti"
        )
    )
    return (
        flagged.filter(~F.col("touched"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a column for each of ``values`` with its sum over the preceding rows in the group.

    Rows are ordered by ``chunk_cols`` and then ``order_cols``, all of which must be non-null. Sums
    are computed within each chunk and separately across chunk totals, so no task has to process a
    whole group. ``df`` is scanned twice, so it should be materialized.
    """
    key_cols = [*group_cols, *chunk_cols]
    totals = df.groupBy(*key_cols).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    group_window = _cumulative_window(group_cols, chunk_cols)
    offsets = totals.withColumns(
        {name: F.sum(name).over(group_window) - F.col(name) for name in values}
    )
    chunk_window = _cumulative_window(key_cols, order_cols)
    return df.join(offsets, key_cols).withColumns(
        {
            name: F.col(name) + F.sum(value).over(chunk_window) - value
            for name, value in values.items()
        }
    )


def _cumulative_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
