"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame APIs.

The directory maps the leading bits of a text's hash to a bucket, which covers a key range. While a
bucket's distinct texts exceed its byte capacity, the directory is doubled and that bucket is split.
Each bucket is processed by one task, which chains distinct texts with the same key and compares
their bytes, so a hash collision never merges different texts.

Splitting cannot separate duplicates of the same text. A bucket skewed by duplicates gets overflow
pages instead. These are processed by separate tasks, and only one text per chain and page is
compared across pages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.llm.documents import (
    doc_id,
    filter_kept_documents,
    dedup_priority,
    collapse_whitespace,
    text_digest,
    text_or_empty,
)
from tracemend.operators.bloom import with_may_match
from tracemend.operators.skew import get_shuffle_partitions
from tracemend.sources.folders import Steps, materialize

# Cap the directory at about a million slots, which bounds every broadcast in this module.
MAX_DEPTH = 20

_ENTRY_BYTES = 100
_MIN_BUCKET_BYTES = 32 << 10
_BUCKETS_PER_TASK = 8
_PAGE_KEYS = ("bucket", "page")


@dataclass(frozen=True)
class HashDirectory:
    """An extendible hash directory with one slot per ``depth``-bit key prefix.

    Each row of ``slots`` has the slot, its bucket, and the bucket's local depth and page count.
    """

    slots: DataFrame
    depth: int


def find_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = 64 << 20,
    hashed: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing ASCII whitespace.

    Each output row has doc_id, keep_id, group_size, kept, text_sha256 (of the normalized text) and
    digest (of the original text). Null and empty texts are treated as equal. Exactly one row per
    group is kept, even if several share the lowest id, and keep_id is null only if every id in the
    group is null. Texts are compared in full, other columns are ignored, and empty input produces
    an empty result.

    ``hashed`` maps a text's bytes to a bigint key. It affects partitioning but not the result.
    """
    content = collapse_whitespace(text_or_empty()).cast("binary").alias("content")
    entries = docs.select(doc_id(), text_digest(), content).withColumn(
        "key", hashed(F.col("content"))
    )
    with Steps() as steps:
        size = F.max(F.octet_length("content") + _ENTRY_BYTES).alias("size")
        key_stats = steps.keep(
            entries.groupBy("key").agg(size, F.count("*").alias("copies"))
        )
        directory = grow_directory(key_stats, bucket_bytes, steps)
        flagged = with_may_match(
            entries, "contested", key_stats.filter(F.col("copies") > 1), "key"
        )
        pages = materialize(_group_within_pages(_route_to_pages(flagged, directory)))
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "digest"]
    has_overflow = F.col("pages") > 1
    merged = _merge_pages(pages.filter(has_overflow))
    return (
        pages.filter(~has_overflow)
        .select(*output_cols)
        .union(merged.select(*output_cols))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def grow_directory(
    key_stats: DataFrame, bucket_bytes: int, steps: Steps
) -> HashDirectory:
    """Double the directory, starting from one slot, until no multi-key bucket exceeds capacity.

    ``key_stats`` has key, size and copies columns. Capacity is reduced below ``bucket_bytes`` if
    there would otherwise be too few buckets to keep all tasks busy.
    """
    total_bytes = key_stats.agg(F.sum("size")).first()[0] or 0
    target_bytes = total_bytes // (
        _BUCKETS_PER_TASK * get_shuffle_partitions(key_stats)
    )
    capacity = min(bucket_bytes, max(target_bytes, _MIN_BUCKET_BYTES))
    prefix_stats = steps.keep(_oversized_prefixes(key_stats, capacity))
    oversized = prefix_stats.filter(
        (F.col("load") > capacity) & (F.col("keys") > 1) & (F.col("depth") < MAX_DEPTH)
    )
    global_depth = oversized.agg(F.max("depth") + 1).first()[0] or 0
    slots = key_stats.sparkSession.range(0, 1, 1, 1).select(
        F.col("id").alias("slot"), F.col("id").alias("prefix"), F.lit(0).alias("depth")
    )
    for level in range(global_depth):
        slots = _double_directory(slots, oversized.filter(F.col("depth") == level))
    # A page can hold twice the size of the distinct texts, so a few duplicates cause no overflow.
    num_pages = F.ceil(F.col("volume") / (2 * F.greatest("load", F.lit(capacity))))
    slots_with_pages = slots.join(
        F.broadcast(prefix_stats), ["depth", "prefix"], "left"
    ).select(
        "slot",
        F.expr(f"shiftleft(prefix, {MAX_DEPTH} - depth)").alias("bucket"),
        "depth",
        F.coalesce(num_pages, F.lit(1)).alias("pages"),
    )
    return HashDirectory(steps.keep(slots_with_pages), global_depth)


def _leading_bits(num_bits: int) -> Column:
    return F.shiftright(
        F.shiftrightunsigned("key", 64 - MAX_DEPTH), MAX_DEPTH - num_bits
    )


def _oversized_prefixes(key_stats: DataFrame, capacity: int) -> DataFrame:
    """Return the key prefixes whose total size in bytes exceeds ``capacity``.

    The ``load`` column excludes duplicates, while ``volume`` includes them.
    """
    leaf_stats = key_stats.groupBy(_leading_bits(MAX_DEPTH).alias("cell")).agg(
        F.count("*").alias("keys"),
        F.sum("size").alias("load"),
        F.sum(F.col("size") * F.col("copies")).alias("volume"),
    )
    return (
        leaf_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))
        )
        .groupBy(
            "depth", F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)").alias("prefix")
        )
        .agg(*(F.sum(name).alias(name) for name in ("keys", "load", "volume")))
        .filter(F.col("volume") > capacity)
    )


def _double_directory(slots: DataFrame, oversized: DataFrame) -> DataFrame:
    """Replace each slot with two, splitting its bucket if oversized and sharing it otherwise."""
    splits = oversized.select(F.col("prefix").alias("slot"), F.lit(True).alias("split"))
    is_split, bit = F.col("split"), F.col("bit")
    return (
        slots.join(F.broadcast(splits), "slot", "left")
        .withColumn("bit", F.explode(F.lit([0, 1])))
        .select(
            (2 * F.col("slot") + bit).alias("slot"),
            F.when(is_split, 2 * F.col("prefix") + bit)
            .otherwise(F.col("prefix"))
            .alias("prefix"),
            F.when(is_split, F.col("depth") + 1)
            .otherwise(F.col("depth"))
            .alias("depth"),
        )
    )


def _route_to_pages(entries: DataFrame, directory: HashDirectory) -> DataFrame:
    """Repartition entries by bucket and page. Text with a unique key need not be shuffled."""
    join_condition = _leading_bits(directory.depth) == F.col("slot")
    salt = F.xxhash64("doc_id", F.spark_partition_id())
    return (
        entries.join(F.broadcast(directory.slots), join_condition, "left")
        .select(
            "bucket",
            F.pmod(salt, F.col("pages")).alias("page"),
            "pages",
            "key",
            "doc_id",
            "digest",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("contested"), F.col("content")).alias("content"),
        )
        .repartition(*_PAGE_KEYS)
    )


def _group_within_pages(entries: DataFrame) -> DataFrame:
    """Chain hash collisions and group duplicates within each page.

    Only group representatives on overflow pages retain their text.
    """
    key_window = Window.partitionBy(*_PAGE_KEYS, "key").orderBy("content")
    text_window = Window.partitionBy(*_PAGE_KEYS, "key", "content").orderBy(
        dedup_priority()
    )
    group_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.withColumns(
        {
            "kept": F.row_number().over(text_window) == 1,
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "link": F.dense_rank().over(key_window),
        }
    ).withColumn(
        "content", F.when(F.col("kept") & (F.col("pages") > 1), F.col("content"))
    )


def _merge_pages(entries: DataFrame) -> DataFrame:
    """Merge groups across a bucket's overflow pages if their representatives are byte-identical."""
    groups = (
        entries.filter("kept")
        .groupBy("key", "content")
        .agg(
            F.min(dedup_priority("page")).alias("keeper"),
            F.sum("group_size").alias("total"),
            F.collect_list(F.struct("page", "link")).alias("heads"),
        )
        .select("key", "keeper", "total", F.inline("heads"))
    )
    return entries.join(groups, ["key", "page", "link"]).withColumns(
        {
            "keep_id": F.col("keeper.doc_id"),
            "group_size": F.col("total"),
            "kept": F.col("kept") & (F.col("page") == F.col("keeper.page")),
        }
    )
