"""Test exact deduplication against brute force: hash collisions, overflow pages and edge cases."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    run_statement,
)
from tests.support import assert_same_rows
from tracemend.llm import jobs
from tracemend.llm.exact_dedup import (
    MAX_DEPTH,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)
from tracemend.sources.folders import Steps

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def skewed_rows():
    rng = random.Random(1)
    texts = [random_text(rng, 30) for _ in range(150)]
    separators = [" ", " \n", "\t"]
    variants = [
        rng.choice(texts).replace(" ", rng.choice(separators)) for _ in range(400)
    ]
    return edge_case_rows() + list(enumerate(variants + [texts[0]] * 200, 100))


def test_job_matches_reference_sql(spark, medium_archive):
    expected = run_statement("exact_copies", medium_archive)
    assert_same_rows(jobs.exact_copies(spark, medium_archive).toArrow(), expected)


@pytest.mark.parametrize("keys", [2**62, 3], ids=["no collisions", "all collide"])
def test_groups_are_exact_with_small_buckets_and_hash_collisions(spark, keys):
    rows = skewed_rows()
    actual = find_exact_duplicates(
        documents(spark, rows),
        bucket_bytes=2_000,
        hashed=lambda content: F.xxhash64(F.pmod(F.xxhash64(content), F.lit(keys))),
    )
    assert row_multiset(actual, *COLUMNS) == Counter(brute_force.exact_copies(rows))


def test_directory_splits_oversized_buckets_and_adds_overflow_pages_for_hot_key(spark):
    duplicate_count = F.when(F.col("id") == 0, 5_000).otherwise(1).alias("copies")
    keys = spark.range(10_000).select(F.xxhash64("id"), F.lit(10), duplicate_count)
    keys = keys.toDF("key", "size", "copies")
    with Steps() as steps:
        directory = grow_directory(keys, 800, steps)
        slots = {row.slot: row for row in directory.slots.collect()}
    assert sorted(slots) == list(range(2**directory.depth))
    assert len({row.depth for row in slots.values()}) > 1
    bucket_sizes = Counter()
    for key, size, count in keys.collect():
        slot = slots[key % 2**64 >> (64 - directory.depth)]
        assert slot.bucket >> (MAX_DEPTH - slot.depth) == key % 2**64 >> (
            64 - slot.depth
        )
        assert slot.pages > 30 if count > 1 else slot.pages >= 1
        bucket_sizes[slot.bucket] += size
    assert max(bucket_sizes.values()) <= 800


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    actual = deduplicated.collect()
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in brute_force.exact_copies(rows) if row[3]
    )
    assert all(
        (row.doc_id, row.text) in rows and row.digest == "digest" for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
