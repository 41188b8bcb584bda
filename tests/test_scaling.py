"""Tests for physical plan properties that matter on large, skewed tables."""

import contextlib
import io
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, sorted_rows
from tracemend import diagnose
from tracemend.operators import neighbours
from tracemend.operators.answer_cache import get_latest_answers, requests_that_failed
from tracemend.operators.bloom import apply_bloom_filter
from tracemend.operators.correlation import get_answered_requests, unanswered_requests
from tracemend.operators.frames import create_local_dataframe
from tracemend.operators.labels import with_cause
from tracemend.operators.messages import decode_requests
from tracemend.operators.neighbours import with_neighbours
from tracemend.operators.skew import (
    BLOCK_ROWS_CONF_KEY,
    find_hot_keys,
    lookup_join,
    with_salt,
)
from tracemend.plans import diagnosis, rule_upkeep, service
from tracemend.reports.delivery import find_offset_gaps
from tracemend.sources.archive import read_table
from tracemend.sources.topics import ArchivedTopic
from tracemend.streaming.replay import split_by_range


def test_diagnose_uses_single_scan_without_python_udf_or_shuffle(spark, small_archive):
    diagnoses = diagnose(read_table(spark, small_archive, "requests"))
    plan = physical_plan(diagnoses.filter("host = 'a'").select("fix"))
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        "EqualTo(host,a)" in plan
        and "ReadSchema: struct<error:string,host:string>" in plan
    )


def test_text_is_lowercased_once_when_filtering_on_fix(spark, small_archive):
    diagnoses = diagnose(read_table(spark, small_archive, "requests")).filter(
        "fix LIKE 'pip%'"
    )
    with contextlib.redirect_stdout(io.StringIO()) as codegen_output:
        diagnoses.explain("codegen")
    assert codegen_output.getvalue().count("CollationSupport.Lower.") == 1


def test_message_is_parsed_once_when_filtered(spark, small_archive):
    decoded_df = decode_requests(
        ArchivedTopic(spark, small_archive, "request_topic").read()
    )
    assert (
        physical_plan(decoded_df.filter("readable AND error IS NOT NULL")).count(
            "from_json"
        )
        == 1
    )


def test_match_rules_does_not_shuffle_small_table(spark, small_archive):
    assert "Exchange" not in physical_plan(diagnosis.match_rules(spark, small_archive))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 2_000_000, 4)
    filtered_df = apply_bloom_filter(spark.range(2_000_000), keys_df, "id")
    true_positives, total = filtered_df.agg(
        F.count_if(F.col("id") % 4 == 0), F.count("*")
    ).first()
    assert true_positives == 500_000 and total < 501_000


@pytest.mark.parametrize(
    ("step", "other"),
    [
        (unanswered_requests, "responses"),
        (with_cause, "triage_labels"),
        (requests_that_failed, "model_calls"),
        (lambda requests, calls: get_latest_answers(calls, requests), "model_calls"),
    ],
)
def test_error_texts_are_bloom_filtered_before_shuffle(
    spark, small_archive, configure, step, other
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    tables = (read_table(spark, small_archive, name) for name in ("requests", other))
    plans_above_scans = re.split(
        r"FileScan parquet \[[^\]]*\berror#", physical_plan(step(*tables))
    )[:-1]
    assert plans_above_scans
    assert all(
        "_bloom_bits" in plan.rpartition(" Exchange ")[2] for plan in plans_above_scans
    )


def test_rule_cause_agreement_prunes_error_column(spark, small_archive):
    assert "error#" not in physical_plan(
        rule_upkeep.rule_cause_agreement(spark, small_archive)
    )


def test_correlation_uses_single_shuffle_and_prunes_text_columns(spark, small_archive):
    plan = physical_plan(service.timed_out_requests(spark, small_archive))
    assert plan.count("Exchange") == 1
    assert (
        "Join" not in plan and "error:string" not in plan and "fix:string" not in plan
    )


def test_lookup_response_pushes_down_id_filter(spark, odd_archive):
    response_df = service.lookup_response(spark, odd_archive, "id")
    assert "EqualTo(request_id,id)" in physical_plan(response_df)
    assert set(sorted_rows(response_df, "request_id")) == {("id",)}


def test_split_by_range_pushes_down_range_filters(spark, small_archive, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    requests = read_table(spark, small_archive, "requests")
    splits = split_by_range(requests, "sent_at", 3)
    plan = physical_plan(splits[1])
    assert "GreaterThanOrEqual(sent_at," in plan and "LessThan(sent_at," in plan
    assert sum(split.count() for split in splits) == requests.count()


def test_review_sample_applies_group_limit_before_shuffle(
    spark, small_archive, monkeypatch
):
    monkeypatch.setattr("tracemend.reports.rules.materialize", lambda df: df)
    plan = physical_plan(rule_upkeep.review_sample(spark, small_archive))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_finds_offset_gaps_within_and_between_bitmaps(spark):
    rng = random.Random(1)
    offsets = [n for n in range(-300, 900) if 100 < n < 400 or rng.random() < 0.8] + [
        2**63 - 1
    ]
    log_df = create_local_dataframe(
        spark, [(0, n) for n in offsets * 2], "partition int, offset bigint"
    )
    expected = [(a + 1, b - 1) for a, b in pairwise(offsets) if b - a > 1]
    assert (
        sorted_rows(find_offset_gaps({"log": log_df}), "first_missing", "last_missing")
        == expected
    )


def test_lookup_join_uses_aqe_skew_join_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 50,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, 1, 8).select("id", key.cast("string").alias("key"))
    joined_df = lookup_join(df, df.groupBy("key").count(), "key", how="inner")
    totals = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    assert len(totals.collect()) == 40_001
    assert "skew=true" in physical_plan(totals)


@pytest.mark.parametrize("hot_key", ["7", None])
def test_salted_lookup_join_distributes_hot_key_without_aqe(spark, configure, hot_key):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 30,
            BLOCK_ROWS_CONF_KEY: 1_000,
        }
    )
    string_id = F.col("id").cast("string")
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(string_id)
    df = spark.range(0, 90_000, 1, 30).select(key.alias("key"))
    hot_keys = find_hot_keys(df, "key")
    assert (hot_keys.hashes.count(), hot_keys.rows) == (
        1,
        pytest.approx(30_000, rel=0.2),
    )
    joined_df = lookup_join(
        df, spark.range(90_000).withColumn("key", string_id), "key", hot=hot_keys
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


def test_salts_thousands_of_hot_keys(spark, configure):
    configure({BLOCK_ROWS_CONF_KEY: 16})
    df = spark.range(0, 80_000, 1, 8).select((F.col("id") % 2_000).alias("key"))
    salted_keys = with_salt(df, find_hot_keys(df, "key"), "key").distinct()
    assert salted_keys.count() == 2_000 * 8


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure({BLOCK_ROWS_CONF_KEY: 2})
    keys = [1, 2, None] * 9 + [3, 4]
    df = create_local_dataframe(
        spark, [[key] for key in keys], "key bigint"
    ).repartition(5)
    lookup_df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key int, value string"
    )
    salted_df = lookup_join(df, lookup_df, "key", how=how, hot=find_hot_keys(df, "key"))
    assert sorted_rows(salted_df) == sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("block_rows", [1, 7, 60, 10_000])
def test_neighbours_match_linear_search_for_any_block_size(
    spark, configure, block_rows
):
    configure({BLOCK_ROWS_CONF_KEY: block_rows})
    rng = random.Random(block_rows)
    keys = ["hot"] * 5 + ["warm"] * 2 + ["bare"]
    rows = []
    for offset in range(600):
        key = rng.choice([*keys, str(offset // 2)])
        has_value = key != "bare" and rng.random() < 0.1
        rows.append(
            (key, rng.choice([-5, 0, 0, 0, 9]), offset, offset if has_value else None)
        )
    rows.sort()

    def find_nearest_value(key, candidates):
        return next(
            (row[3] for row in candidates if row[0] == key and row[3] is not None), None
        )

    expected = [
        (
            *row,
            find_nearest_value(row[0], reversed(rows[:index])),
            find_nearest_value(row[0], rows[index + 1 :]),
        )
        for index, row in enumerate(rows)
    ]
    df = create_local_dataframe(
        spark, rows, "key string, time bigint, offset bigint, value bigint"
    )
    assert (
        sorted_rows(with_neighbours(df, ["key"], ["time", "offset"], F.col("value")))
        == expected
    )


def test_rows_with_same_key_and_time_are_split_into_small_blocks(
    spark, configure, monkeypatch
):
    max_block_sizes = []
    original_scan = neighbours._scan

    def spy_scan(df, group, order):
        max_block_sizes.append(
            df.groupBy(*group).count().agg(F.max("count")).first()[0]
        )
        return original_scan(df, group, order)

    monkeypatch.setattr(neighbours, "_scan", spy_scan)
    configure({BLOCK_ROWS_CONF_KEY: 2_000})
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(300_000).select(
        "id", key.alias("key"), F.lit(5).alias("time")
    )
    with_neighbours(skewed_df, ["key"], ["time", "id"], F.col("id"))
    assert max_block_sizes and max(max_block_sizes) < 5_000


def test_duplicate_request_ids_do_not_cause_join_explosion(spark):
    count = 200_000
    common_cols = [
        F.lit("same").alias("request_id"),
        F.lit(None).cast("string").alias("fix"),
    ]
    sent_at = F.timestamp_micros(F.col("id")).alias("sent_at")
    requests = spark.range(count).select(
        F.col("id").alias("request_offset"), sent_at, *common_cols
    )
    responses = requests.toDF("response_offset", "received_at", "request_id", "fix")
    answered_df = get_answered_requests(
        requests, responses.withColumn("error_type", F.lit("T"))
    )
    assert (
        answered_df.filter("request_offset = response_offset AND wait_us = 0").count()
        == count
    )
