"""Tests for substring deduplication against brute force, at every difference cover alignment."""

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, random_text, run_statement
from tests.support import assert_same_rows, physical_plan
from tracemend.llm import jobs
from tracemend.llm.substring_dedup import DifferenceCover, remove_repeated_passages


def assert_matches_reference(spark, rows, window=50, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    normalized = [
        (row.doc_id, " ".join(brute_force.words(row.text)), row.n_words, row.n_removed)
        for row in actual
    ]
    assert Counter(normalized) == Counter(
        brute_force.without_repeated_passages(rows, window)
    )
    return actual


def test_repeated_passages_job_matches_reference_sql(spark, medium_archive):
    expected = run_statement("repeated_passages", medium_archive)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(jobs.repeated_passages(spark, medium_archive).toArrow(), expected)


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    rng, rows = random.Random(1), []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = random_text(rng, 50)
            rows.append((len(rows), f"{random_text(rng, first_offset)} {passage}"))
            rows.append((len(rows), f"{random_text(rng, second_offset)} {passage} end"))
            rows.append((len(rows), f"start {passage.partition(' ')[2]} other"))
    removed_counts = {
        row.doc_id: row.n_removed for row in assert_matches_reference(spark, rows)
    }
    assert all(
        count >= 50 if doc_id % 3 == 1 else count == 0
        for doc_id, count in removed_counts.items()
    )


@pytest.mark.parametrize("window", [7, 12])
def test_handles_overlapping_matches_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), random_text(rng, rng.randrange(40), 2)) for _ in range(200)
    ]
    assert_matches_reference(
        spark, rows, window, cover=DifferenceCover(7, (0, 1, 3)), block_bytes=1_000
    )


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 70)
    assert_matches_reference(
        spark,
        edge_case_rows()
        + [(n, f"{random_text(rng, n % 40)} {passage}") for n in range(100, 400)],
    )


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    passage = random_text(random.Random(3), 60)
    rows = [(1, f"{passage}\n{passage}"), (2, f"  Title\n\n{passage}\nThe\tend\n")]
    actual = {
        row.doc_id: (row.text, list(map(tuple, row.removed)))
        for row in assert_matches_reference(spark, rows)
    }
    assert actual == {1: (rows[0][1], []), 2: ("  Title\n\nThe\tend\n", [(1, 60)])}


def test_scans_input_once(spark, small_archive):
    deduped_df = remove_repeated_passages(jobs.read_corpus(spark, small_archive))
    deduped_df.collect()
    assert physical_plan(deduped_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_rejects_cover_that_would_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=30)


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_reference(spark, []) == []
