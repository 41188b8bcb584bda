"""Test line deduplication against brute force, and the minimal perfect hash it uses."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import row_multiset, documents, edge_case_rows, run_statement
from tests.support import assert_same_rows, physical_plan
from tracemend.llm import jobs
from tracemend.llm.line_dedup import drop_common_lines, index_lines
from tracemend.llm.perfect_hash import PerfectHash


@pytest.mark.parametrize("count", [0, 1, 2, 65, 200_000])
def test_perfect_hash_maps_keys_to_contiguous_slots(count):
    high, low = np.random.default_rng(count).integers(
        2**64, size=(2, count), dtype=np.uint64
    )
    high[: count // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert np.array_equal(np.sort(perfect_hash.slots(high, low)), np.arange(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(*np.ones((2, 2), np.uint64))


def test_job_matches_reference_sql(spark, medium_archive):
    expected = run_statement("common_lines", medium_archive)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(jobs.common_lines(spark, medium_archive).toArrow(), expected)


@pytest.mark.parametrize("min_documents", [1, 2, 10])
def test_drops_only_lines_meeting_document_frequency_threshold(spark, min_documents):
    rng = random.Random(min_documents)

    def make_line() -> str:
        body = rng.choice(
            ["", "Menu", "MENU", "Été", "été", f"line {rng.randrange(25)}"]
        )
        return (
            rng.choice(["", " ", "\t", "\xa0"]) + body + rng.choice(["", "\r", " \x0c"])
        )

    rows = edge_case_rows() + [
        (n, "\n".join(make_line() for _ in range(n % 12))) for n in range(100, 400)
    ]
    rows += [
        (500, "only here\n" * 20),
        *((n, "nine") for n in range(9)),
        *[(1, "ten")] * 10,
    ]
    actual = drop_common_lines(
        documents(spark, rows), min_documents, block_bytes=30_000
    )
    assert row_multiset(actual) == Counter(
        brute_force.remove_common_lines(rows, min_documents)
    )
    assert "Join" not in physical_plan(actual)


def test_index_applies_to_another_corpus_and_keeps_unseen_lines(spark):
    index = index_lines(
        documents(spark, [(n, f"footer {n // 2}") for n in range(2_000)])
    )
    new_lines = "\n".join(f"new {n}" for n in range(5_000))
    actual = drop_common_lines(
        documents(spark, [(1, f"Footer 7\n{new_lines}")]), 2, index
    )
    assert row_multiset(actual) == Counter([(1, new_lines, 5_001, 1)])


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
