"""Test prefix signatures, and check near-duplicate detection against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    mutate_text,
    edge_case_rows,
    random_text,
)
from tracemend.llm import jaccard_join, jobs
from tracemend.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    similar_pairs,
)
from tracemend.llm.prefix_signatures import PrefixScheme

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    threshold=st.sampled_from(
        [Fraction(1, 3), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
    ),
    overlap=st.integers(1, 90),
    arity=st.integers(1, 3),
    lowest_level=st.sampled_from([1, 5, 6]),
    seed=st.integers(0, 10**6),
)
def test_sets_at_threshold_share_a_signature(
    threshold, overlap, arity, lowest_level, seed
):
    rng = np.random.default_rng(seed)
    union_size = int(overlap / threshold)
    tokens = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
    sides = (rng.random(union_size) < rng.random()).astype(int)
    shared = rng.permutation(union_size) < overlap
    # Worst case: the tokens outside the intersection are the rarest.
    levels = np.where(shared, rng.integers(lowest_level, 9, union_size), lowest_level)
    scheme = PrefixScheme(threshold, arity=arity)
    masks = [shared | (sides == side) for side in (0, 1)]
    sizes = [int(mask.sum()) for mask in masks]
    signature_sets = []
    for mask, size, other_size in zip(masks, sizes, reversed(sizes)):
        signatures, max_match_sizes = scheme.signatures(
            tokens[mask], levels[mask], size
        )
        signature_sets.append(set(signatures[max_match_sizes >= other_size]))
    assert signature_sets[0] & signature_sets[1]


def test_signature_count_is_bounded_for_long_text_with_frequent_shingles():
    tokens = np.sort(
        np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64)
    )
    signatures, _ = PrefixScheme(Fraction(3, 4)).signatures(
        tokens, np.full(20_000, 12), 20_000
    )
    assert len(signatures) < 2 * len(tokens) and not set(signatures) & set(tokens)


def test_job_matches_brute_force(spark, small_archive):
    rows = list(row_multiset(jobs.read_corpus(spark, small_archive), "doc_id", "text"))
    expected = brute_force.near_duplicates(rows)
    assert any(size > 1 for *_, size in expected)
    assert row_multiset(jobs.near_copies(spark, small_archive)) == Counter(expected)


def test_handles_edge_cases_transitive_chains_and_threshold_boundary(spark):
    rng = random.Random(1)
    words = random_text(rng, 400).split()
    chain = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    at_threshold = random_text(rng, 104).split()
    below_threshold = random_text(rng, 104).split()
    boundary_texts = [
        " ".join(part)
        for part in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    rows = edge_case_rows() + list(
        zip(rng.sample(range(100, 900), 34), chain + boundary_texts, strict=True)
    )
    actual = find_near_duplicates(documents(spark, rows))
    assert row_multiset(actual, *COLUMNS) == Counter(brute_force.near_duplicates(rows))


@pytest.mark.parametrize(
    ("threshold", "arity"), [(Fraction(3, 4), 2), (Fraction(2, 3), 3)]
)
def test_matches_brute_force_when_all_shingles_are_frequent(spark, threshold, arity):
    rng = random.Random(arity)
    rows = [(doc_id, random_text(rng, rng.randint(1, 14), 24)) for doc_id in range(500)]
    actual = find_near_duplicates(
        documents(spark, rows), threshold, shingle_words=1, arity=arity
    )
    expected = brute_force.near_duplicates(rows, threshold, 1)
    assert 100 < len({row[2] for row in expected}) < 490
    assert row_multiset(actual, *COLUMNS) == Counter(expected)


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(4)
    originals = [random_text(rng, 120) for _ in range(3)]
    texts = [
        mutate_text(rng, rng.choice(originals), rng.randrange(4)) for _ in range(150)
    ]
    rows = list(enumerate([*texts, None, "", "alone"]))
    sets = [frozenset(brute_force.shingles(text, 5)) for _, text in rows]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    scored_pairs = {
        (a, b, len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1))
        for a, b in combinations(sorted(set(class_ids)), 2)
    }
    members, edges = similar_pairs(documents(spark, rows))
    assert row_multiset(members) == Counter(
        zip(range(len(rows)), map(len, sets), class_ids)
    )
    assert row_multiset(edges) == Counter(
        pair for pair in scored_pairs if pair[2] >= 0.75
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng, pair_counts = random.Random(2), []
    original_verify = jaccard_join._PairMatcher._verify

    def count_and_verify(matcher, pairs):
        pair_counts.append(pairs.count())
        original_verify(matcher, pairs)

    monkeypatch.setattr(jaccard_join._PairMatcher, "_verify", count_and_verify)
    original = random_text(rng, 200)
    rows = [(doc_id, mutate_text(rng, original, 2)) for doc_id in range(3_000)]
    rows += [(doc_id, random_text(rng, 200)) for doc_id in range(3_000, 3_100)]
    actual = row_multiset(find_near_duplicates(documents(spark, rows)), "component_id")
    assert actual == Counter(
        {(0,): 3_000} | {(doc_id,): 1 for doc_id in range(3_000, 3_100)}
    )
    assert sum(pair_counts) < 3 * len(rows)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rng = random.Random(3)
    text = random_text(rng, 100)
    other = random_text(rng, 100)
    rows = [(5, text), (5, text), (6, mutate_text(rng, text, 1)), (None, text.upper())]
    docs = documents(spark, [*rows, (6, other), (7, None), (8, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(
        [(5, text), (6, other), (7, None), (8, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
