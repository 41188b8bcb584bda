"""Tests for sketches, sampling and Markov chain estimates against exact results."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows, run_sql
from tracemend.operators.frames import create_local_dataframe
from tracemend.plans import rule_upkeep, service, sql
from tracemend.reports.measures import exact_percentiles
from tracemend.reports.rules import sample_per_rule
from tracemend.reports.sessions import END, expected_remaining_errors
from tracemend.sources.archive import read_table


def test_approx_wait_quantiles_are_within_rank_tolerance(spark, archive):
    query = """-- uses: replies
        SELECT host, list(wait_us ORDER BY wait_us) AS waits
        FROM replies WHERE wait_us IS NOT NULL GROUP BY host
    """
    waits = {
        row["host"]: row["waits"]
        for row in run_sql(sql.expand_dependencies(query), archive).to_pylist()
    }
    actual = sorted_rows(service.approx_wait_quantiles(spark, archive))
    assert {row[0]: row[1] for row in actual} == {
        host: len(waits[host]) for host in waits
    }
    for host, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            assert (
                value
                in waits[host][min_rank - 1 : math.ceil((probability + 0.005) * count)]
            )


def test_exact_percentiles_handle_ties_and_bin_boundaries(spark):
    rng = random.Random(3)
    values_by_group = {
        "single": [7],
        "tied": [65_535] * 50 + [65_536] * 50,
        "spread": [rng.randint(-(10**6), 10**6) for _ in range(997)] + [2**62],
    }
    rows = [
        (group, value) for group, values in values_by_group.items() for value in values
    ]
    percentiles = {"p1": 1, "p50": 50, "p51": 51, "p100": 100}
    result_df = exact_percentiles(
        create_local_dataframe(spark, rows, "g string, v bigint"),
        ["g"],
        "v",
        percentiles,
    )
    assert sorted_rows(result_df) == [
        (
            group,
            len(v),
            *(sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in percentiles.values()),
        )
        for group, v in sorted(values_by_group.items())
    ]


def solve_directly(transitions: list[tuple[str, str, int]]) -> list[tuple]:
    states = sorted({row[0] for row in transitions})
    counts = np.zeros((len(states), len(states)))
    totals = np.zeros(len(states))
    for from_state, to_state, count in transitions:
        totals[states.index(from_state)] += count
        if to_state != END:
            counts[states.index(from_state), states.index(to_state)] = count
    probabilities = counts / totals[:, None]
    expected = np.linalg.solve(
        np.eye(len(states)) - probabilities, probabilities.sum(axis=1)
    )
    approx_expected = (pytest.approx(value, rel=1e-8, abs=1e-12) for value in expected)
    return list(zip(states, totals, approx_expected, strict=True))


def check_sessions(spark, sessions, **options):
    transition_counts = Counter(
        pair for session in sessions for pair in pairwise([*session, END])
    )
    transitions = [(*pair, count) for pair, count in transition_counts.items()]
    transitions_df = create_local_dataframe(
        spark, transitions, "from_type string, to_type string, transitions bigint"
    )
    assert sorted_rows(
        expected_remaining_errors(transitions_df, **options)
    ) == solve_directly(transitions)


def test_remaining_errors_match_direct_solution_at_minimum_block_size(spark):
    sessions = ["ab" * 2000, "a" + "c" * 300 + "db", "e", "def", *["ab"] * 400]
    check_sessions(spark, sessions, block_types=1)


def test_solves_thousands_of_error_types_with_rare_cycle(spark):
    sessions = [[f"t{i}", "common", "other"] for i in range(3_000)]
    check_sessions(spark, [*sessions, ["rare a", "rare b"] * 25])


def test_review_sample_has_up_to_twenty_valid_diagnoses_per_rule(spark, archive):
    query = """-- uses: constants, archived_texts, texts, builtin_rules, hits, diagnoses
        SELECT request_offset, coalesce(rule_id, 'none') AS rule_id, error, fix FROM diagnoses
    """
    population = {
        tuple(row.values())
        for row in run_sql(sql.expand_dependencies(query), archive).to_pylist()
    }
    sample = sorted_rows(rule_upkeep.review_sample(spark, archive))
    assert len(set(sample)) == len(sample) and set(sample) <= population
    rule_counts = Counter(row[1] for row in population)
    assert Counter(row[1] for row in sample) == {
        rule: min(20, rule_counts[rule]) for rule in rule_counts
    }


def test_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    requests_df = (
        spark.range(10_000).toDF("request_offset").withColumn("error", F.lit("x"))
    )

    def sample_offsets(df, seed):
        return [row[0] for row in sorted_rows(sample_per_rule(df, size=400, seed=seed))]

    offsets = sample_offsets(requests_df, 1)
    assert (
        offsets
        == sample_offsets(requests_df.orderBy(F.rand(5)), 1)
        != sample_offsets(requests_df, 2)
    )
    assert all(
        70 <= count <= 130 for count in Counter(n // 2500 for n in offsets).values()
    )
