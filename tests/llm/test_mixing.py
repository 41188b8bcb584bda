"""Tests for source mixing against reference water-filling, and for quota splitting and sampling."""

import random
from collections import Counter, defaultdict
from math import comb, prod

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import physical_plan
from tracemend.llm import jobs
from tracemend.llm.hypergeometric import multivariate_hypergeometric
from tracemend.llm.mixing import mix_sources, split_quotas, weights_by_name
from tracemend.operators.frames import create_local_dataframe


def counts_literal(*counts):
    return F.lit(list(counts)).cast("array<bigint>")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, draws, trials = (5, 0, 3, 8), 6, 40_000
    sample_col = multivariate_hypergeometric(
        counts_literal(*counts), F.lit(draws), F.col("id")
    )
    samples_df = spark.range(trials).select(sample_col)
    outcome_counts = Counter(tuple(row[0]) for row in samples_df.collect())
    for outcome, observed in outcome_counts.items():
        expected = trials * prod(map(comb, counts, outcome)) / comb(sum(counts), draws)
        assert sum(outcome) == draws and abs(observed - expected) < 4.5 * expected**0.5


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    first_count = multivariate_hypergeometric(
        counts_literal(10**6, 3 * 10**6), F.lit(2 * 10**6), F.col("id")
    )[0]
    mean, stddev = (
        spark.range(300).select(F.avg(first_count), F.stddev(first_count)).first()
    )
    assert mean == pytest.approx(500_000, abs=100) and stddev == pytest.approx(
        433, rel=0.15
    )


@pytest.mark.parametrize(("sources", "shards"), [(3, 1), (5, 300), (100, 7)])
def test_split_quotas_assigns_each_draw_once_and_balances_shards(
    spark, sources, shards
):
    quotas = [(source_no, 1 + source_no * 997 % 3_000) for source_no in range(sources)]
    shard_quotas_df = split_quotas(
        create_local_dataframe(spark, quotas, "source_no int, quota bigint"), shards
    )
    draws, shard_sizes = defaultdict(list), Counter()
    for shard, source, start, quota in shard_quotas_df.collect():
        draws[source] += range(start, start + quota)
        shard_sizes[shard] += quota
    assert all(sorted(draws[source]) == list(range(quota)) for source, quota in quotas)
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    )


def test_source_mix_job_meets_targets_with_whole_documents(
    spark, medium_archive, tmp_path
):
    edge_cases = [
        (*row, source)
        for row, source in zip(edge_case_rows()[:-2], [None, "src0", "é", "Z"] * 4)
    ]
    extra_df = documents(spark, [*edge_cases, (10, "", "silent")], "source string")
    docs_df = jobs.read_corpus(spark, medium_archive).unionByName(
        extra_df, allowMissingColumns=True
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.source_mix(spark, str(tmp_path)).collect()

    doc_sizes = [
        (row.doc_id, row.source, len(brute_force.words(row.text)))
        for row in docs_df.collect()
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in actual) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in names}
    targets = brute_force.mix_targets(sizes, dict(zip(names, (3, 1, 2) * 9)), 1.5, 2)
    for name, rows in by_source.items():
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        expected = (sizes[name], pytest.approx(targets[name]))
        assert all((row.source_size, row.target) == expected for row in rows)
        shortfall = targets[name] - sum(row.taken for row in rows)
        assert (
            -0.5
            <= shortfall
            <= (0.01 * targets[name] if len(rows) >= 50 else sizes[name])
        )


def test_shards_are_mixed_shuffled_and_deterministic(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "code", None, "spam"], [6, 2, 1, 1], k=6_000)
    rows = [
        (n, random_text(rng, rng.randint(1, 9)), source)
        for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows, "source string")
    weight = weights_by_name({"web": 1, "code": 1, None: 2})

    def collect_draws(df, seed=0):
        mix = mix_sources(
            df, weight, shards=3, max_epochs=3, block_documents=4, seed=seed
        )
        assert mix.documents.dtypes == docs_df.dtypes and "Python" not in physical_plan(
            mix.draws
        )
        return mix.draws.select("shard", "epoch", "row.doc_id", "row.source").collect()

    actual = collect_draws(docs_df)
    assert actual == collect_draws(docs_df.repartition(5)) and set(actual) != set(
        collect_draws(docs_df, seed=1)
    )
    assert len({(row.doc_id, row.epoch) for row in actual}) == len(actual)
    for shard in range(3):
        shard_rows = [row for row in actual if row.shard == shard]
        proportions = {
            name: n / len(shard_rows)
            for name, n in Counter(row.source for row in shard_rows).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.35, "code": 0.35, None: 0.3}, abs=0.08
        )
        assert len({row.source for row in shard_rows[:40]}) == 3


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.standard_mix(documents(spark, [], "source string"))
    assert mix.documents.collect() == [] and mix.targets.collect() == []
