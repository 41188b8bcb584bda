"""Sampling without replacement using native column expressions, deterministic for a given seed."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The total probability of outcomes further from the mean is negligible at double precision.
_MAX_STD_DEVS = 9


def uniform(*seed: Column | str) -> Column:
    """Hash the seed columns to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / float(1 << 53)


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample ``draws`` items without replacement and return the number drawn per category.

    ``counts`` is a bigint array of category sizes. Categories are sampled in order from the
    remaining population, so the results sum to exactly ``draws`` and none exceeds its count.
    """

    def sample_category(urn: Column, count: Column) -> Column:
        def update_urn(drawn: Column) -> Column:
            return _urn_state(
                urn.balls - count, urn.draws - drawn, F.array_append(urn.drawn, drawn)
            )

        category_seed = F.xxhash64(seed, F.size(urn.drawn))
        return _hypergeometric(urn.balls, count, urn.draws, category_seed, update_urn)

    initial_urn = _urn_state(
        array_sum(counts), draws.cast("bigint"), F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_urn, sample_category, lambda urn: urn.drawn)


def array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )


def _urn_state(population: Column, draws: Column, drawn: Column) -> Column:
    return F.struct(
        population.alias("balls"), draws.alias("draws"), drawn.alias("drawn")
    )


def _hypergeometric(
    population: Column,
    successes: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample the number of successes drawn and apply ``finish`` to it.

    Uses single-pass weighted reservoir sampling over the outcomes, deriving each weight from the
    previous one. The number of steps is on the order of the square root of ``draws``.
    """
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    margin = _MAX_STD_DEVS * (F.sqrt(mean) + 1)
    lower = F.greatest(F.floor(mean - margin), draws + successes - population, F.lit(0))
    upper = F.least(F.ceil(mean + margin), draws, successes)

    def make_state(weight: Column, total: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        total = acc.total + acc.weight
        should_replace = uniform(seed, outcome) * total < acc.weight
        remaining_failures = population - successes - draws + outcome + 1
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / remaining_failures
        )
        choice = F.when(should_replace, outcome).otherwise(acc.choice)
        return make_state(acc.weight * ratio, total, choice)

    initial = make_state(F.lit(1.0), F.lit(0.0), lower)
    return F.aggregate(
        F.sequence(lower, upper), initial, update_state, lambda acc: finish(acc.choice)
    )
