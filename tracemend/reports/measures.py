"""Aggregations, trailing windows and percentiles shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.functions.clock import floor_divide
from tracemend.sources.folders import materialize

# Histogram bin width for exact percentiles. No task ever sorts more than one bin.
_BIN_WIDTH = 1 << 16


def request_count() -> Column:
    return F.count("*").alias("requests")


def account_count() -> Column:
    return F.count_distinct("account_id").alias("accounts")


def example_offset() -> Column:
    return F.min("request_offset").alias("example_offset")


def explode_trailing_windows(
    totals: DataFrame, period_col: str, window_size: int
) -> DataFrame:
    """Replicate each row into its own period and the next ``window_size - 1`` periods.

    The ``age`` column is each copy's offset from its original period. Grouping by ``period_col``
    then gives trailing aggregates that account for empty periods, without an unpartitioned window.
    """
    exploded = totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_size - 1)))
    )
    return exploded.withColumn(period_col, F.col(period_col) + F.col("age"))


def current_period_value(col_name: str) -> Column:
    """Aggregate ``explode_trailing_windows`` output to the period's own value, null if absent."""
    return F.max(F.when(F.col("age") == 0, F.col(col_name))).alias(col_name)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
) -> DataFrame:
    """Return each group's row count as ``total``, plus one column per entry in ``percentiles``.

    Uses the nearest-rank method: percentile p of n values has rank ceil(p * n / 100). Values must
    be integers, and neither values nor grouping keys may be null. ``df`` is scanned twice: first to
    find the histogram bin containing each rank, then to count individual values in those bins only.
    """
    binned = df.withColumn("_bin", floor_divide(F.col(value_col), _BIN_WIDTH))
    group_window = Window.partitionBy(*group_cols)
    rank = floor_divide(F.col("_percent") * F.col("total") + 99, 100)
    # Materialize the few target bins so Spark knows their size and can avoid shuffling the input.
    target_bins = materialize(
        binned.groupBy(*group_cols, "_bin")
        .count()
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_bin")) - F.col("count")
        )
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("_rank_in_bin", rank - F.col("_below"))
        .filter(F.col("_rank_in_bin").between(1, F.col("count")))
        .drop("count")
    )
    target_cols = [*group_cols, "total", "_percent", "_rank_in_bin"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*target_cols).orderBy(value_col)
    )
    return (
        binned.join(target_bins, [*group_cols, "_bin"])
        .groupBy(*target_cols, value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .filter(F.col("_reached") >= F.col("_rank_in_bin"))
        .groupBy(*group_cols, "total")
        .agg(
            *(
                F.min(F.when(F.col("_percent") == percentile, F.col(value_col))).alias(
                    name
                )
                for name, percentile in percentiles.items()
            )
        )
    )
