"""Skew-tolerant lag and lead: find each row's previous and next value within a key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.operators.skew import block_rows, find_hot_keys, get_shuffle_partitions
from tracemend.sources.folders import materialize

# Cap on blocks per shuffle partition. Blocks need not be smaller relative to a normal task's input.
_BLOCKS_PER_TASK = 8


def with_neighbours(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous`` and ``next``: the nearest non-null ``value`` on either side within a key.

    ``order`` names integer columns that uniquely identify a row within its key. The key and order
    columns must not be null.

    Equivalent to ``lag`` and ``lead`` ignoring nulls, but avoids sending all rows of a hot key to
    one task. Hot keys are range-partitioned into blocks that are processed independently, then
    boundary values are propagated between each key's blocks. The block boundaries only affect
    how the work is distributed, never the result.
    """
    hot_keys = find_hot_keys(rows, *keys)
    values_df = rows.withColumn("_value", value)
    if hot_keys is None:
        return _scan(values_df, keys, order).drop("_value")

    flagged_df = hot_keys.mark(values_df, "_hot", *keys)
    target_blocks = math.ceil(hot_keys.rows / block_rows(rows.sparkSession))
    num_blocks = min(target_blocks, _BLOCKS_PER_TASK * get_shuffle_partitions(rows))
    partitioned_df = flagged_df.filter("_hot").repartitionByRange(
        num_blocks, *keys, *order
    )
    blocks_df = materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))
    block_keys = [*keys, "_block"]
    hot_df = (
        _scan(blocks_df, block_keys, order)
        .join(_get_block_boundary_values(blocks_df, keys, order), block_keys, "left")
        .withColumn("previous", F.coalesce("previous", "_before"))
        .withColumn("next", F.coalesce("next", "_after"))
    )
    non_hot_df = _scan(flagged_df.filter(~F.col("_hot")), keys, order)
    columns = [*rows.columns, "previous", "next"]
    return non_hot_df.select(*columns).union(hot_df.select(*columns))


def _scan(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {
            "previous": F.expr("lag(_value) IGNORE NULLS").over(window),
            "next": F.expr("lead(_value) IGNORE NULLS").over(window),
        }
    )


def _get_block_boundary_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """For each key and block, return the nearest non-null values in earlier and later blocks."""
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order))
    boundaries = rows.groupBy(*keys, "_block").agg(
        F.min_by("_value", sort_key).alias("_first"),
        F.max_by("_value", sort_key).alias("_last"),
    )
    window = Window.partitionBy(*keys).orderBy("_block")
    return boundaries.select(
        *keys,
        "_block",
        F.expr("lag(_last) IGNORE NULLS").over(window).alias("_before"),
        F.expr("lead(_first) IGNORE NULLS").over(window).alias("_after"),
    )
