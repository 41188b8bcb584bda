"""Replay archived rows through a streaming job in their original order, for backfills or testing."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tracemend.streaming.job import StreamJob

_MIN_SPLITS = 2
_ROWS_PER_PARTITION = 2_000_000


def equal_width_boundaries(
    df: DataFrame, order_col: str, num_splits: int | None = None
) -> list[Column]:
    """Return boundaries that split ``order_col``, a timestamp or offset, into equal-width ranges.

    By default, ``num_splits`` is chosen so that an average split fits in one shuffle, with a
    minimum of two.
    """
    is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
    sort_key = F.unix_micros(order_col) if is_timestamp else F.col(order_col)
    min_key, max_key, row_count = df.agg(
        F.min(sort_key), F.max(sort_key), F.count("*")
    ).first()
    if min_key is None:
        return []
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = num_splits or max(
        _MIN_SPLITS, math.ceil(row_count / num_partitions / _ROWS_PER_PARTITION)
    )
    boundaries = [
        F.lit(min_key + (max_key - min_key) * i // num_splits + 1)
        for i in range(1, num_splits)
    ]
    return list(map(F.timestamp_micros, boundaries)) if is_timestamp else boundaries


def split_at_boundaries(
    df: DataFrame, order_col: str, boundaries: Sequence[Column | datetime]
) -> list[DataFrame]:
    """Split ``df`` using ``boundaries`` as inclusive lower bounds. Nulls go in the first split.

    The range filters are pushed down to the scan, so each split skips files outside its range.
    """
    sort_key = F.col(order_col)
    predicates = [
        F.lit(True),
        *(
            sort_key.isNotNull() & (sort_key >= F.lit(boundary))
            for boundary in boundaries
        ),
        F.lit(False),
    ]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(predicates)
    ]


def split_by_range(
    df: DataFrame, order_col: str, num_splits: int | None = None
) -> list[DataFrame]:
    """Split ``df`` into consecutive equal-width ranges of ``order_col``."""
    return split_at_boundaries(
        df, order_col, equal_width_boundaries(df, order_col, num_splits)
    )


def replay(
    splits: Iterable[DataFrame],
    write_to_source: Callable[[DataFrame], object],
    job: StreamJob,
) -> None:
    """Write each split to the job's source, then run the job until it has caught up.

    The job stops between splits and restarts from its checkpoint.
    """
    for split_df in splits:
        write_to_source(split_df)
        job.drain()
