"""General-purpose DataFrame helpers shared by the operators."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FEWEST_ROWS_PER_FILE = 20_000
_MOST_ROWS_PER_FILE = 2_000_000


def with_pushdown_barrier(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row, even if a later step filters on it.

    Catalyst's predicate pushdown inlines column expressions, which would re-evaluate a JSON parse
    or an entire rule list for every reference. A generator blocks pushdown for this column, while
    filters on the other columns still reach the scan.
    """
    return rows.withColumn(output_col, expr).withColumn(
        output_col, F.explode(F.array(output_col))
    )


def keep_first(rows: DataFrame, key_col: str, *order_cols: str) -> DataFrame:
    """Return the first row per key by ``order_cols``, using map-side partial aggregation."""
    return _deduplicate_by_key(rows, key_col, order_cols, F.min)


def keep_last(rows: DataFrame, key_col: str, *order_cols: str) -> DataFrame:
    """Return the last row per key by ``order_cols``, using map-side partial aggregation."""
    return _deduplicate_by_key(rows, key_col, order_cols, F.max)


def _deduplicate_by_key(
    rows: DataFrame, key_col: str, order_cols: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name != key_col and name not in order_cols
    ]
    deduplicated = rows.groupBy(key_col).agg(
        agg_func(F.struct(*order_cols, *other_cols)).alias("_row")
    )
    return deduplicated.select(key_col, "_row.*").select(*rows.columns)


def compact_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Evenly repartition approximately ``row_count`` narrow rows to avoid small files.

    An iterative job that stores its shrinking state would otherwise write and read one file per
    shuffle partition in every iteration, however little data remains. A retried task must produce
    identical rows, so sort any collected lists first.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(num_cores, row_count // _FEWEST_ROWS_PER_FILE + 1)
    return rows.repartition(
        max(min_partitions, math.ceil(row_count / _MOST_ROWS_PER_FILE))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
