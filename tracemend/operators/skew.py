"""Find the keys that hold too many rows for one task, and join without gathering them in one."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.operators.bloom import with_may_match
from tracemend.sources.folders import materialize

BLOCK_ROWS_CONF_KEY = "spark.tracemend.blockRows"
SALT_COLUMN = "_salt"

_DEFAULT_BLOCK_ROWS = 50_000
_SAMPLES_PER_BLOCK = 16


class HotKeys(NamedTuple):
    """A stored table with the ``_hash`` of each hot key, and about how many rows they all hold."""

    hashes: DataFrame
    rows: int

    def mark(self, rows: DataFrame, name: str, *key: Column | str) -> DataFrame:
        """Add the boolean ``name``: true for the hot keys, and always for the same few others."""
        hashed = rows.withColumn("_hash", key_hash(*key))
        return with_may_match(hashed, name, self.hashes, "_hash").drop("_hash")


def block_rows(spark: SparkSession) -> int:
    """How many rows of one key may stay together."""
    return int(spark.conf.get(BLOCK_ROWS_CONF_KEY, str(_DEFAULT_BLOCK_ROWS)))


def key_hash(*key: Column | str) -> Column:
    return F.xxhash64(F.lit(0), *key)


def find_hot_keys(
    rows: DataFrame, *key: str, count: int | None = None
) -> HotKeys | None:
    """All keys that fill more than a block, however many, or None if there is none.

    This runs a job that reads the key columns and counts a small sample. Give the ``count`` of the
    rows if it is known: when all of them fit one block, there is nothing to find.
    """
    block = block_rows(rows.sparkSession)
    if count is not None and count <= block:
        return None
    share = min(1.0, _SAMPLES_PER_BLOCK / block)
    probes = rows.select(key_hash(*key).alias("_hash")).sample(share, seed=1)
    hot = probes.groupBy("_hash").count().filter(F.col("count") > block * share)
    hot_probes = hot.agg(F.sum("count")).first()[0]
    return (
        None
        if hot_probes is None
        else HotKeys(materialize(hot), round(hot_probes / share))
    )


def with_salt(rows: DataFrame, hot: HotKeys | None, *key: str) -> DataFrame:
    """Add ``SALT``, which differs from task to task for the ``hot`` keys and is 0 for the others.

    Unlike a random salt, it is the same when a lost task is run again.
    """
    if hot is None:
        return rows.withColumn(SALT_COLUMN, F.lit(0))
    salt = F.when(
        F.col(SALT_COLUMN), F.spark_partition_id() % get_shuffle_partitions(rows)
    ).otherwise(0)
    return hot.mark(rows, SALT_COLUMN, *key).withColumn(SALT_COLUMN, salt)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    *key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows to a table with one row, or a few, per key. A null key finds nothing.

    The keys in ``hot``, from ``hot_keys``, are salted: their rows are spread over all tasks and
    their entries are copied to each. That only moves work, and never changes the result. Pass them
    wherever rows can be copies of each other, which compress so well that Spark overlooks them.

    Other frequent keys are split by adaptive execution. It does so only if both sides come straight
    from a shuffle and no later step relies on the join's partitioning. A null-safe join has
    partitioning keys of its own, which ensures both next to an aggregation on the same key.
    """
    for name in key:
        table = table.filter(F.col(name).isNotNull())
    if hot is None:
        return _join_with_aliased_keys(rows, table, key, how)
    same_types = (F.col(name).cast(rows.schema[name].dataType) for name in key)
    last_salt = F.when(F.col(SALT_COLUMN), get_shuffle_partitions(rows) - 1).otherwise(
        0
    )
    every_salt = F.explode(F.sequence(F.lit(0), last_salt))
    copies = hot.mark(table, SALT_COLUMN, *same_types).withColumn(
        SALT_COLUMN, every_salt
    )
    return _join_with_aliased_keys(
        with_salt(rows, hot, *key), copies, (*key, SALT_COLUMN), how
    ).drop(SALT_COLUMN)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_with_aliased_keys(
    rows: DataFrame, table: DataFrame, key: tuple[str, ...], how: str
) -> DataFrame:
    aliases = {name: f"_key_{name}" for name in key}
    same_key = [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), same_key, how).drop(
        *aliases.values()
    )
