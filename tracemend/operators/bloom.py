"""Bloom filter that prunes non-matching rows at scan time, before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_INDEX_BITS = 21
_BITS_PER_KEY = 3


def with_may_match(
    df: DataFrame, output_col: str, keys_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is true for every row whose key is in ``keys_df``.

    False positives are possible, so an exact join must follow. The key columns must have the same
    types on both sides, and null is treated as a regular value.

    The Bloom filter is stored as a table of 64-bit words. It has at most 2 million rows regardless
    of the number of keys, so it is safe to broadcast. The false positive rate is 1% at 10 million
    keys, 12% at 30 million, and approaches 100% as the filter saturates.
    """
    word_index, mask = _word_index_and_mask(F.xxhash64(*key_cols))
    bloom_words = keys_df.groupBy(word_index.alias("_bloom_word")).agg(
        F.bit_or(mask).alias("_bloom_bits")
    )
    all_bits_set = F.col("_bloom_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        df.join(F.broadcast(bloom_words), word_index == F.col("_bloom_word"), "left")
        .withColumn(output_col, all_bits_set)
        .drop(*bloom_words.columns)
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows that ``with_may_match`` flags as possible matches."""
    return (
        with_may_match(df, "_may_match", keys_df, *key_cols)
        .filter("_may_match")
        .drop("_may_match")
    )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a hashed key."""
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
    return F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS), mask
