"""Use a Bloom filter to flag rows of a large table that may match a set of keys, without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum filter size in 64-bit words. The false positive rate is about 1% at one million keys.
FILTER_WORDS = 2**18


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true for every row whose key is in ``keys_df`` and for a few false positives.

    The key consists of all columns of ``keys_df``, and matching is null-safe. Only a Bloom filter of bounded size
    is broadcast, regardless of the number of keys, so the caller must handle false positives correctly.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(
        *(col(column).cast(dtypes[column]) for column in keys_df.columns)
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    mask = lit(0).cast("bigint")
    for shift in (40, 48, 56):
        bit_index = (shiftrightunsigned(key_hash, shift) % 64).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    filter_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    joined_df = df.join(broadcast(filter_df), word_index == col("filter_word"), "left")
    return joined_df.select(
        *df.columns,
        col("filter_bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_column),
    )
