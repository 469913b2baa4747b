"""Bloom filters that prune rows ahead of an exact join or aggregate, without shuffling them.

Each key sets a few bits in a broadcast table of bounded size. There are no false negatives, but the false positive
rate grows with the number of keys, so an exact step must always follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from pagetempo.sources.scratch import Workspace

SIEVE_WORDS = 2**19


def _bloom_word_and_mask(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return key_hash.bitwiseAND(SIEVE_WORDS - 1), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on the columns of `keys_df`. Matching is null-safe."""
    word_index, mask = _bloom_word_and_mask(
        [col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(keys_df.columns)
    might_contain = (word_index == col("_word")) & mask.bitwiseAND(
        bitwise_not("_bits")
    ).eqNullSafe(0)
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def candidates(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match `keys_df`, plus a few false positives."""
    return split_by_bloom_filter(df, keys_df)[0]


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates on `columns` and definitely unique rows. Only hashes are shuffled."""
    hashed = df.withColumn("_hash", xxhash64(*columns))
    duplicate_hashes = workspace.materialize(
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    possible_duplicates, unique = split_by_bloom_filter(hashed, duplicate_hashes)
    return possible_duplicates.drop("_hash"), unique.drop("_hash")
