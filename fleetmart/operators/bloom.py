"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond one machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each value sets bits in a single
256-bit block. Each block is a row, built by aggregation and probed by joining on the block index.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from fleetmart.functions.logic import all_of

# About 13 bits per value, giving a false positive rate of roughly 0.3%.
VALUES_PER_BLOCK = 20

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def required_blocks(num_values: int) -> int:
    """Return the number of blocks needed to hold ``num_values`` values."""
    return max(1, math.ceil(num_values / VALUES_PER_BLOCK))


def build_filter(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over a column, with one row per non-empty block."""
    return df.groupBy(_block_index(column, num_blocks)).agg(
        *[bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()]
    )


def probe_filter(
    df: DataFrame,
    column: str,
    bloom_filter: DataFrame,
    num_blocks: int,
    output_col: str,
) -> DataFrame:
    """Add a filter membership flag, with rare false positives and no false negatives."""
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(column).items()
    )
    return (
        df.select("*", _block_index(column, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, coalesce(all_bits_set, lit(False)).alias(output_col))
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks)).alias("block")


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a mask per word that sets two bits, each selected by six bits of a second hash."""
    second_hash = xxhash64(lit("bits"), column)

    def bit_mask(index: int) -> Column:
        position = shiftrightunsigned(second_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
