"""A distributed Bloom filter, stored as a table so that it need not fit on a single machine.

It is a split-block filter: a value hashes to one block of eight 64-bit words and sets one bit in
each. It is built with an aggregation and probed with an equi-join on the block number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_WORD_COLUMNS = tuple(f"word_{n}" for n in range(8))

BLOOM_SCHEMA = "block bigint, " + ", ".join(f"{word} bigint" for word in _WORD_COLUMNS)


def compute_num_blocks(num_values: int, bits_per_value: int = 16) -> int:
    """Return the block count for `num_values`. 16 bits each give about 0.1% false positives."""
    return num_values * bits_per_value // (64 * len(_WORD_COLUMNS)) + 1


def build_filter(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over `column`, with one row per non-empty block."""
    words = (
        expr(f"bit_or({_bit_mask_sql(column, word)}) AS {word}")
        for word in _WORD_COLUMNS
    )
    return df.groupBy(_block(column, num_blocks)).agg(*words)


def probe_filter(
    df: DataFrame, column: str, bloom: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `maybe_present`, which is false only for values that are definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"({word} & {_bit_mask_sql(column, word)}) != 0" for word in _WORD_COLUMNS
    )
    return (
        df.select("*", _block(column, num_blocks))
        .join(bloom, "block", "left")
        .selectExpr(*df.columns, f"coalesce({all_bits_set}, false) AS maybe_present")
    )


def _block(column: str, num_blocks: int) -> Column:
    return expr(f"pmod(xxhash64({column}), {num_blocks}L) AS block")


def _bit_mask_sql(column: str, word: str) -> str:
    return f"shiftleft(1L, int(xxhash64(xxhash64({column}), '{word}') & 63))"
