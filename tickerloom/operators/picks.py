"""Top-k selection and deduplication by key.

Spark plans a filter on `row_number` as a window group limit that also runs before the shuffle.
Each task therefore emits at most `k` rows per key, so a heavily skewed key costs no more than any
other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, xxhash64

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows per key sorted by `order_by`, with a 1-based rank in `rank_col`."""
    # With the raw keys, Spark would reuse the partitioning of an upstream join on them and skip the
    # pre-shuffle limit. The hash comes first because sorts compare 8-byte prefixes cheaply.
    window = Window.partitionBy(xxhash64(*keys), struct(*keys))
    return df.withColumn(rank_col, row_number().over(window.orderBy(*order_by))).filter(
        col(rank_col) <= k
    )


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key, sorted by `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def last_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the last row per key, sorted by `order_by`."""
    return first_per_key(df, keys, [desc(column) for column in order_by])
