"""Join helpers for handling skewed keys and avoiding unnecessary shuffles of wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickerloom.execution import materialize, get_max_broadcast_rows, with_column_once
from tickerloom.operators.bloom import compute_num_blocks, build_filter, probe_filter
from tickerloom.session import configure

# Caps the Bloom filter at 64 MB. False positive rate: 0.1% at 30 million keys, 30% at 130 million.
_MAX_FILTER_BLOCKS = 1 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts the lookup table if it is below the session's size threshold. Otherwise it
    shuffles both sides and splits skewed partitions across multiple tasks.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(prepare_for_skew_join(lookup_df, keys[0]), keys, how)


def prepare_for_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows, prepared so Spark can split skewed partitions when joining on `key`.

    Skew join optimization applies only when both sides come directly from a shuffle. A DataFrame
    just aggregated by the join key needs no further shuffle, which silently disables it. Replacing
    the key with a copy hides the existing partitioning, at the cost of one extra shuffle.
    """
    configure(df.sparkSession)
    return with_column_once(df, key, col(f"`{key}`"))


def prefiltered_join(wide_df: DataFrame, narrow_df: DataFrame, key: str) -> DataFrame:
    """Inner join wide rows to narrow rows, minimizing the shuffle of unmatched wide rows.

    If the narrow side's row count is small enough, it is broadcast and nothing is shuffled.
    Otherwise a size-capped Bloom filter of its keys filters the wide side during the scan, and only
    the remaining rows are shuffled for the exact join.
    """
    narrow_df = materialize(narrow_df)
    num_rows = narrow_df.count()
    if num_rows <= get_max_broadcast_rows(wide_df.sparkSession):
        return wide_df.join(broadcast(narrow_df), key)
    return _apply_bloom_filter(wide_df, narrow_df, key, num_rows).join(
        narrow_df.hint("shuffle_hash"), key
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Filter `df` to the keys in `keys_df` without shuffling it. May retain false positives."""
    if num_keys <= get_max_broadcast_rows(df.sparkSession):
        return df.join(broadcast(keys_df.select(key)), key, "left_semi")
    return _apply_bloom_filter(df, keys_df, key, num_keys)


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Add `maybe_present` by probing a broadcast Bloom filter of the keys in `keys_df`."""
    num_blocks = min(compute_num_blocks(num_keys), _MAX_FILTER_BLOCKS)
    return probe_filter(
        df, key, broadcast(build_filter(keys_df, key, num_blocks)), num_blocks
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    return (
        with_bloom_flag(df, keys_df, key, num_keys)
        .filter("maybe_present")
        .drop("maybe_present")
    )
