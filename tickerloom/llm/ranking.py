"""Exact global ranking using parallel sorting by regular sampling (Shi, Schaeffer, 1992).

Each partition is sorted locally and sampled at regular intervals, and splitters are chosen at
regular intervals from the sorted samples. Unlike random sampling, this bounds the size of the
segment between two splitters for any data distribution. Rows are then shuffled by segment and the
sorted runs are merged. A row's rank is its segment's offset plus its position within the segment.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    lpad,
    monotonically_increasing_id,
    struct,
    unhex,
)

from tickerloom.execution import materialize
from tickerloom.llm.batches import sizes_to_offsets

# monotonically_increasing_id() stores the row's position in its partition in the low 33 bits.
_POSITIONS_PER_RUN = 1 << 33


def with_ranks(
    df: DataFrame,
    order_by: Sequence[Column],
    limit: int | None = None,
    segment_rows: int = 1_000_000,
    max_samples: int = 100_000,
) -> DataFrame:
    """Add a 1-based `rank` column, ordering ascending by non-null 64-bit integer columns.

    Intended for narrow rows. Rows that tie on all `order_by` columns get consecutive ranks. Empty
    input returns an empty result.

    Args:
        limit: Ranks above this value are null. Segments entirely beyond it are not shuffled.
        segment_rows: Target rows per segment. The largest segment is at most about twice this size.
        max_samples: Maximum samples to collect to the driver. Larger sets are ranked recursively.
    """
    key = concat(*map(_encode_sort_key, order_by)).alias("key")
    keyed_df = df.drop("rank").select(key, struct("*").alias("row"))
    return _rank_by_key(keyed_df, limit, segment_rows, max_samples).select(
        "row.*", "rank"
    )


def assign_segments(
    keyed_df: DataFrame, segment_rows: int, max_samples: int
) -> DataFrame:
    """Sort each partition by the fixed-width binary `key` and add a `segment` column."""
    # Append a unique row id as a tiebreaker so duplicate keys can be split across segments.
    sorted_df = keyed_df.sortWithinPartitions("key").withColumn(
        "place", monotonically_increasing_id()
    )
    runs_df = materialize(
        sorted_df.withColumn("key", concat("key", _encode_sort_key(col("place"))))
    )
    run_position = col("place") % _POSITIONS_PER_RUN
    row_count, run_count = runs_df.agg(count("*"), count_if(run_position == 0)).first()

    parallelism = keyed_df.sparkSession.sparkContext.defaultParallelism
    segment_size = min(math.ceil(row_count / parallelism), segment_rows)
    stride = max(segment_size // max(run_count, 1), 2)
    samples_df = runs_df.filter((run_position + 1) % stride == 0).select("key")
    splitter_stride = max(segment_size // stride, 1)
    if row_count // stride <= max_samples:
        splitters = np.sort(_extract_keys(samples_df.toArrow()))[
            splitter_stride - 1 :: splitter_stride
        ]
    else:
        ranked_df = _rank_by_key(samples_df, None, segment_rows, max_samples)
        splitters_df = ranked_df.filter(col("rank") % splitter_stride == 0)
        splitters = np.sort(_extract_keys(splitters_df.toArrow()))
    splitters_bc = keyed_df.sparkSession.sparkContext.broadcast(splitters)

    def add_segment_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "segment",
                pa.array(splitters_bc.value.searchsorted(_extract_keys(batch))),
            )

    df = runs_df.drop("place")
    return df.mapInArrow(
        add_segment_ids, df.withColumn("segment", lit(0).cast("long")).schema
    )


def _rank_by_key(
    keyed_df: DataFrame, limit: int | None, segment_rows: int, max_samples: int
) -> DataFrame:
    segmented_df = assign_segments(keyed_df, segment_rows, max_samples)
    counts = dict(segmented_df.groupBy("segment").count().collect())
    offsets = sizes_to_offsets(
        [counts.get(segment, 0) for segment in range(max(counts, default=0) + 1)]
    )
    max_rank = offsets[-1] if limit is None else limit
    segment_cutoff = int(np.count_nonzero(offsets[:-1] < max_rank))

    def rank_segment(table: pa.Table) -> pa.Table:
        # NumPy's stable sort of byte strings detects presorted runs and merges them.
        merged = table.take(np.argsort(_extract_keys(table), kind="stable"))
        ranks = offsets[table["segment"][0].as_py()] + np.arange(1, len(merged) + 1)
        return merged.append_column("rank", pa.array(ranks, mask=ranks > max_rank))

    unranked_df = segmented_df.filter(col("segment") >= segment_cutoff).withColumn(
        "rank", lit(None).cast("long")
    )
    shuffled_df = segmented_df.filter(col("segment") < segment_cutoff).repartition(
        max(segment_cutoff, 1), "segment"
    )
    return (
        shuffled_df.groupBy("segment")
        .applyInArrow(rank_segment, unranked_df.schema)
        .union(unranked_df)
    )


def _encode_sort_key(number: Column) -> Column:
    """Encode a signed integer as an order-preserving 8-byte key."""
    return unhex(lpad(F.hex(number.cast("long").bitwiseXOR(-(1 << 63))), 16, "0"))


def _extract_keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["key"].to_numpy(zero_copy_only=False).astype(bytes)
