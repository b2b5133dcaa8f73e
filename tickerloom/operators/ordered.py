"""Skew-resistant window operations for groups of any size.

A standard window sends all rows of a key to one task. These operators first range-partition the
data into evenly sized blocks, so a hot key spans many blocks. They apply the window within each
block and then carry one value across each block boundary. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    max_by,
    spark_partition_id,
    struct,
)

from tickerloom.execution import materialize
from tickerloom.operators.joins import lookup_join

ColumnNames = Sequence[str]


def with_previous_values(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, value_cols: ColumnNames
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the key's preceding row (null for the first).

    `order_by` must be unique within each key.
    """
    return _lag_across_blocks(
        _assign_range_blocks(df, keys, order_by), keys, order_by, value_cols
    ).drop("_block")


def with_run_number(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, value_cols: ColumnNames
) -> DataFrame:
    """Add `previous` and `run`, a 1-based counter that increments whenever `value_cols` change."""
    lagged = _lag_across_blocks(
        _assign_range_blocks(df, keys, order_by), keys, order_by, value_cols
    )
    flagged = lagged.withColumn(
        "_starts", (~struct(*value_cols).eqNullSafe(col("previous"))).cast("int")
    )
    return _with_running_total(flagged, keys, order_by, "_starts", "run").drop(
        "_block", "_starts"
    )


def compute_value_ranks(df: DataFrame, keys: ColumnNames, value_col: str) -> DataFrame:
    """Count the rows `below`, equal to (`ties`) and `above` each distinct non-null value by key."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("ties"))
    )
    blocks = _assign_range_blocks(counts, keys, [value_col])
    totals = blocks.groupBy(*keys).agg(F.sum("ties").alias("_total"))
    cumulative_counts = _with_running_total(
        blocks, keys, [value_col], "ties", "_through"
    )
    return lookup_join(cumulative_counts, totals, keys).selectExpr(
        *keys,
        value_col,
        "_through - ties AS below",
        "ties",
        "_total - _through AS above",
    )


def compute_exact_medians(
    df: DataFrame, keys: ColumnNames, value_col: str
) -> DataFrame:
    """Compute the exact `median` per key.

    Avoids Spark's built-in aggregate, which would buffer all of a key's values in one task.
    """
    middle_values = compute_value_ranks(df, keys, value_col).filter(
        "abs(below - above) <= ties"
    )
    return middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def _assign_range_blocks(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_block`.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("_block", spark_partition_id()))


def _lag_across_blocks(
    blocks: DataFrame, keys: ColumnNames, order_by: ColumnNames, value_cols: ColumnNames
) -> DataFrame:
    value = struct(*value_cols)
    lagged = blocks.withColumn(
        "previous", lag(value).over(_within_block_window(keys, order_by))
    )
    last_in_block = max_by(value, struct(*order_by))
    with_carry = _with_carry(
        lagged, keys, last_in_block, lag("_summary").over(_cross_block_window(keys))
    )
    return with_carry.withColumn("previous", coalesce("previous", "_carry")).drop(
        "_carry"
    )


def _with_running_total(
    blocks: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    value_col: str,
    output_col: str,
) -> DataFrame:
    cumulative_window = _within_block_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_blocks = _cross_block_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_sums = blocks.withColumn(
        output_col, F.sum(value_col).over(cumulative_window)
    )
    with_carry = _with_carry(
        partial_sums, keys, F.sum(value_col), F.sum("_summary").over(preceding_blocks)
    )
    return with_carry.withColumn(
        output_col, expr(f"{output_col} + coalesce(_carry, 0)")
    ).drop("_carry")


def _with_carry(
    blocks: DataFrame, keys: ColumnNames, summary_expr: Column, carry_expr: Column
) -> DataFrame:
    """Add `_carry`, computed from the `_summary` values of the key's preceding blocks."""
    carry_values = (
        blocks.groupBy(*keys, "_block")
        .agg(summary_expr.alias("_summary"))
        .select(*keys, "_block", carry_expr.alias("_carry"))
        .filter("_carry IS NOT NULL")
    )
    # Only a block's first key can continue from earlier blocks, so the broadcast has at most one
    # row per block.
    return blocks.join(broadcast(carry_values), [*keys, "_block"], "left")


def _within_block_window(keys: ColumnNames, order_by: ColumnNames) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(*order_by)


def _cross_block_window(keys: ColumnNames) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_block")
