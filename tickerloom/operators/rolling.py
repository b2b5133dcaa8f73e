"""Rolling windows over a ticker's daily closes at a constant cost per row.

Spark recomputes a sliding frame for every row, so a 200-day frame costs 200 steps per row. These
operators compute the same values with lags and expanding frames, which cost one step per row.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    unix_date,
    when,
)


def with_moving_averages(closes: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add `average_<n>`, the mean of the last n closes, or null if fewer than n are available.

    Builds rolling sums of 10 closes, 100 closes and so on, then combines them according to the
    decimal digits of each window size. This avoids the precision loss of subtracting cumulative sums.
    """
    num_digits = len(str(max(window_sizes)))
    df = closes.withColumn("_sum_1", col("close"))
    for span in (10**power for power in range(num_digits - 1)):
        df = df.withColumn(f"_sum_{10 * span}", _sum_adjacent_spans([span] * 10))

    averages = []
    for size in window_sizes:
        spans = [
            10**power
            for power in range(num_digits)
            for _ in range(size // 10**power % 10)
        ]
        averages.append((_sum_adjacent_spans(spans) / size).alias(f"average_{size}"))
    return df.select(*closes.columns, *averages)


def with_trailing_range(
    closes: DataFrame, days: int, high_col: str, low_col: str
) -> DataFrame:
    """Add the maximum and minimum close over the `days` calendar days ending on each row's date.

    Dates are bucketed into blocks of `days` days, so a window covers the current block up to the
    row's offset and the previous block after that offset. Each row is also copied into the next
    block (`_shadow` = 1), so both parts can use an expanding frame from one end of a block.
    """
    epoch_day = unix_date("trade_date")
    block_window = Window.partitionBy("ticker", "_block")
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = block_window.orderBy("_offset")
    copied_close = when(col("_shadow") == 1, col("close"))
    return (
        closes.withColumn("_shadow", explode(lit([0, 1])))
        .withColumn("_block", floor(epoch_day / days) + col("_shadow"))
        .withColumn("_offset", pmod(epoch_day, days))
        .withColumns(
            {
                "_high": F.max(copied_close).over(suffix_window),
                "_low": F.min(copied_close).over(suffix_window),
            }
        )
        .filter("_shadow = 0")
        .select(
            *closes.columns,
            greatest("_high", F.max("close").over(prefix_window)).alias(high_col),
            least("_low", F.min("close").over(prefix_window)).alias(low_col),
        )
    )


def _sum_adjacent_spans(spans: Sequence[int]) -> Column:
    """Sum consecutive spans of the given lengths, counting back from the current row."""
    # Order by a plain column so that Spark reuses one sort across the windows.
    window = Window.partitionBy("ticker").orderBy("trade_date")
    partial_sums = (
        lag(f"_sum_{span}", sum(spans[:i])).over(window) for i, span in enumerate(spans)
    )
    return reduce(add, partial_sums)
