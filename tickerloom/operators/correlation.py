"""Find highly correlated return series without materializing all pairs.

The search uses locality-sensitive hashing (LSH). Correlation is the cosine similarity of centred
series, so correlated tickers usually lie on the same side of a random hyperplane (Charikar, 2002).
Histories differ in length, so signatures are computed over calendar windows short enough for any
long overlap to contain one. Only the signatures are joined, band by band. The series are then
joined once to the distinct candidate pairs to compute their exact correlation.

Signatures match only if both series cover nearly the same days. A series with gaps, such as a
thinly traded stock, is instead compared exactly with all others using masked block matrix products.
All series fall back to this when a common market factor produces too many candidates. That takes
quadratic time, but the blocks are written only once, and tasks emit only the qualifying pairs.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, size, struct

from tickerloom.execution import materialize, materialize_with_metrics
from tickerloom.operators.joins import lookup_join

# False negative rate per window for a pair exactly at the threshold.
_MISS_RATE = 0.01
# A pair can be less correlated within one window than over all its common days.
_WINDOW_CORRELATION_FACTOR = 0.95
# A series is regular if no window differs from the calendar on more than this fraction of days.
_MAX_GAP_SHARE = 0.08
# Tolerances for the block matrix products, which round differently from the exact check.
_ROUNDING_MARGIN = 1e-6
_SINGLE_PRECISION_MARGIN = 1e-3
# Each candidate pair moves two series, so LSH pays off only up to this many pairs per series.
_MAX_CLOSE_PAIRS = 16
# Maximum block size, as the number of series times the number of trading days.
_BLOCK_CELLS = 1 << 20
_STRIP_ROWS = 16
_PAIR_ARROW_SCHEMA = pa.schema(
    {
        "ticker_a": "string",
        "ticker_b": "string",
        "common_days": "int64",
        "correlation": "double",
    }
)
_PAIR_SCHEMA = (
    "ticker_a string, ticker_b string, common_days bigint, correlation double"
)
_MIN_BITS = 8
_SIGNATURE_WORDS = 4
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
_BUCKET_KEY = ("window", "band", "bucket")
_SEED = 7


def find_correlated_pairs(
    returns: DataFrame,
    min_correlation: float,
    min_common_days: int,
    tile_size: int = 1000,
) -> DataFrame:
    """Find nearly all pairs that reach `min_correlation` over at least `min_common_days`.

    There are no false positives, and `common_days` and `correlation` are exact. Buckets with more
    than `tile_size` signatures are split into tiles, so skew costs time but not memory or recall.
    """
    series = materialize(
        returns.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            expr(
                "collect_list(struct(unix_date(trade_date) AS day, daily_return)) AS points"
            )
        )
        .filter(size("points") >= min_common_days)
        .selectExpr("ticker", "points.day AS days", "points.daily_return AS returns")
        .filter("array_min(returns) < array_max(returns)")
    )
    calendar = _infer_trading_days(series)
    stride = max(min_common_days // 3, 1)
    series = series.withColumn("is_regular", _is_regular(calendar, 2 * stride))
    series, counts = materialize_with_metrics(
        series, regular="is_regular", irregular="NOT is_regular"
    )
    bits, bands = hashing_shape(
        counts["regular"], min_correlation, max(tile_size // 8, 1)
    )
    regular = series.filter("is_regular").drop("is_regular")

    def find_candidates(subset: DataFrame) -> DataFrame:
        signatures = materialize(
            _compute_signatures(subset, calendar, stride, bits, bands)
        )
        return _find_lsh_candidates(signatures, min_correlation, tile_size)

    def compare_in_blocks(is_hashed: Column, num_hashed: int) -> DataFrame:
        block_size = max(min(2 * tile_size, _BLOCK_CELLS // max(len(calendar), 1)), 1)
        flagged = series.withColumn("is_hashed", is_hashed)
        blocks = _pack_blocks(
            flagged, block_size, num_hashed, sum(counts.values()) - num_hashed
        )
        return _find_block_matches(blocks, min_correlation, min_common_days)

    # Sampling 1 in `step` series keeps 1 in `step**2` pairs. The sample only selects the strategy.
    step = max(math.isqrt(counts["regular"]) // 8, 1)
    sample_count = find_candidates(
        regular.filter(f"pmod(xxhash64(ticker), {step}) = 0")
    ).count()
    if sample_count * step**2 > _MAX_CLOSE_PAIRS * counts["regular"]:
        return compare_in_blocks(lit(False), 0)
    matches = _verify_candidates(
        find_candidates(regular), series, min_correlation, min_common_days
    )
    if counts["irregular"]:
        matches = matches.union(compare_in_blocks(col("is_regular"), counts["regular"]))
    return matches


def hashing_shape(
    num_tickers: int, min_correlation: float, bucket_size: int
) -> tuple[int, int]:
    """Return the bits per band for buckets near `bucket_size`, and the bands needed for recall."""
    bits = max(_MIN_BITS, math.ceil(math.log2(max(num_tickers, 1) / bucket_size)))
    collision_probability = (1 - _bit_mismatch_probability(min_correlation)) ** bits
    return bits, math.ceil(math.log(_MISS_RATE) / math.log1p(-collision_probability))


def _bit_mismatch_probability(correlation: float) -> float:
    """Return the probability that a hyperplane separates the windows of a pair at the threshold."""
    return math.acos(correlation * _WINDOW_CORRELATION_FACTOR) / math.pi


def _infer_trading_days(series: DataFrame) -> np.ndarray:
    """Return the days on which at least half of the series that span them have a return."""
    bounds = series.selectExpr(
        "array_min(days) AS first", "array_max(days) AS last", "days"
    )
    per_day = bounds.selectExpr("first", "last", "explode(days) AS day").groupBy("day")
    totals = map(expr, ("count(*)", "count_if(day = first)", "count_if(day = last)"))
    table = per_day.agg(*totals).toArrow().sort_by("day")
    days, traded, started, ended = (column.to_numpy() for column in table.columns)
    return days[2 * traded >= np.cumsum(started - ended) + ended]


def _is_regular(calendar: np.ndarray, window_size: int) -> Column:
    def matches_calendar(days: np.ndarray) -> bool:
        expected_days = calendar[(calendar >= days.min()) & (calendar <= days.max())]
        mismatches = calendar.searchsorted(np.setxor1d(days, expected_days))
        window_counts = mismatches.searchsorted(mismatches + window_size) - np.arange(
            len(mismatches)
        )
        return bool(window_counts.max(initial=0) <= _MAX_GAP_SHARE * window_size)

    @arrow_udf("boolean")
    def is_regular_udf(series: pa.Array) -> pa.Array:
        return pa.array(
            [matches_calendar(days.values.to_numpy()) for days in series], pa.bool_()
        )

    return is_regular_udf("days")


def _verify_candidates(
    candidates: DataFrame,
    series: DataFrame,
    min_correlation: float,
    min_common_days: int,
) -> DataFrame:
    """Compute exact correlations for the candidate pairs and keep those meeting both thresholds."""
    for side in "ab":
        side_columns = (
            col(name).alias(f"{name}_{side}") for name in ("ticker", "days", "returns")
        )
        candidates = lookup_join(
            candidates, series.select(*side_columns), f"ticker_{side}"
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                *batch.drop_columns(["ticker_a", "ticker_b"]).columns, strict=True
            )
            stats = np.array(
                [
                    _pearson(*(field.values.to_numpy() for field in pair))
                    for pair in pairs
                ]
            )
            days, correlations = stats.reshape(-1, 2).T
            scored = batch.select(["ticker_a", "ticker_b"])
            scored = scored.append_column(
                "common_days", pa.array(days.astype(np.int64))
            )
            scored = scored.append_column("correlation", pa.array(correlations))
            yield scored.filter(
                (days >= min_common_days) & (correlations >= min_correlation)
            )

    return candidates.select(
        "ticker_a", "ticker_b", "days_a", "returns_a", "days_b", "returns_b"
    ).mapInArrow(verify_batches, _PAIR_SCHEMA)


def _pack_blocks(
    series: DataFrame, block_size: int, num_hashed: int, num_unhashed: int
) -> DataFrame:
    """Pack the series into one row per `block`, with `is_hashed` series in separate blocks.

    A block holds its `tickers`, the `calendar` of their days, a ticker-by-day `traded` bitmap,
    and the `returns` for the set bits.
    """

    def pack_block(group: pa.Table) -> pa.Table:
        days, returns = (group[name].combine_chunks() for name in ("days", "returns"))
        calendar, day_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
        ticker_idx = days.value_parent_indices().to_numpy()
        traded = np.zeros((len(group), len(calendar)), bool)
        matrix = np.zeros(traded.shape)
        traded[ticker_idx, day_idx], matrix[ticker_idx, day_idx] = (
            True,
            returns.flatten().to_numpy(),
        )
        block = {
            **{name: group[name][0].as_py() for name in ("is_hashed", "block")},
            "tickers": group["ticker"].to_pylist(),
            "calendar": calendar.tolist(),
            "traded": np.packbits(traded).tobytes(),
            "returns": matrix[traded].tobytes(),
        }
        return pa.Table.from_pylist([block])

    unhashed_blocks, hashed_blocks = (
        max(math.ceil(count / block_size), 1) for count in (num_unhashed, num_hashed)
    )
    ticker_hash = "xxhash64(ticker)"
    block_id = expr(
        f"if(is_hashed, {unhashed_blocks} + pmod({ticker_hash}, {hashed_blocks}), pmod({ticker_hash}, {unhashed_blocks}))"
    )
    schema = """
        is_hashed boolean, block long, tickers array<string>, calendar array<long>,
        traded binary, returns binary
    """
    assigned = series.select(
        "is_hashed", block_id.alias("block"), "ticker", "days", "returns"
    )
    return materialize(
        assigned.groupBy("is_hashed", "block").applyInArrow(pack_block, schema)
    )


class _Block(NamedTuple):
    """Matrices with a row per ticker and a column per day. Returns are NaN where not `traded`."""

    tickers: list[str]
    traded: np.ndarray
    returns: np.ndarray


def _unpack_block(block: pa.StructScalar, days: np.ndarray) -> _Block:
    """Unpack a row from `_pack_blocks`, keeping only the given `days` of its calendar."""
    tickers = block["tickers"].as_py()
    calendar = block["calendar"].values.to_numpy()
    bits = np.frombuffer(block["traded"].as_buffer(), np.uint8)
    traded = np.unpackbits(bits, count=len(tickers) * len(calendar)).view(bool)
    returns = np.full(traded.shape, np.nan)
    returns[traded] = np.frombuffer(block["returns"].as_buffer())
    matrices = (flat.reshape(len(tickers), -1) for flat in (traded, returns))
    return _Block(
        tickers, *(matrix.take(calendar.searchsorted(days), 1) for matrix in matrices)
    )


def _find_block_matches(
    blocks: DataFrame, min_correlation: float, min_common_days: int
) -> DataFrame:
    """Find all qualifying pairs and their exact correlations, except pairs of two hashed series."""

    def compare_blocks(
        left: pa.StructScalar, right: pa.StructScalar
    ) -> Iterator[pa.RecordBatch]:
        days = np.intersect1d(
            *(block["calendar"].values.to_numpy() for block in (left, right))
        )
        if len(days) < max(min_common_days, 2):
            return
        x = _unpack_block(left, days)
        y = _unpack_block(right, days)
        is_candidate = _prefilter_by_correlation_bound(
            x.returns, y.returns, min_correlation, min_common_days
        )
        is_candidate = (
            np.triu(is_candidate, 1)
            if left["block"] == right["block"]
            else is_candidate
        )
        candidate_rows = np.flatnonzero(is_candidate.any(1))
        for start in range(0, len(candidate_rows), _STRIP_ROWS):
            rows = candidate_rows[start : start + _STRIP_ROWS]
            columns = np.flatnonzero(is_candidate[rows].any(0))
            is_match = is_candidate[np.ix_(rows, columns)] & _masked_matches(
                x.returns[rows], y.returns[columns], min_correlation, min_common_days
            )
            matches = []
            for row, column in np.argwhere(is_match):
                a, b = rows[row], columns[column]
                both_traded = x.traded[a] & y.traded[b]
                correlation = _correlation(
                    x.returns[a, both_traded], y.returns[b, both_traded]
                )
                if correlation >= min_correlation:
                    matches.append(
                        (
                            *sorted([x.tickers[a], y.tickers[b]]),
                            both_traded.sum(),
                            correlation,
                        )
                    )
            if matches:
                yield pa.record_batch(
                    list(zip(*matches, strict=True)), _PAIR_ARROW_SCHEMA
                )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                yield from compare_blocks(left, right)

    # Cartesian product tasks read both sides from the files, so no block is shuffled or broadcast.
    left_blocks = blocks.filter("NOT is_hashed").select(struct("*").alias("low"))
    right_blocks = blocks.select(struct("*").alias("high")).hint("shuffle_replicate_nl")
    return left_blocks.join(right_blocks, expr("low.block <= high.block")).mapInArrow(
        compare_batches, _PAIR_SCHEMA
    )


def _prefilter_by_correlation_bound(
    x: np.ndarray, y: np.ndarray, min_correlation: float, min_common_days: int
) -> np.ndarray:
    """Return a mask over row pairs of `x` and `y`, false only if they cannot reach the threshold.

    Centre and normalize both rows. Let L be a row's sum of squares on the days missing from the
    other, and g its days in excess of `min_common_days`, as a fraction of that minimum. On the
    common days its sum of squared deviations is at least 1 - (1 + g) L, and recentring adds at most
    the mean of both g L terms to the dot product. The bound is linear in L, so a single matrix
    multiplication tests all pairs.
    """

    def compute_bound_terms(
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.isfinite(rows)
        num_days = mask.sum(1, keepdims=True)
        rows = np.where(mask, rows, 0)
        # Scaling by a power of two prevents overflow in the squares without adding rounding error.
        rows *= np.ldexp(1.0, -np.frexp(np.abs(rows).max(1, keepdims=True))[1])
        rows -= rows.sum(1, keepdims=True) / num_days
        rows *= mask
        unit = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
        excess_ratio = np.maximum(num_days / max(min_common_days, 1) - 1, 0).astype(
            np.float32
        )
        return (
            unit,
            (max(min_correlation, 0) * (1 + excess_ratio) + excess_ratio / 2) * unit**2,
            ~mask,
        )

    with np.errstate(all="ignore"):
        (unit_x, slack_x, missing_x), (unit_y, slack_y, missing_y) = (
            compute_bound_terms(x),
            compute_bound_terms(y),
        )
        bound = (
            np.hstack([unit_x, slack_x, missing_x])
            @ np.hstack([unit_y, missing_y, slack_y]).T
        )
    return ~(bound < min_correlation - _SINGLE_PRECISION_MARGIN)


def _masked_matches(
    x: np.ndarray, y: np.ndarray, min_correlation: float, min_common_days: int
) -> np.ndarray:
    """Return a mask of the row pairs of `x` and `y` that qualify, allowing for rounding error."""
    mask_x = np.isfinite(x) * 1.0
    mask_y = np.isfinite(y.T) * 1.0
    x = np.where(mask_x, x, 0)
    y = np.where(mask_y, y.T, 0)
    with np.errstate(all="ignore"):
        n = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        squares_x = n * (x**2 @ mask_y)
        squares_y = n * (mask_x @ y**2)
        scaled_var_x = squares_x - sum_x**2
        scaled_var_y = squares_y - sum_y**2
        correlation = (n * (x @ y) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
        is_unstable = (
            np.minimum(scaled_var_x / squares_x, scaled_var_y / squares_y)
            < _ROUNDING_MARGIN
        )
    is_candidate = is_unstable | (correlation >= min_correlation - _ROUNDING_MARGIN)
    return is_candidate & (n >= min_common_days)


def _compute_signatures(
    series: DataFrame, calendar: np.ndarray, stride: int, bits: int, bands: int
) -> DataFrame:
    """Compute each ticker's LSH `signature` and `buckets` per `window` (two strides) it trades in."""
    rng = np.random.default_rng(_SEED)
    hyperplanes = rng.normal(size=(2 * stride, _SIGNATURE_BITS + bands * bits))
    num_windows = max(math.ceil(len(calendar) / stride) - 1, 1)

    def hash_series(
        days: np.ndarray, returns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        aligned = np.full((num_windows + 1) * stride, np.nan)
        in_calendar = np.isin(days, calendar)
        aligned[calendar.searchsorted(days[in_calendar])] = returns[in_calendar]
        windows = np.lib.stride_tricks.sliding_window_view(aligned, 2 * stride)[
            ::stride
        ]
        window_ids = np.flatnonzero(
            np.fmin.reduce(windows, 1) < np.fmax.reduce(windows, 1)
        )
        centred = windows[window_ids] - np.nanmean(
            windows[window_ids], 1, keepdims=True
        )
        return window_ids, np.nan_to_num(centred) @ hyperplanes > 0

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ticker, days, returns in zip(*batch.columns, strict=True):
                window_ids, hash_bits = hash_series(
                    days.values.to_numpy(), returns.values.to_numpy()
                )
                words = np.packbits(hash_bits[:, :_SIGNATURE_BITS], 1).view(np.int64)
                buckets = hash_bits[:, _SIGNATURE_BITS:].reshape(
                    -1, bands, bits
                ) @ 2 ** np.arange(bits)
                list_arrays = (
                    pa.array(list(rows), pa.list_(pa.int64()))
                    for rows in (words, buckets)
                )
                columns = [pa.repeat(ticker, len(window_ids)), window_ids, *list_arrays]
                yield pa.record_batch(
                    columns, ["ticker", "window", "signature", "buckets"]
                )

    schema = "ticker string, window long, signature array<long>, buckets array<long>"
    return series.mapInArrow(hash_batches, schema)


def _find_lsh_candidates(
    signatures: DataFrame, min_correlation: float, tile_size: int
) -> DataFrame:
    """Find distinct pairs that share a bucket and whose signatures are close in Hamming distance."""
    members = signatures.selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (band, bucket)"
    )
    bucket_sizes = members.groupBy(*_BUCKET_KEY).count().filter("count > 1")
    num_tiles = f"ceil(count / {tile_size:d})"
    tiled = lookup_join(members, bucket_sizes, _BUCKET_KEY).selectExpr(
        *_BUCKET_KEY,
        f"pmod(xxhash64(ticker), {num_tiles})",
        f"explode(sequence(0, {num_tiles} - 1))",
        "ticker",
        "signature",
    )
    left = tiled.toDF(*_BUCKET_KEY, "tile_a", "tile_b", "ticker_a", "a")
    right = tiled.toDF(*_BUCKET_KEY, "tile_b", "tile_a", "ticker_b", "b")
    distance = " + ".join(
        f"bit_count(a[{n}] ^ b[{n}])" for n in range(_SIGNATURE_WORDS)
    )
    expected = _SIGNATURE_BITS * _bit_mismatch_probability(min_correlation)
    return (
        left.join(right, [*_BUCKET_KEY, "tile_a", "tile_b"])
        .filter(
            f"ticker_a < ticker_b AND {distance} <= {expected + 3 * math.sqrt(expected):.0f}"
        )
        .select("ticker_a", "ticker_b")
        .distinct()
    )


def _pearson(
    x_days: np.ndarray, x: np.ndarray, y_days: np.ndarray, y: np.ndarray
) -> tuple[int, float]:
    """Return the number of common days and the correlation over them (NaN if a side is constant)."""
    common_days, x_idx, y_idx = np.intersect1d(
        x_days, y_days, True, return_indices=True
    )
    return len(common_days), _correlation(x[x_idx], y[y_idx])


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    if not len(x) or x.min() == x.max() or y.min() == y.max():
        return math.nan
    x, y = x - x.mean(), y - y.mean()
    return min(x @ y / (np.linalg.norm(x) * np.linalg.norm(y)), 1.0)
