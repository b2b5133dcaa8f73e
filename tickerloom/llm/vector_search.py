"""Exact top-k inner product search on a pivot-distance index (based on Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. By the triangle
inequality, a query at distance `d` from the pivot is at least `|d - r|` away from a vector at
distance `r`. This gives an upper bound on the scores in a distance range, and the range is pruned
if the bound is below the query's current k-th best score. Pruning applies to a cell's *shells*
during query routing and to finer *annuli* within a task. Pivot selection therefore affects how
much is pruned, but never the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    floor,
    forall,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.execution import materialize
from tickerloom.llm.batches import offsets_to_segment_ids, find_run_boundaries
from tickerloom.llm.corpus import hash_to_unit_interval
from tickerloom.operators.picks import top_per_key

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_SEGMENT_KEY = ("pivot", "shell", "segment")
_MAX_SHELLS = 32
_ANNULI_PER_SEGMENT = 16
# Maximum query blocks per segment replica, which spreads a hot segment across tasks.
_BLOCKS_PER_COPY = 256
_QUERY_BATCH_SIZE = 64
_KMEANS_STEPS = 8

# Upper bounds are padded by this fraction of the squared norms, well above any rounding error.
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index of integer vectors.

    Attributes:
        pivots: The pivot vectors, one row per cell.
        shells: One row per `pivot` and `shell`, with its `inner` and `outer` radius, maximum vector
            norm (`longest`) and number of `segments`. Large cells are split into up to 32
            equal-sized shells.
        segments: One row per `pivot`, `shell` and `segment`, with `members` sorted by distance. An
            oversized shell is split into multiple segments, even if its vectors are identical.
    """

    pivots: np.ndarray
    shells: pa.Table
    segments: DataFrame


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any is null, NaN or infinite.

    The job fails if a scaled component overflows 64 bits.
    """
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    fits_int64 = forall(doubles, lambda x: F.abs(x * scale) < 2.0**63)
    overflow_error = raise_error(f"A component times {scale} does not fit 64 bits")
    quantized = when(
        fits_int64, transform(doubles, lambda x: floor(x * scale))
    ).otherwise(overflow_error)
    return when(is_finite, quantized)


def build_index(
    vectors: DataFrame,
    sample_size: int = 16_384,
    max_pivots: int = 1024,
    segment_bytes: int = 16 << 20,
) -> PivotIndex:
    """Build an index from rows of `vec_id` and `vector`, an array of integers.

    Rows with a null id, vector or component are dropped, and duplicate rows are indexed once.
    Shorter vectors are zero-padded. Empty input produces an empty index.

    Args:
        sample_size: Maximum number of vectors collected to fit the pivots with k-means.
        segment_bytes: Approximate limit on the index data a task holds in memory at once.
    """
    vectors = _filter_valid_vectors(vectors, "vec_id")
    count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    sample = vectors.filter(
        hash_to_unit_interval("vec_id") * count < sample_size
    ).limit(sample_size)
    points = _to_matrix(sample.toArrow()["vector"].combine_chunks(), dim or 0).astype(
        float
    )
    pivots = _fit_pivots(points, min(math.isqrt(count) // 4 + 1, max_pivots))

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
            distances = _compute_distances(matrix, pivots)
            index_columns = [
                distances.argmin(1),
                distances.min(1),
                np.linalg.norm(matrix, axis=1),
            ]
            names = [*batch.schema.names, "pivot", "distance", "length"]
            yield pa.record_batch([*batch.columns, *index_columns], names)

    schema = (
        "vec_id long, vector array<long>, pivot long, distance double, length double"
    )
    with_pivot = materialize(vectors.mapInArrow(assign_pivots, schema))
    segment_size = segment_bytes // (8 * pivots.shape[1] + 16) + 1
    num_segments = ceil(F.count("*") / segment_size)
    quantiles = percentile_approx(
        "distance", [n / _MAX_SHELLS for n in range(1, _MAX_SHELLS)]
    )
    cells = with_pivot.groupBy("pivot").agg(
        quantiles.alias("quantiles"),
        least(num_segments, lit(_MAX_SHELLS)).alias("shells"),
    )
    shell = expr(
        f"size(filter(quantiles, bound -> bound < distance)) * shells DIV {_MAX_SHELLS}"
    )
    with_shell = with_pivot.join(broadcast(materialize(cells)), "pivot").withColumn(
        "shell", shell
    )
    shells = with_shell.groupBy("pivot", "shell").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("length").alias("longest"),
        num_segments.alias("segments"),
    )
    shells = materialize(shells)
    segments = (
        with_shell.join(broadcast(shells), ["pivot", "shell"])
        .groupBy(
            "pivot", "shell", pmod(xxhash64("vec_id"), "segments").alias("segment")
        )
        .agg(
            sort_array(collect_set(struct("distance", "vec_id", "vector"))).alias(
                "members"
            )
        )
    )
    return PivotIndex(pivots, shells.toArrow(), materialize(segments))


def search(
    index: PivotIndex, queries: DataFrame, k: int = 10, block_size: int = 512
) -> DataFrame:
    """Find the top `k` vectors by inner product for each row of `query_id` and `vector`.

    The first pass searches one segment of each query's nearest cell to get a score threshold
    (`floor`). The second routes the query only to shells that could reach that threshold. Queries
    are streamed against each segment in blocks and are never collected to the driver.

    A query never matches the vector with the same id. Invalid and duplicate queries are handled as
    in `build_index`. Ties are broken by the smaller `vec_id`, and a query returns fewer than `k`
    rows if there are too few vectors. The result is empty if there are no queries or no vectors.
    Scores are exact: a computed score that overflows 64 bits fails the job with an OverflowError
    instead of being ranked incorrectly.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = materialize(queries)
    copies = queries.count() // (block_size * _BLOCKS_PER_COPY) + 1

    def find_top_k(df: DataFrame, at_home: bool) -> DataFrame:
        candidates = _probe(
            index, _route_queries(index, df, at_home), copies, block_size, k
        )
        return top_per_key(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )

    first_pass = find_top_k(queries.withColumn("floor", lit(_LOWEST)), at_home=True)
    thresholds = first_pass.filter(col("rank") == k).select("query_id", "score")
    with_threshold = queries.join(thresholds, "query_id", "left").select(
        "query_id", "vector", coalesce("score", lit(_LOWEST)).alias("floor")
    )
    return find_top_k(materialize(with_threshold), at_home=False).select(
        "query_id", "rank", "vec_id", "score"
    )


def compute_score_upper_bounds(
    queries: np.ndarray,
    pivot_distances: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on the score of each query (row) in each annulus (column).

    The bound follows from 2 q.x = |q|^2 + |x|^2 - |q - x|^2 and the minimum possible distance.
    """
    min_distances = np.maximum(
        np.maximum(pivot_distances - outer_radii, inner_radii - pivot_distances), 0
    )
    query_norms = np.linalg.norm(queries.astype(float), axis=1, keepdims=True)
    upper_bounds = np.minimum(
        (query_norms**2 + max_norms**2 - min_distances**2) / 2, query_norms * max_norms
    )
    return np.maximum(
        upper_bounds
        + _ROUNDING_MARGIN * (query_norms + max_norms + pivot_distances) ** 2,
        _LOWEST,
    )


def search_segment(
    members: pa.StructArray, query_block: pa.StructArray, pivot: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top `k` matches in a segment that meet its score threshold (`floor`).

    Each query visits annuli in descending order of upper bound and stops at the first bound below
    its threshold. The threshold increases as better matches are found.
    """
    vec_ids = members.field("vec_id").to_numpy()
    query_ids = query_block.field("query_id").to_numpy()
    vectors, queries = (
        _to_matrix(array.field("vector"), len(pivot))
        for array in (members, query_block)
    )
    annulus_size = math.ceil(len(vec_ids) / _ANNULI_PER_SEGMENT)
    starts = np.arange(0, len(vec_ids), annulus_size)
    radii = members.field("distance").to_numpy()
    max_norms = np.maximum.reduceat(
        np.linalg.norm(vectors.astype(float), axis=1), starts
    )
    pivot_distances = _compute_distances(queries.astype(float), pivot[None])
    upper_bounds = compute_score_upper_bounds(
        queries,
        pivot_distances,
        radii[starts],
        np.maximum.reduceat(radii, starts),
        max_norms,
    )

    # Running top-k scores per query. Column 0 holds the current threshold.
    top_scores = np.repeat(query_block.field("floor").to_numpy()[:, None], k, 1)
    hits = [np.zeros((3, 0), np.int64)]
    for next_annuli in np.argsort(-upper_bounds, 1).T:
        is_active = (
            upper_bounds[np.arange(len(queries)), next_annuli] >= top_scores[:, 0]
        )
        if not is_active.any():
            break
        for annulus in np.unique(next_annuli[is_active]):
            query_indices = np.flatnonzero(is_active & (next_annuli == annulus))
            annulus_slice = slice(starts[annulus], starts[annulus] + annulus_size)
            is_not_self = query_ids[query_indices, None] != vec_ids[annulus_slice]
            scores = np.where(
                is_not_self,
                _inner_products(queries[query_indices], vectors[annulus_slice]),
                _LOWEST,
            )
            top_scores[query_indices] = np.partition(
                np.hstack([top_scores[query_indices], scores]), -k
            )[:, -k:]
            rows, columns = np.nonzero(
                is_not_self & (scores >= top_scores[query_indices, :1])
            )
            hits.append(
                [
                    query_ids[query_indices[rows]],
                    vec_ids[annulus_slice][columns],
                    scores[rows, columns],
                ]
            )

    candidates = np.hstack(hits)
    candidates = candidates[
        :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
    ]
    query_offsets = find_run_boundaries(candidates[0])
    is_top_k = (
        np.arange(candidates.shape[1])
        - query_offsets[offsets_to_segment_ids(query_offsets)]
        < k
    )
    return pa.record_batch(
        list(candidates[:, is_top_k]), ["query_id", "vec_id", "score"]
    )


def _route_queries(index: PivotIndex, queries: DataFrame, at_home: bool) -> DataFrame:
    """Return one row per query and segment to search.

    With `at_home`, pick one segment from the shell with the highest upper bound in the query's
    nearest cell. Otherwise, pick every segment that could reach the query's score threshold.
    """
    shells = {name: index.shells[name].to_numpy() for name in index.shells.schema.names}
    pivots = index.pivots
    shell_stats = (shells["inner"], shells["outer"], shells["longest"])

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(_QUERY_BATCH_SIZE):
                matrix = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
                distances = _compute_distances(matrix, pivots)[:, shells["pivot"]]
                upper_bounds = compute_score_upper_bounds(
                    matrix, distances, *shell_stats
                )
                if at_home:
                    upper_bounds[
                        distances > distances.min(1, keepdims=True, initial=np.inf)
                    ] = -np.inf
                    is_selected = upper_bounds == upper_bounds.max(
                        1, keepdims=True, initial=-np.inf
                    )
                    is_selected &= is_selected.cumsum(1) == 1
                else:
                    is_selected = upper_bounds >= batch["floor"].to_numpy()[:, None]
                query_indices, shell_indices = np.nonzero(is_selected)
                routed = batch.take(query_indices)
                for name in ("pivot", "shell", "segments"):
                    routed = routed.append_column(name, shells[name][shell_indices])
                yield routed

    schema = "query_id long, vector array<long>, floor long, pivot long, shell long, segments long"
    segment_expr = (
        "pmod(hash(query_id), segments)"
        if at_home
        else "explode(sequence(0, segments - 1))"
    )
    return queries.mapInArrow(route_batches, schema).withColumn(
        "segment", expr(segment_expr)
    )


def _probe(
    index: PivotIndex, routed: DataFrame, copies: int, block_size: int, k: int
) -> DataFrame:
    """Search each segment with the queries routed to it.

    Each segment replica is sorted ahead of its queries, so it is sent to Python only once.
    """
    pivots = index.pivots

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = pivot = None
        for batch in batches:
            is_segment = batch["query"].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise(find_run_boundaries(is_segment)):
                if is_segment[start]:
                    members = batch["members"][end - 1]
                    pivot = batch["pivot"][end - 1].as_py()
                    continue
                for block_start in range(start, end, block_size):
                    query_block = batch["query"][
                        block_start : min(block_start + block_size, end)
                    ]
                    yield search_segment(members.values, query_block, pivots[pivot], k)

    salted_queries = routed.selectExpr(
        *_SEGMENT_KEY,
        f"pmod(xxhash64(query_id), {copies}) AS copy",
        "struct(query_id, vector, floor) AS query",
    )
    segment_replicas = index.segments.withColumn(
        "copy", expr(f"explode(sequence(0L, {copies - 1}))")
    )
    combined = segment_replicas.unionByName(
        salted_queries, allowMissingColumns=True
    ).repartition(*_SEGMENT_KEY, "copy")
    combined = combined.sortWithinPartitions(*_SEGMENT_KEY, "copy", isnull("members"))
    schema = "query_id long, vec_id long, score long"
    return combined.select("members", "query", "pivot").mapInArrow(
        probe_partition, schema
    )


def _filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    df = df.select(col(key).cast("long"), col("vector").cast("array<long>"))
    return df.dropna().filter(forall("vector", lambda x: x.isNotNull()))


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to `dim`.

    Truncating a query is safe because its extra components would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products.

    Uses float64 for speed when no sum can exceed 2 ** 53, and Python integers otherwise.
    """
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    products = left.astype(object) @ right.T.astype(object)
    if products.min() < _LOWEST or products.max() > _HIGHEST:
        raise OverflowError(
            "An inner product does not fit 64 bits; quantize at a smaller scale"
        )
    return products.astype(np.int64)


def _fit_pivots(points: np.ndarray, count: int) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    unique_points = np.unique(points, axis=0)
    pivots = np.random.default_rng(0).permutation(unique_points)[:count]
    for _ in range(_KMEANS_STEPS):
        labels = _compute_distances(unique_points, pivots).argmin(1)
        pivots = np.array(
            [unique_points[labels == cell].mean(0) for cell in np.unique(labels)]
        )
    return pivots
