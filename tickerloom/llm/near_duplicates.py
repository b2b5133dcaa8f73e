"""Exact Jaccard self-join on word shingles, returning matching pairs or their connected components.

1. Texts with identical shingle sets are deduplicated to one representative.
2. The pigeonhole join in `neighbourhoods` groups the sets that could match.
3. Each member is compared with a neighbourhood centre. This connects most of a near-duplicate
   cluster, however large, with one comparison per member.
4. Members that remain unconnected are compared by Hamming distance in tiles of bounded size. Pairs
   that are already connected are skipped, since an edge between them cannot change a component.
   Large neighbourhoods also prune members that share too few shingles with all others combined.

Every candidate pair that passes the sketch filter is verified on the shingle sets. `jaccard_join`
returns every matching pair, so it omits step 3 and treats all members as unconnected in step 4.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    inline,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.execution import materialize
from tickerloom.llm.batches import limit_batch_bytes, sizes_to_offsets
from tickerloom.llm.corpus import select_texts, anti_join_keys
from tickerloom.llm.neighbourhoods import find_neighbourhoods, profile_sets
from tickerloom.llm.parity_sketches import Similarity, bit_sketch
from tickerloom.llm.shingles import filter_linkable_members
from tickerloom.operators.graph import connected_components
from tickerloom.operators.joins import prefiltered_join, lookup_join

_NEIGHBOURHOOD_KEYS = ["band", "centre"]
_TILE_KEYS = [*_NEIGHBOURHOOD_KEYS, "row", "column"]
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "sketches": pa.list_(
            pa.struct({"band": pa.int64(), "sketch": pa.list_(pa.int64())})
        ),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "has_more": pa.bool_()}
)
_LINKS_SCHEMA = pa.schema(dict.fromkeys(("a", "b", "n_shared", "n_union"), pa.int64()))

# Approximate maximum number of shingles represented on each side of a tile (16 MB of sketches).
_SKETCHED_PER_SLICE = 1 << 25
# The equivalent limit for tiles that also carry the full shingle sets.
_SHINGLES_PER_SLICE = 1 << 21
# Split a neighbourhood even if it fits in one tile, unless the slices would be too small.
_MIN_SLICES, _SMALL_SLICE = 8, 200


class JaccardJoin(NamedTuple):
    """All matching pairs in a corpus. Texts with identical shingle sets share one representative.

    Attributes:
        membership: Each row's `doc_id`, `n_shingles` and `representative` (minimum id for its set).
        links: Each matching pair of representatives, `a` < `b`, with `n_shared` and `n_union`.
    """

    membership: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_size: int = 500,
    hot_holders: int = 1000,
) -> JaccardJoin:
    """Find all matching pairs of distinct texts, with exact intersection and union sizes.

    Exact duplicates are never paired. However, n distinct near-duplicates of one text produce about
    n * n / 2 pairs, so use `near_duplicate_groups` if only the clusters are needed.

    A null or empty text is its own representative and has no matches. A row with a null `doc_id`
    has no representative or matches. Duplicate rows all appear in the membership and add no pairs.
    Empty input gives two empty results. See `near_duplicate_groups` for `tile_size` and
    `hot_holders`.
    """
    membership, members, sets = _build_neighbourhood_sets(
        documents, similarity, hot_holders
    )
    singletons = members.selectExpr("*", "doc_id AS component", "true AS is_out")
    full_sets = sets.select("doc_id", "size", "shingles", inline("sketches"))
    tiles = _tiles(
        _prune_large_neighbourhoods(singletons, sets, similarity),
        full_sets,
        tile_size,
        _SHINGLES_PER_SLICE,
    )
    return JaccardJoin(
        membership, materialize(_find_tile_edges(tiles, similarity).distinct())
    )


def count_links(join_result: JaccardJoin) -> DataFrame:
    """Return the membership with `n_links`, the number of other documents matching each row.

    Exact duplicates count as matches, but repeated rows count as one document. Rows without text
    or `doc_id` get 0.
    """
    documents = (
        join_result.membership.select("representative", "doc_id").dropna().distinct()
    )
    group_sizes = materialize(documents.groupBy("representative").count())
    symmetric_edges = join_result.links.select("a", "b").union(
        join_result.links.select("b", "a")
    )
    neighbour_counts = lookup_join(
        symmetric_edges, group_sizes.toDF("b", "count"), "b"
    ).select("a", "count")
    match_counts = (
        group_sizes.withColumn("count", col("count") - 1)
        .union(neighbour_counts)
        .where("count > 0")
    )
    totals = match_counts.groupBy("representative").agg(F.sum("count").alias("n_links"))
    with_counts = lookup_join(join_result.membership, totals, "representative", "left")
    return with_counts.select(*join_result.membership.columns, "n_links").fillna(
        0, "n_links"
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_size: int = 2000,
    partners_per_round: int = 64,
    hot_holders: int = 1000,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Null or empty texts have no shingles and match nothing. Duplicate rows get the same result.
    Rows with a null `doc_id` match nothing and have no component. Empty input returns an empty
    result. The last three arguments tune performance and never change the result.

    Args:
        tile_size: Approximate maximum number of members on each side of a tile.
        partners_per_round: Number of nearest candidates verified per member in the first round.
            Candidates that remain unconnected are verified in later rounds until none are left.
        hot_holders: Approximate skew threshold. A block key found in this many sets is spread over
            all tasks, and a text with this many duplicates has its keys shuffled only once.
    """
    membership, members, sets = _build_neighbourhood_sets(
        documents, similarity, hot_holders
    )
    sketches = sets.select("doc_id", "size", inline("sketches"))

    edges = _verify_pairs(
        _find_centre_candidates(members, sketches, similarity), sets, similarity
    )
    components = connected_components(edges)
    has_more = True
    while has_more:
        eligible = _prune_large_neighbourhoods(
            _with_components(members, components), sets, similarity
        )
        tiles = _tiles(eligible, sketches, tile_size, _SKETCHED_PER_SLICE)
        candidates = materialize(
            _find_tile_candidates(tiles, similarity, partners_per_round)
        )
        if candidates.isEmpty():
            break
        edges = _verify_pairs(candidates.select("a", "b").distinct(), sets, similarity)
        components = connected_components(components.union(edges))
        has_more = not candidates.where("has_more").isEmpty()
        partners_per_round *= 8

    nodes = membership.withColumnRenamed("representative", "node")
    return lookup_join(nodes, components, "node", "left").select(
        "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster from `near_duplicate_groups`.

    Rows with a null `doc_id` are kept, as are all rows that share a kept id. Empty input returns
    an empty result. Only texts that are candidates for removal are shuffled.
    """
    duplicates = near_duplicate_groups(documents, similarity).where(
        "doc_id != component_id"
    )
    return anti_join_keys(
        documents, col("doc_id").cast("long"), duplicates.select("doc_id")
    )


def _build_neighbourhood_sets(
    documents: DataFrame, similarity: Similarity, hot_holders: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's representative, the neighbourhood members, and their shingle sets."""
    texts = select_texts(documents)
    profiles = profile_sets(texts, similarity, hot_holders)
    can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialize(
        profiles.where(can_match)
        .groupBy("fingerprint", "tag", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    neighbourhoods = find_neighbourhoods(
        texts, profiles, representatives, similarity, hot_holders
    )
    members = _with_centres(materialize(neighbourhoods))
    sets = _compute_sketches(
        prefiltered_join(texts, members.select("doc_id").distinct(), "doc_id"),
        similarity,
    )

    duplicated_sets = representatives.where("copies > 1").selectExpr(
        "fingerprint", "doc_id AS original"
    )
    rows = profiles.withColumn("fingerprint", when(can_match, col("fingerprint")))
    membership = lookup_join(rows, duplicated_sets, "fingerprint", "left").select(
        "doc_id", "n_shingles", coalesce("original", "doc_id").alias("representative")
    )
    return membership, members, sets


def _with_centres(members: DataFrame) -> DataFrame:
    """Rekey neighbourhoods by `centre`, which merges those from the same near-duplicate cluster.

    Neighbourhoods with fewer than two members, or with no set in the band's own size range, are
    dropped because they cannot contain a match for that band.
    """
    centres = members.groupBy("band", "label").agg(
        expr("max_by(doc_id, struct(centrality, doc_id)) AS centre"),
        expr("count(*) > 1 AND max(n_shingles) >= pow(2, band - 1) AS can_link"),
    )
    member_centres = lookup_join(members, centres.where("can_link"), ["band", "label"])
    return materialize(member_centres.select(*_NEIGHBOURHOOD_KEYS, "doc_id").distinct())


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def build_row(doc_id: int, shingles: np.ndarray) -> dict:
        sketches = [
            (band, bit_sketch(shingles, band))
            for band in similarity.bands(len(shingles))
        ]
        values = doc_id, len(shingles), shingles.view(np.int64), sketches
        return dict(zip(_SETS_SCHEMA.names, values, strict=True))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            sets = similarity.shingle_sets(batch["text"])
            sets_by_id = dict(zip(batch["doc_id"].to_pylist(), sets, strict=True))
            yield pa.RecordBatch.from_pylist(
                [build_row(*item) for item in sets_by_id.items()], _SETS_SCHEMA
            )

    return materialize(
        texts.mapInArrow(sketch_batches, from_arrow_schema(_SETS_SCHEMA))
    )


def _find_centre_candidates(
    members: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each member `a` with the nearest centre `b` that passes the sketch filter."""
    pairs = members.where("doc_id != centre").select("doc_id", "band", "centre")
    centre_sketches = sketches.toDF("centre", "centre_size", "band", "centre_sketch")
    differing_bits = "zip_with(sketch, centre_sketch, (x, y) -> bit_count(x ^ y))"
    return (
        lookup_join(
            pairs.join(sketches, ["doc_id", "band"]),
            centre_sketches,
            ["centre", "band"],
        )
        .withColumn(
            "distance",
            expr(f"aggregate({differing_bits}, 0L, (total, n) -> total + n)"),
        )
        .where(similarity.allows(col("distance"), col("size") + col("centre_size")))
        .groupBy(col("doc_id").alias("a"))
        .agg(expr("min_by(centre, struct(distance, centre)) AS b"))
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold. Each set `b` is shuffled once, not per pair."""
    pairs = materialize(pairs)
    left = prefiltered_join(
        sets.selectExpr("doc_id AS a", "size AS a_size", "shingles AS a_set"),
        pairs,
        "a",
    )
    right = sets.selectExpr("doc_id AS b", "size AS b_size", "shingles AS b_set")
    joined = lookup_join(
        left, prefiltered_join(right, pairs.select("b").distinct(), "b"), "b"
    )
    total_size = col("a_size") + col("b_size")
    symmetric_diff = total_size - 2 * size(array_intersect("a_set", "b_set"))
    return joined.where(similarity.allows(symmetric_diff, total_size)).select("a", "b")


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's `component`, and `is_out` to flag those outside their centre's component."""
    for node_col, output_col in (("doc_id", "component"), ("centre", "central")):
        members = lookup_join(
            members, components.toDF(node_col, "found"), node_col, "left"
        )
        members = members.withColumn(output_col, coalesce("found", node_col)).drop(
            "found"
        )
    return materialize(members.withColumn("is_out", expr("component != central")))


def _prune_large_neighbourhoods(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members of large neighbourhoods that cannot match, e.g. pages sharing only a template."""
    outside_counts = members.where("is_out").groupBy(_NEIGHBOURHOOD_KEYS).count()
    large_groups = materialize(
        outside_counts.where(col("count") > _SMALL_SLICE).drop("count")
    )
    if large_groups.isEmpty():
        return members
    large_group_members = lookup_join(
        members, large_groups, _NEIGHBOURHOOD_KEYS, "left_semi"
    )
    eligible = filter_linkable_members(
        large_group_members, sets, _NEIGHBOURHOOD_KEYS, similarity.percent
    )
    return materialize(
        lookup_join(
            members, large_groups, _NEIGHBOURHOOD_KEYS, "left_anti"
        ).unionByName(eligible)
    )


def _tiles(
    members: DataFrame, sketches: DataFrame, tile_size: int, shingles: int
) -> DataFrame:
    """Assign members of neighbourhoods that span several components to tiles (`row`, `column`).

    Members outside the centre's component go in the first (outer) slices, and the rest in the inner
    slices. A tile compares an outer slice with itself or a later slice. Each slice is limited to
    roughly `tile_size` members and `shingles` shingles.
    """
    target_size = f"greatest(count(*) / {_MIN_SLICES}, {_SMALL_SLICE})"
    capacity = f"greatest({shingles} / pow(2, band), 1)"
    slice_size = f"least({tile_size}, {target_size}, {capacity})"
    slice_counts = members.groupBy(_NEIGHBOURHOOD_KEYS).agg(
        expr(f"ceil(count_if(is_out) / {slice_size}) AS outer_slices"),
        expr(f"ceil(count_if(NOT is_out) / {slice_size}) AS inner_slices"),
    )
    own_slice = """if(is_out, pmod(xxhash64(doc_id), outer_slices),
                outer_slices + pmod(xxhash64(doc_id), inner_slices))"""
    other_slices = "sequence(0, outer_slices + if(is_out, inner_slices, 0) - 1)"
    return (
        lookup_join(
            members, slice_counts.where("outer_slices > 0"), _NEIGHBOURHOOD_KEYS
        )
        .join(sketches, ["doc_id", "band"])
        .selectExpr("*", f"{own_slice} AS slice", f"explode({other_slices}) AS other")
        .selectExpr(
            *_NEIGHBOURHOOD_KEYS,
            "least(slice, other) AS row",
            "greatest(slice, other) AS column",
            "slice <= other AS in_row",
            "slice >= other AS in_column",
            "component",
            *sketches.drop("band").columns,
        )
    )


def _find_tile_candidates(
    tiles: DataFrame, similarity: Similarity, top_k: int
) -> DataFrame:
    """Find each member's `top_k` nearest candidates in other components, with a `has_more` flag."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, batches = tile["doc_id"].to_numpy(), []
        for member, candidates in _iter_member_candidates(tile, similarity):
            nearest_ids = ids[candidates[:top_k]]
            has_more = len(candidates) > top_k
            columns = np.broadcast_arrays(ids[member], nearest_ids, has_more)
            batches.append(pa.record_batch(list(columns), schema=_CANDIDATES_SCHEMA))
        return pa.Table.from_batches(batches, _CANDIDATES_SCHEMA).combine_chunks()

    return tiles.groupBy(_TILE_KEYS).applyInArrow(
        compare_tile, from_arrow_schema(_CANDIDATES_SCHEMA)
    )


def _find_tile_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Find and verify all matches within each tile, so sets are shuffled per tile, not per pair."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        batches = []
        shingles = tile["shingles"].combine_chunks().flatten().dictionary_encode()
        sets = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), shingles.indices)
        last_seen_in = np.full(len(shingles.dictionary), -1, np.int32)
        for member, candidates in _iter_member_candidates(tile, similarity):
            last_seen_in[sets[member].values.to_numpy()] = member
            is_shared = (
                last_seen_in[sets.take(candidates).flatten().to_numpy()] == member
            )
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            total_size = sizes[candidates] + sizes[member]
            endpoints = np.minimum(ids[candidates], ids[member]), np.maximum(
                ids[candidates], ids[member]
            )
            pairs = pa.record_batch(
                [*endpoints, overlap, total_size - overlap], schema=_LINKS_SCHEMA
            )
            batches.append(
                pairs.filter(similarity.allows(total_size - 2 * overlap, total_size))
            )
        return pa.Table.from_batches(batches, _LINKS_SCHEMA).combine_chunks()

    return tiles.groupBy(_TILE_KEYS).applyInArrow(
        verify_tile, from_arrow_schema(_LINKS_SCHEMA)
    )


def _iter_member_candidates(
    tile: pa.Table, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member with the candidates from other components that pass the sketch filter.

    Both are row indices into the tile, nearest first. Members with no candidates are skipped.
    """
    components, sizes, in_row, in_column = (
        tile[name].to_numpy() for name in ("component", "size", "in_row", "in_column")
    )
    flat_sketches = tile["sketch"].combine_chunks().flatten().to_numpy()
    sketches = flat_sketches.view(np.uint64).reshape(len(tile), -1)
    column_members = np.flatnonzero(in_column)
    column_members = column_members[np.argsort(components[column_members])]
    column_sketches = sketches[column_members]
    column_components = components[column_members]
    for member in np.flatnonzero(in_row):
        # Within a slice, emit each pair only from the member with the larger component id.
        end = (
            column_components.searchsorted(components[member])
            if in_column[member]
            else None
        )
        candidates = column_members[:end]
        distances = np.bitwise_count(column_sketches[:end] ^ sketches[member]).sum(
            1, np.int64
        )
        is_close = similarity.allows(distances, sizes[candidates] + sizes[member])
        close_indices = np.flatnonzero(
            is_close & (column_components[:end] != components[member])
        )
        if len(close_indices):
            yield member, candidates[
                close_indices[np.argsort(distances[close_indices])]
            ]
