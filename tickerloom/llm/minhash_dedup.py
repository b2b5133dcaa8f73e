"""Near-duplicate clustering using LSH banding over SuperMinHash signatures.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Representatives that share a band key form a bucket. The bucket's *anchor* is the member with
   the largest total bucket size, which is typically the original among its near-duplicates.
3. Each member is compared with its best anchor in a tile of bounded size. This connects most of a
   near-duplicate cluster, however large, and shuffles each set once.
4. If a bucket still spans several components, the members that could reach the threshold are also
   compared in tiles. Every pair in a bucket is therefore connected, pruned or verified.

Each tile verifies candidates on the full shingle sets and uses union-find to skip pairs that are
already connected. It returns a spanning forest instead of all pairs, and joins merge the forests.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.execution import materialize
from tickerloom.llm.batches import limit_batch_bytes, sizes_to_offsets
from tickerloom.llm.corpus import select_texts
from tickerloom.llm.shingles import (
    filter_linkable_members,
    shingle_sets,
    meets_jaccard_threshold,
)
from tickerloom.llm.superminhash import NUM_SLOTS, LshBanding, compute_signatures
from tickerloom.operators.graph import connected_components
from tickerloom.operators.joins import prefiltered_join, lookup_join

_TEXT_BYTES_PER_BATCH = 1 << 20
# Approximate maximum number of shingles on each side of a tile (16 MB).
_SHINGLES_PER_SLICE = 1 << 21


def minhash_groups(
    documents: DataFrame,
    words: int = 5,
    banding: LshBanding = LshBanding(75),
    tile_size: int = 1000,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Two texts match if the Jaccard similarity of their shingle sets (`words` words per shingle) is
    at least `banding.percent`. Each connected component is identified by its minimum id, and that
    document is kept. Every match is verified on the full sets, and `banding` bounds the
    false-negative probability.

    Null, empty or blank texts have no shingles, match nothing and are kept. Duplicate rows get the
    same result. Rows with a null `doc_id` have no component and are kept. Empty input returns an
    empty result. A long text can use up to about twenty times its size in memory.

    Args:
        tile_size: Approximate maximum members on each side of a tile. Affects performance only.
    """
    if words < 1:
        raise ValueError("A shingle has at least one word")
    texts = select_texts(documents)
    signatures = _compute_signatures(texts, words, banding)
    representatives = materialize(
        signatures.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("n"),
            first("keys").alias("keys"),
        )
    )
    doc_anchors = _find_bucket_anchors(representatives)
    sets = _build_shingle_sets(
        prefiltered_join(texts, doc_anchors.select("doc_id").distinct(), "doc_id"),
        words,
    )

    forests = _forests(_assign_anchor_tiles(doc_anchors, sets, tile_size), banding)
    components = connected_components(forests)
    unmerged = _find_unmerged_members(doc_anchors, components)
    if not unmerged.isEmpty():
        members = materialize(
            filter_linkable_members(unmerged, sets, ["anchor"], banding.percent)
        )
        forests = materialize(
            _forests(_assign_cross_component_tiles(members, sets, tile_size), banding)
        )
        if not forests.isEmpty():
            components = connected_components(components.union(forests))

    duplicated_sets = representatives.filter("n > 1").select("fingerprint", "node")
    rows = lookup_join(signatures.drop("keys"), duplicated_sets, "fingerprint", "left")
    rows = lookup_join(
        rows.withColumn("node", coalesce("node", "doc_id")), components, "node", "left"
    )
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "doc_id <=> coalesce(component, node) AS kept",
    )


class UnionFind:
    """Disjoint sets over the indices of `labels`. Indices with equal labels start in one set."""

    def __init__(self, labels: np.ndarray):
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self._parents = first_indices[inverse]

    def find(self, places: np.ndarray | int) -> np.ndarray:
        roots = self._parents[places]
        while np.any((parents := self._parents[roots]) != roots):
            roots = parents
        self._parents[places] = roots
        return roots

    def unite(self, places: np.ndarray) -> None:
        roots = self.find(places)
        self._parents[roots] = roots.min()


def _compute_signatures(texts: DataFrame, words: int, banding: LshBanding) -> DataFrame:
    """Compute each row's `n_shingles`, band `keys` and set `fingerprint` (null if unmatchable)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, max_bytes=_TEXT_BYTES_PER_BATCH):
            sets = list(shingle_sets(batch["text"], words))
            keys = banding.band_keys(compute_signatures(sets))
            offsets = np.arange(len(sets) + 1) * keys.shape[1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                    "keys": pa.ListArray.from_arrays(offsets, keys.reshape(-1)),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, keys array<long>"
    fingerprint_or_null = expr(
        "if(doc_id IS NOT NULL AND n_shingles > 0, fingerprint, NULL)"
    )
    return materialize(
        texts.mapInArrow(hash_batches, schema).withColumn(
            "fingerprint", fingerprint_or_null
        )
    )


def _find_bucket_anchors(representatives: DataFrame) -> DataFrame:
    """Map each `doc_id` to the `anchor` of every bucket it shares and that anchor's `centrality`."""
    buckets = representatives.selectExpr("node AS doc_id", "explode(keys) AS key")
    shared_buckets = materialize(buckets.groupBy("key").count().filter("count > 1"))
    # A document has one row per band, which bounds the window partition size.
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        lookup_join(buckets, shared_buckets, "key").withColumn("centrality", centrality)
    )
    bucket_anchors = members.groupBy("key").agg(
        F.max(struct("centrality", "doc_id")).alias("best")
    )
    doc_anchors = lookup_join(members, bucket_anchors, "key")
    return materialize(
        doc_anchors.selectExpr(
            "doc_id", "best.doc_id AS anchor", "best.centrality"
        ).distinct()
    )


def _build_shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Compute each text's `size`, `shingles` and `sketch` (one byte per signature slot)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, max_bytes=_TEXT_BYTES_PER_BATCH):
            columns = batch["doc_id"].to_pylist(), shingle_sets(batch["text"], words)
            sets_by_id = dict(zip(*columns, strict=True))
            sets = list(sets_by_id.values())
            sizes = list(map(len, sets))
            shingles = np.concatenate(sets).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": list(sets_by_id),
                    "size": sizes,
                    "shingles": pa.ListArray.from_arrays(
                        sizes_to_offsets(sizes), shingles
                    ),
                    "sketch": [
                        row.tobytes()
                        for row in compute_signatures(sets).astype(np.uint8)
                    ],
                }
            )

    schema = "doc_id long, size long, shingles array<long>, sketch binary"
    return materialize(texts.mapInArrow(shingle_batches, schema))


def _num_slices(condition: Column, tile_size: int) -> Column:
    """Build an aggregate for the number of slices needed by the members matching `condition`."""
    load = least(
        greatest(col("size") / _SHINGLES_PER_SLICE, lit(1 / tile_size)), lit(1)
    )
    return ceil(F.sum(when(condition, load).otherwise(0)))


def _assign_anchor_tiles(
    doc_anchors: DataFrame, sets: DataFrame, tile_size: int
) -> DataFrame:
    """Assign each member to one tile of its best anchor, and replicate anchors across their tiles."""
    best_anchor = max_by("anchor", struct("centrality", "anchor")).alias("anchor")
    members = doc_anchors.groupBy("doc_id").agg(best_anchor).filter("doc_id != anchor")
    members = materialize(members.join(sets.select("doc_id", "size"), "doc_id"))
    slice_counts = materialize(
        members.groupBy("anchor").agg(_num_slices(lit(True), tile_size).alias("n"))
    )
    member_slices = lookup_join(members, slice_counts, "anchor").selectExpr(
        "anchor", "doc_id", "pmod(xxhash64(doc_id), n) AS slice"
    )
    anchor_slices = slice_counts.selectExpr(
        "anchor", "anchor", "explode(sequence(0, n - 1))"
    )
    assignments = member_slices.union(anchor_slices).selectExpr(
        "*", "slice AS other", "doc_id AS component"
    )
    return assignments.join(sets.hint("merge"), "doc_id")


def _find_unmerged_members(doc_anchors: DataFrame, components: DataFrame) -> DataFrame:
    """Return each member's `doc_id` and `component` for anchors that still have unconnected members.

    Connected anchors are merged, so each near-duplicate cluster is assigned to tiles only once.
    """
    for node_col, output_col in (("doc_id", "component"), ("anchor", "anchor")):
        doc_anchors = lookup_join(
            doc_anchors, components.toDF(node_col, "found"), node_col, "left"
        )
        doc_anchors = doc_anchors.withColumn(
            output_col, coalesce("found", node_col)
        ).drop("found")
    members = materialize(
        doc_anchors.select("anchor", "doc_id", "component").distinct()
    )
    unmerged_anchors = members.filter("component != anchor").select("anchor").distinct()
    return materialize(lookup_join(members, unmerged_anchors, "anchor", "left_semi"))


def _assign_cross_component_tiles(
    members: DataFrame, sets: DataFrame, tile_size: int
) -> DataFrame:
    """Pair each slice of members outside their anchor's component with all of that anchor's slices."""
    is_outside = col("component") != col("anchor")
    by_anchor = members.join(sets.select("doc_id", "size"), "doc_id").groupBy("anchor")
    slice_counts = by_anchor.agg(
        _num_slices(is_outside, tile_size).alias("outer"),
        _num_slices(~is_outside, tile_size).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    doc_hash = xxhash64("doc_id")
    own_slice = when(is_outside, pmod(doc_hash, n_outer)).otherwise(
        n_outer + pmod(doc_hash, n_inner)
    )
    other_slices = sequence(
        lit(0), n_outer + when(is_outside, n_inner).otherwise(0) - 1
    )
    assignments = lookup_join(
        members, materialize(slice_counts.filter(n_outer > 0)), "anchor"
    )
    return prefiltered_join(sets, assignments, "doc_id").withColumns(
        {"slice": own_slice, "other": explode(other_slices)}
    )


def _forests(places: DataFrame, banding: LshBanding) -> DataFrame:
    """Build a spanning forest per tile, keyed by anchor and the unordered pair (`slice`, `other`)."""
    tiles = places.withColumn("tile", sort_array(array("slice", "other")))
    return tiles.groupBy("anchor", "tile").applyInArrow(
        lambda tile: _build_tile_spanning_forest(tile, banding), "a long, b long"
    )


def _build_tile_spanning_forest(tile: pa.Table, banding: LshBanding) -> pa.Table:
    """Return an edge from each merged component `a` in the tile to its root component `b`."""
    components, sizes, slices = (
        tile[name].to_numpy() for name in ("component", "size", "slice")
    )
    is_single_slice = slices[0] == tile["other"][0].as_py()
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        -1, NUM_SLOTS
    )
    codes = (
        tile["shingles"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )

    # Only shingles that occur in at least two members can contribute to an intersection.
    doc_freq = np.bincount(codes)
    sets = [
        doc_codes[doc_freq[doc_codes] > 1]
        for doc_codes in np.split(codes, sizes_to_offsets(sizes)[1:-1])
    ]
    n_shared = np.array([len(doc_codes) for doc_codes in sets])
    last_seen_in = np.full(len(doc_freq), -1)
    forest = UnionFind(components)
    eligible = np.flatnonzero(100 * n_shared >= banding.percent * sizes)

    for i, member in enumerate(eligible):
        candidates = eligible[:i]
        max_overlap = np.minimum(n_shared[candidates], n_shared[member])
        candidates = candidates[
            meets_jaccard_threshold(
                max_overlap, sizes[candidates] + sizes[member], banding.percent
            )
            & (is_single_slice | (slices[candidates] != slices[member]))
            & (forest.find(candidates) != forest.find(member))
        ]
        equal_slots = (sketches[candidates] == sketches[member]).sum(1)
        candidates = candidates[
            np.argsort(-equal_slots)[
                : np.count_nonzero(equal_slots >= banding.min_equal_slots)
            ]
        ]
        last_seen_in[sets[member]], batch_size = member, 1
        while len(candidates):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            is_shared = (
                last_seen_in[np.concatenate([sets[candidate] for candidate in batch])]
                == member
            )
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(n_shared[batch])[:-1], dtype=np.int64
            )
            matches = batch[
                meets_jaccard_threshold(
                    overlap, sizes[batch] + sizes[member], banding.percent
                )
            ]
            forest.unite(np.append(matches, member))
            candidates = candidates[forest.find(candidates) != forest.find(member)]
            batch_size = 8 * batch_size

    roots = components[forest.find(np.arange(len(tile)))]
    return pa.table({"a": components, "b": roots}).filter(components != roots)
