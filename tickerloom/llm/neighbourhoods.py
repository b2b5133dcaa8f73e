"""Near-duplicate candidate generation using a pigeonhole join on parity sketches.

Block keys are ordered globally by ascending frequency. Two matching sets must share a key among the
first `max_difference + 1` of each, called their *prefixes*. Most keys occur in only one set, so most
prefixes have no shared key, and keys from boilerplate common to many texts sort too late to matter.

No pairs are generated here. Each key's *label* is the minimum tag of the sets that contain it, and
a set belongs to the *neighbourhood* of each label in its prefix. Near-duplicates share hundreds of
keys but only a few labels, so they are grouped together a few times instead of once per key.

Hot keys are detected by sampling the sets with the smallest tags. Tags are hashes, so the sample is
unbiased regardless of partitioning, and it includes the set that determines each hot key's label.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode, inline, log
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.execution import materialize
from tickerloom.llm.batches import limit_batch_bytes, find_run_boundaries
from tickerloom.llm.parity_sketches import BAND_MASK, Similarity

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "tag": pa.int64(),
        "bands": pa.list_(pa.struct({"band": pa.int64(), "must_share": pa.int64()})),
        "sampled_keys": pa.list_(pa.int64()),
    }
)
_SHINGLES_PER_BUCKET = 2_000_000
# A key at five times the hot threshold falls below this sample count with probability about 1e-9.
_HOT_KEY_SAMPLE_COUNT = 8
# Limit the broadcast to 24 MB of keys and 3 MB of fingerprints.
_MAX_HOT_KEYS, _MAX_HOT_SETS = 1_000_000, 100_000


class SkewStats(NamedTuple):
    """Hot keys and sets that would skew a bucket. Affects partitioning only, never the results.

    Attributes:
        keys: The most frequent keys, each with its estimated set count (`holders`) and exact `label`.
        representatives: Representative id by fingerprint for the most heavily duplicated sets.
    """

    keys: pa.Table
    representatives: dict[bytes, int]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return pc.is_in(keys, self.keys["key"]).to_numpy(zero_copy_only=False)

    def is_spare_copy(self, doc_id: int | None, shingles: np.ndarray) -> bool:
        return (
            self.representatives.get(xxhash.xxh3_128_digest(shingles), doc_id) != doc_id
        )


def profile_sets(
    texts: DataFrame, similarity: Similarity, skew_threshold: int
) -> DataFrame:
    """Summarise each text's shingle set in one compact row.

    Each row has `doc_id`, `n_shingles`, two set hashes (128-bit `fingerprint`, 64-bit `tag`) and
    `bands`, each with the number of keys the set `must_share` with a match. The few sets with the
    smallest tags also include their `sampled_keys`, once per batch.
    """
    sample_cutoff = (1 << 64) // _sampling_interval(skew_threshold) - (1 << 63)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            rows, sampled_tags = [], set()
            sets = similarity.shingle_sets(batch["text"])
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), sets, strict=True):
                size, tag = len(shingles), _hash_shingle_set(shingles)
                keys_by_band = _keys_by_band(shingles, similarity)
                bands = [
                    (band, len(keys) - similarity.max_difference(size, band))
                    for band, keys in keys_by_band.items()
                ]
                hashes = {"fingerprint": xxhash.xxh3_128_digest(shingles), "tag": tag}
                rows.append(
                    {"doc_id": doc_id, "n_shingles": size, "bands": bands} | hashes
                )
                if tag < sample_cutoff and tag not in sampled_tags:
                    sampled_tags.add(tag)
                    rows[-1]["sampled_keys"], _ = _build_postings([(tag, keys_by_band)])
            yield pa.RecordBatch.from_pylist(rows, _PROFILE_SCHEMA)

    return materialize(
        texts.mapInArrow(profile_batches, from_arrow_schema(_PROFILE_SCHEMA))
    )


def find_neighbourhoods(
    texts: DataFrame,
    profiles: DataFrame,
    representatives: DataFrame,
    similarity: Similarity,
    skew_threshold: int,
) -> DataFrame:
    """Return `band`, `label`, `doc_id`, `n_shingles` and `centrality` per neighbourhood member.

    Two matching sets share a neighbourhood in the larger set's band. `representatives` has one
    profile per distinct set, with its number of `copies`. Centrality is high when a set's keys are
    frequent, as is typical of the original among its near-duplicates.
    """
    sc = texts.sparkSession.sparkContext
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = total_shingles // _SHINGLES_PER_BUCKET + sc.defaultParallelism
    skew_stats = sc.broadcast(estimate_skew(profiles, representatives, skew_threshold))
    shared_keys = _find_shared_keys(
        partition_keys(texts, similarity, n_buckets, skew_stats), skew_stats
    )
    # Keys with the same frequency and label are adjacent in sort order, so only their count matters.
    key_counts = shared_keys.groupBy("tag", "band", "holders", "label").agg(
        count("*").alias("keys")
    )
    sets = representatives.select("doc_id", "n_shingles", "tag", inline("bands"))
    set_window = Window.partitionBy("tag", "band", "doc_id")
    frequency_window = set_window.orderBy(desc("holders"), desc("label"))
    log_frequency_sum = F.sum(col("keys") * log("holders")).over(set_window)
    return (
        key_counts.join(sets, ["tag", "band"])
        .withColumn("centrality", log_frequency_sum / col("n_shingles"))
        .withColumn(
            "in_prefix", F.sum("keys").over(frequency_window) >= col("must_share")
        )
        .where("in_prefix")
        .select("tag", "band", "label", "doc_id", "n_shingles", "centrality")
        .distinct()
        .drop("tag")
    )


def estimate_skew(
    profiles: DataFrame, representatives: DataFrame, skew_threshold: int
) -> SkewStats:
    """Find keys in roughly `skew_threshold` or more sets, and sets with at least that many copies."""
    estimated_frequency = count_distinct("tag") * _sampling_interval(skew_threshold)
    hot_keys = (
        profiles.select("tag", explode("sampled_keys").alias("key"))
        .groupBy("key")
        .agg(estimated_frequency.alias("holders"), F.min("tag").alias("label"))
        .where(col("holders") >= skew_threshold)
        .orderBy(desc("holders"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    hot_sets = (
        representatives.where(col("copies") >= skew_threshold)
        .orderBy(desc("copies"), "fingerprint")
        .select("fingerprint", "doc_id")
        .limit(_MAX_HOT_SETS)
    )
    return SkewStats(
        hot_keys.toArrow(),
        {bytes(fingerprint): doc_id for fingerprint, doc_id in hot_sets.collect()},
    )


def partition_keys(
    texts: DataFrame,
    similarity: Similarity,
    n_buckets: int,
    skew_stats: Broadcast[SkewStats],
) -> DataFrame:
    """Hash-partition every set's `keys`, packed with their `tags`, into buckets of bounded size.

    Statistics for hot keys are already known, so their postings are spread over all buckets by tag.
    For a heavily duplicated set, only the representative's keys are shuffled.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            columns = batch["doc_id"].to_pylist(), similarity.shingle_sets(
                batch["text"]
            )
            sets = {
                _hash_shingle_set(shingles): shingles
                for doc_id, shingles in zip(*columns, strict=True)
                if not skew_stats.value.is_spare_copy(doc_id, shingles)
            }
            keys, tags = _build_postings(
                (tag, _keys_by_band(sets[tag], similarity)) for tag in sets
            )
            bucket_ids = (
                np.where(skew_stats.value.holds(keys), tags, keys) >> 16
            ) % n_buckets
            order = np.argsort(bucket_ids, kind="stable")
            parts = [
                order[start:end]
                for start, end in pairwise(find_run_boundaries(bucket_ids[order]))
            ]
            yield pa.record_batch(
                {
                    "bucket": pa.array(
                        [bucket_ids[part[0]] for part in parts], pa.int64()
                    ),
                    "keys": pa.array(
                        [keys[part].tobytes() for part in parts], pa.binary()
                    ),
                    "tags": pa.array(
                        [tags[part].tobytes() for part in parts], pa.binary()
                    ),
                }
            )

    bucketed_keys = texts.mapInArrow(
        assign_buckets, "bucket long, keys binary, tags binary"
    )
    return bucketed_keys.repartition(n_buckets, "bucket")


def _find_shared_keys(
    bucketed_keys: DataFrame, skew_stats: Broadcast[SkewStats]
) -> DataFrame:
    """Return `tag`, `band`, `holders` and `label` for each key that a set shares with another."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        keys, tags = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("keys", "tags")
        )
        is_hot = skew_stats.value.holds(keys)
        cold_stats = _compute_key_stats(keys[~is_hot], tags[~is_hot])
        hot_postings = pa.table({"key": keys, "tag": tags}).filter(is_hot)
        hot_postings = hot_postings.group_by(
            ["key", "tag"], use_threads=False
        ).aggregate([])
        hot_stats = skew_stats.value.keys.take(
            pc.index_in(hot_postings["key"], skew_stats.value.keys["key"])
        )
        hot_stats = hot_stats.append_column("tag", hot_postings["tag"]).cast(
            cold_stats.schema
        )
        key_stats = pa.concat_tables([cold_stats, hot_stats])
        return key_stats.set_column(
            0, "band", pc.bit_wise_and(key_stats["key"], BAND_MASK)
        )

    schema = "band long, holders long, label long, tag long"
    return bucketed_keys.groupBy("bucket").applyInArrow(aggregate_bucket, schema)


def _sampling_interval(skew_threshold: int) -> int:
    return max(skew_threshold // _HOT_KEY_SAMPLE_COUNT, 1)


def _hash_shingle_set(shingles: np.ndarray) -> int:
    """Hash a set to its tag, so duplicates count once. Hash collisions only add candidates."""
    return xxhash.xxh3_64_intdigest(shingles) - (1 << 63)


def _keys_by_band(
    shingles: np.ndarray, similarity: Similarity
) -> dict[int, np.ndarray]:
    return {
        band: similarity.block_keys(shingles, band)
        for band in similarity.bands(len(shingles))
    }


def _build_postings(
    sets: Iterable[tuple[int, dict[int, np.ndarray]]],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the tagged sets into parallel arrays of keys and tags."""
    parts = [
        (tag, keys) for tag, keys_by_band in sets for keys in keys_by_band.values()
    ]
    tags = np.repeat(
        np.array([tag for tag, _ in parts], np.int64), [len(k) for _, k in parts]
    )
    return np.concatenate([tags[:0], *(keys for _, keys in parts)]), tags


def _compute_key_stats(keys: np.ndarray, tags: np.ndarray) -> pa.Table:
    """Return distinct postings (`key`, `holders`, `label`, `tag`) for keys in multiple sets."""
    # Sorting values is far cheaper than an indirect sort, so use it to prefilter to repeated keys.
    sorted_keys = np.sort(keys)
    repeated_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    indices = np.flatnonzero(
        pc.is_in(keys, pa.array(repeated_keys)).to_numpy(zero_copy_only=False)
    )
    indices = indices[np.lexsort((tags[indices], keys[indices]))]
    indices = indices[
        np.union1d(
            find_run_boundaries(keys[indices]), find_run_boundaries(tags[indices])
        )[:-1]
    ]
    keys, tags, bounds = (
        keys[indices],
        tags[indices],
        find_run_boundaries(keys[indices]),
    )
    counts = np.diff(bounds)
    frequencies = np.repeat(counts, counts)
    labels = np.repeat(tags[bounds[:-1]], counts)
    postings = pa.table(
        {"key": keys, "holders": frequencies, "label": labels, "tag": tags}
    )
    return postings.filter(frequencies > 1)
