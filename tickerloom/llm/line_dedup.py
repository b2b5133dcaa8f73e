"""Line-level deduplication across documents, to remove menus, notices and copied passages."""

import hashlib
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from tickerloom.execution import materialize
from tickerloom.functions.binding import let
from tickerloom.llm.batches import (
    to_bytes_array,
    limit_batch_bytes,
    offsets_to_segment_ids,
)
from tickerloom.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from tickerloom.operators.joins import lookup_join

# Each hash sets five bits in a single 64-bit word. At 16 bits per line, fewer than 1% of unique
# lines are false positives.
_BITS_PER_HASH = 5
_BITS_PER_LINE = 16
_WORDS_PER_SLICE = 1 << 13
_MAX_BUILD_TASKS = 64


def dedup_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop duplicate lines from all but one document.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least `min_chars` code points and appears in at least
    `min_documents` documents, its lines are kept only in the document with the lowest (`first`) or
    highest (`last`) `doc_id`.

    Two Bloom filters track hashes seen at least once and at least twice. Only lines matching the
    second are shuffled, as SHA-256 digests of their keys, and counted exactly. The broadcast
    filter's size, capped by `max_filter_bytes`, therefore affects shuffle volume but not results.

    Null or empty text counts as one empty line and is left unchanged. Rows that share a `doc_id`
    count as one document and are all returned. Rows with a null `doc_id` are neither counted nor
    modified. Empty input gives an empty result.

    Returns:
        The documents with deduplicated `text`, `n_lines` (before dropping) and `n_dropped`.
    """
    if min_chars < 1 or min_documents < 2:
        raise ValueError("A repeated line has at least one character and two documents")
    agg_fn = {"first": F.min, "last": F.max}[keep]
    lines = materialize(
        _extract_long_lines(
            select_keyed_texts(documents.dropna(subset="doc_id")), min_chars
        )
    )
    candidates = materialize(
        _filter_candidate_lines(
            lines, _build_duplicate_filter(lines.select("hash"), max_filter_bytes)
        )
    )
    duplicate_keys = (
        candidates.select("key", "row_key.id")
        .distinct()
        .groupBy("key")
        .agg(count("*").alias("documents"), agg_fn("id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    lines_to_drop = (
        lookup_join(candidates, duplicate_keys, "key")
        .filter("row_key.id != keeper")
        .groupBy("row_key")
        .agg(collect_set("line").alias("lines"))
    )
    return join_document_results(
        documents,
        lines_to_drop,
        lambda result: _build_deduplicated_columns(result["lines"]),
    )


class DuplicateBloomFilter:
    """A pair of equal-sized Bloom filters for hashes seen at least `once` and at least `twice`."""

    def __init__(self, words: int):
        self.once, self.twice = np.zeros((2, words), np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        word_indices, masks = _bloom_positions(hashes, len(self.once))
        is_duplicate = (counts > 1) | might_contain(self.once, hashes)
        np.bitwise_or.at(self.twice, word_indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(self.once, word_indices, masks)

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once


def might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_indices, masks = _bloom_positions(hashes, len(bloom))
    return bloom[word_indices] & masks == masks


def _bloom_positions(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    bits = [np.uint64(1) << (hashes >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
    return (hashes >> 6 * _BITS_PER_HASH) % words, np.bitwise_or.reduce(bits)


def _extract_long_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return each long line's `row_key`, `line` index, SHA-256 `key` and 64-bit prefix `hash`."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
            digests = [
                hashlib.sha256(key).digest()
                for key in to_bytes_array(keys.take(line_indices))
            ]
            offsets = lines.offsets.to_numpy()
            row_indices = offsets_to_segment_ids(offsets)[line_indices]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(row_indices),
                    "line": (line_indices - offsets[row_indices]).astype(np.int32),
                    "key": pa.array(digests, pa.binary()),
                    "hash": np.frombuffer(b"".join(digests), np.int64)[::4],
                }
            )

    return texts.mapInArrow(
        hash_lines, f"row_key {ROW_KEY_TYPE}, line int, key binary, hash long"
    )


def _build_duplicate_filter(hashes: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter of duplicate hashes by merging a few tasks' filter pairs by slice."""
    num_words = max(min(hashes.count() * _BITS_PER_LINE // 64, max_bytes // 8), 1)

    def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = DuplicateBloomFilter(num_words)
        for batch in batches:
            seen.add(batch["hash"].to_numpy().view(np.uint64))
        for start in range(0, num_words, _WORDS_PER_SLICE):
            word_slice = slice(start, start + _WORDS_PER_SLICE)
            once = seen.once[word_slice].tobytes()
            twice = seen.twice[word_slice].tobytes()
            yield pa.record_batch({"start": [start], "once": [once], "twice": [twice]})

    def merge_slices(slices: pa.Table) -> pa.Table:
        rows = slices.to_pylist()
        seen = DuplicateBloomFilter(len(rows[0]["once"]) // 8)
        for row in rows:
            seen.merge(
                *(np.frombuffer(row[name], np.uint64) for name in ("once", "twice"))
            )
        return pa.table({"start": [rows[0]["start"]], "twice": [seen.twice.tobytes()]})

    num_partitions = min(
        hashes.sparkSession.sparkContext.defaultParallelism, _MAX_BUILD_TASKS
    )
    slices_df = hashes.coalesce(num_partitions).mapInArrow(
        build_slices, "start long, once binary, twice binary"
    )
    merged_df = slices_df.groupBy("start").applyInArrow(
        merge_slices, "start long, twice binary"
    )
    duplicate_filter = np.zeros(num_words, np.uint64)
    for start, bits in merged_df.collect():
        duplicate_filter[start : start + _WORDS_PER_SLICE] = np.frombuffer(
            bits, np.uint64
        )
    return duplicate_filter


def _filter_candidate_lines(
    lines: DataFrame, duplicate_filter: np.ndarray
) -> DataFrame:
    bloom_bc = lines.sparkSession.sparkContext.broadcast(duplicate_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                might_contain(bloom_bc.value, batch["hash"].to_numpy().view(np.uint64))
            )

    return lines.mapInArrow(filter_batches, lines.schema).drop("hash")


def _build_deduplicated_columns(dropped_indices: Column) -> dict[str, Column]:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    lines = split(text_or_empty(), "\n")
    return {
        "text": when(dropped_indices.isNull(), col("text")).otherwise(
            let(lines, join_remaining)
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(dropped_indices), lit(0)).cast("long"),
    }
