"""Array helpers for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_ROWS_PER_CHUNK = 2000
_STRINGS_PER_CHUNK = 1 << 16


class Words(NamedTuple):
    """Dictionary-encoded words for a batch. Text `i` has `codes[offsets[i]:offsets[i + 1]]`.

    Codes are indices into `vocabulary`, so expensive work runs once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
            # Arrow's pool would retain this slice's memory while the next slice or NumPy allocates.
            pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into batches that hold at most `max_bytes` of binary values, plus one row."""
    binary_cols = [field.name for field in schema if field.type == pa.binary()]
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(row[name] or b"") for name in binary_cols)
        if buffered_bytes >= max_bytes or len(buffer) == _ROWS_PER_CHUNK:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).fill_null(0).to_numpy())
    encoded = word_lists.flatten().dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def decode_strings(strings: pa.Array) -> list[str]:
    """Decode non-null strings to `str`, replacing invalid UTF-8 (allowed by Spark) with U+FFFD."""
    return [raw.decode(errors="replace") for raw in to_bytes_array(strings)]


def hash_strings(
    strings: pa.Array, hash_fn: Callable[[bytes], int] = xxhash.xxh3_64_intdigest
) -> np.ndarray:
    """Hash non-null strings to uint64, in chunks to limit the number of live Python objects."""
    starts = range(0, len(strings), _STRINGS_PER_CHUNK)
    raw = chain.from_iterable(
        to_bytes_array(strings.slice(start, _STRINGS_PER_CHUNK)) for start in starts
    )
    return np.fromiter(map(hash_fn, raw), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_code_points(words: pa.Array) -> np.ndarray:
    """Concatenate words into one code point array, with a space before and after each word."""
    padded = pa.concat_arrays([pa.array([""]), words, pa.array([""])])
    (text,) = decode_strings(
        pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), " ")
    )
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    code_points: np.ndarray, convert: Callable[[str], int]
) -> np.ndarray:
    """Map code points through `convert`, calling it once per distinct character."""
    lookup = np.bincount(code_points).astype(np.uint64)
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [convert(chr(code_point)) for code_point in distinct]
    return lookup[code_points]
