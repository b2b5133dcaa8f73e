"""Packing documents into training sequences by best-fit decreasing (Ding et al., 2024)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, inline, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.batches import rows_to_batches, iter_rows
from tickerloom.llm.corpus import select_texts
from tickerloom.llm.tokens import ID_TYPE, Vocabulary, make_batch_encoder

_CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _CHUNK_FIELDS])),
    }
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    pad_id: int = 0,
    pieces_per_pool: int = 10_000,
) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most `window` tokens.

    Only documents longer than the window are split, into full-window chunks and a remainder. Chunks
    are hash-partitioned into pools to avoid skew from one source or a very large document. Each
    pool is packed independently, which costs less than one extra sequence per pool.

    Every row is packed, including duplicates and rows with a null `doc_id`. A null or empty text
    encodes to just the end token. Equal-length chunks are ordered by `doc_id` and `start`, so the
    result does not depend on partitioning. Empty input gives no sequences. Tokenizing a long text
    uses about ten times its size in memory, provided the vocabulary's `cuts` occur in the text.

    Args:
        pieces_per_pool: Approximate maximum number of chunks a task holds in memory at once.

    Returns:
        One row per sequence: a unique `sequence_id`, `n_tokens`, `ids` and `pieces`. `ids` holds
        little-endian unsigned 32-bit integers, padded to the window unless the token count is a
        power of two. Each chunk in `pieces` has its `doc_id`, `start` in the document, `length`,
        the document's `doc_tokens` and its `offset` in the sequence.
    """
    if window < 1:
        raise ValueError("The window must hold at least one id")
    texts = select_texts(documents)
    # Token count barely exceeds byte length at worst, which bounds the chunk count before encoding.
    max_chunks = (
        texts.agg(F.sum(1 + floor(octet_length("text") / window))).first()[0] or 0
    )
    n_pools = max_chunks // pieces_per_pool + 1
    encode = make_batch_encoder(texts.sparkSession, vocabulary)
    stored_type = vocabulary.stored_type

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _chunk_documents(iter_rows(encode(batches)), window, stored_type.itemsize),
            _CHUNK_SCHEMA,
        )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pool = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in _CHUNK_SCHEMA.names]
        )
        chunks = pool.to_pylist()
        for chunk in chunks:
            chunk["length"] = len(chunk["ids"]) // stored_type.itemsize
        bins = best_fit_decreasing([chunk["length"] for chunk in chunks], window)
        sequences = (
            {"sequence_id": bin_id * n_pools + key[0].as_py()}
            | _build_sequence(
                [chunks[i] for i in chunk_indices], stored_type, window, pad_id
            )
            for bin_id, chunk_indices in enumerate(bins)
        )
        yield from rows_to_batches(sequences, _SEQUENCE_SCHEMA)

    return (
        texts.mapInArrow(encode_and_chunk, from_arrow_schema(_CHUNK_SCHEMA))
        .groupBy(pmod(xxhash64("doc_id", "start"), lit(n_pools)).alias("pool"))
        .applyInArrow(pack_pool, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per chunk, with its `sequence_id` and its own token `ids`."""
    itemsize = ID_TYPE.itemsize
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids",
        expr(f"substring(ids, int(offset * {itemsize} + 1), int(length * {itemsize}))"),
    )


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Pack items, longest first, into the tightest bin that fits. Return the item indices per bin."""
    bins: list[list[int]] = []
    open_bins = WindowCapacityTree(window)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_id, capacity = open_bins.take_tightest(lengths[index]) or (
            len(bins),
            window,
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(index)
        open_bins.add(bin_id, capacity - lengths[index])
    return bins


class WindowCapacityTree:
    """Segment tree that indexes bins (context windows) by remaining capacity.

    Leaf `r` stores `r` if some bin has exactly that remaining capacity, and 0 otherwise.
    Each internal node stores the maximum of its children.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, capacity: int) -> None:
        self._by_room[capacity].append(bin_id)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its id and remaining capacity, or None if no bin fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._first_leaf
        bin_id = self._by_room[capacity].pop()
        self._update(capacity)
        return bin_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        value = capacity if self._by_room[capacity] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def _chunk_documents(
    documents: Iterator[dict], window: int, itemsize: int
) -> Iterator[dict]:
    for document in documents:
        doc_tokens = len(document["ids"]) // itemsize
        for start in range(0, doc_tokens, window):
            ids = document["ids"][start * itemsize : (start + window) * itemsize]
            yield document | {"start": start, "doc_tokens": doc_tokens, "ids": ids}


def _build_sequence(
    chunks: list[dict], stored_type: np.dtype, window: int, pad_id: int
) -> dict:
    ids = np.full(window, pad_id, ID_TYPE)
    n_tokens = 0
    for chunk in chunks:
        chunk["offset"] = n_tokens
        n_tokens += chunk["length"]
        ids[chunk["offset"] : n_tokens] = np.frombuffer(chunk["ids"], stored_type)
    padded_length = n_tokens if n_tokens.bit_count() == 1 else window
    return {
        "n_tokens": n_tokens,
        "ids": ids[:padded_length].tobytes(),
        "pieces": chunks,
    }
