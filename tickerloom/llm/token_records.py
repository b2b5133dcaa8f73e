"""Store token ids as length-delimited binary records, with a separate index for shuffled reads.

A dataset is a folder containing `shard-*.rec` files and a Parquet table named `index`. Each shard
is a sequence of frames; all numbers are little-endian:

    uint64   length of the payload
    uint32   masked CRC-32 of the length field
    payload  int64 doc_id, uint8 bytes per id (2 or 4), token ids
    uint32   masked CRC-32 of the payload

Checksums are masked (rotated and offset) because the CRC of data followed by its own CRC is a
constant. Unmasked checksums would hide corruption when frames are nested in other checksummed data.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, xxhash64

from tickerloom.llm.batches import sizes_to_offsets
from tickerloom.llm.corpus import map_partition_rows, select_texts
from tickerloom.llm.shards import (
    create_shard,
    create_output_folder,
    read_range,
    get_read_parallelism,
    generate_shard_name,
    shard_opener,
)
from tickerloom.llm.tokens import ID_TYPE, Vocabulary, make_batch_encoder
from tickerloom.store.files import Folder

INDEX_SCHEMA = "shard string, doc_id long, offset long, length long, n_tokens long"

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<qB"
_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEAD_BYTES = 9
_MASK_OFFSET = 0xA282EAD8
_MAX_OPEN_SHARDS = 256
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_FETCH_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})


def write_token_records(
    documents: DataFrame, path: str, vocabulary: Vocabulary, shards: int | None = None
) -> DataFrame:
    """Tokenize full texts and write them to a new folder in ascending `doc_id` order.

    Texts are range-partitioned by `doc_id` in one shuffle; each task then encodes and writes one
    shard. Null or empty texts are stored as just the end-of-text token, rows with a null `doc_id`
    are dropped, and duplicate rows are stored consecutively. Empty input produces an empty dataset.
    Encoding a long text uses about 10 times its size in memory, provided it can be split at the
    vocabulary's `cuts`.

    Args:
        shards: The number of files. By default Spark sizes the partitions as for any shuffle.

    Returns:
        The index: each record's `shard`, `doc_id`, byte `offset` and `length`, and `n_tokens`.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, path)
    encode = make_batch_encoder(spark, vocabulary)
    width = vocabulary.stored_type.itemsize
    texts_df = select_texts(documents).dropna(subset="doc_id")
    partitioned_df = texts_df.repartitionByRange(
        *([shards] if shards else []), "doc_id"
    )
    index = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _write_shard(encode(batches), folder, width), INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession, path: str, span_bytes: int = 4 << 20
) -> DataFrame:
    """Scan the shards frame by frame, raising an error on corrupt, missing or extra frames.

    The index is used to split each shard into record-aligned spans of about `span_bytes`, so large
    shards are read in parallel. An empty dataset returns no rows.

    Returns:
        Each record's `doc_id`, its global token offset `start` (the token count of all preceding
        records) and its `ids` as little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path).uri

    def scan_spans(spans: Iterator[dict]) -> Iterator[dict]:
        with shard_opener(folder, max_open=1) as open_file:
            for span in spans:
                file, token_offset = (
                    open_file(span["shard"]),
                    span["end"] - span["n_tokens"],
                )
                mismatch_message = (
                    f"{span['shard']} does not hold the records of its index"
                )
                if file.size() != span["shard_bytes"]:
                    raise ValueError(mismatch_message)
                frame_data = read_range(file, span["offset"], span["length"])
                for doc_id, ids in read_frames(pa.BufferReader(frame_data)):
                    yield {
                        "doc_id": doc_id,
                        "start": token_offset,
                        "ids": ids.tobytes(),
                    }
                    token_offset += len(ids)
                if token_offset != span["end"]:
                    raise ValueError(mismatch_message)

    spans_df = _plan_read_spans(read_index(spark, path), span_bytes)
    partitioned_df = spans_df.repartition(
        get_read_parallelism(spark), "shard", "offset"
    )
    return map_partition_rows(
        partitioned_df.sortWithinPartitions("shard", "offset"), scan_spans, _SCAN_SCHEMA
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Return every record's `doc_id` and `ids` in a pseudorandom order determined by `seed`.

    Only the index is shuffled; each record is then fetched by its byte range. Raises an error if a
    record is corrupt or its `doc_id` does not match the index.
    """
    folder = Folder(spark, path).uri
    order_by = [xxhash64(lit(seed), "doc_id"), "doc_id", "offset"]

    def fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
        with shard_opener(folder, _MAX_OPEN_SHARDS) as open_file:
            for entry in entries:
                frame_data = read_range(
                    open_file(entry["shard"]), entry["offset"], entry["length"]
                )
                for doc_id, ids in read_frames(pa.BufferReader(frame_data)):
                    if doc_id != entry["doc_id"]:
                        raise ValueError(
                            f"{entry['shard']} does not hold the records of its index"
                        )
                    yield {"doc_id": doc_id, "ids": ids.tobytes()}

    entries_df = read_index(spark, path).repartitionByRange(
        get_read_parallelism(spark), *order_by
    )
    return map_partition_rows(
        entries_df.sortWithinPartitions(*order_by), fetch_records, _FETCH_SCHEMA
    )


def frame(doc_id: int, ids: bytes, width: int) -> bytes:
    """Serialize one record from token ids of `width` bytes each."""
    payload = struct.pack(_PAYLOAD_HEAD, doc_id, width) + ids
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each record's `doc_id` and token ids until the end of the stream."""
    while header := stream.read(_LENGTH_BYTES + _CHECKSUM_BYTES):
        (length,) = struct.unpack(_LENGTH, _verify_checksum(header, _LENGTH_BYTES))
        payload = _verify_checksum(stream.read(length + _CHECKSUM_BYTES), length)
        doc_id, width = struct.unpack_from(_PAYLOAD_HEAD, payload)
        yield doc_id, np.frombuffer(payload[_PAYLOAD_HEAD_BYTES:], f"<u{width}").astype(
            ID_TYPE
        )


def _plan_read_spans(index: DataFrame, span_bytes: int) -> DataFrame:
    """Group records into spans with `shard`, `offset`, `length`, `n_tokens` and `end` token offset."""
    spans_df = index.groupBy(
        "shard", floor(col("offset") / span_bytes).alias("span")
    ).agg(
        F.min("doc_id").alias("first"),
        F.min("offset").alias("offset"),
        F.sum("length").alias("length"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shards_df = spans_df.groupBy("shard").agg(
        F.min("first").alias("first"),
        F.sum("length").alias("shard_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # This unpartitioned window is the only serial step, and it processes just one row per shard.
    shard_token_offset = F.sum("n_tokens").over(Window.orderBy("first")) - col(
        "n_tokens"
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("offset")
    )
    joined_df = spans_df.join(
        shards_df.select("shard", "shard_bytes", shard_token_offset.alias("before")),
        "shard",
    )
    return joined_df.withColumn("end", col("before") + cumulative_tokens).drop(
        "span", "first", "before"
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def _verify_checksum(data_and_checksum: bytes, length: int) -> bytes:
    data = data_and_checksum[:length]
    checksum = data_and_checksum[length:]
    if checksum != _masked_checksum(data):
        raise ValueError("A token record is cut off or fails its checksum")
    return data


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, width: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_name = generate_shard_name(".rec")
    with create_shard(f"{folder}/{shard_name}") as file:
        for batch in chain([first_batch], batches):
            doc_ids, token_ids = batch["doc_id"].to_pylist(), batch["ids"].to_pylist()
            batch_offset = file.tell()
            lengths = [
                file.write(frame(*row, width))
                for row in zip(doc_ids, token_ids, strict=True)
            ]
            yield pa.record_batch(
                {
                    "shard": [shard_name] * len(lengths),
                    "doc_id": doc_ids,
                    "offset": batch_offset + sizes_to_offsets(lengths)[:-1],
                    "length": lengths,
                    "n_tokens": [len(ids) // width for ids in token_ids],
                }
            )
