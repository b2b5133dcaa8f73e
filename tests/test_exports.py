"""Test BSON dumps against examples from the specification and a scalar reference encoder."""

import hashlib
import math
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests import rows
from tests.rows import values
from tickerloom import Lake
from tickerloom.functions.bson import encode_documents, split_documents
from tickerloom.plans.loads.exports import (
    DUMP_FILES,
    DUMP_OVERSIZED,
    document_store_export,
)
from tickerloom.store import dumps


def encode_reference_document(fields):
    body = b""
    for name, value in fields:
        type_code, data = encode_reference_value(value)
        body += bytes([type_code]) + f"{name}\0".encode() + data
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def encode_reference_value(value):
    match value:
        case None:
            return 10, b""
        case str():
            return (
                2,
                struct.pack("<i", len(value.encode()) + 1) + value.encode() + b"\0",
            )
        case float() if math.isnan(value):
            return 1, struct.pack("<Q", 0x7FF8 << 48)
        case float():
            return 1, struct.pack("<d", value)
        case bool():
            return 8, bytes([value])
        case int() if -(2**31) <= value < 2**31:
            return 16, struct.pack("<i", value)
        case int():
            return 18, struct.pack("<q", value)
        case bytes():
            return 5, struct.pack("<ib", len(value), 0) + value
        case datetime():
            return 9, struct.pack(
                "<q", (value - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            )
        case list():
            return 4, encode_reference_document(enumerate(value))
    return 3, encode_reference_document(value.items())


def encoded(*documents):
    return encode_documents(pa.array(documents)).to_pylist()


def read_dumped_documents(lake):
    files = values(lake.table(DUMP_FILES).read(), "file_uri")
    paths = (uri.removeprefix("file:") for (uri,) in files)
    return [document for path in paths for document in split_documents(pa.OSFile(path))]


def test_encoding_matches_bson_spec_examples():
    assert encoded({"hello": "world"}) == [b"\x16\0\0\0\x02hello\0\x06\0\0\0world\0\0"]
    assert encoded({"a": [5.05]}) == [
        b"\x18\0\0\0\x04a\0\x10\0\0\0\x010\x00333333\x14@\0\0"
    ]


def test_encodes_boundary_values_and_nested_nulls():
    noncanonical_nan = struct.unpack("<d", struct.pack("<Q", 0xFFF8_0000_0000_0001))[0]
    integers = [0, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, -(2**63), None] * 2
    documents = [
        dict(
            text="é\0😀",
            doubles=[noncanonical_nan, -0.0, -math.inf, None],
            whole=integers,
        ),
        dict(
            text="",
            doubles=[],
            bars=[None, dict(day=None, n=1)],
            when=datetime(1969, 12, 31),
        ),
        dict(when=datetime(1969, 12, 31, 23, 59, 59, 999_999), flag=True, data=b"\0a"),
        dict(
            bars=[dict(day="x", n=None)],
            when=datetime(2025, 6, 2, 0, 0, 0, 1999),
            flag=False,
        ),
    ]
    struct_array = pa.array(documents)
    for batch in (struct_array, struct_array[1:], struct_array[:0]):
        expected = [encode_reference_document(row.items()) for row in batch.to_pylist()]
        assert encode_documents(batch).to_pylist() == expected


def test_truncated_dump_raises_value_error():
    with pytest.raises(ValueError, match="cut off"):
        list(split_documents(pa.BufferReader(encoded({"a": "b"})[0][:-1])))


def test_every_stored_row_is_exported_once(spark, sample):
    lake = Lake.open(spark, sample)
    expected = []
    documents = []
    for name in ("stocks", "news", "filings"):
        for row in pq.read_table(sample / f"stored_{name}.parquet").to_pylist():
            documents.append(data := encode_reference_document(row.items()))
            key = next(iter(row.values()))
            expected.append(
                (name, key, len(data), hashlib.sha256(data).hexdigest(), True)
            )
    assert values(document_store_export(spark, lake)) == sorted(expected, key=repr)
    assert sorted(read_dumped_documents(lake)) == sorted(documents)


def test_document_one_byte_over_limit_is_quarantined_on_every_export(spark, make_lake):
    max_content_bytes = 2**24 - len(
        encode_reference_document(rows.filing("a", "AAA", content="").items())
    )
    filings = [
        rows.filing(key, "AAA", content="x" * (max_content_bytes + n))
        for n, key in enumerate("ab")
    ]
    lake = make_lake(stored_filings=filings)
    for _ in range(2):
        report = values(
            document_store_export(spark, lake), "doc_key", "size_bytes", "exported"
        )
        assert report == [("a", 2**24, True), ("b", 2**24 + 1, False)]
    assert list(map(len, read_dumped_documents(lake))) == [2**24]
    assert values(lake.table(DUMP_OVERSIZED).read(), "doc_key", "size_bytes") == [
        ("b", 2**24 + 1)
    ]


def test_task_retry_does_not_duplicate_documents(spark, tmp_path, monkeypatch):
    def fail_once_then_encode(batch):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine is gone")
        return encode_documents(batch)

    monkeypatch.setattr(dumps, "encode_documents", fail_once_then_encode)
    files, _ = dumps.write_dump(
        spark.range(0, 9, 1, 2).selectExpr("string(id)"), f"{tmp_path}/d"
    )
    assert values(dumps.describe_dump(files), "doc_key") == [
        (str(n),) for n in range(9)
    ]
    assert len(list(Path(tmp_path, "d").glob("*.bson"))) == 2
