"""Vectorized encoding of Arrow columns, nested to any depth, as BSON 1.1 documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Element type codes from the BSON specification.
_DOUBLE = b"\x01"
_STRING = b"\x02"
_DOCUMENT = b"\x03"
_ARRAY = b"\x04"
_BINARY = b"\x05"
_BOOLEAN = b"\x08"
_DATETIME = b"\x09"
_NULL = b"\x0a"
_INT32 = b"\x10"
_INT64 = b"\x12"

_SIZE_BYTES = 4


def encode_documents(rows: pa.StructArray) -> pa.BinaryArray:
    """Encode each row as a BSON document, preserving field order and adding no id.

    Nulls are written explicitly. Integers use 32 bits where they fit, NaNs are normalized to the
    quiet NaN, and timestamps are treated as UTC and rounded down to milliseconds.

    Raises:
        ValueError: If a column has an unsupported type, such as map or decimal.
    """
    fields = zip(rows.type, rows.flatten(), strict=True)
    return _frame_documents(
        _concat_binary(
            *(_encode_elements(field.name.encode(), values) for field, values in fields)
        )
    )


def split_documents(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield each document in a BSON stream. Raises ValueError if one is truncated or corrupt."""
    while size_bytes := stream.read(_SIZE_BYTES):
        size = int.from_bytes(size_bytes, "little", signed=True)
        document = size_bytes + stream.read(max(size - _SIZE_BYTES, 0))
        if size <= _SIZE_BYTES or len(document) != size or document[-1]:
            raise ValueError("The dump holds a document that is cut off or damaged")
        yield document


def read_first_string(document: bytes) -> str | None:
    """Return the value of a document's first field, or None if it is not a string."""
    if document[_SIZE_BYTES : _SIZE_BYTES + 1] != _STRING:
        return None
    start = document.index(0, _SIZE_BYTES) + 1 + _SIZE_BYTES
    size = int.from_bytes(document[start - _SIZE_BYTES : start], "little")
    return document[start : start + size - 1].decode(errors="replace")


def _encode_elements(names: bytes | pa.Array, values: pa.Array) -> pa.Array:
    (type_code, payload), is_null = _encode_values(values), values.is_null()
    return _concat_binary(
        pc.if_else(is_null, _NULL, type_code),
        names,
        b"\0",
        pc.if_else(is_null, b"", payload),
    )


def _encode_values(values: pa.Array) -> tuple[bytes | pa.Array, pa.Array]:
    """Return the BSON type code and payload of each value. Both are undefined for nulls."""
    data_type = values.type
    if pa.types.is_struct(data_type):
        return _DOCUMENT, encode_documents(values)
    if pa.types.is_list(data_type):
        lengths = values.value_lengths().fill_null(0).to_numpy()
        offsets = np.append(0, lengths.cumsum())
        indices = pa.array(np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths))
        elements = _encode_elements(
            indices.cast(pa.string()).cast(pa.binary()), values.flatten()
        )
        return _ARRAY, _frame_documents(
            pc.binary_join(pa.ListArray.from_arrays(offsets, elements), b"")
        )
    if data_type in (pa.string(), pa.large_string()):
        return _STRING, _concat_binary(
            _encode_lengths(values, 1), values.cast(pa.binary()), b"\0"
        )
    if data_type in (pa.binary(), pa.large_binary()):
        return _BINARY, _concat_binary(
            _encode_lengths(values, 0), b"\0", values.cast(pa.binary())
        )
    if pa.types.is_floating(data_type):
        doubles = values.cast(pa.float64()).fill_null(0).to_numpy()
        return _DOUBLE, _pack_numbers(
            np.where(np.isnan(doubles), np.nan, doubles), "<f8"
        )
    if pa.types.is_integer(data_type):
        numbers = _to_int64(values)
        fits_int32 = pa.array(numbers == numbers.astype(np.int32))
        int32_bytes = _pack_numbers(numbers, "<i4")
        int64_bytes = _pack_numbers(numbers, "<i8")
        return pc.if_else(fits_int32, _INT32, _INT64), pc.if_else(
            fits_int32, int32_bytes, int64_bytes
        )
    if pa.types.is_boolean(data_type):
        return _BOOLEAN, _pack_numbers(_to_int64(values), "u1")
    if pa.types.is_timestamp(data_type) or pa.types.is_date(data_type):
        return _DATETIME, _pack_numbers(
            _to_int64(values.cast(pa.timestamp("us"))) // 1000, "<i8"
        )
    raise ValueError(f"A column of {data_type} cannot be exported as BSON")


def _frame_documents(elements: pa.Array) -> pa.Array:
    return _concat_binary(_encode_lengths(elements, _SIZE_BYTES + 1), elements, b"\0")


def _encode_lengths(values: pa.Array, extra_bytes: int) -> pa.Array:
    return _pack_numbers(_to_int64(pc.binary_length(values)) + extra_bytes, "<i4")


def _to_int64(values: pa.Array) -> np.ndarray:
    return values.cast(pa.int64()).fill_null(0).to_numpy()


def _pack_numbers(numbers: np.ndarray, dtype: str) -> pa.Array:
    data = numbers.astype(dtype)
    packed = pa.Array.from_buffers(
        pa.binary(data.itemsize), len(data), [None, pa.py_buffer(data)]
    )
    return packed.cast(pa.binary())


def _concat_binary(*parts: bytes | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
