"""Locate the members of a ZIP or ZIP64 file by reading only its directory and header records."""

import struct
from typing import NamedTuple

import pyarrow as pa

from tickerloom.llm.shards import read_range

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# ZIP record signatures and struct formats. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4s6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<4s28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4s22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_ID = 1
_UTF8_FLAG = 1 << 11


class Member(NamedTuple):
    """A ZIP member with its compression `method`, data `offset` and compressed `size` in bytes."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List the members in the central directory, raising `ValueError` if it is corrupt."""
    num_entries, directory_size, directory_offset = _find_directory(file)
    directory = read_range(file, directory_offset, directory_size)
    pos = 0
    members = []
    for _ in range(num_entries):
        flags, method, size, uncompressed_size, *lengths, header_offset = (
            _unpack_record(_DIRECTORY_ENTRY, directory, pos)
        )
        pos += _DIRECTORY_ENTRY.size
        name = directory[pos : pos + lengths[0]].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[pos + lengths[0] : pos + lengths[0] + lengths[1]]
        pos += sum(lengths)
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        # Name and extra field lengths can differ between the local header and central directory.
        offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_read_record(_LOCAL_HEADER, file, header_offset))
        )
        members.append(Member(name, method, offset, size))
    return members


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real record's comment ends at EOF.
    pos = max(tail_size - eocd_size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        *directory_info, comment_length = _unpack_record(_EOCD, tail, pos)
        if pos + eocd_size + comment_length != tail_size:
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_LOCATOR.signature, pos - locator_size
        ):
            return _read_record(
                _ZIP64_EOCD,
                file,
                *_unpack_record(_ZIP64_LOCATOR, tail, pos - locator_size),
            )
        return tuple(directory_info)
    raise ValueError("The file has no ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _read_record(
    layout: _RecordLayout, file: pa.NativeFile, offset: int
) -> tuple[int, ...]:
    return _unpack_record(layout, read_range(file, offset, layout.size), 0)


def _unpack_record(layout: _RecordLayout, data: bytes, offset: int) -> tuple[int, ...]:
    if offset + layout.size > len(data) or not data.startswith(
        layout.signature, offset
    ):
        raise ValueError(
            f"The ZIP record {layout.signature!r} is not where the directory says"
        )
    return struct.unpack_from(layout.fields, data, offset)[1:]
