"""Executor-side file access through Arrow file systems."""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_BATCH_BYTES = 16 << 20


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    root_uri, path = _split_uri(uri)
    if root_uri == "file:":
        return fs.LocalFileSystem(), path
    file_system, base_path = fs.FileSystem.from_uri(
        root_uri.replace("s3a://", "s3://", 1) + "/"
    )
    return file_system, base_path.rstrip("/") + path


def read_file_content(uri: Column | str) -> Column:
    """Read the file at each URI as bytes, in size-bounded batches. A null URI returns null."""

    @arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs_cache: dict[str, tuple[fs.FileSystem, str]] = {}

        def read_bytes(root_uri: str, path: str) -> bytes:
            if root_uri not in fs_cache:
                fs_cache[root_uri] = open_file_system(root_uri)
            file_system, base_path = fs_cache[root_uri]
            with file_system.open_input_stream(
                base_path + path, compression=None
            ) as stream:
                return stream.read()

        for batch in batches:
            buffer, buffered_bytes = [], 0
            for file_uri in batch.to_pylist():
                buffer.append(file_uri and read_bytes(*_split_uri(file_uri)))
                buffered_bytes += len(buffer[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.array(buffer, pa.binary())

    return read(uri)


def _split_uri(uri: str) -> tuple[str, str]:
    """Split a URI into its root and path. The path is not percent-encoded, so it is kept as is."""
    parts = urlsplit(uri, "file")
    root_uri = (
        f"{parts.scheme}://{parts.netloc}" if parts.netloc else f"{parts.scheme}:"
    )
    return root_uri, uri.removeprefix(root_uri)
