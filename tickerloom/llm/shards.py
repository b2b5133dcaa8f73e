"""Read and write binary shard files in a folder shared by all executors.

Each task attempt writes a uniquely named file, which only becomes visible once it is listed in a
Parquet table committed by Spark. A failed or retried task can at worst leave an orphan file that is
never read.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from tickerloom.functions.files import open_file_system
from tickerloom.store.files import Folder


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI for use in tasks. Fail if it already exists."""
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    return folder.create().uri


def get_read_parallelism(spark: SparkSession) -> int:
    """Return the number of read tasks. File listings are so small that Spark would use only one."""
    return 2 * spark.sparkContext.defaultParallelism


def generate_shard_name(suffix: str) -> str:
    return f"shard-{uuid.uuid4().hex}{suffix}"


def create_shard(uri: str) -> pa.NativeFile:
    file_system, path = open_file_system(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_shard(uri: str) -> pa.NativeFile:
    """Open a file for reading byte ranges."""
    file_system, path = open_file_system(uri)
    return file_system.open_input_file(path)


@contextmanager
def shard_opener(
    folder: str, max_open: int
) -> Iterator[Callable[[str], pa.NativeFile]]:
    """Yield a function that opens files by name over one connection, LRU-caching `max_open` handles."""
    file_system, path = open_file_system(folder)
    open_files: dict[str, pa.NativeFile] = {}

    def open_file(name: str) -> pa.NativeFile:
        open_files[name] = open_files.pop(name, None) or file_system.open_input_file(
            f"{path}/{name}"
        )
        if len(open_files) > max_open:
            open_files.pop(next(iter(open_files))).close()
        return open_files[name]

    try:
        yield open_file
    finally:
        for file in open_files.values():
            file.close()


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or offset + length > file.size():
        raise ValueError(f"The file ends before the {length} bytes at offset {offset}")
    return file.read_at(length, offset)
