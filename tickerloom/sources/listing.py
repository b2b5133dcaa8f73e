"""Distributed file listing on the executors.

Spark's built-in file sources hold the full listing on the driver and skip empty files and names
that start with an underscore. Here the executors traverse the tree breadth-first instead, and
folders are repartitioned at each step so that one large subtree does not cause skew.
"""

from collections.abc import Collection, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tickerloom.execution import materialize_with_metrics
from tickerloom.functions.files import open_file_system

ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "size_bytes": pa.int64()}
)
ENTRY_COLUMNS = "path string, is_folder boolean, size_bytes bigint"

# Empty marker file indicating that no more files will arrive in its folder.
SUCCESS_MARKER = "_SUCCESS"


def list_top_level(spark: SparkSession, root: str) -> DataFrame:
    """Run `list_entries` on the folder at the URI `root`. A missing folder yields no rows."""
    return list_entries(
        spark.range(1).selectExpr("'' AS path", "true AS is_folder"), root
    )


def list_entries(
    entries: DataFrame,
    root: str,
    levels: int = 1,
    through: Collection[str] | None = None,
) -> DataFrame:
    """List the entries at depth `levels` below the folders in `entries`.

    If `through` is given, only intermediate folders with those names are traversed. Each entry has
    a `path` relative to the root (with a leading '/'), `is_folder` and `size_bytes`.
    """

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_file_system(root)

        def walk_folder(folder: str, depth: int) -> Iterator[dict]:
            for entry in file_system.get_file_info(
                fs.FileSelector(base_path + folder, allow_not_found=True)
            ):
                path = f"{folder}/{entry.base_name}"
                is_folder = entry.type == fs.FileType.Directory
                if depth == 1:
                    yield {
                        "path": path,
                        "is_folder": is_folder,
                        "size_bytes": entry.size,
                    }
                elif is_folder and (through is None or entry.base_name in through):
                    yield from walk_folder(path, depth - 1)

        for batch in batches:
            records = [
                entry
                for path in batch["path"].to_pylist()
                for entry in walk_folder(path, levels)
            ]
            yield pa.RecordBatch.from_pylist(records, ENTRY_SCHEMA)

    folders = repartition_by_path(entries.filter("is_folder").select("path"))
    return folders.mapInArrow(list_batches, ENTRY_COLUMNS)


def list_all_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under the URI `root`, with the columns of `list_files_recursive`."""
    return list_files_recursive(list_top_level(spark, root), root)


def list_files_recursive(entries: DataFrame, root: str) -> DataFrame:
    """List files in or under `entries`: relative `path`, `name`, `size_bytes` and `file_uri`."""
    levels, folder_count = [], 1
    while folder_count:
        level, metrics = materialize_with_metrics(entries, folders="is_folder")
        levels.append(level)
        entries = list_entries(level, root)
        folder_count = metrics["folders"]
    files = reduce(DataFrame.union, levels).filter(
        f"NOT (is_folder OR endswith(path, '/{SUCCESS_MARKER}'))"
    )
    return files.withColumn("file_uri", concat(lit(root), "path")).selectExpr(
        "substr(path, 2) AS path",
        "split_part(path, '/', -1) AS name",
        "size_bytes",
        "file_uri",
    )


def repartition_by_path(entries: DataFrame) -> DataFrame:
    """Repartition across all cores. The rows are so small that Spark would use one partition."""
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "path"
    )
