"""Materialization, partitioning and execution helpers that leave a DataFrame's rows unchanged."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode, expr, xxhash64

from tickerloom.store.files import hadoop_path

# Session config key for the row-count threshold of broadcast joins.
MAX_BROADCAST_ROWS_KEY = "spark.tickerloom.maxBroadcastRows"

# Typical Parquet row group size, the smallest unit into which a file read can be split.
_ROW_GROUP_BYTES = 128 << 20

# Folders created by `materialize` in the innermost `scratch_scope`.
_created_folders: ContextVar[list] = ContextVar("created")
# Maps each DataFrame returned by `materialize` to its backing folder.
_materialized_folders: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder inside the shared folder that `spark.checkpoint.dir` points to.

    Only a local session may have no checkpoint folder; it then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return (
        f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a new scratch folder, deleted on application exit, and read them back.

    This survives executor loss, truncates the lineage and lets Spark plan later joins from actual
    sizes instead of estimates. The returned DataFrame is bound to `spark` if one is given.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.mode("errorifexists").parquet(folder)
    file_system, scratch_path = hadoop_path(spark, folder)
    file_system.deleteOnExit(scratch_path)
    _created_folders.get([]).append((file_system, scratch_path))
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = file_system, scratch_path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `rows` and collect the sum of each SQL expression during the write.

    No extra Spark job is needed. The sums come from the write tasks, and Spark counts only one
    attempt per task, so they are exact even if executors are lost.
    """
    observation = Observation()
    sums = (
        expr(f"coalesce(sum(bigint({sql})), 0)").alias(name)
        for name, sql in metrics.items()
    )
    materialized_df = materialize(rows.observe(observation, *sums))
    return materialized_df, observation.get


def next_pass(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the current iteration and delete the previous iteration's scratch folder."""
    rows = materialize(rows)
    if previous in _materialized_folders:
        _delete_folder(*_materialized_folders.pop(previous))
    return rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created within this scope.

    This prevents a process that merges many batches from exhausting scratch space.
    """
    folders: list = []
    token = _created_folders.set(folders)
    try:
        yield
    finally:
        _created_folders.reset(token)
        for file_system, scratch_path in folders:
            _delete_folder(file_system, scratch_path)


def materialize_stage(
    previous: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a stage with `next_pass`, then delete its intermediate scratch folders."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(next_pass, previous, stage(previous))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that a join may broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_KEY, "500000"))


def hint_build_side(rows: DataFrame) -> DataFrame:
    """Hint a narrow DataFrame as the build side of its next join, so the other side is streamed.

    Materializes and counts the rows to choose a broadcast join for small inputs, or otherwise a
    shuffle hash join, which avoids a sort.
    """
    rows = materialize(rows)
    is_small = rows.count() <= get_max_broadcast_rows(rows.sparkSession)
    return rows.hint("broadcast" if is_small else "shuffle_hash")


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores if the input files are too few and too small to use them all.

    Use before expensive per-row parsing. Large tables are never shuffled.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < parallelism:
        return rows
    file_system, sample_path = hadoop_path(spark, unquote(files[0]))
    if (
        len(files) * file_system.getFileStatus(sample_path).getLen()
        >= parallelism * _ROW_GROUP_BYTES
    ):
        return rows
    # Hash the key, or Spark would skip the shuffle after an aggregation on the same key.
    return rows.repartition(parallelism, xxhash64(key))


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown inlines a derived column's expression at every reference in a filter.
    Filters are not pushed through generators, so the value is exploded from a one-element array.
    """
    return rows.withColumn(name, explode(array(value)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _delete_folder(file_system: JavaObject, scratch_path: JavaObject) -> None:
    file_system.delete(scratch_path, True)
    file_system.cancelDeleteOnExit(scratch_path)
