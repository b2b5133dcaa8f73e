"""A keyed Parquet table with atomic commits, so an interrupted write cannot corrupt it.

Plain Parquet has no MERGE, and a folder cannot be overwritten while it is read. So each write goes
to a new folder, and a small version file, created last, lists the folders that make up the table::

    <table>/data/<id>/part-*.parquet
    <table>/versions/00000003.json

Files are never modified in place or deleted. A table supports one writer at a time.
"""

import bisect
import itertools
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.operators.merge import (
    drop_superseded_rows,
    apply_changes,
    rows_to_write,
)
from tickerloom.schemas import TableSpec
from tickerloom.store.files import Folder

# Once a table reaches this many data folders, the newest ones are compacted into one.
MAX_FOLDERS = 16

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    Attributes:
        number: The version number, starting at 1. It is 0 before the first write.
        folders: Data folders, oldest first. In a replace table, later rows supersede earlier ones.
        progress: The checkpoint of each resumable writer, such as a stream's last batch.
        notes: Commit metadata recorded by the writer.
    """

    number: int = 0
    folders: Sequence[str] = ()
    progress: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Table:
    """A snapshot of a stored table as of when it was opened, plus writes made through this object.

    Until the first write, reads return `seed`, which that write then persists. A write raises
    FileExistsError if another writer has committed a version in the meantime.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        location: str,
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.location = location
        self._versions = Folder(spark, f"{location}/versions")
        self.version = self._latest_version()
        self._seed = None if self.version.number else seed

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_traced().drop(*self.spec.hidden)

    def read_traced(self, transform: _Transform = lambda df: df) -> DataFrame:
        """Read the table with its hidden columns, which are null for rows supplied without them.

        Args:
            transform: A row-wise transform that filters rows or adds columns. It runs before
                superseded rows are dropped, to reduce the amount of data shuffled.
        """
        folders = self.version.folders
        spec = self.spec.as_stored
        if not folders:
            return transform(
                self._traced(self._seed or empty_dataframe(self.spark, spec.ddl))
            )
        return (
            self._newest_rows(folders, transform)
            if spec.replaces
            else transform(self._scan(*folders))
        )

    def last_written(self) -> DataFrame:
        """Return the rows of the latest write. After a rewrite, this is the whole table."""
        return self._scan(self.version.folders[-1])

    def notes(self, ddl: str) -> DataFrame:
        """Return each `version` number with its commit metadata, parsed with the schema `ddl`."""
        if not self.version.number:
            return empty_dataframe(self.spark, f"version bigint, {ddl}")
        notes = empty_dataframe(self.spark, ddl).schema.simpleString()
        versions = self.spark.read.json(
            self._versions.location, f"number bigint, notes {notes}"
        )
        return versions.selectExpr("number AS version", "notes.*")

    def merge(self, incoming: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Merge rows using the table's keys and write mode, and return the merged table.

        Rows are deduplicated by key, keeping the first by `order`, or the last in a replace table.
        """
        self.add(rows_to_write(incoming, self.read(), self.spec, order))
        return self.read()

    def add(
        self,
        df: DataFrame | None,
        *,
        rewrite: bool = False,
        progress: Mapping[str, int] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit rows, progress and notes atomically as one new version.

        Args:
            df: One row per key. All keys must be new unless this is a replace table.
            rewrite: Rewrite the whole table, so that reading it is a plain scan. Otherwise only
                `df` is written, and a replace table is merged on read.
            progress: Checkpoints to store, keyed by writer.
            notes: Commit metadata to record for this write.
        """
        folders = self.version.folders
        if rewrite or self._seed is not None:
            merged = self.read_traced()
            if df is not None:
                merged = apply_changes(merged, self._traced(df), self.spec.as_stored)
            folders = [self._write(merged)]
        elif df is not None:
            if len(folders) >= MAX_FOLDERS:
                folders = self._folded(folders)
            folders = [*folders, self._write(df)]
        self._publish(folders, progress or {}, notes or {})

    def overwrite(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Replace the table's contents with `df`, and return the written rows."""
        self._publish([self._write(df)], {}, notes or {})
        return self.read()

    def compact(self) -> None:
        """Rewrite the table into one data folder to speed up reads after many small writes."""
        self.add(None, rewrite=True)

    def _latest_version(self) -> Version:
        """Find the latest version by binary search. Numbers have no gaps, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._versions.has(_version_file(number))

        upper_bound = next(2**n for n in itertools.count() if is_missing(2**n))
        latest = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest:
            return Version()
        return Version(**json.loads(self._versions.read_text(_version_file(latest))))

    def _scan(self, *folders: str) -> DataFrame:
        paths = [f"{self.location}/data/{folder}" for folder in folders]
        return self.spark.read.schema(self.spec.as_stored.ddl).parquet(*paths)

    def _traced(self, df: DataFrame) -> DataFrame:
        missing_columns = (name for name in self.spec.hidden if name not in df.columns)
        return df.selectExpr(
            "*", *(f"bigint(NULL) AS {name}" for name in missing_columns)
        )

    def _newest_rows(
        self, folders: Sequence[str], transform: _Transform = lambda df: df
    ) -> DataFrame:
        if len(folders) == 1:
            return transform(self._scan(*folders))
        layers = [
            self._scan(name).withColumn("_layer", lit(i))
            for i, name in enumerate(folders)
        ]
        df = transform(reduce(DataFrame.union, layers))
        is_latest_layer = col("_layer") == len(layers) - 1
        older_rows = drop_superseded_rows(
            df.filter(~is_latest_layer), reduce(DataFrame.union, layers[1:]), self.spec
        )
        return older_rows.union(df.filter(is_latest_layer)).drop("_layer")

    def _folded(self, folders: Sequence[str]) -> list[str]:
        """Compact the newest folders (at least two) into one, and return the new folder list.

        To limit write amplification, compaction extends to an older folder only once the combined
        size of the newer ones reaches its own.
        """
        sizes = [
            Folder(self.spark, f"{self.location}/data/{name}").size()
            for name in folders
        ]
        start_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(start_candidates, len(folders) - 2)
        to_compact = folders[start:]
        df = (
            self._newest_rows(to_compact)
            if self.spec.replaces
            else self._scan(*to_compact)
        )
        if self.spec.cluster_by:
            df = df.orderBy(self.spec.cluster_by)
        return [*folders[:start], self._write(df)]

    def _write(self, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        output = self._traced(df).select(self.spec.as_stored.columns)
        output.write.parquet(f"{self.location}/data/{folder}")
        return folder

    def _publish(
        self,
        folders: Sequence[str],
        progress: Mapping[str, int],
        notes: Mapping[str, Any],
    ) -> None:
        number = self.version.number + 1
        version = Version(number, folders, {**self.version.progress, **progress}, notes)
        self._versions.create_text(
            _version_file(number), json.dumps(asdict(version), default=str)
        )
        self.version, self._seed = version, None


def _version_file(number: int) -> str:
    return f"{number:08d}.json"


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], ddl).limit(0)
