"""Access to a job's landing inputs and warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession

from tickerloom.execution import new_scratch_path
from tickerloom.functions.dates import run_day
from tickerloom.operators.watchlist import get_watchlist_symbols
from tickerloom.schemas import FILINGS, LANDING_SCHEMAS, NEWS, STOCKS, TableSpec
from tickerloom.session import configure
from tickerloom.sources.downloads import LandingInput
from tickerloom.sources.filing_tree import FilingScope
from tickerloom.sources.landing import find_landed
from tickerloom.store.files import Folder
from tickerloom.store.table import Table, empty_dataframe

# These inputs default to empty, leaving e.g. stocks without history or articles without page text.
_OPTIONAL_TABLES = ("price_bars", "article_pages", "xbrl_files", "stored_filings")


@dataclass(frozen=True)
class Lake:
    """A read-only landing folder paired with a warehouse folder for output tables.

    Attributes:
        spark: The Spark session.
        landing: Contains each input as `<name>.parquet` or as a `<name>` folder of raw downloads.
        warehouse: Contains one folder per output table.
        frames: Overrides for landing inputs, by name. A value of None marks the input as missing.
        run_time: The UTC fetch timestamp assigned to files in an undated filing tree.
        unusable_files: Raw files from `opened` inputs that produced no rows, with reject reasons.
    """

    spark: SparkSession
    landing: str
    warehouse: str
    frames: Mapping[str, LandingInput | None] = field(default_factory=dict)
    run_time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    unusable_files: tuple[DataFrame, ...] = ()

    def __post_init__(self) -> None:
        configure(self.spark)
        if not Folder(self.spark, self.landing).exists():
            raise FileNotFoundError(f"There is no landing folder {self.landing}")

    @classmethod
    def open(cls, spark: SparkSession, lake_or_path: LakeLike) -> Lake:
        """Return a lake unchanged, or create one from a landing path with a scratch warehouse."""
        if isinstance(lake_or_path, Lake):
            return lake_or_path
        return cls(spark, str(lake_or_path), new_scratch_path(spark, "warehouse"))

    def using(self, **frames: DataFrame | LandingInput | None) -> Lake:
        """Return a copy with the given inputs overridden, e.g. by a watchlist or a single batch."""
        df_inputs = {
            name: LandingInput(df)
            for name, df in frames.items()
            if isinstance(df, DataFrame)
        }
        return replace(self, frames={**self.frames, **frames, **df_inputs})

    def pinned(self, *names: str, scope: FilingScope | None = None) -> Lake:
        """Return a copy that snapshots these inputs' listings so every read sees the same files."""
        return self.using(**{name: self._find(name, scope) for name in names})

    def narrowed(self, name: str, filter_fn: Callable[[DataFrame], DataFrame]) -> Lake:
        """Return a copy with `filter_fn` applied to an input's index of rows or raw files."""
        return self.using(**{name: self.input(name).narrowed(filter_fn)})

    def opened(self, name: str) -> Lake:
        """Return a copy with an input's raw files parsed once and any unusable files recorded."""
        parsed_df, rejected_files = self.input(name).open()
        return replace(
            self.using(**{name: parsed_df}),
            unusable_files=(*self.unusable_files, *rejected_files),
        )

    def input(
        self, name: str, since: date | None = None, until: date | None = None
    ) -> LandingInput:
        """Return an unread input, optionally filtered to the runs from `since` through `until`."""
        landing_input = self._find(name)
        if landing_input is None:
            if name not in _OPTIONAL_TABLES:
                raise FileNotFoundError(f"{self.landing} holds no {name}")
            return LandingInput(empty_dataframe(self.spark, LANDING_SCHEMAS[name]))
        if since:
            landing_input = landing_input.narrowed(
                lambda index: index.filter(_run_day_column(index) >= since)
            )
        if until:
            landing_input = landing_input.narrowed(
                lambda index: index.filter(_run_day_column(index) <= until)
            )
        return landing_input

    def read(
        self, name: str, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read an `input` with its declared schema.

        Raw files and `run_day=<date>` partitions outside the date range are pruned.
        """
        return self.input(name, since, until).open().rows.drop("run_day")

    def rows_per_run(self, name: str, until: date | None = None) -> dict[date, int]:
        """Count an input's rows or raw files per run. Collects at most one row per calendar day."""
        index = self.input(name, until=until).index
        return dict(index.groupBy(_run_day_column(index)).count().dropna().collect())

    def table(self, spec: TableSpec) -> Table:
        """Return a warehouse table. A new table is seeded from its `stored_<name>` input, if any."""
        table = Table(self.spark, spec, f"{self.warehouse}/{spec.name}")
        if table.version.number:
            return table
        seed = self._find(f"stored_{spec.name}")
        return Table(self.spark, spec, table.location, seed=seed and seed.index)

    def symbols(self) -> DataFrame:
        """Return one row per watchlist symbol."""
        return get_watchlist_symbols(self.read("watchlist"))

    def stocks(self) -> DataFrame:
        return self.table(STOCKS).read()

    def news(self) -> DataFrame:
        return self.table(NEWS).read()

    def filings(self) -> DataFrame:
        return self.table(FILINGS).read()

    def _find(self, name: str, scope: FilingScope | None = None) -> LandingInput | None:
        if name in self.frames:
            return self.frames[name]
        return find_landed(self.spark, self.landing, name, self.run_time, scope)


def _run_day_column(df: DataFrame) -> Column:
    return df["run_day"] if "run_day" in df.columns else run_day()


# Passed to every job along with the session: a landing path, or a Lake that also sets a warehouse.
LakeLike = str | PathLike | Lake
