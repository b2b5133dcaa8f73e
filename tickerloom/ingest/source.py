"""The interface for defining built-in and custom ingestion sources."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tickerloom.lake import Lake
from tickerloom.operators.bars import filter_by_fetch_ids
from tickerloom.operators.watchlist import join_watchlist
from tickerloom.schemas import TableSpec
from tickerloom.sources.filing_tree import FilingScope


@dataclass(frozen=True)
class Source:
    """Defines how to load one table from landed data.

    Attributes:
        name: The name used to look up the source in the registry.
        table: The target table's schema, keys and merge mode.
        landed: The primary input, which receives new rows with each run. Daily runs and streams
            pass the source a lake with this input filtered to the current batch. If None, the
            source has no daily runs and is always merged in a single commit.
        documents: Returns the source rows to merge. Each row has `ticker`, `fetched_at`, the key
            columns and the `order` columns. A row may also set its own `reject_reason`, or a
            `warning` to log if it is saved.
        order: The columns that define merge order, used to resolve duplicate keys.
        label: The display name used in summaries. Defaults to `name`.
        complete: Enriches rows with columns that are expensive to compute. Receives only the rows
            that will be written.
        rejects: Returns invalid input rows that never reach the `documents` output, each with
            `ticker`, `fetched_at`, `reject_reason` and `raw`.
        follows: Secondary inputs read by `complete`. Their rows join to `landed` on `fetch_id`
            and may arrive late. The matching stored rows are then enriched again, which
            requires a `traced` table in replace mode.
        forms: Limits a filing tree listing to the watchlist tickers' folders for these form types.
        row_id: A unique ID column for sources with large rows. If set, the rows to write are
            selected on a narrow projection, then joined back to the full rows on this column.
    """

    name: str
    table: TableSpec
    landed: str | None
    documents: Callable[[Lake], DataFrame]
    order: tuple[str, ...] = ("fetched_at",)
    label: str = ""
    complete: Callable[[Lake, DataFrame], DataFrame] | None = None
    rejects: Callable[[Lake], DataFrame] | None = None
    follows: tuple[str, ...] = ()
    forms: tuple[str, ...] = ()
    row_id: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "label", self.label or self.name)
        if self.follows and not (
            self.complete and self.table.traced and self.table.replaces
        ):
            raise ValueError(
                f"{self.name} needs `complete` and a traced table in replace mode"
            )

    def pinned(self, lake: Lake) -> Lake:
        """Return a lake with a fixed snapshot of the file listings for this source's inputs."""
        if not self.landed:
            return lake
        scope = FilingScope(lake.symbols(), self.forms) if self.forms else None
        return lake.pinned(self.landed, *self.follows, scope=scope)

    def opened(self, lake: Lake) -> Lake:
        """Return a lake with raw files parsed only for the fetches in the current batch."""
        lake = self.pinned(lake)
        for name in self.follows:
            if lake.input(name).parse:
                batch_fetches = lake.input(self.landed).index
                lake = lake.narrowed(
                    name, partial(filter_by_fetch_ids, fetches=batch_fetches)
                ).opened(name)
        return lake.opened(self.landed) if self.landed else lake

    def offers(self, lake: Lake) -> DataFrame:
        """Return the source rows for watchlist tickers. Each row counts `listings` times.

        If that column already exists, the source has done the watchlist join, so it is skipped.
        """
        documents = self.documents(lake)
        if "listings" in documents.columns:
            return documents
        return join_watchlist(documents, lake.symbols())
