"""Entry points for merging sources into their target tables."""

import logging
from collections.abc import Sequence, Set
from dataclasses import asdict
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tickerloom.execution import run_in_parallel, scratch_scope
from tickerloom.functions.dates import run_day
from tickerloom.ingest.late_parts import take_late_parts
from tickerloom.ingest.load import (
    SUMMARY_COLUMNS,
    PreparedLoad,
    Summary,
    prepare_load,
    get_row_count,
)
from tickerloom.ingest.registry import Registry
from tickerloom.ingest.source import Source
from tickerloom.lake import Lake
from tickerloom.schemas import FILINGS, NEWS, STOCKS, TableSpec
from tickerloom.store.table import Table

logger = logging.getLogger(__name__)

DEFAULT_SOURCES = ("SEC",)

_DAILY_RUNS = "daily runs"
# Longer backlogs are split into multiple loads, since each load tracks several metrics per day.
_DAYS_PER_LOAD = 32

# A merge that replaces more than this fraction of a table rewrites it, so reads are a plain scan.
_REWRITE_THRESHOLD = 0.2


def ingest(
    lake: Lake,
    source_names: Sequence[str] = DEFAULT_SOURCES,
    registry: Registry | None = None,
    *,
    daily: bool = False,
    until: date | None = None,
) -> list[Summary]:
    """Ingest the named sources in parallel for the tickers on the lake's watchlist.

    Args:
        lake: Provides the inputs and the warehouse.
        source_names: The sources to run. An unknown name raises ValueError before any write.
        registry: Resolves the source names. Defaults to the built-in sources.
        daily: Commit pending data one day at a time using `apply_daily_runs`. Otherwise all
            landed data is merged in a single commit. A keyless table already loaded by daily runs
            always stays in daily mode, since a full merge would append duplicate rows.
        until: The last day to apply in daily mode.
    """
    sources = list(map((registry or Registry()).get, dict.fromkeys(source_names)))
    if len({source.table.name for source in sources}) < len(sources):
        raise ValueError(
            "Sources that fill the same table have to be run one after another"
        )

    def ingest_source(source: Source) -> list[Summary]:
        requires_daily = (
            not source.table.keys
            and _DAILY_RUNS in lake.table(source.table).version.progress
        )
        if source.landed and (daily or requires_daily):
            return apply_daily_runs(lake, source, until)
        return [run_source(lake, source)]

    results = run_in_parallel(
        lake.spark, *(partial(ingest_source, source) for source in sources)
    )
    return [summary for result in results for summary in result]


@scratch_scope()
def run_source(
    lake: Lake, source: Source, batch: tuple[str, int] | None = None
) -> Summary:
    """Merge all landed data for a source and commit it atomically with its summary.

    Streaming callers pass their stream ID and batch ID as `batch`, which is recorded in the same
    commit. Micro-batches are small and frequent, so they are added without rewriting the table.
    """
    table = lake.table(source.table)
    load = prepare_load(lake, source, table)
    summary = load.summary()
    table.add(
        load.rows if summary.total_saved else None,
        rewrite=batch is None
        and summary.replaced > _REWRITE_THRESHOLD * summary.table_rows,
        progress=dict([batch] if batch else []),
        notes=asdict(summary),
    )
    logger.info("%s", summary)
    return summary


@scratch_scope()
def apply_daily_runs(
    lake: Lake, source: Source, until: date | None = None
) -> list[Summary]:
    """Apply daily runs that have unprocessed rows, oldest first, up to and including `until`.

    Pending days are processed in batches. Each day's rows are then committed atomically with its
    ledger entry, which records the day's landed row count. An interruption therefore never loses
    or repeats a day, and a day that receives late-arriving rows becomes pending again. Late rows
    are written exactly once and never overwrite a row from a later day. Late rows in a `follows`
    input update the stored rows with the same `fetch_id` and leave the ledger unchanged.
    """
    table, lake = lake.table(source.table), source.pinned(lake)
    (applied_counts, source_counts), landed_counts = run_in_parallel(
        lake.spark,
        lambda: _get_applied_runs(table),
        lambda: lake.rows_per_run(source.landed, until),
    )
    dependency_progress = take_late_parts(
        lake, source, table, finished=list(applied_counts)
    )
    backlog = sorted(
        day for day, count in landed_counts.items() if count != applied_counts.get(day)
    )
    if dependency_progress and applied_counts and not backlog:
        table.add(
            None,
            progress=dependency_progress,
            notes={"table_rows": get_row_count(table)},
        )

    results = []
    for start in range(0, len(backlog), _DAYS_PER_LOAD):
        days = backlog[start : start + _DAYS_PER_LOAD]
        load = _prepare_daily_load(lake, source, table, days, applied_counts.keys())
        daily_summaries = [load.summary(day, source_counts.get(day, 0)) for day in days]
        replaced_count = sum(summary.replaced for summary in daily_summaries)
        for day, summary in zip(days, daily_summaries, strict=True):
            applied_counts[day] = landed_counts[day]
            table.add(
                (
                    load.rows.filter(col("run_day") == day)
                    if summary.total_saved
                    else None
                ),
                rewrite=day == days[-1]
                and replaced_count > _REWRITE_THRESHOLD * summary.table_rows,
                progress=dependency_progress
                | {_DAILY_RUNS: max(applied_counts).toordinal()},
                notes=asdict(summary) | {"landed_rows": landed_counts[day]},
            )
            logger.info("%s", summary)
        results += daily_summaries
    return results


def get_landed_days(*tables: DataFrame) -> list[date]:
    """Return the distinct run days across the landing tables, oldest first."""
    days = reduce(DataFrame.union, (df.select(run_day()) for df in tables))
    return sorted(row.run_day for row in days.distinct().collect())


def summaries(
    lake: Lake, tables: Sequence[TableSpec] = (STOCKS, NEWS, FILINGS)
) -> DataFrame:
    """Return the summary of every merge into these tables, with the `version` it committed."""
    summary_dfs = (lake.table(spec).notes(SUMMARY_COLUMNS) for spec in tables)
    return reduce(DataFrame.union, summary_dfs).filter("source IS NOT NULL")


def ledger(
    lake: Lake, tables: Sequence[TableSpec] = (STOCKS, NEWS, FILINGS)
) -> DataFrame:
    """Return one row per source and completed daily run. Late rows count toward their run day."""
    sum_columns = ("offered", "inserted", "replaced", "skipped", "total_saved")
    latest_columns = ("version", "tickers_count", "table_rows")
    runs = (
        summaries(lake, tables)
        .filter("run_day IS NOT NULL")
        .groupBy("source", "run_day")
    )
    return runs.agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        *(max_by(name, "version").alias(name) for name in latest_columns),
    )


def _prepare_daily_load(
    lake: Lake,
    source: Source,
    table: Table,
    days: Sequence[date],
    applied_days: Set[date],
) -> PreparedLoad:
    # Also read later applied days to check whether a late row is still the latest for its key.
    later_days = [
        day for day in applied_days if source.table.replaces and day > days[0]
    ]
    days_to_read = sorted({*days, *later_days})
    range_input = lake.input(source.landed, days_to_read[0], days_to_read[-1])
    batch_input = range_input.narrowed(
        lambda index: index.filter(run_day().isin(*days_to_read))
    )
    batch_lake = lake.using(**{source.landed: batch_input})
    return prepare_load(
        batch_lake, source, table, days, finished=applied_days & set(days_to_read)
    )


def _get_applied_runs(table: Table) -> tuple[dict[date, int], dict[date, int]]:
    """Return each applied day's last recorded landed row count and cumulative `offered` count."""
    if _DAILY_RUNS not in table.version.progress:
        return {}, {}
    runs = (
        table.notes("run_day date, landed_rows bigint, offered bigint")
        .dropna(subset="run_day")
        .groupBy("run_day")
        .agg(max_by("landed_rows", "version"), F.sum("offered"))
        .collect()
    )
    return {day: landed_count for day, landed_count, _ in runs}, {
        day: source_count for day, _, source_count in runs
    }
