"""Compute a source's changes to its target table before they are committed.

Source and output rows are counted as they are materialized, and the table's row count comes from
its last summary, so building a summary needs no extra scan.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tickerloom.execution import run_in_parallel, materialize_with_metrics
from tickerloom.functions.dates import run_day
from tickerloom.ingest.rejects import quarantine_rejects
from tickerloom.ingest.source import Source
from tickerloom.lake import Lake
from tickerloom.operators.conform import filter_accepted, conform, filter_rejected
from tickerloom.operators.joins import prefiltered_join, lookup_join
from tickerloom.operators.merge import rows_to_write, with_new_flag
from tickerloom.schemas import TableSpec
from tickerloom.store.key_index import lookup_stored_keys
from tickerloom.store.table import Table

logger = logging.getLogger(__name__)

_REJECT_METRICS = {"flawed": "reject_reason IS NOT NULL"}


@dataclass(frozen=True)
class Summary:
    """Metrics for one merge. Every replacement counts as saved, even if the row is unchanged."""

    source: str
    run_day: date | None
    tickers_count: int
    offered: int
    inserted: int
    replaced: int
    skipped: int
    total_saved: int
    table_rows: int


SUMMARY_COLUMNS = """
    source string, run_day date, tickers_count bigint, offered bigint, inserted bigint,
    replaced bigint, skipped bigint, total_saved bigint, table_rows bigint
"""


@dataclass(frozen=True)
class PreparedLoad:
    """Rows staged for writing to a table, each tagged with its `run_day`, and their counts."""

    source: Source
    rows: DataFrame
    offered: dict[date | None, int]
    inserted: dict[date | None, int]
    tickers_count: int
    stored_rows: int

    def summary(self, day: date | None = None, already_counted: int = 0) -> Summary:
        """Summarize one day's run, or all runs if None, excluding `already_counted` source rows."""
        inserted = self.inserted[day]
        source_count = max(self.offered[day] - already_counted, inserted)
        replaced = source_count - inserted if self.source.table.replaces else 0
        cumulative_inserts = sum(
            n for run, n in self.inserted.items() if day is None or run <= day
        )
        return Summary(
            source=self.source.label,
            run_day=day,
            tickers_count=self.tickers_count,
            offered=source_count,
            inserted=inserted,
            replaced=replaced,
            skipped=source_count - inserted - replaced,
            total_saved=inserted + replaced,
            table_rows=self.stored_rows + cumulative_inserts,
        )


def prepare_load(
    lake: Lake,
    source: Source,
    table: Table,
    days: Sequence[date] = (),
    finished: Collection[date] = (),
) -> PreparedLoad:
    """Validate the source rows, select the rows to write and quarantine the rejects.

    With `days`, the result matches merging each day in turn; otherwise a key updated on several
    days keeps only its final row. `finished` lists the days in the input that were already merged.
    """
    spec, lake, runs = source.table, source.opened(lake), days or [None]
    metric_exprs = (
        _build_run_metrics(runs, offered="if(reject_reason IS NULL, listings, 0)")
        | _REJECT_METRICS
    )
    (source_df, source_metrics), tickers_count, stored_row_count = run_in_parallel(
        lake.spark,
        lambda: materialize_with_metrics(
            _validate_source_rows(lake, source), **metric_exprs
        ),
        lake.read("watchlist").count,
        lambda: get_row_count(table),
    )
    rejects = [
        *([source.rejects(lake)] if source.rejects else []),
        *lake.unusable_files,
    ]
    if source_metrics["flawed"]:
        rejects.append(filter_rejected(source_df))
    (staged_df, staged_metrics), reject_count = run_in_parallel(
        lake.spark,
        lambda: _prepare_rows_with_counts(
            lake, source, filter_accepted(source_df), table, days, finished
        ),
        lambda: quarantine_rejects(lake, spec, *rejects),
    )
    if staged_metrics["flawed"]:
        reject_count += quarantine_rejects(lake, spec, filter_rejected(staged_df))

    if staged_metrics.get("warned"):
        for (warning,) in (
            filter_accepted(staged_df).select("warning").dropna().toLocalIterator()
        ):
            logger.warning("%s", warning)
    if not spec.keys:
        logger.warning(
            "%s declares no key, so every document is appended", source.label
        )
    if not tickers_count:
        logger.warning("The ticker list is empty, so %s saves nothing", source.label)
    if reject_count:
        logger.warning(
            "%s set %d rows aside in %s_rejects", source.label, reject_count, spec.name
        )
    source_counts = {
        run: source_metrics[f"offered {run}"] - staged_metrics[f"withdrawn {run}"]
        for run in runs
    }
    insert_counts = {run: staged_metrics[f"inserted {run}"] for run in runs}
    return PreparedLoad(
        source,
        filter_accepted(staged_df),
        source_counts,
        insert_counts,
        tickers_count,
        stored_row_count,
    )


def get_row_count(table: Table) -> int:
    """Return the row count recorded by the table's last write, falling back to a full count."""
    recorded_count = table.version.notes.get("table_rows")
    return table.read().count() if recorded_count is None else recorded_count


def _build_run_metrics(
    runs: Sequence[date | None], **metric_exprs: str
) -> dict[str, str]:
    """Build per-day expressions for `materialize_with_metrics`. A run of None covers all days."""
    return {
        f"{name} {run}": f"if(run_day = DATE'{run}', {expr}, NULL)" if run else expr
        for name, expr in metric_exprs.items()
        for run in runs
    }


def _validate_source_rows(lake: Lake, source: Source) -> DataFrame:
    """Validate the source rows on the columns available before enrichment, and add `run_day`."""
    source_df = source.offers(lake)
    validated_df = conform(
        source_df, source.table, source_df.columns if source.complete else None
    )
    return validated_df.withColumn("run_day", run_day())


def _prepare_rows_with_counts(
    lake: Lake,
    source: Source,
    source_df: DataFrame,
    table: Table,
    days: Sequence[date],
    finished: Collection[date],
) -> tuple[DataFrame, dict[str, int]]:
    """Select and enrich the rows to write, validate the added columns and collect metrics."""
    spec = source.table
    existing_keys = lookup_stored_keys(table, source_df)

    def with_insert_flag(df: DataFrame, valid_condition: str) -> DataFrame:
        """Flag the first valid row of each new key as an insert, in replace mode only."""
        if not spec.replaces:
            return df
        df = with_new_flag(df.drop("_inserts"), existing_keys, spec, "_inserts")
        if not days:
            return df
        first_day = F.expr(f"min(if({valid_condition}, run_day, NULL))")
        is_first = col("run_day") == first_day.over(Window.partitionBy(*spec.keys))
        return df.withColumn("_inserts", col("_inserts") & is_first)

    staged_df = rows_to_write(
        source_df, existing_keys, spec, source.order, ["run_day"] if days else []
    )
    if source.row_id:
        staged_df = prefiltered_join(
            source_df, staged_df.select(source.row_id), source.row_id
        )
    staged_df = with_insert_flag(staged_df, "true")
    if source.complete:
        staged_df = source.complete(lake, staged_df)
    if not spec.keys:
        staged_df = staged_df.withColumn(
            "listings", F.expr("explode(array_repeat(1L, int(listings)))")
        )

    metric_exprs = _REJECT_METRICS | _build_run_metrics(
        days or [None],
        inserted="reject_reason IS NULL" + (" AND _inserts" if spec.replaces else ""),
        withdrawn="if(reject_reason IS NULL, 0, listings)",
    )
    if "warning" in set(staged_df.columns) - set(spec.columns):
        metric_exprs["warned"] = "reject_reason IS NULL AND warning IS NOT NULL"
    staged_df, metrics = materialize_with_metrics(
        conform(staged_df, spec, set(spec.columns) - set(source_df.columns)),
        **metric_exprs,
    )
    if not finished and not metrics["flawed"]:
        return staged_df, metrics
    # Recompute the insert flags: if a key's first row is dropped, a later row becomes the insert.
    staged_df = (
        _exclude_already_merged(staged_df, table.read(), spec, finished)
        if finished
        else staged_df
    )
    return materialize_with_metrics(
        with_insert_flag(staged_df, "reject_reason IS NULL"), **metric_exprs
    )


def _exclude_already_merged(
    df: DataFrame, target_df: DataFrame, spec: TableSpec, finished: Collection[date]
) -> DataFrame:
    """Drop rows that would add duplicates or overwrite newer data when finished days are rerun."""
    if spec.replaces:
        merged_df = filter_accepted(df).filter(col("run_day").isin(*finished))
        latest_runs = merged_df.groupBy(struct(*spec.keys).alias("_key"))
        latest_runs = latest_runs.agg(F.max("run_day").alias("_newest"))
        joined_df = lookup_join(
            df.withColumn("_key", struct(*spec.keys)), latest_runs, "_key", "left"
        )
        return joined_df.filter("(run_day < _newest) IS NOT TRUE").drop(
            "_key", "_newest"
        )
    if spec.keys:
        return df
    if "fetched_at" not in spec.columns:
        raise ValueError(
            f"{spec.name} needs a key or a column fetched_at to take late rows"
        )
    existing_df = target_df.filter(run_day().isin(*finished))
    new_df = (
        filter_accepted(df)
        .select(spec.columns)
        .exceptAll(existing_df)
        .select("*", run_day())
    )
    return new_df.unionByName(filter_rejected(df), allowMissingColumns=True)
