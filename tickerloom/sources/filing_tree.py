"""Readers for downloaded filings, stored in this layout::

    <root>/[<yyyy-MM-dd>/][sec-edgar-filings/]<ticker>/<form>/<accession number>/<file>

The date identifies the run. A downloader omits it and adds its own top-level folder instead.
An optional `.listing.json` sidecar next to a filing's files holds metadata that the path lacks::

    {"report.htm": {"fetched_at": "2025-06-03T09:05:00", "listing_seq": 17}}
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    when,
)

from tickerloom.execution import materialize, materialize_with_metrics
from tickerloom.functions.dates import parse_date_prefix
from tickerloom.functions.files import read_file_content
from tickerloom.operators.watchlist import filter_to_watchlist
from tickerloom.schemas import FORMS
from tickerloom.sources.listing import repartition_by_path, list_entries, list_top_level
from tickerloom.store.files import Folder

logger = logging.getLogger(__name__)

DOWNLOAD_FOLDER = "sec-edgar-filings"
SIDECAR_FILE = ".listing.json"

_RUN_DATE_PATTERN = r"/(\d{4}-\d\d-\d\d)(?![^/])"
_PATH_PREFIX_PATTERN = rf"\A(?:{_RUN_DATE_PATTERN})?+(?:/{DOWNLOAD_FOLDER}(?![^/]))?+"
_PATH_LEVELS = ("ticker", "filing_type", "accession_number", "file_name")
_SIDECAR_SCHEMA = "map<string, struct<fetched_at: string, listing_seq: bigint>>"

# An accession number is `<filer>-<two-digit year>-<sequence>`. Years 90-99 map to the 1990s.
_ACCESSION = r"\A\d+-(\d\d)-(\d{1,9})\z"
_CENTURY_PIVOT = 90


class FilingScope(NamedTuple):
    """Restricts traversal to the folders matching `symbols.ticker` and `forms`."""

    symbols: DataFrame
    forms: Sequence[str] = FORMS


def list_filing_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the files of dated runs that are at exactly the expected depth, one row per file.

    Returns no rows if the root does not exist. File contents are not read.
    """
    uri = Folder(spark, root).uri
    files = _parse_filing_paths(
        walk_filings(materialize(list_top_level(spark, uri)), uri)
    )
    return files.dropna(subset="run_day").select("run_day", *_PATH_LEVELS, "size_bytes")


def read_filing_tree(
    spark: SparkSession, root: str, run_time: datetime, scope: FilingScope | None = None
) -> DataFrame:
    """Read a filing tree with `build_filing_rows`, optionally restricted to `scope`.

    Logs a warning if the tree is not empty but contains no matching filings.
    """
    folder = Folder(spark, root)
    listing = walk_filings(
        materialize(list_top_level(spark, folder.uri)), folder.uri, scope
    )
    files = build_filing_rows(listing, folder.uri, run_time)
    if files.isEmpty() and not folder.is_empty():
        expected_prefix = (
            "<watched ticker>/<wanted form>" if scope else "<ticker>/<form>"
        )
        logger.warning(
            "%s holds no file at %s/<accession number>/<file>", root, expected_prefix
        )
    return files


def walk_filings(
    entries: DataFrame, root: str, scope: FilingScope | None = None
) -> DataFrame:
    """List the `path` and `size_bytes` of filing files under `entries` (ticker level or above).

    Ticker folders are joined with the symbols before traversal, so folders outside `scope` are
    never listed, regardless of the watchlist's size.
    """
    is_prefix = col("path").rlike(rf"{_PATH_PREFIX_PATTERN}\z")
    children = materialize(list_entries(entries.filter(is_prefix), root))
    ticker_folders = (
        entries.union(children)
        .filter(~is_prefix)
        .union(list_entries(children.filter(is_prefix), root))
    )
    if scope:
        with_ticker = ticker_folders.withColumn(
            "ticker", substring_index("path", "/", -1)
        )
        ticker_folders = filter_to_watchlist(with_ticker, scope.symbols)
    accession_folders = list_entries(
        ticker_folders, root, levels=2, through=scope and scope.forms
    )
    return (
        list_entries(accession_folders, root).filter("NOT is_folder").drop("is_folder")
    )


def build_filing_rows(files: DataFrame, root: str, run_time: datetime) -> DataFrame:
    """Convert the output of `walk_filings` to `filing_files` rows, plus a `file_uri` column.

    Filing content is read only by plans that use `file_bytes`. Sidecar metadata takes precedence.
    Otherwise `fetched_at` falls back to the start of the run date, then to `run_time` (UTC), and
    the accession number approximates the provider's listing order. Unreadable sidecars are ignored.
    """
    is_sidecar = f"file_name = '{SIDECAR_FILE}'"
    with_uri = _parse_filing_paths(files).withColumn(
        "file_uri", concat(lit(root), "path")
    )
    with_id = with_uri.withColumn("file_id", monotonically_increasing_id())
    listing, metrics = materialize_with_metrics(with_id, side_files=is_sidecar)

    sidecar_entries = from_json(
        read_file_content("file_uri").cast("string"), _SIDECAR_SCHEMA
    )
    metadata = repartition_by_path(listing.filter(is_sidecar)).select(
        "path", explode(sidecar_entries)
    )
    metadata = metadata.selectExpr(
        f"left(path, length(path) - {len(SIDECAR_FILE)}) || key AS path", "value.*"
    )
    metadata = (
        materialize(metadata.dropDuplicates(["path"]))
        if metrics["side_files"]
        else metadata.limit(0)
    )

    timestamps = (
        col("fetched_at"),
        col("run_day").cast("string"),
        lit(run_time.isoformat()),
    )
    enriched = listing.filter(f"NOT {is_sidecar}").join(metadata, "path", "left")
    return enriched.select(
        "file_id",
        "file_path",
        coalesce(*(ts.try_cast("timestamp_ntz") for ts in timestamps)).alias(
            "fetched_at"
        ),
        coalesce("listing_seq", _accession_order("accession_number")).alias(
            "listing_seq"
        ),
        "size_bytes",
        read_file_content("file_uri").alias("file_bytes"),
        "file_uri",
    )


def _parse_filing_paths(files: DataFrame) -> DataFrame:
    path_columns = (
        f"split_part(file_path, '/', {i}) AS {name}"
        for i, name in enumerate(_PATH_LEVELS, 1)
    )
    return (
        files.select(
            "path",
            "size_bytes",
            regexp_extract("path", rf"\A{_RUN_DATE_PATTERN}", 1).alias("run"),
        )
        .withColumn("run_day", parse_date_prefix("run"))
        .filter("run = '' OR run_day IS NOT NULL")
        .withColumn("file_path", substring_index("path", "/", -len(_PATH_LEVELS)))
        .selectExpr("*", *path_columns)
    )


def _accession_order(column: str) -> Column:
    year, sequence = (
        regexp_extract(column, _ACCESSION, i).try_cast("bigint") for i in (1, 2)
    )
    full_year = year + when(year >= _CENTURY_PIVOT, 1900).otherwise(2000)
    return coalesce(full_year * 10**9 + sequence, lit(0))
