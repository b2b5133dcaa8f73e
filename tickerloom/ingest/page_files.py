"""Look up fetched article pages by URL, using an index to prune Parquet files."""

from pyspark.sql import DataFrame

from tickerloom.execution import materialize
from tickerloom.lake import Lake
from tickerloom.operators.joins import lookup_join
from tickerloom.schemas import ARTICLE_PAGES, TableSpec
from tickerloom.sources.landing import read_parquet_files
from tickerloom.store.key_index import lookup_stored_keys

# Maps each URL to the Parquet files that contain it. Files are immutable and identified by URI.
PAGE_FILES = TableSpec("page_files", "url string, file string", keys=("url",))

# Up to this many files, a full scan is faster than an index lookup.
_FEW_FILES = 256


def read_pages_for_urls(lake: Lake, urls: DataFrame) -> DataFrame:
    """Read all landed and imported page requests for these `url` values. May include other URLs."""
    pages_input = lake.input("article_pages")
    landed_pages = pages_input.index.drop("run_day")
    if pages_input.parse:
        landed_pages = materialize(
            pages_input.parse(lookup_join(landed_pages, urls, "url", "left_semi")).rows
        )
    elif "article_pages" not in lake.frames:
        landed_pages = _find_files_with_urls(lake, landed_pages, urls)
    imported_table = lake.table(ARTICLE_PAGES)
    if not imported_table.version.folders:
        return landed_pages
    return landed_pages.unionByName(
        _find_files_with_urls(lake, imported_table.read(), urls),
        allowMissingColumns=True,
    )


def _find_files_with_urls(lake: Lake, scan: DataFrame, urls: DataFrame) -> DataFrame:
    """Prune a large Parquet scan to the files containing any of the URLs, indexing each file once.

    Only file URIs are collected to the driver, which already holds them in Spark's file listing.
    """
    files = set(map(_normalize_uri, scan.inputFiles()))
    if len(files) <= _FEW_FILES:
        return scan
    index_table = lake.table(PAGE_FILES)
    indexed_files = (
        index_table.notes("files array<string>").selectExpr("explode(files)").collect()
    )
    if new_files := sorted(files - {file for (file,) in indexed_files}):
        pages = read_parquet_files(lake.spark, scan.schema, new_files)
        index_table.add(
            pages.selectExpr("url", "_metadata.file_path AS file"),
            notes={"files": new_files},
        )
    matches = lookup_join(
        lookup_stored_keys(index_table, urls, also=["file"]), urls, "url", "left_semi"
    )
    matching_files = {
        _normalize_uri(file) for (file,) in matches.select("file").distinct().collect()
    }
    return read_parquet_files(lake.spark, scan.schema, sorted(matching_files & files))


def _normalize_uri(uri: str) -> str:
    """Normalize `scheme:///` to `scheme:/`, since Spark uses both forms for URIs without a host."""
    return uri.replace(":///", ":/", 1)
