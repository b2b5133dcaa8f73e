"""Readers for article pages stored as raw response bytes, in any character encoding::

    <folder>/[<any sub-folders>/]<request id>.html
    <folder>/requests/*

A URL does not fit into a file name, so `requests` holds the crawler's log. Each line is a JSON
object with `request_id`, `url`, `fetched_at` (UTC) and `http_status`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, regexp_extract

from tickerloom.execution import materialize
from tickerloom.functions.charsets import decode_page_column
from tickerloom.functions.files import read_file_content
from tickerloom.operators.picks import first_per_key
from tickerloom.sources.downloads import LandingInput, ReadResult
from tickerloom.sources.listing import list_all_files, repartition_by_path
from tickerloom.store.files import Folder

LOG_FOLDER = "requests"

_REQUEST_COLUMNS = ("request_id", "url", "fetched_at", "http_status")
_LOG_SCHEMA = "request_id bigint, url string, fetched_at string, http_status int"


def list_pages(spark: SparkSession, folder: str) -> LandingInput:
    """List a folder of raw pages as `article_pages`. Logged requests with no file have null `html`.

    Log lines and files are deduplicated by request ID, keeping the first. Malformed log lines and
    files that are misnamed or missing from the log are reported as rejects.
    """
    root = Folder(spark, folder)
    files = list_all_files(spark, root.uri).filter(
        ~col("path").startswith(f"{LOG_FOLDER}/")
    )
    request_id = regexp_extract("name", r"\A(-?\d+)\.html?\z", 1).try_cast("bigint")
    files = files.select(request_id.alias("request_id"), "path", "file_uri")

    log_paths = [f"{folder}/{LOG_FOLDER}"] if root.has(LOG_FOLDER) else []
    lines = spark.read.schema("value string").text(log_paths, recursiveFileLookup=True)
    lines = lines.filter("trim(value) != ''").withColumn(
        "line", from_json("value", _LOG_SCHEMA)
    )
    lines = lines.select("value", "line.*")
    lines = lines.withColumn("fetched_at", col("fetched_at").try_cast("timestamp_ntz"))
    is_valid = expr(
        "request_id IS NOT NULL AND url IS NOT NULL AND fetched_at IS NOT NULL"
    )
    joined = materialize(
        lines.filter(is_valid)
        .select(*_REQUEST_COLUMNS)
        .join(files, "request_id", "full")
    )

    unmatched_files = joined.filter("url IS NULL").selectExpr(
        "request_id AS fetch_id",
        "if(request_id IS NULL, 'misnamed', 'not_logged') AS reject_reason",
        "path AS raw",
    )
    malformed_lines = lines.filter(~is_valid).selectExpr(
        "'bad_log_line' AS reject_reason", "value raw"
    )
    index = first_per_key(
        joined.dropna(subset="url"), ["request_id"], [*_REQUEST_COLUMNS, "path"]
    )
    return LandingInput(index, _read_pages, [unmatched_files, malformed_lines])


def decode_pages(index: DataFrame) -> DataFrame:
    """Read and decode the files in a `list_pages` index, adding `encoding`, `html` and `flaw`."""
    pages = repartition_by_path(index).withColumn(
        "page", decode_page_column(read_file_content("file_uri"))
    )
    return pages.select(*_REQUEST_COLUMNS, "path", "page.*")


def _read_pages(index: DataFrame) -> ReadResult:
    return ReadResult(decode_pages(index).select(*_REQUEST_COLUMNS, "html"))
