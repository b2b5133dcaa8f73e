"""Select the primary file for each filing.

Selection uses only paths and sizes. File contents are joined in afterwards, for the selected files
only, and never pass through a sort or a window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    substring_index,
    when,
)

from tickerloom.execution import repartition_if_small
from tickerloom.functions.dates import run_day
from tickerloom.functions.files import read_file_content
from tickerloom.operators.joins import prefiltered_join
from tickerloom.operators.picks import top_per_key
from tickerloom.operators.watchlist import join_watchlist
from tickerloom.schemas import FORMS

FILINGS_PER_FORM = 1

# Supported document suffixes, in tie-break order for files of equal size.
DOCUMENT_SUFFIXES = ("htm", "html", "txt")
# Files up to this size are index stubs.
STUB_BYTES = 1000

FORM_KEY = ("run_day", "ticker", "filing_type")
FILING_KEY = (*FORM_KEY, "accession_number")
# Precedence for duplicate filings: earliest run, then watchlist order, then form rank.
OFFER_ORDER = ("run_day", "ticker_ord", "form_rank")

_PATH_PARTS = ("ticker", "filing_type", "accession_number", "file_name")


def is_document() -> Column:
    """Return true for files with a supported suffix, which must be lowercase."""
    return expr(
        " OR ".join(f"endswith(file_path, '.{suffix}')" for suffix in DOCUMENT_SUFFIXES)
    )


def is_candidate() -> Column:
    """Return true for files eligible to be their filing's primary file."""
    return is_document() & (col("size_bytes") > STUB_BYTES)


def with_path_parts(files: DataFrame) -> DataFrame:
    """Keep files at `<ticker>/<form>/<accession number>/<name>` and add those parts as columns."""
    parts = (
        f"split_part(file_path, '/', {n}) AS {name}"
        for n, name in enumerate(_PATH_PARTS, 1)
    )
    return files.filter(files.file_path.rlike(r"\A[^/]++(?:/[^/]++){3}\z")).selectExpr(
        "*", *parts
    )


def select_file_metadata(files: DataFrame) -> DataFrame:
    """Return the rows of `with_path_parts`, adding `run_day` and dropping `file_bytes`."""
    return with_path_parts(files.drop("file_bytes").withColumn("run_day", run_day()))


def filter_by_ticker_and_form(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep files or filings for watchlist tickers and supported forms, and add `form_rank`."""
    ranked = df.withColumn(
        "form_rank", array_position(lit(list(FORMS)), df.filing_type)
    )
    return join_watchlist(ranked.filter(df.filing_type.isin(*FORMS)), symbols)


def aggregate_filing_folders(files: DataFrame) -> DataFrame:
    """Aggregate `select_file_metadata` rows by run and filing into totals and a `primary` file.

    The primary file is the largest candidate, regardless of suffix, or null if there is none.
    """
    suffix = substring_index("file_name", ".", -1)
    sort_key = struct(
        (-col("size_bytes")).alias("negative_size"),
        array_position(lit(list(DOCUMENT_SUFFIXES)), suffix).alias("suffix_rank"),
        "file_name",
        "file_id",
        "fetched_at",
    )
    return files.groupBy(*FILING_KEY).agg(
        F.max("listing_seq").alias("listing_seq"),
        F.min(when(is_candidate(), sort_key)).alias("primary"),
        count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def select_latest_filings(
    folders: DataFrame, per_form: int | None = FILINGS_PER_FORM
) -> DataFrame:
    """Return the latest `per_form` filings for each run, ticker and form, or all if it is None."""
    if per_form is None:
        return folders
    newest_first = [desc("listing_seq"), desc("accession_number")]
    return top_per_key(folders, FORM_KEY, newest_first, per_form, "recency_rank")


def select_primary_files(folders: DataFrame) -> DataFrame:
    """Keep filings that have a primary file and flatten its fields into columns."""
    return folders.filter("primary IS NOT NULL").selectExpr(
        "* EXCEPT (primary, listing_seq, files, total_bytes)",
        "primary.file_name",
        "primary.file_id",
        "-primary.negative_size AS size_bytes",
        "primary.fetched_at",
    )


def select_files_to_ingest(
    files: DataFrame, symbols: DataFrame, per_form: int | None = FILINGS_PER_FORM
) -> DataFrame:
    """Return the primary files of the latest filings for watchlist tickers.

    The limit applies first, so there is no fallback to an older filing when one has no candidate.
    """
    folders = filter_by_ticker_and_form(
        aggregate_filing_folders(select_file_metadata(files)), symbols
    )
    return select_primary_files(select_latest_filings(folders, per_form))


def with_file_bytes(selected: DataFrame, files: DataFrame) -> DataFrame:
    """Add `file_bytes` to the selected files.

    A directory source opens only those files. A table source filters out the rest during the scan.
    """
    if "file_uri" in files.columns:
        with_uris = selected.join(files.select("file_id", "file_uri"), "file_id")
        repartitioned = with_uris.repartition(
            selected.sparkSession.sparkContext.defaultParallelism, "file_uri"
        )
        return repartitioned.withColumn(
            "file_bytes", read_file_content("file_uri")
        ).drop("file_uri")
    contents = repartition_if_small(
        files.filter(is_candidate()).select("file_id", "file_bytes"), "file_id"
    )
    return prefiltered_join(contents, selected, "file_id")
