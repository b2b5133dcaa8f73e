"""File selection steps for filing ingestion, each exposed as a job for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tickerloom.execution import materialize
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import filing_text, filings
from tickerloom.operators.filings import FILING_KEY, FILINGS_PER_FORM, FORM_KEY
from tickerloom.operators.joins import lookup_join
from tickerloom.schemas import FORMS

_FILE_COLUMNS = ("file_name", "file_id", "size_bytes")


def filing_form_filter(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Keep the files of annual, quarterly and current reports for watchlist tickers."""
    lake = Lake.open(spark, data)
    return filings.filter_by_ticker_and_form(
        _read_filing_files(lake), lake.symbols()
    ).select(*FILING_KEY, *_FILE_COLUMNS)


def filing_candidate_filter(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Keep the primary file candidates: documents that are larger than an index stub."""
    file_metadata = _read_filing_files(Lake.open(spark, data))
    return file_metadata.filter(filings.is_candidate()).select(
        *FILING_KEY, *_FILE_COLUMNS
    )


def filing_primary_file(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Select the largest candidate file of every downloaded filing, regardless of ticker or form."""
    folders = filings.aggregate_filing_folders(
        _read_filing_files(Lake.open(spark, data))
    )
    return filings.select_primary_files(folders).select(*FILING_KEY, *_FILE_COLUMNS)


def filings_latest_n(
    spark: SparkSession, data: LakeLike, filings_per_form: int = FILINGS_PER_FORM
) -> DataFrame:
    """List the latest filings per run, watchlist ticker and supported form."""
    lake = Lake.open(spark, data)
    folders = filings.filter_by_ticker_and_form(
        filings.aggregate_filing_folders(_read_filing_files(lake)), lake.symbols()
    )
    latest_filings = filings.select_latest_filings(folders, filings_per_form)
    return latest_filings.select(*FILING_KEY, "listing_seq", "recency_rank")


def filing_primary_files(
    spark: SparkSession, data: LakeLike, filings_per_form: int = FILINGS_PER_FORM
) -> DataFrame:
    """Select the primary files of the latest filings per run, watchlist ticker and form.

    The primary file is the largest document, which is the report itself rather than an exhibit or
    an index. Selection uses only metadata, so no file contents are read.
    """
    lake = Lake.open(spark, data)
    primary_files = filings.select_files_to_ingest(
        lake.read("filing_files"), lake.symbols(), filings_per_form
    )
    return primary_files.select(
        *FORM_KEY, "ticker_ord", "accession_number", *_FILE_COLUMNS, "fetched_at"
    )


def filing_outcomes(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Report whether each downloaded filing was selected for loading, or why it was skipped.

    `outcome` is the first check that the filing fails: 'unwatched', 'other_form', 'not_newest',
    'no_candidate' or 'noise'. Otherwise it is 'offered'.
    """
    lake = Lake.open(spark, data)
    symbols = lake.symbols()
    folders = materialize(filings.aggregate_filing_folders(_read_filing_files(lake)))
    latest_filings = filings.select_latest_filings(
        filings.filter_by_ticker_and_form(folders, symbols)
    )
    primary_files = filings.with_file_bytes(
        filings.select_primary_files(latest_filings), lake.read("filing_files")
    )
    noise_flags = filing_text.with_noise_flag(filing_text.with_raw_text(primary_files))
    outcome = (
        when(isnull("ticker_ord"), "unwatched")
        .when(~col("filing_type").isin(*FORMS), "other_form")
        .when(isnull("recency_rank"), "not_newest")
        .when(isnull("is_noise"), "no_candidate")
        .when(col("is_noise"), "noise")
        .otherwise("offered")
    )
    join_keys = list(FILING_KEY)
    return (
        lookup_join(folders, symbols, "ticker", "left")
        .join(latest_filings.select(*join_keys, "recency_rank"), join_keys, "left")
        .join(noise_flags.select(*join_keys, "is_noise"), join_keys, "left")
        .select(*join_keys, "files", "total_bytes", outcome.alias("outcome"))
    )


def _read_filing_files(lake: Lake) -> DataFrame:
    return filings.select_file_metadata(lake.read("filing_files"))
