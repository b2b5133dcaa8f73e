"""Jobs that extract text and header fields from the bytes of every downloaded document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tickerloom.execution import repartition_if_small
from tickerloom.functions.markup import with_plain_text, with_stripped_markup
from tickerloom.functions.text import collapse_whitespace
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import filing_text
from tickerloom.operators.filing_text import MAX_CHARACTERS
from tickerloom.operators.filings import is_document, select_file_metadata
from tickerloom.operators.recovery import recover_texts


def filing_decode(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Decode every document as UTF-8, dropping invalid bytes and normalizing line endings to LF."""
    return _read_raw_texts(spark, data).select("file_id", "raw_text")


def filing_markup_strip(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Replace every document's markup, scripts, styles and XBRL data with spaces."""
    stripped = with_stripped_markup(_read_raw_texts(spark, data), "text", "raw_text")
    return stripped.select("file_id", "text")


def whitespace_collapse(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Collapse whitespace and newlines in every document's source so downloads can be compared."""
    return _read_raw_texts(spark, data).select(
        "file_id", collapse_whitespace("raw_text").alias("text")
    )


def filing_noise_filter(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Filter out documents that contain only numeric data."""
    flagged = filing_text.with_noise_flag(_read_raw_texts(spark, data))
    return flagged.filter("NOT is_noise").drop("is_noise")


def filing_plain_text(
    spark: SparkSession, data: LakeLike, max_characters: int = MAX_CHARACTERS
) -> DataFrame:
    """Convert every document to plain text, flagging noise and truncation.

    Noise is text with only numeric data, such as a table exhibit. It is detected on the full text,
    before truncating to `max_characters`.
    """
    text = col("text")
    return with_plain_text(_read_raw_texts(spark, data), "text", "raw_text").select(
        "file_id",
        filing_text.truncate(text, max_characters).alias("content"),
        filing_text.is_noise(text).alias("is_noise"),
        filing_text.is_too_long(text, max_characters).alias("truncated"),
    )


def content_truncate(
    spark: SparkSession, data: LakeLike, max_characters: int = MAX_CHARACTERS
) -> DataFrame:
    """Truncate the content of stored filings for export to a store with a size limit."""
    filings = Lake.open(spark, data).filings()
    content = col("content")
    return filings.select(
        "accession_number",
        filing_text.truncate(content, max_characters).alias("content"),
        filing_text.is_too_long(content, max_characters).alias("truncated"),
    )


def filing_header_fields(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Extract the company name, filed date and report period from every document's header.

    Dates are returned as written, without validation, and are '' if missing. A missing name falls
    back to the ticker.
    """
    fields = filing_text.header_fields(
        fallback_name=substring_index("file_path", "/", 1)
    )
    return _read_raw_texts(spark, data).withColumns(fields).select("file_id", *fields)


def filing_header_dates(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Extract the filed date and report period from every document's header, or '' if missing."""
    return filing_header_fields(spark, data).drop("company_name")


def filing_company_name(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Extract the company name from every document's header, falling back to the ticker."""
    return filing_header_fields(spark, data).select("file_id", "company_name")


def filing_citation_url(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Build the citation URL for every downloaded filing."""
    file_metadata = select_file_metadata(Lake.open(spark, data).read("filing_files"))
    filings = file_metadata.select("ticker", "accession_number").distinct()
    return filings.withColumn("url", filing_text.citation_url("ticker"))


def corrupt_filing_recovery(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Recover text from documents with malformed markup or binary data, labeling the corruption."""
    return recover_texts(_read_documents(spark, data))


def _read_documents(spark: SparkSession, data: LakeLike) -> DataFrame:
    documents = Lake.open(spark, data).read("filing_files").filter(is_document())
    return repartition_if_small(
        documents.select("file_id", "file_path", "file_bytes"), "file_id"
    )


def _read_raw_texts(spark: SparkSession, data: LakeLike) -> DataFrame:
    return filing_text.with_raw_text(_read_documents(spark, data))
