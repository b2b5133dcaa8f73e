"""Jobs that extract structure from filings: item sections, XBRL facts and attachments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tickerloom.execution import repartition_if_small, with_column_once
from tickerloom.functions.text import first_non_empty
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.filing_text import with_raw_text
from tickerloom.operators.filings import is_document
from tickerloom.operators.submissions import unpack
from tickerloom.operators.xbrl import extract_xbrl_facts
from tickerloom.schemas import TableSpec

SUBMISSION_DOCUMENTS = TableSpec(
    "submission_documents",
    """
    origin string NOT NULL, file_id bigint NOT NULL, file_path string, doc_pos int NOT NULL,
    doc_type string, file_name string, encoding string, size_bytes bigint, sha256 string,
    content binary
    """,
    keys=("origin", "file_id", "doc_pos"),
)

# Words and punctuation that introduce a cross-reference, as in "see Item 1A. Risk Factors".
_CROSS_REFERENCE_WORDS = (
    "see also in under to of and or with within per by from this our".split()
)
_CROSS_REFERENCE_PUNCTUATION = ',;(“"–—-'

# Matches "Item 1A. Risk", "Item 7: Results", "Item 8 - Statements", "Item 8.01 Other" and similar.
_HEADING = r"(?:Item|ITEM) (\d\d?\.\d\d|\d\d?[A-C]?(?= ?[.:–—-]))(?: ?[.:–—-]++ ?| )(?=[A-Z\[])"
_BEFORE_HEADING = rf" (?={_HEADING})(?<![{_CROSS_REFERENCE_PUNCTUATION}] )(?<!\b(?i:{'|'.join(_CROSS_REFERENCE_WORDS)}) )"
# Matches a heading with its title and an optional page number, but no body text.
_BARE_HEADING = rf"\A{_HEADING}(?:[^.]++\z|[^.]++[. ]++\d++(?: (?i:part) [IV]++)?\z)"


def filing_sections(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Split each stored filing at its item headings into sections such as risk factors or results.

    Cross-references and table of contents entries do not start a section. Text before the first
    heading has a null `item`. Joining the sections with spaces reproduces the full text.
    """
    df = Lake.open(spark, data).filings()
    df = with_column_once(df, "pieces", split("content", _BEFORE_HEADING))
    items = transform(
        "pieces", lambda piece: regexp_extract(piece, rf"\A{_HEADING}", 1)
    )
    df = with_column_once(df, "items", items)
    indices = sequence(lit(0), size("pieces") - 1)
    df = with_column_once(
        df, "starts", F.filter(indices, lambda i: (i == 0) | ~_is_toc_entry(i))
    )

    def build_section(start: Column, position: Column) -> Column:
        end = coalesce(get("starts", position + 1), size("pieces"))
        text = array_join(F.slice("pieces", start + 1, end - start), " ")
        item = when(~_is_toc_entry(start), first_non_empty(get("items", start)))
        return struct(
            position.alias("section_pos"), text.alias("text"), item.alias("item")
        )

    sections = inline(transform("starts", build_section))
    return df.select("accession_number", "ticker", "filing_type", sections)


def filing_xbrl_facts(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Extract numeric inline XBRL facts from documents, with their periods and units.

    `origin` is the document's source table. `value` has its scale and sign applied, and is null
    if the fact is not written in digits.
    """
    return extract_xbrl_facts(
        _read_filing_and_report_texts(spark, data, is_document())
    ).drop("file_path")


def submission_unpack(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Split every full submission file into its report, exhibits and attachments.

    Writes the documents and their decoded bytes to `submission_documents` and returns the metadata.
    """
    lake = Lake.open(spark, data)
    texts = _read_filing_and_report_texts(
        spark, lake, col("file_path").endswith("/full-submission.txt")
    )
    documents = unpack(texts).selectExpr(
        "*", "bigint(length(content)) AS size_bytes", "sha2(content, 256) AS sha256"
    )
    return (
        lake.table(SUBMISSION_DOCUMENTS)
        .overwrite(documents)
        .drop("file_path", "content")
    )


def _read_filing_and_report_texts(
    spark: SparkSession, data: LakeLike, predicate: Column
) -> DataFrame:
    lake = Lake.open(spark, data)
    filings, reports = (
        repartition_if_small(lake.read(name).filter(predicate), "file_id").select(
            lit(name).alias("origin"), "file_id", "file_path", "file_bytes"
        )
        for name in ("filing_files", "xbrl_files")
    )
    return with_raw_text(filings.union(reports))


def _is_toc_entry(index: Column) -> Column:
    """Check if `pieces[index]` is a table of contents entry: a bare heading that repeats later.

    The last entry includes the text after the table, so it is detected from the preceding entry.
    """

    def is_entry(i: Column) -> Column:
        return get("pieces", i).rlike(_BARE_HEADING) & is_repeated_later(i)

    def is_repeated_later(i: Column) -> Column:
        position_from_end = array_position(reverse("items"), get("items", i))
        return size("items") - position_from_end > i

    first_item = get(array_remove("items", ""), 0)
    is_last_entry = (
        is_entry(index - 1)
        & is_repeated_later(index)
        & (get("items", index) != first_item)
    )
    return coalesce(is_entry(index) | is_last_entry, lit(False))
