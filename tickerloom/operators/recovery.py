"""Recover text from corrupted filings that standard extraction would garble or lose."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, regexp_replace

from tickerloom.execution import with_column_once
from tickerloom.functions.markup import with_plain_text
from tickerloom.operators.filing_text import with_raw_text

RAW_EXCERPT_CHARACTERS = 10_000

_CONTROL = r"\x00-\x08\x0e-\x1b\x7f"
_BASE64 = "[A-Za-z0-9+/]"
# Base64-encoded magic bytes of PDF, PNG, JPEG, GIF and ZIP files.
_BASE64_FILE_SIGNATURES = "JVBERi0|iVBORw0KGgo|/9j/|R0lGOD|UEsDB"
# Length alone would also match gene sequences and serial numbers. Require a "base64," marker, a
# known file signature, or wrapped lines where the first line is mixed case.
_BASE64_DATA = (
    rf"(?<!{_BASE64})(?:(?:(?<=base64,)|(?={_BASE64_FILE_SIGNATURES}))(?:{_BASE64}{{60,}}+\n?+)++"
    rf"|(?=[A-Z0-9+/]*+[a-z])(?=[a-z0-9+/]*+[A-Z])(?:{_BASE64}{{60,76}}+\n){{3,}}+){_BASE64}*+=*+"
)

# Maps each corruption type to a regex matching the text to remove. Patterns are applied in order.
CORRUPTION_PATTERNS = {
    "uuencoded_file": r"(?md)^begin [0-7]{3,4} .*+(?:\n(?!</[A-Z])[ -`]*+$)*+(?:\nend$)?",
    "base64_data": _BASE64_DATA,
    "binary_data": f"[{_CONTROL}]++",
    # An unclosed comment or block would otherwise consume the rest of the document.
    "unclosed_comment": r"<!--(?!(?:[^<-]++|<(?!!--)|-(?!->))*+-->)",
    "unclosed_block": (
        r"(?i)<(script|style|ix:hidden|xbrli:xbrl)(?=[\s>])[^<>]*+(?<!/)>"
        r"(?!(?:[^<]++|<(?!/?\1[\s>]))*+</\1)[^<]*+"
    ),
    "cut_off_tag": r"</?[A-Za-z][^<>]*+\z",
}


def with_repaired_text(documents: DataFrame) -> DataFrame:
    """Remove all known types of corruption from `raw_text`."""
    repaired_text = col("raw_text")
    for pattern in CORRUPTION_PATTERNS.values():
        repaired_text = regexp_replace(repaired_text, pattern, " ")
    return with_column_once(documents, "raw_text", repaired_text)


def recover_texts(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with best-effort `content`, the detected `damage` and an `outcome`.

    The outcome is 'intact', 'repaired' or, if a corrupted file still yields no text, 'raw_excerpt'.
    In that case `content` holds the start of the raw text for manual review.
    """
    is_valid = is_valid_utf8(col("file_bytes").cast("string"))
    documents = with_raw_text(files.withColumn("is_valid", is_valid)).selectExpr(
        "* EXCEPT (is_valid)",
        "raw_text AS mended",
        "if(is_valid, array(), array('invalid_bytes')) AS damage",
    )
    for corruption_type, pattern in CORRUPTION_PATTERNS.items():
        documents = _apply_repair(
            documents, corruption_type, regexp_replace("mended", pattern, " ")
        )
    recovery_failed = "text = '' AND size(damage) > 0"
    return with_plain_text(documents, "text", "mended").selectExpr(
        "* EXCEPT (raw_text, mended, text)",
        f"if({recovery_failed}, 'raw_excerpt', if(size(damage) > 0, 'repaired', 'intact')) AS outcome",
        f"if({recovery_failed}, left(raw_text, {RAW_EXCERPT_CHARACTERS}), text) AS content",
    )


def _apply_repair(
    documents: DataFrame, corruption_type: str, repaired_text: Column
) -> DataFrame:
    return with_column_once(documents, "_next", repaired_text).selectExpr(
        "* EXCEPT (mended, damage, _next)",
        "_next AS mended",
        f"if(_next = mended, damage, array_append(damage, '{corruption_type}')) AS damage",
    )
