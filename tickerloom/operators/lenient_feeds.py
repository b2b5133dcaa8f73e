"""Lenient parsing of RSS, RDF and Atom feeds that tolerates bad encoding and malformed nesting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from tickerloom.execution import with_column_once
from tickerloom.functions import xml
from tickerloom.functions.binding import let
from tickerloom.functions.markup import with_plain_text
from tickerloom.functions.repair import repair_encoding, sanitise_html
from tickerloom.functions.text import first_non_empty, strip
from tickerloom.functions.xml import ATTRIBUTES
from tickerloom.operators.feeds import DOCUMENT_COLUMNS
from tickerloom.operators.fetches import deduplicate_fetches

# Lowercase source element names for each column across the three formats, in priority order.
_ELEMENTS = {
    "link": ("link",),
    "guid": ("guid", "id", "dc:identifier"),
    "title": ("title", "dc:title"),
    "summary": (
        "description",
        "summary",
        "dc:description",
        "content:encoded",
        "content",
    ),
    "published": ("pubdate", "published", "issued", "dc:date", "updated", "modified"),
    "source_title": ("source", "dc:publisher"),
}

_HTML_HINT_PATTERN = r"(?i)</[a-z]\w*+>|<(?:br|hr|img)\b[^<>]*+>"

# Namespace prefixes that some feeds add to standard elements.
_FEED_NAMESPACE_PREFIX = r"(?:(?:atom|a10|rss):)?+"
_ENTRY_TAG = rf"{_FEED_NAMESPACE_PREFIX}(?:item|entry)(?=[\s/>])"
_FIELD_TAG = (
    rf"{_FEED_NAMESPACE_PREFIX}(?:{'|'.join(sum(_ELEMENTS.values(), ()))})[\s/>]"
)
# An unclosed entry ends at the next entry or at the end of the document.
_ENTRY_PATTERN = (
    rf"(?i:<{_ENTRY_TAG}{ATTRIBUTES}>(?:[^<]++|{xml.OPAQUE}|<(?!/?{_ENTRY_TAG}))*+)"
)
# An unclosed field ends at the next field. A truncated field is skipped.
_FIELD_PATTERN = (
    rf"(?is){xml.OPAQUE}|(?!\A)<(?={_FIELD_TAG}|\w++:|image|author)([^\s/<>]++){ATTRIBUTES}"
    rf"(?:(?<=/)>|>(?:[^<]++|{xml.OPAQUE}|<(?!/?\1[\s/>]))*+</\1\s*+>"
    rf"|>(?:[^<]++|{xml.OPAQUE}|<(?!/?{_FIELD_TAG}))*+(?=<))"
)


def parse_feed_entries(documents: DataFrame) -> DataFrame:
    """Parse feeds into one row per entry, with the `feed_entries` columns plus `feed_format`.

    Fields are stripped, and null when blank. Titles are plain text; summaries are sanitised HTML.
    """
    entries = with_column_once(
        deduplicate_fetches(documents), "text", repair_encoding("rss_text")
    )
    entries = entries.withColumn(
        "feed_format", _detect_feed_format(col("text"))
    ).select(
        "fetch_id",
        posexplode(xml.matches("text", _ENTRY_PATTERN)).alias("entry_pos", "entry"),
        *DOCUMENT_COLUMNS,
        "feed_format",
    )
    fields = transform(
        regexp_extract_all("entry", lit(_FIELD_PATTERN), 0), _split_field
    )
    entries = with_column_once(entries, "fields", transform(fields, _read_field))
    rdf_about = xml.element_text(xml.attribute(col("entry"), "rdf:about"))
    return with_plain_text(entries, "title", _first_non_blank("title")).select(
        "fetch_id",
        "entry_pos",
        *DOCUMENT_COLUMNS,
        "feed_format",
        _first_non_blank("link").alias("link"),
        first_non_empty(_first_non_blank("guid"), rdf_about).alias("guid"),
        "title",
        strip(sanitise_html(_first_non_blank("summary"))).alias("summary"),
        lit(None).cast("string").alias("description"),
        _first_non_blank("published").alias("published"),
        _first_non_blank("source_title").alias("source_title"),
    )


def _detect_feed_format(text: Column) -> Column:
    root = lower(regexp_extract(text, r"(?i)<(?:\w++:)?(rss|rdf|feed)[\s>]", 1))
    return when(root == "feed", "atom").when(root == "", "unknown").otherwise(root)


def _split_field(element: Column) -> Column:
    return struct(
        element.alias("element"),
        lower(
            regexp_extract(element, rf"(?i)\A<{_FEED_NAMESPACE_PREFIX}([^\s/<>]++)", 1)
        ).alias("name"),
        regexp_replace(element, rf"\A<{ATTRIBUTES}>|</[^<>]*+>\z", "").alias("content"),
    )


def _read_field(field: Column) -> Column:
    """Extract a field's `name` and `value`, handling Atom's link `href` and nested source title."""
    element = field["element"]
    name = field["name"]
    content = field["content"]
    is_alternate = xml.attribute(element, "rel").isin("", "alternate")
    alternate_href = when(is_alternate, xml.attribute(element, "href"))
    nested_title = regexp_extract(
        content, rf"(?is)<{_FEED_NAMESPACE_PREFIX}title\b[^>]*+>(.*?)</", 1
    )
    raw_value = (
        when(name == "link", first_non_empty(alternate_href, content))
        .when(name == "source", first_non_empty(nested_title, content))
        .otherwise(content)
    )
    # A summary may contain inline HTML elements rather than escaped text.
    is_inline_html = name.isin(*_ELEMENTS["summary"]) & content.rlike(
        r"\A[^<]*+<[A-Za-z]"
    )
    value = when(is_inline_html, content).otherwise(let(raw_value, xml.element_text))
    value = when(
        name.isin(*_ELEMENTS["title"]), _title_to_html(value, element)
    ).otherwise(value)
    return struct(name.alias("name"), strip(value).alias("value"))


def _title_to_html(title: Column, element: Column) -> Column:
    """Convert a title to HTML, detecting existing HTML by Atom's `type` or else heuristically."""
    type_attr = lower(xml.attribute(element, "type"))

    def escape_unless_html(text: Column) -> Column:
        is_html = type_attr.endswith("html") & (type_attr != "xhtml")
        is_html |= (type_attr == "") & text.rlike(_HTML_HINT_PATTERN)
        # Without a declared type, assume any remaining entity was double-escaped by mistake.
        escaped = when(type_attr == "", text).otherwise(
            replace(text, lit("&"), lit("&amp;"))
        )
        return when(is_html, text).otherwise(replace(escaped, lit("<"), lit("&lt;")))

    return let(title, escape_unless_html)


def _first_non_blank(column: str) -> Column:
    """Return the first non-blank value among the column's source elements."""
    value_exprs = (
        f"get(filter(fields, f -> f.name = '{name}' AND f.value != ''), 0).value"
        for name in _ELEMENTS[column]
    )
    return expr(f"coalesce({', '.join(value_exprs)})")
