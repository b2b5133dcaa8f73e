"""Extract numeric inline XBRL facts from reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from tickerloom.execution import with_column_once
from tickerloom.functions import xml
from tickerloom.functions.binding import let
from tickerloom.functions.dates import parse_iso_date
from tickerloom.functions.markup import COMMENT_OR_CODE
from tickerloom.functions.text import WHITESPACE_CLASS, first_non_empty, strip
from tickerloom.functions.xml import ATTRIBUTES

# The lookahead captures a fact without consuming it, so nested facts match too. Both matches end
# at the first closing tag, which is safe because an outer fact contains only the inner one.
_FACT = (
    rf"(?is)(?=(<ix:nonFraction(?=[\s/>]){ATTRIBUTES}"
    r"(?:(?<=/)>|>(?:[^<]++|<(?!/ix:nonFraction\s*+>))*+(?=<))))<"
)
_NAMED_SPACE = "&(?:nbsp|thinsp|ensp|emsp|numsp);"


def extract_xbrl_facts(documents: DataFrame) -> DataFrame:
    """Explode `raw_text` into one row per complete `ix:nonFraction` outside comments and scripts.

    Each fact has a `fact_pos`, `concept` and `context`. The first context with a matching id supplies
    `period_start` (null for an instant), `period_end` and `has_segment`. The first matching unit
    supplies `unit`, e.g. 'iso4217:USD/xbrli:shares'. These are null if the document does not define
    them. `value` has its scale and sign applied; it is null unless the fact is written in digits or
    its format declares it to be zero.
    """
    df = with_column_once(
        documents,
        "raw_text",
        regexp_replace("raw_text", f"(?is)<(?:{COMMENT_OR_CODE})", ""),
    )
    df = with_column_once(
        df, "contexts", transform(_extract_elements("context"), _parse_context)
    )
    df = with_column_once(
        df, "units", transform(_extract_elements("unit"), _parse_unit)
    )
    facts = transform(regexp_extract_all("raw_text", lit(_FACT), 1), _parse_fact)
    passthrough_cols = documents.drop("raw_text").columns
    exploded = df.select(*passthrough_cols, posexplode(facts).alias("fact_pos", "fact"))
    return exploded.select(*passthrough_cols, "fact_pos", "fact.*").select(
        *passthrough_cols, "fact_pos", "concept", "context", "unit", "value", "period.*"
    )


def _extract_elements(tag_name: str) -> Column:
    tag = rf"xbrli:{tag_name}(?=[\s>])"
    element_pattern = rf"(?is)<{tag}{ATTRIBUTES}>(?:[^<]++|<(?!/?{tag}))*+</{tag}"
    return regexp_extract_all("raw_text", lit(element_pattern), 0)


def _extract_texts(element: Column, tag_pattern: str) -> Column:
    matches = regexp_extract_all(
        element, lit(rf"(?i)<xbrli:(?:{tag_pattern})\s*+>([^<]*+)"), 1
    )
    return transform(matches, lambda text: strip(text))


def _parse_context(element: Column) -> Column:
    period = struct(
        let(get(_extract_texts(element, "startDate"), 0), parse_iso_date).alias(
            "period_start"
        ),
        let(get(_extract_texts(element, "endDate|instant"), 0), parse_iso_date).alias(
            "period_end"
        ),
        element.rlike(r"(?i)<xbrli:(?:segment|scenario)[\s/>]").alias("has_segment"),
    )
    return struct(xml.attribute(element, "id").alias("id"), period.alias("meaning"))


def _parse_unit(element: Column) -> Column:
    ratio_parts = split(element, "(?i)<xbrli:unitDenominator")
    products = transform(
        ratio_parts, lambda part: array_join(_extract_texts(part, "measure"), "*")
    )
    measures = first_non_empty(array_join(products, "/"))
    return struct(xml.attribute(element, "id").alias("id"), measures.alias("meaning"))


def _parse_fact(element: Column) -> Column:
    def get_attribute(name: str) -> Column:
        return let(xml.attribute(element, name), lambda value: first_non_empty(value))

    def resolve_reference(lookup_col: str, ref_attribute: str) -> Column:
        position = array_position(
            col(lookup_col)["id"], get_attribute(ref_attribute)
        ).cast("int")
        return get(lookup_col, position - 1)["meaning"]

    return struct(
        get_attribute("name").alias("concept"),
        get_attribute("contextRef").alias("context"),
        resolve_reference("units", "unitRef").alias("unit"),
        let(
            lower(xml.attribute(element, "format")),
            lambda fmt: _parse_value(element, fmt),
        ).alias("value"),
        resolve_reference("contexts", "contextRef").alias("period"),
    )


def _parse_value(element: Column, number_format: Column) -> Column:
    text = xml.element_text(
        regexp_replace(element, f"<{ATTRIBUTES}>|{_NAMED_SPACE}", "")
    )
    text = regexp_replace(text, f"[{WHITESPACE_CLASS}]++", "")
    digits = (
        when(number_format.rlike("fixed-zero|zerodash"), "0")
        .when(number_format.rlike("comma-?decimal"), translate(text, ",.", "."))
        .otherwise(replace(text, lit(",")))
    )
    number = concat(
        when(xml.attribute(element, "sign") == "-", "-").otherwise(""),
        regexp_extract(digits, r"\A(?:\d++\.?\d*+|\.\d++)\z", 0),
        lit("e"),
        coalesce(first_non_empty(xml.attribute(element, "scale")), lit("0")),
    )
    # Adding zero normalizes -0.0 to 0.0.
    return number.try_cast("double") + 0.0
