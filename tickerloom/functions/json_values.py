"""Parsing for loosely typed JSON that distinguishes type mismatches from missing values."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    rlike,
    schema_of_variant,
    struct,
    substring,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tickerloom.functions.binding import let

# Randomly generated so that a payload cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex
_NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)\z"

# Maps the prefix of a variant's SQL type to its JSON type. All other types are numbers.
_JSON_TYPES = "map('VOID', 'null', 'BOOL', 'boolean', 'STRI', 'string', 'ARRA', 'array', 'OBJE', 'object')"


def parse_json_object(text: Column | str) -> Column:
    """Parse a well-formed JSON object as a variant, returning null for any other input.

    Spark's parser stops after the first value, so the text is wrapped in an array that ends with
    a sentinel. Any trailing content then makes the array invalid or displaces the sentinel.
    """
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    return let(
        when(rlike(text, lit(r"\A\s*+\{")), try_parse_json(wrapped)),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object.

    A missing value is reported as 'null'.
    """
    type_prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 4)
    return coalesce(try_element_at(expr(_JSON_TYPES), type_prefix), lit("number"))


def member_types(json_obj: Column) -> Column:
    """Map each key of a JSON object to the JSON type of its value."""
    return transform_values(
        json_obj.cast("map<string, variant>"), lambda _, v: json_type(v)
    )


def json_scalar(value: Column) -> Column:
    """Convert a variant to a struct of `type`, `text` (if a string) and `number` (if numeric).

    A string is considered numeric if it is a decimal number or 'Infinity'.
    """

    def build_struct(type_name: Column) -> Column:
        text = when(type_name == "string", value.cast("string"))
        number = when(
            (type_name == "number") | text.rlike(_NUMBER_PATTERN),
            value.try_cast("double"),
        )
        return struct(
            type_name.alias("type"), text.alias("text"), number.alias("number")
        )

    return let(json_type(value), build_struct)
