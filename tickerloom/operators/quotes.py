"""Parse the provider's JSON fundamentals payloads into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    posexplode,
    rint,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tickerloom.execution import with_column_once
from tickerloom.functions.json_values import parse_json_object, json_scalar, json_type
from tickerloom.functions.numbers import fits_bigint
from tickerloom.operators.conform import filter_accepted
from tickerloom.operators.fetches import deduplicate_fetches
from tickerloom.operators.joins import lookup_join

# Payload keys for each column, in priority order. The first value that is not missing, null, false,
# empty or 0 is used. If there is none, the last key's value is used as is.
TEXT_KEYS = {
    "company_name": ("shortName", "longName", None),
    "sector": ("sector",),
    "industry": ("industry",),
    "business_summary": ("longBusinessSummary",),
    "recommendation": ("recommendationKey",),
}
NUMBER_KEYS = {
    "current_price": ("currentPrice", "previousClose"),
    "fifty_two_week_high": ("fiftyTwoWeekHigh",),
    "fifty_two_week_low": ("fiftyTwoWeekLow",),
    "market_cap": ("marketCap",),
    "trailing_pe": ("trailingPE",),
    "forward_pe": ("forwardPE",),
    "revenue_growth": ("revenueGrowth",),
    "earnings_growth": ("earningsGrowth",),
    "profit_margins": ("profitMargins",),
    "return_on_equity": ("returnOnEquity",),
    "debt_to_equity": ("debtToEquity",),
    "free_cashflow": ("freeCashflow",),
    "total_revenue": ("totalRevenue",),
    "beta": ("beta",),
    "dividend_yield": ("dividendYield",),
    "target_mean_price": ("targetMeanPrice",),
    "analyst_count": ("numberOfAnalystOpinions",),
}
# For an unknown symbol, the provider returns an object with neither of these keys.
IDENTITY_KEYS = ("symbol", "shortName")

FUNDAMENTALS = """
    company_name sector industry business_summary current_price fifty_two_week_high
    fifty_two_week_low market_cap trailing_pe forward_pe revenue_growth earnings_growth
    profit_margins return_on_equity debt_to_equity free_cashflow total_revenue beta dividend_yield
    recommendation target_mean_price analyst_count
""".split()

_FALSY_JSON_VALUES = ("null", '""', "false", "[]", "{}", "0", "0.0", "-0.0")
_REQUEST_COLUMNS = ("fetch_id", "ticker", "fetched_at")


def with_parsed_payload(payloads: DataFrame) -> DataFrame:
    """Add `members`, the payload's JSON object parsed as a variant (null if malformed)."""
    return with_column_once(payloads, "members", parse_json_object("payload"))


def identity_reject_reason() -> Column:
    """Return the reject reason if `members` does not identify a company, otherwise null."""
    identity = expr(f"coalesce({', '.join(map(_json_field_sql, IDENTITY_KEYS))})")
    return when(isnull("members"), "unreadable").when(identity.isNull(), "no_identity")


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Parse payloads into fundamentals columns, setting `reject_reason` and `raw` on invalid rows.

    Values are never rescaled. `company_name` is null if the payload has no name.
    """
    keys_by_column = TEXT_KEYS | NUMBER_KEYS
    raw_values = expr(
        f"array({', '.join(map(_first_truthy_field_sql, keys_by_column.values()))})"
    )
    typed_exprs = {
        column: f"fields[{i}].{'text' if column in TEXT_KEYS else 'number'}"
        for i, column in enumerate(keys_by_column)
    }
    analyst_count = expr(typed_exprs["analyst_count"])
    has_bad_type = _has_wrong_type() | ~(
        fits_bigint(analyst_count) & (analyst_count == rint(analyst_count))
    )
    reason = coalesce(identity_reject_reason(), when(has_bad_type, "bad_type"))

    parsed = with_column_once(
        with_parsed_payload(payloads), "fields", transform(raw_values, json_scalar)
    )
    return (
        with_column_once(parsed, "reject_reason", reason)
        .selectExpr(
            *payloads.drop("payload").columns,
            *(f"{typed_exprs[column]} AS {column}" for column in FUNDAMENTALS),
            "reject_reason",
            "nvl2(reject_reason, payload, NULL) AS raw",
        )
        .withColumn("analyst_count", col("analyst_count").try_cast("bigint"))
    )


def extract_fundamentals(payloads: DataFrame) -> DataFrame:
    """Return one row of fundamentals per valid fetch. `company_name` defaults to the ticker."""
    valid = filter_accepted(parse_quotes(deduplicate_fetches(payloads)))
    return valid.withColumn("company_name", coalesce("company_name", "ticker"))


def parse_watchlist_quotes(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parse the fetches for watchlist tickers. `company_name` defaults to the symbol as entered."""
    parsed = lookup_join(parse_quotes(deduplicate_fetches(payloads)), symbols, "ticker")
    return parsed.withColumn("company_name", coalesce("company_name", "spelling"))


def extract_officers(payloads: DataFrame) -> DataFrame:
    """Explode `companyOfficers` into one row per element, with a `reject_reason` if invalid."""
    officers = try_variant_get("members", "$.companyOfficers", "array<variant>")
    exploded = with_parsed_payload(deduplicate_fetches(payloads)).select(
        *_REQUEST_COLUMNS, posexplode(officers).alias("position", "officer")
    )
    name, title, pay = (
        try_variant_get("officer", f"$.{key}", "variant")
        for key in ("name", "title", "totalPay")
    )
    reason = (
        when(json_type(col("officer")) != "object", "not_an_object")
        .when(
            (json_type(name) != "string") | (name.cast("string") == ""),
            "missing:officer_name",
        )
        .when(~json_type(title).isin("null", "string"), "bad_type:title")
        .when(~json_type(pay).isin("null", "number"), "bad_type:total_pay")
    )
    return exploded.select(
        *_REQUEST_COLUMNS,
        "position",
        name.cast("string").alias("officer_name"),
        title.cast("string").alias("title"),
        pay.try_cast("double").alias("total_pay"),
        reason.alias("reject_reason"),
        to_json("officer").alias("raw"),
    )


def _json_field_sql(key: str) -> str:
    """Build SQL to extract a payload field. It yields NULL for a missing key, not for JSON null."""
    return f"try_variant_get(members, '$.{key}')"


def _first_truthy_field_sql(keys: Sequence[str | None]) -> str:
    first, *rest = keys
    value = _json_field_sql(first) if first else "NULL"
    if not rest:
        return value
    return f"if(to_json({value}) NOT IN {_FALSY_JSON_VALUES}, {value}, {_first_truthy_field_sql(rest)})"


def _has_wrong_type() -> Column:
    text_fields = f"slice(fields, 1, {len(TEXT_KEYS)})"
    number_fields = f"slice(fields, {len(TEXT_KEYS) + 1}, {len(NUMBER_KEYS)})"
    return expr(
        f"exists({text_fields}, v -> v.type NOT IN ('null', 'string')) "
        f"OR exists({number_fields}, v -> v.type != 'null' AND v.number IS NULL)"
    )
