"""Ticker symbol extraction from headlines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    lit,
    regexp_extract_all,
)

# Uppercase words and abbreviations that are not treated as ticker symbols.
STOP_WORDS = """
    A AI AN AND ARE AS AT BE BUT BY CEO CFO COO CPI DO ETF EU FED FOR GDP GO HAS HE IF IN IPO IS
    IT ME MY NO NOT OF ON OR PC SO THE TO TV UK UP US WAS WE
""".split()


def _extract_distinct_words(title: Column | str, pattern: str) -> Column:
    word_pattern = lit(f"(?<![A-Za-z]){pattern}(?![A-Za-z])")
    return array_distinct(regexp_extract_all(coalesce(title, lit("")), word_pattern, 0))


def extract_uppercase_words(title: Column | str) -> Column:
    """Extract the distinct uppercase words, since only these can match a watchlist symbol."""
    return _extract_distinct_words(title, "[A-Z]++")


def extract_candidate_symbols(title: Column | str) -> Column:
    """Extract distinct words of 1-5 uppercase letters in title order, excluding stop words."""
    return _extract_distinct_words(
        title, f"(?=[A-Z])(?!(?:{'|'.join(STOP_WORDS)})(?![A-Z]))[A-Z]{{1,5}}+"
    )


def article_tags(ticker: Column | str, title: Column | str) -> Column:
    """Return the article's matched ticker, followed by the other candidate symbols in its title."""
    return array_union(array(ticker), extract_candidate_symbols(title))
