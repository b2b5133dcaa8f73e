"""Build a watchlist from a configuration file or a Python list."""

from collections.abc import Sequence
from os import PathLike
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import LANDING_SCHEMAS


def create_watchlist(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Create a watchlist DataFrame, preserving the symbols' order, spelling and duplicates."""
    return spark.createDataFrame(list(enumerate(tickers)), LANDING_SCHEMAS["watchlist"])


def read_ticker_config(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read the watchlist from a YAML file's `tickers` key. A missing key yields no rows.

    All values are loaded as strings, so symbols like ON, NO and 0700 are not type-coerced.
    """
    config = (
        yaml.load(Path(path).read_text(encoding="utf-8"), Loader=yaml.BaseLoader) or {}
    )
    tickers = (config.get("tickers") or []) if isinstance(config, dict) else None
    if not isinstance(tickers, list) or not all(
        isinstance(ticker, str) for ticker in tickers
    ):
        raise ValueError(f"{path} must hold a list of symbols under the key 'tickers'")
    return create_watchlist(spark, tickers)
